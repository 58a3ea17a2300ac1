"""Reports and table jobs on tiny tables with results worked out by hand.

All rows are invented for the tests. The firm below holds repeated rows, missing parents and NULLs.
"""

from __future__ import annotations

import pytest
from builders import application, candidate, d, interview, job, offer, placement, tables, ts
from oracle import rows_of_spark

from staffwise.model import TABLE_NAMES
from staffwise.operators import delivery, journeys, pipeline, recruiting, retention, sales, spellings, transfers
from staffwise.plans.refresh import quality_check_summary
from staffwise.sources.tables import Tables


@pytest.fixture(scope="module")
def firm(spark):
    return tables(
        spark,
        candidates=[candidate(1), candidate(1), candidate(2), candidate(3, "agency", None)],
        jobs=[
            job(1, "Acme", "filled"),
            job(2, "Acme", job_type="perm", bill=None),
            job(3, "Bolt", created="2024-02-01 23:30", job_type="Contract", bill=100),
            job(4, "Bolt", None, job_type=None, title="Analyst", bill=60),
            job(5, "Bolt", "OPEN", bill=90.5),
        ],
        applications=[
            application(1, 1, 1, "placed"),
            application(1, 1, 1, "placed"),
            application(2, 1, 2, "interviewing"),
            application(3, 3, 1, applied="2024-02-10 10:00"),
            application(4, 3, 3, applied="2024-02-10 23:30"),
            application(5, 99, 99, applied="2024-02-11 10:00"),
            application(6, 4, None, applied="2024-02-12 10:00"),
        ],
        interviews=[
            interview(1, 1),
            interview(1, 1),
            interview(2, 1, "fail", "2024-01-08 10:00", "onsite"),
            interview(3, 2, "no_show"),
            interview(4, 4, "pending"),
            interview(5, 77, kind="video"),
            interview(6, 3, None, kind=None),
        ],
        offers=[
            offer(1, 1),
            offer(2, 1, "declined", "2024-01-09 23:30"),
            offer(3, 4, "pending", "2024-02-09 10:00"),
            offer(4, 88),
            offer(5, 3, at="2024-02-20 00:00"),
        ],
        placements=[
            placement(1, 1, "2024-01-11", "2024-02-10", 50, 80, "ended"),
            placement(1, 1, "2024-01-11", "2024-02-10", 50, 80, "ended"),
            placement(2, 1, "2024-02-12", None, 60, 75),
            placement(3, 3, "2024-02-26", "2024-02-26", 50, 40),
            placement(4, 88, "2024-03-01", "2024-04-30", 10, 20, "terminated"),
            placement(5, 5, "2024-03-01", None, 30, 0),
        ],
    )


def found(df) -> list[tuple]:
    return sorted(rows_of_spark(df), key=str)


def test_jobs(firm):
    assert found(pipeline.job_count_by_status(firm)) == [("OPEN", 1), ("filled", 1), ("open", 2), (None, 1)]
    assert found(sales.open_jobs_by_client(firm)) == [("Acme", 1), ("Bolt", 1)]
    assert found(sales.job_type_mix_by_client(firm)) == [
        ("Acme", "contract", 1), ("Acme", "perm", 1), ("Bolt", "Contract", 1), ("Bolt", "contract", 1), ("Bolt", None, 1),
    ]
    assert found(sales.bill_rate_by_job_title(firm)) == [("Engineer", 3, 90.17, 80.0, 100.0)]


def test_placement_dates(firm, spark):
    assert [(r[0].date(), r[1]) for r in sorted(rows_of_spark(delivery.weekly_ends(firm)))] == [(d("2024-02-05"), 1), (d("2024-02-26"), 1), (d("2024-04-29"), 1)]
    # The three that ended lasted 30, 0 and 60 days.
    assert found(delivery.avg_days_active(firm)) == [(30.0,)]
    assert found(delivery.early_termination_by_client(firm, days=10, min_ended=1)) == [("Acme", 1, 0, 0.0), ("Bolt", 1, 1, 1.0)]
    assert found(delivery.early_termination_by_client(firm)) == []
    # Starts come 10, 42 and 25 days after their jobs opened.
    assert found(pipeline.avg_time_to_fill(firm)) == [(pytest.approx(77 / 3),)]
    assert found(pipeline.avg_time_to_fill(tables(spark))) == found(delivery.avg_days_active(tables(spark))) == [(None,)]


def test_placement_money(firm):
    assert found(delivery.active_margin_run_rate(firm)) == [("Acme", 1, 15.0, 15.0), ("Bolt", 1, -10.0, -10.0)]
    assert found(delivery.placements_by_job_type(firm)) == [("Contract", 1), ("contract", 2)]
    # Margins 30, 15, -10, 10 and -30; the last has no bill rate to compare with.
    assert found(pipeline.avg_placement_margin(firm)) == [(pytest.approx(3.0), pytest.approx((0.375 + 0.2 - 0.25 + 0.5) / 4))]
    assert found(sales.avg_rates_by_client(firm, min_placements=1)) == [("Acme", 2, 77.5, 55.0, 22.5), ("Bolt", 1, 40.0, 50.0, -10.0)]


def test_interviews_and_offers(firm):
    assert found(recruiting.interview_results(firm)) == [("fail", 1), ("no_show", 1), ("pass", 2), ("pending", 1), (None, 1)]
    assert found(recruiting.interview_pass_rate_by_type(firm)) == [
        ("onsite", 1, 1, 0, 0.0), ("phone", 3, 2, 1, 0.5), ("video", 1, 1, 1, 1.0), (None, 1, 0, 0, None),
    ]
    assert found(recruiting.offer_acceptance_by_skill(firm, min_offers=1)) == [("data", 3, 2, 0.6667), (None, 1, 0, 0.0)]
    # First offers come 7, -1 and 10 days after applying.
    assert found(recruiting.time_to_offer(firm)) == [(pytest.approx(16 / 3), 7.0)]


def test_candidates(firm):
    assert found(recruiting.source_skill_performance(firm, min_candidates=1)) == [("agency", None, 1, 0, 0.0), ("referral", "data", 2, 3, 1.5)]
    assert found(recruiting.candidates_in_funnel(firm)) == [("applied", 3), ("interviewing", 1)]


def test_cohort_funnel(firm):
    months = [(r[0].date(), *r[1:]) for r in found(journeys.cohort_funnel(firm))]
    assert months == [(d("2024-01-01"), 2, 2, 1, 1, 1, 1, 0.5, 9.0), (d("2024-02-01"), 4, 2, 0, 2, 1, 2, 0.5, 17.5)]


def test_weekly_headcount_by_client(firm):
    weeks = [(r[0], r[1].date().isoformat(), *r[2:]) for r in sorted(rows_of_spark(retention.weekly_headcount_by_client(firm, ts("2024-02-26 00:00"))))]
    first = [("Acme", day, 1, 80.0, 30.0) for day in ("2024-01-15", "2024-01-22", "2024-01-29", "2024-02-05")]
    second = [("Acme", day, 1, 75.0, 15.0) for day in ("2024-02-12", "2024-02-19", "2024-02-26")]
    assert weeks == [*first, *second, ("Bolt", "2024-02-26", 1, 40.0, -10.0)]


def test_placement_survival(firm):
    # One of two contract placements ended after 30 days; the other has run for 49.
    assert found(retention.placement_survival(firm, ts("2024-04-01 00:00"))) == [("Contract", 0, 1, 1, 0.0), ("contract", 30, 2, 1, 0.5)]


def stored(t: Tables, folder) -> str:
    for name in TABLE_NAMES:
        t.get(name).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_application_facts(firm, spark, tmp_path):
    facts = {r.application_id: r for r in journeys.application_facts(spark, stored(firm, tmp_path)).collect()}
    assert sorted(facts) == [1, 2, 3, 4, 5, 6]
    counts = {i: tuple(r[c] for c in journeys.COUNTS) for i, r in facts.items()}
    assert counts == {1: (2, 1, 2, 1, 2, 1), 2: (1, 0, 0, 0, 0, 0), 3: (1, 0, 1, 1, 1, 1), 4: (1, 0, 1, 0, 0, 0), 5: (0, 0, 0, 0, 1, 1), 6: (0,) * 6}
    one, five = facts[1], facts[5]
    assert (one.client_name, one.job_status, one.source, one.first_start_date, one.margin_sum) == ("Acme", "filled", "referral", d("2024-01-11"), 45.0)
    assert (five.client_name, five.source, five.candidate_id, five.first_offer_at, five.margin_sum) == (None, None, 99, None, -30.0)
    assert facts[6].margin_sum is None


def test_rediscover_candidates(spark):
    """Engineers 1 to 6 passed interviews for job 1; job 2 looks for one, and so does job 1 itself."""
    t = tables(
        spark,
        candidates=[candidate(i) for i in range(1, 7)],
        jobs=[job(1, status="open"), job(2, "Bolt"), job(3, title=None), job(4, title="Analyst"), job(5, status="filled")],
        applications=[*(application(i, 1, i) for i in range(1, 8)), application(8, 2, 2), application(8, 2, 2), application(9, 5, 3), application(10, 3, 3)],
        interviews=[
            *(interview(i, i, at=f"2024-01-05 1{i}:00") for i in range(1, 6)),
            interview(6, 6, at="2024-01-05 15:00"),
            interview(7, 7),
            interview(8, 1, at="2024-01-03 10:00"),
            interview(9, 8, at="2024-01-09 10:00"),
            interview(10, 10),
        ],
        placements=[placement(1, 9, status="ended"), placement(2, 4)],
    )
    # Candidate 1 passed twice; 5 and 6 passed in the same hour; 4 is placed; 7 isn't stored; 2 applied to job 2.
    best = [r[:4] for r in found(journeys.rediscover_candidates(t))]
    assert best == [(2, 1, 1, 2), (2, 2, 5, 1), (2, 3, 6, 1), (2, 4, 3, 1)]
    assert [r[:3] for r in found(journeys.rediscover_candidates(t, k=1))] == [(2, 1, 1)]
    assert found(journeys.rediscover_candidates(tables(spark))) == []


def test_rediscover_candidates_for_a_job_most_people_applied_to(spark, monkeypatch):
    monkeypatch.setattr(journeys, "PLACES_PER_BLOCK", 7)
    people = range(1, 61)
    applications = [application(i, 2, i) for i in people] + [application(100 + i, 1, i) for i in people if i <= 50]
    t = tables(
        spark,
        candidates=[candidate(i) for i in people],
        jobs=[job(1), job(2, status="filled")],
        applications=applications,
        interviews=[interview(i, i) for i in people],
    )
    assert [r[:3] for r in sorted(rows_of_spark(journeys.rediscover_candidates(t, k=3)))] == [(1, 1, 51), (1, 2, 52), (1, 3, 53)]


def test_standardize_spellings(spark, tmp_path):
    jobs = [job(1, "Big Co", "OPEN"), job(2, "Big Co"), job(3, "big-co"), job(4, " BIG\t CO"), job(5, "Bíg Co", None), job(6, "y z"), job(7, "Y Z")]
    source = stored(tables(spark, jobs=jobs), tmp_path / "stored")
    target = str(tmp_path / "clean")
    rows = {r[1:] for r in found(spellings.standardize_spellings(spark, source, target)) if r[1] in ("client_name", "status")}
    assert rows == {
        ("client_name", "Big Co", "Big Co", 2),
        ("client_name", "big-co", "Big Co", 1),
        ("client_name", " BIG\t CO", "Big Co", 1),
        ("client_name", "Bíg Co", "Bíg Co", 1),
        ("client_name", "y z", "Y Z", 1),
        ("client_name", "Y Z", "Y Z", 1),
        ("status", "OPEN", "open", 1),
        ("status", "open", "open", 5),
    }
    clean = Tables.read(spark, target).jobs.select("job_id", "client_name", "status")
    assert found(clean) == [
        (1, "Big Co", "open"), (2, "Big Co", "open"), (3, "Big Co", "open"), (4, "Big Co", "open"), (5, "Bíg Co", None), (6, "Y Z", "open"), (7, "Y Z", "open"),
    ]


def test_append_linked_tables(spark, tmp_path):
    """The stored tables are appended to themselves; application 11 names no stored candidate and takes its offer with it."""
    t = tables(
        spark,
        candidates=[candidate(1), candidate(1)],
        jobs=[job(7)],
        applications=[application(10, 7, 1), application(11, 7, 5)],
        interviews=[interview(3, 10)],
        offers=[offer(4, 11)],
    )
    target = str(tmp_path / "after")
    added = transfers.append_linked_tables(spark, stored(t, tmp_path / "stored"), target=target)
    assert found(added) == [
        ("applications", 10, 12, 2, 8, None), ("candidates", 1, 2, None, None, None), ("interviews", 3, 4, None, None, 12), ("jobs", 7, 8, None, None, None),
    ]
    after = Tables.read(spark, target)
    assert {name: df.count() for name, df in after.items()} == dict(candidates=3, jobs=2, applications=3, interviews=2, offers=1, placements=0)


@pytest.mark.parametrize("move", [transfers.append_linked_tables, transfers.rebuild_store])
def test_only_keys_pass_through_the_linking_joins(spark, tmp_path, monkeypatch, move):
    written, keeper = [], transfers.keeper

    def noting(*args):
        kept = keeper(*args)
        return lambda df, name: written.append((name, df.columns)) or kept(df, name)

    monkeypatch.setattr(transfers, "keeper", noting)
    t = tables(spark, candidates=[candidate(1)], jobs=[job(7)], applications=[application(10, 7, 1), application(11, 7, 5)])
    move(spark, stored(t, tmp_path / "stored"), target=str(tmp_path / "after"))
    whole = [name for name, columns in written if name.startswith("applications_") and "rejection_reason" in columns]
    assert whole == ["applications_once"]


def test_quality_check_summary(spark, tmp_path):
    """One placement pays more than it bills, and two applications name missing candidates; all else is in order."""
    t = tables(
        spark,
        candidates=[candidate(1)],
        jobs=[job(1, status="filled")],
        applications=[application(1, stage="placed"), application(2, candidate_id=8), application(3, candidate_id=9)],
        interviews=[interview(1, 1)],
        offers=[offer(1, 1)],
        placements=[placement(1, 1, pay=90, bill=80)],
    )
    summary = dict(found(quality_check_summary(spark, stored(t, tmp_path))))
    assert len(summary) == 19
    assert {name: n for name, n in summary.items() if n} == {"dq_negative_margin": 1, "dq_orphan_app_candidates": 2}
