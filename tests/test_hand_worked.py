"""Constraint checks, data-quality checks and scorecards on tiny tables with results worked out by hand.

All rows are invented for the tests. Most tables hold a repeated row, a NULL or a missing parent.
"""

from __future__ import annotations

import pytest
from builders import application, candidate, d, interview, job, offer, placement, tables
from oracle import rows_of_spark

from staffwise.operators import constraints, quality, sales, scorecards
from staffwise.operators.delivery import weekly_starts
from staffwise.operators.pipeline import placement_status_counts
from staffwise.operators.recruiting import drop_off_points


def test_not_null_violations(spark):
    t = tables(spark, jobs=[job(1), job(2, client=None), job(2, client=None)], applications=[application(5, job_id=None, stage=None)])
    assert rows_of_spark(constraints.not_null_violations(t)) == [
        ("applications", "applications_job_id_not_null", 5),
        ("applications", "applications_stage_not_null", 5),
        ("jobs", "jobs_client_name_not_null", 2),
    ]


def test_primary_key_violations(spark):
    t = tables(spark, jobs=[job(1), job(1), job(1, client="Other"), job(2)], candidates=[candidate(4), candidate(4), candidate(None)])
    assert rows_of_spark(constraints.primary_key_violations(t)) == [
        ("candidates", "candidates_pkey", 4, 2),
        ("jobs", "jobs_pkey", 1, 3),
    ]


def test_unique_violations_count_different_applications(spark):
    rows = [application(1, 1, 1), application(1, 1, 1), application(2, 2, 1), application(3, 2, 1), application(4, None, 1), application(5, None, 1)]
    assert rows_of_spark(constraints.unique_violations(tables(spark, applications=rows))) == [(1, 2, 2)]


def test_check_violations(spark):
    t = tables(
        spark,
        candidates=[candidate(1, years=-1), candidate(2, years=None)],
        jobs=[job(1, bill=-5), job(2, bill=None)],
        applications=[application(1, reason="budget"), application(2, reason="budget", rejected="2024-02-01 00:00")],
        offers=[offer(1, 1, rate=-1)],
        placements=[placement(1, 1, end="2024-01-31", pay=90, bill=80), placement(2, 1, end="2024-02-01", pay=80, bill=80), placement(3, 1, pay=-2, bill=-1)],
    )
    assert rows_of_spark(constraints.check_violations(t)) == [
        ("applications", "chk_rejected_fields_consistent", 1),
        ("candidates", "candidates_years_experience_check", 1),
        ("jobs", "jobs_bill_rate_check", 1),
        ("offers", "offers_offer_rate_check", 1),
        ("placements", "chk_bill_ge_pay", 1),
        ("placements", "chk_end_after_start", 1),
        ("placements", "placements_bill_rate_check", 3),
        ("placements", "placements_pay_rate_check", 3),
    ]


def test_foreign_key_violations_with_a_frequent_missing_job(spark):
    rows = [application(i, job_id=99, candidate_id=1) for i in range(100, 160)]
    rows += [application(1, 1, 1), application(2, None, 1), application(3, 1, 8), application(3, 1, 8)]
    t = tables(spark, candidates=[candidate(1)], jobs=[job(1)], applications=rows, offers=[offer(6, 1), offer(7, 4)], interviews=[interview(8, 5)])
    found = rows_of_spark(constraints.foreign_key_violations(t))
    assert found == [
        ("applications", "applications_candidate_id_fkey", 3, 8),
        *[("applications", "applications_job_id_fkey", i, 99) for i in range(100, 160)],
        ("interviews", "interviews_application_id_fkey", 8, 5),
        ("offers", "offers_application_id_fkey", 7, 4),
    ]


@pytest.fixture(scope="module")
def firm(spark):
    """Two clients; Acme has two jobs, one filled twice, and Bolt an open one nobody applied to."""
    return tables(
        spark,
        candidates=[candidate(1, skill="data"), candidate(1, skill="data"), candidate(2, skill="web"), candidate(3, skill=None)],
        jobs=[job(1, "Acme", "filled"), job(2, "Acme"), job(3, "Bolt"), job(4, "Bolt", None)],
        applications=[application(1, 1, 1, "placed"), application(1, 1, 1, "placed"), application(2, 1, 2, "placed"), application(3, 2, 1), application(4, 77, 2)],
        interviews=[interview(1, 1), interview(1, 1), interview(2, 1, at="2024-01-09 10:00"), interview(3, 50)],
        offers=[offer(1, 1), offer(2, 2, "declined"), offer(3, 2)],
        placements=[
            placement(1, 1, "2024-01-11", "2024-02-10", pay=50, bill=80, status="ended"),
            placement(1, 1, "2024-01-11", "2024-02-10", pay=50, bill=80, status="ended"),
            placement(2, 2, "2024-01-22", None, pay=60, bill=75),
            placement(3, 88, "2024-01-24", None, pay=10, bill=20),
        ],
    )


def test_client_scorecard(firm):
    assert rows_of_spark(scorecards.client_scorecard(firm)) == [
        ("Acme", 2, 1, 2, 1.0, 1, 22.5, 1.0),
        ("Bolt", 2, 1, 0, 0.0, 0, None, None),
    ]


def test_skill_scorecard(firm):
    assert sorted(rows_of_spark(scorecards.skill_scorecard(firm)), key=str) == [
        ("data", 1, 2, 2, 1, 1, 1),
        ("web", 1, 2, 0, 2, 1, 1),
        (None, 1, 0, 0, 0, 0, 0),
    ]


def test_job_activity_summary(firm):
    assert rows_of_spark(scorecards.job_activity_summary(firm)) == [
        (1, "Acme", "filled", 2, 2, 3, 2, 2),
        (2, "Acme", "open", 1, 0, 0, 0, 0),
        (3, "Bolt", "open", 0, 0, 0, 0, 0),
        (4, "Bolt", None, 0, 0, 0, 0, 0),
    ]


def test_weekly_activity_trend(firm):
    # 2024-01-01 is a Monday.
    weeks = [(r[0].date().isoformat(), *r[1:]) for r in rows_of_spark(scorecards.weekly_activity_trend(firm))]
    assert weeks == [
        ("2024-01-01", 4, 2, 0, 0, 0),
        ("2024-01-08", 0, 1, 3, 1, 0),
        ("2024-01-22", 0, 0, 0, 2, 0),
        ("2024-02-05", 0, 0, 0, 0, 1),
    ]


def test_kpi_snapshot(firm, spark):
    # Days to fill: 10 and 21. Margins: 30, 15 and 10. The one ended placement lasted 30 days.
    assert rows_of_spark(scorecards.kpi_snapshot(firm)) == [(2, 4, 2, 0.6667, 15.5, 18.33, 1.0)]
    assert rows_of_spark(scorecards.kpi_snapshot(tables(spark))) == [(0, 0, 0, None, None, None, None)]


def test_kpi_snapshot_reads_each_table_once(spark, root):
    plan = scorecards.kpi_snapshot(spark, f"{root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"Relation [{key}#") for key in ("application_id", "placement_id", "job_id", "offer_id")] == [1, 1, 1, 1]


def test_weekly_stage_and_status_counts(firm):
    assert [(r[0].date(), r[1]) for r in rows_of_spark(weekly_starts(firm))] == [(d("2024-01-08"), 1), (d("2024-01-22"), 2)]
    assert sorted(rows_of_spark(drop_off_points(firm))) == [("applied", 2), ("placed", 2)]
    assert placement_status_counts(firm).columns == ["status", "count"]
    assert sorted(rows_of_spark(placement_status_counts(firm))) == [("active", 2), ("ended", 1)]
    assert rows_of_spark(sales.client_funnel_counts(firm)) == [("Acme", "placed", 2), ("Acme", "applied", 1)]


def ids(df) -> list[int]:
    return [r[0] for r in df.collect()]


def test_placement_date_checks(spark):
    t = tables(
        spark,
        placements=[
            placement(1, 1, end="2024-03-01"),
            placement(1, 1, end="2024-03-01"),
            placement(2, 1, status="ended"),
            placement(3, 1, status="terminated"),
            placement(4, 1, end="2024-01-01", status="ended"),
            placement(5, 1, status=None),
            placement(6, 1, end="2024-02-01", status="Active"),
        ],
    )
    assert ids(quality.dq_active_with_end_date(t)) == [1]
    assert sorted(ids(quality.dq_ended_without_end_date(t))) == [2, 3]
    assert ids(quality.dq_end_before_start(t)) == [4]


def test_missing_follow_up_checks(spark):
    t = tables(
        spark,
        jobs=[job(1)],
        applications=[application(1, stage="placed"), application(2, stage="placed"), application(2, stage="placed"), application(3, stage="offered")],
        interviews=[interview(1, 3, "fail")],
        offers=[offer(1, 1), offer(2, 2), offer(3, 3, "declined"), offer(4, 3, "pending"), offer(5, 9)],
        placements=[placement(1, 1), placement(2, 8)],
    )
    assert ids(quality.dq_placed_without_placement(t)) == [2]
    assert sorted(ids(quality.dq_accepted_without_placement(t))) == [2, 5]
    assert {tuple(r) for r in quality.dq_duplicate_offers(t).select("application_id").collect()} == {(3,)}
    assert ids(quality.dq_placement_without_offer(t)) == [2]
    assert sorted(ids(quality.dq_offer_without_interview(t))) == [1, 2, 5]


def test_rejection_and_job_checks(spark):
    t = tables(
        spark,
        jobs=[
            job(1, target="2023-12-31"), job(2, target="2024-01-01"), job(3), job(4, bill=None),
            job(5, job_type="perm", bill=None), job(6, job_type=None, bill=None),
        ],
        applications=[
            application(1, rejected="2024-02-01 00:00"), application(1, rejected="2024-02-01 00:00"),
            application(2, stage="rejected", rejected="2024-02-01 00:00"), application(3, stage="rejected"),
            application(4, stage="withdrawn"), application(5, stage=None),
        ],
    )
    assert ids(quality.dq_rejected_at_wrong_stage(t)) == [1]
    assert sorted(ids(quality.dq_rejected_without_timestamp(t))) == [3, 4]
    assert ids(quality.dq_target_before_created(t)) == [1]
    assert 4 in ids(quality.dq_missing_bill_rate(t)) and 5 not in ids(quality.dq_missing_bill_rate(t))


def test_orphans_and_unknown_values(spark):
    t = tables(
        spark,
        candidates=[candidate(1)],
        jobs=[job(1), job(2, status="OPEN"), job(3, status=None)],
        applications=[application(1), application(2, 9, 9), application(2, 9, 9), application(3, None, None), application(4, stage="new", candidate_id=9)],
    )
    assert rows_of_spark(quality.dq_orphan_app_candidates(t)) == [(3,)]
    assert rows_of_spark(quality.dq_orphan_app_jobs(t)) == [(2,)]
    found = {r[:3] for r in rows_of_spark(quality.dq_unknown_status_values(t))}
    assert ("jobs", "status", "OPEN") in found and ("applications", "stage", "new") in found
