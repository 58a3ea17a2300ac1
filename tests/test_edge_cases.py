"""Hand-worked cases from the report definitions, on tiny invented tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from builders import application, candidate, interview, job, offer, placement, tables, ts

from staffwise.operators import delivery, pipeline, quality, recruiting, sales, scorecards


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def as_of(text):
    return ts(text)


@pytest.mark.parametrize(
    "created,at,bucket",
    [
        ("2024-06-01 00:00", "2024-06-08 00:00", "8-14 days"),  # exactly 7 days old
        ("2024-06-01 00:00", "2024-06-07 23:59", "0-7 days"),
        ("2024-02-01 00:00", "2024-03-01 00:00", "31-60 days"),  # 29 calendar days, one month
        ("2024-07-01 00:00", "2024-08-30 00:00", "31-60 days"),  # 60 days, one month 29 days
        ("2024-07-01 00:00", "2024-08-31 00:00", "60+ days"),
        ("2024-09-01 12:00", "2024-09-01 00:00", "0-7 days"),  # created after as_of
        ("2024-01-31 18:00", "2024-03-01 06:00", "31-60 days"),  # m=2, d=-31: 30*1 - 31 + 31 = 30
        ("2024-01-31 18:00", "2024-02-29 19:00", "15-30 days"),  # m=1, d=-2: 0 - 2 + 31 = 29
    ],
)
def test_open_job_aging_calendar_age(spark, created, at, bucket):
    t = tables(spark, jobs=[job(1, created=created)])
    assert one(pipeline.open_job_aging(t, as_of=as_of(at))).age_bucket == bucket


def test_open_job_aging_counts_only_exact_open(spark):
    t = tables(spark, jobs=[job(1), job(2, status="OPEN"), job(3, status="open "), job(4, status="on_hold")])
    rows = pipeline.open_job_aging(t, as_of=as_of("2024-01-03 00:00")).collect()
    assert [(r.age_bucket, r.jobs) for r in rows] == [("0-7 days", 1)]


def test_funnel_conversion_ratios_are_not_cumulative(spark):
    apps = [application(1, stage="applied"), application(2, stage="screened"), application(3, stage="screened")]
    r = one(pipeline.funnel_conversion(tables(spark, applications=apps)))
    assert (r.applied, r.screened, r.submitted) == (1, 2, 0)
    assert r.applied_to_screened == 2.0
    assert r.screened_to_submitted == 0.0
    assert r.submitted_to_interview is None and r.offer_to_place is None


def test_funnel_conversion_empty_input(spark):
    r = one(pipeline.funnel_conversion(tables(spark)))
    assert (r.applied, r.placed, r.applied_to_screened) == (0, 0, None)


def test_time_to_fill_uses_utc_calendar_dates(spark):
    t = tables(
        spark,
        jobs=[job(1, created="2024-01-01 23:59")],
        applications=[application(1)],
        placements=[placement(1, 1, start="2024-01-02")],
    )
    assert one(pipeline.time_to_fill(t)).days_to_fill == 1


def test_offer_acceptance_rate_no_offers_is_null(spark):
    assert one(pipeline.offer_acceptance_rate(tables(spark))).acceptance_rate is None


def test_weekly_weeks_start_on_monday(spark):
    t = tables(spark, placements=[placement(1, 1, start="2024-01-07"), placement(2, 1, start="2025-01-01")])
    weeks = [r.week for r in pipeline.weekly_placement_trend(t).collect()]
    assert weeks == [datetime(2024, 1, 1), datetime(2024, 12, 30)] or weeks == [
        datetime(2024, 1, 1, tzinfo=timezone.utc),
        datetime(2024, 12, 30, tzinfo=timezone.utc),
    ]


def test_source_conversion_counts_candidates_who_never_applied(spark):
    t = tables(
        spark,
        candidates=[candidate(1), candidate(2)],
        applications=[application(1, candidate_id=1)],
        offers=[offer(1, 1), offer(2, 1)],
        placements=[placement(1, 1)],
    )
    r = one(recruiting.source_conversion(t))
    assert (r.candidates_total, r.placements, r.placement_rate_per_candidate) == (2, 1, 0.5)


def test_interview_rates(spark):
    rows = [interview(1, 1, "pass"), interview(2, 1, "fail"), interview(3, 1, "no_show"), interview(4, 1, "pending")]
    t = tables(spark, interviews=rows)
    assert one(recruiting.interview_no_show_rate(t)).no_show_rate == 0.25
    assert one(recruiting.interview_pass_rate(t)).pass_rate_completed == 0.3333


def test_rejection_reasons_null_reason_is_a_group(spark):
    t = tables(spark, applications=[application(1, stage="rejected", rejected="2024-01-03 00:00")])
    r = one(recruiting.rejection_reasons(t))
    assert (r.rejection_reason, r.occurrences) == (None, 1)


def test_time_to_first_interview_mean_and_median(spark):
    apps = [application(i, applied="2024-01-01 10:00") for i in range(1, 5)]
    ivs = [
        interview(1, 1, at="2024-01-02 09:00"),
        interview(2, 2, at="2024-01-03 09:00"),
        interview(3, 3, at="2024-01-05 09:00"),
        interview(4, 4, at="2024-01-11 09:00"),
        interview(5, 4, at="2024-01-20 09:00"),  # a later interview does not count
    ]
    r = one(recruiting.time_to_first_interview(tables(spark, applications=apps, interviews=ivs)))
    assert (r.avg_days_to_first_interview, r.median_days_to_first_interview) == (4.25, 3.0)


def test_fill_rate_rounds_exactly(spark):
    jobs = [job(i) for i in range(1, 801)]
    apps = [application(i, job_id=1) for i in range(1, 58)]
    places = [placement(i, i) for i in range(1, 58)]
    r = one(sales.fill_rate_by_client(tables(spark, jobs=jobs, applications=apps, placements=places)))
    assert (r.jobs_opened, r.placements, r.fill_rate) == (800, 57, 0.0713)


def test_fill_rate_client_without_placements_gets_zero(spark):
    t = tables(
        spark,
        jobs=[job(1, client="A"), job(2, client="B")],
        applications=[application(1, job_id=1), application(2, job_id=1)],
        placements=[placement(1, 1), placement(2, 2)],
    )
    got = {r.client_name: r.fill_rate for r in sales.fill_rate_by_client(t).collect()}
    assert got == {"A": 2.0, "B": 0.0}


def test_active_billing_inactive_client_sorts_first(spark):
    t = tables(
        spark,
        jobs=[job(1, client="A"), job(2, client="B")],
        applications=[application(1, job_id=1), application(2, job_id=2)],
        placements=[placement(1, 1, status="ended", end="2024-03-01"), placement(2, 2, bill=90)],
    )
    rows = sales.active_billing_by_client(t).collect()
    assert (rows[0].client_name, rows[0].active_placements, rows[0].sum_bill_rates_active, rows[0].avg_bill_rate_active) == (
        "A",
        0,
        None,
        None,
    )
    assert (rows[1].client_name, rows[1].sum_bill_rates_active) == ("B", 90.0)


def test_margin_pct_is_a_mean_of_ratios_and_skips_zero_bills(spark):
    t = tables(
        spark,
        jobs=[job(1)],
        applications=[application(i) for i in range(1, 4)],
        placements=[placement(1, 1, pay=50, bill=100), placement(2, 2, pay=9, bill=10), placement(3, 3, pay=0, bill=0)],
    )
    r = one(sales.margin_pct_by_client(t))
    assert (r.placements, r.avg_margin_pct) == (3, 0.3)


def test_stuck_jobs_threshold_is_strict(spark):
    t = tables(
        spark,
        jobs=[job(1, created="2024-12-02 00:00"), job(2, created="2024-12-01 23:59")],
    )
    r = one(sales.stuck_jobs_by_client(t, as_of=as_of("2025-01-01 00:00")))
    assert (r.open_jobs_30d_plus, r.open_jobs_30d_plus_no_placement) == (1, 1)


def test_early_termination_counts_negative_and_boundary(spark):
    t = tables(
        spark,
        placements=[
            placement(1, 1, start="2024-01-01", end="2024-01-01"),
            placement(2, 1, start="2024-01-01", end="2024-01-31"),
            placement(3, 1, start="2024-01-01", end="2024-02-01"),
            placement(4, 1, start="2024-01-01"),
        ],
    )
    assert one(delivery.early_termination_rate(t)).early_termination_rate == pytest.approx(2 / 3)


def test_margin_metrics_rounds_the_exact_mean(spark):
    places = [placement(i, i, pay=0, bill="0.01") for i in range(10_000)] + [
        placement(10_000 + i, i, pay=0, bill=0) for i in range(10_001)
    ]
    r = one(delivery.margin_metrics(tables(spark, placements=places)))
    assert r.avg_margin_dollars == 0.0


def test_negative_margin_is_positive_excess(spark):
    r = one(quality.dq_negative_margin(tables(spark, placements=[placement(1, 1, pay=60, bill=50)])))
    assert float(r.negative_margin) == 10.0


def test_filled_job_with_one_placed_application_is_not_reported(spark):
    t = tables(
        spark,
        jobs=[job(1, status="filled"), job(2, status="filled"), job(3, status="filled ")],
        applications=[application(1, job_id=1), application(2, job_id=1)],
        placements=[placement(1, 2)],
    )
    assert [r.job_id for r in quality.dq_filled_job_without_placement(t).collect()] == [2]


def test_offer_without_passed_interview_skips_declined(spark):
    t = tables(spark, offers=[offer(1, 1, result="declined"), offer(2, 2, result="pending")])
    assert [r.offer_id for r in quality.dq_offer_without_passed_interview(t).collect()] == [2]


def test_stale_pending_interview_boundary(spark):
    t = tables(spark, interviews=[interview(1, 1, "pending", at="2024-12-25 00:00"), interview(2, 1, "pending", at="2024-12-24 23:59")])
    assert [r.interview_id for r in quality.dq_stale_pending_interviews(t).collect()] == [2]


def test_repeated_rows_count_once(spark):
    p = placement(1, 1)
    t = tables(spark, jobs=[job(1)], applications=[application(1), application(1)], placements=[p, p])
    assert one(delivery.active_placements(t)).active_placements == 1
    assert one(sales.fill_count_by_client(t)).placements == 1
    assert one(scorecards.job_activity_summary(t)).applications == 1


def test_unattributed_placements_count_for_nobody(spark):
    t = tables(
        spark,
        jobs=[job(1)],
        applications=[application(1, job_id=1), application(2, job_id=99), application(3, job_id=None)],
        placements=[placement(1, 1), placement(2, 2), placement(3, 3), placement(4, 404)],
    )
    assert one(delivery.active_placements(t)).active_placements == 4
    assert [(r.client_name, r.active_placements) for r in delivery.active_placements_by_client(t).collect()] == [("Acme", 1)]
