"""Forecasts, past funnels, journeys, overlaps, unusual rates and subtotals on tables small enough to work out by hand.

All rows are invented for the tests.
"""

from __future__ import annotations

import pytest
from builders import application, d, interview, job, offer, placement, tables, ts
from oracle import rows_of_spark

from staffwise.operators import anomalies, cubes, forecast, history


def naive(text: str):
    return ts(text).replace(tzinfo=None)


# Mondays: 2024-01-01, 08, 15, 22, 29. Two past applications wait at 'applied'; one of them starts in its second week.
PAST = [application(1, applied="2024-01-02 00:00"), application(2, applied="2024-01-03 00:00"), application(2, applied="2024-01-03 00:00")]
OPEN = [application(10 + i, applied="2024-01-24 00:00") for i in range(3)]


def test_forecast_learns_from_weeks_that_are_over(spark):
    t = tables(spark, applications=PAST + OPEN, placements=[placement(1, 1, start="2024-01-17")])
    rows = rows_of_spark(forecast.pipeline_forecast(t, ts("2024-01-31 12:00"), weeks=3))
    # Three wait for 0 weeks; of two that once did, none started in the first week and one in the second.
    # Application 2 has waited 3 weeks, which nobody had before.
    assert rows == [(naive("2024-01-29 00:00"), 0.0, 0), (naive("2024-02-05 00:00"), 1.5, 0), (naive("2024-02-12 00:00"), 0.0, 0)]


def test_later_events_only_change_what_happened(spark):
    later = {
        "placements": [placement(1, 1, start="2024-01-17"), placement(2, 10, start="2024-01-29"), placement(3, 11, start="2024-02-11"), placement(4, 2, start="2024-03-01")],
        "interviews": [interview(1, 12, at="2024-01-29 00:00")],
    }
    found = rows_of_spark(forecast.pipeline_forecast(tables(spark, applications=PAST + OPEN, **later), ts("2024-01-29 00:00"), weeks=2))
    assert found == [(naive("2024-01-29 00:00"), 0.0, 1), (naive("2024-02-05 00:00"), 1.5, 1)]


def test_forecast_of_empty_tables(spark):
    assert [r[1:] for r in rows_of_spark(forecast.pipeline_forecast(tables(spark), weeks=2))] == [(0.0, 0), (0.0, 0)]


def test_stage_as_of_follows_the_list_and_not_the_dates(spark):
    t = tables(
        spark,
        jobs=[job(1, "A")],
        applications=[application(1, applied="2024-01-01 00:00"), application(1, applied="2024-01-01 00:00"), application(2, job_id=9, applied="2024-01-10 00:00", rejected="2024-01-12 00:00")],
        interviews=[interview(1, 1, at="2024-01-16 00:00"), interview(2, 1, at="2024-01-20 00:00")],
        offers=[offer(1, 1, at="2024-01-09 00:00"), offer(2, 77)],
    )
    found = sorted(rows_of_spark(history.stage_as_of(t, ts("2024-01-24 00:00"))), key=str)
    weeks = [naive(f"2024-01-{day} 00:00") for day in ("08", "15", "22")]
    want = [(weeks[0], "A", "applied", 1)] + [(w, "A", "offered", 1) for w in weeks[1:]] + [(w, None, "rejected", 1) for w in weeks[1:]]
    assert found == sorted(want, key=str)


def test_journey_paths(spark):
    t = tables(
        spark,
        applications=[application(i, applied="2024-01-05 10:00") for i in (1, 2, 2)] + [application(3, rejected="2024-01-05 10:00")],
        interviews=[interview(i, a, "pass", at="2024-01-05 10:00") for i, a in ((1, 1), (2, 2), (2, 2))] + [interview(5, 88), interview(6, 3, None, at="2024-01-01 00:00")],
        placements=[placement(1, 1, start="2024-01-09"), placement(2, 2, start="2024-01-10"), placement(2, 2, start="2024-01-10")],
    )
    assert sorted(rows_of_spark(history.journey_paths(t))) == [
        ("applied > interview pass > placement", 2, 4.5),
        ("interview > applied > rejected", 1, 4.0),
    ]


def test_quiet_applications(spark):
    rows = [application(1), application(2, applied="2024-01-18 00:00"), application(3, stage="rejected"), application(4, None, None), application(5), application(6)]
    t = tables(spark, applications=rows + rows[:1], interviews=[interview(1, 5, at="2024-03-01 00:00")], offers=[offer(1, 6, at="2024-01-17 23:59")])
    quiet = history.quiet_applications(t, ts("2024-02-01 00:00"), 14)
    assert sorted((r.application_id, str(r.last_event_at)[:10]) for r in quiet.collect()) == [(1, "2024-01-02"), (4, "2024-01-02"), (6, "2024-01-17")]


def test_overlapping_placements(spark):
    applications = [application(i, candidate_id=c) for i, c in ((1, 7), (2, 7), (3, 7), (4, None), (5, 8))]
    rows = [
        placement(1, 1, "2024-01-01", "2024-01-31"), placement(1, 1, "2024-01-01", "2024-01-31"),
        placement(2, 2, "2024-01-31", "2024-02-10"), placement(3, 3, "2024-02-05"), placement(4, 3, "2024-03-01", "2024-02-01"),
        placement(5, 4), placement(6, 4), placement(7, 5), placement(8, 99),
    ]
    found = sorted(rows_of_spark(anomalies.overlapping_placements(tables(spark, applications=applications, placements=rows))))
    assert [(r[0], r[1], r[5], r[6]) for r in found] == [(1, 7, 1, d("2024-01-31")), (2, 7, 2, d("2024-01-31")), (3, 7, 1, d("2024-02-05"))]


def test_rate_outliers(spark):
    # Usual rate 52.5, distances 2.5, 2.5, 7.5 and 547.5, spread 5; the other title always has one rate.
    jobs = [job(i, bill=bill) for i, bill in enumerate((50, 55, 45, 600), 1)] + [job(i, bill=bill, title="Other") for i, bill in enumerate((10, 10, 10, 12, 13, None), 11)]
    jobs += [job(21, bill=1, title="Rare"), job(22, bill=99, title="Rare")]
    found = sorted(rows_of_spark(anomalies.rate_outliers(tables(spark, jobs=jobs))))
    assert [r[:2] + r[2:4] + r[4:] for r in found] == [("jobs", "bill_rate", 4, "Engineer", 600.0, 52.5, 5.0), ("jobs", "bill_rate", 15, "Other", 13.0, 10.0, 0.0)]


def test_placement_cube_counts_a_consultant_once_in_each_total(spark):
    applications = [application(1, 1, 7), application(2, 2, 7), application(3, 1, None)]
    rows = [placement(1, 1, "2024-01-05"), placement(1, 1, "2024-01-05"), placement(2, 2, "2024-01-20", bill=0), placement(3, 3, "2024-01-31"), placement(4, 9)]
    found = rows_of_spark(cubes.placement_cube(tables(spark, jobs=[job(1, "A"), job(2, "B", job_type="perm")], applications=applications, placements=rows)))
    cube = {r[:3]: r[3:] for r in found}
    assert len(cube) == len(found) == 14
    assert cube[None, None, None] == (3, 1, 10.0, 0.375)
    assert cube["A", None, None] == (2, 1, 60.0, 0.375) and cube["B", "perm", naive("2024-01-01 00:00")] == (1, 1, -50.0, None)


@pytest.mark.parametrize("report", [history.stage_as_of, history.journey_paths, anomalies.overlapping_placements, anomalies.rate_outliers, cubes.placement_cube])
def test_empty_tables_give_no_rows(spark, report):
    assert report(tables(spark)).count() == 0
