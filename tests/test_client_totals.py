"""Totals kept per client follow every kind of change, and no change counts twice."""

from __future__ import annotations

import tempfile

import pytest
from builders import application, job, placement, tables
from oracle import assert_same_rows, rows_of_spark

from staffwise.operators import sync, upkeep
from staffwise.sources.tables import Tables

STORED = {
    "jobs": [job(1, "A"), job(2, "A"), job(3, "B"), job(4, "C"), job(4, "C")],
    "applications": [application(1, 1), application(2, 2), application(3, 3), application(4, 4), application(5, None), application(6, 99)],
    "placements": [
        placement(1, 1), placement(1, 1), placement(2, 2, bill=100), placement(3, 3, status="ended"), placement(4, 4, bill=0),
        placement(5, 5), placement(6, 6), placement(7, 3), placement(8, 77),
    ],
}
# Job 2 moves to B, job 4 goes, and D is new; application 1 moves to job 3 and application 5 finds one.
# Placement 3 becomes active, 7 goes, 8 finds its application and 9 is new.
NEWER = {
    "jobs": [job(1, "A"), job(2, "B"), job(3, "B"), job(5, "D")],
    "applications": [application(1, 3), application(2, 2), application(3, 3), application(4, 4), application(5, 1), application(77, 5)],
    "placements": [
        placement(1, 1), placement(2, 2, bill=100), placement(3, 3), placement(4, 4, bill=0),
        placement(5, 5), placement(6, 6), placement(8, 77), placement(9, 77, pay=10, bill=40), placement(9, 77, pay=10, bill=40),
    ],
}


@pytest.fixture
def store(spark):
    folder = tempfile.mkdtemp(prefix="totals-test-")
    upkeep.write_tables(tables(spark, **STORED), folder)
    return folder


def by_client(df) -> dict:
    return {r.client_name: r for r in df.collect()}


def test_totals_follow_changed_rows(spark, store):
    newer = tables(spark, **NEWER)
    found = by_client(sync.incremental_kpi_refresh(spark, store, newer))
    counts = {client: (r.jobs_opened, r.placements, r.active_placements, r.sum_bill_rates_active) for client, r in found.items()}
    assert counts == {"A": (1, 1, 1, 80.0), "B": (2, 3, 3, 260.0), "D": (1, 2, 2, 120.0)}
    assert found["B"].fill_rate == 1.5 and found["D"].avg_margin == 30.0 and found["D"].avg_margin_pct == (0.375 + 0.75) / 2
    assert_same_rows([tuple(r) for r in found.values()], rows_of_spark(sync.client_report(sync.totals_of(newer))))
    again = by_client(sync.incremental_kpi_refresh(spark, store, newer))
    assert again == found
    back = by_client(sync.incremental_kpi_refresh(spark, store, tables(spark, **STORED)))
    assert_same_rows([tuple(r) for r in back.values()], rows_of_spark(sync.client_report(sync.totals_of(tables(spark, **STORED)))))
    assert back["C"].placements == 1 and back["C"].avg_margin_pct is None


def test_a_run_that_stops_is_repeated_without_harm(spark, store, monkeypatch):
    newer = tables(spark, **NEWER)
    monkeypatch.setattr(sync, "added_up", lambda totals: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        sync.incremental_kpi_refresh(spark, store, newer)
    monkeypatch.undo()
    assert Tables.read(spark, store).jobs.where("job_id = 4").count() == 2
    assert by_client(sync.incremental_kpi_refresh(spark, store, newer))["B"].placements == 3


def test_nothing_stored_and_nothing_left(spark, store):
    assert sync.incremental_kpi_refresh(spark, store, tables(spark)).count() == 0
    assert by_client(sync.incremental_kpi_refresh(spark, store, tables(spark, **NEWER)))["D"].jobs_opened == 1
