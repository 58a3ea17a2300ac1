"""Alerts from streams: late and repeated rows, alerts withdrawn, and a restart midway."""

from __future__ import annotations

import tempfile

import pytest
from builders import application, d, interview, offer, placement, table, ts

from staffwise.streaming import alerts


@pytest.fixture
def arrive(spark):
    """Deliver rows to a folder of tables; the same call starts or resumes a stream over it."""
    work = tempfile.mkdtemp(prefix="alerts-test-")

    def deliver(stream, more: dict[str, list[dict]], **options):
        for name in ("applications", "interviews", "offers", "placements"):
            table(spark, name, more.get(name, [])).coalesce(1).write.mode("append").parquet(f"{work}/in/{name}.parquet")
        return stream(spark, f"{work}/in", output=f"{work}/out", checkpoint=f"{work}/progress", max_files_per_trigger=1, **options).collect()

    return deliver


def test_a_late_start_withdraws_the_alert(arrive):
    stream = alerts.accepted_without_start_stream
    offers = [offer(1, 1), offer(1, 1), offer(2, 1, at="2024-03-01 00:00"), offer(3, 2), offer(4, 3, "declined"), offer(5, 4, at="2024-12-20 00:00")]
    found = arrive(stream, {"offers": offers, "placements": [placement(1, 2, start="2024-02-10")]})
    assert sorted((r.offer_id, r.due_date, r.started_on) for r in found) == [
        (1, d("2024-02-09"), None), (2, d("2024-03-31"), None), (3, d("2024-02-09"), d("2024-02-10"))
    ]
    # A start for application 1 that is in time for its second offer only, a repeated offer, and one just in time.
    found = arrive(stream, {"offers": offers[:1], "placements": [placement(2, 1, start="2024-02-20"), placement(3, 2, start="2024-02-09")]})
    assert [(r.offer_id, r.started_on) for r in found] == [(1, d("2024-02-20"))]
    # Time alone makes an offer due.
    assert sorted(r.offer_id for r in arrive(stream, {}, as_of=ts("2025-02-01 00:00"))) == [1, 5]


def test_stalled_applications_follow_late_events(arrive):
    stream = alerts.stalled_applications_stream
    first = {
        "applications": [application(1), application(1), application(2, stage="rejected"), application(3, rejected="2024-01-20 00:00")],
        "interviews": [interview(1, 1, at="2024-02-01 10:00"), interview(2, 99)],
    }
    found = {(r.application_id, str(r.silent_since)[:10]): r.resumed_at and str(r.resumed_at)[:10] for r in arrive(stream, first)}
    assert found == {(1, "2024-01-02"): "2024-02-01", (1, "2024-02-01"): None, (3, "2024-01-02"): "2024-01-20"}
    # An offer exactly 14 days after applying, a start that closes the case in time, and a repeated interview.
    late = {"offers": [offer(1, 1, at="2024-01-16 10:00")], "placements": [placement(1, 1, start="2024-02-10")], "interviews": first["interviews"]}
    found = [(r.application_id, str(r.silent_since)[:10], str(r.resumed_at)[:10]) for r in arrive(stream, late)]
    assert sorted(found) == [(1, "2024-01-16", "2024-02-01"), (3, "2024-01-02", "2024-01-20")]
