"""Estimates against exact answers computed by brute force over the same tables."""

from __future__ import annotations

import pytest

from oracle import duck
from staffwise.operators import estimates

EXACT_APPLICANTS = """
SELECT j.client_name, count(DISTINCT a.application_id) AS applications, count(DISTINCT a.candidate_id) AS applicants
FROM applications a JOIN jobs j ON a.job_id = j.job_id GROUP BY j.client_name
"""

FILL_DAYS = """
WITH p AS (SELECT DISTINCT placement_id, application_id, start_date FROM placements),
a AS (SELECT DISTINCT application_id, job_id FROM applications)
SELECT j.client_name, p.start_date - CAST(j.created_at AT TIME ZONE 'UTC' AS DATE) AS days
FROM p JOIN a ON p.application_id = a.application_id JOIN jobs j ON a.job_id = j.job_id
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_applicants_within_five_percent(spark, root, folder):
    path = f"{root}/{folder}"
    exact = {r[0]: (r[1], r[2]) for r in duck(path).execute(EXACT_APPLICANTS).fetchall()}
    got = {r.client_name: (r.applications, r.applicants_estimate) for r in estimates.approx_distinct_applicants_by_client(spark, path).collect()}
    assert set(got) == set(exact)
    for client, (apps, est) in got.items():
        assert apps == exact[client][0]
        assert abs(est - exact[client][1]) <= 0.05 * exact[client][1], client


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_median_fill_days_rank_error(spark, root, folder):
    path = f"{root}/{folder}"
    days: dict[str, list[int]] = {}
    for client, d in duck(path).execute(FILL_DAYS).fetchall():
        days.setdefault(client, []).append(int(d))
    got = estimates.approx_median_fill_days_by_client(spark, path).collect()
    assert {r.client_name for r in got} == set(days)
    for r in got:
        values = days[r.client_name]
        n = len(values)
        assert r.placements == n
        smaller = sum(v < r.median_days_estimate for v in values)
        larger = sum(v > r.median_days_estimate for v in values)
        assert r.median_days_estimate in values
        assert smaller <= 0.51 * n and larger <= 0.51 * n, r.client_name
