"""Text fragments for the DuckDB statements kept beside each report as a definition of its result.

DuckDB divides decimals in floating point, so `round(57/800, 4)` gives 0.0712. These fragments
round exactly with integer arithmetic instead: half away from zero, like the reports.
"""

from __future__ import annotations

# Placements with one row per id, attributed to a job through an existing application.
FACTS_CTE = """
p AS (SELECT DISTINCT * FROM placements),
a AS (SELECT DISTINCT application_id, job_id FROM applications),
f AS (
  SELECT p.*, j.job_id, j.client_name, j.job_type, j.created_at AS job_created_at
  FROM p JOIN a ON p.application_id = a.application_id JOIN jobs j ON a.job_id = j.job_id
)"""


def rate4(n: str, d: str) -> str:
    """n / d of non-negative counts rounded to 4 places; NULL when d is 0."""
    return f"CASE WHEN ({d}) = 0 THEN NULL ELSE ((20000 * ({n}) + ({d})) // (2 * ({d}))) / 10000 END"


def _round_quotient(total: str, n: str, places: int, scale: int) -> str:
    # total / n rounded to `places`, where total is an integer sum in units of 10^-scale.
    k = 10 ** (places - scale) if places >= scale else None
    assert k is not None
    return (
        f"CASE WHEN ({n}) = 0 THEN NULL ELSE "
        f"sign({total}) * ((2 * {k} * abs({total}) + ({n})) // (2 * ({n}))) / {10 ** places} END"
    )


def mean_money(x: str, places: int = 2) -> str:
    """Exact mean of a two-decimal money expression, rounded to `places`."""
    return _round_quotient(f"sum(CAST(({x}) * 100 AS BIGINT))", f"count({x})", places, 2)


def mean_days(x: str, places: int = 2) -> str:
    """Exact mean of an integer expression, rounded to `places`."""
    return _round_quotient(f"sum({x})", f"count({x})", places, 0)


def sum_money(x: str) -> str:
    """Sum of a money expression (exact decimal in DuckDB) as a double."""
    return f"CAST(sum({x}) AS DOUBLE)"


def margin_pct(bill: str = "bill_rate", pay: str = "pay_rate") -> str:
    """Per-row margin fraction; NULL for a zero bill rate."""
    return f"(({bill}) - ({pay}))::DOUBLE / NULLIF(({bill})::DOUBLE, 0)"
