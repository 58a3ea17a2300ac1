"""Delivery reports: active engagements, weekly starts and ends, early terminations, days active,
margins and run rate, and placements by job type.

"Active" means status exactly 'active'; "ended" means end_date is set, whatever the status.
Neither looks at today's date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import sql_text as sql
from staffwise.functions.measures import as_double, count_where, days_between, mean_of, ratio, week_start
from staffwise.operators.pipeline import margin_means, weekly_placement_trend
from staffwise.plans.facts import jobs_of, unique_rows
from staffwise.plans.rollups import has_ended, is_active, placement_totals_per_client, placement_totals_per_job
from staffwise.sources.tables import Tables, reads_tables


def _placements(t: Tables, *cols: str) -> DataFrame:
    return unique_rows(t.placements, "placement_id", *cols, done=t.deduplicated)


@reads_tables
def active_placements(t: Tables) -> DataFrame:
    """Number of placements with status exactly 'active' ('Active' does not count)."""
    return _placements(t, "status").agg(count_where(is_active()).alias("active_placements"))


ACTIVE_PLACEMENTS_SQL = """
SELECT count(DISTINCT placement_id) FILTER (WHERE status = 'active') AS active_placements FROM placements
"""


@reads_tables
def active_placements_by_client(t: Tables) -> DataFrame:
    """Active placements per client; clients with none are omitted."""
    g = placement_totals_per_client(t).where(F.col("active_placements") > 0)
    return g.select("client_name", F.col("active_placements").cast("long").alias("active_placements")).orderBy(
        F.desc("active_placements"), F.asc_nulls_last("client_name")
    )


ACTIVE_PLACEMENTS_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT client_name, count(*) AS active_placements FROM f WHERE status = 'active' GROUP BY client_name
"""


@reads_tables
def weekly_starts(t: Tables) -> DataFrame:
    """Placement starts per ISO week, the count named `starts`."""
    return weekly_placement_trend(t).withColumnRenamed("placements", "starts")


WEEKLY_STARTS_SQL = """
SELECT CAST(date_trunc('week', start_date) AS TIMESTAMP) AS week, count(DISTINCT placement_id) AS starts
FROM placements WHERE start_date IS NOT NULL GROUP BY 1
"""


@reads_tables
def weekly_ends(t: Tables) -> DataFrame:
    """Ended placements per ISO week of their end date (Monday 00:00 UTC), whatever the status."""
    return (
        _placements(t, "end_date")
        .where(has_ended())
        .groupBy(week_start("end_date").alias("week"))
        .agg(F.count("*").alias("ends"))
        .orderBy("week")
    )


WEEKLY_ENDS_SQL = """
SELECT CAST(date_trunc('week', end_date) AS TIMESTAMP) AS week, count(DISTINCT placement_id) AS ends
FROM placements WHERE end_date IS NOT NULL GROUP BY 1
"""


def _early(days: int):
    return count_where(days_between("end_date", "start_date") <= days)


@reads_tables
def early_termination_rate(t: Tables, days: int = 30) -> DataFrame:
    """Share of ended placements that lasted `days` or fewer (negative lengths included), unrounded."""
    ended = t.placements.where(has_ended())
    return unique_rows(ended, "placement_id", "start_date", "end_date", done=t.deduplicated).agg(
        ratio(_early(days), F.count("*")).alias("early_termination_rate")
    )


EARLY_TERMINATION_RATE_SQL = """
WITH e AS (SELECT DISTINCT placement_id, start_date, end_date FROM placements WHERE end_date IS NOT NULL)
SELECT (count(*) FILTER (WHERE end_date - start_date <= 30))::DOUBLE / NULLIF(count(*), 0) AS early_termination_rate
FROM e
"""


@reads_tables
def early_termination_by_client(t: Tables, days: int = 30, min_ended: int = 3) -> DataFrame:
    """Early termination rate per client with at least `min_ended` ended placements."""
    g = placement_totals_per_client(t, early_days=days).where(F.col("ended") >= min_ended)
    return g.select(
        "client_name",
        F.col("ended").cast("long").alias("ended_placements"),
        F.col("early_terms").cast("long").alias("early_terms"),
        ratio("early_terms", "ended", 4).alias("early_term_rate"),
    ).orderBy(F.desc("early_term_rate"), F.desc("early_terms"), F.asc_nulls_last("client_name"))


EARLY_TERMINATION_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE},
g AS (
  SELECT client_name, count(*) AS ended_placements, count(*) FILTER (WHERE end_date - start_date <= 30) AS early_terms
  FROM f WHERE end_date IS NOT NULL GROUP BY client_name
)
SELECT client_name, ended_placements, early_terms, {sql.rate4("early_terms", "ended_placements")} AS early_term_rate
FROM g WHERE ended_placements >= 3
"""


@reads_tables
def avg_days_active(t: Tables) -> DataFrame:
    """Mean length in days of ended placements (same-day end is 0), rounded to 2 places."""
    ended = unique_rows(t.placements.where(has_ended()), "placement_id", "start_date", "end_date", done=t.deduplicated)
    d = days_between("end_date", "start_date")
    return ended.agg(mean_of(F.sum(d), F.count(d), 2, scale=0).alias("avg_days_active"))


AVG_DAYS_ACTIVE_SQL = f"""
WITH e AS (SELECT DISTINCT placement_id, end_date - start_date AS d FROM placements WHERE end_date IS NOT NULL)
SELECT {sql.mean_days("d")} AS avg_days_active FROM e
"""


@reads_tables
def margin_metrics(t: Tables) -> DataFrame:
    """Mean margin in dollars (2 places) and mean margin fraction (4 places) over all placements."""
    p = _placements(t, "bill_rate", "pay_rate")
    dollars, pct = margin_means(2, 4)
    return p.agg(dollars.alias("avg_margin_dollars"), pct.alias("avg_margin_pct"))


MARGIN_METRICS_SQL = f"""
WITH p AS (SELECT DISTINCT placement_id, bill_rate, pay_rate FROM placements)
SELECT {sql.mean_money("bill_rate - pay_rate")} AS avg_margin_dollars, round(avg({sql.margin_pct()}), 4) AS avg_margin_pct
FROM p
"""


@reads_tables
def margin_by_client(t: Tables, min_placements: int = 3) -> DataFrame:
    """Mean margin in dollars and as a fraction per client with enough placements."""
    g = placement_totals_per_client(t).where(F.col("placements") >= min_placements)
    return g.select(
        "client_name",
        F.col("placements").cast("long").alias("placements"),
        mean_of("margin_sum", "margin_n", 2).alias("avg_margin_dollars"),
        mean_of("pct_sum", "pct_n", 4, scale=None).alias("avg_margin_pct"),
    ).orderBy(F.desc_nulls_first("avg_margin_pct"), F.desc_nulls_first("avg_margin_dollars"), F.asc_nulls_last("client_name"))


MARGIN_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT client_name, count(*) AS placements, {sql.mean_money("bill_rate - pay_rate")} AS avg_margin_dollars,
       round(avg({sql.margin_pct()}), 4) AS avg_margin_pct
FROM f GROUP BY client_name HAVING count(*) >= 3
"""


@reads_tables
def active_margin_run_rate(t: Tables) -> DataFrame:
    """Sum and mean hourly margin of active placements per client, with no minimum."""
    g = placement_totals_per_client(t).where(F.col("active_placements") > 0)
    return g.select(
        "client_name",
        F.col("active_placements").cast("long").alias("active_placements"),
        as_double(F.col("active_margin_sum"), 2).alias("active_margin_sum"),
        mean_of("active_margin_sum", "active_margin_n", 2).alias("active_margin_avg"),
    ).orderBy(F.desc_nulls_first("active_margin_sum"), F.asc_nulls_last("client_name"))


ACTIVE_MARGIN_RUN_RATE_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT client_name, count(*) AS active_placements, {sql.sum_money("bill_rate - pay_rate")} AS active_margin_sum,
       {sql.mean_money("bill_rate - pay_rate")} AS active_margin_avg
FROM f WHERE status = 'active' GROUP BY client_name
"""


@reads_tables
def placements_by_job_type(t: Tables) -> DataFrame:
    """Attributed placements of any status per stored job type of the placed job."""
    per_job = placement_totals_per_job(t).select("job_id", "placements")
    g = per_job.join(jobs_of(t, "job_type"), "job_id").groupBy("job_type").agg(
        F.sum("placements").cast("long").alias("placements")
    )
    return g.orderBy(F.desc("placements"), F.asc_nulls_last("job_type"))


PLACEMENTS_BY_JOB_TYPE_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT job_type, count(*) AS placements FROM f GROUP BY job_type
"""
