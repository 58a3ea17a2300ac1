"""Totals that a dashboard can cut any way."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.measures import DAY_MICROS, margin, margin_pct
from staffwise.plans.facts import applications_by_id, jobs_of, placements_by_application
from staffwise.sources.tables import Tables, reads_tables

DIMENSIONS = ("client_name", "job_type", "month")


@reads_tables
def placement_cube(t: Tables) -> DataFrame:
    """Placements, consultants and margins by client, job type and start month, with all subtotals.

    A null dimension means all of its values. Placements are first summed per job, month and consultant,
    then per consultant in each of the eight groupings; counting these rows tells different consultants
    apart in every subtotal.
    """
    month = F.timestamp_micros(F.unix_date(F.trunc("start_date", "month")).cast("long") * DAY_MICROS)
    sums = {"placements": F.count("*"), "margin_sum": F.sum(margin()), "pct_sum": F.sum(margin_pct()), "pct_n": F.count(margin_pct())}
    added = [F.sum(c).alias(c) for c in sums]
    rows = placements_by_application(t, "start_date", "bill_rate", "pay_rate").join(applications_by_id(t, "job_id", "candidate_id"), "application_id")
    per_job = rows.groupBy("job_id", month.alias("month"), "candidate_id").agg(*[total.alias(c) for c, total in sums.items()])
    per_client = per_job.join(jobs_of(t, "client_name", "job_type"), "job_id").groupBy(*DIMENSIONS, "candidate_id").agg(*added)

    kept = [[*dims, "candidate_id"] for n in range(len(DIMENSIONS) + 1) for dims in combinations(DIMENSIONS, n)]
    grouped = per_client.groupingSets([[F.col(c) for c in dims] for dims in kept], *DIMENSIONS, "candidate_id")
    per_consultant = grouped.agg(F.grouping_id(*DIMENSIONS, "candidate_id").alias("grouping"), *added)
    cube = per_consultant.groupBy("grouping", *DIMENSIONS).agg(F.count("candidate_id").alias("consultants"), *added)
    return cube.select(
        *DIMENSIONS, "placements", "consultants", F.col("margin_sum").cast("double").alias("margin_sum"),
        F.try_divide(F.col("pct_sum").cast("double"), F.col("pct_n")).alias("avg_margin_pct"),
    )


PLACEMENT_CUBE_SQL = """
WITH p AS (SELECT DISTINCT placement_id, application_id, start_date, bill_rate, pay_rate FROM placements),
a AS (SELECT DISTINCT application_id, candidate_id, job_id FROM applications)
SELECT client_name, job_type, CAST(date_trunc('month', start_date) AS TIMESTAMP) AS month, count(*) AS placements,
       count(DISTINCT candidate_id) AS consultants, CAST(sum(p.bill_rate - pay_rate) AS DOUBLE) AS margin_sum,
       avg(CAST(p.bill_rate - pay_rate AS DOUBLE) / nullif(CAST(p.bill_rate AS DOUBLE), 0)) AS avg_margin_pct
FROM p JOIN a USING (application_id) JOIN jobs USING (job_id) GROUP BY CUBE (client_name, job_type, month) HAVING count(*) > 0
"""
