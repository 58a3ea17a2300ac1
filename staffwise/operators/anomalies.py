"""Findings that need more than one row: placements that overlap, and rates far from what is usual."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.plans.facts import applications_by_id, placements_by_application
from staffwise.sources.tables import Tables, reads_tables

FOREVER = "9999-12-31"


@reads_tables
def overlapping_placements(t: Tables) -> DataFrame:
    """Placements that share a day with another one of the same candidate, with how many others do and the
    first shared day.

    Starts and ends are counted per candidate and day and added up from day to day, so nobody's placements
    are compared with each other. Those that started by a placement's last day, less those that had ended
    before its first, are the ones that overlap it.
    """
    ends = F.coalesce("end_date", F.lit(FOREVER).cast("date"))
    rows = placements_by_application(t, "start_date", "end_date").join(applications_by_id(t, "candidate_id"), "application_id")
    rows = rows.where(F.col("candidate_id").isNotNull() & (F.col("start_date") <= ends)).withColumn("last_date", ends)

    days = rows.select("candidate_id", F.inline(F.expr("array(struct(start_date as day, 1 as starts, 0 as ends), struct(last_date as day, 0 as starts, 1 as ends))")))
    days = days.groupBy("candidate_id", "day").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    forward = Window.partitionBy("candidate_id").orderBy("day")
    backward = Window.partitionBy("candidate_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "candidate_id",
        "day",
        F.sum("starts").over(forward).alias("started"),
        (F.sum("ends").over(forward) - F.col("ends")).alias("ended_before"),
        F.last(F.when(F.col("starts") > 0, F.col("day")), ignorenulls=True).over(backward).alias("next_start"),
    )
    first = days.select("candidate_id", F.col("day").alias("start_date"), "ended_before", "next_start", F.col("started").alias("started_by_first"))
    last = days.select("candidate_id", F.col("day").alias("last_date"), "started")
    met = rows.join(first, ["candidate_id", "start_date"]).join(last, ["candidate_id", "last_date"])
    others = F.col("started") - F.col("ended_before") - 1
    running_at_start = F.col("started_by_first") - F.col("ended_before") > 1
    return met.where(others > 0).select(
        "placement_id", "candidate_id", "application_id", "start_date", "end_date", others.alias("other_placements"),
        F.when(running_at_start, F.col("start_date")).otherwise(F.col("next_start")).alias("first_shared_date"),
    )


OVERLAPPING_PLACEMENTS_SQL = """
WITH p AS (SELECT DISTINCT placement_id, application_id, start_date, end_date FROM placements),
a AS (SELECT DISTINCT application_id, candidate_id FROM applications WHERE candidate_id IS NOT NULL),
r AS (SELECT *, coalesce(end_date, DATE '9999-12-31') AS last FROM p JOIN a USING (application_id) WHERE start_date <= last)
SELECT x.placement_id, x.candidate_id, x.application_id, x.start_date, x.end_date, count(*) AS other_placements,
       min(greatest(x.start_date, y.start_date)) AS first_shared_date
FROM r x JOIN r y ON y.candidate_id = x.candidate_id AND y.placement_id <> x.placement_id AND y.start_date <= x.last AND y.last >= x.start_date
GROUP BY ALL
"""

# Where rates are stored, and the id of their row.
RATES = (("jobs", "bill_rate", "job_id"), ("offers", "offer_rate", "offer_id"), ("placements", "pay_rate", "placement_id"), ("placements", "bill_rate", "placement_id"))


@reads_tables
def rate_outliers(t: Tables, min_rates: int = 3, factor: float = 5, share: float = 0.2) -> DataFrame:
    """Rates far from the usual one of their job title: over `factor` times the usual distance away, and
    over `share` of the usual rate.

    The usual rate is the median of a title's rates in the same column, the usual distance the median of
    their distances from it. Titles with fewer than `min_rates` rates are left out. Equal rates are counted
    per job and then per title, and medians are taken over these counts, so they stay exact and a title or
    job with very many rates is no burden.
    """
    jobs = applications_by_id(t, "job_id")
    sources = {
        "jobs": t.jobs,
        "offers": t.offers.join(jobs, "application_id"),
        "placements": placements_by_application(t, "pay_rate", "bill_rate").join(jobs, "application_id"),
    }
    rates = reduce(
        DataFrame.unionByName,
        [
            sources[table].select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(key).alias("row_key"), "job_id", F.col(column).alias("rate")
            )
            for table, column, key in RATES
        ],
    ).where("rate is not null and job_id is not null")

    group = ["table_name", "column_name", "job_title"]
    per_job = rates.groupBy("table_name", "column_name", "job_id", "rate").agg(F.count("*").alias("n"))
    per_job = per_job.join(t.jobs.select("job_id", "job_title"), "job_id")
    counts = per_job.groupBy(*group, "rate").agg(F.sum("n").alias("n"))
    # Medians in quarters of a cent are whole numbers, so no comparison suffers from rounding.
    usual = counts.groupBy(*group).agg(F.percentile(F.col("rate") * 400, 0.5, F.col("n")).cast("long").alias("usual"), F.sum("n").alias("rates"))
    apart = counts.join(usual.where(F.col("rates") >= min_rates), group).withColumn("apart", F.abs((F.col("rate") * 400).cast("long") - F.col("usual")))
    spread = apart.groupBy(*group).agg(F.percentile("apart", 0.5, F.col("n")).cast("long").alias("spread"))

    def times(number: float, column: str):
        return F.lit(Decimal(str(number))) * F.col(column)

    far = apart.join(spread, group).where((F.col("apart") > times(factor, "spread")) & (F.col("apart") > times(share, "usual")))
    of_job = per_job.drop("n").join(far.select(*group, "rate", "usual", "spread"), [*group, "rate"])
    return rates.join(of_job, ["table_name", "column_name", "job_id", "rate"]).select(
        "table_name", "column_name", "row_key", "job_title", "rate", (F.col("usual") / 400).alias("usual_rate"), (F.col("spread") / 400).alias("spread")
    )


RATE_OUTLIERS_SQL = """
WITH a AS (SELECT DISTINCT application_id, job_id FROM applications),
r AS (SELECT 'jobs' AS table_name, 'bill_rate' AS column_name, job_id AS row_key, job_id, bill_rate AS rate FROM jobs
      UNION ALL SELECT 'offers', 'offer_rate', offer_id, job_id, offer_rate FROM offers JOIN a USING (application_id)
      UNION ALL SELECT DISTINCT 'placements', 'pay_rate', placement_id, job_id, pay_rate FROM placements JOIN a USING (application_id)
      UNION ALL SELECT DISTINCT 'placements', 'bill_rate', placement_id, job_id, bill_rate FROM placements JOIN a USING (application_id)),
x AS (SELECT r.*, job_title, CAST(rate * 100 AS BIGINT) AS cents FROM r JOIN jobs USING (job_id) WHERE rate IS NOT NULL),
u AS (SELECT *, median(cents) OVER w AS usual, count(*) OVER w AS n FROM x WINDOW w AS (PARTITION BY table_name, column_name, job_title)),
s AS (SELECT *, median(abs(cents - usual)) OVER (PARTITION BY table_name, column_name, job_title) AS spread FROM u WHERE n >= 3)
SELECT table_name, column_name, row_key, job_title, rate, usual / 100 AS usual_rate, spread / 100 AS spread
FROM s WHERE abs(cents - usual) > 5 * spread AND 5 * abs(cents - usual) > usual
"""
