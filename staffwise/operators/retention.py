"""How many placements run at a time, and how long they last."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffwise.functions import sql_text as sql
from staffwise.functions.measures import count_where, days_between, instant, margin, utc_date, week_start
from staffwise.model import DEFAULT_AS_OF
from staffwise.plans.facts import jobs_of, placements_with_job
from staffwise.sources.tables import Tables, reads_tables


@reads_tables
def weekly_headcount_by_client(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per client and week, the placements running on that Monday, with their hourly billing and margin.

    A placement adds to its client's totals on its first Monday and takes off again after its last. The
    totals are then carried over the weeks in between, so the work grows with changes and output rows,
    not with the weeks of every placement.
    """
    start, today = F.col("start_date"), utc_date(instant(as_of))
    first = F.date_add(start, F.pmod(F.lit(2) - F.dayofweek(start), F.lit(7)))
    final = F.least(F.coalesce("end_date", today), today)
    last = F.date_sub(final, F.pmod(F.dayofweek(final) + 5, F.lit(7)))
    rows = placements_with_job(t, "start_date", "end_date", "bill_rate", "pay_rate")
    rows = rows.select("job_id", "bill_rate", margin().alias("margin"), first.alias("first"), last.alias("last")).where("first <= last")
    changes = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("sign")), F.struct(F.date_add("last", 7).alias("day"), F.lit(-1).alias("sign"))))
    changed = rows.select("job_id", "bill_rate", "margin", changes.alias("change")).select("job_id", "bill_rate", "margin", "change.*")
    sums = {"placements": "sign", "bill_rate_sum": "bill_rate * sign", "margin_sum": "margin * sign"}
    per_job = changed.groupBy("job_id", "day").agg(*[F.sum(F.expr(e)).alias(c) for c, e in sums.items()])
    per_client = per_job.join(jobs_of(t, "client_name"), "job_id").groupBy("client_name", "day").agg(*[F.sum(c).alias(c) for c in sums])
    by_day = Window.partitionBy("client_name").orderBy("day")
    running = per_client.select(
        "client_name", "day", F.lead("day").over(by_day).alias("next"), *[F.sum(c).over(by_day).alias(c) for c in sums]
    ).where("placements > 0")
    weeks = F.explode(F.sequence("day", F.date_sub("next", 7), F.expr("INTERVAL 7 DAYS"))).alias("week")
    return running.select("client_name", weeks, *sums).select(
        "client_name",
        week_start("week").alias("week"),
        "placements",
        F.col("bill_rate_sum").cast("double").alias("bill_rate_sum"),
        F.col("margin_sum").cast("double").alias("margin_sum"),
    )


WEEKLY_HEADCOUNT_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE},
w AS (SELECT CAST(x AS DATE) AS monday FROM generate_series(TIMESTAMP '2000-01-03', TIMESTAMP '2025-01-01', INTERVAL 7 DAYS) s(x))
SELECT client_name, CAST(monday AS TIMESTAMP) AS week, count(*) AS placements, CAST(sum(bill_rate) AS DOUBLE) AS bill_rate_sum,
       CAST(sum(bill_rate - pay_rate) AS DOUBLE) AS margin_sum
FROM f JOIN w ON monday BETWEEN start_date AND coalesce(end_date, DATE '2025-01-01') GROUP BY 1, 2
"""


@reads_tables
def placement_survival(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Share of placements still running after each number of days, per job type.

    Placements that haven't ended count as at risk for as long as they have been followed
    (Kaplan-Meier), so recent ones don't make the curve look better or worse than it is.
    """
    today = utc_date(instant(as_of))
    ended = F.coalesce(F.col("end_date") <= today, F.lit(False))
    rows = placements_with_job(t, "start_date", "end_date").where(F.col("start_date") <= today)
    lasted = days_between(F.when(ended, F.col("end_date")).otherwise(today), "start_date")
    per_job = rows.select("job_id", ended.alias("ended"), lasted.alias("days")).where("days >= 0")
    per_job = per_job.groupBy("job_id", "days").agg(F.count("*").alias("followed"), count_where(F.col("ended")).alias("ended"))
    per_type = per_job.join(jobs_of(t, "job_type"), "job_id").groupBy("job_type", "days").agg(F.sum("followed").alias("followed"), F.sum("ended").alias("ended"))
    longest_first = Window.partitionBy("job_type").orderBy(F.desc("days"))
    at_risk = per_type.withColumn("at_risk", F.sum("followed").over(longest_first)).where("ended > 0")
    shortest_first = Window.partitionBy("job_type").orderBy("days")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("job_type", "days", "at_risk", "ended", survival.alias("survival"))


PLACEMENT_SURVIVAL_SQL = f"""
WITH {sql.FACTS_CTE},
x AS (SELECT job_type, coalesce(end_date <= DATE '2025-01-01', false) AS over,
             CASE WHEN end_date <= DATE '2025-01-01' THEN end_date ELSE DATE '2025-01-01' END - start_date AS days
      FROM f WHERE start_date <= DATE '2025-01-01'),
e AS (SELECT job_type, days, count(*) AS ended,
             (SELECT count(*) FROM x y WHERE y.job_type IS NOT DISTINCT FROM x.job_type AND y.days >= x.days) AS at_risk
      FROM x WHERE over AND days >= 0 GROUP BY job_type, days)
SELECT job_type, CAST(days AS INTEGER) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY job_type ORDER BY days) AS survival
FROM e
"""
