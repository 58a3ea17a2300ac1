"""Sales reports: demand and fills per client, billing, rates and margins, stuck openings, time to
fill, job mix and title rates.

A client is its exact stored `client_name` text ('X', 'X ' and 'x' are three clients). Placements
count for a client through their application and that application's job; a placement whose
application or job is missing counts for nobody. Per-client figures come from per-job totals
(`staffwise.plans.rollups`), so a hot job or client is reduced before it is shuffled.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import sql_text as sql
from staffwise.functions.measures import as_double, count_where, instant, mean_of, ratio, utc_date
from staffwise.model import DEFAULT_AS_OF
from staffwise.plans.facts import applications_by_id, jobs_of, placements_by_application
from staffwise.plans.rollups import jobs_with_totals_per_client, placement_totals_per_client
from staffwise.sources.tables import Tables, reads_tables


@reads_tables
def jobs_opened_by_client(t: Tables) -> DataFrame:
    """Openings of any status per client; also the check run after a load."""
    return (
        t.jobs.groupBy("client_name")
        .agg(F.count("*").alias("jobs_opened"))
        .orderBy(F.desc("jobs_opened"), F.asc_nulls_last("client_name"))
    )


JOBS_OPENED_BY_CLIENT_SQL = """
SELECT client_name, count(DISTINCT job_id) AS jobs_opened FROM jobs GROUP BY client_name
"""


@reads_tables
def open_jobs_by_client(t: Tables) -> DataFrame:
    """Jobs with status exactly 'open' per client ('on_hold' is not open)."""
    return (
        t.jobs.where(F.col("status") == "open")
        .groupBy("client_name")
        .agg(F.count("*").alias("open_jobs"))
        .orderBy(F.desc("open_jobs"), F.asc_nulls_last("client_name"))
    )


OPEN_JOBS_BY_CLIENT_SQL = """
SELECT client_name, count(DISTINCT job_id) AS open_jobs FROM jobs WHERE status = 'open' GROUP BY client_name
"""


@reads_tables
def fill_count_by_client(t: Tables) -> DataFrame:
    """Distinct attributed placements per client; clients with none are omitted."""
    return (
        placement_totals_per_client(t)
        .select("client_name", F.col("placements").cast("long").alias("placements"))
        .orderBy(F.desc("placements"), F.asc_nulls_last("client_name"))
    )


FILL_COUNT_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT client_name, count(DISTINCT placement_id) AS placements FROM f GROUP BY client_name
"""


@reads_tables
def fill_rate_by_client(t: Tables) -> DataFrame:
    """Placements per opened job for every client (0 when none); the rate can exceed 1."""
    g = jobs_with_totals_per_client(t)
    return g.select(
        "client_name",
        "jobs_opened",
        F.col("placements").cast("long").alias("placements"),
        ratio("placements", "jobs_opened", 4).alias("fill_rate"),
    ).orderBy(F.desc("fill_rate"), F.desc("placements"), F.asc_nulls_last("client_name"))


FILL_RATE_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE},
d AS (SELECT client_name, count(DISTINCT job_id) AS jobs_opened FROM jobs GROUP BY client_name),
s AS (SELECT client_name, count(DISTINCT placement_id) AS placements FROM f GROUP BY client_name)
SELECT d.client_name, d.jobs_opened, coalesce(s.placements, 0) AS placements,
       {sql.rate4("coalesce(s.placements, 0)", "d.jobs_opened")} AS fill_rate
FROM d LEFT JOIN s ON d.client_name IS NOT DISTINCT FROM s.client_name
"""


@reads_tables
def active_billing_by_client(t: Tables) -> DataFrame:
    """Count, sum and mean of active placements' bill rates for each client with any placement.

    A client whose placements are all inactive shows 0 and NULLs, and sorts first (NULL is the
    largest value in a descending sort).
    """
    g = placement_totals_per_client(t)
    return g.select(
        "client_name",
        F.col("active_placements").cast("long").alias("active_placements"),
        as_double(F.col("active_bill_sum"), 2).alias("sum_bill_rates_active"),
        mean_of("active_bill_sum", "active_bill_n", 2).alias("avg_bill_rate_active"),
    ).orderBy(F.desc_nulls_first("sum_bill_rates_active"), F.asc_nulls_last("client_name"))


ACTIVE_BILLING_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT client_name, count(*) FILTER (WHERE status = 'active') AS active_placements,
       {sql.sum_money("CASE WHEN status = 'active' THEN bill_rate END")} AS sum_bill_rates_active,
       {sql.mean_money("CASE WHEN status = 'active' THEN bill_rate END")} AS avg_bill_rate_active
FROM f GROUP BY client_name
"""


def _clients_with_min(t: Tables, min_placements: int) -> DataFrame:
    return placement_totals_per_client(t).where(F.col("placements") >= min_placements)


@reads_tables
def avg_rates_by_client(t: Tables, min_placements: int = 3) -> DataFrame:
    """Mean bill rate, pay rate and margin per client with at least `min_placements` placements."""
    g = _clients_with_min(t, min_placements)
    return g.select(
        "client_name",
        F.col("placements").cast("long").alias("placements"),
        mean_of("bill_sum", "bill_n", 2).alias("avg_bill_rate"),
        mean_of("pay_sum", "pay_n", 2).alias("avg_pay_rate"),
        mean_of("margin_sum", "margin_n", 2).alias("avg_margin"),
    ).orderBy(F.desc_nulls_first("avg_margin"), F.desc_nulls_first("avg_bill_rate"), F.asc_nulls_last("client_name"))


AVG_RATES_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT client_name, count(*) AS placements,
       {sql.mean_money("bill_rate")} AS avg_bill_rate,
       {sql.mean_money("pay_rate")} AS avg_pay_rate,
       {sql.mean_money("bill_rate - pay_rate")} AS avg_margin
FROM f GROUP BY client_name HAVING count(*) >= 3
"""


@reads_tables
def margin_pct_by_client(t: Tables, min_placements: int = 3) -> DataFrame:
    """Mean of per-placement margin fractions (not a ratio of sums) per client with enough placements.

    Zero bill rates count as placements but stay out of the mean.
    """
    g = _clients_with_min(t, min_placements)
    return g.select(
        "client_name",
        F.col("placements").cast("long").alias("placements"),
        mean_of("pct_sum", "pct_n", 4, scale=None).alias("avg_margin_pct"),
    ).orderBy(F.desc_nulls_first("avg_margin_pct"), F.asc_nulls_last("client_name"))


MARGIN_PCT_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT client_name, count(*) AS placements, round(avg({sql.margin_pct()}), 4) AS avg_margin_pct
FROM f GROUP BY client_name HAVING count(*) >= 3
"""


@reads_tables
def stuck_jobs_by_client(t: Tables, as_of: datetime = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Open jobs created more than `days` before `as_of` per client, and how many were never placed.

    A job is placed when any existing placement's application has its job_id. Placed job ids are
    made distinct before the join, so the hot job arrives as a single row.
    """
    old = t.jobs.where((F.col("status") == "open") & (F.col("created_at") < instant(as_of - timedelta(days=days))))
    placed = (
        placements_by_application(t)
        .join(applications_by_id(t, "job_id"), "application_id")
        .select("job_id")
        .distinct()
        .withColumn("placed", F.lit(True))
    )
    g = old.select("job_id", "client_name").join(placed, "job_id", "left").groupBy("client_name").agg(
        F.count("*").alias("open_jobs_30d_plus"),
        count_where(F.col("placed").isNull()).alias("open_jobs_30d_plus_no_placement"),
    )
    return g.orderBy(
        F.desc("open_jobs_30d_plus_no_placement"), F.desc("open_jobs_30d_plus"), F.asc_nulls_last("client_name")
    )


STUCK_JOBS_BY_CLIENT_SQL = """
WITH placed AS (
  SELECT DISTINCT a.job_id FROM placements p JOIN applications a ON p.application_id = a.application_id
), old AS (
  SELECT DISTINCT job_id, client_name FROM jobs
  WHERE status = 'open' AND created_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 30 DAY
)
SELECT old.client_name, count(*) AS open_jobs_30d_plus,
       count(*) FILTER (WHERE placed.job_id IS NULL) AS open_jobs_30d_plus_no_placement
FROM old LEFT JOIN placed ON old.job_id = placed.job_id GROUP BY old.client_name
"""


def fill_days_histogram_per_client(t: Tables) -> DataFrame:
    """(client_name, days_to_fill, n): how many attributed placements took that many days.

    Placements are counted per (job, start date) before the join to `jobs`, so the per-client
    distribution is built from small partial counts; its size is bounded by distinct day values.
    """
    per_job_day = (
        placements_by_application(t, "start_date")
        .join(applications_by_id(t, "job_id"), "application_id")
        .groupBy("job_id", "start_date")
        .agg(F.count("*").alias("n"))
    )
    joined = per_job_day.join(jobs_of(t, "client_name", "created_at"), "job_id")
    days = F.datediff("start_date", utc_date("created_at")).alias("days_to_fill")
    return joined.groupBy("client_name", days).agg(F.sum("n").alias("n"))


@reads_tables
def time_to_fill_by_client(t: Tables, min_placements: int = 3) -> DataFrame:
    """Mean (rounded to 2) and exact median days to fill per client with enough placements."""
    h = fill_days_histogram_per_client(t)
    g = h.groupBy("client_name").agg(
        F.sum("n").alias("placements"),
        F.sum(F.col("days_to_fill") * F.col("n")).alias("total_days"),
        F.percentile("days_to_fill", F.lit(0.5), F.col("n")).alias("median_days_to_fill"),
    )
    return (
        g.where(F.col("placements") >= min_placements)
        .select(
            "client_name",
            F.col("placements").cast("long").alias("placements"),
            mean_of("total_days", "placements", 2, scale=0).alias("avg_days_to_fill"),
            F.col("median_days_to_fill").cast("double").alias("median_days_to_fill"),
        )
        .orderBy(F.asc_nulls_last("avg_days_to_fill"), F.asc_nulls_last("client_name"))
    )


TIME_TO_FILL_BY_CLIENT_SQL = f"""
WITH {sql.FACTS_CTE},
d AS (SELECT client_name, start_date - CAST(job_created_at AT TIME ZONE 'UTC' AS DATE) AS days FROM f)
SELECT client_name, count(*) AS placements, {sql.mean_days("days")} AS avg_days_to_fill,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days_to_fill
FROM d GROUP BY client_name HAVING count(*) >= 3
"""


@reads_tables
def job_type_mix_by_client(t: Tables) -> DataFrame:
    """Job counts (not shares) per client and stored job type."""
    return (
        t.jobs.groupBy("client_name", "job_type")
        .agg(F.count("*").alias("jobs"))
        .orderBy(F.asc_nulls_last("client_name"), F.desc("jobs"), F.asc_nulls_last("job_type"))
    )


JOB_TYPE_MIX_BY_CLIENT_SQL = """
SELECT client_name, job_type, count(DISTINCT job_id) AS jobs FROM jobs GROUP BY client_name, job_type
"""


@reads_tables
def bill_rate_by_job_title(t: Tables, min_jobs: int = 3) -> DataFrame:
    """Mean, minimum and maximum of the job's own bill rate per exact title with enough priced jobs.

    Any job with a rate counts, whatever its type or status, negatives included.
    """
    priced = t.jobs.where(F.col("bill_rate").isNotNull())
    g = priced.groupBy("job_title").agg(
        F.count("*").alias("jobs"),
        F.min("bill_rate").alias("min_bill_rate"),
        F.max("bill_rate").alias("max_bill_rate"),
        F.sum("bill_rate").alias("bill_sum"),
    )
    return (
        g.where(F.col("jobs") >= min_jobs)
        .select(
            "job_title",
            "jobs",
            mean_of("bill_sum", "jobs", 2).alias("avg_bill_rate"),
            as_double(F.col("min_bill_rate"), 2).alias("min_bill_rate"),
            as_double(F.col("max_bill_rate"), 2).alias("max_bill_rate"),
        )
        .orderBy(F.desc_nulls_first("avg_bill_rate"), F.asc_nulls_last("job_title"))
    )


BILL_RATE_BY_JOB_TITLE_SQL = f"""
SELECT job_title, count(*) AS jobs, {sql.mean_money("bill_rate")} AS avg_bill_rate,
       CAST(min(bill_rate) AS DOUBLE) AS min_bill_rate, CAST(max(bill_rate) AS DOUBLE) AS max_bill_rate
FROM (SELECT DISTINCT job_id, job_title, bill_rate FROM jobs WHERE bill_rate IS NOT NULL)
GROUP BY job_title HAVING count(*) >= 3
"""


@reads_tables
def client_funnel_counts(t: Tables) -> DataFrame:
    """Applications per client and current stage: the funnel report split by client.

    Applications with a missing job are left out. Counted per (job, stage) before the join to
    `jobs`, so the hot job reaches it as a handful of rows.
    """
    per_job = applications_by_id(t, "job_id", "stage").groupBy("job_id", "stage").agg(F.count("*").alias("n"))
    g = per_job.join(jobs_of(t, "client_name"), "job_id").groupBy("client_name", "stage").agg(
        F.sum("n").cast("long").alias("applications")
    )
    return g.orderBy(F.asc_nulls_last("client_name"), F.desc("applications"), F.asc_nulls_last("stage"))


CLIENT_FUNNEL_COUNTS_SQL = """
SELECT j.client_name, a.stage, count(DISTINCT a.application_id) AS applications
FROM applications a JOIN jobs j ON a.job_id = j.job_id GROUP BY j.client_name, a.stage
"""


@reads_tables
def client_job_counts(t: Tables) -> DataFrame:
    """The check run after a load: openings per client, the count named `jobs`."""
    return jobs_opened_by_client(t).withColumnRenamed("jobs_opened", "jobs")
