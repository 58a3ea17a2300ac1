"""Pipeline reports: job status, open-job aging, the application funnel, time to fill, offers,
placement status, margins and weekly starts.

Category text is grouped exactly as stored, so 'OPEN' and 'open ' form their own groups; a NULL is
a group of its own. Counts are of distinct ids: repeated deliveries count once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.measures import (
    calendar_age_days,
    count_where,
    days_between,
    instant,
    margin,
    margin_pct,
    mean_of,
    ratio,
    utc_date,
    utc_day_number,
    week_start,
)
from staffwise.model import DEFAULT_AS_OF, STAGES
from staffwise.plans.facts import join_jobs, jobs_of, placements_with_job, unique_rows
from staffwise.sources.tables import Tables, reads_tables

FUNNEL = STAGES[:6]


@reads_tables
def job_count_by_status(t: Tables) -> DataFrame:
    """Openings per stored status, most common first. Job ids are unique in storage."""
    return (
        t.jobs.groupBy("status")
        .agg(F.count("*").alias("job_count"))
        .orderBy(F.desc("job_count"), F.asc_nulls_last("status"))
    )


JOB_COUNT_BY_STATUS_SQL = """
SELECT status, count(DISTINCT job_id) AS job_count FROM jobs GROUP BY status
"""

AGE_BUCKETS = ((7, "0-7 days"), (14, "8-14 days"), (30, "15-30 days"), (60, "31-60 days"))


@reads_tables
def open_job_aging(t: Tables, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open jobs bucketed by calendar age at `as_of` (a month counts 30 days); empty buckets omitted.

    Bounds are strict: a job exactly 7 days old is in '8-14 days'. A job created after `as_of` is in
    the first bucket. Buckets sort as text, so '8-14 days' comes last.
    """
    age = calendar_age_days("created_at", as_of)
    bucket = F.when(F.col("created_at") > instant(as_of), AGE_BUCKETS[0][1])
    for bound, label in AGE_BUCKETS:
        bucket = bucket.when(age < bound, label)
    bucket = bucket.otherwise("60+ days")
    return (
        t.jobs.where(F.col("status") == "open")
        .select("job_id", bucket.alias("age_bucket"))
        .groupBy("age_bucket")
        .agg(F.count("*").alias("jobs"))
        .orderBy("age_bucket")
    )


OPEN_JOB_AGING_SQL = """
WITH j AS (
  SELECT DISTINCT job_id, created_at AT TIME ZONE 'UTC' AS c, TIMESTAMP '2025-01-01 00:00:00' AS a
  FROM jobs WHERE status = 'open'
), parts AS (
  SELECT job_id, c, a,
         12 * (year(a) - year(c)) + month(a) - month(c) AS m,
         day(a) - day(c) - CASE WHEN CAST(a AS TIME) < CAST(c AS TIME) THEN 1 ELSE 0 END AS d,
         day(last_day(CAST(c AS DATE))) AS mdays
  FROM j
), aged AS (
  SELECT job_id, c, a, CASE WHEN d >= 0 THEN 30 * m + d ELSE 30 * (m - 1) + d + mdays END AS age FROM parts
)
SELECT CASE WHEN c > a THEN '0-7 days' WHEN age < 7 THEN '0-7 days' WHEN age < 14 THEN '8-14 days'
            WHEN age < 30 THEN '15-30 days' WHEN age < 60 THEN '31-60 days' ELSE '60+ days' END AS age_bucket,
       count(*) AS jobs
FROM aged GROUP BY 1
"""


@reads_tables
def funnel_counts(t: Tables) -> DataFrame:
    """Applications per current stage; read largest first, it is also the drop-off report."""
    return (
        unique_rows(t.applications, "application_id", "stage", done=t.deduplicated)
        .groupBy("stage")
        .agg(F.count("*").alias("applications"))
        .orderBy(F.desc("applications"), F.asc_nulls_last("stage"))
    )


FUNNEL_COUNTS_SQL = """
SELECT stage, count(DISTINCT application_id) AS applications FROM applications GROUP BY stage
"""


@reads_tables
def funnel_conversion(t: Tables) -> DataFrame:
    """Six stage counts in one pass and each divided by the stage before.

    Stages are current, not cumulative, so a ratio can exceed 1. Empty input gives zeros and NULL
    ratios.
    """
    apps = unique_rows(t.applications, "application_id", "stage", done=t.deduplicated)
    counts = apps.agg(*[count_where(F.col("stage") == s).alias(s) for s in FUNNEL])
    names = ["applied_to_screened", "screened_to_submitted", "submitted_to_interview", "interview_to_offer", "offer_to_place"]
    return counts.select(
        *FUNNEL, *[ratio(F.col(b), F.col(a)).alias(n) for n, a, b in zip(names, FUNNEL, FUNNEL[1:])]
    )


FUNNEL_CONVERSION_SQL = """
WITH c AS (
  SELECT count(DISTINCT application_id) FILTER (WHERE stage = 'applied') AS applied,
         count(DISTINCT application_id) FILTER (WHERE stage = 'screened') AS screened,
         count(DISTINCT application_id) FILTER (WHERE stage = 'submitted') AS submitted,
         count(DISTINCT application_id) FILTER (WHERE stage = 'interviewing') AS interviewing,
         count(DISTINCT application_id) FILTER (WHERE stage = 'offered') AS offered,
         count(DISTINCT application_id) FILTER (WHERE stage = 'placed') AS placed
  FROM applications
)
SELECT applied, screened, submitted, interviewing, offered, placed,
       screened::DOUBLE / NULLIF(applied, 0) AS applied_to_screened,
       submitted::DOUBLE / NULLIF(screened, 0) AS screened_to_submitted,
       interviewing::DOUBLE / NULLIF(submitted, 0) AS submitted_to_interview,
       offered::DOUBLE / NULLIF(interviewing, 0) AS interview_to_offer,
       placed::DOUBLE / NULLIF(offered, 0) AS offer_to_place
FROM c
"""


@reads_tables
def time_to_fill(t: Tables) -> DataFrame:
    """Every attributed placement with days from its job's opening date (UTC) to its start.

    Row-level, so the join to `jobs` splits off hot jobs (`join_jobs`).
    """
    facts = join_jobs(placements_with_job(t, "start_date"), t, "client_name", "job_title", "created_at")
    return facts.select(
        "placement_id",
        "job_id",
        "client_name",
        "job_title",
        "start_date",
        "created_at",
        days_between("start_date", utc_date("created_at")).alias("days_to_fill"),
    ).orderBy("days_to_fill", "placement_id")


TIME_TO_FILL_SQL = """
WITH p AS (SELECT DISTINCT placement_id, application_id, start_date FROM placements),
     a AS (SELECT DISTINCT application_id, job_id FROM applications)
SELECT p.placement_id, j.job_id, j.client_name, j.job_title, p.start_date, j.created_at,
       CAST(p.start_date - CAST(j.created_at AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_to_fill
FROM p JOIN a ON p.application_id = a.application_id JOIN jobs j ON a.job_id = j.job_id
"""


def fill_days_per_job(t: Tables) -> DataFrame:
    """Per job: attributed placements and the sum of their days to fill.

    Start dates are summed per job before the join to `jobs`, so the hot job is reduced map-side:
    sum(start - opened) = sum(start) - n * opened.
    """
    per_job = (
        placements_with_job(t, "start_date")
        .groupBy("job_id")
        .agg(F.count("*").alias("n"), F.sum(F.unix_date("start_date").cast("long")).alias("start_days"))
    )
    return per_job.join(jobs_of(t, "created_at"), "job_id").select(
        "job_id", "n", (F.col("start_days") - F.col("n") * utc_day_number("created_at")).alias("fill_days")
    )


@reads_tables
def avg_time_to_fill(t: Tables) -> DataFrame:
    """Mean days from job opening to placement start over all attributed placements, unrounded."""
    per_job = fill_days_per_job(t)
    return per_job.agg(mean_of(F.sum("fill_days"), F.sum("n"), scale=0).alias("avg_days_to_fill"))


AVG_TIME_TO_FILL_SQL = """
WITH p AS (SELECT DISTINCT placement_id, application_id, start_date FROM placements),
     a AS (SELECT DISTINCT application_id, job_id FROM applications)
SELECT sum(p.start_date - CAST(j.created_at AT TIME ZONE 'UTC' AS DATE))::DOUBLE / NULLIF(count(*), 0) AS avg_days_to_fill
FROM p JOIN a ON p.application_id = a.application_id JOIN jobs j ON a.job_id = j.job_id
"""


@reads_tables
def offer_acceptance_rate(t: Tables) -> DataFrame:
    """Accepted offers over all offers (pending, rescinded and odd results included), unrounded.

    Offer ids are unique in storage, so rows are offers.
    """
    return t.offers.agg(ratio(count_where(F.col("result") == "accepted"), F.count("*")).alias("acceptance_rate"))


OFFER_ACCEPTANCE_RATE_SQL = """
SELECT (count(DISTINCT offer_id) FILTER (WHERE result = 'accepted'))::DOUBLE / NULLIF(count(DISTINCT offer_id), 0)
       AS acceptance_rate
FROM offers
"""


@reads_tables
def placements_by_status(t: Tables) -> DataFrame:
    """Placements in every stored status (not only active), most common first."""
    return (
        unique_rows(t.placements, "placement_id", "status", done=t.deduplicated)
        .groupBy("status")
        .agg(F.count("*").alias("placements"))
        .orderBy(F.desc("placements"), F.asc_nulls_last("status"))
    )


PLACEMENTS_BY_STATUS_SQL = """
SELECT status, count(DISTINCT placement_id) AS placements FROM placements GROUP BY status
"""


def margin_means(places_dollars: int | None, places_pct: int | None) -> list:
    """Aggregates: exact mean margin in dollars, and mean margin fraction over non-zero bill rates."""
    m = margin()
    return [
        mean_of(F.sum(m), F.count(m), places_dollars),
        mean_of(F.sum(margin_pct()), F.count(margin_pct()), places_pct, scale=None),
    ]


@reads_tables
def avg_placement_margin(t: Tables) -> DataFrame:
    """Mean hourly margin and mean per-placement margin fraction, unrounded.

    A zero bill rate leaves the fraction's mean instead of failing it.
    """
    p = unique_rows(t.placements, "placement_id", "bill_rate", "pay_rate", done=t.deduplicated)
    dollars, pct = margin_means(None, None)
    return p.agg(dollars.alias("avg_margin"), pct.alias("avg_margin_pct"))


AVG_PLACEMENT_MARGIN_SQL = """
WITH p AS (SELECT DISTINCT placement_id, bill_rate, pay_rate FROM placements)
SELECT sum(CAST((bill_rate - pay_rate) * 100 AS BIGINT))::DOUBLE / 100 / NULLIF(count(bill_rate - pay_rate), 0) AS avg_margin,
       avg((bill_rate - pay_rate)::DOUBLE / NULLIF(bill_rate, 0)::DOUBLE) AS avg_margin_pct
FROM p
"""


@reads_tables
def weekly_placement_trend(t: Tables) -> DataFrame:
    """Placement starts per ISO week (Monday 00:00 UTC), weeks without starts omitted."""
    return (
        unique_rows(t.placements, "placement_id", "start_date", done=t.deduplicated)
        .where(F.col("start_date").isNotNull())
        .groupBy(week_start("start_date").alias("week"))
        .agg(F.count("*").alias("placements"))
        .orderBy("week")
    )


WEEKLY_PLACEMENT_TREND_SQL = """
SELECT CAST(date_trunc('week', start_date) AS TIMESTAMP) AS week, count(DISTINCT placement_id) AS placements
FROM placements WHERE start_date IS NOT NULL GROUP BY 1
"""



@reads_tables
def placement_status_counts(t: Tables) -> DataFrame:
    """Placements in every status with the count named `count` (the pipeline report's spelling)."""
    return placements_by_status(t).withColumnRenamed("placements", "count")


PLACEMENT_STATUS_COUNTS_SQL = """
SELECT status, count(DISTINCT placement_id) AS "count" FROM placements GROUP BY status
"""
