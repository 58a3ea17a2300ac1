"""Cross-funnel scorecards: per client, per candidate skill, per job, per week, and one headline row.

Child activity (interviews, offers, placements) is first counted per application_id, then rolled up
through applications to jobs or candidates, so no join ever multiplies sibling rows and hot jobs or
candidates are reduced by partial aggregation before their shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions import sql_text as sql
from staffwise.functions.measures import count_where, mean_of, ratio, utc_date, week_start
from staffwise.plans.facts import applications_by_id, jobs_of, per_application_activity, placements_by_application, unique_rows
from staffwise.plans.rollups import jobs_with_totals_per_client
from staffwise.sources.tables import Tables, reads_tables

ACTIVITY = ["interviews", "offers", "accepted_offers", "placements"]


@reads_tables
def client_scorecard(t: Tables) -> DataFrame:
    """One row per stored client: demand, open jobs, fills, fill rate, active count, margin, early ends."""
    g = jobs_with_totals_per_client(t)
    return g.select(
        "client_name",
        "jobs_opened",
        "open_jobs",
        F.col("placements").cast("long").alias("placements"),
        ratio("placements", "jobs_opened", 4).alias("fill_rate"),
        F.col("active_placements").cast("long").alias("active_placements"),
        mean_of("margin_sum", "margin_n", 2).alias("avg_margin_dollars"),
        ratio("early_terms", "ended", 4).alias("early_term_rate"),
    ).orderBy(F.desc("jobs_opened"), F.asc_nulls_last("client_name"))


CLIENT_SCORECARD_SQL = f"""
WITH {sql.FACTS_CTE},
d AS (SELECT client_name, count(DISTINCT job_id) AS jobs_opened, count(DISTINCT job_id) FILTER (WHERE status = 'open') AS open_jobs
      FROM jobs GROUP BY client_name),
s AS (SELECT client_name, count(*) AS placements, count(*) FILTER (WHERE status = 'active') AS active_placements,
             {sql.mean_money("bill_rate - pay_rate")} AS avg_margin_dollars,
             count(*) FILTER (WHERE end_date IS NOT NULL) AS ended,
             count(*) FILTER (WHERE end_date IS NOT NULL AND end_date - start_date <= 30) AS early
      FROM f GROUP BY client_name)
SELECT d.client_name, d.jobs_opened, d.open_jobs, coalesce(s.placements, 0) AS placements,
       {sql.rate4("coalesce(s.placements, 0)", "d.jobs_opened")} AS fill_rate,
       coalesce(s.active_placements, 0) AS active_placements, s.avg_margin_dollars,
       {sql.rate4("s.early", "coalesce(s.ended, 0)")} AS early_term_rate
FROM d LEFT JOIN s ON d.client_name IS NOT DISTINCT FROM s.client_name
"""


def _activity_per_application(t: Tables, key: str) -> DataFrame:
    """Existing applications with `key` and their child counts (0 when none)."""
    apps = applications_by_id(t, key)
    act = per_application_activity(t)
    joined = apps.join(act, "application_id", "left")
    return joined.select(key, "application_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ACTIVITY])


@reads_tables
def skill_scorecard(t: Tables) -> DataFrame:
    """Funnel volumes per candidate primary skill, from candidates through placements."""
    per_cand = (
        _activity_per_application(t, "candidate_id")
        .groupBy("candidate_id")
        .agg(F.count("*").alias("applications"), *[F.sum(c).alias(c) for c in ACTIVITY])
    )
    cands = unique_rows(t.candidates, "candidate_id", "primary_skill", done=t.deduplicated)
    g = cands.join(per_cand, "candidate_id", "left").groupBy("primary_skill").agg(
        F.count("*").alias("candidates"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ["applications", *ACTIVITY]],
    )
    return g.select("primary_skill", "candidates", "applications", "interviews", "offers", "accepted_offers", "placements").orderBy(
        F.desc("candidates"), F.asc_nulls_last("primary_skill")
    )


SKILL_SCORECARD_SQL = """
WITH c AS (SELECT DISTINCT candidate_id, primary_skill FROM candidates),
a AS (SELECT DISTINCT a.application_id, a.candidate_id FROM applications a JOIN c ON a.candidate_id = c.candidate_id),
i AS (SELECT a.candidate_id, count(DISTINCT i.interview_id) AS n FROM interviews i JOIN a ON i.application_id = a.application_id GROUP BY 1),
o AS (SELECT a.candidate_id, count(DISTINCT o.offer_id) AS n, count(DISTINCT o.offer_id) FILTER (WHERE o.result = 'accepted') AS acc
      FROM offers o JOIN a ON o.application_id = a.application_id GROUP BY 1),
p AS (SELECT a.candidate_id, count(DISTINCT p.placement_id) AS n FROM placements p JOIN a ON p.application_id = a.application_id GROUP BY 1),
ap AS (SELECT candidate_id, count(*) AS n FROM a GROUP BY 1)
SELECT c.primary_skill, count(*) AS candidates,
       CAST(coalesce(sum(ap.n), 0) AS BIGINT) AS applications, CAST(coalesce(sum(i.n), 0) AS BIGINT) AS interviews,
       CAST(coalesce(sum(o.n), 0) AS BIGINT) AS offers, CAST(coalesce(sum(o.acc), 0) AS BIGINT) AS accepted_offers,
       CAST(coalesce(sum(p.n), 0) AS BIGINT) AS placements
FROM c LEFT JOIN ap ON c.candidate_id = ap.candidate_id LEFT JOIN i ON c.candidate_id = i.candidate_id
LEFT JOIN o ON c.candidate_id = o.candidate_id LEFT JOIN p ON c.candidate_id = p.candidate_id
GROUP BY c.primary_skill
"""


@reads_tables
def job_activity_summary(t: Tables) -> DataFrame:
    """Per stored job: applications drawn and their interviews, offers, accepted offers, placements.

    Jobs without activity show zeros. The hot job is summed map-side like any other.
    """
    per_job = (
        _activity_per_application(t, "job_id")
        .groupBy("job_id")
        .agg(F.count("*").alias("applications"), *[F.sum(c).alias(c) for c in ACTIVITY])
    )
    jobs = jobs_of(t, "client_name", "status")
    out = jobs.join(per_job, "job_id", "left").select(
        "job_id",
        "client_name",
        "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["applications", *ACTIVITY]],
    )
    return out.select(
        "job_id", "client_name", "status", "applications", "interviews", "offers", "accepted_offers", "placements"
    ).orderBy(F.desc("applications"), "job_id")


JOB_ACTIVITY_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT application_id, job_id FROM applications),
ap AS (SELECT job_id, count(*) AS n FROM a GROUP BY 1),
i AS (SELECT a.job_id, count(DISTINCT i.interview_id) AS n FROM interviews i JOIN a ON i.application_id = a.application_id GROUP BY 1),
o AS (SELECT a.job_id, count(DISTINCT o.offer_id) AS n, count(DISTINCT o.offer_id) FILTER (WHERE o.result = 'accepted') AS acc
      FROM offers o JOIN a ON o.application_id = a.application_id GROUP BY 1),
p AS (SELECT a.job_id, count(DISTINCT p.placement_id) AS n FROM placements p JOIN a ON p.application_id = a.application_id GROUP BY 1)
SELECT j.job_id, j.client_name, j.status, coalesce(ap.n, 0) AS applications, coalesce(i.n, 0) AS interviews,
       coalesce(o.n, 0) AS offers, coalesce(o.acc, 0) AS accepted_offers, coalesce(p.n, 0) AS placements
FROM jobs j LEFT JOIN ap ON j.job_id = ap.job_id LEFT JOIN i ON j.job_id = i.job_id
LEFT JOIN o ON j.job_id = o.job_id LEFT JOIN p ON j.job_id = p.job_id
"""

WEEKLY_KINDS = ["applications", "interviews", "offers", "starts", "ends"]


@reads_tables
def weekly_activity_trend(t: Tables) -> DataFrame:
    """Weekly (Monday 00:00 UTC) counts of applications, interviews, offers, starts and ends.

    One tagged (kind, id, week) stream from all four tables is de-duplicated in one shuffle and
    counted per week in a second, small one.
    """

    def tagged(df: DataFrame, kind: str, key: str, day) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.col(key).alias("id"), week_start(day).alias("week"))

    parts = [
        tagged(t.applications, "applications", "application_id", utc_date("applied_at")),
        tagged(t.interviews, "interviews", "interview_id", utc_date("scheduled_at")),
        tagged(t.offers, "offers", "offer_id", utc_date("offered_at")),
        tagged(t.placements, "starts", "placement_id", F.col("start_date")),
        tagged(t.placements, "ends", "placement_id", F.col("end_date")),
    ]
    events = reduce(DataFrame.unionByName, parts).where(F.col("week").isNotNull()).distinct()
    return (
        events.groupBy("week")
        .agg(*[count_where(F.col("kind") == k).alias(k) for k in WEEKLY_KINDS])
        .orderBy("week")
    )


WEEKLY_ACTIVITY_TREND_SQL = """
WITH e AS (
  SELECT DISTINCT 'applications' AS kind, application_id AS id, date_trunc('week', CAST(applied_at AT TIME ZONE 'UTC' AS DATE)) AS week FROM applications
  UNION SELECT DISTINCT 'interviews', interview_id, date_trunc('week', CAST(scheduled_at AT TIME ZONE 'UTC' AS DATE)) FROM interviews
  UNION SELECT DISTINCT 'offers', offer_id, date_trunc('week', CAST(offered_at AT TIME ZONE 'UTC' AS DATE)) FROM offers
  UNION SELECT DISTINCT 'starts', placement_id, date_trunc('week', start_date) FROM placements
  UNION SELECT DISTINCT 'ends', placement_id, date_trunc('week', end_date) FROM placements
)
SELECT CAST(week AS TIMESTAMP) AS week,
       count(*) FILTER (WHERE kind = 'applications') AS applications, count(*) FILTER (WHERE kind = 'interviews') AS interviews,
       count(*) FILTER (WHERE kind = 'offers') AS offers, count(*) FILTER (WHERE kind = 'starts') AS starts,
       count(*) FILTER (WHERE kind = 'ends') AS ends
FROM e WHERE week IS NOT NULL GROUP BY week
"""


@reads_tables
def kpi_snapshot(t: Tables, early_days: int = 30) -> DataFrame:
    """One headline row: open jobs, applications, active placements, offer acceptance, time to fill,
    margin and early termination.

    Placements are summed per application, those sums and the applications per job, and the jobs to one
    row, so each table is read once.
    """
    margin = F.col("bill_rate") - F.col("pay_rate")
    ended = F.col("end_date").isNotNull()
    placements = placements_by_application(t, "status", "start_date", "end_date", "bill_rate", "pay_rate")
    per_application = placements.groupBy("application_id").agg(
        count_where(F.col("status") == "active").alias("active"),
        F.sum(margin).alias("margin"),
        F.count(margin).alias("margins"),
        count_where(ended).alias("ended"),
        count_where(ended & (F.datediff("end_date", "start_date") <= early_days)).alias("early"),
        F.count("start_date").alias("starts"),
        F.sum(F.unix_date("start_date")).alias("start_days"),
    )
    applications = applications_by_id(t, "job_id").withColumn("stored", F.col("application_id"))
    stored = F.col("stored").isNotNull()
    per_job = (
        applications.join(per_application, "application_id", "full")
        .groupBy("job_id")
        .agg(
            F.count("stored").alias("applications"),
            *[F.sum(c).alias(c) for c in ("active", "margin", "margins", "ended", "early")],
            *[F.sum(F.when(stored, F.col(c))).alias(c) for c in ("starts", "start_days")],
        )
    )
    # Only a stored job has an opening day, so other placements add nothing to the days to fill.
    opened = F.unix_date(utc_date("created_at"))
    jobs = t.jobs.select("job_id", F.col("status").alias("job_status"), opened.alias("opened"))
    summed = per_job.join(jobs, "job_id", "full").agg(
        count_where(F.col("job_status") == "open").alias("open_jobs"),
        F.coalesce(F.sum("applications"), F.lit(0)).alias("applications"),
        F.coalesce(F.sum("active"), F.lit(0)).alias("active_placements"),
        mean_of(
            F.sum(F.col("start_days") - F.col("starts") * F.col("opened")),
            F.sum(F.when(F.col("opened").isNotNull(), F.col("starts"))),
            2,
            scale=0,
        ).alias("avg_days_to_fill"),
        mean_of(F.sum("margin"), F.sum("margins"), 2).alias("avg_margin_dollars"),
        ratio(F.sum("early"), F.sum("ended"), 4).alias("early_termination_rate"),
    )
    accepted = t.offers.agg(ratio(count_where(F.col("result") == "accepted"), F.count("*"), 4))
    return summed.select(
        "open_jobs",
        "applications",
        "active_placements",
        accepted.scalar().alias("offer_acceptance_rate"),
        "avg_days_to_fill",
        "avg_margin_dollars",
        "early_termination_rate",
    )


KPI_SNAPSHOT_SQL = f"""
WITH {sql.FACTS_CTE}
SELECT (SELECT count(DISTINCT job_id) FROM jobs WHERE status = 'open') AS open_jobs,
       (SELECT count(DISTINCT application_id) FROM applications) AS applications,
       (SELECT count(*) FROM p WHERE status = 'active') AS active_placements,
       (SELECT {sql.rate4("count(*) FILTER (WHERE result = 'accepted')", "count(*)")} FROM offers) AS offer_acceptance_rate,
       (SELECT {sql.mean_days("start_date - CAST(job_created_at AT TIME ZONE 'UTC' AS DATE)")} FROM f) AS avg_days_to_fill,
       (SELECT {sql.mean_money("bill_rate - pay_rate")} FROM p) AS avg_margin_dollars,
       (SELECT {sql.rate4("count(*) FILTER (WHERE end_date - start_date <= 30)", "count(*)")} FROM p WHERE end_date IS NOT NULL)
         AS early_termination_rate
"""
