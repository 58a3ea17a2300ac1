"""Recruiting reports: candidate sources and their yield, interview outcomes, offer acceptance by
skill, rejection reasons, speed to first interview and offer, and who is still in the funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.measures import count_where, mean_of, ratio, utc_day_number
from staffwise.model import OPEN_STAGES
from staffwise.operators.pipeline import funnel_counts
from staffwise.plans.facts import applications_by_id, placements_by_application, unique_rows
from staffwise.sources.tables import Tables, reads_tables


@reads_tables
def candidates_by_source(t: Tables) -> DataFrame:
    """Candidates per recorded source (exact text, NULL its own group), most first."""
    return (
        unique_rows(t.candidates, "candidate_id", "source", done=t.deduplicated)
        .groupBy("source")
        .agg(F.count("*").alias("candidates"))
        .orderBy(F.desc("candidates"), F.asc_nulls_last("source"))
    )


CANDIDATES_BY_SOURCE_SQL = """
SELECT source, count(DISTINCT candidate_id) AS candidates FROM candidates GROUP BY source
"""


def placements_per_candidate(t: Tables) -> DataFrame:
    """candidate_id -> number of distinct placements on that candidate's existing applications.

    Summed per candidate before meeting `candidates`, so a candidate with many applications is
    reduced map-side.
    """
    p = placements_by_application(t)
    a = applications_by_id(t, "candidate_id")
    return p.join(a, "application_id").groupBy("candidate_id").agg(F.count("*").alias("placed"))


def _placement_rate(t: Tables, keys: list[str]) -> DataFrame:
    cands = unique_rows(t.candidates, "candidate_id", *keys, done=t.deduplicated)
    joined = cands.join(placements_per_candidate(t), "candidate_id", "left")
    return joined.groupBy(*keys).agg(
        F.count("*").alias("candidates"), F.coalesce(F.sum("placed"), F.lit(0)).cast("long").alias("placements")
    )


@reads_tables
def source_conversion(t: Tables) -> DataFrame:
    """Placements per candidate for each source, candidates who never applied included.

    A candidate with several placements adds each, so the rate can exceed 1.
    """
    g = _placement_rate(t, ["source"])
    return g.select(
        "source",
        F.col("candidates").alias("candidates_total"),
        "placements",
        ratio("placements", "candidates", 4).alias("placement_rate_per_candidate"),
    ).orderBy(F.desc("placement_rate_per_candidate"), F.desc("placements"), F.asc_nulls_last("source"))


SOURCE_CONVERSION_SQL = """
WITH c AS (SELECT DISTINCT candidate_id, source FROM candidates),
     pc AS (
       SELECT a.candidate_id, count(DISTINCT p.placement_id) AS placed
       FROM placements p JOIN (SELECT DISTINCT application_id, candidate_id FROM applications) a
         ON p.application_id = a.application_id
       GROUP BY a.candidate_id
     ),
     g AS (
       SELECT c.source, count(*) AS candidates_total, CAST(coalesce(sum(pc.placed), 0) AS BIGINT) AS placements
       FROM c LEFT JOIN pc ON c.candidate_id = pc.candidate_id GROUP BY c.source
     )
SELECT source, candidates_total, placements,
       ((20000 * placements + candidates_total) // (2 * candidates_total)) / 10000 AS placement_rate_per_candidate
FROM g
"""


@reads_tables
def source_skill_performance(t: Tables, min_candidates: int = 5) -> DataFrame:
    """Placement rate per (source, primary_skill) group with at least `min_candidates` candidates."""
    g = _placement_rate(t, ["source", "primary_skill"]).where(F.col("candidates") >= min_candidates)
    return g.select(
        "source", "primary_skill", "candidates", "placements", ratio("placements", "candidates", 4).alias("placement_rate")
    ).orderBy(F.desc("placement_rate"), F.desc("placements"), F.asc_nulls_last("source"), F.asc_nulls_last("primary_skill"))


SOURCE_SKILL_PERFORMANCE_SQL = """
WITH c AS (SELECT DISTINCT candidate_id, source, primary_skill FROM candidates),
     pc AS (
       SELECT a.candidate_id, count(DISTINCT p.placement_id) AS placed
       FROM placements p JOIN (SELECT DISTINCT application_id, candidate_id FROM applications) a
         ON p.application_id = a.application_id
       GROUP BY a.candidate_id
     ),
     g AS (
       SELECT c.source, c.primary_skill, count(*) AS candidates, CAST(coalesce(sum(pc.placed), 0) AS BIGINT) AS placements
       FROM c LEFT JOIN pc ON c.candidate_id = pc.candidate_id GROUP BY c.source, c.primary_skill
     )
SELECT source, primary_skill, candidates, placements,
       ((20000 * placements + candidates) // (2 * candidates)) / 10000 AS placement_rate
FROM g WHERE candidates >= 5
"""


def _interviews(t: Tables) -> DataFrame:
    return unique_rows(t.interviews, "interview_id", "result", done=t.deduplicated)


@reads_tables
def interview_results(t: Tables) -> DataFrame:
    """Interviews per recorded result (exact text, NULL its own group), most first."""
    return (
        _interviews(t)
        .groupBy("result")
        .agg(F.count("*").alias("interviews"))
        .orderBy(F.desc("interviews"), F.asc_nulls_last("result"))
    )


INTERVIEW_RESULTS_SQL = """
SELECT result, count(DISTINCT interview_id) AS interviews FROM interviews GROUP BY result
"""


@reads_tables
def interview_no_show_rate(t: Tables) -> DataFrame:
    """No-shows over all interviews, pending and unrecognised results included."""
    return _interviews(t).agg(
        ratio(count_where(F.col("result") == "no_show"), F.count("*"), 4).alias("no_show_rate")
    )


INTERVIEW_NO_SHOW_RATE_SQL = """
WITH c AS (
  SELECT count(DISTINCT interview_id) FILTER (WHERE result = 'no_show') AS n, count(DISTINCT interview_id) AS d
  FROM interviews
)
SELECT CASE WHEN d = 0 THEN NULL ELSE ((20000 * n + d) // (2 * d)) / 10000 END AS no_show_rate FROM c
"""


@reads_tables
def interview_pass_rate(t: Tables) -> DataFrame:
    """Passes over completed interviews, where pass, fail and no-show all count as completed."""
    r = F.col("result")
    return _interviews(t).agg(
        ratio(count_where(r == "pass"), count_where(r.isin("pass", "fail", "no_show")), 4).alias("pass_rate_completed")
    )


INTERVIEW_PASS_RATE_SQL = """
WITH c AS (
  SELECT count(DISTINCT interview_id) FILTER (WHERE result = 'pass') AS n,
         count(DISTINCT interview_id) FILTER (WHERE result IN ('pass', 'fail', 'no_show')) AS d
  FROM interviews
)
SELECT CASE WHEN d = 0 THEN NULL ELSE ((20000 * n + d) // (2 * d)) / 10000 END AS pass_rate_completed FROM c
"""


@reads_tables
def offer_acceptance_by_skill(t: Tables, min_offers: int = 5) -> DataFrame:
    """Acceptance per candidate primary skill for skills with at least `min_offers` offers.

    Offers count only when their application and its candidate exist; each re-offer counts.
    Offer ids are unique in storage. Offers are summed per application, then per candidate, before meeting `candidates`.
    """
    per_app = t.offers.groupBy("application_id").agg(
        F.count("*").alias("offers"), count_where(F.col("result") == "accepted").alias("accepted")
    )
    per_cand = (
        per_app.join(applications_by_id(t, "candidate_id"), "application_id")
        .groupBy("candidate_id")
        .agg(F.sum("offers").alias("offers"), F.sum("accepted").alias("accepted"))
    )
    cands = unique_rows(t.candidates, "candidate_id", "primary_skill", done=t.deduplicated)
    g = (
        per_cand.join(cands, "candidate_id")
        .groupBy("primary_skill")
        .agg(F.sum("offers").cast("long").alias("offers"), F.sum("accepted").cast("long").alias("accepted"))
        .where(F.col("offers") >= min_offers)
    )
    return g.select("primary_skill", "offers", "accepted", ratio("accepted", "offers", 4).alias("acceptance_rate")).orderBy(
        F.desc("acceptance_rate"), F.desc("offers"), F.asc_nulls_last("primary_skill")
    )


OFFER_ACCEPTANCE_BY_SKILL_SQL = """
WITH o AS (
  SELECT c.primary_skill, count(DISTINCT o.offer_id) AS offers,
         count(DISTINCT o.offer_id) FILTER (WHERE o.result = 'accepted') AS accepted
  FROM offers o
  JOIN (SELECT DISTINCT application_id, candidate_id FROM applications) a ON o.application_id = a.application_id
  JOIN (SELECT DISTINCT candidate_id, primary_skill FROM candidates) c ON a.candidate_id = c.candidate_id
  GROUP BY c.primary_skill
)
SELECT primary_skill, offers, accepted, ((20000 * accepted + offers) // (2 * offers)) / 10000 AS acceptance_rate
FROM o WHERE offers >= 5
"""


@reads_tables
def rejection_reasons(t: Tables) -> DataFrame:
    """Reasons over applications carrying a rejection time, whatever their stage; NULL is a group."""
    rejected = t.applications.where(F.col("rejected_at").isNotNull())
    return (
        unique_rows(rejected, "application_id", "rejection_reason", done=t.deduplicated)
        .groupBy("rejection_reason")
        .agg(F.count("*").alias("occurrences"))
        .orderBy(F.desc("occurrences"), F.asc_nulls_last("rejection_reason"))
    )


REJECTION_REASONS_SQL = """
SELECT rejection_reason, count(DISTINCT application_id) AS occurrences
FROM applications WHERE rejected_at IS NOT NULL GROUP BY rejection_reason
"""


def _days_to_first(t: Tables, child: DataFrame, at: str, avg_name: str, median_name: str) -> DataFrame:
    first = child.groupBy("application_id").agg(F.min(utc_day_number(at)).alias("first_day"))
    apps = applications_by_id(t, "applied_at")
    days = first.join(apps, "application_id").select(
        (F.col("first_day") - utc_day_number("applied_at")).alias("days")
    )
    return days.agg(
        mean_of(F.sum("days"), F.count("days"), scale=0).alias(avg_name),
        F.median("days").cast("double").alias(median_name),
    )


@reads_tables
def time_to_first_interview(t: Tables) -> DataFrame:
    """Mean and exact median days from applying (UTC date) to the earliest interview of any result.

    Both sides are keyed by application_id, so the per-application minimum and the join share one
    partitioning.
    """
    return _days_to_first(
        t, t.interviews, "scheduled_at", "avg_days_to_first_interview", "median_days_to_first_interview"
    )


TIME_TO_FIRST_INTERVIEW_SQL = """
WITH f AS (
  SELECT application_id, min(CAST(scheduled_at AT TIME ZONE 'UTC' AS DATE)) AS first_day FROM interviews GROUP BY 1
), a AS (SELECT DISTINCT application_id, CAST(applied_at AT TIME ZONE 'UTC' AS DATE) AS applied_day FROM applications),
d AS (SELECT f.first_day - a.applied_day AS days FROM f JOIN a ON f.application_id = a.application_id)
SELECT sum(days)::DOUBLE / NULLIF(count(days), 0) AS avg_days_to_first_interview,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days_to_first_interview
FROM d
"""


@reads_tables
def time_to_offer(t: Tables) -> DataFrame:
    """Mean and exact median days from applying (UTC date) to the earliest offer of any result."""
    return _days_to_first(t, t.offers, "offered_at", "avg_days_to_offer", "median_days_to_offer")


TIME_TO_OFFER_SQL = """
WITH f AS (
  SELECT application_id, min(CAST(offered_at AT TIME ZONE 'UTC' AS DATE)) AS first_day FROM offers GROUP BY 1
), a AS (SELECT DISTINCT application_id, CAST(applied_at AT TIME ZONE 'UTC' AS DATE) AS applied_day FROM applications),
d AS (SELECT f.first_day - a.applied_day AS days FROM f JOIN a ON f.application_id = a.application_id)
SELECT sum(days)::DOUBLE / NULLIF(count(days), 0) AS avg_days_to_offer,
       CAST(quantile_cont(days, 0.5) AS DOUBLE) AS median_days_to_offer
FROM d
"""


@reads_tables
def drop_off_points(t: Tables) -> DataFrame:
    """Where candidates drop out: applications per current stage, most common first."""
    return funnel_counts(t)


DROP_OFF_POINTS_SQL = """
SELECT stage, count(DISTINCT application_id) AS applications FROM applications GROUP BY stage
"""


@reads_tables
def candidates_in_funnel(t: Tables) -> DataFrame:
    """Distinct candidates at each open stage; a person at several stages counts in each."""
    return (
        t.applications.where(F.col("stage").isin(*OPEN_STAGES) & F.col("candidate_id").isNotNull())
        .select("stage", "candidate_id")
        .distinct()
        .groupBy("stage")
        .agg(F.count("*").alias("candidates"))
        .orderBy(F.desc("candidates"), "stage")
    )


CANDIDATES_IN_FUNNEL_SQL = """
SELECT stage, count(DISTINCT candidate_id) AS candidates FROM applications
WHERE stage IN ('applied', 'screened', 'submitted', 'interviewing', 'offered') AND candidate_id IS NOT NULL
GROUP BY stage
"""


@reads_tables
def interview_pass_rate_by_type(t: Tables) -> DataFrame:
    """Pass rate per interview format: which of phone, video and onsite rounds convert best.

    Per stored interview_type (NULL its own group): distinct interviews, completed ones (pass, fail
    or no-show), passes, and passes over completed rounded to 4 places (NULL with none completed).
    """
    r = F.col("result")
    rows = unique_rows(t.interviews, "interview_id", "interview_type", "result", done=t.deduplicated)
    g = rows.groupBy("interview_type").agg(
        F.count("*").alias("interviews"),
        count_where(r.isin("pass", "fail", "no_show")).alias("completed"),
        count_where(r == "pass").alias("passed"),
    )
    return g.select("interview_type", "interviews", "completed", "passed", ratio("passed", "completed", 4).alias("pass_rate")).orderBy(
        F.desc_nulls_first("pass_rate"), F.asc_nulls_last("interview_type")
    )


INTERVIEW_PASS_RATE_BY_TYPE_SQL = """
WITH i AS (SELECT DISTINCT interview_id, interview_type, result FROM interviews),
g AS (
  SELECT interview_type, count(*) AS interviews,
         count(*) FILTER (WHERE result IN ('pass', 'fail', 'no_show')) AS completed,
         count(*) FILTER (WHERE result = 'pass') AS passed
  FROM i GROUP BY interview_type
)
SELECT interview_type, interviews, completed, passed,
       CASE WHEN completed = 0 THEN NULL ELSE ((20000 * passed + completed) // (2 * completed)) / 10000 END AS pass_rate
FROM g
"""
