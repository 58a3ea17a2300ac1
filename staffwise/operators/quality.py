"""Data-quality checks over stored rows. Each returns its offending rows, so empty means pass;
the two orphan checks return one count.

Category text is matched exactly ('Active', 'filled ' do not match). Offending rows are returned
once per id even when the row was delivered twice. Anti-joins are written as `left_anti` (Catalyst
does not turn a left join plus IS NULL into one), and the side that decides is reduced to its
distinct keys first.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.measures import instant, utc_date
from staffwise.model import CATEGORY_COLUMNS, DEFAULT_AS_OF, PRIMARY_KEYS
from staffwise.plans.facts import unique_rows
from staffwise.sources.tables import Tables, reads_tables


def _ids(df: DataFrame, col: str = "application_id") -> DataFrame:
    """Distinct non-null values of one key column."""
    return df.select(col).where(F.col(col).isNotNull()).distinct()


@reads_tables
def dq_negative_margin(t: Tables) -> DataFrame:
    """Placements paying the consultant more than the client is billed; the excess is positive."""
    bad = t.placements.where(F.col("pay_rate") > F.col("bill_rate"))
    return (
        unique_rows(bad, "placement_id", "application_id", "pay_rate", "bill_rate", done=t.deduplicated)
        .withColumn("negative_margin", F.col("pay_rate") - F.col("bill_rate"))
        .orderBy(F.desc("negative_margin"), "placement_id")
    )


DQ_NEGATIVE_MARGIN_SQL = """
SELECT DISTINCT placement_id, application_id, pay_rate, bill_rate, pay_rate - bill_rate AS negative_margin
FROM placements WHERE pay_rate > bill_rate
"""

_PLACEMENT_DATES = ("placement_id", "application_id", "status", "start_date", "end_date")


@reads_tables
def dq_active_with_end_date(t: Tables) -> DataFrame:
    """Placements with status exactly 'active' that already have an end date."""
    bad = t.placements.where((F.col("status") == "active") & F.col("end_date").isNotNull())
    return unique_rows(bad, *_PLACEMENT_DATES, done=t.deduplicated).orderBy(F.desc("end_date"), "placement_id")


DQ_ACTIVE_WITH_END_DATE_SQL = """
SELECT DISTINCT placement_id, application_id, status, start_date, end_date
FROM placements WHERE status = 'active' AND end_date IS NOT NULL
"""


@reads_tables
def dq_ended_without_end_date(t: Tables) -> DataFrame:
    """Placements marked 'ended' or 'terminated' with no end date."""
    bad = t.placements.where(F.col("status").isin("ended", "terminated") & F.col("end_date").isNull())
    return unique_rows(bad, *_PLACEMENT_DATES, done=t.deduplicated)


DQ_ENDED_WITHOUT_END_DATE_SQL = """
SELECT DISTINCT placement_id, application_id, status, start_date, end_date
FROM placements WHERE status IN ('ended', 'terminated') AND end_date IS NULL
"""


@reads_tables
def dq_end_before_start(t: Tables) -> DataFrame:
    """Placements ending strictly before they start."""
    bad = t.placements.where(F.col("end_date") < F.col("start_date"))
    return unique_rows(bad, "placement_id", "application_id", "start_date", "end_date", done=t.deduplicated)


DQ_END_BEFORE_START_SQL = """
SELECT DISTINCT placement_id, application_id, start_date, end_date FROM placements WHERE end_date < start_date
"""


def placed_job_ids(t: Tables) -> DataFrame:
    """Distinct job ids of applications that have at least one placement."""
    placed_apps = _ids(t.placements)
    apps = t.applications.select("application_id", "job_id").join(placed_apps, "application_id", "left_semi")
    return _ids(apps, "job_id")


@reads_tables
def dq_filled_job_without_placement(t: Tables) -> DataFrame:
    """Jobs marked exactly 'filled' with no placement on any application (no applications included)."""
    filled = t.jobs.where(F.col("status") == "filled").select("job_id", "client_name", "job_title", "status", "created_at")
    return filled.join(placed_job_ids(t), "job_id", "left_anti").orderBy(F.desc("created_at"), "job_id")


DQ_FILLED_JOB_WITHOUT_PLACEMENT_SQL = """
SELECT DISTINCT job_id, client_name, job_title, status, created_at FROM jobs j
WHERE status = 'filled' AND NOT EXISTS (
  SELECT 1 FROM applications a JOIN placements p ON p.application_id = a.application_id WHERE a.job_id = j.job_id
)
"""


@reads_tables
def dq_placed_without_placement(t: Tables) -> DataFrame:
    """Applications at stage exactly 'placed' with no placement row."""
    placed = t.applications.where(F.col("stage") == "placed")
    rows = unique_rows(placed, "application_id", "candidate_id", "job_id", "stage", "applied_at", done=t.deduplicated)
    return rows.join(_ids(t.placements), "application_id", "left_anti").orderBy(F.desc("applied_at"), "application_id")


DQ_PLACED_WITHOUT_PLACEMENT_SQL = """
SELECT DISTINCT application_id, candidate_id, job_id, stage, applied_at FROM applications a
WHERE stage = 'placed' AND NOT EXISTS (SELECT 1 FROM placements p WHERE p.application_id = a.application_id)
"""


@reads_tables
def dq_accepted_without_placement(t: Tables) -> DataFrame:
    """Accepted offers whose application has no placement (the application need not exist)."""
    accepted = t.offers.where(F.col("result") == "accepted").select("offer_id", "application_id", "offered_at", "offer_rate")
    return accepted.join(_ids(t.placements), "application_id", "left_anti").select(
        "offer_id", "application_id", "offered_at", "offer_rate"
    ).orderBy(F.desc("offered_at"), "offer_id")


DQ_ACCEPTED_WITHOUT_PLACEMENT_SQL = """
SELECT DISTINCT offer_id, application_id, offered_at, offer_rate FROM offers o
WHERE result = 'accepted' AND NOT EXISTS (SELECT 1 FROM placements p WHERE p.application_id = o.application_id)
"""


@reads_tables
def dq_offer_without_passed_interview(t: Tables) -> DataFrame:
    """Accepted or pending offers on applications with no interview result exactly 'pass'.

    A pass after the offer still clears it; declined and rescinded offers are never reported.
    """
    offers = t.offers.where(F.col("result").isin("accepted", "pending")).select(
        "offer_id", "application_id", "result", "offered_at"
    )
    passed = _ids(t.interviews.where(F.col("result") == "pass"))
    return offers.join(passed, "application_id", "left_anti").select(
        "offer_id", "application_id", "result", "offered_at"
    ).orderBy(F.desc("offered_at"), "offer_id")


DQ_OFFER_WITHOUT_PASSED_INTERVIEW_SQL = """
SELECT DISTINCT offer_id, application_id, result, offered_at FROM offers o
WHERE result IN ('accepted', 'pending')
  AND NOT EXISTS (SELECT 1 FROM interviews i WHERE i.application_id = o.application_id AND i.result = 'pass')
"""


@reads_tables
def dq_stale_pending_interviews(t: Tables, as_of: datetime = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Interviews still 'pending' and scheduled strictly more than `days` x 24 hours before `as_of`."""
    cutoff = instant(as_of - timedelta(days=days))
    bad = t.interviews.where((F.col("result") == "pending") & (F.col("scheduled_at") < cutoff))
    return unique_rows(bad, "interview_id", "application_id", "scheduled_at", "result", done=t.deduplicated).orderBy(
        "scheduled_at", "interview_id"
    )


DQ_STALE_PENDING_INTERVIEWS_SQL = """
SELECT DISTINCT interview_id, application_id, scheduled_at, result FROM interviews
WHERE result = 'pending' AND scheduled_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 7 DAY
"""


@reads_tables
def dq_duplicate_offers(t: Tables) -> DataFrame:
    """Applications (existing or not) holding two or more offers of any result."""
    return (
        t.offers.groupBy("application_id")
        .agg(F.count_distinct("offer_id").alias("offer_count"))
        .where(F.col("offer_count") > 1)
        .orderBy(F.desc("offer_count"), F.asc_nulls_last("application_id"))
    )


DQ_DUPLICATE_OFFERS_SQL = """
SELECT application_id, count(DISTINCT offer_id) AS offer_count FROM offers GROUP BY application_id
HAVING count(DISTINCT offer_id) > 1
"""

_REJECTION = ("application_id", "stage", "applied_at", "rejected_at", "rejection_reason")


@reads_tables
def dq_rejected_at_wrong_stage(t: Tables) -> DataFrame:
    """A rejection time on a non-null stage other than exactly 'rejected' or 'withdrawn'."""
    bad = t.applications.where(
        F.col("rejected_at").isNotNull() & F.col("stage").isNotNull() & ~F.col("stage").isin("rejected", "withdrawn")
    )
    return unique_rows(bad, *_REJECTION, done=t.deduplicated).orderBy(F.desc("rejected_at"), "application_id")


DQ_REJECTED_AT_WRONG_STAGE_SQL = """
SELECT DISTINCT application_id, stage, applied_at, rejected_at, rejection_reason FROM applications
WHERE rejected_at IS NOT NULL AND stage IS NOT NULL AND stage NOT IN ('rejected', 'withdrawn')
"""


@reads_tables
def dq_rejected_without_timestamp(t: Tables) -> DataFrame:
    """Stage exactly 'rejected' or 'withdrawn' with no rejection time."""
    bad = t.applications.where(F.col("stage").isin("rejected", "withdrawn") & F.col("rejected_at").isNull())
    return unique_rows(bad, *_REJECTION, done=t.deduplicated).orderBy(F.desc("applied_at"), "application_id")


DQ_REJECTED_WITHOUT_TIMESTAMP_SQL = """
SELECT DISTINCT application_id, stage, applied_at, rejected_at, rejection_reason FROM applications
WHERE stage IN ('rejected', 'withdrawn') AND rejected_at IS NULL
"""


@reads_tables
def dq_target_before_created(t: Tables) -> DataFrame:
    """Jobs whose target start date is before their UTC opening date (the same day passes)."""
    return (
        t.jobs.where(F.col("target_start_date") < utc_date("created_at"))
        .select("job_id", "client_name", "job_title", "created_at", "target_start_date")
        .orderBy(F.desc("created_at"), "job_id")
    )


DQ_TARGET_BEFORE_CREATED_SQL = """
SELECT DISTINCT job_id, client_name, job_title, created_at, target_start_date FROM jobs
WHERE target_start_date < CAST(created_at AT TIME ZONE 'UTC' AS DATE)
"""


@reads_tables
def dq_missing_bill_rate(t: Tables) -> DataFrame:
    """Jobs of a non-null type other than exactly 'perm' with no bill rate ('perm ' qualifies)."""
    return t.jobs.where(
        F.col("bill_rate").isNull() & F.col("job_type").isNotNull() & (F.col("job_type") != "perm")
    ).select("job_id", "client_name", "job_title", "job_type", "bill_rate")


DQ_MISSING_BILL_RATE_SQL = """
SELECT DISTINCT job_id, client_name, job_title, job_type, bill_rate FROM jobs
WHERE bill_rate IS NULL AND job_type IS NOT NULL AND job_type <> 'perm'
"""


def _orphans(t: Tables, column: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """Applications per reference value first (the hot job or candidate collapses map-side), then
    the values with no parent, then the sum of their counts."""
    apps = unique_rows(t.applications, "application_id", column, done=t.deduplicated)
    per_key = apps.groupBy(column).agg(F.count("*").alias("n"))
    keys = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    return per_key.join(keys, column, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias(name))


@reads_tables
def dq_orphan_app_candidates(t: Tables) -> DataFrame:
    """Applications whose candidate is NULL or not stored."""
    return _orphans(t, "candidate_id", t.candidates, "candidate_id", "orphan_app_candidates")


DQ_ORPHAN_APP_CANDIDATES_SQL = """
SELECT count(DISTINCT application_id) AS orphan_app_candidates FROM applications a
WHERE a.candidate_id IS NULL OR NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = a.candidate_id)
"""


@reads_tables
def dq_orphan_app_jobs(t: Tables) -> DataFrame:
    """Applications whose job is NULL or not stored."""
    return _orphans(t, "job_id", t.jobs, "job_id", "orphan_app_jobs")


DQ_ORPHAN_APP_JOBS_SQL = """
SELECT count(DISTINCT application_id) AS orphan_app_jobs FROM applications a
WHERE a.job_id IS NULL OR NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = a.job_id)
"""


@reads_tables
def dq_placement_without_offer(t: Tables) -> DataFrame:
    """Placements whose application never received an offer of any result."""
    rows = unique_rows(t.placements, "placement_id", "application_id", "start_date", done=t.deduplicated)
    return rows.join(_ids(t.offers), "application_id", "left_anti").select("placement_id", "application_id", "start_date")


DQ_PLACEMENT_WITHOUT_OFFER_SQL = """
SELECT DISTINCT placement_id, application_id, start_date FROM placements p
WHERE NOT EXISTS (SELECT 1 FROM offers o WHERE o.application_id = p.application_id)
"""


@reads_tables
def dq_offer_without_interview(t: Tables) -> DataFrame:
    """Offers of any result on applications that never had an interview."""
    offers = t.offers.select("offer_id", "application_id", "result", "offered_at")
    return offers.join(_ids(t.interviews), "application_id", "left_anti").select(
        "offer_id", "application_id", "result", "offered_at"
    )


DQ_OFFER_WITHOUT_INTERVIEW_SQL = """
SELECT DISTINCT offer_id, application_id, result, offered_at FROM offers o
WHERE NOT EXISTS (SELECT 1 FROM interviews i WHERE i.application_id = o.application_id)
"""


@reads_tables
def dq_unknown_status_values(t: Tables) -> DataFrame:
    """Non-null status, stage and result values outside the known lists, with the ids carrying each."""
    parts = []
    for table, column, known in CATEGORY_COLUMNS:
        key = PRIMARY_KEYS[table]
        df = t.get(table).where(F.col(column).isNotNull() & ~F.col(column).isin(*known))
        parts.append(
            df.groupBy(F.col(column).alias("value"))
            .agg(F.count_distinct(key).alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "column_name", "value")


DQ_UNKNOWN_STATUS_VALUES_SQL = """
SELECT 'jobs' AS table_name, 'status' AS column_name, status AS value, count(DISTINCT job_id) AS row_count FROM jobs
WHERE status IS NOT NULL AND status NOT IN ('open', 'on_hold', 'filled', 'canceled') GROUP BY status
UNION ALL
SELECT 'applications', 'stage', stage, count(DISTINCT application_id) FROM applications
WHERE stage IS NOT NULL AND stage NOT IN ('applied', 'screened', 'submitted', 'interviewing', 'offered', 'placed', 'rejected', 'withdrawn')
GROUP BY stage
UNION ALL
SELECT 'interviews', 'result', result, count(DISTINCT interview_id) FROM interviews
WHERE result IS NOT NULL AND result NOT IN ('pass', 'fail', 'no_show', 'pending') GROUP BY result
UNION ALL
SELECT 'offers', 'result', result, count(DISTINCT offer_id) FROM offers
WHERE result IS NOT NULL AND result NOT IN ('accepted', 'declined', 'rescinded', 'pending') GROUP BY result
UNION ALL
SELECT 'placements', 'status', status, count(DISTINCT placement_id) FROM placements
WHERE status IS NOT NULL AND status NOT IN ('active', 'ended', 'terminated') GROUP BY status
"""

# Every check by name, as the quality summary runs them.
CHECKS = {
    "dq_negative_margin": dq_negative_margin,
    "dq_active_with_end_date": dq_active_with_end_date,
    "dq_ended_without_end_date": dq_ended_without_end_date,
    "dq_end_before_start": dq_end_before_start,
    "dq_filled_job_without_placement": dq_filled_job_without_placement,
    "dq_placed_without_placement": dq_placed_without_placement,
    "dq_accepted_without_placement": dq_accepted_without_placement,
    "dq_offer_without_passed_interview": dq_offer_without_passed_interview,
    "dq_stale_pending_interviews": dq_stale_pending_interviews,
    "dq_duplicate_offers": dq_duplicate_offers,
    "dq_rejected_at_wrong_stage": dq_rejected_at_wrong_stage,
    "dq_rejected_without_timestamp": dq_rejected_without_timestamp,
    "dq_target_before_created": dq_target_before_created,
    "dq_missing_bill_rate": dq_missing_bill_rate,
    "dq_orphan_app_candidates": dq_orphan_app_candidates,
    "dq_orphan_app_jobs": dq_orphan_app_jobs,
    "dq_placement_without_offer": dq_placement_without_offer,
    "dq_offer_without_interview": dq_offer_without_interview,
    "dq_unknown_status_values": dq_unknown_status_values,
}
