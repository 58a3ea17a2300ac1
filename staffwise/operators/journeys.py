"""What became of each application: the wide reporting table, monthly cohorts, and people to call again.

Interviews, offers and placements are summed per application before they meet, so no join multiplies
them, and all three arrive partitioned by application_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.functions.measures import DAY_MICROS, count_where, days_between, margin, utc_date
from staffwise.plans.facts import applications_by_id, dealt, join_split_hot, placements_by_application, unique_rows
from staffwise.sources import storage
from staffwise.sources.tables import Tables, reads_tables

COUNTS = ("interviews", "passed_interviews", "offers", "accepted_offers", "placements", "active_placements")


def with_outcomes(applications: DataFrame, t: Tables) -> DataFrame:
    """`applications` (one row per application_id) with the numbers and first dates of what followed."""
    interviews = unique_rows(t.interviews, "application_id", "interview_id", "result", "scheduled_at", ident="interview_id", done=t.deduplicated)
    interviews = interviews.groupBy("application_id").agg(
        F.count("*").alias("interviews"),
        count_where(F.col("result") == "pass").alias("passed_interviews"),
        F.min("scheduled_at").alias("first_interview_at"),
    )
    offers = t.offers.groupBy("application_id").agg(
        F.count("*").alias("offers"),
        count_where(F.col("result") == "accepted").alias("accepted_offers"),
        F.min("offered_at").alias("first_offer_at"),
    )
    placements = placements_by_application(t, "status", "start_date", "bill_rate", "pay_rate").groupBy("application_id").agg(
        F.count("*").alias("placements"),
        count_where(F.col("status") == "active").alias("active_placements"),
        F.min("start_date").alias("first_start_date"),
        F.sum(margin()).cast("double").alias("margin_sum"),
    )
    for child in (interviews, offers, placements):
        applications = applications.join(child, "application_id", "left")
    return applications.withColumns({c: F.coalesce(c, F.lit(0)) for c in COUNTS})


def facts_per_application(t: Tables, work: str) -> DataFrame:
    """One row per application with its candidate, its job and what followed, as far as stored.

    Jobs and candidates can be hot and are looked up in several branches, so the bare applications are written
    to `work` first. Only their keys pass through these lookups; what is found is joined to them by
    application_id, as the outcomes are.
    """
    jobs = t.jobs.select("job_id", "client_name", "job_title", "job_type", F.col("status").alias("job_status"), F.col("created_at").alias("job_created_at"))
    candidates = unique_rows(t.candidates, "candidate_id", "source", "primary_skill", done=t.deduplicated)
    bare = applications_by_id(t, "candidate_id", "job_id", "applied_at", "stage")
    bare.write.parquet(f"{work}/applications")
    rows = bare = t.spark.read.schema(bare.schema).parquet(f"{work}/applications")
    for parents, key in ((jobs, "job_id"), (candidates, "candidate_id")):
        found = join_split_hot(bare.select("application_id", key), parents, key).drop(key)
        rows = rows.join(dealt(found, "application_id"), "application_id", "left")
    return with_outcomes(rows, t).select(
        "application_id", "candidate_id", "job_id", "applied_at", "stage", "source", "primary_skill",
        "client_name", "job_title", "job_type", "job_status", "job_created_at",
        *COUNTS, "first_interview_at", "first_offer_at", "first_start_date", "margin_sum",
    )


def application_facts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Build the reporting table from the tables under `root`, publish it under `output` as
    `application_facts` and return it. `output` defaults to a new folder in shared storage."""
    out = output or storage.run_folder(spark, "application_facts")
    with storage.work_folder(spark, "facts") as work, storage.publishing(spark, out, ["application_facts"]) as folder:
        facts_per_application(Tables.read(spark, root), work).write.parquet(f"{folder}/application_facts")
    return spark.read.parquet(storage.published(spark, out)["application_facts"])


APPLICATION_FACTS_SQL = """
WITH i AS (SELECT application_id, count(*) AS interviews, count(*) FILTER (WHERE result = 'pass') AS passed_interviews,
                  min(scheduled_at) AS first_interview_at
           FROM (SELECT DISTINCT interview_id, application_id, result, scheduled_at FROM interviews) GROUP BY 1),
o AS (SELECT application_id, count(*) AS offers, count(*) FILTER (WHERE result = 'accepted') AS accepted_offers,
             min(offered_at) AS first_offer_at FROM offers GROUP BY 1),
p AS (SELECT application_id, count(*) AS placements, count(*) FILTER (WHERE status = 'active') AS active_placements,
             min(start_date) AS first_start_date, CAST(sum(bill_rate - pay_rate) AS DOUBLE) AS margin_sum
      FROM (SELECT DISTINCT placement_id, application_id, status, start_date, bill_rate, pay_rate FROM placements) GROUP BY 1)
SELECT a.*, c.source, c.primary_skill, j.client_name, j.job_title, j.job_type, j.status AS job_status, j.created_at AS job_created_at,
       coalesce(interviews, 0), coalesce(passed_interviews, 0), coalesce(offers, 0), coalesce(accepted_offers, 0),
       coalesce(placements, 0), coalesce(active_placements, 0), first_interview_at, first_offer_at, first_start_date, margin_sum
FROM (SELECT DISTINCT application_id, candidate_id, job_id, applied_at, stage FROM applications) a
LEFT JOIN (SELECT DISTINCT candidate_id, source, primary_skill FROM candidates) c ON c.candidate_id = a.candidate_id
LEFT JOIN jobs j ON j.job_id = a.job_id
LEFT JOIN i ON i.application_id = a.application_id LEFT JOIN o ON o.application_id = a.application_id
LEFT JOIN p ON p.application_id = a.application_id
"""


@reads_tables
def cohort_funnel(t: Tables) -> DataFrame:
    """Per month of application, how many reached an interview, a pass, an offer, an acceptance and a
    placement, whatever their current stage, with the median days from applying to the first start."""
    rows = with_outcomes(applications_by_id(t, "applied_at"), t).where(F.col("applied_at").isNotNull())
    applied = utc_date("applied_at")
    month = F.timestamp_micros(F.unix_date(F.trunc(applied, "month")).cast("long") * DAY_MICROS)
    reached = {
        "interviewed": "interviews", "passed": "passed_interviews", "offered": "offers", "accepted": "accepted_offers", "placed": "placements"
    }
    return (
        rows.groupBy(month.alias("month"))
        .agg(
            F.count("*").alias("applications"),
            *[count_where(F.col(column) > 0).alias(name) for name, column in reached.items()],
            F.percentile(days_between("first_start_date", applied), 0.5).alias("median_days_to_start"),
        )
        .select("month", "applications", *reached, (F.col("placed") / F.col("applications")).alias("placed_rate"), "median_days_to_start")
        .orderBy("month")
    )


COHORT_FUNNEL_SQL = f"""
WITH f AS (SELECT *, CAST(applied_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ({APPLICATION_FACTS_SQL})
           AS x(application_id, candidate_id, job_id, applied_at, stage, source, skill, client, title, type, status, created,
                interviews, passed, offers, accepted, placements, active, first_interview, first_offer, first_start, margin))
SELECT CAST(date_trunc('month', day) AS TIMESTAMP) AS month, count(*) AS applications, count(*) FILTER (WHERE interviews > 0) AS interviewed,
       count(*) FILTER (WHERE passed > 0) AS passed, count(*) FILTER (WHERE offers > 0) AS offered,
       count(*) FILTER (WHERE accepted > 0) AS accepted, count(*) FILTER (WHERE placements > 0) AS placed,
       count(*) FILTER (WHERE placements > 0) / count(*) AS placed_rate,
       CAST(quantile_cont(first_start - day, 0.5) AS DOUBLE) AS median_days_to_start
FROM f WHERE day IS NOT NULL GROUP BY 1
"""


# How many places of a title one row stands for before they are looked up.
PLACES_PER_BLOCK = 1000


def with_places(known: DataFrame) -> DataFrame:
    """`known` with each candidate's `place` within the title, the best first.

    Rows are numbered within the hour of their last passed interview, and the sizes of all better hours
    are added, so a title that most people are known for is still ranked by many tasks.
    """
    hour = F.coalesce(F.floor(F.unix_timestamp("last_passed_at") / 3600), F.lit(-(1 << 40)))
    slot = ["job_title", "passed_interviews", "hour"]
    known = known.withColumn("hour", hour)
    better = Window.partitionBy("job_title").orderBy(F.desc("passed_interviews"), F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    sizes = known.groupBy(*slot).agg(F.count("*").alias("size"))
    before = sizes.select(*slot, F.coalesce(F.sum("size").over(better), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(*slot).orderBy(F.desc("last_passed_at"), "candidate_id"))
    return known.join(before, slot).withColumn("place", F.col("before") + within).drop("hour", "before")


@reads_tables
def rediscover_candidates(t: Tables, k: int = 20) -> DataFrame:
    """For each open job, the best `k` known candidates who passed interviews for its title, never
    applied to it and are on no active placement.

    Candidates are ranked once per title. A job then looks up only its first k ranks, and one more for
    every ranked candidate who applied to it, instead of meeting everyone known for the title. Who is
    known for what is written to the checkpoint folder once, since ranking and looking up both read it.
    """
    applications = applications_by_id(t, "candidate_id", "job_id")
    passed = t.interviews.where(F.col("result") == "pass")
    passed = unique_rows(passed, "application_id", "interview_id", "scheduled_at", ident="interview_id", done=t.deduplicated)
    per_application = passed.groupBy("application_id").agg(F.count("*").alias("n"), F.max("scheduled_at").alias("last"))
    per_job = per_application.join(applications, "application_id").groupBy("job_id", "candidate_id")
    titles = t.jobs.where(F.col("job_title").isNotNull()).select("job_id", "job_title")
    known = per_job.agg(F.sum("n").alias("n"), F.max("last").alias("last")).join(titles, "job_id")
    known = known.groupBy("job_title", "candidate_id").agg(F.sum("n").alias("passed_interviews"), F.max("last").alias("last_passed_at"))
    busy = placements_by_application(t, "status").where(F.col("status") == "active").join(applications, "application_id")
    known = known.join(t.candidates.select("candidate_id"), "candidate_id", "left_semi").join(busy.select("candidate_id"), "candidate_id", "left_anti")
    known = known.checkpoint()

    jobs = t.jobs.where((F.col("status") == "open") & F.col("job_title").isNotNull()).select("job_id", "job_title")
    applied = applications.select("job_id", "candidate_id").distinct()
    met = applied.join(jobs, "job_id").join(known.select("job_title", "candidate_id"), ["job_title", "candidate_id"])
    last = F.lit(k) + F.coalesce("skipped", F.lit(0))
    wanted = jobs.join(met.groupBy("job_id").agg(F.count("*").alias("skipped")), "job_id", "left").withColumn("last", last)
    blocks = wanted.withColumn("first", F.explode(F.sequence(F.lit(1).cast("long"), "last", F.lit(PLACES_PER_BLOCK).cast("long"))))
    places = F.sequence("first", F.least("last", F.col("first") + PLACES_PER_BLOCK - 1))
    looked_up = blocks.repartition("job_id", "first").select("job_id", "job_title", F.explode(places).alias("place"))
    free = looked_up.join(with_places(known), ["job_title", "place"]).join(applied, ["job_id", "candidate_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("job_id").orderBy("place"))
    return free.withColumn("rank", rank).where(F.col("rank") <= k).select("job_id", "rank", "candidate_id", "passed_interviews", "last_passed_at")


REDISCOVER_CANDIDATES_SQL = """
WITH a AS (SELECT DISTINCT application_id, candidate_id, job_id FROM applications),
known AS (SELECT j.job_title, a.candidate_id, count(DISTINCT i.interview_id) AS passed, max(i.scheduled_at) AS last
          FROM interviews i JOIN a ON a.application_id = i.application_id JOIN jobs j ON j.job_id = a.job_id
          WHERE i.result = 'pass' AND a.candidate_id IN (SELECT candidate_id FROM candidates)
            AND NOT EXISTS (SELECT 1 FROM placements p JOIN a b ON b.application_id = p.application_id
                            WHERE p.status = 'active' AND b.candidate_id = a.candidate_id)
          GROUP BY 1, 2),
ranked AS (SELECT j.job_id, row_number() OVER (PARTITION BY j.job_id ORDER BY passed DESC, last DESC, candidate_id) AS rank,
                  candidate_id, passed, last
           FROM jobs j JOIN known k ON k.job_title = j.job_title
           WHERE j.status = 'open' AND NOT EXISTS (SELECT 1 FROM a WHERE a.job_id = j.job_id AND a.candidate_id = k.candidate_id))
SELECT * FROM ranked WHERE rank <= 20
"""
