"""Sketch-based estimates for per-client figures whose exact form needs every value in one place.

Distinct applicants: a HyperLogLog sketch per job, merged per client. Sketches are small and
mergeable, so the hot job and the big clients cost one partial sketch per task instead of a
shuffle of every candidate id.

Median days to fill: a quantile summary per client (Greenwald-Khanna, merged across tasks) with a
relative rank error of 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.functions.measures import utc_date
from staffwise.plans.facts import applications_by_id, join_jobs, jobs_of, placements_with_job
from staffwise.sources.tables import Tables, reads_tables

# log2 of the HLL register count: 2^14 registers give about 0.8% standard error.
HLL_LG_K = 14
# Rank error 1 / 10,000 of the group size.
QUANTILE_ACCURACY = 10_000


@reads_tables
def approx_distinct_applicants_by_client(t: Tables, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per client: exact distinct applications and an estimate of distinct non-null applicants."""
    apps = applications_by_id(t, "job_id", "candidate_id")
    per_job = apps.groupBy("job_id").agg(
        F.count("*").alias("applications"), F.hll_sketch_agg("candidate_id", lg_k).alias("sketch")
    )
    g = per_job.join(jobs_of(t, "client_name"), "job_id").groupBy("client_name").agg(
        F.sum("applications").cast("long").alias("applications"), F.hll_union_agg("sketch").alias("sketch")
    )
    return g.select(
        "client_name", "applications", F.hll_sketch_estimate("sketch").cast("double").alias("applicants_estimate")
    ).orderBy(F.desc("applications"), F.asc_nulls_last("client_name"))


@reads_tables
def approx_median_fill_days_by_client(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per client: exact placement count and a median days-to-fill within the summary's rank error."""
    facts = join_jobs(placements_with_job(t, "start_date"), t, "client_name", "created_at")
    days = F.datediff("start_date", utc_date("created_at"))
    return (
        facts.groupBy("client_name")
        .agg(
            F.count("*").alias("placements"),
            F.percentile_approx(days, 0.5, accuracy).cast("int").alias("median_days_estimate"),
        )
        .orderBy(F.desc("placements"), F.asc_nulls_last("client_name"))
    )
