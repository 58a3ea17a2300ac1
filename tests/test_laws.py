"""Laws the reports obey on the odd copy of the tables, and results that do not depend on how
Spark partitions the work."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of_spark
from staffwise.operators import delivery, pipeline, quality, recruiting, sales, scorecards, upkeep
from staffwise.sources.storage import published
from staffwise.sources.tables import Tables


@pytest.fixture(scope="module")
def odd(spark, root):
    return Tables.read(spark, f"{root}/odd")


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_stage_counts_sum_to_distinct_applications(odd):
    assert total(pipeline.funnel_counts(odd), "applications") == odd.applications.select("application_id").distinct().count()


def test_client_counts_never_exceed_global_counts(odd):
    assert total(delivery.active_placements_by_client(odd), "active_placements") <= delivery.active_placements(odd).first()[0]
    per_stage = {r.stage: r.applications for r in pipeline.funnel_counts(odd).collect()}
    by_client = sales.client_funnel_counts(odd).groupBy("stage").agg(F.sum("applications").alias("n")).collect()
    assert all(r.n <= per_stage[r.stage] for r in by_client)


def test_source_and_status_counts_sum_to_ids(odd):
    assert total(recruiting.candidates_by_source(odd), "candidates") == odd.candidates.select("candidate_id").distinct().count()
    assert total(pipeline.placements_by_status(odd), "placements") == odd.placements.select("placement_id").distinct().count()
    assert total(sales.jobs_opened_by_client(odd), "jobs_opened") == odd.jobs.count()
    assert total(pipeline.weekly_placement_trend(odd), "placements") == odd.placements.select("placement_id").distinct().count()


def test_reconciled_placements_pass_the_status_checks(spark, odd):
    fixed = odd.with_table("placements", upkeep.reconciled_status(odd.placements))
    assert quality.dq_ended_without_end_date(fixed).count() == 0
    assert quality.dq_active_with_end_date(fixed).count() == 0


def test_create_tables_makes_empty_typed_tables_and_keeps_existing_ones(spark):
    root = tempfile.mkdtemp(prefix="create-test-")
    upkeep.create_tables(spark, root)
    t = Tables.read(spark, root)
    assert all(df.count() == 0 for _, df in t.items())
    spark.range(1).selectExpr("1L AS job_id").write.mode("append").parquet(published(spark, root)["jobs"])
    upkeep.create_tables(spark, root)
    assert Tables.read(spark, root).jobs.count() == 1


PARTITION_SENSITIVE = {
    "client_scorecard": scorecards.client_scorecard,
    "skill_scorecard": scorecards.skill_scorecard,
    "time_to_fill_by_client": sales.time_to_fill_by_client,
    "source_conversion": recruiting.source_conversion,
    "weekly_activity_trend": scorecards.weekly_activity_trend,
    "margin_by_client": delivery.margin_by_client,
}


@pytest.mark.parametrize("name", sorted(PARTITION_SENSITIVE))
def test_results_do_not_depend_on_partitioning(spark, odd, name):
    fn = PARTITION_SENSITIVE[name]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(fn(odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(fn(odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(one, many)


ZONE_SENSITIVE = {
    "time_to_fill": pipeline.time_to_fill,
    "open_job_aging": pipeline.open_job_aging,
    "weekly_activity_trend": scorecards.weekly_activity_trend,
    "time_to_first_interview": recruiting.time_to_first_interview,
    "dq_target_before_created": quality.dq_target_before_created,
}


@pytest.mark.parametrize("name", sorted(ZONE_SENSITIVE))
def test_results_do_not_depend_on_the_session_time_zone(spark, odd, name):
    def as_epoch(df):
        # Timestamps leave as epoch seconds so the comparison itself is zone-free.
        cols = [F.unix_timestamp(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return rows_of_spark(df.select(*cols))

    fn = ZONE_SENSITIVE[name]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = as_epoch(fn(odd))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        pacific = as_epoch(fn(odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(utc, pacific)


def test_report_aliases_rename_only(odd):
    assert sorted(map(tuple, delivery.weekly_starts(odd).collect())) == sorted(map(tuple, pipeline.weekly_placement_trend(odd).collect()))
    assert pipeline.placement_status_counts(odd).columns == ["status", "count"]
    assert sales.client_job_counts(odd).columns == ["client_name", "jobs"]
    assert recruiting.drop_off_points(odd).collect() == pipeline.funnel_counts(odd).collect()


def test_lazy_cascading_delete_matches_its_counts(odd):
    remaining = upkeep.delete_cascading(odd)
    gone = odd.jobs.where("status = 'canceled'").select("job_id")
    assert remaining.jobs.join(gone, "job_id", "left_semi").count() == 0
    assert remaining.candidates.count() == odd.candidates.count()


def test_hot_job_split_join_equals_a_plain_join(spark):
    from builders import application, job, placement, tables

    from staffwise.plans.facts import join_jobs, jobs_of, placements_with_job

    # Job 1 holds half of all placements; job 9 is dangling and a NULL job_id is present.
    apps = [application(i, job_id=1 if i <= 100 else (i % 7) + 2) for i in range(1, 201)]
    apps += [application(201, job_id=9), application(202, job_id=None)]
    t = tables(
        spark,
        jobs=[job(j, client=f"C{j % 3}") for j in range(1, 9)],
        applications=apps,
        placements=[placement(i, i) for i in range(1, 203)],
    )
    rows = placements_with_job(t, "start_date")
    split = join_jobs(rows, t, "client_name")
    plain = rows.join(jobs_of(t, "client_name"), "job_id")
    assert_same_rows(rows_of_spark(split), rows_of_spark(plain))
    hot_ids = split.where(F.col("job_id") == 1).count()
    assert hot_ids == 100


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_hot_key_split_matches_plain_join(spark, how):
    from staffwise.plans.facts import join_split_hot

    # Key 1 holds 60% of the rows, key 7 is missing on the right, and NULL keys appear on both sides.
    rows = spark.createDataFrame([(i, 1 if i < 60 else i % 9) for i in range(100)] + [(100, None)], "id long, k long")
    right = spark.createDataFrame([(k, f"v{k}") for k in range(0, 9) if k != 7] + [(None, "null")], "k long, v string")
    assert_same_rows(rows_of_spark(join_split_hot(rows, right, "k", how)), rows_of_spark(rows.join(right, "k", how)))


def test_reports_take_a_session_and_folder_with_parameters(spark, root, odd):
    from builders import ts

    folder = f"{root}/odd"
    via_path = sales.stuck_jobs_by_client(spark, folder, as_of=ts("2024-12-01 00:00"), days=10)
    via_tables = sales.stuck_jobs_by_client(odd, as_of=ts("2024-12-01 00:00"), days=10)
    assert sorted(map(tuple, via_path.collect())) == sorted(map(tuple, via_tables.collect()))


def test_tables_read_another_layout(spark, root):
    folder = tempfile.mkdtemp(prefix="layout-test-")
    for name, df in Tables.read(spark, f"{root}/sf0.001").items():
        df.write.parquet(f"{folder}/{name}/current")
    t = Tables.read(spark, folder, layout="{root}/{name}/current")
    assert pipeline.funnel_counts(t).collect() == pipeline.funnel_counts(spark, f"{root}/sf0.001").collect()
