"""Streaming counts: late and repeated rows, and a stop and restart midway."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from oracle import assert_same_rows, rows_of_spark
from staffwise.operators import pipeline
from staffwise.sources.tables import read_table
from staffwise.streaming import live_counts


def test_funnel_counts_stream_survives_restart_and_repeats(spark, root):
    apps = read_table(spark, f"{root}/sf0.001", "applications")
    work = tempfile.mkdtemp(prefix="stream-test-")
    source, out, ck = f"{work}/source", f"{work}/out", f"{work}/ck"
    # Recent applications arrive first, then the job stops.
    cut = F.lit("2024-07-01").cast("timestamp")
    recent = apps.where(F.col("applied_at") >= cut)
    recent.coalesce(1).write.parquet(source)
    live_counts.run_counts_stream(spark, source, "applications", "application_id", ["stage"], "applications", out, ck, 1)
    # After the restart the older rows arrive late, with a second delivery of every row seen so far.
    apps.where((F.col("applied_at") < cut) | F.col("applied_at").isNull()).coalesce(1).write.mode("append").parquet(source)
    recent.coalesce(1).write.mode("append").parquet(source)
    got = live_counts.run_counts_stream(spark, source, "applications", "application_id", ["stage"], "applications", out, ck, 1)
    want = pipeline.funnel_counts(spark, f"{root}/sf0.001")
    assert_same_rows(rows_of_spark(got.select("stage", "applications")), rows_of_spark(want))


def test_weekly_starts_stream_matches_batch(spark, root):
    folder = f"{root}/odd"
    got = live_counts.weekly_starts_stream(spark, folder)
    want = pipeline.weekly_placement_trend(spark, folder)
    assert_same_rows(rows_of_spark(got), rows_of_spark(want))


def test_stream_leaves_the_session_state_store_setting_alone(spark, root):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    live_counts.funnel_counts_stream(spark, f"{root}/sf0.001").collect()
    assert spark.conf.get(key, None) == before
