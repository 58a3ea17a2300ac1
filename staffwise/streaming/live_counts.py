"""Counts kept current while table rows arrive as a stream, late and repeated rows included.

Rows are read with Structured Streaming's file source (new Parquet files in the table's folder are
new rows). Repeated deliveries are dropped by id with streaming de-duplication, then counted with a
streaming aggregation. No watermark is set on purpose: a row may arrive however late and must still
count in its own group, so the de-duplication state keeps every id seen. That state is keyed and
spread over the shuffle partitions, and the RocksDB state store (chosen for these queries only)
keeps it on local disk rather than in executor memory. Progress (source offsets and state) lives in
the checkpoint folder, so a stopped job restarts where it left off without losing or double-counting rows.

Each micro-batch publishes the complete, updated table `counts` under the output folder.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.measures import week_start
from staffwise.model import SCHEMAS
from staffwise.sources import storage
from staffwise.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file source can watch: a table folder as it is, or a single Parquet file as a
    one-name glob in its parent folder."""
    if storage.is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return f"{parent}/{{{name}}}"
    return path


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a table as they arrive at `source`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(spark, source))


def publish_each_batch(output: str, name: str, result: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Publish `result` of each batch as `name`, keeping the one before for readers still at it and removing
    older ones that this run wrote."""
    written: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        with storage.publishing(batch.sparkSession, output, [name]) as folder:
            result(batch).write.parquet(f"{folder}/{name}")
        written.append(folder)
        if len(written) > 2:
            storage.remove_own(batch.sparkSession, written.pop(0))

    return write


def run_to_end(rows: DataFrame, mode: str, write: Callable[[DataFrame, int], None], checkpoint: str, state_store: str | None = ROCKSDB) -> None:
    """Consume everything available, restarting from `checkpoint` if it holds progress."""
    spark = rows.sparkSession
    writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    # The state store provider is fixed when the query starts; the caller's setting is restored
    # right after, so other streaming queries in the session keep their own.
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key, None)
    if state_store:
        spark.conf.set(key, state_store)
    try:
        query = writer.start()
    finally:
        if state_store:
            if previous is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous)
    query.awaitTermination()


def run_counts_stream(
    spark: SparkSession,
    source: str,
    table: str,
    id_col: str,
    group: list,
    count_name: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    state_store: str | None = ROCKSDB,
) -> DataFrame:
    """Consume everything available at `source` (restarting from `checkpoint` if it holds progress),
    keep distinct-id counts per `group`, and return the published counts table."""
    rows = read_stream(spark, source, table, max_files_per_trigger)
    counts = rows.dropDuplicates([id_col]).groupBy(*group).agg(F.count("*").alias(count_name))
    run_to_end(counts, "complete", publish_each_batch(output, "counts", lambda batch: batch), checkpoint, state_store)
    return spark.read.parquet(storage.published(spark, output)["counts"])


def funnel_counts_stream(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Applications per current stage, kept up to date from the applications stream.

    Each application counts once however often and however late it arrives; the result equals the
    batch funnel count over the same rows. `output` and `checkpoint` default to new folders under
    the cluster's shared checkpoint folder (pass the same ones again to resume).
    """
    run = storage.run_folder(spark, "funnel_counts_stream")
    out = output or f"{run}/output"
    return run_counts_stream(
        spark,
        table_path(root, "applications"),
        "applications",
        "application_id",
        ["stage"],
        "applications",
        out,
        checkpoint or f"{run}/checkpoint",
        max_files_per_trigger,
    ).select("stage", "applications")


def weekly_starts_stream(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Placement starts per ISO week (Monday 00:00 UTC), kept current from the placements stream.

    A late row updates its own week, however old; repeated deliveries count once.
    """
    run = storage.run_folder(spark, "weekly_starts_stream")
    out = output or f"{run}/output"
    return run_counts_stream(
        spark,
        table_path(root, "placements"),
        "placements",
        "placement_id",
        [week_start("start_date").alias("week")],
        "placements",
        out,
        checkpoint or f"{run}/checkpoint",
        max_files_per_trigger,
    ).where(F.col("week").isNotNull()).select("week", "placements")


# Once the whole table is consumed, the streams agree with the batch reports.
FUNNEL_COUNTS_STREAM_SQL = """
SELECT stage, count(DISTINCT application_id) AS applications FROM applications GROUP BY stage
"""
WEEKLY_STARTS_STREAM_SQL = """
SELECT CAST(date_trunc('week', start_date) AS TIMESTAMP) AS week, count(DISTINCT placement_id) AS placements
FROM placements WHERE start_date IS NOT NULL GROUP BY 1
"""
