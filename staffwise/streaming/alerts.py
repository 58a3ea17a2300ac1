"""Alerts that stay right while events arrive as streams, in any order, late and repeatedly.

The state per application is a set of dates, in which a repeated row changes nothing. When a row arrives, its
application is judged anew: its former alerts are withdrawn and those that now hold take their place. No
watermark is set, because a row may disprove an alert however late it comes; the state is small, spread
over the shuffle partitions and kept in RocksDB.

Each batch publishes the updated alerts. Writing a batch again after a stop gives the same table, so a restart
from the checkpoint loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.functions.measures import DAY_MICROS, instant, utc_date
from staffwise.model import DEFAULT_AS_OF, OPEN_STAGES
from staffwise.plans.weeks import day_start
from staffwise.sources import storage
from staffwise.sources.tables import table_path
from staffwise.streaming.live_counts import publish_each_batch, read_stream, run_to_end


def keep_alerts(known: DataFrame, judge: Callable[[DataFrame], DataFrame], output: str, checkpoint: str) -> DataFrame:
    """Consume what is available of `known`, a running state per application_id, and return all alerts that
    `judge` finds in the latest states."""
    spark = known.sparkSession

    def updated(batch: DataFrame) -> DataFrame:
        # The batch is read twice, which must not update the state twice.
        path = f"{storage.run_folder(spark, 'alert_states')}"
        batch.write.parquet(path)
        written.append(path)
        states = spark.read.schema(batch.schema).parquet(path)
        alerts, before = judge(states), storage.published(spark, output).get("alerts")
        if before is None:
            return alerts
        return spark.read.schema(alerts.schema).parquet(before).join(states, "application_id", "left_anti").select(alerts.columns).unionByName(alerts)

    written: list[str] = []
    try:
        run_to_end(known, "update", publish_each_batch(output, "alerts", updated), checkpoint)
    finally:
        for path in written:
            storage.remove_own(spark, path)
    return spark.read.parquet(storage.published(spark, output)["alerts"])


def accepted_without_start_stream(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 30,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Accepted offers whose application had no placement start within `days` days, as of a date.

    `started_on` is a start that came later. Offers not due yet are kept as well, so a later call with the
    same `output` and `checkpoint` (new folders in shared storage by default) finds them when they are.
    """
    run = storage.run_folder(spark, "accepted_without_start_stream")
    offers, placements = (read_stream(spark, table_path(root, name), name, max_files_per_trigger) for name in ("offers", "placements"))
    accepted = offers.where(F.col("result") == "accepted").select("application_id", F.struct("offer_id", "offered_at").alias("offer"))
    known = accepted.unionByName(placements.select("application_id", "start_date"), allowMissingColumns=True)
    known = known.groupBy("application_id").agg(F.collect_set("offer").alias("offers"), F.min("start_date").alias("started_on"))

    def judge(states: DataFrame) -> DataFrame:
        rows = states.select("application_id", "started_on", F.inline("offers")).withColumn("due_date", F.date_add(utc_date("offered_at"), days))
        late = rows.where(F.col("started_on").isNull() | (F.col("started_on") > F.col("due_date")))
        return late.select("offer_id", "application_id", "offered_at", "due_date", "started_on")

    alerts = keep_alerts(known, judge, output or f"{run}/output", checkpoint or f"{run}/checkpoint")
    return alerts.where(F.col("due_date") < utc_date(instant(as_of)))


def stalled_applications_stream(
    spark: SparkSession,
    root: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 14,
    output: str | None = None,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Times when nothing followed a step of an application for `days` days: application_id, silent_since,
    alerted_at, resumed_at.

    Steps are applying, interviews and offers; a rejection or placement start closes an application.
    `resumed_at` is the next step or the closing, if any came later. Without one, only applications at an
    open stage count. `output` and `checkpoint` work as for `accepted_without_start_stream`.
    """
    run = storage.run_folder(spark, "stalled_applications_stream")
    applications, interviews, offers, placements = (
        read_stream(spark, table_path(root, name), name, max_files_per_trigger) for name in ("applications", "interviews", "offers", "placements")
    )
    known = applications.select("application_id", F.col("applied_at").alias("step"), F.col("rejected_at").alias("closing"), "stage", F.lit(True).alias("stored"))
    for more in (
        interviews.select("application_id", F.col("scheduled_at").alias("step")),
        offers.select("application_id", F.col("offered_at").alias("step")),
        placements.select("application_id", day_start("start_date").alias("closing")),
    ):
        known = known.unionByName(more, allowMissingColumns=True)
    known = known.groupBy("application_id").agg(
        F.collect_set("step").alias("steps"), F.min("closing").alias("closed_at"), F.max("stage").alias("stage"), F.max("stored").alias("stored")
    )

    def judge(states: DataFrame) -> DataFrame:
        counted = F.sort_array(F.filter("steps", lambda step: F.coalesce(step < F.col("closed_at"), F.lit(True))))
        rows = states.where("stored").select("application_id", "stage", "closed_at", counted.alias("steps"))
        rows = rows.select("*", F.posexplode("steps").alias("place", "silent_since"))
        rows = rows.withColumns(
            {
                "resumed_at": F.coalesce(F.get("steps", F.col("place") + 1), "closed_at"),
                "alerted_at": F.timestamp_micros(F.unix_micros("silent_since") + days * DAY_MICROS),
            }
        )
        silent = F.when(F.col("resumed_at").isNull(), F.col("stage").isin(*OPEN_STAGES)).otherwise(F.col("resumed_at") > F.col("alerted_at"))
        return rows.where(silent).select("application_id", "silent_since", "alerted_at", "resumed_at")

    alerts = keep_alerts(known, judge, output or f"{run}/output", checkpoint or f"{run}/checkpoint")
    return alerts.where(F.col("alerted_at") < instant(as_of))


# What the streams hold once all tables are consumed.
ACCEPTED_WITHOUT_START_STREAM_SQL = """
WITH o AS (SELECT DISTINCT offer_id, application_id, offered_at, CAST(offered_at AT TIME ZONE 'UTC' AS DATE) + 30 AS due_date
           FROM offers WHERE result = 'accepted'),
p AS (SELECT application_id, min(start_date) AS started_on FROM placements GROUP BY 1)
SELECT offer_id, o.application_id, offered_at, due_date, started_on FROM o LEFT JOIN p ON p.application_id = o.application_id
WHERE due_date < DATE '2025-01-01' AND (started_on IS NULL OR started_on > due_date)
"""
STALLED_APPLICATIONS_STREAM_SQL = """
WITH a AS (SELECT DISTINCT application_id, applied_at, rejected_at, stage FROM applications),
p AS (SELECT application_id, CAST(min(start_date) AS TIMESTAMP) AT TIME ZONE 'UTC' AS started FROM placements GROUP BY 1),
s AS (SELECT application_id, applied_at AS step FROM a UNION SELECT application_id, scheduled_at FROM interviews UNION SELECT application_id, offered_at FROM offers),
c AS (SELECT a.application_id, stage, step, least(rejected_at, started) AS closed FROM a JOIN s ON s.application_id = a.application_id
      LEFT JOIN p ON p.application_id = a.application_id WHERE coalesce(step < least(rejected_at, started), true)),
n AS (SELECT *, coalesce(lead(step) OVER (PARTITION BY application_id ORDER BY step), closed) AS resumed_at, step + INTERVAL 336 HOUR AS alerted_at FROM c)
SELECT application_id, step AS silent_since, alerted_at, resumed_at FROM n
WHERE alerted_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND CASE WHEN resumed_at IS NULL THEN stage IN ('applied', 'screened', 'submitted', 'interviewing', 'offered') ELSE resumed_at > alerted_at END
"""
