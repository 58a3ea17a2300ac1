"""Placement starts to expect in the coming weeks, from how past applications went on."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffwise.model import DEFAULT_AS_OF
from staffwise.plans.weeks import is_monday, monday, next_monday, week_number, week_of, with_first_dates
from staffwise.sources.tables import Tables, reads_tables


COUNTS = ("seen", "begun", "open", "actual")


def open_spells(t: Tables, today: Column) -> DataFrame:
    """How many applications were open at one step over the same run of Mondays, up to `today`.

    `first` and `until` are the run's first Monday and the one after its last, `born` the week from which
    the wait at the step counts, and `started` the week of the first placement start, if any.
    """
    rows = with_first_dates(t, "applied_at", "rejected_at")
    later = today + 1
    at = {
        name: F.coalesce(next_monday(column), later)
        for name, column in {"applied": "applied_at", "interviewed": "interviewed_at", "offered": "offered_at"}.items()
    }
    closed = F.least(F.coalesce(next_monday("rejected_at"), later), F.coalesce(next_monday("started_at"), later), later)
    ends = {"applied": F.least(at["interviewed"], at["offered"], closed), "interviewed": F.least(at["offered"], closed), "offered": closed}
    since = {"applied": "applied_at", "interviewed": "interviewed_at", "offered": "offered_at"}
    spells = [
        F.struct(
            F.lit(step).alias("step"),
            (at[step] - is_monday(since[step]).cast("long")).alias("born"),
            F.greatest(at["applied"], at[step]).alias("first"),
            ends[step].alias("until"),
        )
        for step in at
    ]
    spelled = rows.select(F.inline(F.array(*spells)), week_number("started_at").alias("started"))
    return spelled.where("first < until").groupBy("step", "born", "first", "until", "started").agg(F.count("*").alias("n"))


@reads_tables
def pipeline_forecast(t: Tables, as_of: datetime = DEFAULT_AS_OF, weeks: int = 8) -> DataFrame:
    """Expected and actual placement starts for each of the `weeks` weeks from as_of's Monday on.

    An open application's chance to start in its k-th week from now is the share that did so among all that
    were open on an earlier Monday at the same step (applied, interviewed, offered) after as many weeks of
    waiting. Only weeks that were over by today teach, so what happens later changes `actual_starts` alone.
    A forecast for a past date can therefore be compared with what happened.
    """
    today = week_of(as_of)
    spells = open_spells(t, today).select("*", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("k"))
    # A run of Mondays teaches week k as far as that week was over by today.
    taught = F.least(F.col("until"), today - F.col("k") + 1)
    before_start = F.col("started") - F.col("k") + 1
    teaches = F.col("first") < taught
    started = (F.col("started") < today) & (before_start >= F.col("first")) & (before_start < F.col("until"))
    is_open = (F.col("first") <= today) & (F.col("until") > today)

    def note(monday_at: Column, **counts) -> Column:
        """Counts for applications that had waited from `born` to a Monday."""
        values = [F.when(*counts[c]).otherwise(0).alias(c) if c in counts else F.lit(0).cast("long").alias(c) for c in COUNTS]
        return F.struct("step", "k", (monday_at - F.col("born")).alias("wait"), *values)

    n = F.col("n")
    notes = spells.select(
        F.inline(
            F.array(
                # Applications seen waiting: more from a run's first wait on, less after its last.
                note(F.col("first"), seen=(teaches, n)),
                note(taught, seen=(teaches, -n)),
                note(before_start, begun=(started, n)),
                note(today, open=(is_open, n), actual=(is_open & (F.col("started") == today + F.col("k") - 1), n)),
            )
        )
    )
    summed = notes.where("seen != 0 or begun != 0 or open != 0").groupBy("step", "k", "wait").agg(*[F.sum(c).alias(c) for c in COUNTS])
    by_wait = Window.partitionBy("step", "k").orderBy("wait")
    chance = F.when(F.col("begun") > 0, F.col("begun") / F.col("seen")).otherwise(0.0)
    found = summed.withColumn("seen", F.sum("seen").over(by_wait)).groupBy("k")
    found = found.agg(F.sum(F.col("open") * chance).alias("expected"), F.sum("actual").alias("actual"))
    return (
        t.spark.range(1, weeks + 1)
        .withColumnRenamed("id", "k")
        .join(found, "k", "left")
        .orderBy("k")
        .select(
            monday(today + F.col("k") - 1).alias("week"),
            F.coalesce("expected", F.lit(0.0)).alias("expected_starts"),
            F.coalesce("actual", F.lit(0)).alias("actual_starts"),
        )
    )


# Repeats every application for every Monday on which it was open.
PIPELINE_FORECAST_SQL = """
WITH a AS (SELECT DISTINCT application_id, applied_at AT TIME ZONE 'UTC' AS applied, rejected_at AT TIME ZONE 'UTC' AS rejected FROM applications),
f AS (SELECT a.*, i.at AS interviewed, o.at AS offered, p.at AS started FROM a
      LEFT JOIN (SELECT application_id, min(scheduled_at) AT TIME ZONE 'UTC' AS at FROM interviews GROUP BY 1) i USING (application_id)
      LEFT JOIN (SELECT application_id, min(offered_at) AT TIME ZONE 'UTC' AS at FROM offers GROUP BY 1) o USING (application_id)
      LEFT JOIN (SELECT application_id, CAST(min(start_date) AS TIMESTAMP) AS at FROM placements GROUP BY 1) p USING (application_id)),
m AS (SELECT unnest(generate_series(TIMESTAMP '2015-01-05', TIMESTAMP '2024-12-30', INTERVAL 7 DAY)) AS monday),
s AS (SELECT monday, started, CASE WHEN offered < monday THEN 'offered' WHEN interviewed < monday THEN 'interviewed' ELSE 'applied' END AS step,
             (epoch_us(monday) - epoch_us(CASE WHEN offered < monday THEN offered WHEN interviewed < monday THEN interviewed ELSE applied END))
             // 604800000000 AS wait
      FROM f JOIN m ON applied < monday AND coalesce(rejected >= monday, true) AND coalesce(started >= monday, true)),
k AS (SELECT unnest(range(1, 9)) AS k),
c AS (SELECT step, wait, k, avg(CASE WHEN started >= monday + (k - 1) * INTERVAL 7 DAY AND started < monday + k * INTERVAL 7 DAY THEN 1 ELSE 0 END) AS chance
      FROM s, k WHERE monday + k * INTERVAL 7 DAY <= TIMESTAMP '2024-12-30' GROUP BY ALL),
now AS (SELECT * FROM s WHERE monday = TIMESTAMP '2024-12-30')
SELECT TIMESTAMP '2024-12-30' + (k - 1) * INTERVAL 7 DAY AS week,
       coalesce((SELECT sum(chance) FROM now JOIN c ON c.step = now.step AND c.wait = now.wait WHERE c.k = k.k), 0) AS expected_starts,
       (SELECT count(*) FROM now WHERE started >= monday + (k - 1) * INTERVAL 7 DAY AND started < monday + k * INTERVAL 7 DAY) AS actual_starts
FROM k
"""
