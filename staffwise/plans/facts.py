"""Shared building blocks: repeated deliveries removed, placements attributed to jobs and clients.

The raw tables repeat some rows as exact copies (same id, same values). Every report counts ids,
so copies are dropped before anything is summed. A copy shares all columns with its original, so
hash-partitioning on any one column brings copies together; choosing the column the next join or
aggregation uses lets one shuffle do both jobs.

A single job can hold a tenth of all applications, and a few clients hold most jobs. Reports that
roll up to jobs or clients therefore aggregate per application or per job first (map-side partial
aggregation absorbs the hot key) and join the small per-job result to `jobs` afterwards. Reports
that need every row with its job split the hot jobs off first (`join_jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.sources.tables import Tables


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """`df` hash-partitioned on `keys` into as many partitions as `spark.sql.shuffle.partitions` says.

    Adaptive execution merges partitions until they have a certain size in bytes. The rows joined here are
    so narrow that a merged one holds millions of them, which take gigabytes to sort or group in one task.
    Partitions asked for by number stay apart, also in a join or aggregation on `keys` that follows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def unique_rows(df: DataFrame, key: str, *cols: str, ident: str | None = None, done: bool = False) -> DataFrame:
    """`cols` of `df` with repeated deliveries dropped, hash-partitioned on `key`.

    `ident` is the table's own id (default: `key`). Copies share their id, so one row per id is
    kept; the other columns ride along as `first()` values, which Catalyst prunes when a report
    does not use them. Rows are hash-partitioned on `key` first (`dealt`), since copies are too few for
    map-side combining to pay. When `key` is another column than the id (application_id for a child
    table), copies still meet in one partition, and the join or aggregation on `key` that follows
    reuses the partitioning instead of shuffling again. `key` must
    spread rows evenly: an id or application_id, never a job or candidate id, which can be hot.
    Filter before calling, so the shuffle only carries rows that matter. `done` says the rows are
    already free of repeats (a de-duplicated snapshot), so only the projection remains.
    """
    ident = ident or key
    keep = list(dict.fromkeys([key, ident, *cols]))
    rows = df.select(*keep)
    if done:
        return rows
    return dealt(rows, key).dropDuplicates(list(dict.fromkeys([ident, key])))


def applications_by_id(t: Tables, *cols: str) -> DataFrame:
    """One row per stored application_id with the given columns."""
    return unique_rows(t.applications, "application_id", *cols, done=t.deduplicated)


def placements_by_application(t: Tables, *cols: str) -> DataFrame:
    """One row per placement, partitioned by application_id for the join to applications."""
    return unique_rows(t.placements, "application_id", "placement_id", *cols, ident="placement_id", done=t.deduplicated)


def placements_with_job(t: Tables, *cols: str) -> DataFrame:
    """Distinct placements whose application exists, with that application's job_id.

    Placements with no stored application drop out. job_id may still be NULL or dangling; the join
    to `jobs` that follows decides attribution.
    """
    if t.placed is not None:
        return t.placed.select(*dict.fromkeys(["application_id", "placement_id", *cols, "job_id"]))
    p = placements_by_application(t, *cols)
    a = applications_by_id(t, "job_id")
    return p.join(a, "application_id")


def jobs_of(t: Tables, *cols: str) -> DataFrame:
    """Job columns keyed by job_id (job ids are unique in storage)."""
    return t.jobs.select("job_id", *[c for c in cols if c != "job_id"])


def join_split_hot(rows: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """`rows.join(right, key, how)` for inner, left, left_semi and left_anti joins, safe against hot keys.

    A key is hot when it has more rows than a shuffle partition's fair share, which at most as many keys
    can have as there are partitions. Hot keys are found from per-key counts (partial aggregation, so a
    hot key is one row per task). The `right` rows of these few keys are broadcast and joined without
    moving `rows`; every other row takes an ordinary join that no longer meets a hot key. `right` has
    one row per key. The branches share their scans and shuffles through exchange reuse.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_key = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    fair_share = per_key.agg(F.sum("_rows") / partitions)
    hot = per_key.where(F.col(key).isNotNull() & (F.col("_rows") > fair_share.scalar())).select(key)
    hot_right = right.join(F.broadcast(hot), key, "left_semi")
    hot_rows = rows.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(hot_right), key, how)
    cold_rows = rows.join(F.broadcast(hot), key, "left_anti").join(right, key, how)
    return hot_rows.unionByName(cold_rows)


def join_jobs(rows: DataFrame, t: Tables, *cols: str) -> DataFrame:
    """Row-level inner join of `rows` (with a job_id) to job columns, hot jobs split off."""
    return join_split_hot(rows, jobs_of(t, *cols), "job_id")


def per_application_activity(t: Tables) -> DataFrame:
    """Per application_id: distinct interviews, offers, accepted offers and placements.

    Child rows are counted against the application_id they carry; whether that application exists
    is decided by the caller's join. One row per application_id with any child row.
    """
    zero = F.lit(0).cast("long")
    i = unique_rows(t.interviews, "application_id", "interview_id", ident="interview_id", done=t.deduplicated).groupBy("application_id").agg(
        F.count("*").alias("interviews"), zero.alias("offers"), zero.alias("accepted_offers"), zero.alias("placements")
    )
    o = t.offers.select("application_id", "offer_id", "result").groupBy("application_id").agg(
        zero.alias("interviews"),
        F.count("*").alias("offers"),
        F.count(F.when(F.col("result") == "accepted", 1)).alias("accepted_offers"),
        zero.alias("placements"),
    )
    p = unique_rows(t.placements, "application_id", "placement_id", ident="placement_id", done=t.deduplicated).groupBy("application_id").agg(
        zero.alias("interviews"), zero.alias("offers"), zero.alias("accepted_offers"), F.count("*").alias("placements")
    )
    counts = ["interviews", "offers", "accepted_offers", "placements"]
    return i.unionByName(o).unionByName(p).groupBy("application_id").agg(*[F.sum(c).alias(c) for c in counts])
