"""Moving whole sets of linked tables: rebuilding a store from a raw export, and appending another
branch's tables with fresh ids."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.model import DEFAULT_AS_OF, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, SCHEMAS, TABLE_NAMES
from staffwise.operators.constraints import CHECK_RULES
from staffwise.operators.upkeep import apply_defaults, assign_ids, conform
from staffwise.plans.facts import join_split_hot
from staffwise.sources import storage
from staffwise.sources.tables import Tables

# Parents come before their children in the list of tables.
LINKS = {name: [fk for fk in FOREIGN_KEYS if fk.child == name] for name in TABLE_NAMES}


def keeper(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that writes a DataFrame under `folder` and reads it back."""

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    return kept


def in_order(rows: DataFrame, key: str) -> DataFrame:
    """`rows` by ascending `key`, copies once, with each row's place as `_at`.

    Once written, `_at` stands for a row, so that only keys pass through the joins that follow.
    """
    once = rows.repartitionByRange(key).dropDuplicates([key]).sortWithinPartitions(key)
    return once.withColumn("_at", F.monotonically_increasing_id())


def judged(rows: DataFrame, name: str, sound: dict[str, DataFrame], kept: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """`rows` of a table, copies once, with the first `reason` against loading each, or null.

    `sound` has the loadable rows of the tables that this one refers to. `kept` writes the rows once, and then
    only keys and reasons, since several later steps read them.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED[name]])
    broken = reduce(lambda a, b: a | b, [F.coalesce(F.expr(rule), F.lit(False)) for _, rule in CHECK_RULES.get(name, [])], F.lit(False))
    key, links = PRIMARY_KEYS[name], [fk.column for fk in LINKS[name]]
    rows = kept(in_order(rows, key).withColumn("reason", F.when(missing, "null").when(broken, "check")), f"{name}_once")
    if not links:
        return rows.drop("_at")
    keys = rows.select("_at", key, *links, "reason")
    for fk in LINKS[name]:
        parents = sound[fk.parent].select(F.col(fk.parent_column).alias(fk.column), F.lit(True).alias("_found"))
        keys = join_split_hot(keys, parents, fk.column, "left") if fk.hot_parents else keys.join(parents, fk.column, "left")
        keys = keys.withColumn("reason", F.coalesce("reason", F.when(F.col("_found").isNull(), "parent"))).drop("_found")
        if fk.hot_parents:
            keys = kept(keys, f"{name}_after_{fk.column}")
    if name == "applications":
        first = keys.where("reason is null").groupBy(*links).agg(F.min(key).alias("_first"))
        later = F.when(F.col(key) > F.col("_first"), "repeat")
        keys = keys.join(first, links, "left").withColumn("reason", F.coalesce("reason", later))
    # Few rows have a reason, and these few can be sent to the others.
    aside = kept(keys.where("reason is not null").select("_at", "reason"), f"{name}_reasons")
    return rows.drop("reason").join(aside, "_at", "left").select(*SCHEMAS[name].fieldNames(), "reason")


def rebuild_store(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load every sound row of the raw tables under `root` once into `target` and set the others aside.

    A row is set aside for a missing required value (`null`), a broken value rule (`check`), a parent
    that isn't loaded (`parent`), or an earlier application for the same candidate and job (`repeat`),
    whichever comes first. Returns table_name, row_key and reason of each; the full rows are published
    beside the six tables as `aside_<table>`. All are published in one step, to a new folder in shared
    storage by default.
    """
    raw = Tables.read(spark, root)
    out = target or storage.run_folder(spark, "rebuild_store")
    aside = {name: f"aside_{name}" for name in TABLE_NAMES}
    with storage.work_folder(spark, "judged") as work, storage.publishing(spark, out, [*TABLE_NAMES, *aside.values()]) as folder:
        kept, sound = keeper(spark, work), {}
        for name in TABLE_NAMES:
            rows = judged(raw.get(name), name, sound, kept)
            sound[name] = rows.where("reason is null").drop("reason")
            sound[name].write.parquet(f"{folder}/{name}")
            rows.where("reason is not null").write.parquet(f"{folder}/{aside[name]}")
    places = storage.published(spark, out)
    found = [
        spark.read.parquet(places[aside[name]]).select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEYS[name]).alias("row_key"), "reason")
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, found)


def _judged_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        key = PRIMARY_KEYS[name]
        missing = " OR ".join(f"{c} IS NULL" for c in REQUIRED[name])
        broken = " OR ".join(f"coalesce({rule}, false)" for _, rule in CHECK_RULES.get(name, [])) or "false"
        orphan = " OR ".join(f"{fk.column} NOT IN (SELECT {fk.parent_column} FROM ok_{fk.parent})" for fk in LINKS[name]) or "false"
        source = f"SELECT *, CASE WHEN {missing} THEN 'null' WHEN {broken} THEN 'check' WHEN {orphan} THEN 'parent' END AS reason FROM (SELECT DISTINCT * FROM {name})"
        if name == "applications":
            source = f"""SELECT * REPLACE (CASE WHEN reason IS NULL AND row_number() OVER (PARTITION BY reason, candidate_id, job_id
                         ORDER BY application_id) > 1 THEN 'repeat' ELSE reason END AS reason) FROM ({source})"""
        parts += [f"j_{name} AS ({source})", f"ok_{name} AS (SELECT {key} FROM j_{name} WHERE reason IS NULL)"]
    return "WITH " + ",\n".join(parts)


REBUILD_STORE_SQL = _judged_sql() + "\nUNION ALL\n".join(
    f"\nSELECT '{name}' AS table_name, {PRIMARY_KEYS[name]} AS row_key, reason FROM j_{name} WHERE reason IS NOT NULL" for name in TABLE_NAMES
)

REFERENCES = ("candidate_id", "job_id", "application_id")


def append_linked_tables(
    spark: SparkSession, root: str, batch: Tables | None = None, target: str | None = None, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append a batch of all six tables, linked by ids of its own, to the tables under `root`.

    Added rows get fresh ids after the largest stored one, in the order of their batch ids, and refer to
    their parents' new ids. Copies count once, and a row whose parent isn't in the batch or stays out
    stays out too. The tables after the append are published under `target` (a new folder in shared
    storage by default), with the rows that stay out as `out_<table>`. The default batch is the stored
    tables themselves. Returns table_name, batch_id, new_id and the new references of each added row.
    """
    stored = Tables.read(spark, root)
    batch = batch or stored
    out = target or storage.run_folder(spark, "append_linked_tables")
    names = [*TABLE_NAMES, *(f"out_{name}" for name in TABLE_NAMES), "added"]
    with storage.work_folder(spark, "appended") as work, storage.publishing(spark, out, names) as folder:
        kept, renumbered = keeper(spark, work), {}
        for name in TABLE_NAMES:
            key, links = PRIMARY_KEYS[name], [fk.column for fk in LINKS[name]]
            rows = kept(in_order(batch.get(name), key), f"{name}_once")
            keys = rows.select("_at", F.col(key).alias("batch_id"), *links)
            for fk in LINKS[name]:
                ids = renumbered[fk.parent].select(F.col("batch_id").alias(fk.column), F.col("new_id").alias(f"_{fk.column}"))
                keys = join_split_hot(keys, ids, fk.column, "left") if fk.hot_parents else keys.join(ids, fk.column, "left")
                keys = kept(keys.drop(fk.column), f"{name}_after_{fk.column}")
            linked = reduce(lambda a, b: a & b, [F.col(f"_{c}").isNotNull() for c in links], F.lit(True))
            # Few rows stay out, and written by themselves they are known to be few enough to send to the others.
            unlinked = kept(keys.where(~linked).select("_at"), f"{name}_unlinked")
            rows.join(unlinked, "_at", "left_semi").select(batch.get(name).columns).write.parquet(f"{folder}/out_{name}")
            new = keys.where(linked).select("_at", "batch_id", *(F.col(f"_{c}").alias(c) for c in links))
            top = stored.get(name).agg(F.max(key)).first()[0] or 0
            new = assign_ids(new, "new_id", ["_at"], top + 1, f"{work}/{name}_sorted")
            added = rows.drop(key, *links).join(new.select("_at", F.col("new_id").alias(key), *links), "_at").drop("_at")
            after = conform(stored.get(name), name).unionByName(apply_defaults(added, name, as_of))
            after.write.parquet(f"{folder}/{name}")
            new_references = [(F.col(c) if c in links else F.lit(None).cast("long")).alias(c) for c in REFERENCES]
            renumbered[name] = new.select(F.lit(name).alias("table_name"), "batch_id", "new_id", *new_references)
        reduce(DataFrame.unionByName, renumbered.values()).write.parquet(f"{folder}/added")
    return spark.read.parquet(storage.published(spark, out)["added"])


def _renumbered_sql() -> str:
    parts = []
    for name in TABLE_NAMES:
        key = PRIMARY_KEYS[name]
        joins = " ".join(f"JOIN n_{fk.parent} p{i} ON p{i}.batch_id = b.{fk.column}" for i, fk in enumerate(LINKS[name]))
        new = {fk.column: f"p{i}.new_id" for i, fk in enumerate(LINKS[name])}
        columns = ", ".join(f"{new.get(c, 'NULL::BIGINT')} AS {c}" for c in REFERENCES)
        parts.append(
            f"n_{name} AS (SELECT '{name}' AS table_name, b.{key} AS batch_id, (SELECT coalesce(max({key}), 0) FROM {name}) "
            f"+ row_number() OVER (ORDER BY b.{key}) AS new_id, {columns} FROM (SELECT DISTINCT * FROM {name}) b {joins})"
        )
    return "WITH " + ",\n".join(parts) + "\nUNION ALL\n".join(f"\nSELECT * FROM n_{name}" for name in TABLE_NAMES)


APPEND_LINKED_TABLES_SQL = _renumbered_sql()
