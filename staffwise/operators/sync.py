"""Bringing stored tables, and totals kept of them, up to date with a newer full export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from staffwise.functions.measures import mean_of, ratio
from staffwise.model import PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from staffwise.operators.upkeep import conform
from staffwise.plans.facts import dealt
from staffwise.plans.rollups import placement_totals_per_client
from staffwise.sources import storage
from staffwise.sources.tables import Tables


def compared(old: DataFrame, new: DataFrame, name: str) -> DataFrame:
    """One row per id of either table: `row_key`, `old` and `new` (null where absent), `change` and
    `changed_columns`; the last two are null for an unchanged row."""
    key, columns = PRIMARY_KEYS[name], SCHEMAS[name].fieldNames()

    def side(df: DataFrame, label: str) -> DataFrame:
        # Dealt first, whole rows are sorted once for dropping copies and for the join, and not before the shuffle too.
        return dealt(conform(df, name), key).dropDuplicates([key]).select(F.col(key).alias("row_key"), F.struct(*columns).alias(label))

    both = side(old, "old").join(side(new, "new"), "row_key", "full")
    differing = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(differing != "", "updated")
    return both.withColumn("change", change).withColumn("changed_columns", F.when(F.col("change") == "updated", differing))


def synced_names(folder: str) -> list[str]:
    """What `write_synced` writes to `folder`: the tables, what this run replaced of each, and the changes."""
    run = folder.rsplit("/", 1)[1]
    return [*TABLE_NAMES, *(f"history_{name}/{run}" for name in TABLE_NAMES), "changes"]


def write_synced(stored: Tables, export: Tables, work: str, folder: str) -> dict[str, DataFrame]:
    """Write the tables as `export` has them, with what was replaced and what changed. Returns each table's
    changed rows as `compared` does."""
    spark, changed = stored.spark, {}
    for name in TABLE_NAMES:
        # An unchanged row is written as it is now and not a second time as it was.
        was = F.when(F.col("change").isNotNull(), F.col("old"))
        compared(stored.get(name), export.get(name), name).withColumn("old", was).write.parquet(f"{work}/{name}")
        rows = spark.read.parquet(f"{work}/{name}")
        rows.where("new is not null").select("new.*").write.parquet(f"{folder}/{name}")
        changed[name] = rows.where("change is not null")
        replaced = changed[name].where("old is not null").select("old.*", "change")
        replaced.write.parquet(f"{folder}/history_{name}/{folder.rsplit('/', 1)[1]}")
    listed = [rows.select(F.lit(name).alias("table_name"), "row_key", "change", "changed_columns") for name, rows in changed.items()]
    reduce(DataFrame.unionByName, listed).write.parquet(f"{folder}/changes")
    return changed


def sync_store(spark: SparkSession, root: str, export: Tables, target: str | None = None) -> DataFrame:
    """Make the tables under `root` equal to `export`, copies once, and return what changed.

    Rows match by their id. Returns table_name, row_key, change (inserted, updated or deleted) and the
    names of the differing columns. The six tables are published under `target` (default: `root`), and
    the earlier versions of updated and deleted rows are added to their history (`row_history`).
    """
    out = target or root
    with storage.work_folder(spark, "compared") as work, storage.publishing(spark, out, synced_names) as folder:
        write_synced(Tables.read(spark, root), export, work, folder)
    return spark.read.parquet(storage.published(spark, out)["changes"])


def row_history(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Earlier versions of all rows of a table that syncs updated or deleted, with that `change`."""
    folders = [place for what, place in storage.published(spark, root).items() if what.startswith(f"history_{name}/")]
    schema = StructType([*SCHEMAS[name], StructField("change", StringType())])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


# Totals kept per client; counts and exact sums can take rows back as well as add them.
KEPT = (
    "jobs_opened", "placements", "active_placements", "active_bill_sum", "active_bill_n",
    "bill_sum", "bill_n", "pay_sum", "pay_n", "margin_sum", "margin_n", "pct_sum", "pct_n",
)


def totals_of(t: Tables) -> DataFrame:
    """client_name and KEPT for the jobs and placements in `t`; a sum of nothing is 0."""
    t = t.with_table("jobs", t.jobs.dropDuplicates(["job_id"]))
    jobs = t.jobs.groupBy("client_name").agg(F.count("*").alias("jobs_opened"))
    placements = placement_totals_per_client(t).select("client_name", *KEPT[1:])
    return added_up(jobs.unionByName(placements, allowMissingColumns=True))


def added_up(totals: DataFrame) -> DataFrame:
    kinds = {c: "decimal(38,18)" if c == "pct_sum" else "decimal(38,2)" if c.endswith("_sum") else "long" for c in KEPT}
    return totals.groupBy("client_name").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(kinds[c]).alias(c) for c in KEPT])


def touched(t: Tables, changed: dict[str, DataFrame], side: str) -> Tables:
    """The part of `t`, the tables before or after a sync (`side` is old or new), whose share in the totals
    may have changed: changed jobs, and placements that changed or whose application or job did."""
    jobs = changed["jobs"].select(F.col("row_key").alias("job_id"))
    applications = t.applications.join(jobs, "job_id", "left_semi").select("application_id")
    applications = applications.union(changed["applications"].select("row_key")).distinct()
    own = changed["placements"].where(f"{side} is not null").select(f"{side}.*")
    others = t.placements.join(applications, "application_id", "left_semi")
    placements = own.unionByName(others.select(own.columns)).dropDuplicates(["placement_id"])
    of_placements = t.applications.join(placements.select("application_id"), "application_id", "left_semi")
    return Tables(**dict(t.items()) | {"jobs": t.jobs.dropDuplicates(["job_id"]), "placements": placements, "applications": of_placements})


def client_report(totals: DataFrame) -> DataFrame:
    """Rates and means per client from kept totals."""
    none = F.col("active_bill_n") == 0
    return totals.select(
        "client_name",
        "jobs_opened",
        "placements",
        ratio("placements", "jobs_opened").alias("fill_rate"),
        "active_placements",
        F.when(~none, F.col("active_bill_sum")).cast("double").alias("sum_bill_rates_active"),
        mean_of("bill_sum", "bill_n").alias("avg_bill_rate"),
        mean_of("pay_sum", "pay_n").alias("avg_pay_rate"),
        mean_of("margin_sum", "margin_n").alias("avg_margin"),
        F.try_divide(F.col("pct_sum").cast("double"), F.col("pct_n")).alias("avg_margin_pct"),
    )


def incremental_kpi_refresh(spark: SparkSession, root: str, export: Tables) -> DataFrame:
    """Bring the tables under `root` and the totals kept per client up to date with `export`, and return
    each client's jobs, placements, fill rate, active billing and mean rates.

    Only changed jobs, and placements that changed or whose application or job did, are summed: as they
    were, to be taken off the totals, and as they are now, to be added. Clients without jobs left drop out.
    Tables and totals are published in one step, so a run that stops midway and is repeated counts no
    change twice, and a second run with the same export finds nothing to do. Where no totals are kept yet,
    they are first computed from the stored tables.
    """
    stored, places = Tables.read(spark, root), storage.published(spark, root)
    kept = spark.read.parquet(places["client_totals"]) if "client_totals" in places else totals_of(stored)
    with (
        storage.work_folder(spark, "compared") as work,
        storage.publishing(spark, root, lambda folder: [*synced_names(folder), "client_totals"]) as folder,
    ):
        changed = write_synced(stored, export, work, folder)
        now = Tables(**{name: spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}") for name in TABLE_NAMES})
        parts = [kept]
        for t, side, sign in ((stored, "old", -1), (now, "new", 1)):
            part = touched(t, changed, side)
            jobs = changed["jobs"].where(f"{side} is not null").select(f"{side}.client_name", F.lit(sign).alias("jobs_opened"))
            placements = placement_totals_per_client(part).select("client_name", *[(F.col(c) * sign).alias(c) for c in KEPT[1:]])
            parts += [jobs, placements]
        totals = added_up(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)).where("jobs_opened > 0")
        totals.write.parquet(f"{folder}/client_totals")
    return client_report(spark.read.parquet(storage.published(spark, root)["client_totals"]))
