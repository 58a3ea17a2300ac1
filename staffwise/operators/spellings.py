"""One spelling for client names and category values that differ only in case, spaces or dashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.model import CATEGORY_COLUMNS, PRIMARY_KEYS
from staffwise.operators.upkeep import write_tables
from staffwise.plans.facts import join_split_hot
from staffwise.sources import storage
from staffwise.sources.tables import Tables

# Beyond so many respelled values, rows are joined to them by a shuffle.
MAX_BROADCAST_VALUES = 100_000

# Columns whose spellings are made one.
SPELLED_COLUMNS: dict[str, tuple[str, ...]] = {
    "candidates": ("source", "primary_skill"),
    "jobs": ("client_name", "job_type", "status"),
    "applications": ("stage",),
    "interviews": ("interview_type", "result"),
    "offers": ("result",),
    "placements": ("status",),
}


def same_spelling(value: Column) -> Column:
    """What all spellings of a value share: lower case, with single spaces for spaces, tabs, line breaks,
    hyphens and underscores."""
    return F.trim(F.regexp_replace(F.lower(value), r"[ \t\r\n_-]+", " "))


def spellings(t: Tables) -> DataFrame:
    """Every stored value with its standard spelling: table_name, column_name, value, standard, row_count.

    The standard is the known category value, if one belongs to the group, or else the value on most
    rows, then the shortest, then the first by code point.
    """
    values = [
        t.get(table)
        .select(F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("id"), F.explode(pairs).alias("pair"))
        .select("table_name", "pair.column_name", "pair.value", "id")
        for table, columns in SPELLED_COLUMNS.items()
        for pairs in [F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])]
    ]
    stored = reduce(DataFrame.unionByName, values).where("value is not null").distinct()
    counted = stored.groupBy("table_name", "column_name", "value").agg(F.count("id").alias("row_count"))
    counted = counted.withColumn("shared", same_spelling(F.col("value")))

    group = ["table_name", "column_name", "shared"]
    usual = F.min(F.struct(-F.col("row_count"), F.length("value"), F.col("value").alias("value")))
    known = [(table, column, value) for table, column, listed in CATEGORY_COLUMNS for value in listed]
    listed = t.spark.createDataFrame(known, "table_name string, column_name string, known string")
    listed = listed.select("table_name", "column_name", same_spelling(F.col("known")).alias("shared"), "known")
    standard = F.coalesce("known", usual.over(Window.partitionBy(*group))["value"])
    return counted.join(F.broadcast(listed), group, "left").select("table_name", "column_name", "value", standard.alias("standard"), "row_count")


def standardize_spellings(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the tables under `root` with standard spellings to `target` and return `spellings` of what
    was stored. Everything else stays as it is. `target` defaults to a new folder in shared storage."""
    t = Tables.read(spark, root)
    out = target or storage.run_folder(spark, "standardize_spellings")
    with storage.publishing(spark, out, ["spellings"]) as folder:
        spellings(t).write.parquet(f"{folder}/spellings")
    found = spark.read.parquet(storage.published(spark, out)["spellings"])
    changed = found.where("value != standard")
    few = changed.limit(MAX_BROADCAST_VALUES + 1).count() <= MAX_BROADCAST_VALUES
    for table, columns in SPELLED_COLUMNS.items():
        rows = t.get(table)
        for column in columns:
            new = changed.where((F.col("table_name") == table) & (F.col("column_name") == column))
            new = new.select(F.col("value").alias(column), "standard")
            rows = rows.join(F.broadcast(new), column, "left") if few else join_split_hot(rows, new, column, "left")
            rows = rows.withColumn(column, F.coalesce("standard", column)).drop("standard")
        t = t.with_table(table, rows.select(t.get(table).columns))
    write_tables(t, out)
    return found


def _group_sql(table: str, column: str) -> str:
    known = next((listed for name, c, listed in CATEGORY_COLUMNS if (name, c) == (table, column)), ())
    shared = "trim(regexp_replace(lower({}), '[ \\t\\r\\n_-]+', ' ', 'g'))"
    listed = " UNION ALL ".join(f"SELECT '{v}' AS known" for v in known) or "SELECT NULL::VARCHAR AS known"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, value,
           coalesce(known, first_value(value) OVER (PARTITION BY shared ORDER BY n DESC, length(value), encode(value))) AS standard, n AS row_count
    FROM (SELECT {column} AS value, {shared.format(column)} AS shared, count(DISTINCT {PRIMARY_KEYS[table]}) AS n
          FROM {table} WHERE {column} IS NOT NULL GROUP BY 1, 2) v
    LEFT JOIN ({listed}) k ON {shared.format("known")} = shared"""


STANDARDIZE_SPELLINGS_SQL = "\nUNION ALL\n".join(_group_sql(table, c) for table, columns in SPELLED_COLUMNS.items() for c in columns)
