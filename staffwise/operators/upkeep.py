"""Table upkeep: creating, loading, appending, updating and deleting staffing tables.

Parquet has no UPDATE, DELETE or constraints, so each change is a new DataFrame derived from the
stored one and written as a whole table. All tables of a change are published in a single step
(`staffwise.sources.storage`), so readers and failed runs never meet a mixture of old and new ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staffwise.functions.measures import instant
from staffwise.model import DEFAULT_AS_OF, DEFAULTS, PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from staffwise.operators.constraints import violation_counts
from staffwise.plans.facts import join_split_hot
from staffwise.sources import storage
from staffwise.sources.tables import DEFAULT_LAYOUT, Tables, read_table, reads_tables, table_path

POSITION_BITS = 33  # monotonically_increasing_id keeps the row's place within its partition in the low 33 bits.


def create_tables(spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT, replace: bool = False) -> None:
    """Create the six tables empty with their declared schemas.

    Tables that already exist are kept, unless `replace` asks for all six to start empty again.
    """
    empty = Tables(**{name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLE_NAMES})
    stored = storage.published(spark, root)
    known = [n for n in TABLE_NAMES if n in stored or storage.exists(spark, table_path(root, n, layout))]
    write_tables(empty, root, [n for n in TABLE_NAMES if replace or n not in known])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast to the declared schema, columns in declared order; absent columns become NULL."""
    cols = set(df.columns)
    return df.select(
        *[(F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    )


def apply_defaults(df: DataFrame, name: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fill columns the insert omitted with their declared defaults (the clock default is `as_of`).

    Only omitted columns are filled: a column present with an explicit NULL stays NULL.
    """
    fills = {}
    for column, value in DEFAULTS[name].items():
        if column not in df.columns:
            fills[column] = instant(as_of) if value == "as_of" else F.lit(value)
    return conform(df.withColumns(fills) if fills else df, name)


def update_where(df: DataFrame, cond: Column | str, assignments: dict[str, Column | str]) -> DataFrame:
    """Conditional update: rows where `cond` is true take the new values, computed from the old row.

    A NULL condition changes nothing.
    """
    c = F.expr(cond) if isinstance(cond, str) else cond
    new = {k: (F.expr(v) if isinstance(v, str) else v) for k, v in assignments.items()}
    return df.select(*[F.when(c, new[name]).otherwise(F.col(name)).alias(name) if name in new else F.col(name) for name in df.columns])


def assign_ids(df: DataFrame, id_col: str, order_by: list[str], start: int, work_dir: str) -> DataFrame:
    """Give rows consecutive ids start, start+1, ... in `order_by` order (which must be total).

    The rows are range-sorted and written once to `work_dir`, which fixes each row's partition and
    place. Ids are then that place plus the sizes of all earlier partitions; the size table has one
    row per partition, so it is broadcast. No step puts all rows in one task.
    """
    spark = df.sparkSession
    ordered = f"{work_dir}/ordered"
    df.orderBy(*order_by).withColumn("_row", F.monotonically_increasing_id()).write.parquet(ordered)
    staged = spark.read.parquet(ordered).withColumns(
        {"_part": F.shiftright("_row", POSITION_BITS), "_pos": F.col("_row").bitwiseAND((1 << POSITION_BITS) - 1)}
    )
    sizes = staged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = staged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return numbered.withColumn(id_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("long")).drop(
        "_row", "_part", "_pos", "_offset"
    )


def append_rows(
    spark: SparkSession, table: str, name: str, batch: DataFrame, order_by: list[str], as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append `batch` to the table `name` stored in folder `table`; return the table after.

    Batch rows get the ids M + 1, M + 2, ... in `order_by` order, M being the largest stored id (0 when
    empty); omitted columns take their defaults. The batch may be derived from the table itself: it is
    sorted and written to a work folder in full before anything is added to the table, and stored rows
    are never rewritten.
    """
    key = PRIMARY_KEYS[name]
    stored = spark.read.schema(SCHEMAS[name]).parquet(table)
    top = stored.agg(F.max(key)).first()[0] or 0
    with storage.work_folder(spark, f"append_{name}") as work:
        numbered = assign_ids(batch.drop(key), key, order_by, top + 1, work)
        apply_defaults(numbered, name, as_of).write.mode("append").parquet(table)
    return spark.read.schema(SCHEMAS[name]).parquet(table)


def append_applications(
    spark: SparkSession, table: str, batch: DataFrame, order_by: list[str], as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append applications to their table in folder `table`, as `append_rows` says."""
    return append_rows(spark, table, "applications", batch, order_by, as_of)


def write_tables(t: Tables, root: str, names: Iterable[str] = TABLE_NAMES) -> dict[str, int]:
    """Replace the named tables under `root` with those of `t`, all at once; returns rows per table."""
    names = list(names)
    if not names:
        return {}
    with storage.publishing(t.spark, root, names) as folder:
        return {name: storage.write_counted(conform(t.get(name), name), f"{folder}/{name}") for name in names}


VIOLATION_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("constraint_name", StringType()), StructField("violations", LongType())]
)


def validated_load(
    spark: SparkSession, source: str, target: str | None = None, layout: str = DEFAULT_LAYOUT
) -> DataFrame:
    """Read the six raw tables with their declared schemas, check every constraint over the whole
    input, and replace the tables under `target` only when nothing fails.

    Returns one row per violated constraint with its number of findings; empty means the tables
    were written, all six in one step. On any violation, and on any failure, the target stays as it was. `target` defaults to a new folder under the
    cluster's shared checkpoint folder.
    """
    t = Tables.read(spark, source, layout)
    # One row per declared constraint at most, so the outcome is small enough to bring back.
    found = violation_counts(t).collect()
    if not found:
        write_tables(t, target or storage.run_folder(spark, "validated_load"))
    return spark.createDataFrame(found, VIOLATION_SCHEMA)


def reconciled_status(placements: DataFrame) -> DataFrame:
    """Make status agree with end_date: no end date -> 'active'; an end date on exactly 'active' ->
    'ended'; anything else unchanged. Idempotent; keeps every row, repeats included."""
    status = (
        F.when(F.col("end_date").isNull(), F.lit("active"))
        .when(F.col("status") == "active", F.lit("ended"))
        .otherwise(F.col("status"))
    )
    return placements.withColumn("status", status)


def reconcile_placement_status(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Reconcile the stored placements under `root` and write the updated table under `target`
    (default: a new folder under the shared checkpoint folder); returns the written table."""
    out = target or storage.run_folder(spark, "reconcile_placement_status")
    fixed = reconciled_status(read_table(spark, root, "placements"))
    with storage.publishing(spark, out, ["placements"]) as folder:
        fixed.write.parquet(f"{folder}/placements")
    return read_table(spark, out, "placements")


def _one_row(spark: SparkSession, **scalars: DataFrame) -> DataFrame:
    return spark.range(1).select(*[df.scalar().alias(name) for name, df in scalars.items()])


@reads_tables
def table_row_counts(t: Tables) -> DataFrame:
    """One row with the number of stored rows of each table, repeated rows counted each time."""
    return _one_row(t.spark, **{name: df.agg(F.count("*")) for name, df in t.items()})


TABLE_ROW_COUNTS_SQL = "SELECT " + ", ".join(f"(SELECT count(*) FROM {n}) AS {n}" for n in TABLE_NAMES)

DEFAULT_DOOMED_JOBS = "status = 'canceled'"


def _cond(c: str | Column) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def doomed_keys(
    t: Tables, candidates_where: str | Column | None = None, jobs_where: str | Column | None = DEFAULT_DOOMED_JOBS
) -> tuple[DataFrame | None, DataFrame | None, DataFrame]:
    """Distinct doomed candidate ids, job ids and application ids.

    An application is doomed when its candidate or its job is; NULL keys never match. Applications
    are matched to doomed keys with hot jobs and candidates split off (`join_split_hot`), so the
    hot job is never shuffled into one partition.
    """
    doomed: dict[str, DataFrame] = {}
    parts = []
    for key, table, where in (("candidate_id", t.candidates, candidates_where), ("job_id", t.jobs, jobs_where)):
        if where is not None:
            doomed[key] = table.where(_cond(where)).select(key).where(F.col(key).isNotNull()).distinct()
            parts.append(join_split_hot(t.applications.select("application_id", key), doomed[key], key, "left_semi"))
    ids = [p.select("application_id") for p in parts] or [t.applications.select("application_id").limit(0)]
    apps = reduce(DataFrame.unionByName, ids).where(F.col("application_id").isNotNull()).distinct()
    return doomed.get("candidate_id"), doomed.get("job_id"), apps


def without_doomed(t: Tables, dc: DataFrame | None, dj: DataFrame | None, apps: DataFrame) -> Tables:
    """The tables with doomed rows removed; every remaining row is unchanged."""
    keys = {"candidates": ("candidate_id", dc), "jobs": ("job_id", dj)}

    def drop(df: DataFrame, name: str) -> DataFrame:
        key, doomed = keys.get(name, ("application_id", apps))
        return df if doomed is None else df.join(doomed, key, "left_anti").select(df.columns)

    return Tables(**{name: drop(df, name) for name, df in t.items()})


def delete_cascading(
    t: Tables, candidates_where: str | Column | None = None, jobs_where: str | Column | None = DEFAULT_DOOMED_JOBS
) -> Tables:
    """Lazily remove matching candidates and jobs, their applications and those applications'
    interviews, offers and placements. Rows with NULL or dangling keys go only when they match a
    condition directly."""
    return without_doomed(t, *doomed_keys(t, candidates_where, jobs_where))


def cascade_delete(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    candidates_where: str | Column | None = None,
    jobs_where: str | Column | None = DEFAULT_DOOMED_JOBS,
) -> DataFrame:
    """Delete matching candidates and jobs with everything hanging off them, write the six remaining
    tables under `target`, and return rows before, deleted and after per table.

    Each stored table is read once to write what remains, counting its rows on the way; jobs, candidates
    and the keys of applications are read once before, to find what goes. Default: no candidates, and
    jobs whose status is exactly 'canceled'. `target` defaults to a new folder under the shared
    checkpoint folder.
    """
    t = Tables.read(spark, root)
    with storage.work_folder(spark, "doomed") as work:

        def kept(df: DataFrame, name: str) -> DataFrame:
            df.write.parquet(f"{work}/{name}")
            return spark.read.schema(df.schema).parquet(f"{work}/{name}")

        keys = kept(t.applications.select("application_id", "candidate_id", "job_id"), "keys")
        dc, dj, apps = doomed_keys(t.with_table("applications", keys), candidates_where, jobs_where)
        dc, dj = (None if d is None else kept(d, name) for d, name in ((dc, "candidates"), (dj, "jobs")))
        before = {name: Observation() for name in TABLE_NAMES}
        read = Tables(**{name: df.observe(before[name], F.count(F.lit(1)).alias("rows")) for name, df in t.items()})
        remaining = without_doomed(read, dc, dj, kept(apps, "applications"))
        after = write_tables(remaining, target or storage.run_folder(spark, "cascade_delete"))
    rows = [(name, n := before[name].get["rows"], n - after[name], after[name]) for name in TABLE_NAMES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")


def _constraint_sql() -> str:
    from staffwise.operators import constraints as c

    keyed = [
        f"SELECT table_name, constraint_name FROM ({c.NOT_NULL_VIOLATIONS_SQL})",
        f"SELECT table_name, constraint_name FROM ({c.PRIMARY_KEY_VIOLATIONS_SQL})",
        f"SELECT 'applications' AS table_name, 'uq_app_candidate_job' AS constraint_name FROM ({c.UNIQUE_VIOLATIONS_SQL})",
        f"SELECT table_name, constraint_name FROM ({c.CHECK_VIOLATIONS_SQL})",
        f"SELECT table_name, constraint_name FROM ({c.FOREIGN_KEY_VIOLATIONS_SQL})",
    ]
    union = "\nUNION ALL\n".join(keyed)
    return f"SELECT table_name, constraint_name, count(*) AS violations FROM ({union}) GROUP BY table_name, constraint_name"


VALIDATED_LOAD_SQL = _constraint_sql()

RECONCILE_PLACEMENT_STATUS_SQL = """
SELECT placement_id, application_id, start_date, end_date, pay_rate, bill_rate,
       CASE WHEN end_date IS NULL THEN 'active' WHEN status = 'active' THEN 'ended' ELSE status END AS status
FROM placements
"""

CASCADE_DELETE_SQL = """
WITH dj AS (SELECT DISTINCT job_id FROM jobs WHERE status = 'canceled'),
da AS (SELECT DISTINCT a.application_id FROM applications a JOIN dj ON a.job_id = dj.job_id),
c AS (
  SELECT 'candidates' AS table_name, (SELECT count(*) FROM candidates) AS rows_before, (SELECT count(*) FROM candidates) AS rows_after
  UNION ALL
  SELECT 'jobs', (SELECT count(*) FROM jobs),
         (SELECT count(*) FROM jobs j WHERE NOT EXISTS (SELECT 1 FROM dj WHERE dj.job_id = j.job_id))
  UNION ALL
  SELECT 'applications', (SELECT count(*) FROM applications),
         (SELECT count(*) FROM applications x WHERE NOT EXISTS (SELECT 1 FROM da WHERE da.application_id = x.application_id))
  UNION ALL
  SELECT 'interviews', (SELECT count(*) FROM interviews),
         (SELECT count(*) FROM interviews x WHERE NOT EXISTS (SELECT 1 FROM da WHERE da.application_id = x.application_id))
  UNION ALL
  SELECT 'offers', (SELECT count(*) FROM offers),
         (SELECT count(*) FROM offers x WHERE NOT EXISTS (SELECT 1 FROM da WHERE da.application_id = x.application_id))
  UNION ALL
  SELECT 'placements', (SELECT count(*) FROM placements),
         (SELECT count(*) FROM placements x WHERE NOT EXISTS (SELECT 1 FROM da WHERE da.application_id = x.application_id))
)
SELECT table_name, rows_before, rows_before - rows_after AS rows_deleted, rows_after FROM c
"""
