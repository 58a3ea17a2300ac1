"""Typed scans of the six staffing tables and the `Tables` bundle every report takes."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from staffwise.model import PRIMARY_KEYS, SCHEMAS, TABLE_NAMES
from staffwise.sources.storage import published

# Where a table lives under a root folder; `{root}` and `{name}` are filled in.
DEFAULT_LAYOUT = "{root}/{name}.parquet"


def table_path(root: str, name: str, layout: str = DEFAULT_LAYOUT) -> str:
    return layout.format(root=root.rstrip("/"), name=name)


def read_table(spark: SparkSession, root: str, name: str, layout: str = DEFAULT_LAYOUT) -> DataFrame:
    """Scan one table with its declared schema (never inferred).

    A table published under `root` by a write job takes the place of the one that `layout` names.
    """
    return read_tables(spark, root, [name], layout)[name]


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES, layout: str = DEFAULT_LAYOUT) -> dict[str, DataFrame]:
    """Scans of several tables, all as last published together."""
    places = published(spark, root)
    return {name: spark.read.schema(SCHEMAS[name]).parquet(places.get(name) or table_path(root, name, layout)) for name in names}


@dataclass(frozen=True)
class Tables:
    """The six tables as lazy DataFrames. Nothing is scanned until a report runs an action.

    `deduplicated` marks tables already holding one row per id (see `prepared`), so reports skip their
    own de-duplication shuffles. `placed` may hold the placements with their application's job, ready
    for the many reports that need them.
    """

    candidates: DataFrame
    jobs: DataFrame
    applications: DataFrame
    interviews: DataFrame
    offers: DataFrame
    placements: DataFrame
    deduplicated: bool = False
    placed: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str, layout: str = DEFAULT_LAYOUT) -> Tables:
        return cls(**read_tables(spark, root, layout=layout))

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in TABLE_NAMES]

    def with_table(self, name: str, df: DataFrame) -> Tables:
        return replace(self, **{name: df})

    @property
    def spark(self) -> SparkSession:
        return self.applications.sparkSession


# Columns that no report or check reads.
UNREAD = ("location_city", "location_state")


def prepared(t: Tables, folder: str) -> Tables:
    """Write what a family of reports shares under `folder`, a new one in shared storage, and return it.

    Each raw table is read once and written without repeated deliveries, and placements are joined to
    their applications once. The reports then scan these copies instead of repeating that work.
    """
    spark = t.spark

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    unique = {name: kept(df.drop(*UNREAD).dropDuplicates([PRIMARY_KEYS[name]]), name) for name, df in t.items()}
    jobs = unique["applications"].select("application_id", "job_id")
    placed = kept(unique["placements"].join(jobs, "application_id"), "placed")
    return Tables(**unique, deduplicated=True, placed=placed)


def reads_tables(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report be called as `fn(tables, ...)` or as `fn(spark, root, ...)`.

    The second form scans the tables under `root` (see `DEFAULT_LAYOUT`) and is what a scheduled
    job calls; the first is for composing reports over tables already in hand.
    """

    @functools.wraps(fn)
    def wrapper(source, *args, **kwargs):
        if isinstance(source, SparkSession):
            root, *args = args
            source = Tables.read(source, root)
        return fn(source, *args, **kwargs)

    return wrapper
