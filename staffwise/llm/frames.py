"""Helpers shared by the text operators: written intermediate tables and added columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from staffwise.llm.words import slices
from staffwise.sources.storage import hadoop_path, run_folder


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder in the cluster's shared storage and read it back.

    This cuts the lineage, so a lost executor costs a read and not a recomputation. The folder is
    removed when the application ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    fs, folder = hadoop_path(spark, path)
    fs.deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def add_columns(
    df: DataFrame, added: T.StructType, make: Callable[[pa.RecordBatch], dict[str, object]], text: str = "text"
) -> DataFrame:
    """Append columns that `make` computes from batches of rows of about 1 MB of text.

    A column of `df` named like an added one is replaced. `make` returns one sequence per added field.
    """
    kept = df.drop(*(f.name for f in added if f.name != text))
    names = [c for c in kept.columns if c not in added.fieldNames()]
    schema = T.StructType([*(kept.schema[c] for c in names), *added])
    kinds = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, text):
                made = make(piece)
                columns = [piece.column(c) for c in names]
                columns += [pa.array(made[f.name], f.type) for f in kinds]
                yield pa.RecordBatch.from_arrays(columns, [*names, *kinds.names])

    return kept.mapInArrow(run, schema)
