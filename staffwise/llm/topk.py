"""Exact top-k search by inner product, by branch and bound over columns.

Vectors are laid out dimension by dimension. Scores grow by one block of dimensions at a time, and
after each block the candidates that can't reach the best k any more are dropped: what a pair can
still gain is at most the product of the lengths of the remaining parts of its two vectors. The
survivors are packed together, so later blocks touch less and less.

Queries and candidates are packed in blocks of bounded size, and each task compares one block of
queries with one of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
DIMENSIONS_PER_STEP = 16


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, items: np.ndarray, item_ids: np.ndarray, k: int):
    """For each query, its `k` best items other than itself: positions of queries, ids and scores.

    `items` has one row per dimension and is ordered by id, so that a stable choice settles ties in
    favour of the smaller id.
    """
    steps = [slice(a, a + DIMENSIONS_PER_STEP) for a in range(0, len(items), DIMENSIONS_PER_STEP)]
    squares = [np.square(items[s]).sum(axis=0) for s in steps]
    rest = [np.sqrt(sum(squares[i + 1 :], np.zeros(items.shape[1]))) for i in range(len(steps))]
    found = []
    for q, (query, own) in enumerate(zip(queries, query_ids)):
        alive = np.flatnonzero(item_ids != own)
        score = np.zeros(len(alive))
        for i, step in enumerate(steps):
            score += query[step] @ (items[step] if len(alive) == items.shape[1] else items[step][:, alive])
            if len(alive) > k:
                gain = rest[i][alive] * np.linalg.norm(query[step.stop :]) * (1 + 1e-9)
                sure = np.partition(score - gain, len(alive) - k)[len(alive) - k]
                keep = score + gain >= sure
                if i + 1 == len(steps) or keep.mean() < 0.75:
                    alive, score = alive[keep], score[keep]
        best = np.argsort(-score, kind="stable")[:k]
        found.append((np.full(len(best), own), item_ids[alive[best]], score[best].astype(np.int64)))
    return [np.concatenate(c) for c in zip(*found)]


def packed(vectors: DataFrame, block: Column, side: str) -> DataFrame:
    """One row per block: the ids and vectors in it, `{side}_ids` and `{side}_values`, by id."""
    listed = F.sort_array(F.collect_list(F.struct("id", "vector")))
    blocks = vectors.groupBy(block.alias(f"{side}_block")).agg(listed.alias("all"))
    return blocks.select(f"{side}_block", F.col("all.id").alias(f"{side}_ids"), F.flatten("all.vector").alias(f"{side}_values"))


def blocks_of(rows: int) -> Column:
    """Spread rows over as many blocks as hold about BLOCK_ROWS each, by id and vector."""
    return F.pmod(F.xxhash64("id", "vector"), F.lit(rows // BLOCK_ROWS + 1)).cast("int")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The `k` rows of highest inner product for every query row: query_id, rank, vec_id, score.

    `vectors` has `id` (long) and `vector` (array of long); `is_query` picks the queries by `id`.
    Every id but the query's own is a candidate, equal scores go to the smaller id, and fewer candidates
    give fewer rows. Rows with a null id, vector or component take no part; vectors shorter than the longest
    count as filled up with zeros. Rows that share an id count as one, with the smallest of their vectors.
    """
    sound = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.where(sound).groupBy("id").agg(F.min("vector").alias("vector"))
    size = vectors.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries"), F.max(F.size("vector")).alias("width")
    ).first()
    width = max(size.width or 1, 1)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    vectors = vectors.select("id", filled.alias("vector"))

    items = packed(vectors, blocks_of(size.rows), "item")
    queries = packed(vectors.where(is_query), blocks_of(size.queries), "query")
    # Each block of queries is sent once to every block of candidates.
    sent = queries.withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(size.rows // BLOCK_ROWS))))
    spread = F.xxhash64("item_block", "query_block")
    tasks = sent.join(items, "item_block").repartition(spread).drop("item_block", "query_block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(column: pa.Array) -> np.ndarray:
            return np.asarray(column[i].values, np.float64).reshape(-1, width)

        for batch in batches:
            for i in range(len(batch)):
                q, items = matrix(batch.column("query_values")), np.ascontiguousarray(matrix(batch.column("item_values")).T)
                query_ids, item_ids = (np.asarray(batch.column(c)[i].values) for c in ("query_ids", "item_ids"))
                columns = best_of_block(q, query_ids, items, item_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    found = tasks.mapInArrow(search, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 closest embeddings of every twentieth one, on components in steps of 1/64."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = stored.where(F.col("embedding").isNotNull() & usable).select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_k(vectors, F.col("id") % 20 == 0)
