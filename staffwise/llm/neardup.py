"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document is the set of its five-word shingles, and its signature the smallest hash of the set under
each of 64 functions. Two sets agree on a coordinate with a chance equal to their similarity, so
similar documents agree on many. Every document is posted under its coordinate-value pairs:

1. Only pairs that another document has too can count. A document with fewer of them than the match
   threshold has no near duplicate and drops out.
2. Prefix and skip: to collide often enough, two documents must share one of their rarest pairs. Each
   document is posted under those alone, and the frequent ones, with their long lists, are skipped.
3. Documents that meet in a list, directly or through others, form a group. Within a group, in blocks of
   bounded size, the pairs that each two documents share are counted. Those that reach the match threshold
   are retained, and exact similarity of their full sets decides.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.llm.components import components
from staffwise.llm.frames import add_columns, read_documents, saved
from staffwise.llm.words import BASE, U64, grams, mix, split_words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
COORDINATES = 64
MISSED = 1e-6
BLOCK_SETS = 512
SHINGLES_AT_ONCE = 4096

MULTIPLIERS = mix(np.arange(1, COORDINATES + 1, dtype=U64) * BASE) | U64(1)


def match_threshold() -> int:
    """Coordinates on which a similar pair agrees, but for a chance below MISSED."""
    p, chance = SIMILAR_PERCENT / 100, 0.0
    for matches in range(COORDINATES + 1):
        chance += math.comb(COORDINATES, matches) * p**matches * (1 - p) ** (COORDINATES - matches)
        if chance > MISSED:
            return matches
    return COORDINATES


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles, A-Z read as a-z, as sorted 64-bit fingerprints.

    A text of fewer than five words is one shingle, a text without words has none.
    """
    w = split_words(texts)
    hashes = w.hashes(fold_case=True)
    runs, edges = grams(hashes, w.first, SHINGLE_WORDS)
    sets = []
    for i in range(len(texts)):
        found = runs[edges[i] : edges[i + 1]]
        words = hashes[w.first[i] : w.first[i + 1]]
        if not len(found) and len(words):
            found = grams(words, np.array([0, len(words)]), len(words))[0]
        sets.append(np.unique(found))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of COORDINATES functions, cut to 31 bits."""
    lowest = np.full(COORDINATES, ~U64(0))
    for a in range(0, len(shingles), SHINGLES_AT_ONCE):
        hashed = MULTIPLIERS[:, None] * shingles[None, a : a + SHINGLES_AT_ONCE]
        np.minimum(lowest, hashed.min(axis=1), out=lowest)
    return (lowest >> U64(33)).astype(np.int32)


def set_key(shingles: np.ndarray) -> bytes:
    """128 bits that equal sets share."""
    return np.array([shingles.sum(dtype=U64), mix(shingles).sum(dtype=U64)], U64).tobytes()


def signed(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_key and signature of every row of `docs`."""

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        sets = shingle_sets(batch.column("text"))
        return {
            "n_shingles": [len(s) for s in sets],
            "set_key": [set_key(s) for s in sets],
            "signature": [signature(s) for s in sets],
        }

    added = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("set_key", T.BinaryType())])
    added = added.add("signature", T.ArrayType(T.IntegerType()))
    return add_columns(docs.select("doc_id", "text"), added, make).drop("text")


def postings(sets: DataFrame) -> DataFrame:
    """The rarest shared coordinate-value pairs of each set: `id`, `pair`.

    Sets that reach the match threshold with each other have at least one of these pairs in common.
    """
    pairs = sets.select("id", F.posexplode("signature").alias("coordinate", "value"))
    pairs = pairs.select("id", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("pair"))
    shared = pairs.groupBy("pair").count().where("count > 1")
    listed = pairs.join(shared, "pair").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("count", "pair"))).alias("pairs"))
    needed = F.size("pairs") - match_threshold() + 1
    rarest = listed.where(needed > 0).select("id", F.slice("pairs", F.lit(1), needed).alias("pairs"))
    return rarest.select("id", F.explode("pairs.pair").alias("pair"))


def first_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    np.fill_diagonal(links, True)
    label = np.arange(len(links))
    while True:
        new = np.where(links, label[None, :], len(links)).min(axis=1)
        if (new == label).all():
            return label
        label = new


def retained(signatures: np.ndarray) -> np.ndarray:
    """Which pairs of signatures agree on as many coordinates as the match threshold asks for."""
    return (signatures[:, None, :] == signatures[None, :, :]).sum(axis=2) >= match_threshold()


def linked(sets: list[np.ndarray], signatures: np.ndarray) -> np.ndarray:
    """For each set, the first set it is linked with, directly or through others.

    Sets are compared in full where retained pairs connect them.
    """
    near = first_linked(retained(signatures))
    label = np.arange(len(sets))
    for first in np.flatnonzero(np.bincount(near) > 1):
        members = np.flatnonzero(near == first)
        label[members] = members[similar_sets([sets[i] for i in members])]
    return label


def similar_sets(sets: list[np.ndarray]) -> np.ndarray:
    """`linked` by comparing all of `sets` in full."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    known, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle of one set alone adds to no intersection.
    owner, place = owner[times[place] > 1], (np.cumsum(times > 1) - 1)[place[times[place] > 1]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for a in range(0, int((times > 1).sum()), SHINGLES_AT_ONCE):
        low, high = np.searchsorted(place, [a, a + SHINGLES_AT_ONCE])
        has = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
        has[owner[low:high], place[low:high] - a] = 1
        common += has @ has.T
    similar = 100 * common >= SIMILAR_PERCENT * (sizes[:, None] + sizes[None, :] - common)
    return first_linked(similar)


def similar_links(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact links within groups: `a`, `b`, few enough to connect what is similar.

    `groups` has `id`, `set_key`, `signature`, `in_group`. A group beyond BLOCK_SETS sets is divided into blocks, and
    every two blocks are compared in a task of their own.
    """
    sized = groups.join(groups.groupBy("in_group").agg((F.count(F.lit(1)) / BLOCK_SETS + 1).cast("int").alias("blocks")), "in_group")
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(sized, "id")

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        sets = shingle_sets(batch.column("text"))
        keys = batch.column("set_key").to_pylist()
        # A repeated id may stand for another text as well, which has a set of its own.
        return {"shingles": [s.tobytes() if set_key(s) == k else None for s, k in zip(sets, keys)]}

    sets = add_columns(texts, T.StructType([T.StructField("shingles", T.BinaryType())]), make).drop("text", "set_key")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tasks = sets.where("shingles is not null").withColumn("mine", mine).withColumn("other", met)
    low, high = F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high")
    tasks = tasks.select("in_group", low, high, "id", "signature", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        ids = np.asarray(table.column("id"))
        signatures = np.asarray(table.column("signature").combine_chunks().flatten()).reshape(-1, COORDINATES)
        first = linked([np.frombuffer(s, U64) for s in table.column("shingles").to_pylist()], signatures)
        return pa.table({"a": ids, "b": ids[first]}).filter(pa.array(ids != ids[first]))

    return tasks.groupBy("in_group", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Near-duplicate components: doc_id, n_shingles, component_id, kept; one row per row of `docs`.

    Documents are linked at a similarity of 0.75, and `component_id` is the smallest doc_id that can be
    reached. `kept` marks that document. Texts without words and rows without a doc_id are linked with
    nothing and kept. Rows that share a doc_id count as one document.
    """
    rows = saved(signed(docs), "signatures")
    named = rows.where("n_shingles > 0 and doc_id is not null")
    sets = named.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
    sets = saved(sets, "sets")

    posted = saved(postings(sets), "postings")
    hubs = posted.groupBy("pair").agg(F.min("id").alias("a"))
    met = components(posted.join(hubs, "pair").select("a", F.col("id").alias("b")))
    members = met.select(F.col("node").alias("id"), F.col("component").alias("in_group"))
    members = members.unionByName(members.select(F.col("in_group").alias("id"), "in_group").distinct())
    found = components(similar_links(docs, members.join(sets.select("id", "set_key", "signature"), "id")))

    of_set = sets.select("set_key", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    of_set = of_set.select("set_key", F.coalesce("component", "id").alias("component_id"))
    labelled = rows.join(of_set, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component_id")).otherwise(F.col("doc_id"))
    return labelled.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that `near_duplicates` keeps, a repeated row once."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    rows = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("_text"), F.struct("*").alias("_row"))
    once = rows.join(kept, "doc_id").dropDuplicates(["doc_id", "_text"]).select("_row.*")
    return once.unionByName(docs.where("doc_id is null"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every stored document."""
    return near_duplicates(read_documents(spark, root))
