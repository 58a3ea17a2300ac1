"""Removing passages that repeat across a corpus, by suffix automata over shards of reference text.

A window is 35 consecutive words. Comparing every document with an automaton of every shard would cost
documents times shards, so text is first routed to where it can match:

1. A window's anchor is the smallest fingerprint among its eight-word runs. Equal windows have equal
   anchors, so windows whose anchor occurs once are unique. Neighbouring windows mostly share their
   anchor and travel together as one stretch of text.
2. Stretches that occur more than once as they are repeat in every window.
3. Other stretches with a shared anchor are the reference text. It is dealt into shards by anchor, each
   shard becomes a suffix automaton, and its stretches are streamed through it. An anchor with more
   stretches than a shard should hold, as around a passage that very many documents share, has its
   windows counted by fingerprint instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.llm.automaton import SuffixAutomaton
from staffwise.llm.frames import add_columns, read_documents, saved
from staffwise.llm.words import U64, grams, mix, run_sums, slices, split_words

WINDOW = 35
ANCHOR_WORDS = 8
# As many windows at most have the same run of words as their anchor.
WINDOWS_TOGETHER = WINDOW - ANCHOR_WORDS + 1
SHARD_STRETCHES = 2000


def row_key() -> Column:
    """Tells rows apart by id and text; identical rows share it, and what is found for one holds for all."""
    return F.xxhash64("doc_id", "text")


def stretches(texts: pa.Array) -> dict[str, np.ndarray]:
    """The stretches of a batch: their text's position, anchor, fingerprint, first window and windows."""
    w = split_words(texts)
    hashes = w.hashes()
    runs, _ = grams(hashes, w.first, ANCHOR_WORDS)
    counts = np.maximum(np.diff(w.first) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    # Runs of eight words lie end to end, text by text; a window begins at its first run.
    run_counts = np.maximum(np.diff(w.first) - ANCHOR_WORDS + 1, 0)
    at = np.repeat(np.cumsum(run_counts) - run_counts, counts) + start
    lowest, place, reach = runs, np.arange(len(runs)), 1
    while reach < WINDOWS_TOGETHER:
        step = min(reach, WINDOWS_TOGETHER - reach)
        left, right = slice(0, max(len(lowest) - step, 0)), slice(step, None)
        lower = lowest[right] < lowest[left]
        place = np.where(lower, place[right], place[left])
        lowest = np.where(lower, lowest[right], lowest[left])
        reach += step
    # Windows stay together while the first place of their anchor is the same.
    place = place[at]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])[: len(at)])
    anchor = runs[place]
    windows = np.diff(np.append(first, len(at)))
    word = w.first[text[first]] + start[first]
    content = mix(run_sums(hashes, word, word + windows + WINDOW - 1) + windows.astype(U64)) if len(first) else np.zeros(0, U64)
    return {
        "text": text[first],
        "anchor": anchor[first].view(np.int64),
        "content": content.view(np.int64),
        "start": start[first],
        "windows": windows,
    }


STRETCH = "key long, anchor long, content long, start int, windows int"


def all_stretches(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                found = stretches(piece.column("text"))
                keys = np.asarray(piece.column("key"))[found["text"]]
                columns = [pa.array(keys), pa.array(found["anchor"]), pa.array(found["content"])]
                columns += [pa.array(found[c], pa.int32()) for c in ("start", "windows")]
                yield pa.RecordBatch.from_arrays(columns, ["key", "anchor", "content", "start", "windows"])

    return docs.select(row_key().alias("key"), "text").mapInArrow(run, STRETCH)


def with_words(docs: DataFrame, picked: DataFrame) -> DataFrame:
    """`picked` stretches (anchor, content, times, key, start, windows) with `words`, their fingerprints."""
    wanted = F.collect_list(F.struct("anchor", "content", "times", "start", "windows")).alias("wanted")
    texts = docs.select(row_key().alias("key"), "text")
    texts = texts.join(picked.groupBy("key").agg(wanted), "key").select("text", "wanted")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                w = split_words(piece.column("text"))
                hashes = w.hashes().view(np.int64)
                rows = []
                for i, asked in enumerate(piece.column("wanted").to_pylist()):
                    for s in asked:
                        a = int(w.first[i]) + s["start"]
                        rows.append((s["anchor"], s["content"], s["times"], hashes[a : a + s["windows"] + WINDOW - 1]))
                columns = list(zip(*rows)) or [()] * 4
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, ["anchor", "content", "times", "words"])

    found = texts.mapInArrow(run, "anchor long, content long, times long, words array<long>")
    return found.dropDuplicates(["anchor", "content"])


def bits(repeated: list[bool]) -> int:
    return sum(1 << i for i, r in enumerate(repeated) if r)


def matched_in_shards(reference: DataFrame, shards: int) -> DataFrame:
    """Stream each shard's stretches through its automaton: anchor, content, and a bit per repeated window."""

    def match(table: pa.Table) -> pa.Table:
        automaton, rows = SuffixAutomaton(), table.select(["words", "times"]).to_pylist()
        for row in rows:
            automaton.add(row["words"], row["times"])
        automaton.count()
        found = [bits(automaton.repeated_windows(row["words"], WINDOW)) for row in rows]
        return table.select(["anchor", "content"]).append_column("repeated", pa.array(found, pa.int64()))

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards))
    return reference.groupBy(shard.alias("shard")).applyInArrow(match, "anchor long, content long, repeated long")


def matched_by_count(reference: DataFrame) -> DataFrame:
    """The same for anchors too frequent for one shard, by counting the fingerprints of their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                words = np.array(row["words"], np.int64).view(U64)
                row["window"] = grams(words, np.array([0, len(words)]), WINDOW)[0].view(np.int64).tolist()
            columns = [pa.array([r[c] for r in rows], k) for c, k in zip(names, (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["anchor", "content", "times", "window"]
    listed = reference.mapInArrow(run, "anchor long, content long, times long, window array<long>")
    each = listed.select("anchor", "content", "times", F.posexplode("window").alias("place", "window"))
    shared = each.groupBy("anchor", "window").agg(F.sum("times").alias("all_times")).where("all_times > 1")
    bit = F.expr("shiftleft(1L, place)")
    # A window of one stretch that occurs twice in it sets two different bits.
    return each.join(shared, ["anchor", "window"]).groupBy("anchor", "content").agg(F.sum(bit).alias("repeated"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Where repeated windows begin: `key` of the row and `found`, a list of (start, a bit per window)."""
    every = all_stretches(docs)
    anchors = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
    shared = anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("varied"))
    candidates = saved(every.join(shared, "anchor"), "stretches")

    sample = F.min(F.struct("key", "start", "windows")).alias("sample")
    different = candidates.where("varied").groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("times"), sample)
    different = saved(different.select("anchor", "content", "times", "sample.*"), "reference")
    per_anchor = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
    reference = saved(with_words(docs, different).join(per_anchor, "anchor"), "reference_words")
    crowded = F.col("n") > SHARD_STRETCHES
    shards = reference.where(~crowded).count() // SHARD_STRETCHES + 1
    columns = ["anchor", "content", "times", "words"]
    found = matched_in_shards(reference.where(~crowded).select(columns), shards)
    found = found.unionByName(matched_by_count(reference.where(crowded).select(columns)))

    every_window = F.expr("shiftleft(1L, windows) - 1")
    same = candidates.where("not varied").select("key", "start", every_window.alias("repeated"))
    other = candidates.where("varied").join(found, ["anchor", "content"]).select("key", "start", "repeated")
    marked = same.unionByName(other).where("repeated != 0")
    return marked.groupBy("key").agg(F.collect_set(F.struct("start", "repeated")).alias("found"))


def without_repeats(docs: DataFrame, digests: bool = False) -> DataFrame:
    """`docs` without the words covered by a window that also begins anywhere else.

    Windows are judged on the input: all occurrences go, the first included, and identical rows are
    occurrences of each other. Adds `n_words` and `n_removed`; `text` becomes the kept words joined by
    single spaces, or, with `digests`, `kept_sha256` has the digest of that text instead. A null text has
    no words. Columns of `docs` named like the added ones are replaced.
    """
    place = repeated_windows(docs).withColumnRenamed("key", "_key")
    joined = docs.withColumn("_key", row_key()).join(place, "_key", "left").withColumnRenamed("found", "_found").drop("_key")

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        words_before, removed, kept = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("_found").to_pylist()):
            words = (text or "").encode().split()
            words_before.append(len(words))
            if found:
                edges = np.zeros(len(words) + 1, np.int64)
                for s in found:
                    at = s["start"] + np.flatnonzero([s["repeated"] >> i & 1 for i in range(WINDOWS_TOGETHER)])
                    edges[at] += 1
                    np.subtract.at(edges, at + WINDOW, 1)
                stays = np.cumsum(edges[:-1]) == 0
                words = [word for word, stay in zip(words, stays.tolist()) if stay]
            removed.append(words_before[-1] - len(words))
            kept.append(b" ".join(words))
        made = {"n_words": words_before, "n_removed": removed}
        if digests:
            return made | {"kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}
        return made | {"text": [k.decode() for k in kept]}

    added = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    added = added.add("kept_sha256" if digests else "text", T.StringType())
    return add_columns(joined, added, make).drop("_found")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Repeated words in every stored document, and a digest of what is left."""
    return without_repeats(read_documents(spark, root).select("doc_id", "text"), digests=True).drop("text")
