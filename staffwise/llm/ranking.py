"""Ranked lexical search: the best documents for each of many texts, exactly, in one pass.

Each task holds a block of documents at a time, with one bitmap per term that says which of them hold
it. For an item, the bitmaps of its terms give every document a mask of matched terms. Documents with
equal masks form a group, and a group can't score more than its terms do at their best in the block.
Groups are scored from the most promising one down, until the next can't reach the best k any more.
The best k of one block are the bar for the task's next ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.frames import read_documents
from staffwise.llm.words import slices, split_words

ITEMS_AT_ONCE = 2000
BLOCK_DOCUMENTS = 8192
BLOCK_POSTINGS = 4_000_000
FIRST_SCORED = 64

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
SEPARATOR = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Items:
    """Texts to search for: their ids, all their terms, and each one's terms with how often it has them."""

    ids: list[int]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


@dataclass
class Postings:
    """Which of a batch of documents hold which known terms, by term and document."""

    term: np.ndarray
    doc: np.ndarray
    times: np.ndarray
    length: np.ndarray


def read_items(rows: pa.Table) -> Items:
    """Terms of the texts in `rows` (item_id, text); texts of one id are read as one."""
    words = split_words(pa.concat_arrays([*rows.column("text").cast(pa.large_string()).chunks, pa.array([], pa.large_string())]), SEPARATOR)
    hashes, counted = words.hashes(fold_case=True), {}
    for i, item in enumerate(rows.column("item_id").to_pylist()):
        counted.setdefault(item, Counter()).update(hashes[words.first[i] : words.first[i + 1]].tolist())
    vocabulary = np.unique(hashes)
    terms = [np.searchsorted(vocabulary, np.array(list(c), np.uint64)) for c in counted.values()]
    return Items(list(counted), vocabulary, terms, [np.array(list(c.values()), np.int64) for c in counted.values()])


def postings(texts: pa.Array, vocabulary: np.ndarray) -> Postings:
    words = split_words(texts, SEPARATOR)
    hashes, doc = words.hashes(fold_case=True), words.text_of_word()
    place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[place] == hashes
    pair, times = np.unique(place[known] * len(texts) + doc[known], return_counts=True)
    return Postings(pair // len(texts), pair % len(texts), times, np.diff(words.first))


@dataclass
class Weights:
    """What scores depend on beside the document: documents, all their terms, and each term's weight."""

    documents: int
    terms: int
    of_term: np.ndarray

    def gains(self, times: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How much `times` occurrences count in a document of `length` terms."""
        relative = 25 + 75 * length * self.documents // max(self.terms, 1)
        return 1_000_000_000 * times // (1000 * times + 8 * relative)


def weigh(docs: DataFrame, items: Items) -> Weights:
    """Count all documents with a term, all their terms, and how many documents hold each known term."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count documents and terms.
        total = np.zeros(len(vocabulary.value) + 2, np.int64)
        for batch in batches:
            for piece in slices(batch):
                found = postings(piece.column("text"), vocabulary.value)
                total[:-2] += np.bincount(found.term, minlength=len(total) - 2)
                total[-2:] += [(found.length > 0).sum(), found.length.sum()]
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["place", "n"])

    counted = docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(items.vocabulary) + 2, np.int64)
    total[np.asarray(counted.column("place"))] = np.asarray(counted.column("n"))
    documents, terms = (int(n) for n in total[-2:])
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * total[:-2] + 1)))
    return Weights(documents, terms, weight.astype(np.int64))


class Block:
    """Some documents with their terms' bitmaps, ready to be searched for one item after another."""

    def __init__(self, ids: np.ndarray, parts: list[Postings], weights: Weights):
        self.ids, n_terms = ids, len(weights.of_term)
        before = np.cumsum([0, *(len(p.length) for p in parts)])
        term = np.concatenate([p.term for p in parts])
        doc = np.concatenate([p.doc + b for p, b in zip(parts, before)])
        times, length = (np.concatenate([getattr(p, f) for p in parts]) for f in ("times", "length"))
        order = np.argsort(term, kind="stable")
        term, doc = term[order], doc[order]
        self.pair = term * len(ids) + doc
        self.gain = weights.gains(times[order], length[doc])
        self.best = np.zeros(n_terms, np.int64)
        self.bitmaps = np.zeros((n_terms, len(ids) // 8 + 1), np.uint8)
        if len(term):
            first = np.flatnonzero(np.diff(term, prepend=-1))
            self.best[term[first]] = np.maximum.reduceat(self.gain, first)
            first = np.flatnonzero(np.diff(term * self.bitmaps.shape[1] + doc // 8, prepend=-1))
            bits = np.bitwise_or.reduceat(np.uint8(128) >> (doc % 8).astype(np.uint8), first)
            self.bitmaps[term[first], doc[first] // 8] = bits

    def groups(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents holding any of `terms`, the number of each one's group, and the groups' masks."""
        held = np.unpackbits(self.bitmaps[terms], axis=1, count=len(self.ids))
        docs = np.flatnonzero(self.bits_of_any(terms))
        masks = np.packbits(held[:, docs], axis=0)
        group = np.zeros(len(docs), np.int64)
        for a in range(0, len(masks), 4):
            # Four bytes of the mask at a time, beside the group found so far.
            part = group
            for byte in masks[a : a + 4]:
                part = part << 8 | byte
            group = np.unique(part, return_inverse=True)[1]
        first = np.unique(group, return_index=True)[1]
        return docs, group, held[:, docs[first]].T.astype(np.int64)

    def bits_of_any(self, terms: np.ndarray) -> np.ndarray:
        return np.unpackbits(np.bitwise_or.reduce(self.bitmaps[terms], axis=0), count=len(self.ids))

    def scores(self, docs: np.ndarray, terms: np.ndarray, weight: np.ndarray) -> np.ndarray:
        pair = terms[:, None] * len(self.ids) + docs
        place = np.minimum(np.searchsorted(self.pair, pair), len(self.pair) - 1)
        return weight @ np.where(self.pair[place] == pair, self.gain[place], 0)

    def search(self, terms: np.ndarray, weight: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """The `k` best rows of (-score, id) among `best` and this block's documents, in order."""
        if not len(terms) or not len(self.pair):
            return best
        docs, group, masks = self.groups(terms)
        most = masks @ (weight * self.best[terms])
        order = np.argsort(-most[group], kind="stable")
        docs, most = docs[order], most[group[order]]
        at, step = 0, FIRST_SCORED
        while at < len(docs) and (len(best) < k or most[at] >= -best[-1, 0]):
            # Documents of one group stay together.
            to = int(np.searchsorted(-most, -most[min(at + step, len(docs)) - 1], side="right"))
            score = self.scores(docs[at:to], terms, weight)
            rows = np.stack([-score, self.ids[docs[at:to]]], axis=1)[score > 0]
            best = np.concatenate([best, rows])
            best = best[np.lexsort((best[:, 1], best[:, 0]))[:k]]
            at, step = to, 2 * step
        return best


def blocks(batches: Iterator[pa.RecordBatch], weights: Weights, vocabulary: np.ndarray) -> Iterator[Block]:
    """Cut a task's documents into blocks of bounded numbers of documents and postings."""
    ids, parts = [], []
    for batch in batches:
        for piece in slices(batch):
            ids.append(np.asarray(piece.column("doc_id")))
            parts.append(postings(piece.column("text"), vocabulary))
            if sum(map(len, ids)) >= BLOCK_DOCUMENTS or sum(len(p.doc) for p in parts) >= BLOCK_POSTINGS:
                yield Block(np.concatenate(ids), parts, weights)
                ids, parts = [], []
    if ids:
        yield Block(np.concatenate(ids), parts, weights)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` highest-scoring rows of `docs` for every item: item_id, rank, doc_id, score.

    `docs` has doc_id and text, `items` item_id and text. A rare term counts more than a common one,
    further occurrences count less and less, and so does any occurrence in a longer document. Equal
    scores go to the smaller doc_id; fewer than `k` documents with a term of the item give fewer rows.

    Null texts have no terms. Rows without a doc_id take no part, repeated rows of `docs` are documents
    of their own. Equal rows of `items` count once, and different texts of one item_id as one text.
    The documents are read once for every ITEMS_AT_ONCE items.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", "text").where("text is not null").distinct()
    rounds = items.count() // ITEMS_AT_ONCE + 1
    spread = F.pmod(F.xxhash64("item_id"), F.lit(rounds))
    found = [found_for(docs, read_items(items.where(spread == i).toArrow()), k) for i in range(rounds)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = result.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", "doc_id", "score")


def found_for(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """The best `k` documents of every task for every item: item_id, doc_id, score."""
    schema = "item_id long, doc_id long, score long"
    if not len(items.vocabulary):
        return docs.sparkSession.createDataFrame([], schema)
    shared = docs.sparkSession.sparkContext.broadcast((items, weigh(docs, items)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        weight = [weights.of_term[terms] * times for terms, times in zip(items.terms, items.times)]
        best = [np.zeros((0, 2), np.int64) for _ in items.ids]
        for block in blocks(batches, weights, items.vocabulary):
            for i, terms in enumerate(items.terms):
                best[i] = block.search(terms, weight[i], best[i], k)
        for item, rows in zip(items.ids, best):
            columns = [pa.array([item] * len(rows), pa.int64()), pa.array(rows[:, 1]), pa.array(-rows[:, 0])]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, schema)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten stored documents closest in wording to each benchmark item."""
    return best_documents(read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
