from __future__ import annotations

import math
import random
import re
from collections import Counter

from helpers_llm import ODD, documents, prose

from staffwise.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return [t.translate(TO_LOWER) for t in TERM.findall(text or "")]


def by_hand(docs, items, k):
    """Score every document for every item, one after another."""
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs if doc_id is not None]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    found = set()
    for item_id, text in items:
        rows, wanted = [], Counter(terms(text))
        for doc_id, bag in bags:
            relative = 25 + 75 * bag.total() * n_docs // n_terms
            score = 0
            for t in wanted.keys() & bag.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += wanted[t] * weight * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * relative))
            if score > 0:
                rows.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(rows)[:k], 1)}
    return found


def result(spark, docs, items, k):
    table = documents(spark, docs, extra=True)
    found = ranking.best_documents(table, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FIRST_SCORED", 2)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Wort7", "WORT7", "不"]
    often = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, ", ".join(draw.choices(words, often, k=draw.randint(0, 40)))) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + ODD
    items = [(i, " ".join(draw.choices(words, k=draw.randint(1, 70)))) for i in range(20)]
    items += [(50, None), (51, ""), (52, "nowhere"), (53, docs[7][1]), (54, prose(120)), (55, prose(30000, 6))]
    assert result(spark, docs, items, 7) == by_hand(docs, items, 7)


def test_small_blocks_and_rounds_change_nothing(spark, monkeypatch):
    docs = [(i, f"a{i % 7} b{i % 3} c") for i in range(60)]
    items = [(i, f"a{i} b1 c c") for i in range(9)]
    whole = result(spark, docs, items, 5)
    assert whole == by_hand(docs, items, 5)
    monkeypatch.setattr(ranking, "ITEMS_AT_ONCE", 3)
    assert result(spark, docs, items, 5) == whole
    table = documents(spark, docs).select("doc_id", "text").toArrow()
    items = ranking.read_items(spark.createDataFrame(items, "item_id long, text string").toArrow())
    weights = ranking.weigh(documents(spark, docs), items)
    monkeypatch.setattr(ranking, "BLOCK_DOCUMENTS", 10)
    best = [ranking.np.zeros((0, 2), int)] * len(items.ids)
    for block in ranking.blocks(iter(table.to_batches(max_chunksize=4)), weights, items.vocabulary):
        assert len(block.ids) <= 13
        best = [block.search(t, weights.of_term[t] * n, b, 5) for t, n, b in zip(items.terms, items.times, best)]
    assert {(i, r, d, -s) for i, rows in zip(items.ids, best) for r, (s, d) in enumerate(rows.tolist(), 1)} == whole


def test_empty_tables(spark):
    assert result(spark, [], [(1, "a")], 3) == set()
    assert result(spark, [(1, "a")], [], 3) == set()


def test_repeated_items_count_once(spark):
    assert result(spark, [(1, "a b"), (2, "b")], [(1, "a"), (1, "a"), (1, "b")], 3) == by_hand([(1, "a b"), (2, "b")], [(1, "a b")], 3)


def test_stored_benchmark(spark, root):
    docs = spark.read.parquet(f"{root}/odd/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{root}/odd/benchmark.parquet").select("item_id", "text")
    want = by_hand([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()], 10)
    assert {tuple(r) for r in ranking.benchmark_matches(spark, f"{root}/odd").collect()} == want
