from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from staffwise.llm import topk

SCHEMA = "id long, vector array<long>"


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 100)
    rng = random.Random(1)
    rows = [(i, [rng.randrange(-30, 30) for _ in range(40)]) for i in range(600)]
    # Ties, repeated rows, a second vector for one id, a short vector, and rows that take no part.
    rows += [(1000 + i, rows[0][1]) for i in range(40)] + [rows[3], rows[20], rows[20], (40, rows[5][1]), (2000, [5]), (2001, []), (3000, None), (None, [1] * 40), (3001, [1, None])]
    found = topk.top_k(spark.createDataFrame(rows, SCHEMA), F.col("id") % 20 == 0, k=7).collect()
    # Of several vectors under one id, the smallest comes last here and stays.
    sound = dict(sorted(((i, v) for i, v in rows if i is not None and v is not None and None not in v), reverse=True)).items()
    expected = set()
    for query, vector in sound:
        if query % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in sound if i != query)[:7]
            expected |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert sorted(map(tuple, found)) == sorted(expected)


def test_fewer_candidates_than_asked_for_and_none(spark):
    two = spark.createDataFrame([(0, [1]), (1, [2])], SCHEMA)
    assert [tuple(r) for r in topk.top_k(two, F.col("id") == 0).collect()] == [(0, 1, 1, 2)]
    assert topk.top_k(two.limit(0), F.col("id") == 0).count() == 0


def test_stored_embeddings_are_read_in_steps(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(8)]) for i in range(60)]
    rows += [(60, None), (61, [None] * 8), (80, [float("nan")] * 8), (81, [float("inf")] * 8), (100, [-1e-9] * 8), (7, rows[7][1])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    steps = {i: [math.floor(64 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for query in (0, 20, 40, 100):
        scores = sorted((-sum(a * b for a, b in zip(steps[query], v)), i) for i, v in steps.items() if i != query)[:20]
        expected += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert sorted(map(tuple, topk.nearest_embeddings(spark, str(tmp_path)).collect())) == expected
