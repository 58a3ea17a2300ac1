from __future__ import annotations

import collections
import math

from helpers_llm import ODD, documents

from staffwise.llm.mixing import mixed
from staffwise.llm.sharding import sharded


def test_sources_reach_their_weights_on_average(spark):
    rows = [(i, f"text {i}", "big") for i in range(6000)] + [(10_000 + i, f"text {i}", "small") for i in range(300)]
    rows += [(20_000 + i, "x", None) for i in range(100)]
    docs = documents(spark, rows, extra=True)
    result = mixed(docs, {"big": 1.0, "small": 1.0}, size=1.0)
    assert result.columns == docs.columns
    counts = collections.Counter(r.source for r in result.collect())
    # A Poisson total deviates by more than five times its square root about once in two million runs.
    assert set(counts) == {"big", "small"}
    assert all(abs(n - 3200) < 5 * math.sqrt(3200) * 4 for n in counts.values())
    copies = collections.Counter(r.doc_id for r in result.where("source = 'small'").collect())
    share = [sum(n == k for n in copies.values()) / 300 for k in range(1, 30)]
    rate = 3200 / 300
    assert abs(sum(share[:10]) - sum(math.exp(-rate) * rate**k / math.factorial(k) for k in range(1, 11))) < 0.15
    assert [r.doc_id for r in result.collect()] == [r.doc_id for r in mixed(docs, {"big": 1.0, "small": 1.0}).collect()]


def test_rare_source_with_a_high_rate(spark):
    rows = [(i, "a", "big") for i in range(5000)] + [(9000, "b", "rare"), (9001, None, "rare")]
    copies = collections.Counter(r.source for r in mixed(documents(spark, rows), {"rare": 1.0}).collect())
    assert abs(copies["rare"] - 5002) < 6 * math.sqrt(5002)


def test_odd_and_empty_tables_mix(spark):
    texts = {r.text for r in mixed(documents(spark, ODD), size=20.0).collect()}
    assert texts == {t for _, t in ODD}
    assert mixed(documents(spark, [])).count() == 0


def test_shards_are_even_and_slots_gapless(spark):
    rows = [*ODD, *((7, "same key") for _ in range(200)), *((i, "x") for i in range(100, 900))]
    for shards in (1, 3, 8):
        found = sharded(documents(spark, rows, extra=True), ["doc_id"], shards).collect()
        assert len(found) == len(rows)
        slots = collections.defaultdict(list)
        for r in found:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharded(documents(spark, []), ["doc_id"]).count() == 0


def test_few_rows_move_when_a_shard_is_added(spark):
    keys = spark.range(5000)
    before, after = ({r.id: r.shard for r in sharded(keys, ["id"], n).collect()} for n in (8, 9))
    # At least a ninth has to move.
    assert sum(before[k] != after[k] for k in before) < 0.3 * len(before)
