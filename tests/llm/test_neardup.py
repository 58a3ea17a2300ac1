from __future__ import annotations

import itertools
import random
import re

import pyarrow as pa
from helpers_llm import ODD, documents, prose

from staffwise.llm import neardup


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of every document, by comparing all pairs."""
    sets = {i: shingles(t) for i, t in rows if i is not None}
    label = {i: i for i in sets}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 75 * max(len(sets[a] | sets[b]), 1)]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i]) for i, s in sets.items()}


def edited(text: str, changes: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_components_match_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_SETS", 10)
    rng = random.Random(4)
    base = [prose(200, i) for i in range(3)]
    rows = [*ODD, (20, "ONE"), (21, "one two"), *((100 + i, b) for i, b in enumerate(base))]
    rows += [(1000 + i, edited(rng.choice(base), rng.randrange(14), rng)) for i in range(90)]
    rows += [(50, base[0].upper()), (2000, base[0] + " " + base[1])]
    found = neardup.near_duplicates(documents(spark, rows, extra=True)).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_planted_copies_agree_on_enough_coordinates():
    rng = random.Random(8)
    least = neardup.match_threshold()
    for i in range(100):
        text = prose(300, i)
        # 15 of 300 changed words leave a similarity of about 0.6 to 0.8.
        a, b = neardup.shingle_sets(pa.array([text, edited(text, 15, rng)]))
        both = neardup.np.stack([neardup.signature(a), neardup.signature(b)])
        similarity = len(set(a.tolist()) & set(b.tolist())) / len(set(a.tolist()) | set(b.tolist()))
        assert neardup.retained(both)[0, 1] == ((both[0] == both[1]).sum() >= least)
        assert neardup.retained(both)[0, 1] or similarity < 0.75


def test_one_row_of_each_group_stays(spark):
    docs = documents(spark, [*ODD, (9, prose(120).upper())], extra=True)
    kept = neardup.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 8]


def test_empty_table(spark):
    assert neardup.without_duplicates(documents(spark, [])).count() == 0
