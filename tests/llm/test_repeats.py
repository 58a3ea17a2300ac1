from __future__ import annotations

import collections
import random

from helpers_llm import ODD, documents, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from staffwise.llm import repeats
from staffwise.llm.automaton import SuffixAutomaton


@settings(max_examples=300)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=12), st.integers(1, 2)), min_size=1, max_size=5), st.integers(1, 5))
def test_automaton_counts_windows(sequences, length):
    automaton, times = SuffixAutomaton(), collections.Counter()
    for sequence, n in sequences:
        automaton.add(sequence, n)
        for i in range(len(sequence) - length + 1):
            times[sequence[i : i + length]] += n
    automaton.count()
    for sequence, _ in sequences:
        windows = [sequence[i : i + length] for i in range(len(sequence) - length + 1)]
        assert automaton.repeated_windows(sequence, length) == [times[w] > 1 for w in windows]


def expected(rows: list[tuple]) -> list[tuple]:
    """What is left of every text after removing repeated windows, by counting all of them."""
    split = [(r[0], (r[1] or "").encode().split()) for r in rows]
    times = collections.Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    result = []
    for doc_id, words in split:
        gone = {j for i in range(len(words) - 34) if times[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        left = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        result.append((doc_id or 0, len(words), len(gone), left))
    return sorted(result)


def test_removal_matches_counting_all_windows(spark, monkeypatch):
    rng = random.Random(2)
    passages = [prose(n, 50 + n) for n in (34, 35, 36, 60, 90)]
    rows = [*ODD, (20, "ha " * 100), (21, "a b c " * 30), (22, passages[4] + " x " + passages[4])]
    rows += [(100 + i, f"{prose(20, i)}\n{rng.choice(passages)} {prose(rng.randrange(30), 900 + i)}") for i in range(60)]
    docs = documents(spark, rows, extra=True)
    # A shard of two stretches sends every frequent anchor the other way.
    for stretches in (2000, 2):
        monkeypatch.setattr(repeats, "SHARD_STRETCHES", stretches)
        found = repeats.without_repeats(docs).collect()
        assert sorted((r.doc_id or 0, r.n_words, r.n_removed, r.text) for r in found) == expected(rows)


def test_empty_table(spark):
    assert repeats.without_repeats(documents(spark, [])).count() == 0
