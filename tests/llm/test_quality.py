from __future__ import annotations

import collections
import re

import numpy as np
import pyarrow as pa
from helpers_llm import ODD, documents, prose

from staffwise.llm import quality
from staffwise.llm.voting import posterior


def counts(text: str | None) -> tuple[int, ...]:
    """The fixed counts by definition: words, their characters, symbols, repeated lines, repeated words."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = collections.Counter(runs)
    covered = {j for i, r in enumerate(runs) if often[r] > 1 for j in range(i, i + 8)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_match_their_definition(spark):
    same_line = "a line\n\n a line\na line\r\na line"
    rows = [*ODD, (9, same_line), (10, prose(9) + " # " + prose(9)), (11, "ha " * 50)]
    found = quality.with_stats(documents(spark, rows, extra=True)).collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(tuple(r[c] for c in names) for r in found) == sorted(counts(r[1]) for r in rows)


def test_a_final_line_feed_leaves_the_next_text_its_first_line():
    texts = ["a b\n", "x y\nx y", "\n", "", "x y\n\n", "x y\nx y\n", None, "x y"]
    found = quality.text_stats(pa.record_batch({"text": pa.array(texts)}))
    assert found["n_lines"].tolist() == [1, 2, 0, 0, 1, 2, 0, 1]
    assert found["n_dup_lines"].tolist() == [counts(text)[3] for text in texts] == [0, 1, 0, 0, 0, 1, 0, 0]


def test_clean_texts_stay_and_junk_goes(spark):
    # Shouted, symbol-ridden and short texts are made up as examples of junk.
    clean = [(i, f"Some plain words number {i} follow here. " + prose(60, i)) for i in range(60)]
    shouted = [(100 + i, " ".join(f"WORD{i}X{j}!!" for j in range(60))) for i in range(6)]
    marked = [(200 + i, " ".join(f"word{i}x{j}***" for j in range(60))) for i in range(6)]
    docs = documents(spark, [*clean, *shouted, *marked, (300, "too short"), (301, None)], extra=True)
    kept = quality.quality_filter(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(60))


def test_empty_table_gives_an_empty_result(spark):
    assert quality.judged(documents(spark, [])).count() == 0


def test_labelers_are_weighed_by_their_reliability():
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.7
    right = [0.95, 0.9, 0.6]
    votes = np.stack([np.where(rng.random(4000) < r, truth, ~truth) * 2 - 1 for r in right], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    yes = posterior(patterns, counts.astype(float), ((0.7, 0.1, 0.2), (0.2, 0.1, 0.7)), 0.5)
    chance = {tuple(p): y for p, y in zip(patterns.tolist(), yes)}
    assert chance[(1, 1, -1)] > 0.9 and chance[(-1, -1, 1)] < 0.1
