"""Quality filtering by weak supervision.

Simple rules look at each text and vote good, vote bad or abstain. Expectation-maximisation over
the counts of all vote patterns estimates how reliable each rule is, without labels, and a text's
posterior probability of being good decides, instead of having to pass every rule.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.llm.frames import add_columns, read_documents
from staffwise.llm.voting import posterior
from staffwise.llm.words import BYTE_VALUES, grams, mix, per_text, run_sums, split_words

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_lower", "n_shouts"]

IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
BYTES = np.arange(256)
STARTS_CHARACTER = (BYTES & 0xC0) != 0x80
IS_UPPER = (BYTES >= 65) & (BYTES <= 90)
IS_LOWER = (BYTES >= 97) & (BYTES <= 122)


def text_stats(batch: pa.RecordBatch, text: str = "text") -> dict[str, np.ndarray]:
    """Counts that the rules read, one array per name in STATS, over whole texts."""
    w = split_words(batch.column(text))
    n_words = np.diff(w.first)
    in_word = np.zeros(len(w.data) + 1, np.int8)
    in_word[w.start] += 1
    np.subtract.at(in_word, w.stop, 1)
    in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool)

    texts = np.arange(len(n_words))
    # A break at a text's end begins no line: the next text begins there.
    after_break = np.setdiff1d(np.flatnonzero(w.data == 10) + 1, w.text_start)
    line_start = np.concatenate([w.text_start[:-1], after_break])
    line_text = np.concatenate([texts, np.searchsorted(w.text_start, after_break, "right") - 1])
    order = np.argsort(line_start, kind="stable")
    line_start, line_text = line_start[order], line_text[order]
    line_stop = np.maximum(line_start, np.append(line_start[1:], len(w.data)))
    ends_in_break = (line_stop > line_start) & (w.data[np.maximum(line_stop - 1, 0)] == 10) if len(w.data) else line_stop > line_start
    has_word = np.searchsorted(w.start, line_stop) > np.searchsorted(w.start, line_start)
    line_hash = run_sums(BYTE_VALUES[w.data], line_start, line_stop - ends_in_break)[has_word]
    line_text = line_text[has_word]
    n_lines = np.bincount(line_text, minlength=len(texts))
    different = np.unique(mix(line_hash) ^ mix(line_text.astype(np.uint64)), return_index=True)[1]
    n_dup_lines = n_lines - np.bincount(line_text[different], minlength=len(texts))

    runs, edges = grams(w.hashes(), w.first, REPEAT_WINDOW)
    keys = runs ^ mix(np.repeat(texts, np.diff(edges)).astype(np.uint64))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(w.start) + 1, np.int64)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        shift = np.repeat(w.first[:-1] - edges[:-1], np.diff(edges))
        begin = np.flatnonzero(twice[at] == keys)
        begin = begin + shift[begin]
        covered += np.bincount(begin, minlength=len(covered)) - np.bincount(begin + REPEAT_WINDOW, minlength=len(covered))
    is_shout = w.data[w.stop - 1] == 33 if len(w.stop) else np.zeros(0, bool)
    by_text = w.text_start
    return {
        "n_words": n_words,
        "word_chars": per_text(in_word & STARTS_CHARACTER[w.data], by_text),
        "n_symbols": per_text(IS_SYMBOL[w.data], by_text),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": per_text(np.cumsum(covered[:-1]) > 0, w.first),
        "n_lines": n_lines,
        "n_upper": per_text(IS_UPPER[w.data], by_text),
        "n_lower": per_text(IS_LOWER[w.data], by_text),
        "n_shouts": per_text(is_shout, w.first),
    }


def with_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    added = T.StructType([T.StructField(c, T.LongType()) for c in STATS])
    return add_columns(docs, added, lambda batch: text_stats(batch, text), text)


def ratio(above: str, below: str):
    return F.col(above) / F.greatest(F.col(below), F.lit(1))


def vote(bad, good):
    """-1 where `bad` holds, 1 where `good` holds, 0 (abstain) elsewhere."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, object]:
    """The rules, each reading the counts of one text."""
    word_length = ratio("word_chars", "n_words")
    symbols = ratio("n_symbols", "n_words")
    repeated = ratio("n_repeat_words", "n_words")
    same_lines = ratio("n_dup_lines", "n_lines")
    letters = F.col("n_upper") + F.col("n_lower")
    upper = F.col("n_upper") / F.greatest(letters, F.lit(1))
    shouts = ratio("n_shouts", "n_words")
    return {
        "length": vote(F.col("n_words") < MIN_WORDS, F.col("n_words") >= 3 * MIN_WORDS),
        "word_length": vote((word_length < 2) | (word_length > 15), word_length.between(3, 12)),
        "few_symbols": vote(symbols > 0.2, symbols < 0.05),
        "no_symbol_runs": vote(symbols > 0.4, F.lit(False)),
        "repetition": vote(repeated > 0.2, repeated < 0.05),
        "line_repetition": vote(same_lines > 0.3, F.lit(False)),
        "case": vote(upper > 0.5, (letters > 20) & (upper < 0.2)),
        "shouting": vote(shouts > 0.3, shouts < 0.05),
    }


# Expected chances of the votes bad, abstain and good, for a bad and for a good text.
BELIEF = ((0.25, 0.25, 0.5), (0.02, 0.3, 0.68))
GOOD_SHARE = 0.9


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with the counts in STATS, `base_failed`, `quality` (probability of good) and `kept`.

    Texts of fewer than 20 words, null and empty ones among them, and texts whose words lie for over
    30 % in repeated passages fail whatever the rules say and have a null `quality`. The votes on all
    other texts estimate the rules' reliability. Columns of `docs` named like the added ones are replaced.
    """
    counted = with_stats(docs, text)
    votes = rules()
    names = list(votes)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    # At most 3**len(rules) patterns, whatever the number of texts.
    seen = counted.where(~failed).select(*(v.alias(c) for c, v in votes.items())).groupBy(*names).count().collect()
    good = F.lit(None).cast("double")
    if seen:
        patterns = np.array([[r[c] for c in names] for r in seen])
        found = posterior(patterns, np.array([r["count"] for r in seen], float), BELIEF, GOOD_SHARE)
        known = {"".join(map(str, p)): float(x) for p, x in zip(patterns, found)}
        table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
        good = F.when(~failed, table[F.concat(*(v.cast("string") for v in votes.values()))])
    return counted.withColumns({"base_failed": failed, "quality": good}).withColumn(
        "kept", F.coalesce(F.col("quality") >= 0.5, F.lit(False))
    )


def quality_filter(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of `docs` that are judged good, with their own columns."""
    rest = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != text)).alias("row")
    good = judged(docs.select(rest, F.col(text).alias("text"))).where("kept")
    return good.select(*(F.col("text" if c == text else f"row.`{c}`").alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    docs = read_documents(spark, root).select("doc_id", "text")
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(docs).select("doc_id", *base, "base_failed", "kept", "quality")
