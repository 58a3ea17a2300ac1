"""Finding personal data and secrets in whole texts by weak supervision.

Strict patterns with checks (address parts, Luhn digits, lengths) find spans that always count. Looser
patterns propose more, such as phone numbers without a country code or access tokens. Labelers that
read a span's shape, its prefix or ending, and the words before it vote on every span; expectation-
maximisation weighs the labelers against each other. A classifier of traits of the span and of what
stands before it is trained on the outcome and decides which of the proposed spans are added, also
where no labeler had an opinion.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.llm.frames import add_columns, read_documents
from staffwise.llm.voting import posterior

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

# A match can't begin inside a run of digits, so looking behind changes no result and keeps the
# search linear in long runs.
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_PHONE = re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?[ -][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9A-Za-z-])")
SECRET = re.compile(r"(?<![0-9A-Za-z_])[0-9A-Za-z_]{16,}")

# Words that announce personal data, and words that announce other numbers.
CUES = frozenset("address call card contact email fax host ip key login mail mobile password phone secret tel token visa".split())
OTHER_CUES = frozenset("article chapter figure isbn item no order page part section serial table version volume".split())
# Common endings of mail domains.
DOMAIN_ENDINGS = frozenset("com org net edu gov info io de fr es it nl uk eu".split())
# How access keys of common services begin.
KEY_BEGINNINGS = ("AKIA", "ASIA", "ghp_", "gho_", "sk_live_", "sk_test_", "AIza", "eyJ")
LAST_WORD = re.compile(r"([A-Za-z]+)[^A-Za-z]*\Z")
CHANGE = re.compile("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")
LABELERS = ("shape", "gazetteer", "context")
# What the classifier sees of a span, each with the number of values it can take.
TRAITS = {"kind": len(KINDS), "length": 10, "digits": 5, "changes": 8, "cases": 4, "sign": 3, "word": 65}


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[Span]:
    """Addresses found from their @ signs, so that long texts without one cost a single scan."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield Span("email", start, end)
        else:
            end = max(end, at)
        at = text.find("@", max(end, at + 1))


def base_spans(text: str) -> list[Span]:
    """Spans that pass their kind's check, by kind and place. A match that fails is not tried shorter."""
    found = list(emails(text))
    if not re.search("[0-9]", text):
        return found
    found += (Span("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.groups()))
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    found += (Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15)
    return found


def proposed_spans(text: str, base: list[Span]) -> list[Span]:
    """Spans of looser patterns that touch no base span or each other.

    Long words are among them: what the labelers reject is as telling as what they accept.
    """
    has_digit = re.search("[0-9]", text)
    loose = [Span("phone", *m.span()) for m in LOCAL_PHONE.finditer(text)] if has_digit else []
    loose += (Span("secret", *m.span()) for m in SECRET.finditer(text))
    taken, found = sorted((s.start, s.end) for s in base), []
    for span in sorted(loose, key=lambda s: s.start):
        while taken and taken[0][1] <= span.start:
            taken.pop(0)
        if (not taken or taken[0][0] >= span.end) and (not found or found[-1].end <= span.start):
            found.append(span)
    return found


def word_before(text: str, span: Span) -> str:
    word = LAST_WORD.search(text, max(0, span.start - 30), span.start)
    return word[1].lower() if word else ""


def votes(text: str, span: Span) -> tuple[int, ...]:
    """The labelers' votes on one span, in the order of LABELERS: -1 no, 0 abstain, 1 yes."""
    said = text[span.start : span.end]
    digits = len(digits_of(said))
    if span.kind == "secret":
        changes = len(re.findall("[0-9][A-Za-z]|[A-Za-z][0-9]", said))
        shape = 1 if changes >= 5 else -1 if changes == 0 else 0
    else:
        shape = 1 if span.kind in ("email", "ip") or digits in (10, 11, 12, 16) else 0
    if span.kind == "email":
        listed = 1 if said.rsplit(".", 1)[-1].lower() in DOMAIN_ENDINGS else 0
    elif span.kind == "ip":
        listed = -1 if said.startswith(("0.", "127.", "255.")) else 1
    elif span.kind == "card":
        listed = 1 if said[0] in "23456" else -1
    elif span.kind == "secret":
        listed = 1 if said.startswith(KEY_BEGINNINGS) else 0
    else:
        listed = 0
    cue = word_before(text, span)
    return (shape, listed, 1 if cue in CUES else -1 if cue in OTHER_CUES else 0)


def traits(text: str, span: Span) -> tuple[int, ...]:
    """The span's values of TRAITS: length in steps of four characters, quarters of it that are digits,
    changes between digits and letters, letter cases, a colon or equals sign before it, and the group
    that the word before it falls into by hash (0: none)."""
    said = text[span.start : span.end]
    cases = (said != said.lower()) + 2 * (said != said.upper())
    sign = {":": 1, "=": 2}.get(text[max(0, span.start - 3) : span.start].rstrip()[-1:], 0)
    word = word_before(text, span)
    group = 1 + zlib.crc32(word.encode()) % (TRAITS["word"] - 1) if word else 0
    digits = 4 * len(digits_of(said)) // len(said)
    return (KINDS.index(span.kind), min(len(said) // 4, 9), digits, min(len(CHANGE.findall(said)), 7), cases, sign, group)


def classified(rows: np.ndarray, target: np.ndarray, counts: np.ndarray, rounds: int = 1000) -> np.ndarray:
    """Chance of personal data for `rows` of traits, by a logistic classifier trained on their soft targets.

    Every kind has weights of its own and counts alike, however rare it is. Rows with a count of 0 teach
    nothing. Training is gradient ascent with a small penalty.
    """
    sizes = np.array(list(TRAITS.values()))
    places = rows + np.cumsum(sizes) - sizes + rows[:, :1] * sizes.sum()
    share = counts / np.maximum(np.bincount(rows[:, 0], counts), 1)[rows[:, 0]]
    weights = np.zeros(len(KINDS) * sizes.sum())
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-weights[places].sum(axis=1)))
        slope = np.repeat(share * (target - chance), len(sizes))
        weights += np.bincount(places.ravel(), slope, len(weights)) - 1e-4 * weights
    return 1 / (1 + np.exp(-weights[places].sum(axis=1)))


# Expected votes no, abstain and yes on a span that is not personal data, and on one that is.
BELIEF = ((0.4, 0.5, 0.1), (0.05, 0.35, 0.6))
PII_SHARE = 0.3


def fit(docs: DataFrame, text: str = "text") -> frozenset[tuple[int, ...]]:
    """Learn from all of `docs` which traits mark a proposed span as personal data.

    Only the counts of different votes and traits reach the driver. Their number is bounded by the values
    they can take, whatever the number of texts.
    """
    names = [*LABELERS, *TRAITS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [
                votes(value, span) + traits(value, span)
                for value in batch.column(0).to_pylist()
                if value
                for base in [base_spans(value)]
                for span in base + proposed_spans(value, base)
            ]
            columns = list(zip(*seen)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()) for c in columns], names)

    counted = docs.select(text).mapInArrow(run, ", ".join(f"{c} int" for c in names)).groupBy(*names).count().collect()
    if not counted:
        return frozenset()
    rows = np.array([tuple(r)[:-1] for r in sorted(counted)])
    counts = np.array([r["count"] for r in sorted(counted)], float)
    voted, at = np.unique(rows[:, : len(LABELERS)], axis=0, return_inverse=True)
    target = posterior(voted, np.bincount(at, counts), BELIEF, PII_SHARE, abstaining_tells=False, firmness=0.5)[at]
    # Where all labelers abstain, the target is a mere guess.
    counts[~rows[:, : len(LABELERS)].any(axis=1)] = 0
    seen = rows[:, len(LABELERS) :]
    return frozenset(tuple(map(int, r)) for r, chance in zip(seen, classified(seen, target, counts)) if chance > 0.5)


def all_spans(text: str, accepted: frozenset[tuple[int, ...]]) -> tuple[list[Span], list[Span]]:
    """Base spans, and base and accepted proposed spans together; both by kind and place."""
    base = base_spans(text)
    added = [s for s in proposed_spans(text, base) if traits(text, s) in accepted]
    return base, sorted(base + added, key=lambda s: (KINDS.index(s.kind), s.start))


def written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def detected(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with a count of base spans per kind, `base_spans` and `spans`.

    Spans are written kind:start:end in characters, end exclusive, joined by commas; the added ones are
    in `spans` only. Null and empty texts have none. Columns of `docs` named like the added ones are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, text))

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        found = [all_spans(value or "", shared.value) for value in batch.column(text).to_pylist()]
        counts = {f"n_{kind}": [sum(s.kind == kind for s in base) for base, _ in found] for kind in BASE_KINDS}
        return counts | {"base_spans": [written(b) for b, _ in found], "spans": [written(s) for _, s in found]}

    counts = [T.StructField(f"n_{kind}", T.LongType()) for kind in BASE_KINDS]
    added = T.StructType([*counts, T.StructField("base_spans", T.StringType()), T.StructField("spans", T.StringType())])
    return add_columns(docs, added, make, text)


def hide(text: str, spans: list[Span]) -> str:
    """`text` with each span replaced by its kind in angle brackets; where spans overlap, by the first's."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= at:
            parts += [text[at : span.start], f"<{span.kind}>"]
        at = max(at, span.end)
    return "".join([*parts, text[at:]])


def redacted(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with personal data hidden in its texts; a null text stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, text))

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        values = batch.column(text).to_pylist()
        return {text: [value and hide(value, all_spans(value, shared.value)[1]) for value in values]}

    changed = add_columns(docs, T.StructType([docs.schema[text]]), make, text)
    return changed.select(docs.columns)


def document_pii(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every stored document."""
    found = detected(read_documents(spark, root).select("doc_id", "text"))
    counts = [f"n_{kind}" for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
