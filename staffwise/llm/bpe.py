"""Encoding whole texts with a byte-pair tokenizer, and decoding them again.

The tokenizer never merges across white space, so each word is encoded once per worker and its ids
are looked up afterwards. A word or other stretch without a space that is too long to encode in one
go is cut in halves, again and again. The pieces are encoded in parallel and joined like a tree: the
text around each join is encoded anew, in growing windows, until the window agrees with the pieces on
both sides.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from staffwise.llm.frames import add_columns, read_documents

LONGEST_PIECE = 2000
FIRST_WINDOW = 64
KEPT_WORDS = 200_000

# Marks that close a word are tokens apart from it and can be encoded apart, so that "word" and "word," share
# what is known. The letters before them are Latin ones whose lower case is a single letter.
CLOSING_MARKS = re.compile("(?<=[0-9A-Za-zÀ-ÖØ-öø-įı-ɏ])([.,;:!?]+)(?![^ ])")


@dataclass
class Pieces:
    """Token ids of a stretch of text with each token's span of characters in it."""

    ids: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def part(self, a: int, b: int | None) -> Pieces:
        return Pieces(self.ids[a:b], self.start[a:b], self.stop[a:b])

    def shifted(self, by: int) -> Pieces:
        return Pieces(self.ids, self.start + by, self.stop + by)


def encode_pieces(tokenizer: Tokenizer, texts: Sequence[str]) -> list[Pieces]:
    found = []
    for e in tokenizer.encode_batch(texts, add_special_tokens=False):
        spans = np.array(e.offsets, np.int64).reshape(-1, 2)
        found.append(Pieces(np.array(e.ids, np.uint32), spans[:, 0], spans[:, 1]))
    return found


def concatenated(parts: Sequence[Pieces]) -> Pieces:
    return Pieces(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("ids", "start", "stop")))


def shared_token(a: Pieces, b: Pieces, low: int, high: int) -> tuple[int, int] | None:
    """Positions in `a` and `b` of two successive tokens on which both agree, within low..high.

    The tokens must stand for whole characters; a boundary inside a character says nothing.
    """
    spans = {(int(s), int(e), int(i)): k for k, (i, s, e) in enumerate(zip(b.ids, b.start, b.stop)) if s >= low and e <= high}
    for k in range(len(a.ids) - 1):
        here = spans.get((int(a.start[k]), int(a.stop[k]), int(a.ids[k])))
        if here is None or here + 1 >= len(b.ids):
            continue
        if a.stop[k] == a.start[k + 1] and (a.ids[k + 1], a.start[k + 1], a.stop[k + 1]) == (
            b.ids[here + 1],
            b.start[here + 1],
            b.stop[here + 1],
        ):
            return k, here
    return None


def join(tokenizer: Tokenizer, text: str, left: Pieces, right: Pieces, cut: int) -> Pieces:
    """Tokens of `text` from those of its parts before and after `cut`.

    A window around the cut is encoded anew. Where it shares tokens with the left part and, further
    on, with the right part, the tokens between replace those near the cut. Otherwise it doubles; a
    window that covers the whole text is its own answer.
    """
    reach = FIRST_WINDOW
    while reach < max(cut, len(text) - cut):
        low, high = max(0, cut - reach), min(len(text), cut + reach)
        window = encode_pieces(tokenizer, [text[low:high]])[0].shifted(low)
        # The outer quarters of the window feel its own ends, those next to the cut felt the cut.
        before = (0, 0) if low == 0 else shared_token(window, left, low + reach // 4, cut - reach // 4)
        after = shared_token(window, right, cut + reach // 4, high - reach // 4)
        if high == len(text):
            after = (len(window.ids), len(right.ids))
        if before and after:
            return concatenated([left.part(0, before[1]), window.part(before[0], after[0]), right.part(after[1], None)])
        reach *= 2
    return encode_pieces(tokenizer, [text])[0]


def encode_long(tokenizer: Tokenizer, text: str, longest: int = LONGEST_PIECE) -> Pieces:
    """Encode a stretch of text of any length, as the tokenizer would in one go."""
    cuts = [0, len(text)]
    while max(b - a for a, b in zip(cuts, cuts[1:])) > longest:
        cuts = sorted({*cuts, *((a + b) // 2 for a, b in zip(cuts, cuts[1:]))})
    parts = encode_pieces(tokenizer, [text[a:b] for a, b in zip(cuts, cuts[1:])])
    while len(parts) > 1:
        joined = []
        for i in range(0, len(parts), 2):
            a, cut, b = cuts[i], cuts[i + 1], cuts[i + 2]
            joined.append(join(tokenizer, text[a:b], parts[i], parts[i + 1].shifted(cut - a), cut - a))
        cuts, parts = cuts[::2], joined
    return parts[0]


class Encoder:
    """A tokenizer with the ids of words it has met, as little-endian 32-bit numbers.

    When KEPT_WORDS are known, they become the earlier ones and the earlier ones are forgotten; words in use
    move over, so frequent words stay.
    """

    def __init__(self, tokenizer_json: str):
        # Spark has a task on every core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of each text, packed."""
        split = [CLOSING_MARKS.sub(r" \1", text).split(" ") for text in texts]
        needed = {w for words in split for w in words if w not in self.known}
        if len(self.known) + len(needed) > KEPT_WORDS:
            self.known, self.earlier = {}, self.known
            needed = {w for words in split for w in words}
        self.known |= {w: self.earlier[w] for w in needed if w in self.earlier}
        new = [w for w in needed if w not in self.known]
        short = [w for w in new if len(w) <= LONGEST_PIECE]
        for word, found in zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word in new:
            if len(word) > LONGEST_PIECE:
                self.known[word] = encode_long(self.tokenizer, word).ids.astype("<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(packed, "<u4").tolist(), skip_special_tokens=False)


@functools.lru_cache(1)
def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder; Spark reuses workers, so words learnt by one task serve the next."""
    return Encoder(tokenizer_json)


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer's definition, read from `folder` (TOKENIZER_DIR unless given) on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, tokenizer_json: str, text: str = "text", digests: bool = False) -> DataFrame:
    """`docs` with every whole text as token ids.

    Adds `n_tokens` and `ids` (little-endian 32-bit numbers in one binary value); with `digests`, the
    SHA-256 of those bytes and of the decoded text instead of `ids`. Null and empty texts have no
    tokens. Columns of `docs` named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        tool = encoder(shared.value)
        packed = tool.encode([t or "" for t in batch.column(text).to_pylist()])
        made = {"n_tokens": [len(p) // 4 for p in packed]}
        if not digests:
            return made | {"ids": packed}
        decoded = (tool.decode(p).encode() for p in packed)
        return made | {
            "ids_sha256": [hashlib.sha256(p).hexdigest() for p in packed],
            "decoded_sha256": [hashlib.sha256(d).hexdigest() for d in decoded],
        }

    rest = ["ids_sha256", "decoded_sha256"] if digests else ["ids"]
    kind = T.StringType() if digests else T.BinaryType()
    added = T.StructType([T.StructField("n_tokens", T.LongType()), *(T.StructField(c, kind) for c in rest)])
    return add_columns(docs, added, make, text)


def decoded(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """`docs`, encoded before, with `decoded`: the text that its `ids` stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    schema = T.StructType([*docs.drop("decoded").schema, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(shared.value)
        for batch in batches:
            texts = [tool.decode(ids or b"") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return docs.drop("decoded").mapInArrow(run, schema)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every stored document."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return encoded(docs, read_tokenizer(), digests=True).drop("text")
