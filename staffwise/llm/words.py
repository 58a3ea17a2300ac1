"""Words of whole texts as 64-bit fingerprints, computed a column batch at a time with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Fingerprints of words, and of runs of n consecutive words, are polynomial sums over random
64-bit values followed by an avalanche step, so equal sequences always agree and different ones
collide with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C15)
BASE_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit output."""
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    x = x ^ (x >> U64(32))
    x = x * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=U64) * BASE)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls and doubled when too short."""
    kept = _powers.get(int(base))
    if kept is None or len(kept) < n:
        size = max(n, 2 * len(kept) if kept is not None else 1 << 16)
        kept = np.full(size, base, U64)
        kept[0] = 1
        np.multiply.accumulate(kept, out=kept)
        _powers[int(base)] = kept
    return kept[:n]


def run_sums(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """For each run start..stop, the polynomial sum of its values, whatever the run's position."""
    total = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return (total[stop] - total[start]) * powers(BASE_INVERSE, len(values) + 1)[start]


@dataclass
class Words:
    """Words of a batch of texts.

    `data` is the texts' UTF-8 bytes end to end, `text_start` where each text begins (plus the end),
    `start` and `stop` the byte span of every word, `first` each text's first word (plus the end).
    """

    data: np.ndarray
    text_start: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One fingerprint per word; `fold_case` reads A-Z as a-z."""
        if not len(self.start):
            return np.zeros(0, U64)
        values = (FOLDED_VALUES if fold_case else BYTE_VALUES)[self.data]
        return mix(run_sums(values, self.start, self.stop))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: pa.Array, separator: np.ndarray = IS_SPACE) -> Words:
    """Find the words of each text: runs of bytes that `separator` doesn't mark. A null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[edges[0] : edges[-1]] if raw is not None else np.zeros(0, np.uint8)
    edges = edges - edges[0]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    joints = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
    begins[joints] = inside[joints + 1]
    ends[joints - 1] = inside[joints]
    start = np.flatnonzero(begins)
    return Words(data, edges, start, np.flatnonzero(ends) + 1, np.searchsorted(start, edges))


def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of `flags` over each text's span edges[i]..edges[i+1]."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[edges[1:]] - total[edges[:-1]]


def grams(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of every run of `n` consecutive words within one text.

    Returns the fingerprints and, for each text, where its runs begin in them (plus the end). Run i
    of a text starts at its word i; a text with fewer than `n` words has none.
    """
    counts = np.maximum(np.diff(first) - n + 1, 0)
    edges = np.concatenate([[0], np.cumsum(counts)])
    start = np.repeat(first[:-1] - edges[:-1], counts) + np.arange(edges[-1])
    if not len(start):
        return np.zeros(0, U64), edges
    return mix(run_sums(hashes, start, start + n) + U64(n)), edges


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into pieces of about SLICE_BYTES of text, so work arrays stay small.

    A single longer text is a piece of its own and is never cut.
    """
    sizes = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0).cast(pa.int64()))
    piece = (np.cumsum(sizes) - sizes) // SLICE_BYTES if len(sizes) else sizes
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
