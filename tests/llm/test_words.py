from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from staffwise.llm.words import grams, split_words

TEXTS = st.lists(st.one_of(st.none(), st.text(st.sampled_from("ab AB\n\r\t\x0b\x0cé\xa0"), max_size=30)), max_size=8)


@given(TEXTS)
def test_words_are_runs_between_ascii_white_space(texts):
    w = split_words(pa.array(texts, pa.string()))
    found = [
        [bytes(w.data[a:b]).decode() for a, b in zip(w.start[i:j], w.stop[i:j])] for i, j in zip(w.first, w.first[1:])
    ]
    assert found == [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]


@given(TEXTS)
def test_runs_of_words_have_equal_fingerprints_only_if_equal(texts):
    w = split_words(pa.array(texts, pa.string()))
    fingerprints, edges = grams(w.hashes(), w.first, 2)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    runs = [tuple(x[i : i + 2]) for x in words for i in range(len(x) - 1)]
    assert edges[-1] == len(runs)
    assert len(set(runs)) == len(np.unique(fingerprints)) == len(set(zip(runs, fingerprints.tolist())))
