from __future__ import annotations

import hashlib

import numpy as np
import pytest
from helpers_llm import ODD, documents
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staffwise.llm import bpe

UNSPLIT = st.lists(
    st.sampled_from(["a", "b", "the", "ing", "'s", "!", "<|endoftext|>", "é", "不", "🙂", "ation", "1", "Z", "́"]), min_size=1, max_size=400
).map("".join)


@pytest.fixture(scope="module")
def definition() -> str:
    return bpe.read_tokenizer()


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@settings(max_examples=200, deadline=None)
@given(text=UNSPLIT, longest=st.sampled_from([20, 60, 150]))
def test_joined_halves_equal_the_whole(tokenizer, text, longest):
    whole = tokenizer.encode(text, add_special_tokens=False).ids
    assert bpe.encode_long(tokenizer, text, longest).ids.tolist() == whole


SIGNS = st.sampled_from([*"aZ9éİǰΣ不ß .,!?;:'\n-_", "\u0301", "\u0338", "\u0958", "'s", "word,", "end. "])


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.lists(SIGNS, max_size=30).map("".join), max_size=5))
def test_known_words_give_the_same_ids(definition, tokenizer, texts):
    tool = bpe.encoder(definition)
    whole = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tool.encode(texts)] == whole


def test_few_kept_words_change_nothing(definition, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "KEPT_WORDS", 5)
    tool = bpe.Encoder(definition)
    for text in ["the cat, the dog", "the dog. a b c d", "e f the cat", "a b c d e f g h, the"]:
        assert np.frombuffer(tool.encode([text])[0], "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_documents_match_the_tokenizer(spark, definition, tokenizer):
    rows = [*ODD, (9, "Don't  STOP　now\n" + "abc" * 3000)]
    docs = documents(spark, rows, extra=True)
    whole = [tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows]
    found = bpe.decoded(bpe.encoded(docs, definition), definition).collect()
    texts = [tokenizer.decode(ids, skip_special_tokens=False) for ids in whole]
    assert sorted((np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found) == sorted(zip(whole, texts))
    digests = bpe.encoded(docs, definition, digests=True).collect()
    assert sorted(r.decoded_sha256 for r in digests) == sorted(hashlib.sha256(t.encode()).hexdigest() for t in texts)


def test_empty_table(spark, definition):
    assert bpe.encoded(documents(spark, []), definition).count() == 0
