from __future__ import annotations

import re

from helpers_llm import ODD, documents
from hypothesis import given, settings
from hypothesis import strategies as st

from staffwise.llm import pii

# The four kinds by definition, searched plainly.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
ADDRESS = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        total += int(digit) if place % 2 == 0 else sum(divmod(2 * int(digit), 10))
    return total % 10 == 0


def expected(text: str) -> list[tuple]:
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    found += [("ip", *m.span()) for m in re.finditer(ADDRESS, text) if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(CARD, text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 8 <= len(digits(m)) <= 15]


@settings(max_examples=2000)
@given(st.lists(st.sampled_from(["a", "b1", "@", ".", "-", "+", " ", "(", ")", "0", "12", "255", "4111111111111111", "é", "٣"]), max_size=30))
def test_base_spans_match_their_definition(parts):
    text = "".join(parts)
    assert [tuple(s) for s in pii.base_spans(text)] == expected(text)


def test_long_unbroken_runs_take_linear_time():
    for part in ("a", "1", "1.", "a@", "+1", "1 ", "+1((", "a1"):
        pii.all_spans(part * 200_000, frozenset())


# Addresses, numbers and keys below are made up for the test.
SECRET = "token = a1b2c3d4e5f6a7b8c9d0"
MAIL = "mail ann.lee@example.com now"


def test_long_words_are_proposed_whether_or_not_the_text_has_a_digit():
    key = "password ghp_QwhXkrTmzPvbNdjs"
    assert pii.proposed_spans(key, []) == pii.proposed_spans(key + " 7", []) == [pii.Span("secret", 9, 29)]


def test_spans_are_found_and_hidden(spark):
    plain = [(1000 + i, "an extraordinarilylongword and 12 others") for i in range(30)]
    rows = [*ODD, *((100 + i, MAIL) for i in range(20)), *((200 + i, SECRET) for i in range(20)), *plain]
    docs = documents(spark, rows, extra=True)
    found = {r.doc_id: r for r in pii.detected(docs).collect()}
    assert found[100].spans == found[100].base_spans == "email:5:24" and found[100].n_email == 1
    assert found[200].base_spans == "" and found[200].spans == "secret:8:28"
    assert found[1].spans == found[1000].spans == ""
    hidden = pii.redacted(docs)
    assert hidden.columns == docs.columns
    texts = {r.doc_id: r.text for r in hidden.collect()}
    assert texts[100] == "mail <email> now" and texts[200] == "token = <secret>" and texts[1] is None
    assert pii.detected(documents(spark, [])).count() == 0


def test_keys_that_no_labeler_accepts_are_found_by_their_traits(spark):
    """The odd keys, made up for the test, follow words that no labeler knows and mix digits and letters too little."""
    known = [(i, f"token = {i:02d}a1b2c3d4e5f6a7b8") for i in range(40)]
    words = [(100 + i, "an extraordinarilylongword = unbelievablylongwords") for i in range(40)]
    odd = [(200 + i, f"{word} = 12345abcd6789efgh0") for i, word in enumerate(["entry", "Kennwort", "clave", "jeton"])]
    for _, text in odd:
        (span,) = pii.proposed_spans(text, [])
        assert max(pii.votes(text, span)) == 0
    found = {r.doc_id: r.spans for r in pii.detected(documents(spark, [*known, *words, *odd])).collect()}
    assert all(found[i] == f"secret:{text.index('=') + 2}:{len(text)}" for i, text in known + odd)
    assert all(found[i] == "" for i, _ in words)
