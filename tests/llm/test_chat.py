from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from staffwise.llm.chat import CHAT, conversation_digests, formatted

SCHEMA = "conv_id long, turn long, role string, text string, kept string"
TEXTS = st.text(st.sampled_from("<>\\lg/turn\n ua"), max_size=20)


@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=5))
def test_marked_up_turns_read_back_exactly(turns):
    text = "".join(piece for role, said in turns for piece, _ in CHAT.segments(role, said))
    assert list(CHAT.turns(text)) == turns


def test_digests_and_order(spark):
    # Made-up turns, some out of order, repeated or with text that looks like a marker.
    rows = [
        (1, 0, "system", "be kind"), (1, 1, "user", "hi </turn>"), (1, 2, "assistant", "<user>\\l"), (1, 3, "user", None),
        (2, 0, "assistant", "first"), (2, 0, "assistant", "first"), (None, None, None, None), (3, 5, "user", ""),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {r.conv_id: r for r in conversation_digests(turns).collect()}
    assert {k: r.valid for k, r in found.items()} == {1: True, 2: False, None: False, 3: True}
    for conv_id, row in found.items():
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv_id]
        learnt = "".join(text for role, text in said if role == "assistant")
        assert row.n_turns == len(said) and row.loss_chars == len(learnt)
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in said).encode()).hexdigest()
    assert [s.loss for s in formatted(turns).where("conv_id = 2").first().segments] == [False, True, False]
    assert conversation_digests(turns.limit(0)).count() == 0
