from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from staffwise.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, cost string"
SPOKEN = {"u": "user", "a": "assistant"}


def applied(roles, faults, audit):
    """Cost and resulting roles of one way to edit a conversation; None where an edit isn't allowed."""
    cost, now, at = 0, "", 0
    for edit in audit:
        following = "a" if now.endswith("u") else "u"
        if edit == "I":
            cost, now = cost + 5, now + following
            continue
        role, fault = roles[at], faults[at]
        at += 1
        if edit == "D":
            cost += 2
            continue
        if fault == repair.USELESS:
            return None
        cost += (edit == "R") + 5 * (fault == repair.CUT)
        now += role if edit == "K" else following
    return cost, now


def by_trying_all(roles, faults):
    """The cheapest way to sound roles, the first in ASCII order among equals."""
    best = None
    for kept in itertools.product("DKR", repeat=len(roles)):
        for more in itertools.product(range(3), repeat=len(roles) + 1):
            audit = "I" * more[0] + "".join(e + "I" * n for e, n in zip(kept, more[1:]))
            found = applied(roles, faults, audit)
            if found and re.fullmatch("(s?(ua)+)?", found[1]):
                best = min(best or (found[0], audit), (found[0], audit))
    return best


def test_cheapest_edits_equal_trying_all():
    draw = random.Random(3)
    for _ in range(150):
        n = draw.randint(0, 4)
        roles, faults = "".join(draw.choices("uas-", [4, 4, 2, 1], k=n)), "".join(draw.choices(".-x", [6, 1, 1], k=n))
        assert repair.cheapest_edits(roles, faults) == by_trying_all(roles, faults), (roles, faults)


def test_a_long_conversation_is_searched_once_or_twice():
    draw = random.Random(4)
    roles, faults = "".join(draw.choices("uas", k=20_000)), "".join(draw.choices(".-x", [8, 1, 1], k=20_000))
    cost, audit = repair.cheapest_edits(roles, faults)
    made, now = applied(roles, faults, audit)
    assert made == cost and re.fullmatch("(s?(ua)+)?", now)


# Made-up conversations: one sound, one with every fault, one to be deleted whole, and odd rows.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, None, "user", "Early?"), (2, 1, "user", "Early?"), (2, 1, "assistant", " \t\n"), (2, 4, "tool", "An answer. \x0b"),
    (2, 6, "user", "Is this the"), (2, 7, None, None),
    (3, 5, "assistant", "cut"),
    (None, None, None, None), (None, 2, "user", "不.\u2028"),
]
WANT = {
    1: (0, 0, 0, 0, 0, 0, "KKK", "system:Be kind.\nuser:Hi!\nassistant:Hello."),
    2: (3, 2, 1, 1, 3, 9, "KDDRDD", "user:Early?\nassistant:An answer. \x0b"),
    3: (0, 0, 0, 1, 0, 2, "D", ""),
    None: (0, 1, 0, 1, 1, 4, "DD", ""),
}


def test_report_turns_and_digests(spark):
    turns = spark.createDataFrame([(*r, "mine") for r in ROWS], SCHEMA)
    found = {r.conv_id: r for r in repair.repair_digests(turns.repartition(3)).collect()}
    assert found.keys() == WANT.keys()
    for conv_id, (*counts, text) in WANT.items():
        row = found[conv_id]
        assert [row[c] for c in (*repair.COUNTS, "audit")] == counts
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_inserted_turns(spark):
    turns = spark.createDataFrame([(1, 3, "user", "Why?", ""), (1, 4, "assistant", "So.", ""), (1, 9, "user", "Oh.", "")], SCHEMA)
    report = spark.createDataFrame([(1, "IIKKKI"), (2, "II")], "conv_id long, audit string")
    said = [tuple(r) for r in repair.repaired_turns(turns, report).orderBy("conv_id", "turn").collect()]
    roles = ["user", "assistant"]
    assert [r[:3] for r in said] == [*((1, i, roles[i % 2]) for i in range(6)), (2, 0, "user"), (2, 1, "assistant")]
    assert [r[3] for r in said] == ["", "", "Why?", "So.", "Oh.", "", "", ""]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_conversations_end_up_sound(spark, root, folder):
    turns = spark.read.parquet(f"{root}/{folder}/conversations.parquet")
    said = repair.repaired_turns(turns, repair.repair_report(turns)).orderBy("conv_id", "turn").collect()
    for _, rows in itertools.groupby(said, key=lambda r: r.conv_id):
        assert re.fullmatch("s?(ua)+", "".join(r.role[0] for r in rows))


def test_empty_table(spark):
    assert repair.repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
