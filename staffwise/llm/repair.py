"""Repairing conversations: the cheapest edits that make the roles take turns again.

A sound conversation is empty, or a user and an assistant speak in turn, with one system turn before
them at most. Each stored turn is kept, given to the other speaker or deleted, and turns without text
may be inserted. An iterative-deepening A* search finds the edits: depth first, in ASCII order of the
edits' initials, under a cost bound that rises until a path gets through. So the first path found is the
cheapest and, among equally cheap ones, the first in ASCII order. States that failed with as much left to
spend are not tried again.

Searching needs a few bytes a turn. Texts only stream past, in a second step that applies the edits, so a
task never holds a conversation's texts, however long it is.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffwise.llm.frames import saved

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
SHORT = 50
REPORTS_AT_ONCE = 1000

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SPACES = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = frozenset({"su", "ua", "au"})

# What stands before the next turn: nothing, the system turn, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
MAY_FOLLOW = {NOTHING: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
STATE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
MAY_END = (NOTHING, ASSISTANT)
LEAST_OF = {NOTHING: 0, SYSTEM: 0, ASSISTANT: 1, USER: 2}
SPEAKERS = {"u": "user", "a": "assistant"}

# A turn's fault, and what edits it leaves open.
SOUND, CUT, USELESS = ".", "-", "x"


def speaker_after(state: int) -> str:
    """Initial of the speaker whose turn it is; a system turn is never made up."""
    return MAY_FOLLOW[state][-1]


def edits(role: str, fault: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits of the next turn: initial, cost, the state after it, and how many turns it uses up."""
    speaker = speaker_after(state)
    if role:
        yield DELETE, COST[DELETE], state, 1
    yield INSERT, COST[INSERT], STATE[speaker], 0
    if role and fault != USELESS:
        extra = TRUNCATED_COST if fault == CUT else 0
        if role in MAY_FOLLOW[state]:
            yield KEEP, COST[KEEP] + extra, STATE[role], 1
        if role != speaker:
            yield REROLE, COST[REROLE] + extra, STATE[speaker], 1


def least_costs(roles: str, faults: str) -> list[tuple[int, int, int]]:
    """For each turn, the least that it and all later ones can cost: if nobody has spoken yet, if a user is
    next after that, and if an assistant is.

    A system turn counts as fitting wherever nobody has spoken, even as the last one or as a second one, so
    the real cost may be higher but is never lower.
    """
    opening, user, assistant = 0, 0, COST[INSERT]
    found = [(opening, user, assistant)]
    for role, fault in zip(reversed(roles), reversed(faults)):
        extra = {SOUND: 0, CUT: TRUNCATED_COST, USELESS: math.inf}[fault]
        before_user = min(COST[DELETE] + user, extra + (role != "u") * COST[REROLE] + assistant)
        before_assistant = min(COST[DELETE] + assistant, extra + (role != "a") * COST[REROLE] + user)
        opening = min(COST[DELETE], extra if role == "s" else math.inf) + opening
        user = min(before_user, COST[INSERT] + before_assistant)
        assistant = min(before_assistant, COST[INSERT] + before_user)
        opening = min(opening, user)
        found.append((opening, user, assistant))
    return found[::-1]


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation, the first in ASCII order among equals.

    `roles` has one character a turn: s, u, a, or a hyphen for any other role. `faults` has SOUND, CUT or
    USELESS for each.
    """
    least = least_costs(roles, faults)
    roles = [*roles, ""]
    faults = [*faults, SOUND]

    def needed(at: int, state: int) -> int:
        return least[at][LEAST_OF[state]]

    bound = needed(0, NOTHING)
    while True:
        failed: dict[tuple[int, int], int] = {}
        next_bound = math.inf
        # Each open turn: its place, state and cost so far, the edits left to try, and the one that led there.
        path = [(0, NOTHING, 0, edits(roles[0], faults[0], NOTHING), "")]
        while path:
            at, state, cost, left, _ = path[-1]
            if at == len(roles) - 1 and state in MAY_END:
                return cost, "".join(step[-1] for step in path)
            for initial, price, after, used in left:
                total = cost + price + needed(at + used, after)
                if total > bound:
                    next_bound = min(next_bound, total)
                elif bound - cost - price > failed.get((at + used, after), -1):
                    path.append((at + used, after, cost + price, edits(roles[at + used], faults[at + used], after), initial))
                    break
            else:
                failed[at, state] = max(bound - cost, failed.get((at, state), -1))
                path.pop()
        bound = next_bound


# Short conversations repeat each other's roles and faults.
cheapest_short = functools.lru_cache(100_000)(cheapest_edits)


def in_order(turns: DataFrame, *first: DataFrame) -> DataFrame:
    """Turns dealt out by conversation, after the rows of `first` and in order, nulls first and filled."""

    def filled(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(" ")).alias(column)

    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), filled("role"), filled("text"), F.lit(True).alias("said"))
    for more in first:
        rows = rows.unionByName(more.withColumn("said", F.lit(False)), allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "said", "turn", "role", "text")


def judged(turns: list[dict[str, object]]) -> dict[str, object]:
    """What is wrong with one conversation, and its cheapest repair.

    Each turn has its number, its role, the last sign of its text and a `key` that only repeated turns share.
    """
    numbers, seen, faults = [t["turn"] for t in turns if t["turn"] is not None], set(), []
    for t in turns:
        useless = not t["end"] or t["key"] in seen
        faults.append(USELESS if useless else SOUND if t["end"] in SENTENCE_ENDS else CUT)
        seen.add(t["key"])
    initials = [t["role"][:1] for t in turns]
    blank = sum(not t["end"] for t in turns)
    search = cheapest_short if len(turns) <= SHORT else cheapest_edits
    cost, audit = search("".join(r if r and r in "sua" else "-" for r in initials), "".join(faults))
    return {
        "conv_id": turns[0]["conv_id"],
        "gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        "blank": blank,
        "duplicate": faults.count(USELESS) - blank,
        "truncated": faults.count(CUT),
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in itertools.pairwise(initials)),
        "cost": cost,
        "audit": audit,
    }


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation: conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit.

    `turns` has conv_id, turn, role and text. A conversation's turns are taken by `turn`, then role and
    text, nulls first; a null role or text is read as one space, and a null conv_id is a conversation too.
    Each turn has one fault at most: blank, then duplicate (role and text were seen before), then truncated
    (doesn't end a sentence). `gaps` counts missing turn numbers and `illegal` the neighbours whose roles
    don't follow each other. `audit` has the initials of the edits, which are Delete, Insert, Keep and
    Rerole. Blank and duplicate turns are always deleted.
    """
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1)).alias("end")
    light = in_order(turns).select("conv_id", "turn", "role", F.xxhash64("role", "text").alias("key"), end)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.null()

        def rows() -> Iterator[dict[str, object]]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                yield from batch.to_pylist()

        conversations = (judged(list(group)) for _, group in itertools.groupby(rows(), key=lambda row: row["conv_id"]))
        while found := list(itertools.islice(conversations, REPORTS_AT_ONCE)):
            schema = pa.schema([("conv_id", kind), *((name, pa.int64()) for name in COUNTS), ("audit", pa.string())])
            yield pa.RecordBatch.from_pylist(found, schema)

    return light.mapInArrow(judge, f"conv_id {dict(turns.dtypes)['conv_id']}, {' long, '.join(COUNTS)} long, audit string")


def repaired_turns(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The conversations in `turns` after the edits that `report` has for them: conv_id, turn, role, text.

    Turns are numbered from 0. Rows come grouped by conversation and in order; a conversation that is
    deleted whole has none.
    """
    # A conversation's edits come before its turns.
    dealt = in_order(turns, report.select("conv_id", "audit"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, state, number = "", 0, NOTHING, 0

        for batch in batches:
            source, places, roles, texts = [], [], [], []

            def say(row: int, role: str, text: str) -> None:
                nonlocal state, number
                source.append(row)
                places.append(number)
                roles.append(role)
                texts.append(text)
                state, number = STATE[role[0]], number + 1

            def insert(row: int) -> None:
                nonlocal at
                while audit[at : at + 1] == INSERT:
                    say(row, SPEAKERS[speaker_after(state)], "")
                    at += 1

            for i, row in enumerate(batch.select(["audit", "role", "text"]).to_pylist()):
                if row["audit"] is not None:
                    audit, at, state, number = row["audit"], 0, NOTHING, 0
                else:
                    edit = audit[at]
                    at += 1
                    if edit == KEEP:
                        say(i, row["role"], row["text"])
                    elif edit == REROLE:
                        say(i, SPEAKERS[speaker_after(state)], row["text"])
                insert(i)
            columns = [batch.column("conv_id").take(pa.array(source, pa.int64())), pa.array(places, pa.int64())]
            columns += [pa.array(roles, pa.string()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "text"])

    return dealt.mapInArrow(apply, f"conv_id {dict(turns.dtypes)['conv_id']}, turn long, role string, text string")


def digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation in `turns`, whose rows are grouped and in order: conv_id,
    repaired_sha256, over `role:text` of all turns, joined by line feeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None

        def table(done: list[tuple[object, str]], kind: pa.DataType) -> pa.RecordBatch:
            ids, hashes = zip(*done) if done else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(hashes, pa.string())], ["conv_id", "repaired_sha256"])

        kind = pa.int64()
        for batch in batches:
            done, kind = [], batch.column("conv_id").type
            for row in batch.to_pylist():
                if row["turn"] == 0:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = row["conv_id"], hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{row['role']}:{row['text']}".encode())
            yield table(done, kind)
        if digest is not None:
            yield table([(current, digest.hexdigest())], kind)

    return turns.mapInArrow(run, f"conv_id {dict(turns.dtypes)['conv_id']}, repaired_sha256 string")


def repair_digests(turns: DataFrame) -> DataFrame:
    """`repair_report` with `repaired_sha256`, the digest of each repaired conversation."""
    report = saved(repair_report(turns), "repairs")
    found = digests(repaired_turns(turns, report)).withColumnRenamed("conv_id", "_conv_id")
    joined = report.join(found, report["conv_id"].eqNullSafe(found["_conv_id"]), "left").drop("_conv_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
