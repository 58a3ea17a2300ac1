"""Chat formatting for training: conversations as marked-up text with a loss flag per segment.

A template declares the markers and which roles are learnt from. A finite-state machine over the
roles checks the order of turns. Control strings that occur inside a text are escaped, so the
formatted text can always be read back exactly.

Turns are dealt out by conversation, sorted, and then pass through as a stream: a task holds one turn
at a time, however long its conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles are learnt, and which role may follow which.

    `{role}` in `opening` stands for the role. The state before the first turn is "". A turn whose
    role isn't allowed after the one before is formatted all the same and marked out of order.
    `escapes` rewrites every sign that markers are told by, so that none is left inside a text.
    """

    opening: str = "<{role}>"
    closing: str = "</turn>\n"
    escapes: tuple[tuple[str, str], ...] = (("\\", "\\\\"), ("<", "\\l"), (">", "\\g"))
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user"}),
        }
    )

    def guarded(self, text: str) -> str:
        for sign, written in self.escapes:
            text = text.replace(sign, written)
        return text

    def plain(self, text: str) -> str:
        signs = {written: sign for sign, written in self.escapes}
        return re.sub("|".join(map(re.escape, signs)), lambda m: signs[m[0]], text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as pieces of text, each with whether the model learns from it."""
        return [
            (self.opening.replace("{role}", self.guarded(role)), False),
            (self.guarded(text), role in self.learnt),
            (self.closing, False),
        ]

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Read roles and texts back from formatted text; raises ValueError where it is malformed."""
        before, after = self.opening.split("{role}")
        at = 0
        while at < len(formatted):
            if not formatted.startswith(before, at):
                raise ValueError(f"no turn at character {at}")
            text = formatted.index(after, at + len(before))
            end = formatted.index(self.closing, text + len(after))
            yield self.plain(formatted[at + len(before) : text]), self.plain(formatted[text + len(after) : end])
            at = end + len(self.closing)


CHAT = Template()
SEGMENT = "array<struct<text:string,loss:boolean>>"


def formatted(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format conversations: one row per turn with conv_id, turn, role, segments, in_order.

    The segments of a conversation's rows, in order, are its formatted text. Turns are ordered by
    `turn`, then role and text; nulls come first. A null role or text counts as empty, repeated rows are
    turns of their own, and a null conv_id is a conversation too. Rows come grouped by conversation
    and in order.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), ""
        for batch in batches:
            segments, in_order = [], []
            for row in batch.select(["conv_id", "role", "text"]).to_pylist():
                if row["conv_id"] != current:
                    current, state = row["conv_id"], ""
                in_order.append(row["role"] in template.follows.get(state, ()))
                state = row["role"]
                segments.append([{"text": t, "loss": loss} for t, loss in template.segments(row["role"], row["text"])])
            kind = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
            columns = [*(batch.column(c) for c in ("conv_id", "turn", "role")), pa.array(segments, kind), pa.array(in_order, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "role", "segments", "in_order"])

    kinds = dict(turns.dtypes)
    return dealt.mapInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, segments {SEGMENT}, in_order boolean"
    )


def read_back(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """Parse what `formatted` returned: one row of counts and digests per conversation.

    `turns_sha256` is over role, line feed, text, line feed for each turn; the loss columns are over
    the unescaped text of the segments learnt from; `formatted_chars` counts the marked-up text and
    `valid` says whether all turns came in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        kinds: list[pa.DataType] = []

        def closed(total: dict | None) -> list[tuple]:
            if total is None:
                return []
            digests = {k: total[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}
            return [tuple((total | digests)[c] for c in names)]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        total = None
        for batch in batches:
            kinds = [batch.column("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            done = []
            for row in batch.select(["conv_id", "segments", "in_order"]).to_pylist():
                if total is None or row["conv_id"] != total["conv_id"]:
                    done += closed(total)
                    total = dict.fromkeys(names, 0) | {"conv_id": row["conv_id"], "valid": True}
                    total |= {"turns_sha256": hashlib.sha256(), "loss_sha256": hashlib.sha256()}
                text = "".join(s["text"] for s in row["segments"])
                learnt = "".join(template.plain(s["text"]) for s in row["segments"] if s["loss"])
                for role, said in template.turns(text):
                    total["turns_sha256"].update(f"{role}\n{said}\n".encode())
                    total["n_turns"] += 1
                total["loss_sha256"].update(learnt.encode())
                total["loss_chars"] += len(learnt)
                total["formatted_chars"] += len(text)
                total["valid"] &= row["in_order"]
            yield table(done)
        if total is not None:
            yield table(closed(total))

    kind = dict(segments.dtypes)["conv_id"]
    return segments.mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, valid boolean",
    )


def conversation_digests(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """Format conversations and read them back, as `formatted` and `read_back` say."""
    return read_back(formatted(turns, template), template)
