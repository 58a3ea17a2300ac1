"""Small document tables with odd rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], extra: bool = False) -> DataFrame:
    """A table of (doc_id, text) or (doc_id, text, source); `extra` adds columns named like results."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or "")) for r in rows]
    docs = spark.createDataFrame(full, SCHEMA)
    if extra:
        docs = docs.selectExpr("*", "'mine' kept", "'mine' score", "'mine' row", "'mine' spans", "'mine' copies", "'mine' n_words")
    return docs


def prose(n: int, seed: int = 0) -> str:
    """`n` different words."""
    return " ".join(f"word{seed}x{i}" for i in range(n))


ODD = [
    (1, None),
    (2, ""),
    (3, " \n\t\x0b "),
    (4, "one"),
    (5, prose(120)),
    (5, prose(120)),
    (6, prose(30000, 6)),
    (None, prose(50, 7)),
    (8, "é" * 5000 + " 不 🙂\x00 \\ <|endoftext|>"),
]
