"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring, and a row belongs to the first point clockwise of its hashed
key. Each shard holds a fixed number of rows, at most one more than any other; rows that meet a full
shard continue clockwise to the next shard with room. When a shard is added, most rows stay.

The ring is divided into cells. Only the number of rows in each cell decides how many of them stay
with the owner and how many move on, so the driver sees a table of fixed size and each row is placed
by its rank within its cell.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffwise.llm.frames import read_documents

CELL_BITS = 12
LANES = 16
VIRTUAL_NODES = 128


def cell_owners(shards: int, cells: int = 1 << CELL_BITS) -> np.ndarray:
    """For each cell, the shards met clockwise from it on, each once: an array of cells by shards."""
    points = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}") % cells, shard) for shard in range(shards) for node in range(VIRTUAL_NODES)
    )
    at = np.array([p for p, _ in points])
    ring = [s for _, s in points]
    owners = np.empty((cells, shards), np.int64)
    for cell in range(cells):
        k, met = int(np.searchsorted(at, cell)), []
        while len(met) < shards:
            if ring[k % len(ring)] not in met:
                met.append(ring[k % len(ring)])
            k += 1
        owners[cell] = met
    return owners


def placements(counts: dict[tuple[int, int], int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Divide the rows counted per (cell, lane) among shards of equal size.

    Returns (cell, lane, first rank, shard, first slot) for every run of ranks that stays together.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    owners = cell_owners(shards)
    waiting = [(cell, lane, 0, n) for (cell, lane), n in sorted(counts.items())]
    runs = []
    for turn in range(shards):
        moving = []
        for cell, lane, first, n in waiting:
            shard = int(owners[cell, turn])
            fits = min(n, room[shard] - used[shard])
            if fits:
                runs.append((cell, lane, first, shard, used[shard]))
                used[shard] += fits
            if n > fits:
                moving.append((cell, lane, first + fits, n - fits))
        waiting = moving
    return runs


def sharded(rows: DataFrame, keys: Sequence[str], shards: int = 8) -> DataFrame:
    """`rows` with `shard` (0 to shards-1) and `slot` (0, 1, 2, ... without gaps in each shard).

    Shards differ by one row at most. Rows with equal `keys`, nulls included, start from one place on
    the ring. Repeated rows are rows of their own. Columns of `rows` named like the added ones are
    replaced.
    """
    rows = rows.drop("shard", "slot", "_cell", "_lane", "_rank", "_runs")
    place = F.xxhash64(*keys)
    # Lanes divide a cell by the whole row, so that one frequent key is ranked in several tasks.
    lane = F.pmod(F.xxhash64(F.lit(1), *rows.columns), F.lit(LANES))
    at = rows.withColumns({"_cell": F.shiftrightunsigned(place, 64 - CELL_BITS).cast("int"), "_lane": lane.cast("int")})

    counted = at.groupBy("_cell", "_lane").count().collect()
    runs = placements({(r["_cell"], r["_lane"]): r["count"] for r in counted}, shards)
    table: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for cell, lane_no, first, shard, slot in runs:
        table.setdefault((cell, lane_no), []).append((first, shard, slot))
    kind = "_cell int, _lane int, _runs array<struct<first:bigint,shard:int,slot:bigint>>"
    # One row per cell and lane: 65,536 at most.
    places = F.broadcast(rows.sparkSession.createDataFrame([(*k, v) for k, v in table.items()], kind))

    in_cell = Window.partitionBy("_cell", "_lane").orderBy(place, *rows.columns)
    ranked = at.withColumn("_rank", F.row_number().over(in_cell) - 1).join(places, ["_cell", "_lane"])
    run = F.element_at(F.filter("_runs", lambda r: r["first"] <= F.col("_rank")), -1)
    return ranked.select(
        *rows.columns, run["shard"].alias("shard"), (run["slot"] + F.col("_rank") - run["first"]).alias("slot")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every stored document's place in eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, root).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = sharded(rows, ["doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
