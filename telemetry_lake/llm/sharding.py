"""Balanced shards on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a key belongs to the next
point clockwise. A shard takes keys up to its capacity, which is barely more than an
equal share; what no longer fits goes on clockwise to the next shard with room. So loads
are near equal, and another number of shards moves little beyond what it must.

The ring has a fixed number of cells. Only the bytes of each cell reach the driver, which
decides cell by cell; the rows are then placed where they are. Equal texts have one key
and stay together, unless they alone are more than a shard has room for: then their cell
is cut at byte positions, and each row goes where its first byte lies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.llm.numbering import number_in_group
from telemetry_lake.sources.tables import TableFolder

CELL_BITS = 16


def ring_walks(shards: int, virtual_nodes: int) -> list[np.ndarray]:
    """For each cell the shards in the order in which they are met clockwise from it."""
    cells = 1 << CELL_BITS
    points = sorted((int.from_bytes(hashlib.blake2b(f"{shard}/{v}".encode(), digest_size=8).digest(), "big") % cells, shard)
                    for shard in range(shards) for v in range(virtual_nodes))
    owner = np.array([s for _, s in points])
    walks = []
    for i in range(len(points)):
        clockwise = np.roll(owner, -i)
        _, first = np.unique(clockwise, return_index=True)
        walks.append(clockwise[np.sort(first)])
    next_point = np.searchsorted([at for at, _ in points], np.arange(cells)) % len(points)
    return [walks[i] for i in next_point]


def place_cells(cell_bytes: dict[int, int], shards: int, virtual_nodes: int, slack: float) -> pd.DataFrame:
    """Rows cell, from_byte, to_byte, shard. Cells larger than the slack of a shard come
    first, while there is room for them as a whole."""
    capacity = -(-sum(cell_bytes.values()) * (1 + slack) // shards)
    room, walks, placed = np.full(shards, capacity), ring_walks(shards, virtual_nodes), []
    for cell in sorted(cell_bytes, key=lambda c: (-int(cell_bytes[c] // (capacity * slack + 1)), c)):
        size, at = cell_bytes[cell], 0
        walk = walks[cell]
        whole = walk[room[walk] >= size]
        for shard in whole[:1] if len(whole) else walk[room[walk] > 0]:
            take = int(min(size - at, room[shard]))
            placed.append((cell, at, at + take, int(shard)))
            room[shard] -= take
            at += take
            if at == size:
                break
    return pd.DataFrame(placed, columns=["_cell", "_from", "_to", "shard"])


def assign_shards(rows: DataFrame, key: str, size: str, row_id: str, shards: int = 40, virtual_nodes: int = 64,
                  slack: float = 0.0005) -> DataFrame:
    """Add `shard` (from 0) and `slot`, gapless from 0 within the shard, to rows of a
    `size` over 0. `key` is a long hash; rows of one key stay together where they fit.

    Loads exceed an equal share by the slack and one row at most. Nulls in `key` share a
    key. An empty table stays empty."""
    rows = rows.withColumn("_cell", F.shiftrightunsigned(F.coalesce(key, F.lit(0)), 64 - CELL_BITS).cast("int")).checkpoint()
    cell_bytes = {r[0]: r[1] for r in rows.groupBy("_cell").agg(F.sum(size)).collect()}
    spark = rows.sparkSession
    if not cell_bytes:
        return rows.drop("_cell").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    # At most one row for each cell and cut of a cell.
    places = F.broadcast(spark.createDataFrame(place_cells(cell_bytes, shards, virtual_nodes, slack),
                                               "_cell int, _from long, _to long, shard int"))
    numbered = number_in_group(rows, "_cell", [row_id, size], "_n", weight=size, running="_at")
    placed = (numbered.join(places, (numbered["_cell"] == places["_cell"]) & (F.col("_at") >= F.col("_from"))
                            & (F.col("_at") < F.col("_to")))
              .drop("_cell", "_n", "_at", "_from", "_to").checkpoint())
    return number_in_group(placed, "shard", [row_id, size], "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes (text and 16 bytes a row): doc_id,
    size, text_crc32, law, shard, slot, grown_shard (null: not a law by key)."""
    text = F.coalesce("text", F.lit(""))
    rows = TableFolder(spark, tables_dir).read("documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))
    placed = assign_shards(rows, "key", "size", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
