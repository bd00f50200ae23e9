"""Even shards from a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring, and a row belongs to
the first point clockwise of its key's hash. No shard may take more than its
quota: rows that a full shard has no room for go on clockwise to the next
shard that has some. With no slack the quotas are exact, so row counts differ
by one at most; more slack moves fewer rows when the number of shards changes.

The ring is cut into a fixed number of cells. Only the row count of each cell
is needed to decide where its rows go, so the driver sees a bounded summary
however many rows there are, and the rows themselves are numbered in parallel.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayfunnel.llm.common import read_table

SHARDS = 40
VIRTUAL_NODES = 64
#: Cells of the ring; also the bound on the summary that the driver handles.
CELLS = 1 << 14


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES, cells: int = CELLS) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, in ring order."""
    digest = lambda s, v: int.from_bytes(hashlib.md5(f"{s}:{v}".encode()).digest()[:8], "big")
    return sorted((digest(s, v) % cells, s) for s in range(shards) for v in range(virtual_nodes))


def quotas(rows: int, shards: int, slack: float) -> list[int]:
    """The most rows each shard may take."""
    if slack:
        return [math.ceil((1 + slack) * rows / shards)] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def assign_cells(counts: dict[int, int], shards: int, virtual_nodes: int = VIRTUAL_NODES,
                 slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: (cell, from_rank, to_rank, shard, first_slot).

    First every shard takes its own rows up to its quota, then what is left of
    each cell walks clockwise to the next shards with room.
    """
    points = ring_points(shards, virtual_nodes)
    free = quotas(sum(counts.values()), shards, slack)
    filled = [0] * shards
    out, over = [], []

    def take(cell: int, rank: int, rows: int, shard: int) -> int:
        n = min(rows, free[shard])
        if n:
            out.append((cell, rank, rank + n, shard, filled[shard]))
            free[shard] -= n
            filled[shard] += n
        return n

    for cell, rows in sorted(counts.items()):
        at = bisect_left(points, (cell, -1)) % len(points)
        n = take(cell, 0, rows, points[at][1])
        if n < rows:
            over.append((cell, n, rows - n, at))
    for cell, rank, rows, at in over:
        while rows:
            at = (at + 1) % len(points)
            n = take(cell, rank, rows, points[at][1])
            rank, rows = rank + n, rows - n
    return out


def shard_rows(df: DataFrame, keys: list[str], shards: int = SHARDS, virtual_nodes: int = VIRTUAL_NODES,
               slack: float = 0.0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, gapless from 0 in each shard.

    Rows are placed by the hash of ``keys``; those with only NULL keys by the
    hash of the whole row, so they spread. Rows that share a key are told apart
    by their other columns, and exact copies are interchangeable. Columns of
    ``df`` named like the new ones are replaced. An empty table stays empty.
    """
    rows = df.drop("shard", "slot")
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    known = F.coalesce(*[F.col(f"`{k}`").cast("string") for k in keys]).isNotNull()
    spot = F.when(known, F.xxhash64(*[F.col(f"`{k}`") for k in keys])).otherwise(whole)
    hashed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                         spot.alias("spot"), whole.alias("whole")) \
        .withColumn("cell", F.pmod("spot", F.lit(CELLS)).cast("int"))
    counts = {r["cell"]: r["count"] for r in hashed.groupBy("cell").count().collect()}
    plan = df.sparkSession.createDataFrame(
        assign_cells(counts, shards, virtual_nodes, slack),
        "at int, from_rank long, to_rank long, shard int, first_slot long")
    ranked = hashed.withColumn(
        "rank", F.row_number().over(Window.partitionBy("cell").orderBy("spot", "whole")).cast("long") - 1)
    # at most two entries a cell and one more for each shard
    return (ranked.join(F.broadcast(plan), (F.col("cell") == F.col("at")) & (F.col("rank") >= F.col("from_rank"))
                        & (F.col("rank") < F.col("to_rank")))
            .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("from_rank")).alias("slot")))


def document_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with equal row counts for all shards."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shard_rows(docs, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
