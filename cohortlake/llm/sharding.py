"""Dealing documents to shards on a consistent-hash ring with virtual nodes and bounded loads.

The ring has ``2**CELL_BITS`` cells.  Every shard stands at many of them (its virtual
nodes); a document falls into the cell of its id's hash and belongs to the first shard
at or after that cell.  A shard takes no more documents than its bound: those beyond it
continue clockwise to the next shard with room.  The bounds add up to the number of
documents and differ by at most one, so loads do too, while only the documents of
overfull shards leave the place the plain ring gives them.

Only the number of documents per cell, at most ``2**CELL_BITS`` numbers, reaches the
driver, which returns the ranges of each cell that go to each shard.  Null ids share
one cell; equal rows are interchangeable.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 16
VIRTUAL_NODES = 256
RANGE_SCHEMA = "cell int, first_rank long, last_rank long, shard int, first_slot long, home_shard int"


def virtual_nodes(shards: int, per_shard: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """Sorted (cell, shard) of every virtual node; a new shard adds nodes and moves none."""

    def cell(shard: int, node: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - CELL_BITS)

    return sorted((cell(s, n), s) for s in range(shards) for n in range(per_shard))


def cell_ranges(cell_counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int, int]]:
    """Rows of RANGE_SCHEMA: which documents of a cell, by rank, go to which slots of which shard."""
    nodes = virtual_nodes(shards)
    total = sum(cell_counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    ranges, overflow = [], []

    def place(cell: int, rank: int, left: int, shard: int, home: int) -> int:
        taken = min(left, room[shard] - used[shard])
        if taken:
            ranges.append((cell, rank, rank + taken - 1, shard, used[shard], home))
            used[shard] += taken
        return taken

    for cell in sorted(cell_counts):
        at = bisect_left(nodes, (cell, -1)) % len(nodes)
        home = nodes[at][1]
        taken = place(cell, 1, cell_counts[cell], home, home)
        if taken < cell_counts[cell]:
            overflow.append((cell, at, home, 1 + taken, cell_counts[cell] - taken))
    for cell, at, home, rank, left in overflow:
        while left:
            at = (at + 1) % len(nodes)
            taken = place(cell, rank, left, nodes[at][1], home)
            rank, left = rank + taken, left - taken
    return ranges


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its shard and its place there, numbered from 0 without gaps."""
    cell = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - CELL_BITS).cast("int")
    counts = {r.cell: r["count"] for r in docs.select(cell.alias("cell")).groupBy("cell").count().toLocalIterator()}
    ranges = docs.sparkSession.createDataFrame(cell_ranges(counts, shards), RANGE_SCHEMA)
    sized = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        cell.alias("cell"),
    )
    in_cell = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "size", "text_crc32")
    ranked = sized.withColumn("rank", F.row_number().over(in_cell))
    return (
        ranked.join(F.broadcast(ranges), "cell")
        .where(F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
            "home_shard",
        )
    )
