"""Deal documents to shards with a consistent-hash ring of bounded loads.

Each shard owns ``VIRTUAL_NODES`` points on a ring of ``CELLS`` cells, and each document
hashes to a cell.  A document belongs to the next point clockwise.  When that shard is
full, it continues clockwise to the next shard with room.  Shards hold ``rows // shards``
documents, the first ``rows % shards`` of them one more, so row counts differ by one at
most.  Adding a shard moves the documents that fall to its points, and those displaced by
the smaller loads.

Only the number of documents in each cell travels to the driver: ``CELLS`` figures for any
input.  They settle how many documents of a cell go to which shard; each document then
finds its shard and slot from its rank within its cell.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .joins import set_aside

SHARDS = 40
VIRTUAL_NODES = 64
CELL_BITS = 14
CELLS = 1 << CELL_BITS
ROW_OVERHEAD = 16


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise."""
    def cell(shard: int, node: int) -> int:
        digest = hashlib.sha256(f"{shard}/{node}".encode()).digest()
        return int.from_bytes(digest[:8], "big") >> (64 - CELL_BITS)

    return sorted((cell(s, v), s) for s in range(shards) for v in range(virtual_nodes))


def deal_cells(counts: dict[int, int], shards: int,
               virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int]]:
    """``(cell, first_rank, last_rank, shard, first_slot)`` that place all ``counts``.

    First every shard takes what falls to its own points, in ring order, as far as it has
    room.  What is left over moves one point clockwise at a time.
    """
    nodes = ring(shards, virtual_nodes)
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    placed = []
    waiting, at = [], 0
    for cell in sorted(counts):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        waiting.append((cell, 0, counts[cell], at % len(nodes)))
    while waiting:
        over = []
        for cell, first, last, node in waiting:
            shard = nodes[node][1]
            taken = min(last - first, room[shard] - used[shard])
            if taken:
                placed.append((cell, first, first + taken, shard, used[shard]))
                used[shard] += taken
            if first + taken < last:
                over.append((cell, first + taken, last, (node + 1) % len(nodes)))
        waiting = over
    return placed


def shard_documents(docs: DataFrame, shards: int = SHARDS,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Documents with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``docs`` needs ``doc_id`` and ``text``; ``columns`` names the ones to keep (default
    all; ones called ``shard`` or ``slot`` are replaced).  The ring point of a document is
    a hash of both, so copies of a text under different ids spread over the ring.  Nulls
    hash like any value.  Rows that repeat id and text share a point and take neighbouring
    slots.  With fewer rows than shards, some shards stay empty; an empty table gives an
    empty result.  Reruns over the same rows give the same shards.
    """
    wanted = [c for c in (docs.columns if columns is None else columns)
              if c.lower() not in ("shard", "slot")]
    docs, _ = set_aside(docs.select(*[f"`{c}`" for c in dict.fromkeys([*wanted, "doc_id", "text"])]),
                        "_key", "_cell", "_at", "_parts", "_rank", "_part")
    columns = docs.columns[:len(wanted)]
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    key = F.xxhash64("doc_id", "text")
    keyed = docs.select(*columns, key.alias("_key"), F.shiftrightunsigned(
        key, 64 - CELL_BITS).cast("int").alias("_cell"))
    counts = {r["_cell"]: r["count"] for r in keyed.groupBy("_cell").count().collect()}
    placed = np.array(deal_cells(counts, shards, VIRTUAL_NODES), np.int64).reshape(-1, 5)
    # An Arrow table needs no Python workers on the executors, as a list of rows would.
    deals = spark.createDataFrame(pa.Table.from_arrays(
        list(placed.T.copy()), names=["_at", "_first", "_last", "shard", "_slot"])).withColumns(
            {name: F.col(name).cast("int") for name in ("_at", "shard")})
    parts = deals.groupBy("_at").agg(F.collect_list(
        F.struct("_first", "_last", "shard", "_slot")).alias("_parts"))
    ranked = keyed.withColumn("_rank", F.row_number().over(
        Window.partitionBy("_cell").orderBy("_key")) - 1)
    # At most one row for each cell, so the size of the broadcast table is fixed.
    part = F.filter("_parts", lambda p: (p["_first"] <= F.col("_rank"))
                    & (F.col("_rank") < p["_last"]))[0]
    return (ranked.join(F.broadcast(parts), F.col("_cell") == F.col("_at"))
            .withColumn("_part", part)
            .select(*columns, F.col("_part.shard"),
                    F.col("_part._slot") + F.col("_rank") - F.col("_part._first"))
            .toDF(*wanted, "shard", "slot"))


def run_shard_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its stored size, text checksum, shard and place in the shard."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long")
                           .alias("size"), F.crc32(text).alias("text_crc32"), "text")
    return shard_documents(measured, columns=["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
