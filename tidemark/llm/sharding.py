"""Even shards by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells.  A row falls into a cell by the hash of its key and
goes to the next virtual node clockwise; when that node's shard is full, the row continues
clockwise to the next shard with room.  Only the number of rows in each cell is brought to
the driver (at most ``CELLS`` numbers, whatever the input), where the overflow is worked out
as ranges of ranks within a cell.  The rows then look up their range by cell and rank.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1 << 14


def virtual_nodes(shards: int, nodes_per_shard: int = 64) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise.  A shard's nodes depend on its number
    alone, so a further shard moves no other node."""
    nodes = []
    for shard in range(shards):
        for replica in range(nodes_per_shard):
            digest = int.from_bytes(hashlib.blake2b(f"{shard}/{replica}".encode(), digest_size=8).digest())
            nodes.append((digest % CELLS, digest, shard))
    return [(cell, shard) for cell, _, shard in sorted(nodes)]


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """The most rows that each shard takes: an equal share, larger by ``slack``.  Without
    slack the shares add up to ``rows``, so the shards' sizes differ by one at most."""
    even = [rows // shards + (shard < rows % shards) for shard in range(shards)]
    return [x + int(slack * x) for x in even]


def place(cell_rows: dict[int, int], shards: int, nodes_per_shard: int = 64, slack: float = 0.0) -> list[tuple[int, int, int, int, int]]:
    """Ranges (cell, first rank, end rank, shard, slot of the first): rows take the next node
    clockwise, in the order of the ring; what overflows a full shard continues clockwise."""
    nodes = virtual_nodes(shards, nodes_per_shard)
    cells = [cell for cell, _ in nodes]
    room, used, ranges = capacities(sum(cell_rows.values()), shards, slack), [0] * shards, []
    waiting = [(cell, 0, n, bisect.bisect_left(cells, cell)) for cell, n in sorted(cell_rows.items())]
    while waiting:
        further = []
        for cell, first, end, node in waiting:
            shard = nodes[node % len(nodes)][1]
            taken = min(room[shard], end - first)
            if taken:
                ranges.append((cell, first, first + taken, shard, used[shard]))
                room[shard] -= taken
                used[shard] += taken
            if first + taken < end:
                further.append((cell, first + taken, end, node + 1))
        waiting = further
    return ranges


def shard_rows(rows: DataFrame, keys: list[str], shards: int, nodes_per_shard: int = 64, slack: float = 0.0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within a shard).

    ``keys`` decide the place on the ring; null keys have a place like any other, and rows
    with equal keys stay neighbours.  An empty table gives an empty one.  Columns of ``rows``
    named like the results are replaced."""
    place_hash: Column = F.xxhash64(*keys)
    cell = F.shiftrightunsigned(place_hash, 64 - CELLS.bit_length() + 1).cast("int")
    counts = {r[0]: r[1] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    ranges = rows.sparkSession.createDataFrame(
        place(counts, shards, nodes_per_shard, slack),
        "_range_cell int, _range_first long, _range_end long, _range_shard int, _range_slot long",
    )
    rest = [c for c in rows.columns if c not in ("shard", "slot")]
    order = Window.partitionBy("_cell").orderBy("_place", *keys)
    ranked = rows.withColumns({"_cell": cell, "_place": place_hash}).withColumn("_rank", F.row_number().over(order) - 1)
    inside = (F.col("_cell") == F.col("_range_cell")) & F.col("_rank").between(F.col("_range_first"), F.col("_range_end") - 1)
    found = ranked.join(F.broadcast(ranges), inside)  # one range for each cell, and one more for each overflow
    slot = F.col("_range_slot") + F.col("_rank") - F.col("_range_first")
    return found.select(*rest, F.col("_range_shard").alias("shard"), slot.alias("slot"))


def sharded_documents(spark, folder: str, shards: int = 24) -> DataFrame:
    """Every document's size in bytes, checksum, shard and slot; shards hold equally many
    documents.  Texts themselves are not moved."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = shard_rows(docs, ["doc_id", "text_crc32"], shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
