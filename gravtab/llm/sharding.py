"""Documents dealt to shards by a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring of hashes, and a key
belongs to the next point clockwise. A shard takes no more than its share:
keys that reach a full shard go on clockwise to the next one with room. Row
counts therefore differ by one at most, and a change of the number of shards
moves few keys besides those that the new shard must take.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.llm.corpus import CELL_BITS, read_documents, running_start
from gravtab.session import store_table

VIRTUAL_NODES = 128


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node in ring order. The ring is cut into
    2**CELL_BITS cells and a node stands at the start of a cell."""
    points = []
    for shard in range(shards):
        for node in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest, "big") >> (64 - CELL_BITS), digest, shard))
    return [(cell, shard) for cell, _, shard in sorted(points)]


def bounded_loads(loads: dict[int, int], shards: int,
                  virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int]]:
    """Deal the keys of each ring cell to shards with room for them.

    ``loads`` has the keys per cell. Returns ranges (first, end, shard, slot)
    over the positions of the keys in ring order: positions first..end-1 go
    to ``shard``, the first of them to its place ``slot``. There are at most
    as many ranges as cells and shards together times two.
    """
    total = sum(loads.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = [0] * shards
    points = ring_points(shards, virtual_nodes)
    ranges, first, at = [], 0, 0
    for cell in sorted(loads):
        while at < len(points) and points[at][0] < cell:
            at += 1
        left, step = loads[cell], at
        while left:
            shard = points[step % len(points)][1]
            step += 1
            n = min(left, room[shard] - taken[shard])
            if n:
                ranges.append((first, first + n, shard, taken[shard]))
                taken[shard] += n
                first += n
                left -= n
    return ranges


def assign_shards(rows: DataFrame, key: Sequence[str], shards: int,
                  virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Add ``shard`` (0 to shards-1) and ``slot`` (gapless from 0 in a shard).

    Row counts of any two shards differ by at most one. The place on the ring
    comes from the columns ``key``, which may hold NULL; rows with equal keys
    lie side by side and may be split between shards. An empty table gives an
    empty result. ``rows`` is stored once, so pass narrow columns. Only the
    row count per ring cell (a few thousand numbers at any size) reaches the
    driver.
    """
    spark = rows.sparkSession
    ring = store_table(rows.withColumn("_ring", F.xxhash64(*key)).withColumn("_one", F.lit(1)),
                       "ring")
    cell = F.shiftrightunsigned("_ring", 64 - CELL_BITS)
    loads = {r["cell"]: r["n"] for r in ring.groupBy(cell.alias("cell"))
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    ranges = spark.createDataFrame(
        [(rank_cell, *r) for rank_cell, r in _by_cell(loads, bounded_loads(loads, shards, virtual_nodes))],
        "_cell bigint, _first bigint, _end bigint, shard int, _slot bigint")
    placed = running_start(ring, "_ring", "_one", "_position", ties=list(key))
    inside = ((cell == F.col("_cell")) & (F.col("_position") >= F.col("_first"))
              & (F.col("_position") < F.col("_end")))
    return (placed.join(F.broadcast(ranges), inside)
            .withColumn("slot", F.col("_slot") + F.col("_position") - F.col("_first"))
            .drop("_ring", "_one", "_position", "_cell", "_first", "_end", "_slot"))


def _by_cell(loads: dict[int, int], ranges: list) -> list[tuple[int, tuple]]:
    """Each range with the cell its positions lie in (ranges never cross cells)."""
    named, at = [], 0
    end = 0
    for cell in sorted(loads):
        end += loads[cell]
        while at < len(ranges) and ranges[at][1] <= end:
            named.append((cell, ranges[at]))
            at += 1
    return named


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """All documents dealt to shards with equal row counts.

    size is the UTF-8 length of the text plus one (NULL: one), text_crc32 the
    checksum of the text (NULL: of no bytes). grown_shard is always NULL: the
    shard depends on the other rows too, so it is not known for more shards.
    """
    rows = read_documents(spark, base_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    dealt = assign_shards(rows, ["doc_id", "text_crc32"], shards)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                        "slot", F.lit(None).cast("int").alias("grown_shard"))
