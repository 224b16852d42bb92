"""Balanced shards on a consistent-hash ring with virtual nodes and bounded loads.

Every row has a place on the ring and belongs to the next virtual node clockwise. A shard takes no
more than its share of rows; rows that meet a full shard go on clockwise to the next one with room.
Counts per shard therefore differ by one at most, and few rows move when a shard is added.

The ring is cut into ``2 ** ARC_BITS`` arcs. Only the row count of each arc reaches the driver, which
walks the ring once; rows then find their shard by arc and rank within it.

Nulls and odd rows: a null text has size one and the checksum of an empty text. A row without id
takes its place from its text. Repeated rows are placed one after the other. An empty table gives an
empty result. Other columns are never read.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fermata.llm.tables import documents

SHARDS = 16
VIRTUAL_NODES = 128
ARC_BITS = 16


def virtual_nodes(shards: int, per_shard: int = VIRTUAL_NODES, arc_bits: int = ARC_BITS) -> list[tuple[int, int]]:
    """``arc, shard`` of every virtual node, clockwise."""

    def arc(shard: int, copy: int) -> int:
        return int.from_bytes(blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest(), "big") >> 64 - arc_bits

    return sorted((arc(s, c), s) for s in range(shards) for c in range(per_shard))


def fill_ring(counts: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each arc go: ``arc, first_rank, last_rank, shard, first_slot``.

    ``counts`` holds ``arc, rows`` in clockwise order.
    """
    total = sum(n for _, n in counts)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    filled = [0] * shards
    ring = [node for node in virtual_nodes(shards) if room[node[1]]]
    segments = []
    for arc, rows in counts:
        first = 0
        while first < rows:
            _, shard = ring[bisect_left(ring, (arc, 0)) % len(ring)]
            taken = min(rows - first, room[shard])
            segments.append((arc, first, first + taken - 1, shard, filled[shard]))
            first, filled[shard], room[shard] = first + taken, filled[shard] + taken, room[shard] - taken
            if not room[shard]:
                ring = [node for node in ring if node[1] != shard]
    return segments


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; slots of a shard count from 0."""
    text = F.coalesce("text", F.lit(""))
    place = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        place.alias("place"),
        F.shiftrightunsigned(place, 64 - ARC_BITS).alias("arc"),
    )
    counts = [tuple(r) for r in placed.groupBy("arc").count().orderBy("arc").collect()]
    segments = docs.sparkSession.createDataFrame(
        fill_ring(counts, shards), "arc long, first_rank long, last_rank long, shard int, first_slot long"
    )
    order = Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = placed.withColumn("rank", F.row_number().over(order) - 1)
    # One segment per arc, and one more for each shard that fills up.
    return ranked.join(F.broadcast(segments), "arc").where("rank between first_rank and last_rank").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first_rank")).alias("slot")
    )


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards whose row counts differ by one at most."""
    return assign_shards(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
