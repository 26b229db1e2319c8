"""Dealing rows to shards on a consistent-hash ring with bounded loads.

The ring is cut into equal segments.  Every shard owns virtual nodes, each
placed in the segment its hash falls into; a row starts in the segment of
its key's hash and belongs to the next virtual node clockwise whose shard
still has room.  A shard's capacity is its exact share of all rows, so row
counts differ by one at most, and only rows that overflow a full shard move
on.  Adding a shard therefore moves mainly the rows that the new shard takes.

Only the number of rows in each segment reaches Spark's driver: `segments`
numbers, however many rows there are.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read

SEGMENTS = 1 << 14


def clockwise_shards(shards: int, virtual_nodes: int, segments: int = SEGMENTS) -> list[list[int]]:
    """For each ring segment, all shards in the order in which a walk clockwise from it meets them."""
    nodes: list[list[tuple[int, int]]] = [[] for _ in range(segments)]
    for shard in range(shards):
        for copy in range(virtual_nodes):
            place = int.from_bytes(hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest(), "big")
            nodes[place % segments].append((place, shard))
    order: list[int] = []
    met: list[list[int]] = [[] for _ in range(segments)]
    for segment in [*range(segments - 1, -1, -1)] * 2:  # the second turn has met every shard behind it
        for _, shard in sorted(nodes[segment], reverse=True):
            order = [shard, *(s for s in order if s != shard)]
        met[segment] = order
    return met


def fill_ring(counts: dict[int, int], shards: int, virtual_nodes: int,
              segments: int = SEGMENTS) -> list[tuple[int, int, int, int, int]]:
    """Runs (segment, first rank, end rank, shard, first slot) that place every row.

    `counts` holds the rows of each segment.  A run sends the rows of a
    segment with ranks in [first, end) to one shard, in consecutive slots.
    """
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    runs = []
    for segment, order in enumerate(clockwise_shards(shards, virtual_nodes, segments)):
        rank, left = 0, counts.get(segment, 0)
        for shard in order if left else []:
            take = min(left, room[shard] - used[shard])
            if take:
                runs.append((segment, rank, rank + take, shard, used[shard]))
                used[shard] += take
                rank, left = rank + take, left - take
    return runs


def assign_shards(df: DataFrame, key: Column, shards: int, virtual_nodes: int = 512,
                  segments: int = SEGMENTS, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """`df` with its shard (from 0) and its place in the shard (gapless from 0).

    `key` should be (nearly) unique; NULL counts as a key like any other, and
    repeated rows take slots of their own.  An empty table stays empty.
    Columns of `df` may have any names but those asked for.
    """
    spark = df.sparkSession
    place = F.xxhash64(key)
    tagged = df.select(F.struct("*").alias("row"), place.alias("place"),
                       F.pmod(F.shiftrightunsigned(place, 20), F.lit(segments)).cast("int").alias("segment"))
    counts = {r["segment"]: r["count"] for r in tagged.groupBy("segment").count().collect()}
    runs = spark.createDataFrame(fill_ring(counts, shards, virtual_nodes, segments),
                                 "at int, first long, end long, run_shard int, run_slot long")
    rank = F.row_number().over(Window.partitionBy("segment").orderBy("place", *_order(df))) - 1
    ranked = tagged.withColumn("rank", rank)
    met = (F.col("segment") == F.col("at")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    # At most (segments + shards) runs exist.
    return (ranked.join(F.broadcast(runs), met)
            .select("row.*", F.col("run_shard").alias(shard), (F.col("run_slot") + F.col("rank") - F.col("first")).alias(slot)))


def _order(df: DataFrame) -> list[Column]:
    """Further sort keys, so that rows with one key are always ranked alike."""
    return [F.col("row").getField(c) for c, kind in df.dtypes if not kind.startswith(("map", "variant"))]


def shard_documents(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Every document's shard, with equal row counts in all shards.

    Equal texts may lie in different shards: the key is doc_id.  A NULL text
    has no bytes and counts like an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, root, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                                 F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, F.col("doc_id"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
