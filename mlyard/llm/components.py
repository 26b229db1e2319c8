"""Connected components of a distributed graph, by alternating stars.

Each round hangs every node's larger neighbours on its smallest one
(large star), then its smaller neighbours and itself (small star).  The
number of links never grows, and trees collapse to stars in a few rounds.
A node with very many links is only ever joined with one row, its smallest
neighbour, so it can be split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import settle


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node of `links` (a, b); component is the smallest id that can be reached.

    Links may be repeated, reversed or lead to their own start; nodes
    that only have such links to themselves are left out.
    """
    down = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = settle(links.where("a != b").select(*down).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link"))
        links = settle(small.select("link.*").where("a != b").distinct(), "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if found == state:
            break
        state = found
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
