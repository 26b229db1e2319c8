"""Nearest neighbours by inner product, through a graph of neighbours (NN-descent).

Every vector starts with its best few among random others.  In each round,
all vectors that name one vector or are named by it meet there and are
compared: a neighbour of a neighbour is likely a neighbour.  Only pairs with a
link that is new since the last round are compared again, and the rounds end
once few links change.  Queries then walk the graph greedily: each visits
the best vectors that it has found so far, and meets their neighbours.

Meeting places are dealt into blocks.  A vector travels once to each block, as
small whole numbers, with the list of its places there, so there are only as
many blocks as memory asks for: the vectors sent grow with the table, not with
its square.  Where very many vectors meet, as at one that is
everybody's neighbour, they are dealt over several places, so none is dropped
and no place grows with the table.  Equal vectors are one node of the graph.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import map_groups, read, settle

LINKS = 32  # neighbours of each vector in the graph
PLACES = 65_536  # most meeting places in a block
BLOCKS = 6  # blocks of a table that would fit into fewer, so that it is compared in parallel
CROWD = 256  # vectors that name another one and meet at one place
DEALS, HAND = 4, 512  # how often vectors are dealt at random at the start, and into groups of how many
CHANGED = 0.2  # the rounds end when a smaller share of the links is new
STEPS, VISITS, BEAM = 3, 200, 200  # steps of a query, places it visits in each, vectors it keeps in mind
SPARE = 12  # found vectors whose exact score is computed beyond those asked for
PAIRS = 2_000_000  # found pairs held before only the best are kept and set aside


def usable(vector: str) -> Column:
    """Whether a vector has only finite numbers, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rounded(nodes: DataFrame) -> DataFrame:
    """`nodes` (id, vector) as (id, scale, vector): a quarter of the size, near enough to find neighbours by.

    Each number is stored as a multiple of `scale`, a 127th of the vector's largest.
    """
    largest = F.greatest(F.array_max(F.transform("vector", F.abs)) / 127, F.lit(1e-300))  # never zero
    scaled = nodes.select("id", F.col("vector").cast("array<double>").alias("vector")).withColumn("scale", largest)
    return scaled.select("id", F.col("scale").cast("float").alias("scale"), F.transform("vector", lambda x: F.rint(x / F.col("scale")).cast("byte")).alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), lengths.max()), np.float32)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _best(a: np.ndarray, b: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each `a`'s `k` best different `b`."""
    order = np.lexsort((b, -score, a))  # a pair found twice has one score, so its copies are neighbours here
    a, b, score = a[order], b[order], score[order]
    once = np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)]
    a, b, score = a[once], b[once], score[once]
    keep = np.arange(len(a)) - np.searchsorted(a, a) < k
    return a[keep], b[keep], score[keep]


def compare(vectors: np.ndarray, least: np.ndarray, who: np.ndarray, place: np.ndarray, new: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, score): each vector's `k` best among those that it meets and that score above its `least`.

    Of very many pairs, some that are no longer among the best may come, too, and some twice.
    Vector `who[i]` (a row number) is at `place[i]`; of two vectors that meet, one at least must be `new` there.
    """
    order = np.lexsort((~new, who, place))
    who, place, new = who[order], place[order], new[order]
    once = np.r_[True, (who[1:] != who[:-1]) | (place[1:] != place[:-1])][:len(who)]
    who, place, new = who[once], place[once], new[once]
    least = least.copy()
    aside, found, held = [], [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))], 0
    starts = np.r_[np.flatnonzero(np.r_[True, place[1:] != place[:-1]]), len(place)]
    for start, end in zip(starts, starts[1:]):
        here, fresh, seen = who[start:end], who[start:end][new[start:end]], who[start:end][~new[start:end]]
        for at in range(0, len(fresh), HAND):
            some = fresh[at:at + HAND]
            scores = vectors[some] @ vectors[here].T
            scores[some[:, None] == here] = -np.inf
            wanted = scores > least[some][:, None]
            if len(here) > 4 * k:
                wanted &= scores >= np.partition(scores, -k, 1)[:, -k:][:, :1]
            back = scores[:, ~new[start:end]]
            for values, mask, turn in ((scores, wanted, False), (back, back > least[seen], True)):
                i, j = np.nonzero(mask)
                found.append((seen[j], some[i], values[i, j]) if turn else (some[i], here[j], values[i, j]))
                held += len(i)
            if held > PAIRS:
                a, b, score = _best(*map(np.concatenate, zip(*found)), k)
                full = np.flatnonzero(np.r_[a[1:] != a[:-1], True])
                full = full[np.diff(np.r_[-1, full]) == k]
                least[a[full]] = np.maximum(least[a[full]], score[full])
                aside.append((a, b, score))
                found, held = [(a[:0], b[:0], score[:0])], 0
    return tuple(map(np.concatenate, zip(*aside, _best(*map(np.concatenate, zip(*found)), k))))


def meet(guests: DataFrame, nodes: DataFrame, least: DataFrame, blocks: int, k: int) -> DataFrame:
    """(a, b, score): the best pairs among vectors that meet.

    `guests` (place, who, new) says where vectors meet, `nodes` (id, scale, vector)
    holds them as `rounded` gives them, and `least` (id, least) what a score must exceed; ids without it look for nothing.
    """
    blocked = guests.groupBy(F.pmod("place", F.lit(blocks)).alias("block"), F.col("who").alias("id"))
    # In a block, 31 bits tell places apart; should two share them, their vectors only meet more others.  The last bit says "new".
    lists = blocked.agg(F.collect_list((F.shiftright("place", 33) * 2 + F.col("new").cast("int")).cast("int")).alias("places"))
    sent = lists.join(nodes, "id").join(least, "id", "left")

    def make():
        def step(batch, starts):
            out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
            for start, end in zip(starts, starts[1:]):
                block = batch.slice(start, end - start)
                ids, places = block.column("id"), block.column("places")
                who, marked = np.repeat(np.arange(len(ids), dtype=np.int32), places.value_lengths().to_numpy()), places.flatten().to_numpy()
                least = block.column("least").fill_null(np.inf).to_numpy()
                vectors = _matrix(block.column("vector"))
                vectors *= block.column("scale").to_numpy()[:, None]
                a, b, score = compare(vectors, least, who, marked >> 1, marked & 1 > 0, k)
                out.append((ids.to_numpy()[a], ids.to_numpy()[b], score))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b", "score"])
        return step

    return map_groups(sent.select("block", "id", "places", "scale", "vector", F.col("least").cast("float").alias("least")), "block", "a long, b long, score float", make)


def places_of(links: DataFrame, visits: DataFrame | None = None) -> DataFrame:
    """(place, who, new): where vectors meet by `links` (a, b, new), and whom queries visit by `visits` (a, b).

    At each vector meet its neighbours and those that have it as a neighbour.
    The latter are dealt over several places if they are many; the neighbours and visitors go to all of these.
    """
    columns = ("node", "who", "new", "everywhere")
    guests = links.select("a", "b", "new", F.lit(True)).toDF(*columns).unionByName(links.select("b", "a", "new", F.lit(False)).toDF(*columns))
    if visits is not None:
        guests = guests.unionByName(visits.select("b", "a", F.lit(True), F.lit(True)).toDF(*columns))
    crowded = links.groupBy(F.col("b").alias("node")).agg(F.ceil(F.count("*") / CROWD).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    part = F.when(F.col("everywhere"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("who"), parts)))
    return guests.join(crowded, "node", "left").select("node", "who", "new", F.explode(part).alias("part")).select(F.xxhash64("node", "part").alias("place"), "who", "new")


def _least(links: DataFrame, k: int) -> DataFrame:
    return links.groupBy(F.col("a").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).otherwise(F.lit(float("-inf"))).alias("least"))


def _merge(links: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The `k` best links of each `a`; those of `links` keep their mark, found ones are new."""
    both = links.unionByName(found.withColumn("new", F.lit(True))).repartition("a")
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))
    return both.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("new").alias("new")).withColumn("place", place).where(F.col("place") <= k).drop("place")


def blocks_for(total: int) -> int:
    """How many blocks the meeting places of `total` vectors are dealt into."""
    return max(BLOCKS, -(-total // PLACES))


def neighbour_graph(nodes: DataFrame, k: int = LINKS) -> DataFrame:
    """(a, b, score, new): about the `k` nearest others of each of the different vectors `nodes` (id, scale, vector)."""
    total = nodes.count()
    blocks, hands = blocks_for(total), -(-total // HAND) or 1
    deals = nodes.select("id", F.explode(F.sequence(F.lit(1), F.lit(DEALS))).alias("deal"))
    dealt = deals.select(F.xxhash64("deal", F.pmod(F.xxhash64("id", "deal"), F.lit(hands))).alias("place"), F.col("id").alias("who"), F.lit(True).alias("new"))
    first = meet(dealt, nodes, nodes.select("id", F.lit(float("-inf")).alias("least")), blocks, k)
    links = settle(_merge(first.withColumn("new", F.lit(True)).limit(0), first, k), "links")
    while (links.agg(F.avg(F.col("new").cast("int"))).first()[0] or 0) > CHANGED:
        found = meet(places_of(links), nodes, _least(links, k), blocks, k)
        links = settle(_merge(links.withColumn("new", F.lit(False)), found, k), "links")
    return links


def search(graph: DataFrame, nodes: DataFrame, asked: DataFrame) -> DataFrame:
    """(a, b, score, new): the best vectors that each node of `asked` (a) finds by walking the graph from its own neighbours."""
    blocks = blocks_for(nodes.count())
    known = graph.withColumn("new", F.lit(False))
    pool = settle(graph.withColumn("new", F.lit(True)).join(asked, "a", "left_semi"), "found")
    for _ in range(STEPS):
        turn = F.row_number().over(Window.partitionBy("a", "new").orderBy(F.desc("score"), "b"))
        marked = pool.withColumn("visits", F.col("new") & (turn <= VISITS))
        found = meet(places_of(known, marked.where("visits")), nodes, _least(pool, BEAM), blocks, BEAM)
        pool = settle(_merge(marked.withColumn("new", F.col("new") & ~F.col("visits")).drop("visits"), found, BEAM), "found")
    return pool


def nearest(vectors: DataFrame, wanted: Column, k: int) -> DataFrame:
    """(query_id, rank, id, score): the `k` nearest others found for those `vectors` (id, vector) for which `wanted` holds.

    Scores are exact inner products in double precision.  Ties go to the
    smaller id; with fewer than `k` others, all are named.  Vectors that are
    NULL, zero or hold a NULL or non-finite number take no part; shorter ones
    count as if filled up with zeros.  Ids are unique.  An empty table gives no rows.
    """
    rows = vectors.where(usable("vector")).select("id", F.col("vector").cast("array<double>").alias("vector"), wanted.alias("asks"))
    same = Window.partitionBy("vector").orderBy("id")
    # Of equal vectors, no result names more than the first k + 1.
    firsts = rows.select("id", "vector").withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    copies = settle(firsts.withColumn("node", F.first("id").over(same)), "copies")
    nodes = copies.where("copy = 1").select("id", "vector")
    queries = settle(rows.where("asks").select(F.col("id").alias("query_id"), "vector").join(nodes, "vector").select("query_id", F.col("id").alias("a")), "queries")
    asked = queries.select("a").distinct()

    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))
    small = settle(rounded(nodes), "nodes")
    pool = search(neighbour_graph(small), small, asked).withColumn("place", place).where(F.col("place") <= k + SPARE)
    pairs = pool.select("a", "b").unionByName(asked.select("a", F.col("a").alias("b")))
    products = F.zip_with("x", "y", lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    scored = (pairs.join(nodes.select(F.col("id").alias("a"), F.col("vector").alias("x")), "a").join(nodes.select(F.col("id").alias("b"), F.col("vector").alias("y")), "b")
              .select("a", "b", F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("score")))
    named = scored.join(copies.select(F.col("node").alias("b"), "id"), "b")
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "id"))
    answers = queries.join(named.withColumn("rank", rank).where(F.col("rank") <= k + 1).drop("rank"), "a").where("id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The nearest embeddings of every twentieth one, among all others."""
    vectors = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % 20 == 0, k).withColumnRenamed("id", "vec_id")
