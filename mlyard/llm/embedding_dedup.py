"""Near-duplicate embeddings: sign hashing, exact cosines, connected components.

Random hyperplanes give each vector a signature of signs in each of several
tables; two vectors at a small angle share a signature in at least one
table with near certainty.  Vectors that share one are compared exactly, in
blocks, as matrix products.  Only counts and a spanning set of links leave
a block, never all pairs: a pair that meets in several tables counts in the
first.  Equal vectors are compared once for all of them.

Signatures get longer, and tables more, with the number of vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import map_batches, map_groups, read, settle

BLOCK = 2048


def hashing_plan(rows: int, cosine: float, missed: float) -> tuple[int, int]:
    """Bits of a signature, and tables, so that at most a share `missed` of pairs at `cosine` never meets."""
    same_side = 1 - math.acos(cosine) / math.pi
    bits = min(62, max(6, math.ceil(math.log2(max(rows, 2))) - 4))
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - same_side ** bits)))


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length 1 in double precision, and which rows have one.

    NULL and empty vectors, zeros, and vectors with a NULL or non-finite component have none.
    """
    rows = [np.array(v, np.float64) if v else np.zeros(1) for v in column.to_pylist()]  # None becomes NaN
    size = max((len(v) for v in rows), default=0)
    whole = np.zeros((len(rows), size))
    for i, v in enumerate(rows):
        whole[i, :len(v)] = v
    largest = np.abs(whole).max(1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    scaled = np.where(good[:, None], whole, 1.0) / np.where(good, largest, 1)[:, None]
    return scaled / np.linalg.norm(scaled, axis=1)[:, None], good


def signatures(vectors: DataFrame, bits: int, tables: int, seed: int = 5) -> DataFrame:
    """(id, label, copies, unit, signs): packed unit vectors with their signature in each table."""
    def make():
        def step(batch):
            unit, good = unit_vectors(batch.column(3))
            planes = np.random.default_rng(seed).standard_normal((unit.shape[1], tables * bits))
            sides = (unit @ planes > 0).reshape(len(unit), tables, bits)
            signs = (sides * (1 << np.arange(bits, dtype=np.int64))).sum(2)
            kept = pa.array(good)
            return pa.RecordBatch.from_arrays([*(batch.column(i).filter(kept) for i in range(3)), pa.array([u.tobytes() for u in unit[good]], pa.binary()),
                                               pa.array([s.tobytes() for s in signs[good]], pa.binary()), pa.array(list(signs[good]), pa.list_(pa.int64()))],
                                              ["id", "label", "copies", "unit", "signs", "tables"])
        return step

    kind = vectors.schema["label"].dataType.simpleString()
    return map_batches(vectors, f"id long, label {kind}, copies long, unit binary, signs binary, tables array<long>", make)


def _links(a: np.ndarray, b: np.ndarray, a_signs: np.ndarray, b_signs: np.ndarray, table: int, cosine: float,
           same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs (positions in a and in b) that no earlier table has brought together."""
    x, y = np.nonzero(a @ b.T >= cosine)
    if same:
        x, y = x[x < y], y[x < y]
    if table and len(x):
        new = np.ones(len(x), bool)
        for t in range(table):
            new &= a_signs[x, t] != b_signs[y, t]
        x, y = x[new], y[new]
    return x, y


def _reach(x: np.ndarray, y: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each position reaches by links (x, y)."""
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, x, before[y])
        np.minimum.at(least, y, least[x])
        if (least == before).all():
            return least


def near_duplicates(vectors: DataFrame, cosine: float = 0.98, missed: float = 1e-3) -> DataFrame:
    """(id, n_links, component) for `vectors` (id, label, vector).

    Vectors link if their labels are equal and their cosine is `cosine` or
    more.  Vectors without a label or a direction (NULL, zero, with a NULL or
    non-finite component) link with nothing.  Ids should be unique: rows with one id count as copies.
    """
    distinct = settle(vectors.where("label is not null and vector is not null").groupBy("label", "vector")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    bits, tables = hashing_plan(distinct.count(), cosine, missed)
    signed = settle(signatures(distinct.select("id", "label", "copies", "vector"), bits, tables), "signatures")
    met = signed.select("id", "label", F.posexplode("tables").alias("table", "sign")).withColumn("bucket", F.xxhash64("table", "label", "sign"))
    shared = met.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    # A large bucket is compared block by block, each pair of blocks in a group of its own.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (met.join(shared, "bucket").select("id", "table", "bucket", F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"), blocks.alias("blocks"))
              .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("id", "table", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
                      F.sign(F.col("own") - F.col("other")).cast("int").alias("side")))
    rows = placed.join(signed.select("id", "copies", "unit", "signs"), "id")

    def make():
        def step(batch, starts):
            ids, table, side, copies = (batch.column(n).to_numpy() for n in ("id", "table", "side", "copies"))
            out = []
            for first, end in zip(starts, starts[1:]):
                if end - first < 2:
                    continue
                unit = np.array([np.frombuffer(u, np.float64) for u in batch.column("unit").slice(first, end - first).to_pylist()])
                signs = np.array([np.frombuffer(s, np.int64) for s in batch.column("signs").slice(first, end - first).to_pylist()])
                own, weight = ids[first:end], copies[first:end]
                a, b = np.flatnonzero(side[first:end] <= 0), np.flatnonzero(side[first:end] >= 0)
                x, y = _links(unit[a], unit[b], signs[a], signs[b], int(table[first]), cosine, bool(side[first] == 0))
                if len(x):
                    x, y = a[x], b[y]
                    number = np.bincount(x, weight[y], len(own)) + np.bincount(y, weight[x], len(own))
                    linked = np.flatnonzero(number)
                    out.append((own[linked], number[linked].astype(np.int64), _reach(x, y, own)[linked]))
            columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "links", "least"])
        return step

    found = settle(map_groups(rows, "group", "id long, links long, least long", make), "found")
    groups = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    heads = (signed.select("id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups, "id", "left")
             .join(distinct.select("id", "label", "vector"), "id"))
    head = F.coalesce("component", "h.id")
    return (vectors.alias("v").join(heads.alias("h"), F.col("v.label").eqNullSafe(F.col("h.label")) & F.col("v.vector").eqNullSafe(F.col("h.vector")), "left")
            .select("v.id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce(head, "v.id").alias("component")))


def embedding_duplicates(spark: SparkSession, root: str, cosine: float = 0.98) -> DataFrame:
    """Links and component of every embedding; the smallest vec_id of a component is kept."""
    vectors = read(spark, root, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return near_duplicates(vectors, cosine).select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                                                   (F.col("id") == F.col("component")).alias("kept"))
