"""Packing documents into token sequences of one length by bulk-synchronous best fit.

Documents and the gaps left in open sequences are kept sorted by length.
Steps go from the longest documents to the shortest.  In each step, all
documents of one length are matched in a sweep over the gaps, from the
smallest that is large enough; documents that want the same gap are told
apart by their rank.  The gaps are updated, documents without a gap open new
sequences, and the next step begins.  This is best-fit decreasing, for all
documents of a length at once.

Equal lengths and equal gaps are held as runs, so a step costs as much for a
billion documents as for ten.  Spark counts the lengths, ranks the documents
in each length over all executors and gives them their places; only
the counts and the runs (bounded by the sequence length, not by the number
of documents) pass through Spark's driver.
"""

from __future__ import annotations

import bisect
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .ranks import group_counts, ranked_in_groups
from .tables import map_batches, read, settle, texts_of
from .token_ids import TokenIds

#: Documents with ranks from `first` on take `each` places in every sequence from `sequence` on, starting at `offset`.
PLACES = "length int, first long, end long, each int, sequence long, offset int"


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places (rows of PLACES) for `counts[length]` documents of each length up to `capacity`."""
    gaps: list[int] = []  # sorted
    runs: dict[int, list[tuple[int, int]]] = {}  # of each gap: first sequence, number of sequences
    places, opened = [], 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in runs:
                bisect.insort(gaps, gap)
            runs.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at == len(gaps):
                number = -(-left // (capacity // length))
                add(capacity, opened, number)
                opened += number
                continue
            gap = gaps[at]
            first, number = runs[gap].pop()
            if not runs[gap]:
                del runs[gap], gaps[at]
            each = gap // length
            full = min(number, left // each)
            rest = min(left - full * each, each - 1) if full < number else 0
            placed = full * each + rest
            places.append((length, rank, rank + placed, each, first, capacity - gap))
            add(gap - each * length, first, full)
            add(gap - rest * length, first + full, 1 if rest else 0)
            add(gap, first + full + bool(rest), number - full - bool(rest))
            rank, left = rank + placed, left - placed
    return places


def pack(pieces: DataFrame, capacity: int, key: str, length: str = "length") -> DataFrame:
    """`pieces` with sequence_id and offset.

    Lengths are from 1 to `capacity`; `key` (nearly unique) orders pieces of
    one length.  Repeated rows get places of their own.
    """
    work = pieces.withColumn(length, F.col(length).cast("int"))
    counts = group_counts(work, length, F.col(key))
    lengths: dict[int, int] = {}
    for (value, _), n in counts.items():
        lengths[value] = lengths.get(value, 0) + n
    places = pieces.sparkSession.createDataFrame(best_fit(lengths, capacity), PLACES).withColumnRenamed("length", "for")
    ranked = ranked_in_groups(work, length, F.col(key), [F.col(key)], counts)
    met = (F.col(length) == F.col("for")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    nth = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(places), met)
            .select(*pieces.columns, (F.col("sequence") + F.floor(nth / F.col("each"))).alias("sequence_id"),
                    (F.col("offset") + nth % F.col("each") * F.col(length)).cast("long").alias("offset")))


def document_pieces(docs: DataFrame, path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: (doc_id, piece, start, length, ids_crc32).

    Each document ends with `end_id`; a NULL text is an empty one.  Only
    documents longer than `capacity` are cut; their first piece takes what is
    left over, all others are full.
    """
    def make():
        tokens = TokenIds(path)

        def step(batch):
            doc, piece, start, length, crc = [], [], [], [], []
            for key, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                ids = np.append(tokens.encode(text), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    doc.append(key), piece.append(n), start.append(a), length.append(b - a), crc.append(zlib.crc32(ids[a:b]))
            return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                                              ["doc_id", "piece", "start", "length", "ids_crc32"])
        return step

    return map_batches(docs.select("doc_id", "text"), "doc_id long, piece int, start long, length long, ids_crc32 long", make)


def pack_documents(spark: SparkSession, root: str, path: str | None = None, capacity: int = 2048) -> DataFrame:
    """All documents, packed into sequences of `capacity` tokens."""
    return packed(read(spark, root, "documents"), path, capacity)


def packed(docs: DataFrame, path: str | None = None, capacity: int = 2048) -> DataFrame:
    """The pieces of `docs` with their sequences and offsets."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(settle(document_pieces(docs, path, capacity), "pieces"), capacity, "doc_id")
