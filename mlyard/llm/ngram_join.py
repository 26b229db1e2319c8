"""Similarity join of documents on word n-grams: which texts share most of their n-grams.

Documents and n-grams form a sparse incidence matrix; its product with its
own transpose holds the overlap of every two documents.  The product is made
in blocks, and only where it can matter:

* The n-grams of each document are put in one global order, rare ones first
  (how rare is counted over all documents, in a table of fixed size).
  Two documents whose Jaccard similarity reaches the threshold share one of
  their first `size - ceil(threshold * size) + 1` n-grams, so only these
  columns can bring a pair together.
* Pairs are dropped if their sizes, or counts of their n-grams in a few
  corners, alone keep them under the threshold.
* What is left is a set of blocks, each the row of one document times the
  rows of others, in which the overlaps are added up exactly.

The result are classes of documents, not pairs, so a block stops at links
that connect its documents, and never lists all of its pairs.  No pair that
could join two classes is left out.

Documents with equal sets are one row of the matrix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .tables import map_batches, map_groups, read, settle
from .words import find_words, mix, text_data

WORDS = 5
CELLS = 1 << 22  # of the table that counts n-grams
CHUNK = 1 << 12  # cells that are summed together
BITS = 48  # of an n-gram's hash; the others number the texts of a batch
FILTER_BITS = 1 << 26
PART = 8192  # sets in a part of a block
CORNERS = 256


def shingles(column: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, n-gram) of a column's distinct word n-grams, sorted.

    A text of fewer words has one n-gram, all of it; without words it has none.
    """
    found = find_words(*text_data(column))
    text, h = found.text, found.hash
    grams = np.zeros(max(len(h) - words + 1, 0), np.uint64)
    for i in range(words):
        grams = (grams + h[i:len(grams) + i]) * np.uint64(0x9E3779B97F4A7C15)
    whole = text[words - 1:] == text[:len(grams)]
    owner, grams = text[:len(grams)][whole], mix(grams[whole])
    count = np.bincount(text, minlength=len(column))
    short = np.flatnonzero((count > 0) & (count < words))
    first = np.searchsorted(text, short)
    rest = [mix(np.array([hash(tuple(h[a:a + count[i]].tolist())) & (1 << 64) - 1], np.uint64))[0] for i, a in zip(short, first)]
    owner, grams = np.append(owner, short).astype(np.uint64), np.append(grams, np.array(rest, np.uint64))
    both = np.sort(owner << np.uint64(BITS) | grams >> np.uint64(64 - BITS))
    both = both[np.append(True, both[1:] != both[:-1])[:len(both)]]
    return (both >> np.uint64(BITS)).astype(np.int64), both & np.uint64((1 << BITS) - 1)


def _signatures(text: np.ndarray, gram: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and order-free signature of each text's set."""
    sums = np.zeros(len(gram) + 1, np.uint64)
    np.cumsum(mix(gram + np.uint64(1)), out=sums[1:])
    cuts = np.searchsorted(text, np.arange(texts + 1))
    return np.diff(cuts), mix(sums[cuts[1:]] - sums[cuts[:-1]]).astype(np.int64)


def pack_grams(gram: np.ndarray) -> bytes:
    """N-grams in BITS bits each."""
    return np.ascontiguousarray(gram.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :BITS // 8]).tobytes()


def unpack_grams(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) * 8 // BITS, 8), np.uint8)
    whole[:, :BITS // 8] = np.frombuffer(data, np.uint8).reshape(-1, BITS // 8)
    return whole.view("<u8").ravel()


def document_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, size, signature, chunk, counts): each document's set, and how often n-grams occur.

    Each n-gram falls into one of CELLS cells.  A task adds its counts, up to
    255 a cell, as further rows, CHUNK cells in each.
    """
    names = ["id", "size", "signature", "chunk", "counts"]

    def make():
        counts = np.zeros(CELLS, np.uint32)

        def step(batch):
            text, gram = shingles(batch.column(1), words)
            size, signature = _signatures(text, gram, batch.num_rows)
            np.add.at(counts, gram & np.uint64(CELLS - 1), 1)
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(signature), pa.nulls(len(size), pa.int32()), pa.nulls(len(size), pa.binary())], names)

        def rest():
            chunks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, CHUNK)
            none = pa.nulls(len(chunks), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.array(np.arange(len(chunks), dtype=np.int32)), pa.array([c.tobytes() for c in chunks], pa.binary())], names)

        return step, rest

    return map_batches(docs, "id long, size long, signature long, chunk int, counts binary", make)


def frequency_levels(counted: DataFrame) -> np.ndarray:
    """For each cell, how often its n-grams occur in all documents, as a level from 0 to 255."""
    def make():
        def step(batch, starts):
            sums = [np.frombuffer(b"".join(batch.column(1).slice(a, b - a).to_pylist()), np.uint8).reshape(-1, CHUNK).sum(0, dtype=np.int64)
                    for a, b in zip(starts, starts[1:])]
            levels = [np.minimum(4 * np.log2(s + 1), 255).astype(np.uint8).tobytes() for s in sums]
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(starts[:-1])), pa.array(levels, pa.binary())], ["chunk", "levels"])
        return step

    levels = map_groups(counted.select(F.col("chunk").cast("long"), "counts"), "chunk", "chunk long, levels binary", make)
    table = np.zeros((CELLS // CHUNK, CHUNK), np.uint8)  # all that reaches Spark's driver
    for chunk, data in levels.collect():
        table[chunk] = np.frombuffer(data, np.uint8)
    return table.ravel()


def first_grams(docs: DataFrame, levels: np.ndarray, percent: int, words: int) -> DataFrame:
    """(gram, signature): for each set, the n-grams of which similar sets share one.

    Each task sends a set once, however many documents have it.
    """
    def make():
        sent: set[int] = set()

        def step(batch):
            text, gram = shingles(batch.column(1), words)
            size, signature = _signatures(text, gram, batch.num_rows)
            new = np.zeros(len(signature), bool)
            for i, known in enumerate(signature.tolist()):
                if known not in sent:
                    sent.add(known)
                    new[i] = True
            order = np.argsort((text << 8) + levels[gram & np.uint64(CELLS - 1)], kind="stable")
            place = np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size)
            kept = (place < (size + (-percent * size) // 100 + 1)[text]) & new[text]
            return pa.RecordBatch.from_arrays([pa.array(gram[order][kept].astype(np.int64)), pa.array(signature[text[kept]])], ["gram", "signature"])
        return step

    return map_batches(docs, "gram long, signature long", make)


def shared_columns(grams: DataFrame) -> DataFrame:
    """The columns that several different sets have: (gram, signature, centre), centre being one of the sets."""
    def make():
        def step(batch, starts):
            gram, signature = (c.to_numpy() for c in batch.columns)
            order = np.lexsort((signature, gram))
            gram, signature = gram[order], signature[order]
            new = np.ones(len(gram), bool)
            new[1:] = (gram[1:] != gram[:-1]) | (signature[1:] != signature[:-1])
            gram, signature = gram[new], signature[new]
            first = np.flatnonzero(np.append(True, gram[1:] != gram[:-1]))
            number = np.diff(np.append(first, len(gram)))
            kept = np.repeat(number > 1, number)
            return pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (gram, signature, np.repeat(signature[first], number))],
                                              ["gram", "signature", "centre"])
        return step

    return map_groups(grams, "gram", "gram long, signature long, centre long", make)


def corner_counts(gram: np.ndarray) -> bytes:
    """How many n-grams fall into each of CORNERS corners, up to 255."""
    return np.minimum(np.bincount((gram % np.uint64(CORNERS)).astype(np.int64), minlength=CORNERS), 255).astype(np.uint8).tobytes()


def described_sets(docs: DataFrame, wanted: DataFrame, words: int, describe: Callable[[np.ndarray], bytes]) -> DataFrame:
    """(id, signature, size, data): a description of the sets of the documents in `wanted` (id), and of a few others.

    A bit map of fixed size tells the tasks which texts to take, so texts are
    not shuffled.  Others that share a bit only cost time.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    filled = wanted.groupBy(F.floor(bit / 32).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 32).cast("int"))).alias("bits")).toArrow()
    at, bits = filled["word"].to_numpy(), filled["bits"].to_numpy().astype(np.uint32)

    def make():
        table = np.zeros(FILTER_BITS // 32, np.uint32)
        table[at] = bits

        def step(batch):
            bit = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((table[bit // 32] >> (bit % 32).astype(np.uint32) & 1).astype(bool)))
            text, gram = shingles(batch.column(1), words)
            size, signature = _signatures(text, gram, batch.num_rows)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(signature), pa.array(size), pa.array([describe(gram[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())],
                                              ["id", "signature", "size", "data"])
        return step

    return map_batches(docs.select("id", "text", bit.alias("bit")), "id long, signature long, size long, data binary", make)


def with_sets(blocks: DataFrame, wanted: DataFrame, docs: DataFrame, words: int, describe: Callable[[np.ndarray], bytes]) -> DataFrame:
    """`blocks` with a description of each set, from the one document that `wanted` (signature, id) names for it.

    Joined by id too, as copies of that document would repeat its set in every block.
    """
    return blocks.join(wanted, "signature").join(described_sets(docs, wanted, words, describe), ["signature", "id"])


def spanning_links(signature: np.ndarray, side: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of a block, as few as possible.

    Only sets on different sides are compared (0 is on both).  A pair is
    dropped without a product if it is connected already, if its sizes are too
    far apart, or if counts of the n-grams in CORNERS corners differ by
    more than similar sets of these sizes can.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    gram = np.concatenate(sets)
    corners = np.bincount(owner * CORNERS + (gram % np.uint64(CORNERS)).astype(np.int64), minlength=len(sets) * CORNERS)
    corners = np.minimum(corners, 32767).astype(np.int16).reshape(-1, CORNERS)
    part, links = np.arange(len(sets)), []

    def connect(i: int, others: np.ndarray, overlap: np.ndarray) -> None:
        for j in others[100 * overlap >= percent * (size[i] + size[others] - overlap)]:
            if part[i] != part[j]:
                part[part == part[j]] = part[i]
                links.append((signature[i], signature[j]))

    def product(i: int, grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(sets[i], grams), size[i] - 1)
        return sets[i][at] == grams

    for i in range(len(sets) - 1):
        if i == 0:  # one row times all others
            others = np.flatnonzero((side != side[0]) | (side == 0))[1:] if side[0] == 0 else np.flatnonzero(side != side[0])
            connect(0, others, np.bincount(owner[product(0, gram)], minlength=len(sets))[others])
            continue
        others = np.arange(i + 1, len(sets))
        others = others[(part[others] != part[i]) & ((side[others] != side[i]) | (side[i] == 0))
                        & (100 * np.minimum(size[i], size[others]) >= percent * np.maximum(size[i], size[others]))]
        if len(others):
            both = size[i] + size[others]
            apart = np.abs(corners[others] - corners[i]).sum(1)
            others = others[apart * (100 + percent) <= both * (100 - percent)]
            connect(i, others, np.array([product(i, sets[j]).sum() for j in others], np.int64))
    return links


def blocks_of(members: DataFrame) -> DataFrame:
    """(block, signature, side) for `members` (centre, signature): who is compared with whom.

    Sets that share a column share its centre, so a block for each centre
    holds every pair that any of its columns has.  Large blocks are cut, with
    a block for every two parts.
    """
    parts = members.groupBy("centre").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    return (members.join(parts, "centre").withColumn("own", F.pmod(F.xxhash64("signature"), "parts").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("signature", F.xxhash64("centre", F.least("own", "other"), F.greatest("own", "other")).alias("block"),
                      F.signum(F.col("own") - F.col("other")).cast("int").alias("side")))


def possible(blocks: DataFrame, percent: int) -> DataFrame:
    """The rows of `blocks`, described by corner counts, that have a partner in their block which these and sizes don't rule out."""
    def make():
        def step(batch, starts):
            signature, side, size = (batch.column(n).to_numpy() for n in ("signature", "side", "size"))
            marked = np.zeros(len(signature), bool)
            for a, b in zip(starts, starts[1:]):
                counts = np.frombuffer(b"".join(batch.column("data").slice(a, b - a).to_pylist()), np.uint8).reshape(-1, CORNERS).astype(np.int16)
                for i in range(a, b - 1):
                    others = np.arange(i + 1, b)
                    others = others[((side[others] != side[i]) | (side[i] == 0)) & ~(marked[others] & marked[i])]
                    others = others[100 * np.minimum(size[i], size[others]) >= percent * np.maximum(size[i], size[others])]
                    if len(others):
                        apart = np.abs(counts[others - a] - counts[i - a]).sum(1)
                        others = others[apart * (100 + percent) <= (size[i] + size[others]) * (100 - percent)]
                        marked[others] = True
                        marked[i] |= len(others) > 0
            return batch.select(["block", "signature", "side"]).filter(pa.array(marked))
        return step

    return map_groups(blocks, "block", "block long, signature long, side int", make)


def without_contained(blocks: DataFrame) -> DataFrame:
    """`blocks` without those whose sets are all in one larger block too, which compares the same pairs.

    The block that may hold all of another one is the largest of those that
    have its smallest signature.  Cut blocks, which leave pairs out, can't.
    """
    sizes = blocks.groupBy("block").agg(F.count("*").alias("n"), F.min("signature").alias("least"), F.max(F.abs("side")).alias("cut"))
    largest = (blocks.join(sizes.where("cut = 0"), "block").groupBy(F.col("signature").alias("least"))
               .agg(F.max(F.struct("n", "block")).alias("largest")))
    holders = sizes.join(largest, "least").where("largest.block != block").select("block", "n", F.col("largest.block").alias("holder"))
    inside = (blocks.join(holders, "block").select(F.col("block").alias("inner"), "n", F.col("holder").alias("block"), "signature")
              .join(blocks, ["block", "signature"], "left_semi").groupBy("inner", "n").count().where("count = n"))
    return blocks.join(inside.select(F.col("inner").alias("block")), "block", "left_anti")


def similar(blocks: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all sets whose overlap is at least `percent` of their union."""
    def make():
        def step(batch, starts):
            signature, side, grams = batch.column("signature").to_numpy(), batch.column("side").to_numpy(), batch.column("data")
            links = [link for a, b in zip(starts, starts[1:]) if b - a > 1
                     for link in spanning_links(signature[a:b], side[a:b], [unpack_grams(g) for g in grams.slice(a, b - a).to_pylist()], percent)]
            return pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])
        return step

    return map_groups(blocks, "block", "a long, b long", make)


def similar_documents(docs: DataFrame, percent: int = 80, words: int = WORDS) -> DataFrame:
    """(id, n_shingles, component) for `docs` (id, text).

    Documents link if their sets of word n-grams have a Jaccard similarity of
    `percent` or more; a component's name is its smallest id.  A NULL text or
    one without words has no n-grams and links with nothing.
    """
    docs = docs.select("id", "text")
    counted = settle(document_sets(docs, words), "sets")
    sets = counted.where("chunk is null").drop("chunk", "counts")
    levels = frequency_levels(counted.where("chunk is not null"))
    columns = settle(shared_columns(first_grams(docs, levels, percent, words)), "columns")
    members = columns.select("centre", "signature").distinct()
    ids = sets.where("size > 0").groupBy("signature").agg(F.min("id").alias("id"))

    def described(blocks: DataFrame, signatures: DataFrame, describe: Callable[[np.ndarray], bytes]) -> DataFrame:
        return with_sets(blocks, ids.join(signatures, "signature", "left_semi"), docs, words, describe)

    # First small descriptions of all candidates, then the n-grams of those that may be similar.
    left = settle(possible(described(blocks_of(members), members.select("signature").distinct(), corner_counts), percent), "possible")
    left = settle(without_contained(left), "blocks")
    links = similar(described(left, left.select("signature").distinct(), pack_grams), percent)
    groups = components(links).withColumnRenamed("id", "signature")

    classes = (sets.where("size > 0").groupBy("signature").agg(F.min("id").alias("least")).join(groups, "signature", "left")
               .withColumn("component", F.coalesce("component", "signature")))
    least = classes.groupBy("component").agg(F.min("least").alias("name"))
    names = classes.join(least, "component").select("signature", "name")
    return (sets.join(names, "signature", "left")
            .select("id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("name")).otherwise(F.col("id")).alias("component")))


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of `docs` without those that have a similar document with a smaller doc_id in their class."""
    found = similar_documents(docs.select(F.col("doc_id").alias("id"), "text"), percent)
    return docs.join(found.where("id != component").select(F.col("id").alias("doc_id")), "doc_id", "left_anti").select(docs.columns)


def document_components(spark: SparkSession, root: str, percent: int = 80) -> DataFrame:
    """The similarity class of every document."""
    docs = read(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    return similar_documents(docs, percent).select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))
