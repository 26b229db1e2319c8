"""How the tokens of two tokenizers lie on the same text, and how often their ids meet.

Both encode a space and the text behind it: a byte-level BPE file (side A)
and a SentencePiece model (side B), whose tokens then spell the same bytes.
Where tokens of both sides end at one byte, the text is cut into groups, the
smallest stretches that both spell with whole tokens.  Two tokens are linked
when their bytes overlap.

Inside a task everything is an Arrow table.  The ids of a batch are flattened,
cumulative sums of the tokens' sizes, started again for each text, give
their ends, and a hash join of both sides on text and end gives one row for
each place where a token ends: that is one link each.  Spark merges the
counts of the batches into corpus-wide ones.  What goes back to a batch is
one row for each pair of ids that it holds, so a pair found in every text
costs no more than any other, and no table of all pairs is held anywhere.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import map_batches, read, settle, texts_of
from .token_ids import TokenIds

SPACE = "▁"  # how the model writes a space
PART_BYTES = 1 << 20  # text that is aligned at once: tokens take a hundred times the memory of their text
_WORDS = re.compile(" ( *[^ ]*)")


class BytePieces(TokenIds):
    """Ids of a byte-level BPE file; the strings of special tokens are plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        if not self.encoding:
            raise ValueError(f"{path} isn't a byte-level BPE tokenizer")
        special = self.encoding._special_tokens.values()
        self.sizes = np.array([0 if i in special else len(self.encoding.decode_single_token_bytes(i)) for i in range(self.size)], np.int64)

    def _by_library(self, text: str) -> np.ndarray:
        self.library.encode_special_tokens = True
        return super()._by_library(text)

    def _part(self, text: str) -> np.ndarray:
        try:
            return self.encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # a run of white space is too long for its pattern search
            return self._by_library(text)


class SpacedPieces(dict):
    """Ids of a SentencePiece BPE model, which puts a space before the text.

    No token reaches across the start of a run of spaces, so the words between
    are encoded once and kept; emptied when full.  A word that the model
    changes before it encodes it gets no ids.
    """

    def __init__(self, path: str, most: int = 1_000_000):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.most = most
        ids = range(self.model.vocab_size())
        spelled = (b"" if self.model.is_control(i) or self.model.is_unknown(i)
                   else bytes([int(self.model.id_to_piece(i)[3:-1], 16)]) if self.model.is_byte(i)
                   else self.model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids)
        self.bytes = list(spelled)
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.model.encode(word, num_threads=1) if word else [self.model.piece_to_id(SPACE)]
        same = b"".join([self.bytes[i] for i in ids]) == b" " + word.encode()
        found = np.array(ids if same else [], np.int32).tobytes()
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text that isn't empty."""
        words = text.split(" ") if "  " not in text and text[0] != " " else _WORDS.findall(" " + text)
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.int32)


def lists(arrays: list[np.ndarray]) -> pa.LargeListArray:
    bounds = np.concatenate([[0], np.cumsum([len(a) for a in arrays], dtype=np.int64)])
    return pa.LargeListArray.from_arrays(bounds, np.concatenate([np.zeros(0, np.int32), *arrays]).astype(np.int32))


def token_ends(ids: pa.LargeListArray, sizes: np.ndarray, side: str) -> pa.Table:
    """(key, side): where each token ends, as text << 32 | byte, and its number in the batch."""
    text = pc.list_parent_indices(ids)
    running = pc.cumulative_sum(pc.take(pa.array(sizes), pc.list_flatten(ids)))
    before = pc.take(pa.concat_arrays([pa.array([0], pa.int64()), running]), ids.offsets.slice(0, len(ids)))
    end = pc.subtract(running, pc.take(before, text))
    return pa.table({"key": pc.bit_wise_or(pc.shift_left(text, 32), end), side: pa.array(np.arange(len(end)))})


def spell_groups(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray, signs: pa.Array, size_a: int) -> pa.Array:
    """The groups of a batch, text after text, one string for each token.

    `a_ends` and `b_ends` say how many tokens of each side come up to the end
    of each group, `last` which groups end a text.
    """
    many_a, many_b = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)
    behind = np.zeros(len(a), np.int64)
    behind[a_ends - 1] = 1
    places_a = np.arange(len(a)) + np.repeat(b_ends - many_b, many_a)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[places_a] = a * 2 + behind
    behind = np.zeros(len(b), np.int64)
    behind[b_ends - 1] = 1 + last
    codes[np.arange(len(b)) + np.repeat(a_ends, many_b)] = 2 * size_a + b * 3 + behind
    return pc.take(signs, pa.array(codes))


def align_tokens(docs: DataFrame, path_a: str, path_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of `docs`: how its tokens lie on one another.

    Columns: the key, n_a and n_b (tokens), n_groups, n_links, groups (the ids
    of both sides, `a1,a2|b1;a3|b2,b3`), pairs and times (the different id
    pairs linked, as a * size of B + b, and how often), and batch, a number
    that the rows encoded together share.  A text that is NULL or empty, or
    that one side changes before it encodes it, has no tokens.  An empty
    table gives an empty one; other columns of `docs` may have any names.
    """
    def make():
        side_a, side_b = BytePieces(path_a), SpacedPieces(path_b)
        size_a, size_b = len(side_a.sizes), len(side_b.sizes)
        signs = pa.array([f"{i}{s}" for i in range(size_a) for s in ",|"] + [f"{i}{s}" for i in range(size_b) for s in (",", ";", "")], pa.large_string())

        def align(batch, together):
            none = np.zeros(0, np.int32)
            encoded = []
            for t in texts_of(batch.column(2)):
                a, b = (side_a.encode(" " + t), side_b.encode(t)) if t else (none, none)
                same = side_a.sizes[a].sum() == side_b.sizes[b].sum()
                encoded.append((a, b) if same else (none, none))
            a, b = (lists([e[i] for e in encoded]) for i in (0, 1))
            met = token_ends(a, side_a.sizes, "a").join(token_ends(b, side_b.sizes, "b"), "key", join_type="full outer", use_threads=False).sort_by("key")
            both = pc.and_(pc.is_valid(met["a"]), pc.is_valid(met["b"]))
            ids_a, ids_b = pc.list_flatten(a).to_numpy(), pc.list_flatten(b).to_numpy()
            at_a, at_b = (pc.fill_null_backward(met[side]).to_numpy() for side in "ab")  # the token that goes on here
            place = (met["key"].to_numpy() >> 32).astype(np.int32)
            pairs = ids_a[at_a].astype(np.int64) * size_b + ids_b[at_b]
            counted = pa.table({"text": place, "pair": pairs}).group_by(["text", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")

            cuts = both.to_numpy().astype(bool)
            of_group = place[cuts]
            last = np.append(of_group[1:] != of_group[:-1], True)[:len(of_group)].astype(np.int64)
            spelled = spell_groups(ids_a, ids_b, at_a[cuts] + 1, at_b[cuts] + 1, last, signs, size_a)
            bounds = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset:][a.offsets.to_numpy() + b.offsets.to_numpy()] if len(spelled) else np.zeros(len(a) + 1, np.int64)
            groups = pa.LargeStringArray.from_buffers(len(a), pa.py_buffer(bounds), spelled.buffers()[2])

            def many(texts):
                return pa.array(np.bincount(texts, minlength=len(a)).astype(np.int64))
            starts = pa.array(np.searchsorted(counted["text"].to_numpy(), np.arange(len(a) + 1)).astype(np.int32))
            pair_lists = [pa.ListArray.from_arrays(starts, counted[c].combine_chunks().cast(pa.int64())) for c in ("pair", "count_all")]
            return pa.RecordBatch.from_arrays([batch.column(1), pc.list_value_length(a), pc.list_value_length(b), many(of_group), many(place), groups.cast(pa.string()), *pair_lists, pa.array(np.full(len(a), together))],
                                              [key, "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times", "batch"])

        def step(batch):
            rows = max(1, batch.num_rows * PART_BYTES // max(PART_BYTES, batch.nbytes))
            return pa.concat_batches([align(batch.slice(at, rows), batch.column(0)[0].as_py()) for at in range(0, batch.num_rows, rows)])
        return step

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(F.monotonically_increasing_id().alias("row"), key, text),
                       f"`{key}` {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>, batch long", make)


def weigh_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """`aligned` with corpus-wide link counts in place of `pairs`, `times` and `batch`.

    An id pair's count is how many links of all texts hold it.  n_best is how
    many of a text's links hold a pair whose count is the highest of its B
    id, ties included; count_sum adds the counts over the text's links.
    `aligned` is read twice, so it should be a written table.
    """
    def count():
        def step(batch):
            pairs = batch.column(1)
            flat = pa.table({"batch": pc.take(batch.column(0), pc.list_parent_indices(pairs)), "pair": pc.list_flatten(pairs), "times": pc.list_flatten(batch.column(2))})
            return flat.group_by(["batch", "pair"]).aggregate([("times", "sum")]).combine_chunks().to_batches()[0] if len(flat) else pa.RecordBatch.from_pylist([], flat.schema)
        return step

    parts = map_batches(aligned.select("batch", "pairs", "times"), "batch long, pair long, times long", count)
    totals = parts.groupBy("pair").agg(F.sum("times").alias("total"))
    weights = totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy(F.col("pair") % size_b)))
    wanted = parts.select("batch", "pair").distinct().join(weights, "pair").select("batch", "pair", "total", "best")
    plain = [c for c in aligned.columns if c not in ("pairs", "times", "batch")]

    def add_up(texts: pa.Table, weights: pa.Table) -> pa.Table:
        pairs = texts["pairs"].combine_chunks()
        flat = pa.table({"text": pc.list_parent_indices(pairs), "pair": pc.list_flatten(pairs), "times": pc.list_flatten(texts["times"].combine_chunks())})
        met = flat.join(weights, "pair", use_threads=False)
        sums = [np.zeros(len(texts), np.int64) for _ in range(2)]
        for total, weight in zip(sums, (met["best"].cast(pa.int64()), met["total"])):
            np.add.at(total, met["text"].to_numpy(), pc.multiply(met["times"], weight).to_numpy())
        return texts.select(plain).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    schema = aligned.select(*plain).withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")}).schema
    return aligned.groupBy("batch").cogroup(wanted.groupBy("batch")).applyInArrow(add_up, schema)


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of byte_bpe_50k.json and piece_bpe_32k.model lie on every document."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    path_b = os.path.join(folder, "piece_bpe_32k.model")
    aligned = align_tokens(read(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), path_b)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = settle(aligned.withColumn("groups_sha256", digest).drop("groups"), "alignment")
    size_b = sentencepiece.SentencePieceProcessor(model_file=path_b).vocab_size()
    return weigh_links(aligned, size_b).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
