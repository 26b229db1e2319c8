"""Byte-level BPE encoding and decoding with an Aho-Corasick automaton.

Texts are cut by the vocabulary's split pattern.  The bytes of a piece are
mapped to Latin-1 characters, so that the automaton finds every vocabulary
token in it in one pass.  The encoder then takes the longest match at each
position and steps back when it can't stand beside the token before it
(`MergeRules.stable`, memoised).  A position that failed once is never tried
again, so the time is linear in the piece.  The result equals merging by rank.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from .merges import MergeRules
from .tables import map_batches, read, texts_of

#: The split pattern of the vocabulary's tokenizer.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = regex.compile(r"(?<=[A-Za-z0-9])(?= )")
SLICE = 1 << 20


def slices(text: str, size: int = SLICE) -> Iterator[str]:
    """`text` in parts of about `size` characters, cut where the split pattern always ends a piece."""
    start = 0
    while len(text) - start > size and (cut := _CUT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class _Pieces(dict):
    """Encoded pieces, as packed little-endian unsigned 32-bit ids; emptied when full."""

    def __init__(self, encode, most: int = 1_000_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self.encode(piece.encode("utf-8", "surrogatepass").decode("latin-1"))
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= 64:
            self[piece] = found
        return found


class ByteBpe:
    """Encoder and decoder for a vocabulary of byte strings with ranks (its ids)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.rules = MergeRules(self.ranks)
        self.split = regex.compile(pattern).findall
        self.pieces = _Pieces(self.encode_piece)
        self._shorter: dict[str, str] = {}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, len(token))
        self.automaton.make_automaton()

    @classmethod
    def load(cls, path: str, pattern: str = PATTERN) -> ByteBpe:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, pattern)

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece, given as Latin-1 characters."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        end = len(piece)
        longest = [0] * end  # match at each position; of those at one, the automaton gives the longest last
        for last, length in self.automaton.iter(piece):
            longest[last - length + 1] = length
        pairs, stable = self.rules.known, self.rules.stable
        taken: list[str] = []
        failed: set[int] = set()
        at, before, token = 0, "", piece[:longest[0]]
        while at < end:
            while token:
                if at + len(token) not in failed:
                    fits = not before or pairs.get((before, token))
                    if fits or fits is None and stable(before, token):
                        taken.append(token)
                        at, before = at + len(token), token
                        token = piece[at:at + longest[at]] if at < end else ""
                        break
                token = self.shorter(token)
            else:
                failed.add(at)
                if not taken:
                    raise ValueError("the vocabulary lacks a byte of the text")
                last = taken.pop()
                at, before, token = at - len(last), taken[-1] if taken else "", self.shorter(last)
        return [self.ranks[token] for token in taken]

    def shorter(self, token: str) -> str:
        """The longest token that `token` starts with, other than itself ("" if there is none)."""
        found = self._shorter.get(token)
        if found is None:
            found = token[:-1]
            while found and found not in self.ranks:
                found = found[:-1]
            self._shorter[token] = found
        return found

    def encode(self, text: str) -> bytes:
        """Ids of a text, packed as little-endian unsigned 32-bit integers."""
        return b"".join([b"".join(map(self.pieces.__getitem__, self.split(part))) for part in slices(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, ids binary, decoded binary); a NULL text encodes as the empty one."""
    def make():
        bpe = ByteBpe.load(path)

        def step(batch):
            ids = [bpe.encode(t) for t in texts_of(batch.column(1))]
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.binary())],
                                              [key, "ids", "decoded"])
        return step

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), f"`{key}` {kind}, ids binary, decoded binary", make)


def byte_bpe_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both.

    The digests are taken beside the encoder, so that ids don't leave the
    worker.  A NULL or empty text has no ids.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def make():
        bpe = ByteBpe.load(path)

        def step(batch):
            counts, encoded, decoded = [], [], []
            for text in texts_of(batch.column(1)):
                ids = bpe.encode(text)
                counts.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            return pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded), pa.array(decoded)],
                                              ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
        return step

    return map_batches(read(spark, root, "documents").select("doc_id", "text"),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", make)
