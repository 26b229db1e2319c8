"""Token counts of a SentencePiece BPE model, by a compiled counting transducer.

A deterministic transducer reads a word character by character.  Each
transition is annotated with the number of tokens by which the encoding of
the longer prefix exceeds that of the shorter one, so the sum over a word's
path is its token count.  A state holds what the future can depend on: the
vocabulary prefixes that are still open, each with the token before it, and
the last token.  States are made when they are first reached.

No token reaches across the start of a run of spaces, so every state goes to
the start state there.  That makes texts divisible: a text is cut into chunks
of bytes anywhere, and each chunk becomes a map from the state before it to
the state behind it and a count.  The map is kept as the text up to the first
and from the last such border, and the count between.  Maps compose
associatively; `compose_all` joins the chunk maps of a document pairwise, in
a tree.  Only these small maps are shuffled, not the text.  The exception is
text without spaces, such as Chinese, Japanese or base64: it has no borders,
so it stays in the maps, is shuffled whole and counted in one task.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .merges import MergeRules
from .tables import map_batches, read

SPACE = "▁"  # how the model writes a space
CHUNK_BYTES = 1 << 16
_WORDS = re.compile(" +[^ ]*|[^ ]+")


class CountingTransducer:
    """Counts the tokens of single words; `word` is written with the model's space sign."""

    def __init__(self, ranks: dict[str, int]):
        self.rules = MergeRules(ranks)
        self.children: dict[tuple[int, str], int] = {}
        self.token_at: list[str | None] = [None]
        for token in ranks:
            node = 0
            for c in token:
                node = self.children.setdefault((node, c), len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(None)
            self.token_at[node] = token
        self.forget()

    def forget(self) -> None:
        """Back to the start state alone."""
        self.states = [((), "")]
        self.known = {self.states[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]

    def _step(self, state: int, c: str) -> tuple[int, int]:
        """The state behind `c`, and the tokens that the transition adds."""
        unfinished, last = self.states[state]
        token, count, still = None, 0, []
        for node, before, behind in (*unfinished, (0, last, 0)):  # longest first
            child = self.children.get((node, c))
            if child is None:
                continue
            still.append((child, before, behind))
            found = self.token_at[child]
            if token is None and found is not None and (not before or self.rules.stable(before, found)):
                token, count = found, behind + 1
        if token is None:  # not in the vocabulary: one token a byte, and nothing joins it
            token, count = "", len(c.encode("utf-8", "surrogatepass"))
        key = (tuple((node, before, behind - count) for node, before, behind in still), token)
        target = self.known.get(key)
        if target is None:
            target = self.known[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        self.steps[state][c] = target, count
        return target, count

    def count(self, word: str) -> int:
        """The number of tokens."""
        if len(self.states) > 400_000:
            self.forget()
        state = total = 0
        for c in word:
            step = self.steps[state].get(c) or self._step(state, c)
            state, total = step[0], total + step[1]
        return total

    def first_token(self, word: str) -> str:
        """The first token ("" for a character that the vocabulary lacks)."""
        state, last = 0, []
        for c in word:
            state = (self.steps[state].get(c) or self._step(state, c))[0]
            last.append(self.states[state][1])
        at = len(last)
        while True:  # back from the end, token by token
            token = last[at - 1]
            at -= len(token) or 1
            if at == 0:
                return token


class TokenCounter(dict):
    """Token counts of runs of spaces with the word behind them; emptied when full."""

    def __init__(self, path: str, most: int = 1_000_000):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [i for i in range(model.vocab_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = sorted({model.get_score(i) for i in pieces}, reverse=True)
        rank = {score: r for r, score in enumerate(scores)}
        ranks = {model.id_to_piece(i): rank[model.get_score(i)] for i in pieces}
        # Runs of spaces join last, and only with one another: the model counts them, once for each length.
        self.run = lru_cache(10_000)(lambda length: len(model.encode(" " * (length - 1))) if length > 1 else length)
        self.words = CountingTransducer({t: r for t, r in ranks.items() if t.strip(SPACE) or t == SPACE})
        self.most = most

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
        word = piece.lstrip(" ")
        spaces = len(piece) - len(word)
        if not word:
            total = self.run(spaces)
        else:
            total = self.words.count(SPACE * min(spaces, 1) + word)
            if spaces > 1:  # the last space belongs to the run, if it doesn't join the word
                alone = self.words.first_token(SPACE + word) == SPACE
                total += self.run(spaces) - 1 if alone else self.run(spaces - 1)
        if len(piece) <= 64:
            self[piece] = total
        return total

    def count(self, text: str) -> int:
        """Tokens of a text that starts at a border."""
        if "  " in text or text[:1] != " ":
            return sum(map(self.__getitem__, _WORDS.findall(text)))
        parts = text.split(" ")
        return sum([self[" " + p] for p in parts[1:]])


#: What a chunk does to the state: text up to the first border, tokens between, text from the last border.
#: Without any border, the count is None and all text is in the first part.
ChunkMap = tuple[bytes, int | None, bytes]


def chunk_map(chunk: bytes, counter: TokenCounter) -> ChunkMap:
    first = re.search(rb"(?<=[^ ]) ", chunk)
    if first is None:
        return chunk, None, b""
    last = len(chunk[:chunk.rindex(b" ") + 1].rstrip(b" "))
    if last == 0:
        last = first.start()
    return chunk[:first.start()], counter.count(chunk[first.start():last].decode()), chunk[last:]


def compose(a: ChunkMap, b: ChunkMap, counter: TokenCounter) -> ChunkMap:
    """The map of two neighbouring chunks."""
    if a[1] is None or b[1] is None:
        joined = (a[2] if a[1] is not None else a[0]) + b[0]
        border = chunk_map(joined, counter)
        if border[1] is None:
            if a[1] is not None:
                return a[0], a[1], joined
            return joined, b[1], b[2]
        if a[1] is not None:  # the old border at the start of `joined` still holds
            return a[0], a[1] + counter.count(border[0].decode()) + border[1], border[2]
        if b[1] is not None:
            return border[0], border[1] + counter.count(border[2].decode()) + b[1], b[2]
        return border
    middle = a[2] + b[0]
    return a[0], a[1] + counter.count(middle.decode()) + b[1], b[2]


def compose_all(maps: list[ChunkMap], counter: TokenCounter) -> ChunkMap:
    """Join neighbouring maps pairwise until one is left."""
    while len(maps) > 1:
        maps = [compose(maps[i], maps[i + 1], counter) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
    return maps[0]


def total(whole: ChunkMap, counter: TokenCounter) -> int:
    """Tokens of a text whose map is `whole`."""
    head, inner, tail = whole
    return counter.count(head.decode()) + (inner or 0) + (counter.count(tail.decode()) if tail else 0)


def count_tokens(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Rows (key, n_bytes, n_tokens), one for each row of `docs`.

    A NULL or empty text has no tokens.  No Python worker ever holds more than
    chunks of `chunk_bytes` and, for each document, the text around their cuts,
    up to the nearest spaces: all of a document that has none.
    """
    kind = docs.schema[key].dataType.simpleString()
    plain = F.coalesce(text, F.lit(""))
    # The space before the first word is the model's; its space sign in a text is a space, too.
    data = F.when(plain == "", F.lit("").cast("binary")).otherwise(F.concat(F.lit(" "), F.replace(plain, F.lit(SPACE), F.lit(" "))).cast("binary"))
    size = F.lit(chunk_bytes)
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length("data") - 1, F.lit(0)) / size).cast("int"))
    chunks = (docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.octet_length(plain).cast("long").alias("n_bytes"), data.alias("data"))
              .select("row", "key", "n_bytes", F.posexplode(F.transform(starts, lambda i: F.substring(F.col("data"), i * size + 1, size)))
                      .alias("chunk", "data")))

    def map_chunks():
        counter = TokenCounter(path)

        def step(batch):
            found = [chunk_map(data, counter) for data in batch.column(4).to_pylist()]
            columns = [pa.array(x, t) for x, t in zip(zip(*found), (pa.binary(), pa.int64(), pa.binary()))]
            return pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], ["row", "key", "n_bytes", "chunk", "head", "inner", "tail"])
        return step

    maps = map_batches(chunks, f"row long, key {kind}, n_bytes long, chunk int, head binary, inner long, tail binary", map_chunks)
    whole = (maps.groupBy("row", "key", "n_bytes").agg(F.sort_array(F.collect_list(F.struct("chunk", "head", "inner", "tail"))).alias("maps"))
             .drop("row"))

    def join_maps():
        counter = TokenCounter(path)

        def step(batch):
            counts = [total(compose_all([(m["head"], m["inner"], m["tail"]) for m in maps], counter), counter)
                      for maps in batch.column(2).to_pylist()]
            return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts, pa.int64())], [key, "n_bytes", "n_tokens"])
        return step

    return map_batches(whole, f"`{key}` {kind}, n_bytes long, n_tokens long", join_maps)


def document_token_counts(spark: SparkSession, root: str, path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than `limit` tokens."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read(spark, root, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
