"""Token alignment against a plain version that compares every pair of tokens."""

import os
from collections import Counter
from functools import lru_cache

import pytest

from mlyard.llm import token_alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PATHS = f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model"
TEXTS = [None, "", " ", "  ", "one two", "one two", "a  b   c\n\n  d ", "naïve 日本語 🙂 <|endoftext|> <s>", "x" * 500, "the cat sat " * 40, "▁ a▁b", "  two spaces first", "end  ", "\x00\ttab", "<0x41>"]


@lru_cache
def libraries():
    import sentencepiece
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=PATHS[1])


def encoded(text):
    """(ids, byte strings) of both sides, as the libraries give them."""
    a, b = libraries()
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    first = a.encode(" " + text, add_special_tokens=False)
    second = b.encode(text)
    spelled = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in second]
    return (first.ids, [bytes(signs[c] for c in t) for t in first.tokens]), (second, spelled)


def spans(parts):
    at, found = 0, []
    for p in parts:
        found.append((at, at + len(p)))
        at += len(p)
    return found


def plain_alignment(texts):
    rows, counts = [], Counter()
    for text in texts:
        (a, spelled_a), (b, spelled_b) = encoded(text) if text else (([], []), ([], []))
        if not text or b"".join(spelled_a) != b"".join(spelled_b):
            a, spelled_a, b, spelled_b = [], [], [], []
        at_a, at_b = spans(spelled_a), spans(spelled_b)
        links = [(i, j) for i, (s, e) in zip(a, at_a) for j, (t, f) in zip(b, at_b) if s < f and t < e]
        counts.update(links)
        groups, start = [], 0
        for cut in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= cut) for ids, at in ((a, at_a), (b, at_b))))
            start = cut
        rows.append((len(a), len(b), len(groups), ";".join(groups), links))
    highest = {}
    for (_, j), n in counts.items():
        highest[j] = max(n, highest.get(j, 0))
    return [(n_a, n_b, n, len(links), groups, sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links)) for n_a, n_b, n, groups, links in rows]


@pytest.mark.parametrize("rows_a_batch", [10_000, 2])
def test_alignment_equals_comparing_all_tokens(spark, tmp_path, rows_a_batch):
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_a_batch)
    try:
        docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string, batch int")
        token_alignment.align_tokens(docs, *PATHS).write.parquet(f"{tmp_path}/aligned")
        aligned = spark.read.parquet(f"{tmp_path}/aligned")
        found = {r["doc_id"]: r for r in token_alignment.weigh_links(aligned, 32_000).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    columns = ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    for i, row in enumerate(plain_alignment(TEXTS)):
        assert tuple(found[i][c] for c in columns) == row, TEXTS[i]


def test_no_texts_give_no_rows(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    token_alignment.align_tokens(none, *PATHS).write.parquet(f"{tmp_path}/aligned")
    assert token_alignment.weigh_links(spark.read.parquet(f"{tmp_path}/aligned"), 32_000).count() == 0
