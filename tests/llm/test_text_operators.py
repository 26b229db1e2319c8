"""Operators on small tables built here, odd rows included, against plain versions of what they compute."""

import base64
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from mlyard.llm import byte_bpe, embedding_dedup, neighbours, ngram_join, packing, quality, records, sharding, token_counts, toxicity
from mlyard.llm.samples import held_out
from mlyard.llm.tables import shared_folder
from mlyard.llm.token_ids import TokenIds

TOKENIZERS = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "one two", "one two", "a  b   c\n\n  d", "naïve 日本語 🙂 <|endoftext|>", "x" * 3000, "the cat sat on the mat " * 400, "▁ a▁b  ▁"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").cache()


def test_byte_bpe_equals_merging_by_rank_and_decodes(docs):
    import tiktoken
    path = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.encode_texts(docs, path).collect():
        text = TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


@pytest.mark.parametrize("chunk", [7, 1 << 16])
def test_token_counts_equal_the_library_for_any_chunks(docs, chunk):
    import sentencepiece
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path, chunk_bytes=chunk).collect()}
    assert found == {i: len(library.encode(t or "")) for i, t in enumerate(TEXTS)}


def test_records_round_trip_in_order_and_shuffled(spark, docs):
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    folder = shared_folder(spark, "test-records")
    records.write_records(docs, folder, path)
    library = Tokenizer.from_file(path)
    expected = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    for seed in (None, 3):
        found = {r["key"]: np.frombuffer(r["ids"], "<u4").tolist() for r in records.read_records(spark, folder, seed).collect()}
        assert found == expected


def test_token_ids_of_a_very_long_run_of_spaces():
    from tokenizers import Tokenizer
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    text = "some words " * 100_000 + "a<|endoftext|>" + " " * 1_100_000 + "b" + "\n" * 1_100_000
    assert TokenIds(path).encode(text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_record_files_stay_small_and_ordered(spark):
    path, folder = f"{TOKENIZERS}/byte_bpe_50k.json", shared_folder(spark, "test-records")
    many = spark.createDataFrame([(i, f"text number {i} " * (i % 7)) for i in range(200)], "doc_id long, text string")
    records.write_records(many, folder, path, file_bytes=1000)
    index = sorted(spark.read.parquet(f"{folder}/index").collect(), key=lambda r: r["key"])
    assert len({r["file"] for r in index}) > 8 and len(index) == 200
    assert [r["start"] for r in index] == np.cumsum([0, *(r["n_ids"] for r in index)]).tolist()[:-1]


def test_damaged_record_is_noticed():
    data = bytearray(records.frame(5, np.array([1, 2, 3], np.uint32), 2) + b"\n")
    assert records.read_frame(memoryview(data), 0)[0] == 5
    data[20] ^= 1  # deliberately corrupted for the test
    with pytest.raises(ValueError):
        records.read_frame(memoryview(data), 0)


def test_packing_fills_sequences_without_gaps(docs):
    rows = packing.packed(docs, f"{TOKENIZERS}/byte_bpe_50k.json", 64).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 64)


def test_packing_pieces_equal_the_library(spark):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    texts = ["word " * n for n in (0, 1, 5, 20, 33, 61, 62, 63, 64, 65, 200)]
    rows = packing.packed(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), f"{TOKENIZERS}/byte_bpe_50k.json", 64).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r["piece"], r["start"], r["length"]) for r in rows if r["doc_id"] == i)
        total = len(library.encode(text, add_special_tokens=False).ids) + 1
        assert [p for p, _, _ in pieces] == list(range(-(-total // 64))) and sum(n for _, _, n in pieces) == total
        assert [s for _, s, _ in pieces] == np.cumsum([0, *(n for _, _, n in pieces)]).tolist()[:-1] and all(n == 64 for _, _, n in pieces[1:])


def test_shards_are_even_and_slots_gapless(spark):
    def placed(shards):
        rows = sharding.assign_shards(spark.range(2000).withColumn("rank", F.lit(1)), F.col("id"), shards).collect()
        for shard in range(shards):
            slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
            assert slots == list(range(len(slots))) and len(slots) in (2000 // shards, -(-2000 // shards))
        return {r["id"]: r["shard"] for r in rows}

    before, after = placed(8), placed(9)
    assert sum(before[i] != after[i] for i in before) < 2000 * 0.4


def test_ngram_classes_equal_brute_force(spark):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words[:-2]), " ".join(words[:-1]).upper(), " ".join(words[::-1]), "a b", "A b", "a", "", None, " ".join(words[:30])]
    rows = ngram_join.similar_documents(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    assert {r["id"]: (r["n_shingles"], r["component"]) for r in rows} == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_copies_send_their_ngrams_once(spark):
    copies = spark.range(10_000).coalesce(1).select("id", F.lit("one text that ten thousand documents have in common").alias("text"))
    sent = ngram_join.first_grams(copies, np.zeros(ngram_join.CELLS, np.uint8), 80, 5)
    assert 0 < sent.count() <= 5 and sent.select("signature").distinct().count() == 1


def test_a_set_comes_once_into_a_block_however_many_copies(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FILTER_BITS", 32)
    docs = spark.createDataFrame([(i, "one text that many documents have") for i in range(500)], "id long, text string")
    wanted = ngram_join.document_sets(docs, 5).where("id = 7").select("signature", "id")
    blocks = wanted.selectExpr("1L as block", "signature", "0 as side")
    assert ngram_join.with_sets(blocks, wanted, docs, 5, ngram_join.pack_grams).count() == 1


VECTORS = [(0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.01]), (2, 2, [1.0, 0.0]), (3, 1, [1.0, 0.0]), (4, None, [1.0, 0.0]), (5, 1, None), (6, 1, [0.0, 0.0]), (7, 1, [float("nan"), 1.0]), (8, 1, [0.0, 1.0])]


def test_only_blocks_held_by_a_larger_one_go(spark):
    blocks = {1: "abc", 2: "bc", 3: "cd", 4: "abc", 5: "ab", 6: "xyz", 7: "xy"}
    cut = {6}  # leaves pairs out, so it can't stand in for another block
    rows = [(b, ord(s), int(b in cut and s == "x")) for b, sets in blocks.items() for s in sets]
    left = ngram_join.without_contained(spark.createDataFrame(rows, "block long, signature long, side int"))
    assert {r.block for r in left.collect()} == {3, 4, 6, 7}
    assert left.count() == 3 + 2 + 3 + 2


def test_embedding_links(spark):
    rows = embedding_dedup.near_duplicates(spark.createDataFrame(VECTORS, "id long, label int, vector array<float>")).collect()
    expected = {i: (0, i) for i in range(9)} | {0: (2, 0), 1: (2, 0), 3: (2, 0)}
    assert {r["id"]: (r["n_links"], r["component"]) for r in rows} == expected


def planted_vectors():
    """Random directions, and near copies of some with cosines around 0.98."""
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(900, 24))
    noise = rng.normal(size=(300, 24)) * np.linalg.norm(vectors[:300], axis=1)[:, None] / np.sqrt(24)
    return np.concatenate([vectors, vectors[:300] + noise * rng.uniform(0.05, 0.3, 300)[:, None]])


def vector_table(spark, vectors):
    return spark.createDataFrame([(i, i % 2, v) for i, v in enumerate(vectors.tolist())], "id long, label int, vector array<double>")


def test_planted_near_copies_equal_brute_force(spark):
    vectors = planted_vectors()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    label = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(vectors), dtype=bool)
    found = {r["id"]: r["n_links"] for r in embedding_dedup.near_duplicates(vector_table(spark, vectors)).collect()}
    expected = dict(enumerate(linked.sum(1).tolist()))
    assert sum(expected.values()) > 100 and all(found[i] <= n for i, n in expected.items())
    assert sum(found.values()) >= 0.95 * sum(expected.values())


def test_nearest_vectors_equal_brute_force(spark):
    vectors = planted_vectors()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    rows = neighbours.nearest(vector_table(spark, vectors), F.col("id") % 100 == 0, 5).collect()
    for i in range(0, len(vectors), 100):
        assert [r["id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == i] == np.argsort(-scores[i], kind="stable")[:5].tolist()


def test_nearest_vectors_with_ties(spark):
    rows = neighbours.nearest(spark.createDataFrame(VECTORS, "id long, label int, vector array<float>"), F.col("id") == 0, 3).collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["rank"])] == [1, 2, 3]


def test_vectors_that_meet_are_compared_once_new():
    draw = np.random.default_rng(5)
    vectors, who, place, new = draw.normal(size=(50, 8)).astype("f4"), draw.integers(0, 50, 300), draw.integers(0, 9, 300), draw.random(300) < 0.5
    least = np.where(np.arange(50) < 9, np.inf, 0).astype("f4")
    wanted = {}
    for i, j in np.ndindex(300, 300):
        score = float(vectors[who[i]] @ vectors[who[j]])
        if place[i] == place[j] and who[i] != who[j] and (new[i] or new[j]) and score > least[who[i]]:
            wanted.setdefault(who[i], {})[who[j]] = score
    a, b, _ = neighbours.compare(vectors, least, who, place, new, 3)
    assert set(zip(a, b)) == {(x, y) for x, found in wanted.items() for y in sorted(found, key=found.get, reverse=True)[:3]}


def test_no_best_pair_is_lost_when_many_are_set_aside(monkeypatch):
    draw = np.random.default_rng(6)
    vectors, who, place = draw.normal(size=(50, 8)).astype("f4"), draw.integers(0, 50, 300), draw.integers(0, 9, 300)
    given = vectors, np.full(50, -np.inf, "f4"), who, place, np.full(300, True), 3
    best = set(zip(*neighbours.compare(*given)[:2]))
    monkeypatch.setattr(neighbours, "PAIRS", 100)
    a, b, score = neighbours.compare(*given)
    assert len(best) == 150 and best <= set(zip(a, b)) and np.allclose(score, (vectors[a] * vectors[b]).sum(1), atol=1e-5)


def test_vectors_are_sent_as_often_in_larger_tables():
    # Each vector travels to every block in which it meets others.
    assert neighbours.blocks_for(10_000) == neighbours.blocks_for(50_000) == neighbours.blocks_for(300_000)
    assert neighbours.blocks_for(10 ** 7) * neighbours.PLACES >= 10 ** 7


def test_nearest_of_many_copies_and_shorter_vectors(spark):
    rows = [(i, [1.0, 0.0] if i < 600 else [0.5]) for i in range(900)] + [(900, None), (901, [0.0, 0.0]), (902, [1.0, None])]
    found = neighbours.nearest(spark.createDataFrame(rows, "id long, vector array<double>"), F.col("id").isin(0, 300, 899, 900), 3).collect()
    ranked = {q: [(r["id"], r["score"]) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (0, 300, 899, 900)}
    assert ranked == {0: [(1, 1), (2, 1), (3, 1)], 300: [(0, 1), (1, 1), (2, 1)], 899: [(0, 0.5), (1, 0.5), (2, 0.5)], 900: []}


def test_classifiers_learn_from_documents(spark):
    # Invented sentences; "zounds" stands for an offensive word, "!!" for bad style.
    rows = [(i, f"plain words number {i} here. {'you zounds fool. ' if i % 4 == 0 else ''}more plain text." if i % 5 else "BUY!! NOW!! " * 5) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 4 == 0 and i % 5 > 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit(docs, labels, F.col("toxic"))).collect()}
    assert all((scores[i]["score"] >= 0.7) == (i % 4 == 0 and i % 5 > 0) for i in range(200, 400)) and scores[1000]["score"] == 0
    assert "zounds" in scores[204]["offending"][0]
    wide = docs.select("*", *[F.lit("x").alias(c) for c in ("label", "labelled", "rank", "length", "score", "toxic", "quality")])
    kept = quality.well_written(wide, labels)
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(400) if i % 5} and kept.columns == wide.columns
    assert {r["doc_id"] for r in toxicity.civil(wide, labels).collect()} == {i for i in [*range(400), 1000, 1001] if i % 4 or i % 5 == 0 or i >= 400}


def test_long_clean_texts_are_not_toxic(spark):
    tables = {n: spark.read.parquet(f"{data_dir()}/{n}.parquet") for n in ("documents", "labels")}
    model = toxicity.fit(tables["documents"], tables["labels"].where(~held_out()), F.col("toxic"))
    others = tables["documents"].join(tables["labels"].where(held_out()), "doc_id").where("text is not null").orderBy("doc_id").select("text", "toxic").collect()
    clean = "\n".join(r["text"] for r in others if not r["toxic"])
    clean *= 3_000_000 // len(clean) + 1
    # Made up for the test: the same text without sentence ends, and with what toxic documents say in its middle.
    texts = [clean, re.sub(r"[.!?\n]", " ", clean), "\n".join([clean, *(r["text"] for r in others if r["toxic"]), clean])]
    scores = toxicity.scorer(model)(pa.array(texts))[2]
    assert scores[0] < 0.1 and scores[1] < 0.7 <= scores[2]


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    assert packing.packed(none, path).count() == 0
    assert sharding.assign_shards(none, F.col("doc_id"), 4).count() == 0
    assert ngram_join.one_of_each(none).count() == 0
    assert byte_bpe.encode_texts(none, f"{TOKENIZERS}/byte_bpe_50k.tiktoken").count() == 0
    assert token_counts.count_tokens(none, f"{TOKENIZERS}/piece_bpe_32k.model").count() == 0
    vectors = spark.createDataFrame([], "id long, label int, vector array<double>")
    assert embedding_dedup.near_duplicates(vectors).count() == 0 and neighbours.nearest(vectors, F.lit(True), 3).count() == 0
