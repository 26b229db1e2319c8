"""The corpus pipeline on invented documents whose fate at each stage is known."""

import corpus_pipeline


def test_only_good_civil_and_different_documents_are_packed(spark, tmp_path):
    # "zounds" stands for an offensive word, "!!" for bad style.
    bad, rude = set(range(0, 400, 5)), {i for i in range(0, 400, 4) if i % 5}
    texts = {i: "BUY!! NOW!! " * 5 if i in bad else f"plain words number {i} here. {'you zounds fool. ' if i in rude else ''}more plain text." for i in range(400)}
    copies = {500 + i: texts[1] for i in range(50)}
    rows = [(i, t, "en", "made up", len(t), "x") for i, t in (texts | copies).items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i not in bad), int(i in rude)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settle(stage(spark, docs, str(tmp_path)), name)
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "label"]
    every = set(texts) | set(copies)
    assert left == [every - bad, every - bad - rude, set(texts) - bad - rude]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == left[-1] and max(r["offset"] + r["length"] for r in packed) <= 2048
