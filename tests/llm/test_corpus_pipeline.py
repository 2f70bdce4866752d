import random

import corpus_pipeline


def test_each_stage_drops_what_it_is_for_and_keeps_the_rest(spark, tmp_path):
    rng = random.Random(1)

    def text(words=60):
        return " ".join("".join(rng.choices(["the", "an", "or", "in", "st"], k=3)) for _ in range(words))

    passage = text(20)
    clean = [text() for _ in range(30)]
    # The credential is made up for the test.
    texts = clean + [clean[3], "1234 !!", None, text() + " " + passage, text() + " password = hunter2222"]
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
        if name == "secrets":
            assert "hunter" not in docs.where("doc_id = 34").first()["text"]
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            assert docs.where("n_chars != length(text)").count() == 0
    everything = list(range(len(texts)))
    assert kept[0] == [k for k in everything if k not in (31, 32)]
    assert kept[1] == [k for k in kept[0] if k != 30]
    assert kept[2] == kept[3] == kept[4] == [k for k in kept[1] if k != 33]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept[4])
