"""The corpus pipeline and its stages with null and repeated ids, and columns named like those the operators add."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, n_chars int, kept string, n_bytes int, toxic_score string, text_digest string, found int"


def sentence(rng, n=60):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def made_up_documents(spark):
    rng = random.Random(9)
    passage = sentence(rng, 20)  # stands for a benchmark item
    texts = [sentence(rng) for _ in range(6)]
    rows = [(None, passage), (None, texts[0]), (1, texts[1]), (1, passage + " x"), (2, texts[2]), (3, texts[2]), (4, None), (5, ""),
            (6, texts[3] + " " + texts[4]), (7, texts[5] + " " + texts[4]), *((10 + i, f"{sentence(rng, 12)} vile rotten scum") for i in range(30)),
            *((50 + i, sentence(rng, 30)) for i in range(60))]
    docs = spark.createDataFrame([(i, t, "xx", len(t or ""), "k", 1, "t", "d", 7) for i, t in rows], SCHEMA)
    return docs, passage, texts


def write_tables(spark, folder):
    docs, passage, texts = made_up_documents(spark)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("item", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(10 + i, 1) for i in range(30)] + [(50 + i, 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    return docs, passage, texts


def test_each_stage_keeps_columns_and_the_right_rows(spark, scratch):
    docs, passage, texts = write_tables(spark, scratch)
    whole = {(r.doc_id, r.text) for r in docs.collect()}
    toxic = {(i, t) for i, t in whole if t and "scum" in t}
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns, name
        assert out.select("lang", "kept", "n_bytes", "toxic_score", "text_digest", "found").distinct().collect() == [("xx", "k", 1, "t", "d", 7)], name
        left[name] = {(r.doc_id, r.text) for r in out.collect()}
        assert stage(spark, docs.where("false"), scratch).collect() == [], name
    assert left["toxicity"] == whole - toxic
    assert left["near duplicates"] == whole - {(3, texts[2]), (None, passage)}
    cut = dict(left["repeated passages"])
    assert cut[6] == f"{texts[3]} {texts[4]}" and len(cut[7]) <= len(texts[5]) + 1 and cut[4] is None
    assert left["benchmark decontamination"] == whole - {(None, passage), (1, passage + " x")}


def test_the_pipeline_over_a_small_folder(spark, scratch):
    docs, passage, _ = write_tables(spark, scratch)
    out = corpus_pipeline.run(spark, scratch)
    assert out.where(~F.col("round_trip")).isEmpty() and out.columns[:len(docs.columns)] == docs.columns
    texts = [r.text for r in out.select("text").collect()]
    assert len(texts) > 60 and not any(t and ("scum" in t or passage in t) for t in texts)
