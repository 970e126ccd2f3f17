"""The corpus pipeline from documents to piece ids."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_steps_keep_what_is_clean(spark, tmp_path):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    item = text("question", 20)
    rows = [  # texts made up for the test
        (1, text("plain", 90)), (2, text("plain", 90)), (3, "12 34 ##"), (4, None), (5, text("own", 40) + " " + item),
        (6, text("other", 300) + " " + text("plain", 30)), (7, text("clean", 50)),
    ]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), "extra") for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long, row string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    steps = dict(corpus_pipeline.STAGES)
    kept = docs
    left = {"language": {1, 2, 5, 6, 7}, "near copies": {1, 5, 6, 7}, "repeated strings": {1, 5, 6, 7}, "benchmark text": {1, 6, 7}}
    for name, ids in left.items():
        kept = spark.createDataFrame(steps[name](spark, kept, str(tmp_path)).collect(), docs.schema)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == ids, name
    cut = kept.where("doc_id = 6").first()
    assert cut.text.startswith("other0 ") and "plain20" not in cut.text and cut.n_chars == len(cut.text)
    assert {r.doc_id for r in steps["piece encoding"](spark, kept, str(tmp_path)).where(F.size("ids") > 0).collect()} == {1, 6, 7}


def test_documents_without_language_labels_stay(spark, tmp_path):
    rows = [(1, "plain words", None), (2, "日本語", None), (3, "12 34 ##", None), (4, None, None), (5, "", None)]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = dict(corpus_pipeline.STAGES)["language"](spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2}


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_whole_run(spark, sf0001, odd, table):
    folder = odd if table == "odd" else sf0001
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == ["doc_id", "ids"]
    assert 0 < out.count() < spark.read.parquet(f"{folder}/documents.parquet").count()
