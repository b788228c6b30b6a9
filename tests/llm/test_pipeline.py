"""The stages of the corpus pipeline on small rows."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline as pipeline

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.fixture
def folder(spark, tmp_path):
    """Documents and labels made up for the test: copies, null and empty texts, repeated rows and a toxic text."""
    base = " ".join(f"v{i}" for i in range(80))
    texts = [base, base + " end", base.upper(), "You are an idiot.", None, None, "", "a calm day at sea", "short"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[7], rows[4], (None, "no id", None, None, None), (None, "no id", None, None, None), (8, "other text", "en", "s2", 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, 1, 1), (7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def ids(df):
    return Counter(r.doc_id for r in df.collect())


def test_each_stage_keeps_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = pipeline.drop_toxic(spark, docs, folder)
    assert ids(docs) - ids(clean) == Counter({3: 1})
    single = pipeline.keep_one_copy(spark, clean, folder)
    assert ids(clean) - ids(single) == Counter({1: 1, 2: 1, 4: 1, 7: 1, None: 1})
    assert {r.text for r in single.where("doc_id = 8").collect()} == {"short", "other text"}
    mixed = pipeline.mix(spark, single, folder)
    assert not ids(single) - ids(mixed) and mixed.columns == single.columns == docs.columns
    for stage in (pipeline.keep_one_copy, pipeline.mix):
        assert stage(spark, docs.limit(0), folder).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model")
def test_whole_run(spark, folder):
    rows = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} == {0, 4, 5, 6, 7, 8, None}
    assert {r.doc_id for r in rows if r.pieces is None} == {4, 5}
