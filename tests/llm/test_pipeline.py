"""The pipeline's stages on the small and the odd documents."""

from __future__ import annotations

import pytest

from corpus_pipeline import STAGES, clean, run


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_only_known_documents(spark, data_root, size, scratch):
    folder = f"{data_root}/{size}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, known = docs.columns, {r[0] for r in docs.select("doc_id").collect()}
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == columns or name == STAGES[-1][0]
        left = {r[0] for r in docs.select("doc_id").collect()}
        assert left and left <= known
        known = left


def test_an_empty_table(spark, sf0001, scratch):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert run(spark, scratch).count() == 0


def test_columns_named_like_the_measures_keep_their_values(spark):
    text = "This line has a number of different words and ends with a stop."
    docs = spark.createDataFrame([(1, text, -5, "own", "x"), (2, None, 0, None, None)],
                                 "doc_id bigint, text string, n_words int, cleaned string, kept string")
    assert clean(spark, docs, "").collect() == [(1, text, -5, "own", "x")]
