"""The whole corpus pipeline on the smallest tables."""

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_in_a_row(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
        docs = docs.cache()
        assert 0 < docs.count()
    assert docs.select("doc_id").distinct().count() < before


def test_run(spark, small):
    rows = pipeline.run(spark, small)
    assert rows.count() > 100 and rows.where("NOT restored").count() == 0
