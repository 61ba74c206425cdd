"""The corpus pipeline from end to end on a small folder."""

import corpus_pipeline
from tables import data_dir


def test_pipeline_keeps_columns_and_clean_documents(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == docs.columns
    assert 0 < mix.select("doc_id").distinct().count() <= docs.count()
    assert mix.join(docs, "doc_id", "left_anti").count() == 0
