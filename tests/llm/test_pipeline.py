"""The corpus pipeline on small tables, with columns whose names the stages use themselves."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    docs = docs.withColumns({"_dropped": F.lit(1), "bits": F.lit("x"), "score": F.lit(2)})
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        docs = left
        docs = docs.checkpoint() if spark.sparkContext.getCheckpointDir() else docs
    assert 0.5 * before < docs.count() < before
    assert docs.join(labels.where("quality = 0"), "doc_id").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
