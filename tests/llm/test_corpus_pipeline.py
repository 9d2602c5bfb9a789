"""The stages together: what they keep, and that each one's decisions take effect."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from pagetide.llm import decontamination, quality_classifier


def test_stages_take_effect(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert set(documents.columns) < set(out.columns)
    ids = [r.doc_id for r in out.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 100 < len(ids) < documents.count()
    kept = documents.where(F.col("doc_id").isin(ids))
    assert kept.select("text").distinct().count() == len(ids)
    assert decontamination.find_leaks(kept, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0


def test_low_quality_documents_go(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, documents, folder).collect()}
    scored = quality_classifier.quality_scores(spark, folder).collect()
    assert kept == {r.doc_id for r in scored if r.predicted} and 0 < len(kept) < len(scored)
    assert corpus_pipeline.drop_low_quality(spark, documents.limit(0), folder).columns == documents.columns
