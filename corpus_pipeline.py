"""Prepare a training corpus: a table of documents goes through the stages in order.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written as
Parquet and read again as the next one's ``docs``; ``folder`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import decontamination, near_duplicates, personal_data, piece_transducer, quality_classifier, staging


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the compression classifier takes for bad."""
    model = quality_classifier.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = quality_classifier.score(docs, model, out="__score")
    return scored.where(F.col("__score") >= quality_classifier.THRESHOLD).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints are linked."""
    return near_duplicates.without_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    masked = personal_data.mask(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's piece ids."""
    return piece_transducer.encode(docs, piece_transducer.read_model())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staging.written(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
