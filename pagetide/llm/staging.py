"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide import workspace


def written(table: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back.

    Later steps then start from files instead of repeating the work, also after an
    executor is lost, and both sides of a join on it are shuffled for that join, so
    that adaptive execution can split a hot key.
    """
    folder = workspace.new_folder(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def qualified(spark: SparkSession, folder: str) -> str:
    """The folder with its scheme; without one it lies in the cluster's default file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return path.makeQualified(store.getUri(), store.getWorkingDirectory()).toString()
