"""Exports to object storage, read-back by glob, reconciliation, table replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import tables as ops
from pagetide.sources import tables
from pagetide.workspace import join, new_folder

DATASET = "forge_data"


class ReconcileError(RuntimeError):
    """An export did not read back equal to its source."""


def parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored comments as Parquet to a folder of their own; return what reads back."""
    source = tables.read(spark, folder, "comment_store")
    uri = ops.export_parquet(source, new_folder(spark, "export-comments"))
    return ops.read_glob(spark, join(uri, "*.parquet")).select(
        "id", "_issues_id", "body", "user__login", "created_at", "updated_at"
    )


def export_and_verify(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored issues, read them back by glob and reconcile; fail on any difference."""
    source = tables.read(spark, folder, "issue_store")
    ops.ensure_namespace(spark, DATASET)
    base = new_folder(spark, "export-issues")
    table = ops.replace_table(spark, f"{DATASET}.issue_store", source, join(base, "table"))
    uri = ops.export_parquet(table, join(base, "export"))
    back = ops.read_glob(spark, join(uri, "*.parquet"))
    counts = ops.reconcile(source, back).collect()[0]
    if counts["missing"] or counts["unexpected"]:
        raise ReconcileError(f"export of issue_store differs: {counts.asDict()}")
    return spark.createDataFrame(
        [("issue_store", counts["expected_rows"], counts["actual_rows"], counts["missing"], counts["unexpected"])],
        "table_name string, expected_rows bigint, actual_rows bigint, missing bigint, unexpected bigint",
    )


def verify_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export only open issues, read back, and count rows missing from / unexpected in the copy."""
    source = tables.read(spark, folder, "issue_store")
    uri = ops.export_parquet(source.where(F.col("state") == "open"), new_folder(spark, "export-open"))
    back = ops.read_glob(spark, join(uri, "*.parquet"))
    return ops.reconcile(source, back).select("missing", "unexpected")


def export_partitioned_by_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Export stored issues in one folder per repository, then read all back by one glob."""
    source = tables.read(spark, folder, "issue_store")
    base = new_folder(spark, "export-by-repo")
    # One file per repository; adaptive execution splits those too large for one task.
    ops.export_parquet(source.hint("rebalance", "repository_url"), base, partition_by=["repository_url"])
    back = ops.read_glob(spark, join(base, "*", "*.parquet"), base_path=base)
    return back.select("id", F.col("repository_url").cast("string"), "updated_at")


def parquet_glob_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write issues into one subfolder per state, then read every file under the folder by one glob."""
    source = tables.read(spark, folder, "issue_store").select("id", "state", "updated_at")
    base = new_folder(spark, "by-state")
    source.write.partitionBy("state").parquet(base)
    back = ops.read_glob(spark, join(base, "*", "*.parquet"), base_path=base)
    return back.select("id", F.col("state").cast("string"), "updated_at")


def replace_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create ``open_issues`` from all stored issues, then replace it with the open ones."""
    source = tables.read(spark, folder, "issue_store")
    base = new_folder(spark, "open-issues")
    name = f"{DATASET}.open_issues"
    ops.replace_table(spark, name, source, base)
    replaced = ops.replace_table(spark, name, source.where(F.col("state") == "open"), base)
    return replaced.select("id", "title", "repository_url")


# Reference SQL (DuckDB, over the tables by name) stating each query's result.
PARQUET_EXPORT_SQL = "SELECT id, _issues_id, body, user__login, created_at, updated_at FROM comment_store"

EXPORT_AND_VERIFY_SQL = """
SELECT 'issue_store' AS table_name, count(*) AS expected_rows, count(*) AS actual_rows,
       CAST(0 AS BIGINT) AS missing, CAST(0 AS BIGINT) AS unexpected FROM issue_store"""

VERIFY_ROUNDTRIP_SQL = """
SELECT count(*) FILTER (WHERE state IS DISTINCT FROM 'open') AS missing, CAST(0 AS BIGINT) AS unexpected FROM issue_store"""

EXPORT_PARTITIONED_BY_REPO_SQL = "SELECT id, repository_url, updated_at FROM issue_store"

PARQUET_GLOB_SCAN_SQL = "SELECT id, state, updated_at FROM issue_store"

REPLACE_TABLE_SQL = "SELECT id, title, repository_url FROM issue_store WHERE state = 'open'"
