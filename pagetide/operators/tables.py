"""Destination tables on plain Parquet: snapshots, atomic replace, export.

A table is a catalog entry pointing at one immutable snapshot folder.  A
write never touches the folder being read: it writes a new snapshot, then
replaces the catalog entry in one statement (a view over the snapshot, so
the entry's schema always follows the snapshot's, which a location move
would not).  That statement is the commit: readers see the old or the new
snapshot, never a mix, and a job that dies mid-write leaves the table as it
was.  Filters and column pruning still reach the snapshot's Parquet scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.workspace import join


def quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}")


def write_snapshot(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to a new snapshot folder under ``folder``; return its path."""
    path = join(folder, f"v-{uuid.uuid4().hex[:16]}")
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def point(spark: SparkSession, table: str, path: str) -> None:
    """Create the table over ``path`` or move it there (the commit)."""
    if "`" in path:
        raise ValueError(f"unsupported character in snapshot path: {path}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(table)} AS SELECT * FROM parquet.`{path}`")


# Stored bytes per bucket aimed for.
BUCKET_BYTES = 128 * 1024 * 1024


def buckets_for(size: int, most: int) -> int:
    """Buckets for a table of ``size`` bytes: a power of two, so that the layout changes only when the table doubles.

    Past ``most`` buckets, which Spark limits, the buckets grow instead.
    """
    wanted = 1 << (max(1, -(-size // BUCKET_BYTES)) - 1).bit_length()
    return min(wanted, 1 << (most.bit_length() - 1))


def bucket_count(table: DataFrame) -> int:
    """Buckets that suit a stored table's present size."""
    size = int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return buckets_for(size, int(table.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")))


def replace_bucketed(
    spark: SparkSession,
    table: str,
    df: DataFrame,
    folder: str,
    key: str,
    buckets: int,
    previous: str | None = None,
) -> str:
    """Replace ``table`` with a new snapshot bucketed (and sorted) by ``key``.

    The snapshot is registered as its own catalog table so that its bucket
    layout is known; the table name is a view over it.  A later join or
    merge on ``key`` then reads the stored rows already partitioned by key
    and shuffles only the other side.  Each task writes one bucket, so a
    snapshot has one file per bucket.  Returns the snapshot's table name;
    ``previous`` (the snapshot being replaced) is dropped from the catalog
    after the swap, its files kept for readers still using it.
    """
    namespace, name = table.rsplit(".", 1)
    version = f"{namespace}.{name}__v{uuid.uuid4().hex[:12]}"
    path = join(folder, f"v-{uuid.uuid4().hex[:16]}")
    (
        df.repartition(buckets, key)
        .write.mode("errorifexists")
        .option("path", path)
        .option("compression", "zstd")
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(version)
    )
    spark.sql(f"CREATE OR REPLACE VIEW {quote(table)} AS SELECT * FROM {quote(version)}")
    if previous:
        spark.sql(f"DROP TABLE IF EXISTS {quote(previous)}")
    return version


def replace_table(spark: SparkSession, table: str, df: DataFrame, folder: str) -> DataFrame:
    """Create or replace ``table`` (``namespace.name``) with the rows of ``df``.

    The namespace is created if missing.  ``folder`` holds the snapshots.
    """
    if "." in table:
        ensure_namespace(spark, table.rsplit(".", 1)[0])
    path = write_snapshot(df, folder)
    point(spark, table, path)
    return spark.table(table)


def export_parquet(df: DataFrame, uri: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a folder of its own, timestamps in microseconds.

    For S3-compatible stores pass an ``s3a://`` URI; endpoint, region, TLS and
    path-style access come from :func:`object_store_settings`, credentials
    from the deployment's provider chain, so no secret enters the plan.
    """
    spark = df.sparkSession
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(uri)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return uri


def object_store_settings(endpoint: str, region: str, use_ssl: bool = True, path_style: bool = True) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store (no credentials).

    Credentials are left to the provider chain (environment variables,
    instance profile), so they never appear in a plan, a log or this dict.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.endpoint.region": region,
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(use_ssl).lower(),
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.aws.credentials.provider": (
            "software.amazon.awssdk.auth.credentials.EnvironmentVariableCredentialsProvider"
        ),
    }


def read_glob(spark: SparkSession, pattern: str, base_path: str | None = None) -> DataFrame:
    """All rows of every Parquet file matching ``pattern``.

    An empty match raises (``PATH_NOT_FOUND``) instead of returning an empty
    table.  ``base_path`` restores partition columns encoded in folder names.
    """
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(pattern)


def reconcile(expected: DataFrame, actual: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Multiset difference counts: (expected_rows, actual_rows, missing, unexpected).

    One aggregation over the union of both sides, grouped by all compared
    columns: per distinct row, how many times each side holds it.  Only the
    four counts reach the caller.
    """
    cols = columns or expected.columns
    e = expected.select(*[F.col(f"`{c}`") for c in cols]).withColumn("_side", F.lit(1))
    a = actual.select(*[F.col(f"`{c}`") for c in cols]).withColumn("_side", F.lit(-1))
    both = e.unionByName(a)
    per_row = both.groupBy(*[F.col(f"`{c}`") for c in cols]).agg(
        F.count_if(F.col("_side") == 1).alias("_e"), F.count_if(F.col("_side") == -1).alias("_a")
    )
    return per_row.agg(
        F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("expected_rows"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("actual_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_e") - F.col("_a"), F.lit(0))), F.lit(0)).cast("bigint").alias("missing"),
        F.coalesce(F.sum(F.greatest(F.col("_a") - F.col("_e"), F.lit(0))), F.lit(0)).cast("bigint").alias("unexpected"),
    )
