"""Session defaults for ingestion jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Executor, Future

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast decisions, skew splitting, partition coalescing) and microsecond
# Parquet timestamps so that exports read back exactly.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.python.filterPushdown.enabled": "true",
}


def build(master: str = "local[*]", app: str = "pagetide", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the ingestion defaults applied."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULTS, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def beside(pool: Executor, spark: SparkSession, work: Callable, *args) -> Future:
    """Start work in a thread of the pool, so that its Spark jobs use the cores that the caller's next ones leave idle."""
    return pool.submit(inheritable_thread_target(spark)(work), *args)


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the defaults to an existing session (runtime-settable keys only)."""
    for key, value in DEFAULTS.items():
        spark.conf.set(key, value)
    return spark
