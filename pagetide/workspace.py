"""Where jobs write their tables, snapshots and checkpoints.

Everything a job writes goes under one shared root: the folder the cluster
names in ``spark.checkpoint.dir``.  Each job run takes a fresh, uniquely
named folder below it, so concurrent or repeated runs never collide and no
run overwrites data another run may still be reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def root(spark: SparkSession) -> str:
    """The shared root folder; falls back to the warehouse folder when unset."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        value = warehouse.rstrip("/") + "/_pagetide_checkpoints"
        spark.conf.set(CHECKPOINT_KEY, value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder path (not yet created) for one run of a job."""
    return f"{root(spark)}/pagetide/{name}-{uuid.uuid4().hex[:12]}"


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths compare equal."""
    return path[5:] if path.startswith("file:") else path

