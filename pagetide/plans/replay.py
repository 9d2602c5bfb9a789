"""Replaying many landed runs at once, with the scheduled job's results.

Running the scheduled job once per landed run rewrites every destination
table once per run.  A replay (a backfill, a rebuild after a schema change,
an audit of what the job did) gets the same tables in a single pass:

* each run's cursor is the running maximum of the runs before it
  (:func:`pagetide.plans.batches.run_cursors`), so every run's batch is
  known without executing the runs;
* upserts replace rows whole, so after runs 1..n each id holds its record
  from the last run whose batch contains it, and each label set and each
  comment comes from the last run that wrote it.

One anti join per table then applies all runs, in run order, and the cursor
log is appended only after all three tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import merge
from pagetide.operators.tables import write_snapshot
from pagetide.plans import batches
from pagetide.plans.cursor_jobs import replayed_cursors
from pagetide.plans.merges import new_load_id
from pagetide.sources import records, tables
from pagetide.workspace import join, new_folder


def run_comment_batches(spark: SparkSession, folder: str, run_batches: DataFrame) -> DataFrame:
    """Per run: its accepted comments whose parent is in its batch, one per (run, comment id)."""
    comments = records.accepted_comments(spark, folder)
    parents = run_batches.select(
        "run_id", "repo_id", F.col("number").alias("parent_number"), F.col("id").alias("_issues_id")
    )
    linked = comments.join(parents, ["run_id", "repo_id", "parent_number"], "inner")
    return batches.newest_per_id(linked, ["run_id", "id"])


def replay(spark: SparkSession, folder: str, until: int | None = None, staging: str | None = None) -> dict[str, DataFrame]:
    """Destination tables and final cursors after the landed runs (up to ``until``).

    With ``staging``, the per-run batches are written there once and every
    output reads them back.
    """
    _, acc, runs, run_cursor, batch = replayed_cursors(spark, folder, staging)
    if until is not None:
        batch = batch.where(F.col("run_id") <= until)
        runs = [r for r in runs if r <= until]
    limit = None
    if staging is not None:
        batch.write.parquet(join(staging, "batches"))
        batch = spark.read.parquet(join(staging, "batches"))
        limit = merge.BROADCAST_KEY_LIMIT
    load_id = new_load_id()
    last = batches.last_batch_record(batch)
    issues = merge.upsert(
        tables.read(spark, folder, "issue_store"), records.issue_table_row(last, load_id), ["id"], limit
    )
    labels = merge.replace_children(
        tables.read(spark, folder, "issue_label_store"),
        records.label_rows(last, load_id),
        last.select(F.col("id").alias("_root_id")),
        broadcast_limit=limit,
    )
    child = batches.last_batch_record(run_comment_batches(spark, folder, batch))
    comments = merge.upsert(
        tables.read(spark, folder, "comment_store"), records.comment_table_row(child, load_id), ["id"]
    )
    final = batches.final_cursors(run_cursor, batch, runs[-1])
    return {"issues": issues, "issues__labels": labels, "issue_comments": comments, "cursors": final}


def write_replay(spark: SparkSession, folder: str, until: int | None = None) -> dict[str, DataFrame]:
    """Write the replayed tables, then the cursor rows last; return them read back.

    The per-run batches feed all four outputs, so they are written once
    first (cutting their lineage) instead of being recomputed per output.
    """
    out = new_folder(spark, "replay")
    result = replay(spark, folder, until, staging=join(out, "_batches"))
    written = {}
    for name in ("issues", "issues__labels", "issue_comments", "cursors"):
        path = write_snapshot(result[name], join(out, name))
        written[name] = spark.read.parquet(path)
    return written


def load_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed run applied in order to the stored issues; the final issues table."""
    issues = write_replay(spark, folder)["issues"]
    return issues.select("id", "number", "state", "title", "updated_at", "closed_at", "repository_url")


def load_all_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's child load applied in order to the stored comments; the final table."""
    comments = write_replay(spark, folder)["issue_comments"]
    return comments.select("id", "_issues_id", "body", "updated_at")
