"""Per-run batches of the scheduled issue load, computed for all runs at once.

A run's batch is its accepted records from full listings (any state, no
cursor) plus open records at or after the repository's cursor, one per id:
greatest updated_at, then later fetched_at, greater response_id, greater
pos.  Merging batches run after run leaves each id with the record of the
last run whose batch holds it, so the table after any number of runs is the
stored table upserted with those records: one aggregate and one anti join,
with no loop over runs.

The cursor of a run depends on the batches before it only through a running
maximum: a run raises a repository's cursor to the newest updated_at among
the batch winners that came from incremental pages.  Batch winners that
fall below the cursor never raise it, so the winners can be taken before
the cursor filter and the cursor of every run follows by one window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.merge import latest_per_key
from pagetide.plans import cursors

ORDER = ["updated_at", "fetched_at", "response_id", "pos"]


def newest_per_id(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One record per id (or per ``keys``) by the standard recency order."""
    return latest_per_key(records, keys or ["id"], ORDER)


def candidates(accepted: DataFrame) -> DataFrame:
    """Records a scheduled run may merge before the cursor filter."""
    return accepted.where(F.col("full_listing") | (F.col("state") == "open"))


def run_highs(accepted: DataFrame) -> DataFrame:
    """(repo_id, run_id, high): newest incremental winner of each run."""
    winners = newest_per_id(candidates(accepted).select("run_id", "id", "repo_id", "full_listing", *ORDER), ["run_id", "id"])
    return (
        winners.where(~F.col("full_listing"))
        .groupBy("repo_id", "run_id")
        .agg(F.max("updated_at").alias("high"))
    )


def run_cursors(
    accepted: DataFrame, responses: DataFrame, sync_cursors: DataFrame, runs: list[int], start: dt.datetime | None = None
) -> DataFrame:
    """(repo_id, run_id, cursor_value) under the scheduled job's rules."""
    starting = cursors.starting_cursors(sync_cursors, start)
    return cursors.progression(run_highs(accepted), responses, runs, starting, start)


def run_batches(accepted: DataFrame, run_cursor: DataFrame) -> DataFrame:
    """Every run's batch: accepted records (all columns) plus run_id, one per (run_id, id)."""
    joined = candidates(accepted).join(run_cursor, ["repo_id", "run_id"], "left")
    kept = joined.where(
        F.col("full_listing") | (F.col("updated_at") >= F.col("cursor_value"))
    ).drop("cursor_value")
    return newest_per_id(kept, ["run_id", "id"])


def last_batch_record(batches: DataFrame) -> DataFrame:
    """For each id, its record from the latest run whose batch holds it."""
    return latest_per_key(batches, ["id"], ["run_id"])


def final_cursors(run_cursor: DataFrame, batches: DataFrame, last_run: int) -> DataFrame:
    """(repo_id, cursor_value) after the last run has raised the cursors."""
    last_high = (
        batches.where((F.col("run_id") == last_run) & ~F.col("full_listing"))
        .groupBy("repo_id")
        .agg(F.max("updated_at").alias("high"))
    )
    at_last = run_cursor.where(F.col("run_id") == last_run)
    return at_last.join(last_high, "repo_id", "left").select(
        "repo_id", F.greatest("cursor_value", "high").alias("cursor_value")
    )
