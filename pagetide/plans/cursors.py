"""Incremental cursors: where each repository's next run starts.

The saved cursor log is append-only; a repository's current cursor is its
row with the latest ``saved_at``.  A repository never loaded (null value, or
no row) starts from the lookback bound: the first run day at UTC midnight
minus 30 days.  A cursor only moves forward: each run raises it to the
newest ``updated_at`` it merged from incremental (non full-listing) pages.

Carrying the cursor from run to run is a running maximum, so the cursor of
every (repository, run) is one window aggregate, not a driver loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.timestamps import lookback_start, parse_iso, utc_literal
from pagetide.operators.merge import latest_per_key

PIPELINE_NAME = "forge_issues"
RESOURCE = "issues"
CURSOR_PATH = "updated_at"

# First scheduled run day and the first-run lookback, in days.
FIRST_RUN_DAY = dt.date(2026, 10, 1)
LOOKBACK_DAYS = 30


def default_start(as_of: dt.date = FIRST_RUN_DAY, days: int = LOOKBACK_DAYS) -> dt.datetime:
    return lookback_start(as_of, days)


def latest_saved(sync_cursors: DataFrame) -> DataFrame:
    """Each repository's latest cursor row: repo_id, last_value, saved_at, parsed."""
    latest = latest_per_key(
        sync_cursors.select("repo_id", "saved_at", "last_value"), ["repo_id"], ["saved_at"]
    )
    return latest.withColumn("saved_cursor", parse_iso(F.col("last_value")))


def starting_cursors(sync_cursors: DataFrame, start: dt.datetime | None = None) -> DataFrame:
    """repo_id, cursor, from_lookback, saved_at: the cursor a first replayed run uses."""
    fallback = utc_literal(start or default_start())
    latest = latest_saved(sync_cursors)
    never_loaded = F.col("last_value").isNull()
    return latest.select(
        "repo_id",
        F.when(never_loaded, fallback).otherwise(F.col("saved_cursor")).alias("cursor"),
        never_loaded.alias("from_lookback"),
        "saved_at",
    )


def run_ids(responses: DataFrame) -> list[int]:
    """The landed runs in order.  One value per scheduled run: a short list."""
    return [r[0] for r in responses.select("run_id").distinct().orderBy("run_id").collect()]


def progression(
    repo_run_max: DataFrame, repos: DataFrame, runs: list[int], starting: DataFrame, start: dt.datetime | None = None
) -> DataFrame:
    """Cursor of every (repo_id, run_id): start, then the running maximum.

    ``repo_run_max`` holds (repo_id, run_id, high) — the newest updated_at a
    run merged from incremental pages.  The cursor a run starts with is the
    greatest of the starting cursor and the ``high`` of all earlier runs.
    """
    fallback = utc_literal(start or default_start())
    grid = repos.select("repo_id").distinct().withColumn(
        "run_id", F.explode(F.array(*[F.lit(r).cast("bigint") for r in runs]))
    )
    with_high = grid.join(repo_run_max, ["repo_id", "run_id"], "left")
    w = Window.partitionBy("repo_id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    carried = with_high.withColumn("_earlier", F.max("high").over(w))
    joined = carried.join(starting.select("repo_id", "cursor"), "repo_id", "left")
    start_value = F.coalesce(F.col("cursor"), fallback)
    return joined.select(
        "repo_id",
        "run_id",
        F.greatest(start_value, F.col("_earlier")).alias("cursor_value"),
    )
