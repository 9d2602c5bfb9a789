"""Merging landed records into the destination tables."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import merge
from pagetide.operators.tables import write_snapshot
from pagetide.plans import batches
from pagetide.plans.cursor_jobs import replayed_cursors
from pagetide.sources import records, tables
from pagetide.workspace import new_folder
from pagetide.sources.landing_sql import ISSUE_CTES, with_ctes

# Columns a record must match for a stored row to count as unchanged.
COMPARED = ["number", "state", "title", "body", "updated_at", "closed_at"]


def new_load_id() -> str:
    """Load id in the destination's form: ``epochseconds.micros``."""
    now = time.time()
    return f"{int(now)}.{int((now % 1) * 1_000_000):06d}"


def all_runs_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of all runs, any state, one per id."""
    return batches.newest_per_id(records.accepted_issues(spark, folder))


def merged_issues(spark: SparkSession, folder: str, batch: DataFrame | None = None) -> DataFrame:
    """issue_store upserted with a batch (default: all runs).

    The batch rows are written once first: the merge then reads them back
    instead of re-parsing the landing, and their key count decides whether
    they are broadcast (the stored table stays in place) or shuffled.
    """
    store = tables.read(spark, folder, "issue_store")
    batch = batch if batch is not None else all_runs_batch(spark, folder)
    staged = new_folder(spark, "merge-batch")
    records.issue_table_row(batch, new_load_id()).write.parquet(staged)
    return merge.upsert(store, spark.read.parquet(staged), ["id"], merge.BROADCAST_KEY_LIMIT)


def write_version(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a merged table as a new version (never in place) and read it back."""
    path = write_snapshot(df, new_folder(spark, name))
    return spark.read.parquet(path)


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """issue_store after upserting the newest record of every id from all runs."""
    merged = write_version(spark, merged_issues(spark, folder), "issues")
    return merged.select("id", "number", "state", "title", "body", "updated_at", "closed_at")


def merge_nested(spark: SparkSession, folder: str) -> DataFrame:
    """issues__labels after the same merge: replaced issues get their new label rows."""
    batch = all_runs_batch(spark, folder).select("id", "labels")
    stored = tables.read(spark, folder, "issue_label_store")
    new_rows = records.label_rows(batch, new_load_id())
    merged = merge.replace_children(stored, new_rows, batch.select(F.col("id").alias("_root_id")))
    out = write_version(spark, merged, "issues__labels")
    return out.select("_root_id", "_idx", "id", "name", "color")


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Inserted, updated, unchanged and kept counts of the all-runs merge."""
    store = tables.read(spark, folder, "issue_store")
    batch = all_runs_batch(spark, folder)
    return merge.summarize(store, batch, ["id"], COMPARED)


def backfill_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full listings: correct stored rows left open after their issues closed."""
    acc = records.accepted_issues(spark, folder).where(F.col("full_listing"))
    batch = batches.newest_per_id(acc)
    merged = write_version(spark, merged_issues(spark, folder, batch), "issues")
    repos = batch.select("repository_url").distinct()
    return merged.join(repos, "repository_url", "left_semi").select(
        "id", "state", "updated_at", "closed_at", "repository_url"
    )


def changed_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the parent issues whose comments the run must fetch (its batch)."""
    *_, batch = replayed_cursors(spark, folder)
    return batch.select("run_id", "id", "repo_id", "number")


def snapshot_after(spark: SparkSession, folder: str, run_id: int | None) -> DataFrame:
    """The issues table right after ``run_id`` (None: after all runs), replayed in one pass."""
    _, _, _, _, batch = replayed_cursors(spark, folder)
    if run_id is not None:
        batch = batch.where(F.col("run_id") <= run_id)
    last = batches.last_batch_record(batch)
    return merged_issues(spark, folder, last)


def issue_snapshot_as_of_run(spark: SparkSession, folder: str, run_id: int = 1794722400) -> DataFrame:
    """The issues table as it stood right after run ``run_id``."""
    return snapshot_after(spark, folder, run_id).select("id", "state", "updated_at", "closed_at")


# Reference SQL (DuckDB, over the tables by name) stating each query's result.
MERGED_ISSUES_CTE = """
merged AS (
  SELECT id, number, state, title, body, updated_at, closed_at, created_at, repository_url FROM issue_store
  WHERE id NOT IN (SELECT id FROM newest_issues)
  UNION ALL
  SELECT id, number, state, title, body, updated_at, closed_at, created_at, repository_url FROM newest_issues
)"""

MERGE_UPSERT_SQL = with_ctes(ISSUE_CTES, MERGED_ISSUES_CTE) + """
SELECT id, number, state, title, body, updated_at, closed_at FROM merged"""

MERGE_NESTED_SQL = with_ctes(ISSUE_CTES) + """
SELECT _root_id, _idx, id, name, color FROM issue_label_store
WHERE _root_id NOT IN (SELECT id FROM newest_issues)
UNION ALL
SELECT id AS _root_id, CAST(generate_subscripts(arr, 1) - 1 AS BIGINT) AS _idx,
       CAST(json_extract_string(unnest(arr), '$.id') AS BIGINT) AS id,
       json_extract_string(unnest(arr), '$.name') AS name,
       json_extract_string(unnest(arr), '$.color') AS color
FROM (SELECT id, CAST(json_extract(e, '$.labels[*]') AS JSON[]) AS arr FROM newest_issues)"""

LOAD_SUMMARY_SQL = with_ctes(ISSUE_CTES) + """
, outcomes AS (
  SELECT CASE WHEN s.id IS NULL THEN 'inserted'
              WHEN b.id IS NULL THEN 'kept'
              WHEN b.number IS NOT DISTINCT FROM s.number AND b.state IS NOT DISTINCT FROM s.state
               AND b.title IS NOT DISTINCT FROM s.title AND b.body IS NOT DISTINCT FROM s.body
               AND b.updated_at IS NOT DISTINCT FROM s.updated_at AND b.closed_at IS NOT DISTINCT FROM s.closed_at
              THEN 'unchanged' ELSE 'updated' END AS outcome
  FROM newest_issues b FULL OUTER JOIN issue_store s ON s.id = b.id
)
SELECT o.outcome, count(x.outcome) AS n
FROM (VALUES ('inserted'), ('updated'), ('unchanged'), ('kept')) o(outcome)
LEFT JOIN outcomes x ON x.outcome = o.outcome GROUP BY o.outcome"""

BACKFILL_LOAD_SQL = with_ctes(ISSUE_CTES) + """
, batch AS (
  SELECT * FROM accepted_issues WHERE full_listing
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, fetched_at DESC, response_id DESC, pos DESC) = 1
), merged AS (
  SELECT id, state, updated_at, closed_at, repository_url FROM issue_store WHERE id NOT IN (SELECT id FROM batch)
  UNION ALL SELECT id, state, updated_at, closed_at, repository_url FROM batch
)
SELECT * FROM merged WHERE repository_url IN (SELECT repository_url FROM batch)"""
