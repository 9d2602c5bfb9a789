"""Cursor state: reading the saved log, carrying it across runs, saving it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.timestamps import format_iso_compact, format_iso_micros, parse_iso, utc_literal
from pagetide.functions.urls import query_param
from pagetide.operators import incremental
from pagetide.plans import batches, cursors
from pagetide.sources import landing, records, tables
from pagetide.workspace import join, root
from pagetide.sources.landing_sql import CURSOR_CTES, ISO, ISSUE_CTES, with_ctes


def iso_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each saved cursor parsed to UTC and rendered back as ISO-8601 text."""
    log = tables.read(spark, folder, "sync_cursors")
    parsed = parse_iso(F.col("last_value"))
    return log.select("repo_id", "saved_at", "last_value", parsed.alias("parsed")).withColumn(
        "iso", format_iso_micros(F.col("parsed"))
    )


def current_cursors(spark: SparkSession, folder: str) -> DataFrame:
    """Each repository's current incremental start, falling back to the lookback."""
    start = cursors.starting_cursors(tables.read(spark, folder, "sync_cursors"))
    return start.select("repo_id", F.col("cursor").alias("cursor_value"), "from_lookback", "saved_at")


def cursor_high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Next cursor per repository from the incremental records read, never moving back."""
    acc = records.accepted_issues(spark, folder)
    considered = acc.where((F.col("state") == "open") & ~F.col("full_listing"))
    saved = cursors.latest_saved(tables.read(spark, folder, "sync_cursors")).select(
        "repo_id", F.col("saved_cursor").alias("saved")
    )
    return incremental.high_watermark(considered, ["repo_id"], "updated_at", saved, "saved")


def cursor_progression(spark: SparkSession, folder: str) -> DataFrame:
    """The cursor every repository starts each run with (running maximum)."""
    responses = tables.read(spark, folder, landing.ISSUE_RESPONSES)
    acc = records.accepted(records.issue_objects(responses))
    considered = acc.where((F.col("state") == "open") & ~F.col("full_listing"))
    highs = considered.groupBy("repo_id", "run_id").agg(F.max("updated_at").alias("high"))
    starting = cursors.starting_cursors(tables.read(spark, folder, "sync_cursors"))
    runs = cursors.run_ids(responses)
    return cursors.progression(highs, responses, runs, starting)


def since_param_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each incremental request's ``since`` matched the computed cursor."""
    responses = tables.read(spark, folder, landing.ISSUE_RESPONSES)
    requests = (
        responses.where(F.col("request_path").contains("since="))
        .select("fetch_id", "run_id", "repo_id", "request_path")
        .withColumn("sent", parse_iso(query_param(F.col("request_path"), "since")))
        .groupBy("fetch_id", "run_id", "repo_id")
        .agg(F.min("sent").alias("sent"))
    )
    expected = cursor_progression(spark, folder).withColumnRenamed("cursor_value", "expected")
    joined = requests.join(expected, ["repo_id", "run_id"], "left")
    verdict = (
        F.when(F.col("sent").isNull(), "unreadable")
        .when(F.col("sent") == F.col("expected"), "equal")
        .when(F.col("sent") < F.col("expected"), "earlier")
        .otherwise("later")
    )
    return joined.select("fetch_id", "run_id", "repo_id", "sent", "expected", verdict.alias("verdict"))


def replayed_cursors(spark: SparkSession, folder: str, staging: str | None = None):
    """(responses, accepted, runs, run cursors, batches) of a full replay.

    Copies of a response are not removed: every use is a maximum or a
    one-per-id reduction, which identical copies cannot change.  With
    ``staging``, the parsed candidate records are written there once, since
    both the cursors and the batches read them.
    """
    responses = tables.read(spark, folder, landing.ISSUE_RESPONSES)
    acc = records.accepted(records.issue_objects(responses))
    if staging is not None:
        batches.candidates(acc).drop("elem").write.parquet(join(staging, "candidates"))
        acc = spark.read.parquet(join(staging, "candidates"))
    runs = cursors.run_ids(responses)
    log = tables.read(spark, folder, "sync_cursors")
    run_cursor = batches.run_cursors(acc, responses, log, runs)
    return responses, acc, runs, run_cursor, batches.run_batches(acc, run_cursor)


def save_cursor_state(spark: SparkSession, folder: str, log_folder: str | None = None) -> DataFrame:
    """Rows appended to the cursor log after replaying all runs.

    One row per repository whose cursor moved.  The log is append-only: each
    save adds its own ``append=<id>`` part under ``log_folder`` (by default a
    log in the shared workspace) and never rewrites earlier parts; reading the
    folder gives the whole history.
    """
    once, acc, runs, run_cursor, batch = replayed_cursors(spark, folder)
    final = batches.final_cursors(run_cursor, batch, runs[-1])
    starting = cursors.starting_cursors(tables.read(spark, folder, "sync_cursors")).select("repo_id", "cursor")
    fallback = utc_literal(cursors.default_start())
    moved = final.join(starting, "repo_id", "left").where(
        F.col("cursor_value") != F.coalesce(F.col("cursor"), fallback)
    )
    rows = moved.select(
        "repo_id",
        F.lit(cursors.PIPELINE_NAME).alias("pipeline_name"),
        F.lit(cursors.RESOURCE).alias("resource"),
        F.lit(cursors.CURSOR_PATH).alias("cursor_path"),
        format_iso_compact(F.col("cursor_value")).alias("last_value"),
        F.current_timestamp().alias("saved_at"),
    )
    log = log_folder or join(root(spark), "pagetide", "cursor_log")
    part = join(log, f"append={uuid.uuid4().hex}")
    rows.write.mode("errorifexists").parquet(part)
    return spark.read.parquet(part)


# Reference SQL (DuckDB, over the tables by name) stating each query's result.

ISO_TIMESTAMPS_SQL = f"""
SELECT repo_id, saved_at, last_value, parsed,
       strftime(parsed AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS iso
FROM (SELECT *, CASE WHEN regexp_full_match(last_value, '{ISO}') THEN TRY_CAST(last_value AS TIMESTAMPTZ) END AS parsed
      FROM sync_cursors)"""

CURRENT_CURSORS_SQL = with_ctes(CURSOR_CTES) + """
SELECT repo_id, cursor AS cursor_value, from_lookback, saved_at FROM start_cursor"""

CURSOR_HIGH_WATERMARK_SQL = with_ctes(ISSUE_CTES, CURSOR_CTES) + """
, considered AS (
  SELECT repo_id, max(updated_at) AS high FROM accepted_issues
  WHERE state = 'open' AND NOT full_listing GROUP BY repo_id
)
SELECT coalesce(c.repo_id, h.repo_id) AS repo_id, greatest(c.saved_cursor, h.high) AS cursor_value
FROM latest_cursor c FULL OUTER JOIN considered h ON h.repo_id = c.repo_id"""

CURSOR_PROGRESSION_SQL = with_ctes(ISSUE_CTES, CURSOR_CTES) + """
, highs AS (
  SELECT repo_id, run_id, max(updated_at) AS high FROM accepted_issues
  WHERE state = 'open' AND NOT full_listing GROUP BY repo_id, run_id
), grid AS (
  SELECT r.repo_id, u.run_id
  FROM (SELECT DISTINCT repo_id FROM issue_responses) r, (SELECT DISTINCT run_id FROM issue_responses) u
)
SELECT g.repo_id, g.run_id,
       greatest(coalesce(s.cursor, TIMESTAMPTZ '2026-09-01 00:00:00+00'),
                (SELECT max(h.high) FROM highs h WHERE h.repo_id = g.repo_id AND h.run_id < g.run_id)) AS cursor_value
FROM grid g LEFT JOIN start_cursor s ON s.repo_id = g.repo_id"""

SINCE_PARAM_AUDIT_SQL = CURSOR_PROGRESSION_SQL.replace("\nSELECT g.repo_id, g.run_id,", "\n, progression AS (SELECT g.repo_id, g.run_id,", 1) + f"""
), requests AS (
  SELECT DISTINCT fetch_id, run_id, repo_id,
         url_decode(replace(regexp_extract(request_path, '[?&]since=([^&]*)', 1), '+', '%2B')) AS since_text
  FROM issue_responses WHERE contains(request_path, 'since=')
)
SELECT q.fetch_id, q.run_id, q.repo_id, sent, p.cursor_value AS expected,
       CASE WHEN sent IS NULL THEN 'unreadable' WHEN sent = p.cursor_value THEN 'equal'
            WHEN sent < p.cursor_value THEN 'earlier' ELSE 'later' END AS verdict
FROM (SELECT *, CASE WHEN regexp_full_match(since_text, '{ISO}') THEN TRY_CAST(since_text AS TIMESTAMPTZ) END AS sent
      FROM requests) q
LEFT JOIN progression p ON p.repo_id = q.repo_id AND p.run_id = q.run_id"""


def repo_cursor_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: how far its saved cursor trails the newest landed open record.

    A growing lag means incremental loads are not keeping up (failed runs,
    rate limits, a cursor that stopped advancing).  One row per repository of
    the cursor log or the landed records: repo_id, cursor_value (current
    start, lookback when never loaded), newest_seen (latest accepted open
    record of incremental pages), lag_hours (null when nothing was seen).
    """
    start = cursors.starting_cursors(tables.read(spark, folder, "sync_cursors")).select(
        "repo_id", F.col("cursor").alias("cursor_value")
    )
    acc = records.accepted_issues(spark, folder)
    seen = acc.where((F.col("state") == "open") & ~F.col("full_listing")).groupBy("repo_id").agg(
        F.max("updated_at").alias("newest_seen")
    )
    both = start.join(seen, "repo_id", "full_outer")
    cursor = F.coalesce(F.col("cursor_value"), utc_literal(cursors.default_start()))
    lag = F.when(
        F.col("newest_seen").isNotNull(),
        F.greatest(F.lit(0.0), (F.unix_micros("newest_seen") - F.unix_micros(cursor)) / F.lit(3_600_000_000.0)),
    )
    return both.select("repo_id", cursor.alias("cursor_value"), "newest_seen", lag.alias("lag_hours"))


REPO_CURSOR_LAG_SQL = with_ctes(ISSUE_CTES, CURSOR_CTES) + """
, seen AS (
  SELECT repo_id, max(updated_at) AS newest_seen FROM accepted_issues
  WHERE state = 'open' AND NOT full_listing GROUP BY repo_id
)
SELECT coalesce(s.repo_id, n.repo_id) AS repo_id,
       coalesce(s.cursor, TIMESTAMPTZ '2026-09-01 00:00:00+00') AS cursor_value,
       n.newest_seen,
       CASE WHEN n.newest_seen IS NOT NULL THEN greatest(0.0,
         (epoch(n.newest_seen) - epoch(coalesce(s.cursor, TIMESTAMPTZ '2026-09-01 00:00:00+00'))) / 3600.0) END AS lag_hours
FROM start_cursor s FULL OUTER JOIN seen n ON n.repo_id = s.repo_id"""
