"""Fetch the live API for one scheduled run and land the responses."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.timestamps import format_iso_compact, utc_literal
from pagetide.plans import batches, cursors
from pagetide.sources import records, rest, tables
from pagetide.sources.landing_sql import CURSOR_CTES, with_ctes
from pagetide.workspace import join, new_folder


def fetch_live_pages(
    spark: SparkSession,
    folder: str,
    token_env: str = "FORGE_API_TOKEN",
    transport_factory: Callable[[], rest.Transport] = rest.urllib_transport,
    partitions: int | None = None,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Fetch open issues since each repository's cursor, then the comments of every issue received.

    Both sets of responses are landed (written) before anything is derived
    from them, so re-reading never repeats requests.  Returns the landed
    issue and comment responses with a ``resource`` column.  Repositories never
    loaded start 30 days before ``as_of``, today by default.
    """
    out = new_folder(spark, "landing")
    repos = tables.read(spark, folder, "repositories")
    first = cursors.default_start(as_of or dt.datetime.now(dt.timezone.utc).date())
    start = cursors.starting_cursors(tables.read(spark, folder, "sync_cursors"), first)
    issue_rows = rest.fetch_requests(
        rest.issue_requests(repos, start, utc_literal(first)), token_env, partitions=partitions, transport_factory=transport_factory
    )
    issue_rows.withColumn("repo_id", F.col("request_key").cast("bigint")).write.parquet(join(out, "issue_responses"))
    landed_issues = spark.read.parquet(join(out, "issue_responses"))
    parents = records.accepted(records.issue_objects(landed_issues.withColumn("run_id", F.lit(None).cast("bigint"))))
    parents = batches.newest_per_id(parents.select("id", "repo_id", "number", *batches.ORDER))
    comment_rows = rest.fetch_requests(
        rest.comment_requests(parents, repos), token_env, partitions=partitions, transport_factory=transport_factory
    )
    key = F.split("request_key", ":")
    comment_rows.select(
        "*", key[0].cast("bigint").alias("repo_id"), key[1].cast("bigint").alias("parent_number")
    ).write.parquet(join(out, "comment_responses"))
    landed_comments = spark.read.parquet(join(out, "comment_responses"))
    return landed_issues.withColumn("resource", F.lit("issues")).unionByName(
        landed_comments.drop("parent_number").withColumn("resource", F.lit("issue_comments"))
    )


def fetch_plan(spark: SparkSession, folder: str, per_page: int = 100) -> DataFrame:
    """The first request each repository's next incremental run sends.

    Open issues, most recently updated first, since the repository's current
    cursor (the lookback bound when it was never loaded), ``per_page`` per
    page.  One row per repository: repo_id, path, since (UTC text), and the
    full request_path of page 1 — what the fetcher will ask, checkable
    before any request is made.
    """
    repos = tables.read(spark, folder, "repositories").select("repo_id", "api_url")
    start = cursors.starting_cursors(tables.read(spark, folder, "sync_cursors"))
    fallback = utc_literal(cursors.default_start())
    joined = repos.join(start.select("repo_id", "cursor"), "repo_id", "left")
    since = format_iso_compact(F.coalesce(F.col("cursor"), fallback))
    path = F.concat(F.regexp_replace("api_url", r"^https?://[^/]+", ""), F.lit("/issues"))
    query = F.concat(
        F.lit("?state=open&sort=updated&direction=desc&since="), since, F.lit(f"&per_page={per_page}&page=1")
    )
    return joined.select("repo_id", path.alias("path"), since.alias("since"), F.concat(path, query).alias("request_path"))


# Reference SQL (DuckDB, over the tables by name) stating fetch_plan's result.
FETCH_PLAN_SQL = with_ctes(CURSOR_CTES) + """
SELECT r.repo_id, regexp_replace(r.api_url, '^https?://[^/]+', '') || '/issues' AS path,
       strftime(coalesce(s.cursor, TIMESTAMPTZ '2026-09-01 00:00:00+00') AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS since,
       regexp_replace(r.api_url, '^https?://[^/]+', '') || '/issues?state=open&sort=updated&direction=desc&since='
         || strftime(coalesce(s.cursor, TIMESTAMPTZ '2026-09-01 00:00:00+00') AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ')
         || '&per_page=100&page=1' AS request_path
FROM repositories r LEFT JOIN start_cursor s ON s.repo_id = r.repo_id"""
