"""Audits of the landing area: copies, retries, paging, lateness, requests.

Most of these need one row per response but never the body, so they
deduplicate a narrow projection (ids, status, times) instead of whole
responses; bodies are parsed only where records are counted.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.urls import int_param, path_part, query_param
from pagetide.sources import landing, records, tables
from pagetide.workspace import join, new_folder
from pagetide.sources.landing_sql import ISSUE_CTES, with_ctes

BOTH = (landing.ISSUE_RESPONSES, landing.COMMENT_RESPONSES)


def narrow_once(spark: SparkSession, folder: str, table: str, cols: list[str]) -> DataFrame:
    """One row per response_id of ``table`` with only ``cols`` (copies are identical)."""
    keep = ["response_id"] + [c for c in cols if c != "response_id"]
    return tables.read(spark, folder, table).select(*keep).dropDuplicates(["response_id"])


def landing_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (table, response_id) with its number of copies; writes the deduplicated landing."""
    out = new_folder(spark, "landing-dedup")
    parts = []
    for table in BOTH:
        raw = tables.read(spark, folder, table)
        landing.once(raw).write.parquet(join(out, table))
        parts.append(
            raw.groupBy("response_id").agg(
                F.count(F.lit(1)).alias("copies"),
                F.first("status").alias("status"),
                F.first("fetch_id").alias("fetch_id"),
                F.first("page").alias("page"),
                F.first("fetched_at").alias("fetched_at"),
            ).select(F.lit(table).alias("table_name"), "response_id", "copies", "status", "fetch_id", "page", "fetched_at")
        )
    return parts[0].unionByName(parts[1])


def _both_narrow(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    parts = [
        narrow_once(spark, folder, t, cols).withColumn("table_name", F.lit(t)) for t in BOTH
    ]
    return parts[0].unionByName(parts[1])


def late_landing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that landed only after the next scheduled run had started."""
    rows = _both_narrow(spark, folder, ["run_id", "fetched_at", "landed_at"])
    runs = rows.select("run_id").distinct()
    nxt = runs.withColumn("next_run", F.lead("run_id").over(Window.orderBy("run_id")))
    joined = rows.join(nxt, "run_id").where(F.col("next_run").isNotNull())
    late = joined.where(F.col("landed_at") >= F.timestamp_seconds(F.col("next_run")))
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / F.lit(1_000_000)).cast("bigint")
    return late.select("table_name", "response_id", "run_id", "landed_at", delay.alias("delay_seconds"))


def rate_limit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct responses per table, run and HTTP status."""
    rows = _both_narrow(spark, folder, ["run_id", "status"])
    return rows.groupBy("table_name", "run_id", "status").agg(F.count(F.lit(1)).alias("responses"))


def retry_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested page: attempts, failures and the one response a load should use."""
    rows = narrow_once(spark, folder, landing.ISSUE_RESPONSES, ["fetch_id", "page", "status", "fetched_at"])
    ok = F.col("status") == 200
    best = F.max(F.when(ok, F.struct("fetched_at", "response_id")))
    return rows.groupBy("fetch_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~ok).alias("failed_attempts"),
        best.getField("response_id").alias("kept_response_id"),
    )


_CHAIN_SCHEMA = "fetch_id long, pages_followed int, complete boolean, max_page int"


def _walk(pdf: pd.DataFrame) -> pd.DataFrame:
    """Follow next-page links of one fetch from page 1."""
    fetch_id = int(pdf["fetch_id"].iloc[0])
    max_page = int(pdf["page"].max())
    ok = pdf[pdf["has_ok"]]
    links = dict(zip(ok["page"].astype(int), ok["next_page"]))
    has_next = dict(zip(ok["page"].astype(int), ok["has_next"]))
    visited: set[int] = set()
    page, followed, complete = 1, 0, False
    while page not in visited and page in links:
        visited.add(page)
        followed += 1
        if not has_next[page]:
            complete = True
            break
        nxt = links[page]
        if pd.isna(nxt):
            break
        page = int(nxt)
    return pd.DataFrame([{"fetch_id": fetch_id, "pages_followed": followed, "complete": complete, "max_page": max_page}])


def page_chain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch: pages reached by following next links from page 1, and whether the chain ends.

    Only the link graph (fetch, page, next page) goes to the per-fetch walk,
    never bodies; a fetch's pages form one small group.
    """
    rows = narrow_once(spark, folder, landing.ISSUE_RESPONSES, ["fetch_id", "page", "status", "fetched_at", "next_url"])
    ok = F.col("status") == 200
    per_page = rows.groupBy("fetch_id", "page").agg(
        F.max(F.when(ok, F.struct("fetched_at", "response_id", "next_url"))).alias("kept")
    )
    graph = per_page.select(
        "fetch_id",
        "page",
        F.col("kept").isNotNull().alias("has_ok"),
        F.col("kept.next_url").isNotNull().alias("has_next"),
        int_param(F.col("kept.next_url"), "page").alias("next_page"),
    )
    return graph.groupBy("fetch_id").applyInPandas(_walk, _CHAIN_SCHEMA)


def page_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch: accepted records, distinct ids and ids seen on two or more pages."""
    acc = records.once_per_position(
        records.accepted_issues(spark, folder).select("response_id", "pos", "fetch_id", "page", "id")
    )
    per_id = acc.groupBy("fetch_id", "id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("page").alias("pages")
    )
    return per_id.groupBy("fetch_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("pages") >= 2).alias("repeated_ids"),
    )


def run_fetch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: fetches, responses, records received and the fetching time span."""
    raw = tables.read(spark, folder, landing.ISSUE_RESPONSES)
    base = raw.groupBy("run_id").agg(
        F.count_distinct("fetch_id").alias("fetches"),
        F.count_distinct("response_id").alias("responses"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    sizes = landing.with_elements(raw.select("response_id", "run_id", "status", "body")).select(
        "response_id", "run_id", F.coalesce(F.array_size("_elements"), F.lit(0)).alias("n")
    )
    counted = sizes.dropDuplicates(["response_id"]).groupBy("run_id").agg(
        F.sum("n").cast("bigint").alias("records")
    )
    return base.join(counted, "run_id", "left").select(
        "run_id", "fetches", "responses", F.coalesce("records", F.lit(0)).alias("records"), "first_fetch", "last_fetch"
    )


def comment_fanout_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the share of comment fetches and comment rows that the largest repository accounts for."""
    raw = tables.read(spark, folder, landing.COMMENT_RESPONSES)
    pages = landing.with_elements(raw).select(
        "response_id", "run_id", "repo_id", "fetch_id", F.coalesce(F.array_size("_elements"), F.lit(0)).alias("n")
    )
    fetches = pages.dropDuplicates(["response_id"]).groupBy("run_id", "repo_id", "fetch_id").agg(F.sum("n").alias("n"))
    repos = fetches.groupBy("run_id", "repo_id").agg(F.count("fetch_id").alias("fetches"), F.sum("n").alias("n"))
    largest = F.max(F.struct("fetches", "n", (-F.col("repo_id")).alias("minus_id")))
    runs = repos.groupBy("run_id").agg(F.sum("fetches").alias("fetches"), F.sum("n").alias("n"), largest.alias("top"))
    return runs.select(
        "run_id",
        (-F.col("top.minus_id")).alias("repo_id"),
        "fetches",
        F.col("n").alias("comment_rows"),
        F.try_divide(F.col("top.fetches"), F.col("fetches")).alias("fetch_share"),
        F.try_divide(F.col("top.n"), F.col("n")).alias("row_share"),
    )


def request_params(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed request split into its path and query parameters."""
    rows = narrow_once(spark, folder, landing.ISSUE_RESPONSES, ["request_path"])
    rp = F.col("request_path")
    return rows.select(
        "response_id",
        path_part(rp).alias("path"),
        query_param(rp, "state").alias("state"),
        query_param(rp, "sort").alias("sort"),
        query_param(rp, "direction").alias("direction"),
        query_param(rp, "since").alias("since"),
        int_param(rp, "per_page").alias("per_page"),
        int_param(rp, "page").alias("page"),
    )


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that arrive more than once within one run's batch, with their distinct versions."""
    acc = records.once_per_position(
        records.accepted_issues(spark, folder).select("response_id", "pos", "run_id", "id", "updated_at")
    )
    return (
        acc.groupBy("run_id", "id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("updated_at").alias("versions"))
        .where(F.col("copies") >= 2)
    )


# Reference SQL (DuckDB, over the tables by name) stating each query's result.
def _narrow(table: str) -> str:
    return f"(SELECT DISTINCT ON (response_id) * FROM {table})"


LANDING_DEDUP_SQL = """
SELECT 'issue_responses' AS table_name, response_id, count(*) AS copies, any_value(status) AS status,
       any_value(fetch_id) AS fetch_id, any_value(page) AS page, any_value(fetched_at) AS fetched_at
FROM issue_responses GROUP BY response_id
UNION ALL
SELECT 'comment_responses', response_id, count(*), any_value(status), any_value(fetch_id), any_value(page), any_value(fetched_at)
FROM comment_responses GROUP BY response_id"""

LATE_LANDING_REPORT_SQL = f"""
WITH rows AS (
  SELECT 'issue_responses' AS table_name, response_id, run_id, fetched_at, landed_at FROM {_narrow('issue_responses')}
  UNION ALL
  SELECT 'comment_responses', response_id, run_id, fetched_at, landed_at FROM {_narrow('comment_responses')}
), runs AS (
  SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run FROM (SELECT DISTINCT run_id FROM rows)
)
SELECT r.table_name, r.response_id, r.run_id, r.landed_at,
       CAST(floor(epoch(r.landed_at) - epoch(r.fetched_at)) AS BIGINT) AS delay_seconds
FROM rows r JOIN runs u ON u.run_id = r.run_id
WHERE u.next_run IS NOT NULL AND r.landed_at >= to_timestamp(u.next_run)"""

RATE_LIMIT_REPORT_SQL = """
SELECT 'issue_responses' AS table_name, run_id, status, count(DISTINCT response_id) AS responses
FROM issue_responses GROUP BY run_id, status
UNION ALL
SELECT 'comment_responses', run_id, status, count(DISTINCT response_id) FROM comment_responses GROUP BY run_id, status"""

RETRY_RESOLUTION_SQL = f"""
SELECT fetch_id, page, count(*) AS attempts, count(*) FILTER (WHERE status <> 200) AS failed_attempts,
       arg_max(response_id, (fetched_at, response_id)) FILTER (WHERE status = 200) AS kept_response_id
FROM {_narrow('issue_responses')} GROUP BY fetch_id, page"""

RUN_FETCH_STATS_SQL = f"""
WITH recs AS (
  SELECT run_id, sum(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                          THEN json_array_length(body) ELSE 0 END) AS records
  FROM {_narrow('issue_responses')} GROUP BY run_id
)
SELECT i.run_id, count(DISTINCT fetch_id) AS fetches, count(DISTINCT response_id) AS responses,
       CAST(any_value(r.records) AS BIGINT) AS records, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM issue_responses i JOIN recs r ON r.run_id = i.run_id GROUP BY i.run_id"""


COMMENT_FANOUT_SKEW_SQL = """
WITH once AS (
  SELECT * FROM comment_responses QUALIFY row_number() OVER (PARTITION BY response_id) = 1
), repos AS (
  SELECT run_id, repo_id, count(DISTINCT fetch_id) AS f,
         sum(CASE WHEN status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'
                  THEN json_array_length(body) ELSE 0 END) AS n
  FROM once GROUP BY ALL
)
SELECT run_id, repo_id, CAST(sum(f) OVER run AS BIGINT) AS fetches, CAST(sum(n) OVER run AS BIGINT) AS comment_rows,
       f / nullif(sum(f) OVER run, 0) AS fetch_share, n / nullif(sum(n) OVER run, 0) AS row_share
FROM repos
WINDOW run AS (PARTITION BY run_id)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f DESC, n DESC, repo_id) = 1"""


def _param(name: str) -> str:
    pick = (
        f"list_filter(string_split(split_part(request_path, '?', 2), '&'), lambda x: split_part(x, '=', 1) = '{name}')"
    )
    value = f"CASE WHEN len({pick}) > 0 THEN coalesce(nullif(substr({pick}[-1], length('{name}') + 2), ''), '') END"
    return f"url_decode(replace({value}, '+', '%2B'))"


REQUEST_PARAMS_SQL = f"""
SELECT response_id, split_part(request_path, '?', 1) AS path,
       {_param('state')} AS state, {_param('sort')} AS sort, {_param('direction')} AS direction,
       {_param('since')} AS since, TRY_CAST({_param('per_page')} AS INTEGER) AS per_page,
       TRY_CAST({_param('page')} AS INTEGER) AS page
FROM {_narrow('issue_responses')}"""

DUPLICATE_KEY_REPORT_SQL = with_ctes(ISSUE_CTES) + """
SELECT run_id, id, count(*) AS copies, count(DISTINCT updated_at) AS versions
FROM accepted_issues GROUP BY run_id, id HAVING count(*) >= 2"""

PAGE_OVERLAP_REPORT_SQL = with_ctes(ISSUE_CTES) + """
SELECT fetch_id, count(*) AS records, count(DISTINCT id) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM accepted_issues b WHERE b.fetch_id = a.fetch_id
                              GROUP BY id HAVING count(DISTINCT page) >= 2)) AS repeated_ids
FROM accepted_issues a GROUP BY fetch_id"""
