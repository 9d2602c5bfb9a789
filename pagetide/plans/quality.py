"""Data-quality checks and history tables over stored and landed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.operators.merge import latest_per_key
from pagetide.plans import batches
from pagetide.sources import landing, records, tables
from pagetide.sources.landing_sql import COMMENT_CTES, ISSUE_CTES, with_ctes


def stale_open_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Stored issues still open although a landed record at or after them shows them closed."""
    store = tables.read(spark, folder, "issue_store").where(F.col("state") == "open").select(
        "id", F.col("updated_at").alias("stored_updated_at")
    )
    closed = records.accepted_issues(spark, folder).where(F.col("state") == "closed").select("id", "updated_at", "run_id")
    seen = store.join(closed, "id").where(F.col("updated_at") >= F.col("stored_updated_at"))
    return seen.groupBy("id", "stored_updated_at").agg(
        F.min("updated_at").alias("closed_seen_at"), F.count_distinct("run_id").alias("seen_runs")
    )


def complete_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Comment fetches whose pages 1..end all have a usable response: fetch_id, repo_id, parent_number, fetched_at."""
    raw = tables.read(spark, folder, landing.COMMENT_RESPONSES)
    narrow = raw.select("response_id", "fetch_id", "repo_id", "parent_number", "page", "status", "fetched_at", "next_url", "body")
    usable = landing.with_elements(narrow).select(
        "fetch_id", "page", "next_url", F.col("_elements").isNotNull().alias("ok")
    ).where("ok")
    pages = usable.groupBy("fetch_id", "page").agg(F.max(F.col("next_url").isNull()).alias("ends"))
    per_fetch = pages.groupBy("fetch_id").agg(
        F.min(F.when(F.col("ends"), F.col("page"))).alias("last_page"),
        F.collect_set("page").alias("ok_pages"),
    )
    complete = per_fetch.where(
        F.col("last_page").isNotNull()
        & (F.size(F.filter("ok_pages", lambda p: p <= F.col("last_page"))) == F.col("last_page"))
    ).select("fetch_id")
    info = raw.groupBy("fetch_id").agg(
        F.first("repo_id").alias("repo_id"), F.first("parent_number").alias("parent_number"),
        F.min("fetched_at").alias("fetch_time"),
    )
    return info.join(complete, "fetch_id")


def deleted_comment_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Stored comments the latest complete fetch of their issue no longer returns."""
    fetches = complete_fetches(spark, folder)
    latest = latest_per_key(fetches, ["repo_id", "parent_number"], ["fetch_time", "fetch_id"])
    repos = tables.read(spark, folder, "repositories").select("repo_id", F.col("api_url").alias("repository_url"))
    issues = tables.read(spark, folder, "issue_store").select(
        F.col("id").alias("_issues_id"), F.col("number").alias("parent_number"), "repository_url"
    ).join(repos, "repository_url")
    stored = tables.read(spark, folder, "comment_store").select("id", "_issues_id", "created_at")
    with_fetch = stored.join(issues, "_issues_id").join(latest, ["repo_id", "parent_number"])
    candidates = with_fetch.where(F.col("created_at") < F.col("fetch_time"))
    landed = tables.read(spark, folder, landing.COMMENT_RESPONSES)
    returned = records.comment_objects(landed).select("fetch_id", "id").where(F.col("id").isNotNull()).distinct()
    return candidates.join(returned, ["fetch_id", "id"], "left_anti").select("id", "_issues_id", "fetch_id")


def orphan_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Stored comments whose parent issue is not in the stored issues table."""
    comments = tables.read(spark, folder, "comment_store").select("id", "_issues_id")
    issues = tables.read(spark, folder, "issue_store").select(F.col("id").alias("_issues_id"))
    return comments.join(issues, "_issues_id", "left_anti").select("id", "_issues_id")


def comment_count_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Issues whose stored comment count differs from the comment rows loaded for them."""
    issues = tables.read(spark, folder, "issue_store").select("id", F.col("comments").alias("stored_count"))
    loaded = tables.read(spark, folder, "comment_store").groupBy(F.col("_issues_id").alias("id")).agg(
        F.count(F.lit(1)).alias("loaded_rows")
    )
    both = issues.join(loaded, "id", "left").select(
        "id", "stored_count", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows")
    )
    return both.where(~F.col("stored_count").eqNullSafe(F.col("loaded_rows"))).select(
        "id", "stored_count", "loaded_rows", (F.col("loaded_rows") - F.col("stored_count")).alias("difference")
    )


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the stored issues table (empty strings are not null)."""
    store = tables.read(spark, folder, "issue_store")
    cols = store.columns
    counts = store.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
    )
    pairs = ", ".join(f"'{c}', n{i}" for i, c in enumerate(cols))
    long = counts.selectExpr("_rows", f"stack({len(cols)}, {pairs}) AS (column_name, nulls)")
    share = F.when(F.col("_rows") == 0, F.lit(0.0)).otherwise(F.col("nulls") / F.col("_rows"))
    return long.select("column_name", "nulls", F.col("_rows").alias("rows"), share.cast("double").alias("null_share"))


def _versions(stored: DataFrame, observed: DataFrame, payload: list[str]) -> DataFrame:
    """Distinct (id, updated_at) versions; an observed record wins over a stored row."""
    s = stored.select(
        "id", "updated_at", *payload,
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("response_id"), F.lit(None).cast("int").alias("pos"),
    )
    o = observed.select("id", "updated_at", *payload, F.lit(1).alias("_src"), "fetched_at", "response_id", "pos")
    picked = latest_per_key(s.unionByName(o), ["id", "updated_at"], ["_src", "fetched_at", "response_id", "pos"])
    w = Window.partitionBy("id").orderBy("updated_at")
    return picked.select(
        "id",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        *payload,
    ).withColumn("is_current", F.col("valid_to").isNull())


def issue_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed version of each issue with its validity interval."""
    stored = tables.read(spark, folder, "issue_store")
    observed = records.accepted_issues(spark, folder)
    return _versions(stored, observed, ["state", "title"]).select(
        "id", "valid_from", "valid_to", "state", "title", "is_current"
    )


def label_child_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every set of labels that each issue had, with the time it was valid; versions with equal sets are one row."""

    def as_set(ids: Column) -> Column:
        return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(ids))), F.array().cast("array<bigint>"))

    labels = tables.read(spark, folder, "issue_label_store").groupBy(F.col("_root_id").alias("id")).agg(F.collect_set("id").alias("ids"))
    stored = tables.read(spark, folder, "issue_store").select("id", "updated_at").join(labels, "id", "left")
    stored = stored.select("id", "updated_at", as_set(F.col("ids")).alias("label_ids"))
    observed = records.accepted_issues(spark, folder).withColumn("label_ids", as_set(F.col("labels.id")))
    return stretches(_versions(stored, observed, ["label_ids"]), "label_ids").select(
        F.col("id").alias("_root_id"), "valid_from", "valid_to", "label_ids", "is_current"
    )


def stretches(versions: DataFrame, value: str) -> DataFrame:
    """Join successive versions of an id that have the same value: id, valid_from, valid_to, the value, is_current."""
    w = Window.partitionBy("id").orderBy("valid_from")
    before = F.lag(F.struct(value)).over(w)
    starts = versions.withColumn("_same", before.eqNullSafe(F.struct(value))).where("NOT _same")
    until = F.lead("valid_from").over(w)
    return starts.select("id", "valid_from", until.alias("valid_to"), value, until.isNull().alias("is_current"))


def comment_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed version of each comment with its validity interval."""
    stored = tables.read(spark, folder, "comment_store")
    observed = records.accepted_comments(spark, folder)
    return _versions(stored, observed, ["body"]).select("id", "valid_from", "valid_to", "body", "is_current")


def comments_per_run_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: fetched comments that were new, edited or unchanged against all known before."""
    acc = records.accepted_comments(spark, folder).select("run_id", "id", *batches.ORDER)
    per_run = batches.newest_per_id(acc, ["run_id", "id"]).select("run_id", "id", "updated_at")
    stored = tables.read(spark, folder, "comment_store").select("id", F.col("updated_at").alias("stored_at"))
    w = Window.partitionBy("id").orderBy("run_id").rowsBetween(Window.unboundedPreceding, -1)
    seq = per_run.withColumn("_earlier", F.max("updated_at").over(w)).withColumn(
        "_seen_before", F.count(F.lit(1)).over(w) > 0
    )
    joined = seq.join(stored, "id", "left")
    known = joined["_seen_before"] | F.col("stored_at").isNotNull()
    prev: Column = F.greatest("_earlier", "stored_at")
    outcome = F.when(~known, "inserted").when(F.col("updated_at") > prev, "edited").otherwise("unchanged")
    tagged = joined.select("run_id", outcome.alias("o"))
    return tagged.groupBy("run_id").agg(
        F.count_if(F.col("o") == "inserted").alias("inserted"),
        F.count_if(F.col("o") == "edited").alias("edited"),
        F.count_if(F.col("o") == "unchanged").alias("unchanged"),
    )


# Reference SQL (DuckDB, over the tables by name) stating each query's result.
STALE_OPEN_DETECTION_SQL = with_ctes(ISSUE_CTES) + """
SELECT s.id, s.updated_at AS stored_updated_at, min(a.updated_at) AS closed_seen_at,
       count(DISTINCT a.run_id) AS seen_runs
FROM issue_store s JOIN accepted_issues a ON a.id = s.id
WHERE s.state = 'open' AND a.state = 'closed' AND a.updated_at >= s.updated_at
GROUP BY s.id, s.updated_at"""

ORPHAN_COMMENTS_SQL = """
SELECT id, _issues_id FROM comment_store c
WHERE _issues_id IS NULL OR NOT EXISTS (SELECT 1 FROM issue_store i WHERE i.id = c._issues_id)"""

COMMENT_COUNT_RECONCILE_SQL = """
SELECT i.id, i.comments AS stored_count, coalesce(c.n, 0) AS loaded_rows, coalesce(c.n, 0) - i.comments AS difference
FROM issue_store i LEFT JOIN (SELECT _issues_id, count(*) AS n FROM comment_store GROUP BY 1) c ON c._issues_id = i.id
WHERE i.comments IS DISTINCT FROM coalesce(c.n, 0)"""

_STORE_COLUMNS = [
    "id", "node_id", "number", "title", "body", "state", "state_reason", "locked", "comments", "created_at",
    "updated_at", "closed_at", "author_association", "user__login", "user__id", "user__type", "milestone__id",
    "milestone__number", "milestone__title", "reactions__total_count", "reactions__plus_1", "reactions__minus_1",
    "repository_url", "url", "estimate", "_load_id",
]

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS rows, "
    f"CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) END AS null_share "
    f"FROM issue_store"
    for c in _STORE_COLUMNS
)

ISSUE_VERSION_HISTORY_SQL = with_ctes(ISSUE_CTES) + """
, versions AS (
  SELECT id, updated_at, state, title FROM (
    SELECT id, updated_at, state, title, 1 AS src, fetched_at, response_id, pos FROM accepted_issues
    UNION ALL
    SELECT id, updated_at, state, title, 0, NULL, NULL, NULL FROM issue_store
  ) QUALIFY row_number() OVER (PARTITION BY id, updated_at
                               ORDER BY src DESC, fetched_at DESC NULLS LAST, response_id DESC NULLS LAST, pos DESC NULLS LAST) = 1
)
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       state, title, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM versions"""

COMMENT_EDIT_HISTORY_SQL = with_ctes(COMMENT_CTES) + """
, versions AS (
  SELECT id, updated_at, body FROM (
    SELECT id, updated_at, body, 1 AS src, fetched_at, response_id, pos FROM accepted_comments
    UNION ALL
    SELECT id, updated_at, body, 0, NULL, NULL, NULL FROM comment_store
  ) QUALIFY row_number() OVER (PARTITION BY id, updated_at
                               ORDER BY src DESC, fetched_at DESC NULLS LAST, response_id DESC NULLS LAST, pos DESC NULLS LAST) = 1
)
SELECT id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       body, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current
FROM versions"""

COMMENTS_PER_RUN_DELTA_SQL = with_ctes(COMMENT_CTES) + """
, per_run AS (
  SELECT run_id, id, updated_at FROM accepted_comments
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY updated_at DESC, fetched_at DESC, response_id DESC, pos DESC) = 1
), tagged AS (
  SELECT p.run_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM comment_store s WHERE s.id = p.id)
          AND NOT EXISTS (SELECT 1 FROM accepted_comments a WHERE a.id = p.id AND a.run_id < p.run_id) THEN 'inserted'
         WHEN p.updated_at > greatest(
              (SELECT max(s.updated_at) FROM comment_store s WHERE s.id = p.id),
              (SELECT max(a.updated_at) FROM accepted_comments a WHERE a.id = p.id AND a.run_id < p.run_id)) THEN 'edited'
         ELSE 'unchanged' END AS outcome
  FROM per_run p
)
SELECT run_id, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'edited') AS edited,
       count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged
FROM tagged GROUP BY run_id"""

DELETED_COMMENT_DETECTION_SQL = with_ctes(COMMENT_CTES) + """
, ok_pages AS (
  SELECT fetch_id, page, bool_or(next_url IS NULL) AS ends FROM comment_once
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY' GROUP BY fetch_id, page
), ends AS (SELECT fetch_id, min(page) FILTER (WHERE ends) AS last_page FROM ok_pages GROUP BY fetch_id),
complete AS (
  SELECT e.fetch_id FROM ends e
  WHERE e.last_page IS NOT NULL
    AND (SELECT count(*) FROM ok_pages p WHERE p.fetch_id = e.fetch_id AND p.page <= e.last_page) = e.last_page
), fetches AS (
  SELECT fetch_id, any_value(repo_id) AS repo_id, any_value(parent_number) AS parent_number, min(fetched_at) AS fetch_time
  FROM comment_responses WHERE fetch_id IN (SELECT fetch_id FROM complete) GROUP BY fetch_id
), latest AS (
  SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY repo_id, parent_number ORDER BY fetch_time DESC, fetch_id DESC) = 1
)
SELECT c.id, c._issues_id, l.fetch_id
FROM comment_store c
JOIN issue_store i ON i.id = c._issues_id
JOIN repositories r ON r.api_url = i.repository_url
JOIN latest l ON l.repo_id = r.repo_id AND l.parent_number = i.number
WHERE c.created_at < l.fetch_time
  AND NOT EXISTS (SELECT 1 FROM comment_objs o WHERE o.fetch_id = l.fetch_id AND o.id = c.id)"""
