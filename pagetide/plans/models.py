"""SQL models and analytics over the loaded tables.

Models are plain Spark SQL over the dataset's tables; building one writes a
new snapshot and swaps the catalog entry, so a rebuild replaces it whole.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.timestamps import hours_between, utc_date
from pagetide.operators import incremental
from pagetide.operators.merge import latest_per_key, rank_within
from pagetide.operators.tables import replace_table
from pagetide.plans.merges import merged_issues
from pagetide.sources import tables
from pagetide.workspace import new_folder
from pagetide.sources.landing_sql import COMMENT_CTES, ISSUE_CTES, with_ctes
from pagetide.plans.merges import MERGED_ISSUES_CTE

MODEL_NAMESPACE = "forge_models"

# A comment's repository: its issue_url without the trailing '/issues/<number>'.
ISSUE_URL_SUFFIX = r"/issues/[0-9]+$"

STATE_TITLE_COUNTS = "SELECT state, title, count(*) AS n FROM issues GROUP BY state, title"

REPO_ISSUE_SUMMARY = """
SELECT i.repository_url,
       r.full_name,
       count_if(i.state = 'open') AS open_issues,
       count_if(i.state = 'closed') AS closed_issues,
       max(i.updated_at) AS last_updated
FROM issues i LEFT JOIN repositories r ON r.api_url = i.repository_url
GROUP BY i.repository_url, r.full_name
"""

BOT_COMMENT_SHARE = f"""
SELECT regexp_replace(issue_url, '{ISSUE_URL_SUFFIX}', '') AS repository_url,
       count(*) AS comments,
       count_if(user__type = 'Bot') AS bot_comments,
       count_if(user__type = 'Bot') / count(*) AS share
FROM issue_comments
GROUP BY 1
"""

# Months are reduced to one row per person before anything else, so a busy repository costs no more than its people.
CONTRIBUTOR_RETENTION = """
WITH activity AS (
  SELECT repository_url, user__id, created_at, user__type FROM issues
  UNION ALL
  SELECT i.repository_url, c.user__id, c.created_at, c.user__type
  FROM issue_comments c JOIN issues i ON i.id = c._issues_id
), active AS (
  SELECT DISTINCT repository_url, user__id, 
    trunc(date_from_unix_date(CAST(floor(unix_micros(created_at) / 86400000000) AS INT)), 'MONTH') AS month
  FROM activity
  WHERE repository_url IS NOT NULL AND user__id IS NOT NULL AND created_at IS NOT NULL AND NOT user__type <=> 'Bot'
), cohorts AS (
  SELECT *, min(month) OVER (PARTITION BY repository_url, user__id) AS cohort_month FROM active
), counted AS (
  SELECT repository_url, cohort_month, month, count(*) AS contributors FROM cohorts GROUP BY ALL
)
SELECT *, max(CASE WHEN month = cohort_month THEN contributors END) OVER (PARTITION BY repository_url, cohort_month) AS cohort_size
FROM counted
"""

# The models a dataset build materializes, by name.  A model may read the
# loaded tables and other models; build order follows those references.
DEFAULT_MODELS = {
    "state_title_counts": STATE_TITLE_COUNTS,
    "repo_issue_summary": REPO_ISSUE_SUMMARY,
    "bot_comment_share": BOT_COMMENT_SHARE,
    "open_issue_labels": """
        SELECT l.name, count(*) AS issues
        FROM issues__labels l JOIN issues i ON i.id = l._root_id
        WHERE i.state = 'open' GROUP BY l.name
    """,
    "repo_activity": """
        SELECT s.repository_url, s.open_issues, b.comments, b.share AS bot_share
        FROM repo_issue_summary s LEFT JOIN bot_comment_share b ON b.repository_url = s.repository_url
    """,
}


def register_sources(spark: SparkSession, folder: str) -> None:
    """Temp views of the loaded tables under their dataset names."""
    for view, table in (
        ("issues", "issue_store"),
        ("issues__labels", "issue_label_store"),
        ("issue_comments", "comment_store"),
        ("repositories", "repositories"),
    ):
        tables.read(spark, folder, table).createOrReplaceTempView(view)


def dependency_order(models: dict[str, str]) -> list[str]:
    """Model names so that each comes after the models its SQL references."""
    refs = {
        name: {other for other in models if other != name and re.search(rf"\b{re.escape(other)}\b", sql)}
        for name, sql in models.items()
    }
    order: list[str] = []
    visiting: set[str] = set()

    def visit(name: str) -> None:
        if name in order:
            return
        if name in visiting:
            raise ValueError(f"models reference each other in a cycle at {name}")
        visiting.add(name)
        for dep in sorted(refs[name]):
            visit(dep)
        visiting.discard(name)
        order.append(name)

    for name in sorted(models):
        visit(name)
    return order


def build(spark: SparkSession, models: dict[str, str], namespace: str, folder: str) -> DataFrame:
    """Materialize models in dependency order, replacing each model table.

    Returns one row per model: model, position (build order), rows.
    """
    built = []
    for position, name in enumerate(dependency_order(models), start=1):
        table = replace_table(spark, f"{namespace}.{name}", spark.sql(models[name]), f"{folder}/{name}")
        table.createOrReplaceTempView(name)
        built.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("model"), F.lit(position).alias("position"), "rows"
        ))
    result = built[0]
    for b in built[1:]:
        result = result.unionByName(b)
    return result


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build the default models over the loaded tables; report each model's size."""
    register_sources(spark, folder)
    return build(spark, DEFAULT_MODELS, MODEL_NAMESPACE, new_folder(spark, "models"))


def sql_model(spark: SparkSession, folder: str) -> DataFrame:
    """Issues counted per state and title, materialized as a model table."""
    register_sources(spark, folder)
    return replace_table(
        spark, f"{MODEL_NAMESPACE}.state_title_counts", spark.sql(STATE_TITLE_COUNTS), new_folder(spark, "model")
    )


def repo_issue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: open and closed issues and the latest update."""
    register_sources(spark, folder)
    return replace_table(
        spark, f"{MODEL_NAMESPACE}.repo_issue_summary", spark.sql(REPO_ISSUE_SUMMARY), new_folder(spark, "model")
    ).select("repository_url", "full_name", "open_issues", "closed_issues", "last_updated")


def bot_comment_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: the share of comments written by bot accounts."""
    register_sources(spark, folder)
    return spark.sql(BOT_COMMENT_SHARE)


def comment_repository(issue_url: str = "issue_url"):
    return F.regexp_replace(F.col(issue_url), ISSUE_URL_SUFFIX, "")


def daily_issue_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Issues opened and closed per repository and UTC day, after merging all runs."""
    issues = merged_issues(spark, folder).select("repository_url", "created_at", "closed_at")
    opened = issues.where(F.col("created_at").isNotNull()).select(
        "repository_url", utc_date("created_at").alias("day"), F.lit(1).alias("o"), F.lit(0).alias("c")
    )
    closed = issues.where(F.col("closed_at").isNotNull()).select(
        "repository_url", utc_date("closed_at").alias("day"), F.lit(0).alias("o"), F.lit(1).alias("c")
    )
    return opened.unionByName(closed).groupBy("repository_url", "day").agg(
        F.sum("o").cast("bigint").alias("opened"), F.sum("c").cast("bigint").alias("closed")
    )


def time_to_close_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of hours to close, per repository."""
    issues = tables.read(spark, folder, "issue_store").where(F.col("closed_at").isNotNull())
    hours = hours_between(F.col("closed_at"), F.col("created_at"))
    q = F.percentile_approx(hours, [0.5, 0.9], 10_000)
    return issues.groupBy("repository_url").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "repository_url", "n", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours")
    )


def approx_distinct_commenters(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository: comments, and an estimate of distinct comment authors.

    An HLL sketch per repository (mergeable, fixed size, combined map-side);
    small sets stay in the sketch's exact list mode.
    """
    comments = tables.read(spark, folder, "comment_store").select(
        comment_repository().alias("repository_url"), "user__id"
    )
    sketch = F.hll_sketch_agg(F.col("user__id"), 14)
    return comments.groupBy("repository_url").agg(
        F.count(F.lit(1)).alias("comments"), sketch.alias("s")
    ).select("repository_url", "comments", F.hll_sketch_estimate("s").alias("commenters"))


def contributor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository and month of first activity: how many of these people are active in each later month.

    People take part by opening issues and by commenting; bots don't count.
    """
    register_sources(spark, folder)
    return replace_table(
        spark, f"{MODEL_NAMESPACE}.contributor_retention", spark.sql(CONTRIBUTOR_RETENTION), new_folder(spark, "model")
    )


def first_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from an issue's creation to its first comment by another, non-bot account."""
    issues = tables.read(spark, folder, "issue_store").select(
        "id", "created_at", F.col("user__id").alias("author_id")
    )
    comments = tables.read(spark, folder, "comment_store").select(
        F.col("_issues_id").alias("id"), F.col("created_at").alias("comment_at"), "user__id", "user__type"
    )
    joined = comments.join(issues, "id").where(
        (~F.col("user__id").eqNullSafe(F.col("author_id"))) & ~F.col("user__type").eqNullSafe(F.lit("Bot"))
    )
    first = joined.groupBy("id", "created_at").agg(F.min("comment_at").alias("first_response_at"))
    return first.select(
        "id", "first_response_at", hours_between(F.col("first_response_at"), F.col("created_at")).alias("first_response_hours")
    )


def top_commenters_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, the five authors with the most stored comments."""
    comments = tables.read(spark, folder, "comment_store").where(F.col("user__id").isNotNull())
    counts = comments.groupBy(comment_repository().alias("repository_url"), "user__id").agg(
        F.count(F.lit(1)).alias("comments")
    )
    ranked = rank_within(counts, ["repository_url"], [F.col("comments").desc(), F.col("user__id").asc()], 5)
    return ranked.select("repository_url", F.col("rank").cast("int"), "user__id", "comments")


def multi_page_threads(spark: SparkSession, folder: str, per_page: int = 100) -> DataFrame:
    """Issues whose comment threads span several API pages."""
    counts = tables.read(spark, folder, "comment_store").groupBy("_issues_id").agg(F.count(F.lit(1)).alias("comments"))
    return counts.where(F.col("comments") > per_page).select(
        "_issues_id", "comments", F.ceil(F.col("comments") / F.lit(per_page)).cast("bigint").alias("pages")
    )


def newest_first_page_per_repo(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, the first API page of open issues (100 most recently updated)."""
    issues = tables.read(spark, folder, "issue_store").where(F.col("state") == "open")
    page = incremental.newest_first_per(issues.select("repository_url", "id", "updated_at"), "repository_url", "updated_at", "id", 100)
    return page.select("repository_url", F.col("rank").cast("int"), "id", "updated_at")


def sort_by_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Stored issues most recently updated first: the first page of 100, ranked."""
    issues = tables.read(spark, folder, "issue_store").select("id", "updated_at")
    return incremental.ranked_page(issues, "updated_at", "id", 100).select(
        F.col("rank").cast("int"), "id", "updated_at"
    )


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """One row per account seen as issue or comment author, with activity counts."""
    from pagetide.sources import records

    def obs(df: DataFrame, kind: str) -> DataFrame:
        return df.select(
            F.col("user__id").alias("user_id"), F.col("user__login").alias("login"),
            F.col("user__type").alias("type"), "updated_at", F.col("id").alias("item_id"), F.lit(kind).alias("kind"),
        )

    observations = (
        obs(tables.read(spark, folder, "issue_store"), "issue")
        .unionByName(obs(tables.read(spark, folder, "comment_store"), "comment"))
        .unionByName(obs(records.accepted_issues(spark, folder), "issue"))
        .unionByName(obs(records.accepted_comments(spark, folder), "comment"))
        .where(F.col("user_id").isNotNull())
    )
    best = F.max(F.struct("updated_at", "login", "type"))
    return observations.groupBy("user_id").agg(
        best.alias("b"),
        F.count_distinct(F.when(F.col("kind") == "issue", F.col("item_id"))).alias("issues"),
        F.count_distinct(F.when(F.col("kind") == "comment", F.col("item_id"))).alias("comments"),
    ).select("user_id", F.col("b.login").alias("login"), F.col("b.type").alias("type"), "issues", "comments")


def label_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Label use across repositories; names differing only in case or outer blanks are one label."""
    labels = tables.read(spark, folder, "issue_label_store")
    key = F.lower(F.regexp_replace(F.col("name"), r"(?U)^\s+|\s+$", ""))
    return labels.groupBy(key.alias("name_key")).agg(
        F.count_distinct("id").alias("label_ids"),
        F.count_distinct("_root_id").alias("issues"),
        F.count(F.lit(1)).alias("rows"),
    )


def milestone_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Milestones referenced by stored issues, with open and closed issue counts."""
    issues = tables.read(spark, folder, "issue_store").where(F.col("milestone__id").isNotNull())
    latest = latest_per_key(
        issues.select("milestone__id", "updated_at", "id", "milestone__number", "milestone__title", "repository_url"),
        ["milestone__id"],
        ["updated_at", "id"],
    )
    counts = issues.groupBy("milestone__id").agg(
        F.count_if(F.col("state") == "open").alias("open_issues"),
        F.count_if(F.col("state") == "closed").alias("closed_issues"),
    )
    return latest.join(counts, "milestone__id").select(
        F.col("milestone__id").alias("milestone_id"), F.col("milestone__number").alias("number"),
        F.col("milestone__title").alias("title"), "repository_url", "open_issues", "closed_issues",
    )


def load_history(spark: SparkSession, folder: str) -> DataFrame:
    """The loads that wrote the stored tables, with how many rows each still holds."""
    parts = []
    for name, table in (("issues", "issue_store"), ("issues__labels", "issue_label_store"), ("issue_comments", "comment_store")):
        parts.append(
            tables.read(spark, folder, table).groupBy("_load_id").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "_load_id", "rows"
            )
        )
    both = parts[0].unionByName(parts[1]).unionByName(parts[2])
    seconds = F.substring_index(F.col("_load_id"), ".", 1)
    return both.withColumn(
        "loaded_at", F.when(seconds.rlike("^[0-9]+$"), F.timestamp_seconds(seconds.cast("bigint")))
    )


# Reference SQL (DuckDB, over the tables by name) stating each query's result.
_REPO_OF_COMMENT = "regexp_replace(issue_url, '/issues/[0-9]+$', '')"

SQL_MODEL_SQL = "SELECT state, title, count(*) AS n FROM issue_store GROUP BY state, title"

REPO_ISSUE_SUMMARY_SQL = """
SELECT i.repository_url, r.full_name, count(*) FILTER (WHERE i.state = 'open') AS open_issues,
       count(*) FILTER (WHERE i.state = 'closed') AS closed_issues, max(i.updated_at) AS last_updated
FROM issue_store i LEFT JOIN repositories r ON r.api_url = i.repository_url
GROUP BY i.repository_url, r.full_name"""

BOT_COMMENT_SHARE_SQL = f"""
SELECT {_REPO_OF_COMMENT} AS repository_url, count(*) AS comments,
       count(*) FILTER (WHERE user__type = 'Bot') AS bot_comments,
       count(*) FILTER (WHERE user__type = 'Bot') / count(*) AS share
FROM comment_store GROUP BY 1"""

DAILY_ISSUE_ACTIVITY_SQL = with_ctes(ISSUE_CTES, MERGED_ISSUES_CTE) + """
, events AS (
  SELECT repository_url, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, 1 AS o, 0 AS c FROM merged WHERE created_at IS NOT NULL
  UNION ALL
  SELECT repository_url, CAST(closed_at AT TIME ZONE 'UTC' AS DATE), 0, 1 FROM merged WHERE closed_at IS NOT NULL
)
SELECT repository_url, day, CAST(sum(o) AS BIGINT) AS opened, CAST(sum(c) AS BIGINT) AS closed
FROM events GROUP BY repository_url, day"""

FIRST_RESPONSE_TIME_SQL = """
SELECT i.id, min(c.created_at) AS first_response_at,
       (epoch(min(c.created_at)) - epoch(i.created_at)) / 3600.0 AS first_response_hours
FROM issue_store i JOIN comment_store c ON c._issues_id = i.id
WHERE c.user__id IS DISTINCT FROM i.user__id AND c.user__type IS DISTINCT FROM 'Bot'
GROUP BY i.id, i.created_at"""

TOP_COMMENTERS_PER_REPO_SQL = f"""
SELECT repository_url, CAST(rank AS INTEGER) AS rank, user__id, comments FROM (
  SELECT {_REPO_OF_COMMENT} AS repository_url, user__id, count(*) AS comments,
         row_number() OVER (PARTITION BY {_REPO_OF_COMMENT} ORDER BY count(*) DESC, user__id ASC) AS rank
  FROM comment_store WHERE user__id IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 5"""

MULTI_PAGE_THREADS_SQL = """
SELECT _issues_id, count(*) AS comments, CAST(ceil(count(*) / 100.0) AS BIGINT) AS pages
FROM comment_store GROUP BY _issues_id HAVING count(*) > 100"""

NEWEST_FIRST_PAGE_PER_REPO_SQL = """
SELECT repository_url, CAST(rank AS INTEGER) AS rank, id, updated_at FROM (
  SELECT repository_url, id, updated_at,
         row_number() OVER (PARTITION BY repository_url ORDER BY updated_at DESC, id DESC) AS rank
  FROM issue_store WHERE state = 'open'
) WHERE rank <= 100"""

SORT_BY_CURSOR_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC, id DESC) AS INTEGER) AS rank, id, updated_at
FROM issue_store ORDER BY updated_at DESC, id DESC LIMIT 100"""

USER_DIMENSION_SQL = with_ctes(ISSUE_CTES, COMMENT_CTES) + """
, obs AS (
  SELECT user__id AS user_id, user__login AS login, user__type AS type, updated_at, id AS item_id, 'issue' AS kind FROM issue_store
  UNION ALL SELECT user__id, user__login, user__type, updated_at, id, 'comment' FROM comment_store
  UNION ALL SELECT CAST(json_extract_string(e, '$.user.id') AS BIGINT), json_extract_string(e, '$.user.login'),
                   json_extract_string(e, '$.user.type'), updated_at, id, 'issue' FROM accepted_issues
  UNION ALL SELECT user__id, user__login, user__type, updated_at, id, 'comment' FROM accepted_comments
)
SELECT user_id, arg_max_null(login, (updated_at, login)) AS login, arg_max_null(type, (updated_at, login)) AS type,
       count(DISTINCT item_id) FILTER (WHERE kind = 'issue') AS issues,
       count(DISTINCT item_id) FILTER (WHERE kind = 'comment') AS comments
FROM obs WHERE user_id IS NOT NULL GROUP BY user_id"""

LABEL_USAGE_SQL = """
SELECT lower(trim(name)) AS name_key, count(DISTINCT id) AS label_ids, count(DISTINCT _root_id) AS issues, count(*) AS rows
FROM issue_label_store GROUP BY 1"""

MILESTONE_DIMENSION_SQL = """
SELECT milestone__id AS milestone_id,
       arg_max_null(milestone__number, (updated_at, id)) AS number,
       arg_max_null(milestone__title, (updated_at, id)) AS title,
       arg_max_null(repository_url, (updated_at, id)) AS repository_url,
       count(*) FILTER (WHERE state = 'open') AS open_issues,
       count(*) FILTER (WHERE state = 'closed') AS closed_issues
FROM issue_store WHERE milestone__id IS NOT NULL GROUP BY milestone__id"""

LOAD_HISTORY_SQL = """
SELECT table_name, _load_id, count(*) AS rows, to_timestamp(CAST(split_part(_load_id, '.', 1) AS BIGINT)) AS loaded_at
FROM (SELECT 'issues' AS table_name, _load_id FROM issue_store
      UNION ALL SELECT 'issues__labels', _load_id FROM issue_label_store
      UNION ALL SELECT 'issue_comments', _load_id FROM comment_store)
GROUP BY table_name, _load_id"""
