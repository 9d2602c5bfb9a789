"""Fetch the next increment from the API and load it.

Issues are asked for per repository since its saved cursor, comments per issue received, pull
requests as a whole.  Responses are landed first; tables are derived from what was landed, and
cursors are saved last, only for repositories whose every request was answered.

The queries here let a recorded session stand for the API.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.timestamps import format_iso_compact, parse_iso, utc_literal
from pagetide.operators import fields, merge
from pagetide.operators import tables as ops
from pagetide.operators.open_tables import OpenTables
from pagetide.plans import cursors
from pagetide.plans.exports import ReconcileError
from pagetide.sources import exchanges, records, tables
from pagetide.sources.spec import FORGE, first_requests
from pagetide.workspace import join, new_folder

# The day of the recorded session.
RECORDED_DAY = dt.date(2026, 12, 30)

# Which of two records with one id is newer.
ORDER = ["updated_at", "response_id", "pos"]


@dataclass(frozen=True)
class Loaded:
    """Names of the tables that a load left."""

    issues: str
    labels: str
    comments: str
    cursor_log: str
    rejected: str


def _api(spark: SparkSession, folder: str) -> exchanges.Api:
    return exchanges.recorded(tables.read(spark, folder, "api_exchanges"))


def _owners(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "repositories").select("repo_id", "api_url")


def load_increment(spark: SparkSession, folder: str, api: exchanges.Api, day: dt.date) -> Loaded:
    """Fetch issues and their comments and merge them into the stored tables.

    Repositories never loaded start 30 days before ``day``.  A listing that broke off is loaded as far as it came.
    """
    work, dataset = new_folder(spark, "increment"), "forge_increment"
    start = cursors.default_start(day)
    saved = tables.read(spark, folder, "sync_cursors")
    owners = _owners(spark, folder)
    since = owners.join(cursors.starting_cursors(saved, start).select("repo_id", "cursor"), "repo_id", "left")

    landed = exchanges.fetch(first_requests(FORGE["issues"], since, start), api, join(work, "landed", "issues"))
    objects = records.issue_objects(exchanges.as_landed(exchanges.answers(landed)))
    objects = _written(objects, join(work, "issue_objects"))
    issues = _written(merge.latest_per_key(records.accepted(objects), ["id"], ORDER), join(work, "issues"))

    parents = issues.select("repo_id", "number", F.col("id").alias("_issues_id"))
    asked = first_requests(FORGE["issue_comments"], parents.join(owners, "repo_id"))
    landed_comments = exchanges.fetch(asked, api, join(work, "landed", "comments"))
    comments = records.accepted(records.comment_objects(exchanges.as_landed(exchanges.answers(landed_comments))))
    comments = comments.join(parents.withColumnRenamed("number", "parent_number"), ["repo_id", "parent_number"])
    comments = _written(merge.latest_per_key(comments, ["id"], ORDER), join(work, "comments"))

    load_id = f"{int(dt.datetime.combine(day, dt.time(), dt.timezone.utc).timestamp())}.000000"
    small = issues.count() <= merge.BROADCAST_KEY_LIMIT
    merged = {
        "issues": merge.upsert(tables.read(spark, folder, "issue_store"), records.issue_table_row(issues, load_id), ["id"], broadcast=small),
        "issues__labels": merge.replace_children(
            tables.read(spark, folder, "issue_label_store"), records.label_rows(issues, load_id), issues.select(F.col("id").alias("_root_id")), broadcast=small
        ),
        "issue_comments": merge.upsert(
            tables.read(spark, folder, "comment_store"), records.comment_table_row(comments, load_id), ["id"], merge.BROADCAST_KEY_LIMIT
        ),
        "_rejected": objects.where("id IS NULL OR updated_at IS NULL").select("response_id", "pos", F.col("elem").alias("record")),
    }
    for name, rows in merged.items():
        ops.replace_table(spark, f"{dataset}.{name}", rows, join(work, name))
    log = landed.unionByName(landed_comments)
    ops.replace_table(spark, f"{dataset}._cursor_log", _saves(saved, completeness(log, saved, start)), join(work, "_cursor_log"))
    return Loaded(*(f"{dataset}.{name}" for name in ("issues", "issues__labels", "issue_comments", "_cursor_log", "_rejected")))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _saves(saved: DataFrame, report: DataFrame) -> DataFrame:
    """The cursor log with a new row for each repository whose cursor moved."""
    moved = report.where("cursor_after > cursor_before").select(
        "repo_id",
        F.lit(cursors.PIPELINE_NAME).alias("pipeline_name"),
        F.lit(cursors.RESOURCE).alias("resource"),
        F.lit(cursors.CURSOR_PATH).alias("cursor_path"),
        format_iso_compact("cursor_after").alias("last_value"),
        F.current_timestamp().alias("saved_at"),
    )
    return saved.unionByName(moved)


def completeness(log: DataFrame, saved: DataFrame, start: dt.datetime) -> DataFrame:
    """Per repository: requests, failures, whether every request was answered, and its cursor before and after.

    The cursor of a repository with an unanswered request stays, so the next run asks for the missing records again.
    """
    attempts = log.groupBy("repo_id", "fetch_id", "request_url").agg(
        F.count_if(F.col("status") != 200).alias("failed"), F.max(F.col("n_records").isNotNull()).alias("answered")
    )
    requests = attempts.groupBy("repo_id").agg(
        F.count("*").alias("requests"), F.sum("failed").alias("failed_attempts"), F.count_if(~F.col("answered")).alias("unanswered")
    )
    issues = records.accepted(records.issue_objects(exchanges.as_landed(exchanges.answers(log.where("resource = 'issues'")))))
    high = issues.groupBy("repo_id").agg(F.max("updated_at").alias("high"))
    before = F.coalesce(F.col("cursor"), utc_literal(start))
    complete = F.col("unanswered") == 0
    known = cursors.starting_cursors(saved, start).select("repo_id", "cursor")
    return requests.join(known, "repo_id", "left").join(high, "repo_id", "left").select(
        "repo_id", "requests", "failed_attempts", "unanswered", complete.alias("complete"),
        before.alias("cursor_before"),
        F.when(complete, F.greatest(before, F.col("high"))).otherwise(before).alias("cursor_after"),
    )


def fetch_and_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the next increment of issues and comments; every row of both tables afterwards."""
    loaded = load_increment(spark, folder, _api(spark, folder), RECORDED_DAY)
    issues = spark.table(loaded.issues).select(F.lit("issues").alias("table_name"), "id", F.lit(None).cast("bigint").alias("parent_id"), "updated_at", "body")
    comments = spark.table(loaded.comments).select(F.lit("issue_comments").alias("table_name"), "id", F.col("_issues_id").alias("parent_id"), "updated_at", "body")
    return issues.unionByName(comments)


def fetch_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a session got every page of each repository, and the cursor its next run may start from."""
    log = tables.read(spark, folder, "api_exchanges").where(F.col("resource").isin("issues", "issue_comments"))
    return completeness(exchanges.judged(log), tables.read(spark, folder, "sync_cursors"), cursors.default_start(RECORDED_DAY))


def _pulls(spark: SparkSession, folder: str) -> OpenTables:
    """Fetch all pull requests and load every field of them."""
    pulls = FORGE["pulls"]
    landed = exchanges.fetch(first_requests(pulls, _owners(spark, folder)), _api(spark, folder), join(new_folder(spark, "pulls"), "landed"))
    loaded = OpenTables(spark, pulls.name, ["exchange_id", "pos"], key=pulls.key, carried=("repo_id",))
    loaded.load(with_id(exchanges.elements(exchanges.answers(landed)), pulls.key))
    return loaded


def with_id(found: DataFrame, key: str) -> DataFrame:
    """Records with an integer key, as column ``key``."""
    parsed = F.from_json("record", f"struct<`{key}`: variant>")[key]
    return found.withColumn(key, records.integer_id(parsed)).where(F.col(key).isNotNull())


def load_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Load pull requests, a resource declared by its path alone, with every field and array."""
    loaded = _pulls(spark, folder)
    return fields.choose(loaded.table() if loaded.tables() else None, spark.createDataFrame(
        [], "id bigint, number bigint, title string, draft boolean, user__login string, head__ref string, "
        "head__repo__full_name string, base__ref string, updated_at timestamp",
    ))


def comment_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Files attached to comments with their previews: a child table of comments, and one of that table."""
    log = tables.read(spark, folder, "api_exchanges").where("resource = 'issue_comments'")
    found = with_id(exchanges.elements(exchanges.answers(exchanges.judged(log))), "id")
    found = found.withColumn("updated_at", parse_iso(F.get_json_object("record", "$.updated_at"))).where("updated_at IS NOT NULL")
    comments = OpenTables(spark, "comments", ["updated_at", "exchange_id", "pos"])
    comments.load(found)
    given = comments.tables()

    def table(name: str, columns: str) -> DataFrame:
        return fields.choose(comments.table(name) if name in given else None, spark.createDataFrame([], columns))

    files = table("comments__attachments", "_root_id bigint, _idx bigint, id bigint, name string, size bigint")
    previews = table("comments__attachments__previews", "_root_id bigint, _idx bigint, _idx_2 bigint, width bigint, url string")
    return files.join(previews, ["_root_id", "_idx"], "left").select(
        "_root_id", "_idx", F.col("_idx_2").alias("preview_idx"), "id", "name", "size", "width", "url"
    )


# 'Fixes #12', 'closed: #7'; the word must not be the end of a longer one.
CLOSING = r"(?i)(?<![\p{L}\p{N}_])(?:close[sd]?|fix(?:e[sd])?|resolve[sd]?):?\s+#([0-9]+)"


def pulls_closing_issues(spark: SparkSession, folder: str) -> DataFrame:
    """The issues that open pull requests say they will close, matched by repository and number."""
    loaded = _pulls(spark, folder)
    pulls = fields.choose(loaded.table() if loaded.tables() else None, spark.createDataFrame([], "id bigint, repo_id bigint, body string"))
    mentions = pulls.select("repo_id", F.col("id").alias("pull_id"), F.explode(F.regexp_extract_all("body", F.lit(CLOSING), 1)).alias("n"))
    mentions = mentions.select("repo_id", "pull_id", F.col("n").try_cast("bigint").alias("issue_number")).where("issue_number IS NOT NULL").distinct()
    issues = tables.read(spark, folder, "issue_store").groupBy("repository_url", "number").agg(F.max(F.struct("id", "state")).alias("issue"))
    found = mentions.join(_owners(spark, folder), "repo_id", "left").join(
        issues, (F.col("api_url") == F.col("repository_url")) & (F.col("issue_number") == F.col("number")), "left"
    )
    return found.select("pull_id", "issue_number", F.col("issue.id").alias("issue_id"), F.col("issue.state").alias("issue_state"))


def api_to_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch, load, build the repository model and copy it to storage; what reads back from there.

    Fails if the copy differs from the model.
    """
    loaded = load_increment(spark, folder, _api(spark, folder), RECORDED_DAY)
    issues = spark.table(loaded.issues).select("id", "repository_url", "state", "updated_at")
    counted = issues.groupBy("repository_url").agg(
        F.count_if(F.col("state") == "open").alias("open_issues"),
        F.count_if(F.col("state") == "closed").alias("closed_issues"),
        F.max("updated_at").alias("last_updated"),
    )
    comments = (
        spark.table(loaded.comments).groupBy(F.col("_issues_id").alias("id")).count()
        .join(issues, "id").groupBy("repository_url").agg(F.sum("count").alias("comments"))
    )
    names = _owners(spark, folder).join(tables.read(spark, folder, "repositories").select("repo_id", "full_name"), "repo_id")
    model = counted.join(comments, "repository_url", "left").join(names, F.col("repository_url") == F.col("api_url"), "left").select(
        "repository_url", "full_name", "open_issues", "closed_issues", "last_updated", F.coalesce("comments", F.lit(0)).alias("comments")
    )
    work = new_folder(spark, "repository-model")
    stored = ops.replace_table(spark, "forge_increment.repository_model", model, join(work, "table"))
    back = ops.read_glob(spark, join(ops.export_parquet(stored, join(work, "export")), "*.parquet"))
    counts = ops.reconcile(stored, back).first()
    if counts["missing"] or counts["unexpected"]:
        raise ReconcileError(f"export of the repository model differs: {counts.asDict()}")
    return back
