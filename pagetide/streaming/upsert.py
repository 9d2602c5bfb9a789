"""Keep destination tables upserted from a stream of landed responses.

Responses arrive as files in a landing folder, in landing order, some days
late.  Each micro-batch parses its pages, sets unusable responses aside
(quarantine), reduces its records to one per key and merges them into the
table with a *newest wins* rule: a row is replaced only by a version with a
greater ``updated_at`` (on equal times a landed record beats a stored row,
then later ``fetched_at``, greater ``response_id``, greater ``pos``).  That
rule is a maximum, so merging is commutative and idempotent: the result
does not depend on arrival order or micro-batch boundaries, a late page
never regresses a row, and a micro-batch replayed after a restart changes
nothing.  Progress lives in the stream checkpoint; a micro-batch
only re-decides the keys it carries, and writes only the rows of these.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.keyed_table import KeyedTable
from pagetide.operators.merge import latest_per_key
from pagetide.operators.tables import ensure_namespace, write_snapshot
from pagetide.sources import landing, records
from pagetide.workspace import join

# Ordering of competing versions of one key; the greatest wins.
WIN_ORDER = ["updated_at", "_src", "fetched_at", "response_id", "pos"]
META = ["_src", "fetched_at", "response_id", "pos"]


def with_meta(stored: DataFrame) -> DataFrame:
    """Stored rows with the ordering columns of a stored version (lowest priority)."""
    return stored.select(
        "*",
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("response_id"),
        F.lit(None).cast("int").alias("pos"),
    )


def newest_versions(current: DataFrame, incoming: DataFrame, key: str = "id") -> DataFrame:
    """The winner under :data:`WIN_ORDER` of each key present in ``incoming``.

    The stored rows of those keys meet the incoming versions in a one-per-key reduction.
    """
    incoming = incoming.select(*current.columns)
    contested = current.join(incoming.select(key).distinct(), key, "left_semi").unionByName(incoming)
    return latest_per_key(contested, [key], WIN_ORDER).select(*current.columns)


def table_of(folder: str, name: str) -> str:
    """The table that belongs to the checkpoint in ``folder``: always the same, so a restarted stream goes on with it."""
    return f"stream_{hashlib.sha256(folder.encode()).hexdigest()[:12]}.{name}"


class StreamingUpsert:
    """A stream of landed responses merged into one catalog table."""

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        folder: str,
        prepare: Callable[[DataFrame], DataFrame],
        landing_table: str,
    ):
        self.spark = spark
        self.table = table
        self.folder = folder
        self.prepare = prepare
        self.landing_table = landing_table
        self.keyed = KeyedTable(spark, table, join(folder, "table"), "id")

    def initialize(self, stored: DataFrame) -> None:
        ensure_namespace(self.spark, self.table.rsplit(".", 1)[0])
        if not self.spark.catalog.tableExists(self.table):
            self.keyed.replace(with_meta(stored))

    def merge_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Copies of a response need no removal here: they yield identical
        # versions, and the newest-wins merge keeps one.
        quarantine = landing.quarantine(batch, self.landing_table)
        quarantine.write.mode("overwrite").parquet(join(self.folder, "_quarantine", f"batch={batch_id}"))
        incoming = self.prepare(batch).withColumn("_src", F.lit(1)).persist()
        self.keyed.merge(newest_versions(self.keyed.rows(), incoming))
        incoming.unpersist()

    def run(self, source_folder: str, schema: str, checkpoint: str, files_per_trigger: int = 1) -> DataFrame:
        """Process everything landed so far, then stop (resumes from ``checkpoint``)."""
        stream = (
            self.spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_folder)
        )
        query = (
            stream.writeStream.foreachBatch(self.merge_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .queryName(f"upsert-{uuid.uuid4().hex[:8]}")
            .start()
        )
        query.awaitTermination()
        return self.spark.table(self.table)


ISSUE_COLUMNS = ["id", "number", "state", "title", "updated_at", "closed_at", "repository_url"]
RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, repo_id bigint, fetch_id bigint, page int, request_path string, "
    "status int, fetched_at timestamp, landed_at timestamp, next_url string, body string"
)
COMMENT_RESPONSE_SCHEMA = (
    "response_id bigint, run_id bigint, repo_id bigint, fetch_id bigint, parent_number bigint, page int, "
    "request_path string, status int, fetched_at timestamp, landed_at timestamp, next_url string, body string"
)


def issue_candidates(once: DataFrame) -> DataFrame:
    """Accepted issue records a stream merges: open ones, and any from full listings."""
    acc = records.accepted(records.issue_objects(once))
    cand = acc.where((F.col("state") == "open") | F.col("full_listing"))
    return cand.select(*ISSUE_COLUMNS, "fetched_at", "response_id", "pos")


def stream_issues(
    spark: SparkSession, source_folder: str, stored: DataFrame, folder: str, files_per_trigger: int = 1
) -> DataFrame:
    """Upsert the issues table from landed issue pages; the table after all landed files."""
    table = table_of(folder, "issues")
    job = StreamingUpsert(spark, table, folder, issue_candidates, landing.ISSUE_RESPONSES)
    job.initialize(stored.select(*ISSUE_COLUMNS))
    job.run(source_folder, RESPONSE_SCHEMA, join(folder, "_checkpoint"), files_per_trigger)
    return spark.table(table).select(*ISSUE_COLUMNS)


COMMENT_COLUMNS = ["id", "_issues_id", "body", "user__id", "updated_at"]


def comment_candidates(parents: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Accepted comment objects tagged with their parent issue id (objects without one dropped).

    ``parents`` maps (repo_id, number) to the issue id; it is a dimension the
    stream joins as a static side.
    """

    def prepare(once: DataFrame) -> DataFrame:
        acc = records.accepted(records.comment_objects(once))
        linked = acc.join(
            parents.select("repo_id", F.col("number").alias("parent_number"), F.col("id").alias("_issues_id")),
            ["repo_id", "parent_number"],
            "inner",
        )
        return linked.select(*COMMENT_COLUMNS, "fetched_at", "response_id", "pos")

    return prepare


def stream_comments(
    spark: SparkSession, source_folder: str, stored: DataFrame, parents: DataFrame, folder: str, files_per_trigger: int = 1
) -> DataFrame:
    """Upsert the comments table from landed comment pages; the table after all landed files."""
    table = table_of(folder, "issue_comments")
    # Written once, else every micro-batch would derive the parents from their pages again.
    parents = spark.read.parquet(write_snapshot(parents, join(folder, "_parents")))
    job = StreamingUpsert(spark, table, folder, comment_candidates(parents), landing.COMMENT_RESPONSES)
    job.initialize(stored.select(*COMMENT_COLUMNS))
    job.run(source_folder, COMMENT_RESPONSE_SCHEMA, join(folder, "_checkpoint"), files_per_trigger)
    return spark.table(table).select(*COMMENT_COLUMNS)


def comment_parents(issue_records: DataFrame, issue_store: DataFrame, repositories: DataFrame) -> DataFrame:
    """(repo_id, number) -> issue id from landed issue records, else from the stored issues."""
    landed = issue_records.select("repo_id", "number", "id", F.lit(1).alias("_pri"))
    stored = issue_store.join(
        repositories.select("repo_id", F.col("api_url").alias("repository_url")), "repository_url"
    ).select("repo_id", "number", "id", F.lit(0).alias("_pri"))
    return latest_per_key(landed.unionByName(stored), ["repo_id", "number"], ["_pri", "id"])
