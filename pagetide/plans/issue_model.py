"""A model of issues with their labels and discussion, kept current load by load, and its copy in storage.

A load reports the records it merged.  They name the issues whose model rows can have changed:
those merged, those with a new or changed comment, and those that held this comment before.
Only these rows are computed again.  The copy has one folder per repository, and a load
rewrites the folders in which a row differs afterwards.  As this takes long where there are many
repositories, it is done while the next load runs.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import merge
from pagetide.operators.tables import read_glob, reconcile
from pagetide.plans.scheduled import COMMENTS, ISSUES, LABELS, RunResult, ScheduledLoad
from pagetide.session import beside
from pagetide.workspace import join, new_folder

MODEL = "issue_model"


def summarize(issues: DataFrame, labels: DataFrame, comments: DataFrame) -> DataFrame:
    """One row per issue: its state, how many labels, comments and commenters it has, and its last comment."""
    labelled = labels.groupBy(F.col("_root_id").alias("id")).agg(F.count(F.lit(1)).alias("labels"))
    discussed = comments.groupBy(F.col("_issues_id").alias("id")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("user__id").alias("commenters"),
        F.max("created_at").alias("last_comment_at"),
    )
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("labels", "comments", "commenters")]
    kept = issues.select("id", "repository_url", "state", "updated_at")
    return kept.join(labelled, "id", "left").join(discussed, "id", "left").select(*kept.columns, *counts, "last_comment_at")


@dataclass(frozen=True)
class Refreshed:
    """The model rows that a load could change, as they were and as they are.

    ``table`` is the whole model after the load, for work that later loads may overtake.
    """

    before: DataFrame
    after: DataFrame
    table: DataFrame | None = None

    def changed(self) -> DataFrame:
        """(repository_url, id) of each row added, changed or removed; an issue that moved counts in both places."""
        values = F.struct(*[c for c in self.after.columns if c not in ("repository_url", "id")])
        sides = [
            rows.select("repository_url", "id", values.alias(side), F.lit(None).cast(values_type(rows)).alias(other))
            for rows, side, other in ((self.before, "old", "new"), (self.after, "new", "old"))
        ]
        both = sides[0].unionByName(sides[1]).groupBy("repository_url", "id").agg(F.max("old").alias("old"), F.max("new").alias("new"))
        return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("repository_url", "id")


def values_type(rows: DataFrame) -> str:
    return rows.drop("repository_url", "id").schema.simpleString()


class IssueModel:
    """The model table in the dataset of a scheduled job.

    A new object builds it whole, so a job that stopped between a load and the refresh
    after it leaves nothing to repair.
    """

    def __init__(self, job: ScheduledLoad):
        self.job = job
        job.initialize()
        self.rebuild()

    def table(self) -> DataFrame:
        return self.job.table(MODEL)

    def whole(self) -> DataFrame:
        """The model computed from all rows of the loaded tables."""
        return summarize(*[self.job.table(name) for name in (ISSUES, LABELS, COMMENTS)])

    def rebuild(self) -> DataFrame:
        return self.job.commit(MODEL, self.whole())

    def refresh(self, load: RunResult) -> Refreshed:
        """Compute the rows again that a load can have changed, and put them in the table."""
        issues = self.job.written("model_issues", affected(load))
        few = issues.count() <= merge.BROADCAST_KEY_LIMIT

        def part(table: DataFrame, key: str) -> DataFrame:
            return table.join(merge.key_side(issues.withColumnRenamed("id", key), None, few), key, "left_semi")

        rows = self.job.written("model_rows", summarize(
            part(self.job.table(ISSUES), "id"), part(self.job.table(LABELS), "_root_id"), part(self.job.discussion(), "_issues_id")
        ))
        model = self.table()
        before = model.join(merge.key_side(issues, None, few), "id", "left_semi")
        self.job.merge(MODEL, rows)
        return Refreshed(before, rows, self.table())


def affected(load: RunResult) -> DataFrame:
    """Ids of the issues whose model row a load can have changed."""
    changed = load.arrived.where("changed")
    ids = [load.last.select("id"), changed.select("_issues_id"), changed.select("held_by")]
    return reduce(DataFrame.union, ids).distinct()


class CopyError(RuntimeError):
    """The copy in storage differs from the model."""


class ModelCopy:
    """The model as Parquet in storage, one folder per repository.

    Each object writes a copy of its own in a new folder and only ever replaces what it wrote there.
    """

    def __init__(self, model: IssueModel, table: DataFrame | None = None):
        """``table`` is the model to start from, if a load may change it meanwhile."""
        self.model = model
        self.spark = model.job.spark
        self.folder = new_folder(self.spark, "issue-model-copy")
        self._write(model.table() if table is None else table)

    def _write(self, rows: DataFrame) -> None:
        """Replace the folders of the repositories that ``rows`` belong to."""
        # Rebalancing gathers a repository in few files but spreads one that is too large for a task.
        named = rows.withColumn("repository", folder_name("repository_url")).hint("rebalance", F.col("repository"))
        named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("repository").parquet(self.folder)

    def sync(self, run_id: int, refreshed: Refreshed) -> DataFrame:
        """Rewrite the folders in which a load changed rows.

        One row per such folder: run_id, repository_url, changed_rows, rows (held now).
        """
        job = self.model.job
        changed = refreshed.changed().groupBy("repository_url").agg(F.count(F.lit(1)).alias("changed_rows"))
        changed = job.written("changed", changed.withColumn("repository", folder_name("repository_url")))
        table = self.model.table() if refreshed.table is None else refreshed.table
        rows = table.withColumn("repository", folder_name("repository_url"))
        rows = rows.join(changed.select("repository"), "repository", "left_semi")
        held = rows.groupBy("repository").agg(F.count(F.lit(1)).alias("rows"))
        report = job.written("synced", changed.join(held, "repository", "left").select(
            F.lit(run_id).cast("bigint").alias("run_id"), "repository_url", "changed_rows",
            F.coalesce("rows", F.lit(0)).alias("rows"), "repository",
        ))
        if not report.isEmpty():
            self._write(rows.drop("repository"))
        for emptied in report.where("rows = 0").toLocalIterator():
            self._remove(emptied.repository)
        return report.drop("repository")

    def _remove(self, repository: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(join(self.folder, f"repository={repository}"))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def read(self) -> DataFrame:
        """All folders together."""
        return read_glob(self.spark, join(self.folder, "repository=*"), self.folder).drop("repository")

    def verify(self) -> None:
        """Fail if the folders together don't hold exactly the model's rows."""
        if self.model.table().isEmpty():
            return
        counts = reconcile(self.model.table(), self.read()).first()
        if counts["missing"] or counts["unexpected"]:
            raise CopyError(f"the copy of the issue model differs: {counts.asDict()}")


def folder_name(repository_url: str) -> Column:
    """A name that is valid for any address; rows without one share a folder."""
    return F.coalesce(F.concat(F.lit("r"), F.sha2(F.col(repository_url), 256)), F.lit("none"))


def follow(model: IssueModel, loads: Iterable[RunResult]) -> tuple[ModelCopy, list[DataFrame]]:
    """Copy the model and bring the copy up to date after each load, in their order, while the next one runs.

    The copy is never more than one load behind, and none starts after a write that failed.
    """
    spark = model.job.spark
    with ThreadPoolExecutor(1) as pool:
        first = beside(pool, spark, ModelCopy, model, model.table())
        syncs = []
        for load in loads:
            refreshed = model.refresh(load)
            copy = first.result()
            if syncs:
                syncs[-1].result()
            syncs.append(beside(pool, spark, copy.sync, load.run_id, refreshed))
        return first.result(), [sync.result() for sync in syncs]


def refresh_issue_model(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed run and bring the issue model up to date after each; the model after the last."""
    job = ScheduledLoad(spark, folder)
    model = IssueModel(job)
    for load in job.each_run():
        model.refresh(load)
    return model.table()


def sync_model_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landed run and keep the model's copy in storage current; each folder that a run rewrote."""
    job = ScheduledLoad(spark, folder)
    model = IssueModel(job)
    copy, reports = follow(model, job.each_run())
    copy.verify()
    nothing = spark.createDataFrame([], "run_id bigint, repository_url string, changed_rows bigint, rows bigint")
    return reduce(DataFrame.unionByName, reports, nothing)
