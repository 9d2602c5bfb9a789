"""The scheduled incremental load: one landed run at a time, resumable.

A run reads its own landed pages (a pushed-down ``run_id`` filter), builds
its batch (full listings, plus open records at or after each repository's
cursor, one per id), then, in this order:

1. merges the batch into ``issues`` and replaces the ``issues__labels`` rows
   of every upserted issue;
2. merges the comments fetched for the batch's parents into
   ``issue_comments``, each tagged with its parent's id;
3. appends the raised cursors to the cursor log - the commit of the run.

Every merge writes its own rows and then swaps the catalog entry, so a run
costs what it brings, however large the tables are.  What a run's comments replace is found in
a narrow table of comments, so that the comments themselves aren't read.  Merges are idempotent
(merging a batch twice equals merging it once), so a run stopped anywhere is
simply redone: runs whose cursor is not yet saved are unfinished, and their
batch is rebuilt from the cursors saved before them.
Landed pages are parsed and the batches of all pending runs written once,
before the first merge, which cuts their lineage and keeps a lost executor
from recomputing the parse; each run then merges its own part.  A job that is started
again takes over what was written for the runs still pending, if no page has landed for
them since and their saved cursors are the ones it was made from.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.functions.timestamps import format_iso_compact, utc_literal
from pagetide.operators import merge
from pagetide.operators.keyed_table import KeyedTable
from pagetide.operators.tables import ensure_namespace
from pagetide.plans import batches, cursors
from pagetide.session import beside
from pagetide.sources import landing, records, tables
from pagetide.workspace import join, new_folder
from pagetide.sources.landing_sql import COMMENT_CTES, CURSOR_CTES, ISSUE_CTES, with_ctes

ISSUES = "issues"
LABELS = "issues__labels"
COMMENTS = "issue_comments"
CURSOR_LOG = "_cursor_log"
QUARANTINE = "_quarantine"
PAGE_QUARANTINE = "_quarantine_pages"
LOADS = "_loads"
LOADED_PAGES = "_loaded_pages"
PREPARED = "_prepared"
DISCUSSION = "_discussion"

# What the discussion table keeps of each comment.
DISCUSSION_COLUMNS = ["id", "_issues_id", "user__id", "created_at"]

STAGES = ("issues", "comments", "cursor")

# The key by which merges replace rows, where it is not ``id``.
MERGE_KEYS = {LABELS: "_root_id"}


class Stopped(RuntimeError):
    """Raised when a run is stopped on purpose after a stage."""


@dataclass(frozen=True)
class Prepared:
    """What pending runs will merge, written before the first merge; each row names its run."""

    batch: DataFrame
    run_cursor: DataFrame
    comments: DataFrame
    pages: DataFrame

    def only(self, runs: list[int]) -> Prepared:
        chosen = F.col("run_id").isin(runs)
        parts = (self.batch, self.run_cursor, self.comments, self.pages)
        return Prepared(*(part.where(chosen) for part in parts))


@dataclass
class RunResult:
    run_id: int
    before: dict[str, DataFrame] = field(default_factory=dict)
    batch: DataFrame | None = None
    last: DataFrame | None = None
    sizes: dict[str, int] = field(default_factory=dict)
    child_batch: DataFrame | None = None
    arrived: DataFrame | None = None
    load_id: str = ""


def _load_id(run_id: int) -> str:
    return f"{run_id}.{uuid.uuid4().int % 1_000_000:06d}"


class ScheduledLoad:
    """The incremental issues/comments job over one landing folder and one dataset."""

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        dataset: str | None = None,
        folder: str | None = None,
    ):
        self.spark = spark
        self.landing = landing_folder
        self.dataset = dataset or f"forge_{uuid.uuid4().hex[:10]}"
        self.folder = folder or new_folder(spark, self.dataset)
        self.start = cursors.default_start()
        self._sizes: dict[str, int] = {}
        self._quarantine_view = False

    # -- catalog ----------------------------------------------------------
    def table_name(self, name: str) -> str:
        return f"{self.dataset}.{name}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.table_name(name))

    def keyed(self, name: str) -> KeyedTable:
        return KeyedTable(self.spark, self.table_name(name), join(self.folder, name), MERGE_KEYS.get(name, "id"))

    def commit(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table whole and swap the catalog entry to it."""
        self._sizes.pop(name, None)
        self.keyed(name).replace(df)
        return self.table(name)

    def merge(self, name: str, rows: DataFrame, replaced: DataFrame | None = None) -> None:
        """Merge rows into a table by its key."""
        self._sizes.pop(name, None)
        self.keyed(name).merge(rows, replaced)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to a log table.  Those in a single partition become visible all at once."""
        folder = join(self.folder, name)
        rows.write.parquet(join(folder, f"part={uuid.uuid4().hex}"))
        columns = ", ".join(f"`{c}`" for c in rows.columns)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(name)} AS SELECT {columns} FROM parquet.`{folder}`")

    def written(self, name: str, df: DataFrame, by: str | None = None, folder: str | None = None) -> DataFrame:
        """Write an intermediate table once and read it back; ``by`` is a column that later reads choose rows by."""
        path = join(folder, name) if folder else join(self.folder, f"_{name}", uuid.uuid4().hex)
        df.write.partitionBy(*([by] if by else [])).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def initialize(self) -> None:
        """Create the dataset over the stored tables the first time."""
        ensure_namespace(self.spark, self.dataset)
        for name, source in ((ISSUES, "issue_store"), (LABELS, "issue_label_store"), (COMMENTS, "comment_store")):
            if not self.spark.catalog.tableExists(self.table_name(name)):
                self.keyed(name).open(tables.table_path(self.landing, source))
        if self.spark.catalog.tableExists(self.table_name(CURSOR_LOG)):
            return
        # An empty log needs no files: a view over no rows, replaced at the first save.
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.table_name(CURSOR_LOG)} AS SELECT CAST(NULL AS BIGINT) AS repo_id, "
            "CAST(NULL AS STRING) AS pipeline_name, CAST(NULL AS STRING) AS resource, "
            "CAST(NULL AS STRING) AS cursor_path, CAST(NULL AS STRING) AS last_value, "
            "CAST(NULL AS TIMESTAMP) AS saved_at, CAST(NULL AS BIGINT) AS run_id WHERE false"
        )

    def discussion(self) -> DataFrame:
        """Which issue each stored comment belongs to, by whom and when; ``copies`` counts the rows of its id.

        Merges add only comments that are new or differ here, so it is read far faster than the comments.
        """
        if not self.spark.catalog.tableExists(self.table_name(DISCUSSION)):
            copies = F.count(F.lit(1)).over(Window.partitionBy("id"))
            self.commit(DISCUSSION, self.table(COMMENTS).select(*DISCUSSION_COLUMNS, copies.alias("copies")))
        return self.table(DISCUSSION)

    def arrive(self, comments: DataFrame) -> DataFrame:
        """A load's comments against the stored ones that they replace.

        ``held`` tells whether there is one, ``held_by`` its issue, and ``changed`` whether the
        discussion changes.  A comment that is stored several times comes as often.
        """
        stored = self.discussion().select("id", *[F.col(c).alias(f"_{c}") for c in DISCUSSION_COLUMNS[1:]], "copies")
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DISCUSSION_COLUMNS[1:]], F.col("copies") == 1)
        return self.written("arrived", comments.select(*DISCUSSION_COLUMNS).join(stored, "id", "left").select(
            *DISCUSSION_COLUMNS, F.col("copies").isNotNull().alias("held"), F.col("__issues_id").alias("held_by"),
            (~F.coalesce(same, F.lit(False))).alias("changed"),
        ))

    # -- cursors ----------------------------------------------------------
    def cursor_log(self, before: int | None = None) -> DataFrame:
        """The given cursor log plus this job's saves (of runs before one): repo_id, last_value, saved_at."""
        given = tables.read(self.spark, self.landing, "sync_cursors").select("repo_id", "last_value", "saved_at")
        own = self.table(CURSOR_LOG).where(F.col("repo_id").isNotNull())
        if before is not None:
            own = own.where(F.col("run_id") < before)
        return given.unionByName(own.select("repo_id", "last_value", "saved_at"))

    def saved_cursors(self) -> DataFrame:
        """Current cursor per repository."""
        return cursors.starting_cursors(self.cursor_log(), self.start)

    def finished_runs(self) -> set[int]:
        return {r[0] for r in self.table(CURSOR_LOG).select("run_id").distinct().collect()}

    def landed_runs(self) -> list[int]:
        return cursors.run_ids(tables.read(self.spark, self.landing, landing.ISSUE_RESPONSES))

    def landed_pages(self) -> DataFrame:
        """(run_id, resource, response_id) of every landed response."""
        issues, comments = (
            tables.read(self.spark, self.landing, name).select("run_id", F.lit(name).alias("resource"), "response_id")
            for name in (landing.ISSUE_RESPONSES, landing.COMMENT_RESPONSES)
        )
        return issues.unionByName(comments)

    def late_runs(self, finished: set[int]) -> list[int]:
        """Finished runs with pages that landed after their load."""
        if not finished or not self.spark.catalog.tableExists(self.table_name(LOADED_PAGES)):
            return []
        late = self.landed_pages().where(F.col("run_id").isin(sorted(finished))).join(
            self.table(LOADED_PAGES).select("resource", "response_id"), ["resource", "response_id"], "left_anti"
        )
        return sorted(r.run_id for r in late.select("run_id").distinct().collect())

    # -- runs -------------------------------------------------------------
    def stage(self, runs: list[int]) -> DataFrame:
        """Parse the runs' landed pages once; keep every object with its reject reason.

        The staged objects are the runs' quarantine (rows with a reason,
        listed by the ``_quarantine`` view) and the input of their batches.
        """
        responses = tables.read(self.spark, self.landing, landing.ISSUE_RESPONSES).where(F.col("run_id").isin(runs))
        objs = records.issue_objects(landing.once(responses))
        reason = F.when(F.col("id").isNull(), "null_id").when(F.col("updated_at").isNull(), "bad_cursor")
        path = join(self.folder, "_staged", f"runs={runs[0]}-{runs[-1]}-{uuid.uuid4().hex[:8]}")
        objs.withColumn("reject_reason", reason).write.parquet(path)
        if not self._quarantine_view:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.table_name(QUARANTINE)} AS "
                f"SELECT run_id, response_id, pos, reject_reason AS reason, elem AS record "
                f"FROM parquet.`{join(self.folder, '_staged')}` WHERE reject_reason IS NOT NULL"
            )
            self._quarantine_view = True
        return self.spark.read.parquet(path)

    def batches(self, runs: list[int], before: int | None = None, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
        """(per-run batches, per-run start cursors) of consecutive pending runs.

        The first run starts from the saved cursors; each later run from the
        running maximum the runs before it raised, exactly as if every run
        had saved its cursor before the next one started.  ``before`` leaves
        out the cursors saved by that run and later ones.
        """
        staged = self.stage(runs).where(F.col("reject_reason").isNull()).drop("reject_reason", "elem")
        responses = tables.read(self.spark, self.landing, landing.ISSUE_RESPONSES).where(F.col("run_id").isin(runs))
        run_cursor = batches.run_cursors(staged, responses, self.cursor_log(before), runs, self.start)
        run_cursor = self.written("run_cursor", run_cursor, folder=folder)
        return self.written("batch", batches.run_batches(staged, run_cursor), "run_id", folder), run_cursor

    def prepare(self, runs: list[int], before: int | None = None, keep: bool = False) -> Prepared:
        """Parse the landed pages of consecutive pending runs once, for any way of merging them.

        ``keep`` notes where the result is, for a job that is started again.
        """
        folder = join(self.folder, "_pending", uuid.uuid4().hex)
        # Listed before they are read: a page that lands in between counts as late and is read again.
        pages = self.written("pages", self.landed_pages().where(F.col("run_id").isin(runs)), folder=folder)
        with ThreadPoolExecutor(1) as pool:
            unusable = beside(pool, self.spark, self.quarantine_pages, runs)
            batch, run_cursor = self.batches(runs, before, folder)
            comments = self.written("comments", self.child_batch(runs, batch), "run_id", folder)
            unusable.result()
        parts = {"batch": batch, "run_cursor": run_cursor, "comments": comments, "pages": pages}
        schemas = json.dumps({name: part.schema.jsonValue() for name, part in parts.items()})
        if keep:
            row = [(time.time_ns(), folder, schemas)]
            self.append(PREPARED, self.spark.createDataFrame(row, "prepared bigint, folder string, schemas string").coalesce(1))
        return self.prepared(folder, schemas)

    def prepared(self, folder: str, schemas: str) -> Prepared:
        """What :meth:`prepare` wrote to a folder."""
        parts = {
            name: self.spark.read.schema(T.StructType.fromJson(schema)).parquet(join(folder, name))
            for name, schema in json.loads(schemas).items()
        }
        return Prepared(**parts | {"comments": records.accepted(parts["comments"])})

    def newer(self, records: DataFrame, name: str) -> DataFrame:
        """Records that the stored table lacks or holds in an older version."""
        stored = self.table(name).select(F.col("id").alias("_id"), F.col("updated_at").alias("_at"))
        held = (F.col("id") == F.col("_id")) & (F.col("_at") >= F.col("updated_at"))
        return records.join(stored, held, "left_anti")

    def pending(self, runs: list[int]) -> Prepared:
        """What pending runs merge one by one, prepared once even if the job stops in between."""
        saved = self.spark.catalog.tableExists(self.table_name(PREPARED))
        last = self.table(PREPARED).orderBy(F.desc("prepared")).first() if saved else None
        if last:
            earlier = self.prepared(last.folder, last.schemas).only(runs)
            if self.still_valid(earlier, runs):
                return earlier
        return self.prepare(runs, keep=True)

    def still_valid(self, earlier: Prepared, runs: list[int]) -> bool:
        """Whether preparing the runs now would give the same."""
        landed = self.landed_pages().where(F.col("run_id").isin(runs))
        if not landed.join(earlier.pages, ["resource", "response_id"], "left_anti").isEmpty():
            return False
        start = F.coalesce("cursor", utc_literal(self.start))
        first = earlier.run_cursor.where(F.col("run_id") == runs[0]).join(self.saved_cursors(), "repo_id", "left")
        return first.where(~F.col("cursor_value").eqNullSafe(start)).isEmpty()

    def child_batch(self, runs: list[int], parents: DataFrame) -> DataFrame:
        """Comments fetched in each run for that run's batch parents, one per (run, comment id).

        Those that a load must reject are included: none is newer than an accepted one of its id,
        and a filter here would parse every comment again.
        """
        responses = tables.read(self.spark, self.landing, landing.COMMENT_RESPONSES).where(F.col("run_id").isin(runs))
        links = parents.select("run_id", "repo_id", F.col("number").alias("parent_number"), F.col("id").alias("_issues_id"))
        # Pages of other issues are left out before they are parsed.
        linked = responses.join(merge.key_side(links, merge.BROADCAST_KEY_LIMIT), ["run_id", "repo_id", "parent_number"])
        # Copies of a landed page repeat identical objects; one-per-id keeps one.
        return batches.newest_per_id(records.comment_objects(linked), ["run_id", "id"])

    def run(self, run_id: int, stop_after: str | None = None) -> RunResult:
        """Load one landed run."""
        return self.load([run_id], stop_after)

    def load_late(self, run_id: int) -> RunResult:
        """Load a finished run again because more of its pages landed.

        It starts from the cursors it had then.  Later runs may have stored
        newer versions, so only newer records are merged, and no cursor moves.
        """
        todo = self.prepare([run_id], before=run_id)
        fresh = Prepared(
            self.written("late", self.newer(todo.batch, ISSUES)), todo.run_cursor,
            self.written("late_comments", self.newer(todo.comments, COMMENTS)), todo.pages,
        )
        return self.load([run_id], prepared=fresh, save_cursors=False)

    def load(
        self, runs: list[int], stop_after: str | None = None, prepared: Prepared | None = None, save_cursors: bool = True
    ) -> RunResult:
        """Load consecutive landed runs in one pass, with the result of loading them one by one.

        Issues and labels are merged first, then comments, then every run's
        raised cursor is appended to the log - the commit.  Each id ends with
        its record from the last run whose batch holds it.  ``prepared`` may
        hold further runs.
        """
        result = RunResult(runs[-1])
        load_id = _load_id(runs[-1])
        result.load_id = load_id
        todo = (prepared or self.prepare(runs)).only(runs)
        batch, run_cursor, child = todo.batch, todo.run_cursor, todo.comments
        if len(runs) == 1:  # a run holds each id once
            last = batch
        else:
            last = self.written("last", batches.last_batch_record(batch))
            child = self.written("last_comments", batches.last_batch_record(child))
        result.batch = batch
        result.last = last
        result.child_batch = child
        result.arrived = self.arrive(child)
        for name in (ISSUES, LABELS, COMMENTS):
            result.before[name] = self.table(name)
            counted = self.discussion() if name == COMMENTS else result.before[name]
            result.sizes[name] = self._sizes[name] if name in self._sizes else counted.count()

        self.merge(ISSUES, records.issue_table_row(last, load_id))
        roots = last.select(F.col("id").alias("_root_id"))
        self.merge(LABELS, records.label_rows(last, load_id), roots)
        if stop_after == "issues":
            raise Stopped(f"stopped after the issue merge of run {runs[-1]}")

        self.merge(COMMENTS, records.comment_table_row(child, load_id))
        if stop_after == "comments":
            raise Stopped(f"stopped after the comment merge of run {runs[-1]}")
        changed = result.arrived.where("changed").select(*DISCUSSION_COLUMNS, F.lit(1).cast("bigint").alias("copies"))
        self.merge(DISCUSSION, changed.dropDuplicates(["id"]))

        self.save_report(runs, result)
        self.append(LOADED_PAGES, todo.pages)
        if save_cursors:
            self.save_cursors(runs, batch, run_cursor)
        return result

    def quarantine_pages(self, runs: list[int]) -> None:
        """Set aside the runs' landed responses that yield no records (both resources)."""
        parts = [
            landing.quarantine(
                tables.read(self.spark, self.landing, name).where(F.col("run_id").isin(runs)), name
            )
            for name in (landing.ISSUE_RESPONSES, landing.COMMENT_RESPONSES)
        ]
        path = join(self.folder, PAGE_QUARANTINE, f"runs={runs[0]}-{runs[-1]}-{uuid.uuid4().hex[:8]}")
        parts[0].unionByName(parts[1]).write.parquet(path)

    def save_report(self, runs: list[int], result: RunResult) -> None:
        """Append the load summary (rows, inserted, replaced, removed per table)."""
        report = dataset_report(result).select(
            F.lit(result.load_id).alias("_load_id"),
            F.lit(runs[0]).cast("bigint").alias("first_run"),
            F.lit(runs[-1]).cast("bigint").alias("last_run"),
            "*",
        )
        counted = report.collect()  # one row per table
        self._sizes = {row.table_name: row.rows for row in counted}
        self.append(LOADS, self.spark.createDataFrame(counted, report.schema).coalesce(1))

    def save_cursors(self, runs: list[int], batch: DataFrame, run_cursor: DataFrame) -> None:
        """Append each run's raised cursor per repository (the commit of the runs)."""
        highs = batch.where(~F.col("full_listing")).groupBy("repo_id", "run_id").agg(F.max("updated_at").alias("high"))
        raised = highs.join(run_cursor, ["repo_id", "run_id"], "left").select(
            "repo_id", "run_id",
            F.greatest(F.coalesce("cursor_value", utc_literal(self.start)), F.col("high")).alias("value"),
        )
        # A clock that lags behind the log must not make an older cursor the latest.
        newest = self.cursor_log().agg(F.max(F.unix_micros(F.col("saved_at").cast("timestamp")))).first()[0] or 0
        rows = raised.select(
            "repo_id",
            F.lit(cursors.PIPELINE_NAME).alias("pipeline_name"),
            F.lit(cursors.RESOURCE).alias("resource"),
            F.lit(cursors.CURSOR_PATH).alias("cursor_path"),
            format_iso_compact(F.col("value")).alias("last_value"),
            # Later runs save later (by a microsecond each), so a repository's
            # latest row is its newest cursor.
            F.timestamp_micros(
                F.greatest(F.unix_micros(F.current_timestamp()), F.lit(newest)) + F.array_position(F.array(*[F.lit(r) for r in runs]), F.col("run_id"))
            ).alias("saved_at"),
            F.col("run_id").cast("bigint").alias("run_id"),
        )
        # A run with nothing to raise still leaves a row (null repo) that marks it finished.
        marker = self.spark.createDataFrame([(r,) for r in runs], "run_id bigint").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.table(CURSOR_LOG).schema.fields if f.name != "run_id"],
            "run_id",
        )
        self.append(CURSOR_LOG, rows.unionByName(marker).repartition(1))

    def final_cursors(self) -> DataFrame:
        """(repo_id, cursor_value) currently saved."""
        return self.saved_cursors().select("repo_id", F.col("cursor").alias("cursor_value"))

    # -- the schedule -----------------------------------------------------
    def run_all(
        self, until: int | None = None, stop: tuple[int, str] | None = None, one_by_one: bool = False
    ) -> list[RunResult]:
        """Load every landed run not yet finished, in run order, after late pages of finished ones.

        By default the pending runs are loaded in one pass (a job catching up
        after downtime does not rewrite its tables once per missed run);
        ``one_by_one`` merges and commits them separately.  ``stop`` stops the
        job after a stage of one run, for recovery drills.
        """
        self.initialize()
        done = self.finished_runs()
        todo = [r for r in self.landed_runs() if r not in done and (until is None or r <= until)]
        results = [self.load_late(r) for r in self.late_runs(done) if until is None or r <= until]
        if not todo:
            return results
        if one_by_one:
            prepared = self.pending(todo)
            return results + [self.load([r], stop[1] if stop and stop[0] == r else None, prepared) for r in todo]
        if stop and stop[0] in todo:
            before = [r for r in todo if r < stop[0]]
            results += [self.load(before)] if before else []
            results.append(self.load([stop[0]], stop[1]))
            return results
        return [*results, self.load(todo)]

    def each_run(self) -> Iterator[RunResult]:
        """Load what is pending run by run, so that work which follows a load is done before the next one."""
        self.initialize()
        done = self.finished_runs()
        for late in self.late_runs(done):
            yield self.load_late(late)
        todo = [r for r in self.landed_runs() if r not in done]
        prepared = self.pending(todo) if todo else None
        for run in todo:
            yield self.load([run], prepared=prepared)


def final_issue_columns(df: DataFrame) -> DataFrame:
    return df.select("id", "number", "state", "title", "updated_at", "closed_at", "repository_url")


FIRST_RUN = 1790834400


def load_issues_run(spark: SparkSession, folder: str) -> DataFrame:
    """The first scheduled run's issues merged into the stored issues table."""
    job = ScheduledLoad(spark, folder)
    job.initialize()
    job.run(FIRST_RUN)
    return final_issue_columns(job.table(ISSUES))


def load_comments_run(spark: SparkSession, folder: str) -> DataFrame:
    """The first run's comments (of its accepted parents) merged by comment id."""
    job = ScheduledLoad(spark, folder)
    job.initialize()
    job.run(FIRST_RUN)
    return job.table(COMMENTS).select("id", "_issues_id", "body", "user__id", "created_at", "updated_at")


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load all three resources of the first run; report the table sizes and changes."""
    job = ScheduledLoad(spark, folder)
    job.initialize()
    result = job.run(FIRST_RUN)
    report = job.table(LOADS).where(F.col("_load_id") == result.load_id)
    return report.select("table_name", "rows", "inserted", "replaced", "removed")


def dataset_report(result: RunResult) -> DataFrame:
    """rows / inserted / replaced / removed per dataset table for one run.

    Per table, the load's keys meet the stored rows that it replaced; all figures follow
    from these and the table's size before, so no table is counted anew.
    """

    def changes(table: str, both: DataFrame) -> DataFrame:
        is_new, was_held = F.col("_new").isNotNull(), F.col("_held") > 0
        lost = F.coalesce(F.sum("_held"), F.lit(0))
        return both.agg(
            (F.lit(result.sizes[table]) + F.count("_new") - lost).cast("bigint").alias("rows"),
            F.count_if(is_new & ~F.coalesce(was_held, F.lit(False))).alias("inserted"),
            F.count_if(is_new & was_held).alias("replaced"),
            F.coalesce(F.sum(F.when(~is_new, F.col("_held"))), F.lit(0)).alias("removed"),
        ).select(F.lit(table).alias("table_name"), "*")

    def met(table: str, new: DataFrame, keys: list[str], roots: DataFrame) -> DataFrame:
        replaced = result.before[table].select(*keys).join(merge.key_side(roots, None, few), keys[0], "left_semi")
        held = replaced.groupBy(*keys).agg(F.count(F.lit(1)).alias("_held"))
        return new.select(*keys, F.lit(True).alias("_new")).join(held, keys, "full_outer")

    issues = result.last.select("id")
    few = issues.count() <= merge.BROADCAST_KEY_LIMIT
    labels = records.label_rows(result.last, "")
    comments = result.arrived.groupBy("id").agg(F.lit(True).alias("_new"), F.count_if("held").alias("_held"))
    parts = [
        changes(ISSUES, met(ISSUES, issues, ["id"], issues)),
        changes(LABELS, met(LABELS, labels, ["_root_id", "_idx"], issues.withColumnRenamed("id", "_root_id"))),
        changes(COMMENTS, comments),
    ]
    return reduce(DataFrame.unionByName, parts)


def catch_up_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pending runs in one pass, as after an outage; every row of the three tables it leaves."""
    job = ScheduledLoad(spark, folder)
    job.run_all()
    none = F.lit(None)
    issues = job.table(ISSUES).select(
        F.lit(ISSUES).alias("table_name"), "id", F.lit(0).cast("bigint").alias("idx"),
        none.cast("bigint").alias("related_id"), "updated_at", F.col("title").alias("content"),
    )
    labels = job.table(LABELS).select(
        F.lit(LABELS), "_root_id", "_idx", "id", none.cast("timestamp"), "name"
    )
    comments = job.table(COMMENTS).select(
        F.lit(COMMENTS), "id", F.lit(0).cast("bigint"), "_issues_id", "updated_at", "body"
    )
    return issues.union(labels).union(comments)


def load_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load and commit every landed run in order, carrying the cursor; the final issues table."""
    job = ScheduledLoad(spark, folder)
    job.run_all(one_by_one=True)
    return final_issue_columns(job.table(ISSUES))


def load_all_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Load and commit every run with its comments; the final comments table."""
    job = ScheduledLoad(spark, folder)
    job.run_all(one_by_one=True)
    return job.table(COMMENTS).select("id", "_issues_id", "body", "updated_at")


def resume_after_stop(
    spark: SparkSession, folder: str, stop_run: int = 1794722400, stage: str = "issues"
) -> DataFrame:
    """Stop the replay once mid-run, restart it from what was saved; final issues table."""
    job = ScheduledLoad(spark, folder)
    try:
        job.run_all(stop=(stop_run, stage), one_by_one=True)
    except Stopped:
        pass
    restarted = ScheduledLoad(spark, folder, dataset=job.dataset, folder=job.folder)
    restarted.run_all(one_by_one=True)
    return final_issue_columns(restarted.table(ISSUES))


__all__ = [
    "ScheduledLoad", "Stopped", "load_issues_run", "load_comments_run", "load_dataset",
    "load_all_runs", "load_all_comments", "resume_after_stop",
]


# Reference SQL (DuckDB, over the tables by name) stating each query's result.
FIRST_RUN_BATCH_CTE = """
batch AS (
  SELECT a.* FROM accepted_issues a LEFT JOIN start_cursor s ON s.repo_id = a.repo_id
  WHERE a.run_id = 1790834400 AND a.state = 'open'
    AND a.updated_at >= coalesce(s.cursor, TIMESTAMPTZ '2026-09-01 00:00:00+00')
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY a.updated_at DESC, a.fetched_at DESC, a.response_id DESC, a.pos DESC) = 1
), child AS (
  SELECT c.*, b.id AS _issues_id FROM accepted_comments c
  JOIN batch b ON b.repo_id = c.repo_id AND b.number = c.parent_number
  WHERE c.run_id = 1790834400
  QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY c.updated_at DESC, c.fetched_at DESC, c.response_id DESC, c.pos DESC) = 1
)"""

LOAD_ISSUES_RUN_SQL = with_ctes(ISSUE_CTES, COMMENT_CTES, CURSOR_CTES, FIRST_RUN_BATCH_CTE) + """
SELECT id, number, state, title, updated_at, closed_at, repository_url FROM issue_store
WHERE id NOT IN (SELECT id FROM batch)
UNION ALL
SELECT id, number, state, title, updated_at, closed_at, repository_url FROM batch"""

LOAD_COMMENTS_RUN_SQL = with_ctes(ISSUE_CTES, COMMENT_CTES, CURSOR_CTES, FIRST_RUN_BATCH_CTE) + """
SELECT id, _issues_id, body, user__id, created_at, updated_at FROM comment_store
WHERE id NOT IN (SELECT id FROM child)
UNION ALL
SELECT id, _issues_id, body, user__id, created_at, updated_at FROM child"""

LOAD_DATASET_SQL = with_ctes(ISSUE_CTES, COMMENT_CTES, CURSOR_CTES, FIRST_RUN_BATCH_CTE) + """
, new_labels AS (
  SELECT id AS _root_id, CAST(generate_subscripts(arr, 1) - 1 AS BIGINT) AS _idx
  FROM (SELECT id, CAST(json_extract(e, '$.labels[*]') AS JSON[]) AS arr FROM batch)
), old_labels AS (SELECT DISTINCT _root_id, _idx FROM issue_label_store)
SELECT 'issues' AS table_name,
       (SELECT count(*) FROM issue_store WHERE id NOT IN (SELECT id FROM batch)) + (SELECT count(*) FROM batch) AS rows,
       (SELECT count(*) FROM batch WHERE id NOT IN (SELECT id FROM issue_store)) AS inserted,
       (SELECT count(*) FROM batch WHERE id IN (SELECT id FROM issue_store)) AS replaced,
       0 AS removed
UNION ALL
SELECT 'issues__labels',
       (SELECT count(*) FROM issue_label_store WHERE _root_id NOT IN (SELECT id FROM batch)) + (SELECT count(*) FROM new_labels),
       (SELECT count(*) FROM new_labels n WHERE NOT EXISTS (SELECT 1 FROM old_labels o WHERE o._root_id = n._root_id AND o._idx = n._idx)),
       (SELECT count(*) FROM new_labels n WHERE EXISTS (SELECT 1 FROM old_labels o WHERE o._root_id = n._root_id AND o._idx = n._idx)),
       (SELECT count(*) FROM issue_label_store l WHERE l._root_id IN (SELECT id FROM batch)
          AND NOT EXISTS (SELECT 1 FROM new_labels n WHERE n._root_id = l._root_id AND n._idx = l._idx))
UNION ALL
SELECT 'issue_comments',
       (SELECT count(*) FROM comment_store WHERE id NOT IN (SELECT id FROM child)) + (SELECT count(*) FROM child),
       (SELECT count(*) FROM child WHERE id NOT IN (SELECT id FROM comment_store)),
       (SELECT count(*) FROM child WHERE id IN (SELECT id FROM comment_store)),
       0"""
