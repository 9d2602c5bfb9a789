"""The refreshed model and its copy against a rebuild after every load, and against counting row by row."""

import os
import threading
from collections import defaultdict
from types import SimpleNamespace

import pytest

from pagetide.plans import issue_model, replay, scheduled
from pagetide.plans.issue_model import IssueModel, ModelCopy, Refreshed
from tests.compare import normalize


def files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(folder.removeprefix("file:")) for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_model_and_copy_follow_every_load(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    job = scheduled.ScheduledLoad(spark, folder)
    model = IssueModel(job)
    copy = ModelCopy(model)
    rewritten = 0
    for load in job.each_run():
        old_rows, old_files = {r.id: r for r in model.table().collect()}, files(copy.folder)
        refreshed = model.refresh(load)
        report = {r.repository_url: (r.changed_rows, r.rows) for r in copy.sync(load.run_id, refreshed).collect()}
        new_rows = {r.id: r for r in model.table().collect()}
        assert normalize(new_rows.values()) == normalize(model.whole().collect()) == normalize(copy.read().collect())

        changed, held = defaultdict(set), defaultdict(int)
        for row in new_rows.values():
            held[row.repository_url] += 1
        for i in old_rows.keys() | new_rows.keys():
            if old_rows.get(i) != new_rows.get(i):
                for row in filter(None, (old_rows.get(i), new_rows.get(i))):
                    changed[row.repository_url].add(i)
        assert report == {url: (len(ids), held[url]) for url, ids in changed.items()}
        kept = {os.path.dirname(f) for f in old_files & files(copy.folder)}
        assert len(kept) == len({r.repository_url for r in old_rows.values()} - set(report))
        rewritten += len(report)
    assert rewritten
    copy.verify()
    assert copy.sync(load.run_id, model.refresh(load)).isEmpty()

    final = replay.replay(spark, folder)
    labels, comments = defaultdict(int), defaultdict(list)
    for row in final["issues__labels"].collect():
        labels[row["_root_id"]] += 1
    for row in final["issue_comments"].collect():
        comments[row["_issues_id"]].append(row)
    expected = [
        (
            r.id, r.repository_url, r.state, r.updated_at, labels[r.id], len(comments[r.id]),
            len({c.user__id for c in comments[r.id]} - {None}),
            max((c.created_at for c in comments[r.id] if c.created_at), default=None),
        )
        for r in final["issues"].collect()
    ]
    assert normalize(model.table().collect()) == normalize(expected)


def test_moved_and_emptied_repositories(spark, data_root):
    """An issue that moves leaves one folder and enters another; rows without a repository have their own."""
    job = scheduled.ScheduledLoad(spark, os.path.join(data_root, "odd"))
    model = IssueModel(job)
    columns = model.table().schema

    def put(*rows):
        table = spark.createDataFrame([(i, url, "open", None, 0, 0, 0, None) for i, url in rows], columns)
        return job.commit("issue_model", table)

    before = put((1, "a"), (2, "a"), (3, "b"), (4, None))
    copy = ModelCopy(model)
    after = put((1, "a"), (2, "a"), (3, None), (4, None))
    report = copy.sync(7, Refreshed(before, after)).collect()
    assert sorted(map(tuple, report), key=str) == [(7, "b", 1, 0), (7, None, 1, 2)]
    copy.verify()
    assert len({os.path.dirname(f) for f in files(copy.folder)}) == 2


def test_a_copy_holds_the_model_of_its_load(spark, data_root):
    """Also if a later load changes the model before the copy is written."""
    job = scheduled.ScheduledLoad(spark, os.path.join(data_root, "odd"))
    model = IssueModel(job)
    columns = model.table().schema
    first, second, third = (
        spark.createDataFrame([(1, "a", state, None, 0, 0, 0, None)], columns) for state in ("open", "closed", "reopened")
    )
    before = job.commit("issue_model", first)
    copy = ModelCopy(model, before)
    after = job.commit("issue_model", second)
    job.commit("issue_model", third)
    assert [tuple(r) for r in copy.sync(7, Refreshed(before, after, after)).collect()] == [(7, "a", 1, 1)]
    assert [r.state for r in copy.read().collect()] == ["closed"]


def test_the_next_load_runs_while_the_copy_is_written(spark, monkeypatch):
    next_load, order = threading.Event(), []

    class Copy:
        def __init__(self, model, table):
            order.append(table)

        def sync(self, run_id, refreshed):
            assert next_load.wait(60)
            order.append((run_id, refreshed))
            return run_id

    def loads():
        yield SimpleNamespace(run_id=1)
        next_load.set()
        yield SimpleNamespace(run_id=2)

    monkeypatch.setattr(issue_model, "ModelCopy", Copy)
    model = SimpleNamespace(job=SimpleNamespace(spark=spark), table=lambda: "stored", refresh=lambda load: f"after {load.run_id}")
    assert issue_model.follow(model, loads())[1] == [1, 2]
    assert order == ["stored", (1, "after 1"), (2, "after 2")]
