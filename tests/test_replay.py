"""The single-pass replay equals running the scheduled job run by run.

The scheduled job is the brute force here: it really executes every landed
run in order, merging and saving cursors as it goes.
"""

import os

import pytest

from pagetide.plans import batches, cursor_jobs, merges, replay, scheduled
from tests.compare import normalize

SCALES = ["sf0.001", "odd"]


def rows(df, drop=("_load_id",)):
    return normalize(df.select(*[c for c in sorted(df.columns) if c not in drop]).collect())


@pytest.fixture(scope="module", params=SCALES)
def replayed(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    job = scheduled.ScheduledLoad(spark, folder)
    job.initialize()
    results = [job.run(run) for run in job.landed_runs()]
    return folder, job, results


def test_tables_equal_sequential_runs(spark, replayed):
    folder, job, _ = replayed
    result = replay.replay(spark, folder)
    assert rows(result["issues"]) == rows(job.table(scheduled.ISSUES))
    assert rows(result["issues__labels"]) == rows(job.table(scheduled.LABELS))
    assert rows(result["issue_comments"]) == rows(job.table(scheduled.COMMENTS))


def test_catching_up_in_one_pass_equals_sequential_runs(spark, replayed):
    folder, job, _ = replayed
    catch_up = scheduled.ScheduledLoad(spark, folder)
    catch_up.run_all()
    for name in (scheduled.ISSUES, scheduled.LABELS, scheduled.COMMENTS):
        assert rows(catch_up.table(name)) == rows(job.table(name))
    assert rows(catch_up.final_cursors()) == rows(job.final_cursors())
    assert catch_up.finished_runs() == job.finished_runs()


def test_runs_prepared_together_equal_sequential_runs(spark, replayed):
    folder, job, _ = replayed
    together = scheduled.ScheduledLoad(spark, folder)
    together.run_all(one_by_one=True)
    for name in (scheduled.ISSUES, scheduled.LABELS, scheduled.COMMENTS):
        assert rows(together.table(name)) == rows(job.table(name))
    assert rows(together.final_cursors()) == rows(job.final_cursors())


def test_cursors_equal_sequential_runs(spark, replayed):
    folder, job, _ = replayed
    final = replay.replay(spark, folder)["cursors"]
    saved = job.final_cursors().join(final.select("repo_id"), "repo_id", "left_semi")
    assert rows(final) == rows(saved)


def test_batches_equal_sequential_runs(spark, replayed):
    folder, job, results = replayed
    expected = sorted((r.run_id, b["id"]) for r in results for b in r.batch.select("id").collect())
    got = sorted(tuple(r) for r in merges.changed_parents(spark, folder).select("run_id", "id").collect())
    assert got == expected


def test_snapshot_as_of_run_equals_partial_replay(spark, replayed, data_root):
    folder, _, results = replayed
    runs = [r.run_id for r in results]
    cut = runs[len(runs) // 2]
    partial = scheduled.ScheduledLoad(spark, folder)
    partial.run_all(until=cut, one_by_one=True)
    got = merges.issue_snapshot_as_of_run(spark, folder, cut)
    want = partial.table(scheduled.ISSUES).select("id", "state", "updated_at", "closed_at")
    assert rows(got) == rows(want)


def test_saved_cursor_rows(spark, replayed):
    folder, job, _ = replayed
    appended = cursor_jobs.save_cursor_state(spark, folder).collect()
    start = {r["repo_id"]: r["cursor_value"] for r in cursor_jobs.current_cursors(spark, folder).collect()}
    final = {r["repo_id"]: r["cursor_value"] for r in job.final_cursors().collect()}
    default = min(start.values()) if start else None
    expected = {
        repo: value for repo, value in final.items()
        if value is not None and value != start.get(repo, default if repo in start else value)
    }
    got = {r["repo_id"]: r["last_value"] for r in appended}
    assert len(got) == len(appended)
    assert set(got) == set(expected)
    for repo, text in got.items():
        assert text.endswith("Z") and "T" in text
        assert expected[repo].strftime("%Y-%m-%dT%H:%M:%S") == text[:19]
        assert expected[repo] >= start.get(repo, expected[repo])


@pytest.mark.parametrize("stage", ["issues", "comments"])
def test_resume_after_stop_equals_uninterrupted(spark, replayed, stage):
    folder, job, results = replayed
    stop_run = results[len(results) // 2].run_id
    resumed = scheduled.resume_after_stop(spark, folder, stop_run, stage)
    assert rows(resumed) == rows(scheduled.final_issue_columns(job.table(scheduled.ISSUES)))


def test_merging_a_run_twice_changes_nothing(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    job = scheduled.ScheduledLoad(spark, folder)
    job.initialize()
    first = job.landed_runs()[0]
    try:
        job.run(first, stop_after="comments")
    except scheduled.Stopped:
        pass
    once = rows(job.table(scheduled.ISSUES)), rows(job.table(scheduled.COMMENTS)), rows(job.table(scheduled.LABELS))
    job.run(first)
    twice = rows(job.table(scheduled.ISSUES)), rows(job.table(scheduled.COMMENTS)), rows(job.table(scheduled.LABELS))
    assert once == twice
    assert batches.ORDER == ["updated_at", "fetched_at", "response_id", "pos"]
