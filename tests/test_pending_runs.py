"""Landed pages are parsed once: for all uses of a comment, and for a job that is started again."""

import os

import pytest

from pagetide.plans import scheduled


@pytest.fixture
def job(spark, data_root):
    job = scheduled.ScheduledLoad(spark, os.path.join(data_root, "sf0.001"))
    job.initialize()
    return job


def test_a_restarted_job_takes_over_what_was_prepared(spark, job):
    def parses():
        return len(os.listdir(os.path.join(job.folder.removeprefix("file:"), "_staged")))

    runs = job.landed_runs()[:3]
    with pytest.raises(scheduled.Stopped):
        job.run_all(until=runs[1], stop=(runs[1], "issues"), one_by_one=True)
    again = scheduled.ScheduledLoad(spark, job.landing, dataset=job.dataset, folder=job.folder)
    assert [r.run_id for r in again.run_all(until=runs[1], one_by_one=True)] == [runs[1]]
    assert parses() == 1
    # The third run was not prepared yet.
    assert again.pending(runs[2:]).batch.select("run_id").distinct().first()[0] == runs[2]
    assert parses() == 2


def test_a_comment_is_parsed_once(spark, job):
    run = job.landed_runs()[0]
    parents = spark.createDataFrame([(run, 1, 2, 3)], "run_id bigint, repo_id bigint, number bigint, id bigint")
    plan = job.child_batch([run], parents)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2  # the page, then each comment in it
