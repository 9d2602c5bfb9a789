"""What a load knows of the comments that it replaces, without reading the comments again."""

import os

from pagetide.plans import scheduled
from pagetide.plans.issue_model import affected


def test_arriving_comments_against_stored_ones(spark, data_root):
    job = scheduled.ScheduledLoad(spark, os.path.join(data_root, "sf0.001"))
    job.initialize()
    columns = "id bigint, _issues_id bigint, user__id bigint, created_at timestamp"
    # Made-up comments: 1 stays, 2 moves to issue 20, 3 is stored twice, 4 has no author, 5 is new.
    job.commit(scheduled.COMMENTS, spark.createDataFrame(
        [(1, 10, 7, None), (2, 10, 7, None), (3, 10, 7, None), (3, 10, 7, None), (4, 30, None, None)], columns
    ))
    new = spark.createDataFrame([(1, 10, 7, None), (2, 20, 7, None), (3, 10, 7, None), (4, 30, None, None), (5, 40, 7, None)], columns)
    arrived = job.arrive(new)
    assert sorted((r.id, r.held, r.held_by, r.changed) for r in arrived.where("id < 5").collect()) == [
        (1, True, 10, False), (2, True, 10, True), (3, True, 10, True), (3, True, 10, True), (4, True, 30, False)
    ]
    assert [(r.held, r.held_by, r.changed) for r in arrived.where("id = 5").collect()] == [(False, None, True)]
    load = scheduled.RunResult(1, last=spark.createDataFrame([(50,)], "id bigint"), arrived=arrived)
    assert {r.id for r in affected(load).where("id IS NOT NULL").collect()} == {10, 20, 40, 50}


def test_the_discussion_follows_the_comments(spark, data_root):
    job = scheduled.ScheduledLoad(spark, os.path.join(data_root, "odd"))
    job.initialize()
    run = job.landed_runs()[0]
    load = job.run(run)
    comments = job.table(scheduled.COMMENTS).select(*scheduled.DISCUSSION_COLUMNS)
    discussion = job.discussion().drop("copies")
    assert comments.exceptAll(discussion).isEmpty() and discussion.exceptAll(comments).isEmpty()
    sizes = {r.table_name: r.rows for r in job.table(scheduled.LOADS).collect()}
    assert sizes == {name: job.table(name).count() for name in load.sizes}
    assert job.arrive(load.child_batch).where("changed").isEmpty()
