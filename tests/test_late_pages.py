"""Pages that land after their run was loaded are merged by the next call."""

import os

from pyspark.sql import functions as F

from pagetide.plans import scheduled


def versions(df):
    return {r["id"]: r["updated_at"] for r in df.select("id", "updated_at").collect()}


def test_late_pages_of_a_finished_run_are_loaded(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    for name in os.listdir(source):
        if name not in ("issue_responses.parquet", "issue_store.parquet"):
            os.symlink(os.path.join(source, name), tmp_path / name)
    # Half of the issues were never stored, so the late pages have something to add.
    stored = spark.read.parquet(os.path.join(source, "issue_store.parquet"))
    stored.where("id % 2 = 0").write.parquet(str(tmp_path / "issue_store.parquet"))
    pages = spark.read.parquet(os.path.join(source, "issue_responses.parquet"))
    whole = scheduled.ScheduledLoad(spark, source)
    whole.initialize()
    batch = whole.prepare(whole.landed_runs()).batch
    run = batch.groupBy("run_id").count().orderBy(F.desc("count"), "run_id").first()["run_id"]
    expected = versions(batch.where(F.col("run_id") == run))
    pages = pages.where(F.col("run_id") == run)
    late = F.col("response_id") != pages.agg(F.min("response_id")).first()[0]
    target = str(tmp_path / "issue_responses.parquet")
    pages.where(~late).write.parquet(target)

    job = scheduled.ScheduledLoad(spark, str(tmp_path))
    job.run_all()
    before, cursors = versions(job.table(scheduled.ISSUES)), set(job.final_cursors().collect())
    assert job.run_all() == []

    pages.where(late).write.mode("append").parquet(target)
    assert [r.run_id for r in job.run_all()] == [run]
    after = versions(job.table(scheduled.ISSUES))

    assert expected.keys() - before.keys()
    assert all(after[i] >= at for i, at in expected.items())
    assert all(after[i] >= at for i, at in before.items() if at is not None)
    assert set(job.final_cursors().collect()) == cursors
    assert job.run_all() == []
