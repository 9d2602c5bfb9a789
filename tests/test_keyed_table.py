"""Merges into a keyed table: what it holds afterwards, and how little a merge writes."""

import os

import pytest

from pagetide.operators import keyed_table
from pagetide.operators.tables import ensure_namespace
from pagetide.plans import scheduled
from pagetide.workspace import join, new_folder


@pytest.fixture
def table(spark):
    ensure_namespace(spark, "keyed")
    folder = new_folder(spark, "keyed")
    made = keyed_table.KeyedTable(spark, f"keyed.t{folder[-12:]}", folder, "root")
    made.replace(spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")], "root int, name string"))
    return made


def held(table):
    return sorted(map(tuple, table.rows().collect()), key=str)


def test_the_last_merge_of_a_key_replaces_all_its_rows(spark, table, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGES_KEPT", 3)
    before = table.rows()
    table.merge(spark.createDataFrame([(1, "x"), (4, "y")], "root int, name string"))
    # Another object goes on with the same table; key 2 loses its rows and gets none.
    again = keyed_table.KeyedTable(spark, table.name, table.folder, "root")
    roots = spark.createDataFrame([(2,), (4,)], "root int")
    for _ in range(3):
        again.merge(spark.createDataFrame([(4, "z"), (4, "w")], "root int, name string"), roots)
        assert held(table) == [(1, "x"), (3, "d"), (4, "w"), (4, "z"), (None, "e")]
    assert before.count() == 5


def test_columns_widen_with_a_merge(spark, table):
    table.merge(spark.createDataFrame([(2**40, "x", 1.5)], "root bigint, name string, size double"))
    assert (2**40, "x", 1.5) in held(table) and (3, "d", None) in held(table)


def test_a_load_writes_only_the_rows_it_brings(spark, data_root):
    job = scheduled.ScheduledLoad(spark, os.path.join(data_root, "sf0.001"))
    job.initialize()
    load = job.run(job.landed_runs()[0])
    written = spark.read.option("recursiveFileLookup", True).parquet(join(job.folder, scheduled.COMMENTS))
    assert written.count() == load.child_batch.count() < load.before[scheduled.COMMENTS].count()
    sizes = {r.table_name: r.rows for r in job.table(scheduled.LOADS).collect()}
    assert sizes == {name: job.table(name).count() for name in (scheduled.ISSUES, scheduled.LABELS, scheduled.COMMENTS)}
