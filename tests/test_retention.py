"""Contributor retention against following every person through all months."""

import os
from collections import defaultdict

import duckdb
import pytest

from pagetide.plans import models
from tests.compare import normalize


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contributors_by_month_of_first_activity(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")

    def rows(table, columns):
        return con.execute(f"SELECT {columns}, user__id, user__type, created_at::TIMESTAMPTZ::DATE FROM '{folder}/{table}.parquet'").fetchall()

    months, home = defaultdict(set), {}
    for i, url, user, kind, day in rows("issue_store", "id, repository_url"):
        home[i] = url
        if url is not None and kind != "Bot":
            months[url, user].add(day.replace(day=1))
    for i, user, kind, day in rows("comment_store", "_issues_id"):
        if home.get(i) is not None and kind != "Bot":
            months[home[i], user].add(day.replace(day=1))
    active, size = defaultdict(int), defaultdict(int)
    for (url, _), seen in months.items():
        size[url, min(seen)] += 1
        for month in seen:
            active[url, min(seen), month] += 1
    expected = [(*key, n, size[key[:2]]) for key, n in active.items()]
    assert normalize(models.contributor_retention(spark, folder).collect()) == normalize(expected)
    assert any(cohort != month for _, cohort, month in active)
