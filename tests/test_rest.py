"""Fetching paged collections through a fake transport (no network).

All pages, tokens and hosts below are made up for the tests.
"""

import json
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.sources import records, rest
from pagetide.sources.rest import Endpoint, fetch_rows


class FakeApi:
    """Serves a list of records in pages; made-up data."""

    def __init__(self, records_, per_page=100, fail_first=0, link_host=None):
        self.records = records_
        self.per_page = per_page
        self.fail_first = fail_first
        self.calls = []
        self.link_host = link_host

    def __call__(self, url, headers):
        self.calls.append((url, dict(headers)))
        if self.fail_first:
            self.fail_first -= 1
            return 429, {}, '{"message": "rate limited"}'
        from urllib.parse import parse_qs, urlsplit

        query = parse_qs(urlsplit(url).query)
        page = int(query.get("page", ["1"])[0])
        chunk = self.records[(page - 1) * self.per_page : page * self.per_page]
        headers_out = {}
        if self.link_host and page * self.per_page < len(self.records):
            headers_out["Link"] = f'<https://{self.link_host}/repos/a/b/issues?page={page + 1}&per_page=100>; rel="next"'
        return 200, headers_out, json.dumps(chunk)


def made_up_issues(n):
    return [{"id": i, "number": i + 1, "state": "open", "updated_at": "2026-10-01T00:00:00Z"} for i in range(n)]


def collect(endpoint, api, **kw):
    rows = list(fetch_rows(endpoint, api, sleep=lambda s: None, **kw))
    ids = [r["id"] for row in rows if row["status"] == 200 for r in json.loads(row["body"])]
    return rows, ids


def test_every_record_once_for_0_100_101():
    for n in (0, 100, 101, 250):
        api = FakeApi(made_up_issues(n))
        rows, ids = collect(Endpoint("https://api.example.test", "/repos/a/b/issues", {"state": "open"}), api)
        assert sorted(ids) == list(range(n))
        assert all(r["status"] == 200 for r in rows)


def test_rate_limit_is_retried_once_without_duplicates():
    api = FakeApi(made_up_issues(5), fail_first=1)
    rows, ids = collect(Endpoint("https://api.example.test", "/repos/a/b/issues"), api)
    # Without Link headers only an empty page says that there are no more.
    assert [r["status"] for r in rows] == [429, 200, 200]
    assert rows[0]["page"] == rows[1]["page"] == 1
    assert sorted(ids) == list(range(5))


def test_pages_shorter_than_asked_for_do_not_end_a_fetch():
    rows, ids = collect(Endpoint("https://api.example.test", "/repos/a/b/issues"), FakeApi(made_up_issues(120), per_page=50))
    assert sorted(ids) == list(range(120)) and [r["page"] for r in rows] == [1, 2, 3, 4]


def test_exhausted_limits_are_retried_after_the_wait_asked_for():
    assert rest.retry_wait(403, {"Retry-After": "30"}, 1.0) == 30
    assert rest.retry_wait(403, {"x-ratelimit-remaining": "0"}, 2.0) == 2
    assert rest.retry_wait(429, {"retry-after": "7"}, 1.0) == 7
    assert rest.retry_wait(502, {}, 4.0) == 4
    assert rest.retry_wait(403, {"X-RateLimit-Remaining": "12"}, 1.0) is None
    assert rest.retry_wait(200, {}, 1.0) is None


def test_request_parameters_and_token_scope():
    api = FakeApi(made_up_issues(150), link_host="elsewhere.example.test")
    endpoint = Endpoint(
        "https://api.example.test", "/repos/a/b/issues",
        {"state": "open", "since": "2026-09-01T00:00:00Z", "sort": "updated", "direction": "desc"},
    )
    rows, ids = collect(endpoint, api, token="made-up-token")
    first_url, first_headers = api.calls[0]
    assert "since=2026-09-01T00:00:00Z" in first_url and "per_page=100" in first_url and "page=1" in first_url
    assert first_headers["Authorization"] == "Bearer made-up-token"
    second_url, second_headers = api.calls[1]
    assert "elsewhere.example.test" in second_url
    assert "Authorization" not in second_headers
    assert rows[0]["next_url"].startswith("https://elsewhere.example.test")


def test_fetch_requests_on_executors_lands_parseable_pages(spark):
    repos = spark.createDataFrame(
        [(1, "https://api.example.test/repos/a/b")], "repo_id bigint, api_url string"
    )
    cursors = spark.createDataFrame([(1, None)], "repo_id bigint, cursor timestamp")
    requests = rest.issue_requests(repos, cursors, F.lit("2026-09-01 00:00:00").cast("timestamp"))
    assert requests.first()["params"]["since"] == "2026-09-01T00:00:00Z"
    landed = rest.fetch_requests(
        requests, transport_factory=lambda: FakeApi(made_up_issues(120))
    )
    landed = landed.selectExpr("*", "CAST(request_key AS BIGINT) AS repo_id", "CAST(1 AS BIGINT) AS run_id")
    objs = records.issue_objects(landed).collect()
    assert sorted(o["id"] for o in objs) == list(range(120))
    assert {o["page"] for o in objs} == {1, 2}


def test_rest_data_source_reads_recorded_pages(spark, tmp_path):
    # Made-up recorded pages: 150 issues over two pages of one endpoint, none for the second.
    folder = tmp_path / "repos" / "a" / "b" / "issues"
    folder.mkdir(parents=True)
    issues = made_up_issues(150)
    (folder / "page-1.json").write_text(json.dumps(issues[:100]))
    (folder / "page-2.json").write_text(json.dumps(issues[100:]))
    rest.register(spark)
    landed = (
        spark.read.format("rest")
        .option("base_url", "https://api.example.test")
        .option("paths", "/repos/a/b/issues,/repos/c/d/issues")
        .option("params", json.dumps({"state": "open"}))
        .option("replay_dir", str(tmp_path))
        .load()
    )
    rows = landed.collect()
    assert sorted((r["request_key"], r["page"]) for r in rows) == [
        ("/repos/a/b/issues", 1), ("/repos/a/b/issues", 2), ("/repos/a/b/issues", 3), ("/repos/c/d/issues", 1)
    ]
    objs = records.issue_objects(landed.selectExpr("*", "CAST(1 AS BIGINT) AS run_id", "CAST(1 AS BIGINT) AS repo_id"))
    assert sorted(o["id"] for o in objs.collect()) == list(range(150))


class FilteringApi(rest.RestRecords):
    """A made-up API of 300 issues that knows ``state`` and ``since``; each record's title is the URL asked for."""

    @classmethod
    def name(cls):
        return "filtering_api"

    def transport(self):
        def get(url, headers):
            query = {k: v[-1] for k, v in parse_qs(urlsplit(url).query).items()}
            found = [
                {"id": i, "state": "open" if i % 3 else "closed", "comments": i % 2, "updated_at": f"2026-09-{1 + i % 30:02d}T00:00:00Z", "title": url}
                for i in range(300)
            ]
            found = [r for r in found if query["state"] in ("all", r["state"]) and r["updated_at"] >= query.get("since", "")]
            page = int(query["page"])
            return (502, {}, None) if "broken" in url else (200, {}, json.dumps(found[(page - 1) * 100 : page * 100]))

        return get


def test_filters_that_the_api_knows_become_parameters(spark):
    rest.register(spark)
    spark.dataSource.register(FilteringApi)
    table = spark.read.format("filtering_api").option("base_url", "https://api.example.test").option("paths", "/a/issues,/b/issues").load()
    assert table.count() == 600
    found = table.where("state = 'open' AND updated_at >= '2026-09-20' AND comments > 0").select("path", "id", "title").collect()
    wanted = [i for i in range(300) if i % 3 and i % 2 and i % 30 >= 19]
    assert sorted((r.path, r.id) for r in found) == [(p, i) for p in ("/a/issues", "/b/issues") for i in wanted]
    for row in found:
        query = parse_qs(urlsplit(row.title).query)
        assert query["state"] == ["open"] and query["since"] == ["2026-09-20T00:00:00Z"] and "comments" not in query


def test_a_table_that_lacks_pages_is_an_error():
    reader = FilteringApi({"base_url": "https://api.example.test", "paths": "/broken"}).reader(T.StructType())
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(rest.fetch_rows, "__defaults__", (None, 1, 0.0, *rest.fetch_rows.__defaults__[3:]))
        with pytest.raises(OSError, match="status 502"):
            list(reader.read(reader.partitions()[0]))


def test_fetch_plan_matches_the_first_landed_requests(spark, data_root):
    """Where the landed first run sent its cursor in UTC 'Z' form, the plan sends the same request."""
    import os

    from pagetide.plans import fetch
    from pagetide.sources import tables as source_tables

    folder = os.path.join(data_root, "sf0.01")
    plan = {r["repo_id"]: r["request_path"] for r in fetch.fetch_plan(spark, folder).collect()}
    landed = (
        source_tables.read(spark, folder, "issue_responses")
        .where((F.col("run_id") == 1790834400) & (F.col("page") == 1) & F.col("request_path").rlike("since=[^&]*Z&"))
        .select("repo_id", "request_path")
        .distinct()
        .collect()
    )
    assert landed
    for row in landed:
        assert plan[row["repo_id"]] == row["request_path"]
