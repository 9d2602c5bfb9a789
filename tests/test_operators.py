"""Edge cases of the operators on small frames built here (all values made up)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pagetide.functions.timestamps import format_iso_compact, format_iso_micros, parse_iso
from pagetide.functions.urls import bind_template, int_param, query_param
from pagetide.operators import fields, incremental, merge, tables
from pagetide.sources import landing, records

UTC = dt.timezone.utc


def test_iso_parsing_rules(spark):
    df = spark.createDataFrame(
        [("2024-01-01T02:00:00+02:00",), ("2026-09-10T18:06:50.000000Z",), ("2024",), ("2026/10/01 25:61",),
         ("2026-10-01T25:00:00Z",), ("2026-10-01",), (None,)],
        "t string",
    )
    got = [r[0] for r in df.select(parse_iso(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 0, 0)
    assert got[1] == dt.datetime(2026, 9, 10, 18, 6, 50)
    assert got[2:] == [None] * 5


def test_iso_formats_round_trip(spark):
    df = spark.createDataFrame([("2026-09-10T18:06:50.250000Z",), ("2026-09-10T18:06:50Z",)], "t string")
    out = df.select(parse_iso(F.col("t")).alias("p")).select(
        format_iso_micros(F.col("p")).alias("micros"), format_iso_compact(F.col("p")).alias("compact"), "p"
    ).collect()
    assert out[0]["micros"] == "2026-09-10T18:06:50.250000Z" and out[0]["compact"] == "2026-09-10T18:06:50.250000Z"
    assert out[1]["micros"] == "2026-09-10T18:06:50.000000Z" and out[1]["compact"] == "2026-09-10T18:06:50Z"
    back = spark.createDataFrame([(r["micros"],) for r in out], "t string").select(parse_iso(F.col("t"))).collect()
    assert [b[0] for b in back] == [r["p"] for r in out]


def test_url_helpers(spark):
    df = spark.createDataFrame(
        [("/repos/a/b/issues?state=open&since=2026-09-29T10:29:42+02:00&page=2&page=3&per_page=x",)], "p string"
    )
    r = df.select(
        query_param(F.col("p"), "since").alias("since"), int_param(F.col("p"), "page").alias("page"),
        int_param(F.col("p"), "per_page").alias("per_page"), query_param(F.col("p"), "sort").alias("sort"),
    ).collect()[0]
    assert r["since"] == "2026-09-29T10:29:42+02:00" and r["page"] == 3 and r["per_page"] is None and r["sort"] is None
    path = spark.createDataFrame([(17,), (None,)], "n bigint").select(
        bind_template("issues/{number}/comments", number=F.col("n"))
    ).collect()
    assert [p[0] for p in path] == ["issues/17/comments", None]


def test_latest_per_key_tiebreaks(spark):
    ts = dt.datetime(2026, 10, 1)
    df = spark.createDataFrame(
        [(1, ts, ts, 10, 0, "a"), (1, ts, ts, 10, 1, "b"), (1, ts, ts, 9, 5, "c"), (2, ts, ts, 1, 0, "d")],
        "id bigint, updated_at timestamp, fetched_at timestamp, response_id bigint, pos int, v string",
    )
    got = {r["id"]: r["v"] for r in merge.latest_per_key(df, ["id"], ["updated_at", "fetched_at", "response_id", "pos"]).collect()}
    assert got == {1: "b", 2: "d"}


def test_upsert_replaces_whole_rows_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "x", "keep"), (2, "y", "old")], "id bigint, a string, b string")
    batch = spark.createDataFrame([(2, "z", None), (3, "w", "new")], "id bigint, a string, b string")
    once = merge.upsert(target, batch, ["id"])
    twice = merge.upsert(once, batch, ["id"])
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == [(1, "x", "keep"), (2, "z", None), (3, "w", "new")]
    assert sorted(tuple(r) for r in twice.collect()) == rows


def test_emptied_array_removes_child_rows(spark):
    children = spark.createDataFrame([(1, 0, "bug"), (1, 1, "ui"), (2, 0, "docs")], "_root_id bigint, _idx bigint, name string")
    new = spark.createDataFrame([], "_root_id bigint, _idx bigint, name string")
    roots = spark.createDataFrame([(1,)], "_root_id bigint")
    assert sorted(tuple(r) for r in merge.replace_children(children, new, roots).collect()) == [(2, 0, "docs")]


def test_summarize_counts_all_outcomes(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id bigint, t string")
    batch = spark.createDataFrame([(2, "b"), (3, None), (4, "d"), (1, "changed")], "id bigint, t string")
    got = {r["outcome"]: r["n"] for r in merge.summarize(target, batch, ["id"], ["t"]).collect()}
    assert got == {"inserted": 1, "updated": 1, "unchanged": 2, "kept": 0}


def test_reconcile_counts_repeats(spark):
    expected = spark.createDataFrame([(42,)], "value int")
    assert tuple(tables.reconcile(expected, expected).collect()[0]) == (1, 1, 0, 0)
    doubled = spark.createDataFrame([(42,), (42,)], "value int")
    assert tuple(tables.reconcile(expected, doubled).collect()[0]) == (1, 2, 0, 1)


def test_cursor_bound_is_inclusive_and_never_moves_back(spark):
    at = dt.datetime(2026, 10, 1, tzinfo=UTC)
    df = spark.createDataFrame([(1, dt.datetime(2026, 10, 1)), (2, dt.datetime(2026, 9, 30))], "id bigint, u timestamp")
    assert [r["id"] for r in incremental.since(df, "u", at).collect()] == [1]
    saved = spark.createDataFrame([(7, dt.datetime(2026, 12, 1)), (8, dt.datetime(2026, 1, 1))], "r bigint, saved timestamp")
    read = spark.createDataFrame([(7, dt.datetime(2026, 11, 1)), (8, dt.datetime(2026, 2, 1))], "r bigint, u timestamp")
    got = {r["r"]: r["cursor_value"] for r in incremental.high_watermark(read, ["r"], "u", saved, "saved").collect()}
    assert got == {7: dt.datetime(2026, 12, 1), 8: dt.datetime(2026, 2, 1)}


def made_up_responses(spark, bodies):
    rows = [
        (i + 1, 1, 5, 9, 1, "/repos/a/b/issues?state=open", status, dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 1), None, body)
        for i, (status, body) in enumerate(bodies)
    ]
    schema = ("response_id bigint, run_id bigint, repo_id bigint, fetch_id bigint, page int, request_path string, "
              "status int, fetched_at timestamp, landed_at timestamp, next_url string, body string")
    return spark.createDataFrame(rows, schema)


def test_pages_and_rejects(spark):
    # Made-up pages: a good one, an error, HTML, cut-off JSON, an object, an empty array.
    good = '[{"id": 1, "updated_at": "2026-10-01T00:00:00Z", "state": "open", "estimate": 7.0, "reactions": {"+1": 2}},' \
           ' {"id": null, "updated_at": "2026-10-01T00:00:00Z"}, {"id": 3, "updated_at": "2026/10/01 25:61"}, 5]'
    responses = made_up_responses(
        spark, [(200, good), (429, '{"message": "slow down"}'), (200, "<html></html>"), (200, '[{"id": 1'),
                (200, '{"id": 1}'), (200, "[]")],
    )
    reasons = {r["response_id"]: r["reason"] for r in landing.quarantine(responses, "t").collect()}
    assert reasons == {2: "http_error", 3: "invalid_json", 4: "invalid_json", 5: "invalid_json"}
    objs = records.issue_objects(responses).orderBy("pos").collect()
    assert [o["pos"] for o in objs] == [0, 1, 2, 3]
    assert [o["id"] for o in objs] == [1, None, 3, None]
    assert objs[0]["reactions__plus_1"] == 2
    assert objs[0]["estimate_raw"] == "7.0"
    assert [o["id"] for o in records.accepted(records.issue_objects(responses)).collect()] == [1]


def test_copies_of_a_response_count_once(spark):
    body = '[{"id": 1, "updated_at": "2026-10-01T00:00:00Z"}]'
    responses = made_up_responses(spark, [(200, body)])
    doubled = responses.unionByName(responses)
    assert landing.once(doubled).count() == 1
    assert records.issue_objects(landing.once(doubled)).count() == 1


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 5), st.integers(0, 3)), min_size=1, max_size=25),
    st.integers(1, 4),
)
def test_loading_in_slices_equals_loading_whole(spark, versions, cut):
    """Merging slices one after another (newest wins) equals merging everything at once."""
    base = dt.datetime(2026, 10, 1)
    rows = [(k, base + dt.timedelta(hours=h), i, p) for i, (k, h, p) in enumerate(versions)]
    df = spark.createDataFrame(rows, "id bigint, updated_at timestamp, response_id bigint, pos int")
    order = ["updated_at", "response_id", "pos"]
    whole = merge.latest_per_key(df, ["id"], order)
    first = merge.latest_per_key(df.where(F.col("response_id") < cut), ["id"], order)
    second = merge.latest_per_key(df.where(F.col("response_id") >= cut), ["id"], order)
    stepwise = merge.latest_per_key(first.unionByName(second), ["id"], order)
    assert sorted(tuple(r) for r in stepwise.collect()) == sorted(tuple(r) for r in whole.collect())


def test_buckets_follow_a_table_up_to_the_limit(spark):
    gb = 1 << 30
    assert [tables.buckets_for(size, 100_000) for size in (0, 1, gb // 8, gb, gb + 1, 9 * gb)] == [1, 1, 1, 8, 16, 128]
    assert tables.buckets_for(100_000 * gb, 100_000) == 65_536
    assert tables.bucket_count(spark.range(10)) == 1


def test_a_bucketed_snapshot_has_one_file_per_bucket(spark):
    from pagetide.operators import tables
    from pagetide.workspace import new_folder

    tables.ensure_namespace(spark, "layout")
    rows = spark.range(0, 1000, 1, 16).selectExpr("id", "id % 7 AS n")
    tables.replace_bucketed(spark, "layout.numbers", rows, new_folder(spark, "numbers"), "id", 4)
    stored = spark.table("layout.numbers")
    assert len(stored.inputFiles()) == 4
    assert sorted(map(tuple, stored.collect())) == [(i, i % 7) for i in range(1000)]
