"""Queries without reference SQL, checked against brute-force versions or their error bounds."""

import json
import math
import os
import re
from collections import defaultdict

import duckdb
import pytest

from pagetide.plans import landing_reports, models

SCALES = ["sf0.01", "odd"]
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$")


def landed_bodies(folder, run_id=None):
    con = duckdb.connect()
    where = f"AND run_id = {run_id}" if run_id is not None else ""
    rows = con.execute(
        f"SELECT DISTINCT ON (response_id) response_id, run_id, body FROM read_parquet('{folder}/issue_responses.parquet') "
        f"WHERE status = 200 {where}"
    ).fetchall()
    return rows


def kinds_of(value, path, out):
    if value is None:
        return
    if isinstance(value, dict):
        if path:
            out[path].add("container")
        for k, v in value.items():
            kinds_of(v, f"{path}.{k}" if path else k, out)
    elif isinstance(value, list):
        if path:
            out[path].add("container")
        for v in value:
            kinds_of(v, f"{path}[]", out)
    elif isinstance(value, bool):
        out[path].add("boolean")
    elif isinstance(value, int):
        out[path].add("int")
    elif isinstance(value, float):
        out[path].add("frac")
    else:
        m = ISO.match(value)
        ok = bool(m) and int(m.group(1)) < 24 and int(m.group(2)) < 60 and int(m.group(3)) < 60
        out[path].add("ts" if ok else "text")


def brute_force_types(bodies):
    out = defaultdict(set)
    for _, _, body in bodies:
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        if not isinstance(doc, list):
            continue
        for element in doc:
            kinds_of(element, "", out)
    result = {}
    for path, ks in out.items():
        scalars = ks - {"container"}
        if not scalars:
            continue
        if "container" in ks:
            result[path] = "string"
        elif scalars == {"boolean"}:
            result[path] = "boolean"
        elif scalars == {"int"}:
            result[path] = "bigint"
        elif scalars <= {"int", "frac"}:
            result[path] = "double"
        elif scalars == {"ts"}:
            result[path] = "timestamp"
        else:
            result[path] = "string"
    return result


def walk_chain(pages):
    """pages: {page: (has_ok, has_next, next_page)}"""
    visited, page, followed = set(), 1, 0
    while page in pages and page not in visited and pages[page][0]:
        visited.add(page)
        followed += 1
        has_ok, has_next, nxt = pages[page]
        if not has_next:
            return followed, True
        if nxt is None:
            return followed, False
        page = nxt
    return followed, False


@pytest.mark.parametrize("scale", SCALES)
def test_page_chain_matches_brute_force(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT ON (response_id) fetch_id, page, status, fetched_at, response_id, next_url "
        f"FROM read_parquet('{folder}/issue_responses.parquet')"
    ).fetchall()
    by_fetch = defaultdict(list)
    for r in rows:
        by_fetch[r[0]].append(r)
    expected = {}
    for fetch, rs in by_fetch.items():
        pages = {}
        for page in {r[1] for r in rs}:
            ok = sorted([r for r in rs if r[1] == page and r[2] == 200], key=lambda r: (r[3], r[4]))
            if ok:
                nxt_url = ok[-1][5]
                m = re.search(r"[?&]page=([0-9]+)", nxt_url or "")
                pages[page] = (True, nxt_url is not None, int(m.group(1)) if m else None)
        followed, complete = walk_chain(pages)
        expected[fetch] = (followed, complete, max(r[1] for r in rs))
    got = {r["fetch_id"]: (r["pages_followed"], r["complete"], r["max_page"])
           for r in landing_reports.page_chain_check(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_time_to_close_quantiles_within_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT repository_url, (epoch(closed_at) - epoch(created_at)) / 3600.0 FROM read_parquet('{folder}/issue_store.parquet') "
        "WHERE closed_at IS NOT NULL"
    ).fetchall()
    values = defaultdict(list)
    for repo, h in rows:
        values[repo].append(h)

    def exact(vs, q):
        vs = sorted(vs)
        k = max(1, math.ceil(q * len(vs) - 1e-9))
        return vs[min(k, len(vs)) - 1]

    got = models.time_to_close_quantiles(spark, folder).collect()
    assert {r["repository_url"] for r in got} == set(values)
    for r in got:
        vs = values[r["repository_url"]]
        assert r["n"] == len(vs)
        for p, v in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"])):
            lo, hi = exact(vs, max(p - 0.01, 0.0)), exact(vs, min(p + 0.01, 1.0))
            assert lo - 1e-6 <= v <= hi + 1e-6


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_commenters_within_error(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    exact = dict(
        (repo, (n, d))
        for repo, n, d in con.execute(
            f"SELECT regexp_replace(issue_url, '/issues/[0-9]+$', ''), count(*), count(DISTINCT user__id) "
            f"FROM read_parquet('{folder}/comment_store.parquet') GROUP BY 1"
        ).fetchall()
    )
    got = models.approx_distinct_commenters(spark, folder).collect()
    assert {r["repository_url"] for r in got} == set(exact)
    for r in got:
        n, d = exact[r["repository_url"]]
        assert r["comments"] == n
        if d < 100:
            assert r["commenters"] == d
        else:
            assert abs(r["commenters"] - d) <= 0.05 * d


def test_models_build_in_dependency_order(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    report = {r["model"]: (r["position"], r["rows"]) for r in models.build_models(spark, folder).collect()}
    assert set(report) == set(models.DEFAULT_MODELS)
    assert report["repo_activity"][0] > report["repo_issue_summary"][0]
    assert report["repo_activity"][0] > report["bot_comment_share"][0]
    assert spark.table(f"{models.MODEL_NAMESPACE}.repo_activity").count() == report["repo_activity"][1]
    with pytest.raises(ValueError):
        models.dependency_order({"a": "SELECT * FROM b", "b": "SELECT * FROM a"})
