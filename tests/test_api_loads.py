"""Loads from a recorded API session against plain Python, and from a made-up API that fails for a while."""

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from urllib.parse import parse_qs, urlsplit

import duckdb
import pytest

from pagetide.functions.timestamps import ISO_DATETIME
from pagetide.plans import api_loads
from pagetide.sources import exchanges, rest
from pagetide.sources.spec import FORGE, Resource, Source, first_requests
from tests.compare import normalize

UTC = dt.timezone.utc
START = dt.datetime(2026, 11, 30, tzinfo=UTC)


def instant(text):
    if isinstance(text, str) and re.match(ISO_DATETIME, text):
        try:
            return dt.datetime.fromisoformat(text).astimezone(UTC)
        except ValueError:
            pass
    return None


class Session:
    """Everything the recording says, by going through its rows."""

    def __init__(self, folder):
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        self.rows = lambda sql: con.execute(re.sub(r"\{(\w+)\}", rf"'{folder}/\1.parquet'", sql)).fetchall()
        self.asked, self.failed, self.answer = defaultdict(set), Counter(), {}
        for exchange, repo, resource, fetch, parent, attempt, url, status, body in self.rows(
            "SELECT exchange_id, repo_id, resource, fetch_id, parent_number, attempt, request_url, status, body FROM {api_exchanges}"
        ):
            self.asked[resource, repo].add((fetch, url))
            self.failed[resource, repo] += status != 200
            try:
                page = json.loads(body) if status == 200 else None
            except (TypeError, ValueError):
                page = None
            if isinstance(page, list):
                found = (attempt, exchange, resource, repo, parent, page)
                self.answer[fetch, url] = min(self.answer.get((fetch, url), found), found, key=lambda a: a[:2])

    def records(self, resource, dated=True):
        """One record per id: (repo_id, parent_number, record)."""
        newest = {}
        for _, exchange, name, repo, parent, page in self.answer.values():
            for pos, record in enumerate(page if name == resource else []):
                at = instant(record.get("updated_at"))
                if type(record.get("id")) is int and (at or not dated):
                    order = (at, exchange, pos) if dated else (exchange, pos)
                    newest[record["id"]] = max(newest.get(record["id"], ((START - dt.timedelta(days=99999),),) if dated else ((-1,),)), (order, repo, parent, record), key=lambda r: r[0])
        return {key: found[1:] for key, found in newest.items()}

    def tables(self):
        issues = self.records("issues")
        stored = {i: (i, None, at, body) for i, at, body in self.rows("SELECT id, updated_at, body FROM {issue_store}")}
        stored |= {i: (i, None, instant(r["updated_at"]), r.get("body")) for i, (_, _, r) in issues.items()}
        parents = defaultdict(set)
        for i, (repo, _, r) in issues.items():
            parents[repo, r["number"]].add(i)
        comments = {i: (i, p, at, body) for i, p, at, body in self.rows("SELECT id, _issues_id, updated_at, body FROM {comment_store}")}
        for i, (repo, number, r) in self.records("issue_comments").items():
            for parent in parents[repo, number]:
                comments[i] = (i, parent, instant(r["updated_at"]), r.get("body"))
        return [("issues", *r) for r in stored.values()] + [("issue_comments", *r) for r in comments.values()]


@pytest.fixture(params=["sf0.01", "odd"], scope="module")
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    return normalize(map(tuple, df.collect()))


def test_fetched_increment_is_merged(spark, folder):
    assert rows(api_loads.fetch_and_load(spark, folder)) == normalize(Session(folder).tables())


def test_completeness_holds_cursors(spark, folder):
    session = Session(folder)
    saved = {}
    for repo, value, at in session.rows("SELECT repo_id, last_value, saved_at FROM {sync_cursors} ORDER BY saved_at"):
        saved[repo] = instant(value) or START
    issues = defaultdict(list)
    for _, _, name, repo, _, page in session.answer.values():
        for r in page if name == "issues" else []:
            if type(r.get("id")) is int and instant(r.get("updated_at")):
                issues[repo].append(instant(r["updated_at"]))
    expected = []
    for repo in {repo for name, repo in session.asked if name != "pulls"}:
        asked = session.asked["issues", repo] | session.asked["issue_comments", repo]
        open_ = len([r for r in asked if r not in session.answer])
        before = saved.get(repo, START)
        after = before if open_ else max([before, *issues[repo]])
        expected.append((repo, len(asked), session.failed["issues", repo] + session.failed["issue_comments", repo], open_, not open_, before, after))
    assert rows(api_loads.fetch_completeness(spark, folder)) == normalize(expected)


def get(record, *keys):
    for key in keys:
        record = record.get(key) if isinstance(record, dict) else None
    return record


def test_pulls_and_the_issues_they_close(spark, folder):
    session = Session(folder)
    pulls = session.records("pulls", dated=False)
    expected = [
        (i, r["number"], r["title"], get(r, "draft"), get(r, "user", "login"), get(r, "head", "ref"), get(r, "head", "repo", "full_name"),
         get(r, "base", "ref"), instant(r["updated_at"]))
        for i, (_, _, r) in pulls.items()
    ]
    assert rows(api_loads.load_pulls(spark, folder)) == normalize(expected)

    urls = dict(session.rows("SELECT repo_id, api_url FROM {repositories}"))
    issues = {}
    for i, url, number, state in session.rows("SELECT id, repository_url, number, state FROM {issue_store} ORDER BY id"):
        issues[url, number] = (i, state)
    word = re.compile(r"(\w*)(close|closes|closed|fix|fixes|fixed|resolve|resolves|resolved):?\s+#([0-9]+)", re.I)
    linked = {
        (i, int(m[3]), *issues.get((urls.get(repo), int(m[3])), (None, None)))
        for i, (repo, _, r) in pulls.items() for m in word.finditer(r.get("body") or "") if not m[1]
    }
    assert rows(api_loads.pulls_closing_issues(spark, folder)) == normalize(linked)


def test_attachments_and_previews(spark, folder):
    expected = []
    for i, (_, _, r) in Session(folder).records("issue_comments").items():
        for n, a in enumerate(r.get("attachments") or []):
            for m, p in enumerate(a.get("previews") or []) or [(None, {})]:
                expected.append((i, n, m, a["id"], a["name"], a["size"], p.get("width"), p.get("url")))
            if not a.get("previews"):
                expected.append((i, n, None, a["id"], a["name"], a["size"], None, None))
    assert rows(api_loads.comment_attachments(spark, folder)) == normalize(expected)


def test_model_in_storage(spark, folder):
    session = Session(folder)
    api_loads.fetch_and_load(spark, folder)
    urls = {i: url for i, url in session.rows("SELECT id, repository_url FROM {issue_store}")}
    states = dict(session.rows("SELECT id, state FROM {issue_store}"))
    for i, (_, _, r) in session.records("issues").items():
        urls[i], states[i] = r.get("repository_url"), r.get("state")
    names = dict(session.rows("SELECT api_url, full_name FROM {repositories}"))
    issues, comments = defaultdict(list), Counter()
    for table, i, parent, at, _ in session.tables():
        if table == "issues":
            issues[urls[i]].append((states[i], at if at.tzinfo else at.replace(tzinfo=UTC)))
        elif parent in urls:
            comments[urls[parent]] += 1
    expected = [
        (url, names.get(url), sum(s == "open" for s, _ in found), sum(s == "closed" for s, _ in found), max(at for _, at in found), comments[url])
        for url, found in issues.items()
    ]
    assert rows(api_loads.api_to_storage(spark, folder)) == normalize(expected)


class Forge:
    """A made-up API: listings of 250 records in pages of 100; one page fails until it is repaired."""

    def __init__(self, links, broken=""):
        self.links, self.broken = links, broken

    def __call__(self, url, headers):
        page = int(parse_qs(urlsplit(url).query)["page"][-1])
        if self.broken and self.broken in url:
            return 502, {}, None
        found = [{"id": n} for n in range(250)][(page - 1) * 100 : page * 100]
        follow = {"link": f'<{re.sub("page=[0-9]+$", f"page={page + 1}", url)}>; rel="next"'} if self.links and page < 3 else {}
        return 200, follow, json.dumps(found)


@pytest.mark.parametrize("links", [True, False])
@pytest.mark.parametrize("pages", [1, 2, 50])
def test_listings_are_followed_to_their_end_in_steps(spark, tmp_path, links, pages):
    owners = spark.createDataFrame([(1, "https://api.example.test/repos/a/b")], "repo_id bigint, api_url string")
    api = rest.live("https://api.example.test", transport_factory=lambda: Forge(links), pages=pages)
    landed = exchanges.fetch(first_requests(FORGE["pulls"], owners), api, str(tmp_path / "landed"))
    found = exchanges.elements(exchanges.answers(landed)).collect()
    assert sorted(json.loads(r.record)["id"] for r in found) == list(range(250))


def test_a_failing_page_leaves_its_repository_incomplete(spark, tmp_path):
    owners = spark.createDataFrame([(1, "https://api.example.test/repos/a/b"), (2, "https://api.example.test/repos/c/d")], "repo_id bigint, api_url string")
    api = rest.live("https://api.example.test", transport_factory=lambda: Forge(True, "c/d/pulls?per_page=100&page=2"), max_retries=1, backoff=0.0)
    landed = exchanges.fetch(first_requests(FORGE["pulls"], owners), api, str(tmp_path / "landed"))
    report = api_loads.completeness(landed, spark.createDataFrame([], "repo_id bigint, last_value string, saved_at timestamp"), START)
    assert {r.repo_id: tuple(r)[1:5] for r in report.collect()} == {1: (3, 0, 0, True), 2: (2, 2, 1, False)}


def test_waits_that_servers_ask_for():
    now = dt.datetime(2026, 12, 30, 6, 0, tzinfo=UTC).timestamp()
    assert rest.retry_wait(429, {"Retry-After": "Wed, 30 Dec 2026 06:00:40 GMT"}, 1.0, now) == 40
    assert rest.retry_wait(403, {"x-ratelimit-remaining": "0", "x-ratelimit-reset": str(int(now) + 90)}, 1.0, now) == 90
    assert rest.retry_wait(503, {"Retry-After": "soon"}, 3.0, now) == 3


def test_a_resource_takes_what_it_lacks_from_the_source():
    source = Source(("pulls", Resource("issues", per_page=30)), key="number")
    assert source["pulls"] == Resource("pulls", name="pulls", key="number", per_page=100)
    assert source["issues"].per_page == 30
    with pytest.raises(KeyError):
        source["labels"]
