"""Fetching paged REST collections into landing rows.

A collection is read page by page: ``per_page`` records per request, the
next page from the response's ``Link: <...>; rel="next"`` header, or, when
the server sends none, the next page number until an empty page.  Rate
limits (429, or 403 with an exhausted limit) and server errors (5xx) are retried
after the wait that the response asks for, else with growing pauses; other errors
end the fetch.  Every attempt becomes one landing row (status, body,
next link, times), so the landing area records exactly what the API said.

The fan-out runs on executors: a DataFrame of requests (one per repository,
or one per parent issue for a dependent collection) is spread over tasks and
each task fetches its requests with :func:`fetch_rows` inside
``mapInArrow``; the partition count caps concurrent requests.  The bearer
token is read on the executors from an environment variable named in the
options, is sent only to the API's own host, and never appears in a plan.

The HTTP call is a parameter (``transport``), so the same code runs against
a recorded or fake server in tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from email.utils import parsedate_to_datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, InputPartition

from pagetide.functions.timestamps import format_iso_compact
from pagetide.sources import exchanges

# (url, headers) -> (status, response headers, body text)
Transport = Callable[[str, dict[str, str]], tuple[int, dict[str, str], str | None]]

RETRY_STATUSES = (429, 500, 502, 503, 504)

LANDING_SCHEMA = (
    "response_id bigint, fetch_id bigint, request_key string, page int, request_path string, status int, "
    "fetched_at timestamp, landed_at timestamp, next_url string, body string"
)

_NEXT = re.compile(r'<([^>]+)>\s*;\s*rel="?next"?')


def urllib_transport(timeout: float = 30.0) -> Transport:
    """HTTP GET with the standard library."""

    def get(url: str, headers: dict[str, str]) -> tuple[int, dict[str, str], str | None]:
        request = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, dict(response.headers), response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", "replace") if err.fp else None
            return err.code, dict(err.headers or {}), body

    return get


@dataclass
class Endpoint:
    """One paged request sequence: base URL, path, query parameters."""

    base_url: str
    path: str
    params: dict[str, str] = field(default_factory=dict)
    per_page: int = 100

    def url(self, page: int) -> str:
        query = {**self.params, "per_page": str(self.per_page), "page": str(page)}
        return f"{self.base_url.rstrip('/')}/{self.path.lstrip('/')}?{urllib.parse.urlencode(query, safe=':+')}"


def _headers_for(url: str, base_url: str, token: str | None) -> dict[str, str]:
    headers = {"Accept": "application/json", "User-Agent": "pagetide"}
    if token and urllib.parse.urlsplit(url).netloc == urllib.parse.urlsplit(base_url).netloc:
        headers["Authorization"] = f"Bearer {token}"
    return headers


def next_link(headers: dict[str, str]) -> str | None:
    link = next((v for k, v in headers.items() if k.lower() == "link"), None)
    if not link:
        return None
    match = _NEXT.search(link)
    return match.group(1) if match else None


def _is_empty_page(body: str | None) -> bool:
    try:
        return json.loads(body) == []
    except (TypeError, ValueError):
        return False


def _is_page(body: str | None) -> bool:
    try:
        return isinstance(json.loads(body), list)
    except (TypeError, ValueError):
        return False


def _header(headers: dict[str, str], name: str) -> str | None:
    return next((v for k, v in headers.items() if k.lower() == name), None)


def retry_wait(status: int, headers: dict[str, str], pause: float, now: float | None = None) -> float | None:
    """Seconds to wait before another attempt; null if the status is final.

    A server asks for a wait in seconds or until a date, or, when its limit is used up, until the limit is reset.
    """
    asked = (_header(headers, "retry-after") or "").strip()
    exhausted = _header(headers, "x-ratelimit-remaining") == "0"
    if status not in RETRY_STATUSES and not (status == 403 and (asked or exhausted)):
        return None
    now = time.time() if now is None else now
    if asked.isdigit():
        return max(pause, float(asked))
    reset = (_header(headers, "x-ratelimit-reset") or "").strip()
    try:
        until = parsedate_to_datetime(asked).timestamp() if asked else float(reset) if exhausted else now
    except ValueError:
        until = now
    return max(pause, until - now)


def fetch_rows(
    endpoint: Endpoint,
    transport: Transport,
    token: str | None = None,
    max_retries: int = 3,
    backoff: float = 1.0,
    sleep: Callable[[float], None] = time.sleep,
    fetch_id: int | None = None,
    first_url: str | None = None,
    max_pages: int | None = None,
) -> Iterator[dict]:
    """Fetch every page of ``endpoint``; yield one landing row per attempt.

    ``first_url`` continues a listing in its middle; ``max_pages`` ends it early.
    """
    fetch_id = fetch_id if fetch_id is not None else uuid.uuid4().int >> 65
    page, url = 1, endpoint.url(1)
    if first_url:
        number = urllib.parse.parse_qs(urllib.parse.urlsplit(first_url).query).get("page", [""])[-1]
        page, url = int(number) if number.isdigit() else 1, first_url
    base_path = urllib.parse.urlsplit(endpoint.base_url).path.rstrip("/")
    seen: set[str] = set()
    links = False  # whether this server sends Link headers, whose absence then marks the last page
    while url and url not in seen and (max_pages is None or len(seen) < max_pages):
        seen.add(url)
        for attempt in range(max_retries + 1):
            fetched = time.time()
            status, headers, body = transport(url, _headers_for(url, endpoint.base_url, token))
            follow = next_link(headers) if status == 200 else None
            parts = urllib.parse.urlsplit(url)
            path = parts.path[len(base_path):] if parts.path.startswith(base_path) else parts.path
            yield {
                "response_id": uuid.uuid4().int >> 65,
                "fetch_id": fetch_id,
                "page": page,
                "request_path": path + (f"?{parts.query}" if parts.query else ""),
                "status": status,
                "fetched_at": fetched,
                "landed_at": time.time(),
                "next_url": follow,
                "body": body,
                "attempt": attempt + 1,
                "request_url": url,
                "headers": headers,
            }
            pause = backoff * 2**attempt
            # A page that was cut off on its way is asked for again.
            wait = pause if status == 200 and not _is_page(body) else retry_wait(status, headers, pause)
            if wait is None or attempt == max_retries:
                break
            sleep(wait)
        if status != 200:
            return
        links = links or _header(headers, "link") is not None
        if follow:
            url = follow
        elif links or _is_empty_page(body) or not _is_page(body):
            return
        else:
            url = endpoint.url(page + 1)
        page += 1


def _micros(seconds: float) -> int:
    return int(seconds * 1_000_000)


def _to_arrow(rows: list[dict], key: str) -> pa.RecordBatch:
    micros = _micros
    return pa.RecordBatch.from_pydict(
        {
            "response_id": [r["response_id"] for r in rows],
            "fetch_id": [r["fetch_id"] for r in rows],
            "request_key": [key] * len(rows),
            "page": [r["page"] for r in rows],
            "request_path": [r["request_path"] for r in rows],
            "status": [r["status"] for r in rows],
            "fetched_at": pa.array([micros(r["fetched_at"]) for r in rows], pa.timestamp("us", tz="UTC")),
            "landed_at": pa.array([micros(r["landed_at"]) for r in rows], pa.timestamp("us", tz="UTC")),
            "next_url": [r["next_url"] for r in rows],
            "body": [r["body"] for r in rows],
        },
        schema=pa.schema(
            [
                ("response_id", pa.int64()), ("fetch_id", pa.int64()), ("request_key", pa.string()),
                ("page", pa.int32()), ("request_path", pa.string()), ("status", pa.int32()),
                ("fetched_at", pa.timestamp("us", tz="UTC")), ("landed_at", pa.timestamp("us", tz="UTC")),
                ("next_url", pa.string()), ("body", pa.string()),
            ]
        ),
    )


def fetch_requests(
    requests: DataFrame,
    token_env: str | None = None,
    per_page: int = 100,
    partitions: int | None = None,
    transport_factory: Callable[[], Transport] = urllib_transport,
) -> DataFrame:
    """Fetch every request of a DataFrame on the executors; landing rows out.

    ``requests`` has columns ``request_key``, ``base_url``, ``path`` and
    ``params`` (map of query parameters).  Requests are deduplicated and
    spread over ``partitions`` tasks before any call is made.
    """
    distinct = requests.select("request_key", "base_url", "path", "params").dropDuplicates(["request_key"])
    if partitions:
        distinct = distinct.repartition(partitions, "request_key")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = os.environ.get(token_env) if token_env else None
        transport = transport_factory()
        for batch in batches:
            for req in batch.to_pylist():
                endpoint = Endpoint(req["base_url"], req["path"], dict(req["params"] or {}), per_page)
                for row in fetch_rows(endpoint, transport, token):
                    yield _to_arrow([row], req["request_key"])

    return distinct.mapInArrow(fetch, LANDING_SCHEMA)


def live(
    base_url: str,
    token_env: str | None = None,
    transport_factory: Callable[[], Transport] = urllib_transport,
    partitions: int | None = None,
    pages: int = 50,
    **retries,
) -> exchanges.Api:
    """The API at ``base_url``, asked by the executors.

    A task follows a listing for up to ``pages`` pages; the rest is asked for once those have
    landed, so a lost executor costs no more than that.  The token, read from the environment
    variable ``token_env`` on the executors, is sent to the host of ``base_url`` only.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token, transport = os.environ.get(token_env) if token_env else None, transport_factory()
        for batch in batches:
            for asked in batch.to_pylist():
                parts = urllib.parse.urlsplit(asked["request_url"])
                params = {k: v for k, v in urllib.parse.parse_qsl(parts.query) if k not in ("page", "per_page")}
                size = int(urllib.parse.parse_qs(parts.query).get("per_page", ["100"])[-1])
                root = urllib.parse.urlsplit(base_url)
                endpoint = Endpoint(f"{root.scheme}://{root.netloc}", parts.path, params, size)
                for row in fetch_rows(endpoint, transport, token, first_url=asked["request_url"], max_pages=pages, **retries):
                    yield _exchange(asked, row)

    def answer(requests: DataFrame) -> DataFrame:
        spread = requests.repartition(partitions, "request_url") if partitions else requests
        return spread.mapInArrow(fetch, exchanges.SCHEMA)

    return answer


def _exchange(asked: dict, row: dict) -> pa.RecordBatch:
    headers = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
    values = {
        "exchange_id": (row["response_id"], pa.int64()),
        "repo_id": (asked["repo_id"], pa.int64()),
        "resource": (asked["resource"], pa.string()),
        "fetch_id": (row["fetch_id"], pa.int64()),
        "parent_number": (asked["parent_number"], pa.int64()),
        "attempt": (row["attempt"], pa.int32()),
        "request_url": (row["request_url"], pa.string()),
        "requested_at": (_micros(row["fetched_at"]), pa.timestamp("us", tz="UTC")),
        "status": (row["status"], pa.int32()),
        "headers": ([{"name": k, "value": v} for k, v in row["headers"].items()], headers),
        "body": (row["body"], pa.string()),
    }
    return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in values.values()], list(values))


def issue_requests(repositories: DataFrame, cursors: DataFrame, start: Column) -> DataFrame:
    """One issues request per repository: open issues since its cursor (without one: since ``start``), newest first."""
    since = format_iso_compact(F.coalesce(F.col("cursor"), start))
    joined = repositories.join(cursors.select("repo_id", "cursor"), "repo_id", "left")
    params = F.create_map(
        F.lit("state"), F.lit("open"), F.lit("sort"), F.lit("updated"), F.lit("direction"), F.lit("desc"),
        F.lit("since"), since,
    )
    return joined.select(
        F.col("repo_id").cast("string").alias("request_key"),
        F.regexp_extract("api_url", r"^(https?://[^/]+)", 1).alias("base_url"),
        F.concat(F.regexp_replace("api_url", r"^https?://[^/]+", ""), F.lit("/issues")).alias("path"),
        params.alias("params"),
    )


def comment_requests(parents: DataFrame, repositories: DataFrame) -> DataFrame:
    """One comments request per parent issue (``issues/{number}/comments``)."""
    joined = parents.select("repo_id", "number").distinct().join(repositories.select("repo_id", "api_url"), "repo_id")
    return joined.select(
        F.concat_ws(":", F.col("repo_id").cast("string"), F.col("number").cast("string")).alias("request_key"),
        F.regexp_extract("api_url", r"^(https?://[^/]+)", 1).alias("base_url"),
        F.concat(
            F.regexp_replace("api_url", r"^https?://[^/]+", ""), F.lit("/issues/"), F.col("number").cast("string"),
            F.lit("/comments"),
        ).alias("path"),
        F.create_map().cast("map<string,string>").alias("params"),
    )


def replay_transport(root: str) -> Transport:
    """Serve recorded pages from files: ``<root>/<path>/page-<n>.json``.

    For offline runs and tests.  A missing file is an empty page.
    """

    def get(url: str, headers: dict[str, str]) -> tuple[int, dict[str, str], str | None]:
        parts = urllib.parse.urlsplit(url)
        page = urllib.parse.parse_qs(parts.query).get("page", ["1"])[-1]
        path = os.path.join(root, parts.path.strip("/"), f"page-{page}.json")
        if not os.path.exists(path):
            return 200, {}, "[]"
        with open(path, encoding="utf-8") as handle:
            return 200, {}, handle.read()

    return get


class RestDataSource(DataSource):
    """``spark.read.format("rest")``: landing rows of paged REST collections.

    Options: ``base_url``; ``paths`` (comma-separated endpoint paths, one
    input partition each); ``params`` (JSON object of query parameters);
    ``per_page`` (default 100); ``token_env`` (environment variable holding
    the bearer token, read on the executors); ``replay_dir`` (serve recorded
    pages from files instead of HTTP).
    """

    @classmethod
    def name(cls) -> str:
        return "rest"

    def schema(self) -> str:
        return LANDING_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RestReader(self.options)


class RestPartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class RestReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def partitions(self) -> list[RestPartition]:
        paths = [p.strip() for p in self.options.get("paths", "").split(",") if p.strip()]
        return [RestPartition(p) for p in paths]

    def read(self, partition: RestPartition):
        opts = self.options
        endpoint = Endpoint(
            opts["base_url"], partition.path, json.loads(opts.get("params", "{}")), int(opts.get("per_page", "100"))
        )
        transport = replay_transport(opts["replay_dir"]) if opts.get("replay_dir") else urllib_transport()
        token = os.environ.get(opts["token_env"]) if opts.get("token_env") else None
        for row in fetch_rows(endpoint, transport, token, sleep=time.sleep):
            yield (
                row["response_id"], row["fetch_id"], partition.path, row["page"], row["request_path"], row["status"],
                dt.datetime.fromtimestamp(row["fetched_at"], dt.timezone.utc),
                dt.datetime.fromtimestamp(row["landed_at"], dt.timezone.utc),
                row["next_url"], row["body"],
            )


class RestRecords(DataSource):
    """``spark.read.format("rest_records")``: the records of paged collections, as a table to query.

    The reader's schema names the wanted fields, nested ones joined by '__'; ``path`` is the
    collection that a record came from.  Options are those of ``rest``.  Filters that the API
    knows are sent along, so that only matching records are transferred: ``state = ...`` and
    ``updated_at >= ...`` (parameter ``since``).  Spark applies all filters again.
    """

    @classmethod
    def name(cls) -> str:
        return "rest_records"

    def schema(self) -> str:
        return "path string, id bigint, number bigint, state string, title string, updated_at timestamp, comments bigint"

    def reader(self, schema) -> DataSourceReader:
        return RecordReader(self.options, schema, self.transport)

    def transport(self) -> Transport:
        return replay_transport(self.options["replay_dir"]) if self.options.get("replay_dir") else urllib_transport()


class RecordReader(RestReader):
    def __init__(self, options: dict[str, str], schema: T.StructType, transport: Callable[[], Transport]):
        super().__init__(options)
        self.fields = [(f.name, f.dataType) for f in schema.fields]
        self.transport = transport
        self.pushed: dict[str, str] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for given in filters:
            if isinstance(given, EqualTo) and given.attribute == ("state",):
                self.pushed["state"] = given.value
            elif isinstance(given, (GreaterThanOrEqual, GreaterThan)) and given.attribute == ("updated_at",):
                since = given.value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
                self.pushed["since"] = max(since, self.pushed.get("since", since))
            yield given  # the API's answer is checked again

    def read(self, partition: RestPartition):
        opts = self.options
        # Without a filter on it, records of every state are wanted.
        params = {"state": "all", **json.loads(opts.get("params", "{}")), **self.pushed}
        endpoint = Endpoint(opts["base_url"], partition.path, params, int(opts.get("per_page", "100")))
        token = os.environ.get(opts["token_env"]) if opts.get("token_env") else None
        row = None
        for row in fetch_rows(endpoint, self.transport(), token):
            if row["status"] == 200 and _is_page(row["body"]):
                for record in json.loads(row["body"]):
                    yield tuple(partition.path if name == "path" else _field(record, name, kind) for name, kind in self.fields)
        if row and not (row["status"] == 200 and _is_page(row["body"])):
            raise OSError(f"{row['request_url']} was not answered (status {row['status']}); the table would lack records")


def _field(record: object, name: str, kind: T.DataType) -> object:
    """A field's value if it has the wanted type, else null."""
    for key in name.split("__"):
        record = record.get(key) if isinstance(record, dict) else None
    if isinstance(kind, T.TimestampType):
        try:
            moment = dt.datetime.fromisoformat(record) if isinstance(record, str) else None
        except ValueError:
            return None
        return moment if moment and moment.tzinfo else None
    if isinstance(kind, T.StringType):
        return record if record is None or isinstance(record, str) else json.dumps(record)
    wanted = {T.BooleanType: bool, T.LongType: int, T.IntegerType: int}.get(type(kind), (int, float))
    return record if isinstance(record, wanted) and isinstance(record, bool) == (wanted is bool) else None


def register(spark) -> None:
    """Make ``spark.read.format("rest")`` and ``"rest_records"`` available in this session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(RestRecords)
    spark.dataSource.register(RestDataSource)
