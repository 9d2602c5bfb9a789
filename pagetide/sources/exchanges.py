"""A log of API exchanges: one row per attempt, with the request, the response's headers and its body.

A request is a URL asked for in one paged sequence (``fetch_id``).  It can take several attempts;
its answer is the first attempt with status 200 whose body is a JSON array.  A request without an
answer leaves its repository incomplete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.sources import landing
from pagetide.sources.spec import REQUEST_COLUMNS
from pagetide.workspace import join

SCHEMA = (
    "exchange_id bigint, repo_id bigint, resource string, fetch_id bigint, parent_number bigint, attempt int, "
    "request_url string, requested_at timestamp, status int, headers array<struct<name: string, value: string>>, body string"
)

# Most repeated requests sent to every task, at about 200 bytes each.
BROADCAST_LIMIT = 100_000

# Answers requests (resource, repo_id, parent_number, request_url) with rows of SCHEMA.  It may
# follow a listing to further pages by itself.
Api = Callable[[DataFrame], DataFrame]


def header(headers: Column, name: str) -> Column:
    """The value of a header, whatever its name's case; null if there is none."""
    return F.try_element_at(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(1))["value"]


def judged(exchanges: DataFrame) -> DataFrame:
    """Add ``n_records`` (null if the response is no page) and the ``next_url`` that a page links to."""
    link = header(F.col("headers"), "link")
    page = F.when(F.col("status") == 200, F.size(landing.elements_expr(F.col("body"))))
    follow = F.nullif(F.regexp_extract(link, r'<([^>]+)>\s*;\s*rel="?next"?', 1), F.lit(""))
    return exchanges.withColumns({
        "n_records": F.when(page >= 0, page), "next_url": F.when(page >= 0, follow), "linked": link.isNotNull()
    })


def answers(judged_exchanges: DataFrame) -> DataFrame:
    """The answer of each request that has one.

    Hardly any request has two usable responses.  Those are found in narrow rows first, so that no body is moved for them.
    """
    pages = judged_exchanges.where("n_records IS NOT NULL")
    request = ["fetch_id", "request_url"]
    first = pages.groupBy(*request).agg(F.min(F.struct("attempt", "exchange_id")).alias("_first"), F.count("*").alias("_n"))
    repeated = first.where("_n > 1").drop("_n")
    n = repeated.count()
    if not n:
        return pages
    kept = pages.join(F.broadcast(repeated) if n <= BROADCAST_LIMIT else repeated, request, "left")
    return kept.where("_first IS NULL OR _first.exchange_id = exchange_id").drop("_first").select(pages.columns)


def follow_ups(found: DataFrame, landed: DataFrame) -> DataFrame:
    """Requests that follow from the answers just found and have no response among all that landed.

    A page's link leads on.  Where a server sends no links at all, the next page number is asked until a page is empty.
    """
    pages = found.select(*REQUEST_COLUMNS, "fetch_id", "n_records", "next_url", "linked")
    servers = pages.groupBy("fetch_id").agg(F.max("linked").alias("links"))
    number = F.regexp_extract("request_url", r"[?&]page=(\d+)", 1).try_cast("bigint") + 1
    counted = F.regexp_replace(F.col("request_url"), F.lit(r"([?&]page=)\d+"), F.concat(F.lit("$1"), number.cast("string")))
    open_ended = ~F.col("links") & (F.col("n_records") > 0)
    following = pages.where("n_records IS NOT NULL").join(servers, "fetch_id").select(
        *REQUEST_COLUMNS[:-1], F.coalesce("next_url", F.when(open_ended, counted)).alias("request_url")
    )
    return following.where("request_url IS NOT NULL").distinct().join(landed.select("request_url"), "request_url", "left_anti").select(REQUEST_COLUMNS)


def fetch(requests: DataFrame, api: Api, folder: str) -> DataFrame:
    """Ask the requests, then those that follow from the answers, until none is open.

    Every response is written below ``folder`` before the next requests are derived from what
    was written, so no request is repeated when a later step reads the responses again.
    """
    spark = requests.sparkSession
    step = 0
    while True:
        found = judged(api(requests))
        written = join(folder, f"step-{step:05d}")
        found.write.parquet(written)
        landed = spark.read.schema(found.schema).parquet(join(folder, "step-*"))
        requests = follow_ups(spark.read.schema(found.schema).parquet(written), landed)
        if requests.isEmpty():
            return landed
        step += 1


def recorded(exchanges: DataFrame) -> Api:
    """An API that answers from a recorded log: with the whole listing in which a URL was asked.

    URLs that were never asked have no answer; the listing ends there.
    """

    def answer(requests: DataFrame) -> DataFrame:
        listings = exchanges.join(requests.select("request_url"), "request_url", "left_semi").select("fetch_id").distinct()
        return exchanges.join(listings, "fetch_id", "left_semi")

    return answer


def elements(answered: DataFrame) -> DataFrame:
    """Every record of the answers as JSON text (``record``) with its 0-based position (``pos``)."""
    keep = ["exchange_id", "repo_id", "parent_number"]
    return landing.explode_elements(answered, keep).withColumn("pos", F.col("pos").cast("int")).withColumnRenamed("elem", "record")


def as_landed(answered: DataFrame) -> DataFrame:
    """Answers in the form of landed responses."""
    return answered.select(
        F.col("exchange_id").alias("response_id"), "repo_id", "fetch_id", "parent_number",
        F.col("request_url").alias("request_path"), F.col("requested_at").alias("fetched_at"), "status", "body",
    )
