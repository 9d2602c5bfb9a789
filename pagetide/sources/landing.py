"""Landed API responses: one row per HTTP response, body as raw text.

The landing area is append-only and at-least-once: a response can land twice
verbatim, fail with an HTTP error and be retried, or carry a body that is not
a JSON array (HTML error pages, cut-off JSON).  This module turns it into
usable pages and their array elements, and sets the rest aside with a reason.

Copies of one response share ``response_id``.  Bodies are large, so copies
are never removed by shuffling whole responses when it can be avoided:

* reports that need one row per response deduplicate a narrow projection
  (ids, status, sizes) with the body already reduced to what they need;
* record-level work parses every landed row and removes copies on the
  projected records by (response_id, pos), or lets a one-per-key reduction
  absorb them (copies are identical records);
* :func:`once`, which must keep whole rows, aggregates only the ids of
  repeated responses and joins them back with a broadcast whose size has
  been counted first, falling back to a shuffle past that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ISSUE_RESPONSES = "issue_responses"
COMMENT_RESPONSES = "comment_responses"

# Marker of a full listing (all states, no cursor) in a request path.
FULL_LISTING = "state=all"


# Largest number of repeated response ids joined back by broadcast (8 bytes each).
BROADCAST_ID_LIMIT = 2_000_000


def once(responses: DataFrame, key: str = "response_id") -> DataFrame:
    """Keep one row per response id (copies are identical rows), whole rows kept.

    Counts the repeated ids first (an id-only aggregate).  None: the input is
    returned as is.  Up to :data:`BROADCAST_ID_LIMIT`: rows with a repeated id
    are split off by a broadcast join and deduplicated alone, so the bodies of
    all other rows never move.  Beyond it: a plain deduplicating shuffle.
    """
    repeated = responses.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1").select(key)
    n = repeated.count()
    if n == 0:
        return responses
    if n > BROADCAST_ID_LIMIT:
        return responses.dropDuplicates([key])
    small = F.broadcast(repeated)
    single = responses.join(small, key, "left_anti")
    deduped = responses.join(small, key, "left_semi").dropDuplicates([key])
    return single.unionByName(deduped)


def elements_expr(body: Column) -> Column:
    """Array elements of a body as JSON text; null unless the body is a JSON array.

    One parse: ``from_json`` with an array-of-text schema yields null for
    invalid JSON and for any other top-level value (object, scalar, HTML).
    """
    return F.from_json(body, "array<string>")


def with_elements(responses: DataFrame) -> DataFrame:
    """Responses with ``_elements`` (their elements' JSON texts, null if unusable) in place of the body.

    Those that have it already are returned as they are, so a parse can be written and used again.
    """
    if "_elements" in responses.columns:
        return responses
    parsed = F.when(F.col("status") == 200, elements_expr(F.col("body")))
    return responses.withColumn("_elements", parsed).drop("body")


def explode_elements(responses: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element of each usable response: ``keep`` + pos + elem."""
    # An outer explode, since Spark filters the input of an inner one first and so parses each body again.
    pages = with_elements(responses.where(F.col("status") == 200))
    return pages.select(*keep, F.posexplode_outer("_elements").alias("pos", "elem")).where(F.col("pos").isNotNull())


def quarantine(responses: DataFrame, table_name: str) -> DataFrame:
    """Responses that cannot yield records, with the reason (one row per response).

    The reason is computed where the body is read; copies are removed on the
    narrow result, so no body is shuffled.
    """
    reason = F.when(F.col("status") != 200, "http_error").when(F.col("_elements").isNull(), "invalid_json")
    return (
        with_elements(responses).select(
            F.lit(table_name).alias("table_name"),
            "response_id",
            "run_id",
            "status",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["response_id"])
    )


def is_full_listing(request_path: Column) -> Column:
    return F.instr(request_path, FULL_LISTING) > 0
