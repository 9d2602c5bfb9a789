"""Records inside landed pages: issue objects and comment objects.

Each array element is parsed once with a declared struct whose scalars are
read as raw JSON text, so that type checks (is ``id`` an integer, is
``updated_at`` a full ISO-8601 date-time) are explicit rules rather than
silent parse failures.  Typed columns are then derived with built-in
expressions; Catalyst prunes the parsed struct to the fields a query uses.

"Accepted" records are those a load can merge: a non-null integer ``id`` and
a full ISO-8601 ``updated_at``.  ``pos`` is the 0-based position of the
record in its page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.timestamps import parse_iso
from pagetide.operators.fields import variant_text
from pagetide.sources import landing, tables

_USER = "struct<login:string,id:string,type:string,site_admin:string>"

# Declared shape of an issue object; scalars as raw text, or as variants where the JSON type matters.
ISSUE_STRUCT = (
    "struct<id:variant,node_id:string,number:string,title:string,body:string,state:string,"
    "state_reason:string,locked:string,comments:string,created_at:string,updated_at:string,"
    "closed_at:string,author_association:string,"
    f"user:{_USER},"
    "labels:array<struct<id:string,name:string,color:string,default:string>>,"
    f"assignees:array<{_USER}>,"
    "milestone:struct<id:string,number:string,title:string>,"
    "reactions:struct<url:string,total_count:string,`+1`:string,`-1`:string,laugh:string,heart:string>,"
    "repository_url:string,url:string,performed_via_app:string,estimate:variant,"
    "type:struct<id:string,name:string,color:string>>"
)

# Declared shape of a comment object; scalars as above.
COMMENT_STRUCT = (
    "struct<id:variant,node_id:string,url:string,html_url:string,issue_url:string,"
    f"user:{_USER},created_at:string,updated_at:string,author_association:string,"
    "body:string,reactions:struct<total_count:string,`+1`:string,`-1`:string>,"
    "performed_via_app:string>"
)

RESPONSE_COLUMNS = ["response_id", "run_id", "repo_id", "fetch_id", "page", "request_path", "fetched_at", "landed_at"]

# Columns of the destination issues table, in order.
ISSUE_TABLE_COLUMNS = [
    "id", "node_id", "number", "title", "body", "state", "state_reason", "locked", "comments",
    "created_at", "updated_at", "closed_at", "author_association", "user__login", "user__id",
    "user__type", "milestone__id", "milestone__number", "milestone__title",
    "reactions__total_count", "reactions__plus_1", "reactions__minus_1", "repository_url", "url",
    "estimate", "_load_id",
]

# Columns of the destination comments table, in order.
COMMENT_TABLE_COLUMNS = [
    "id", "node_id", "_issues_id", "issue_url", "url", "body", "user__login", "user__id",
    "user__type", "author_association", "created_at", "updated_at", "reactions__total_count",
    "_load_id",
]

LABEL_TABLE_COLUMNS = ["_root_id", "_idx", "id", "name", "color", "_load_id"]


def as_bigint(raw: Column) -> Column:
    """Raw JSON text to bigint when it is an integer literal, else null."""
    return F.when(raw.rlike(r"^-?[0-9]+$"), raw.try_cast("bigint"))


def integer_id(value: Column) -> Column:
    """A JSON value to bigint when it is an integer; a quoted number is none."""
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def as_boolean(raw: Column) -> Column:
    return F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))


def _elements(responses: DataFrame, extra: list[str]) -> DataFrame:
    keep = [c for c in RESPONSE_COLUMNS + extra if c in responses.columns]
    return landing.explode_elements(responses, keep)


def issue_objects(responses: DataFrame) -> DataFrame:
    """Every element of every usable issue page, with typed fields.

    ``responses`` must already hold each response once.  Rejected records
    (null id, bad cursor) are included; see :func:`accepted`.
    """
    df = _elements(responses, []).withColumn("o", F.from_json("elem", ISSUE_STRUCT))
    o = F.col("o")
    user = o["user"]
    return df.select(
        *[c for c in RESPONSE_COLUMNS if c in df.columns],
        F.col("pos").cast("int").alias("pos"),
        "elem",
        landing.is_full_listing(F.col("request_path")).alias("full_listing"),
        integer_id(o["id"]).alias("id"),
        o["node_id"].alias("node_id"),
        as_bigint(o["number"]).alias("number"),
        o["title"].alias("title"),
        o["body"].alias("body"),
        o["state"].alias("state"),
        o["state_reason"].alias("state_reason"),
        as_boolean(o["locked"]).alias("locked"),
        as_bigint(o["comments"]).alias("comments"),
        parse_iso(o["created_at"]).alias("created_at"),
        o["updated_at"].alias("updated_at_text"),
        parse_iso(o["updated_at"]).alias("updated_at"),
        parse_iso(o["closed_at"]).alias("closed_at"),
        o["author_association"].alias("author_association"),
        user["login"].alias("user__login"),
        as_bigint(user["id"]).alias("user__id"),
        user["type"].alias("user__type"),
        as_bigint(o["milestone"]["id"]).alias("milestone__id"),
        as_bigint(o["milestone"]["number"]).alias("milestone__number"),
        o["milestone"]["title"].alias("milestone__title"),
        as_bigint(o["reactions"]["total_count"]).alias("reactions__total_count"),
        as_bigint(o["reactions"]["+1"]).alias("reactions__plus_1"),
        as_bigint(o["reactions"]["-1"]).alias("reactions__minus_1"),
        o["repository_url"].alias("repository_url"),
        o["url"].alias("url"),
        variant_text(o["estimate"]).alias("estimate_raw"),
        o["type"]["name"].alias("type__name"),
        F.transform(
            o["labels"],
            lambda l: F.struct(
                as_bigint(l["id"]).alias("id"), l["name"].alias("name"), l["color"].alias("color")
            ),
        ).alias("labels"),
        F.transform(
            o["assignees"],
            lambda a: F.struct(as_bigint(a["id"]).alias("id"), a["login"].alias("login")),
        ).alias("assignees"),
    )


def comment_objects(responses: DataFrame) -> DataFrame:
    """Every element of every usable comment page, with typed fields.

    Pages that were linked to their parent issue pass its ``_issues_id`` on.
    """
    bound = ["parent_number", "_issues_id"]
    df = _elements(responses, bound).withColumn("o", F.from_json("elem", COMMENT_STRUCT))
    o = F.col("o")
    return df.select(
        *[c for c in RESPONSE_COLUMNS + bound if c in df.columns],
        F.col("pos").cast("int").alias("pos"),
        integer_id(o["id"]).alias("id"),
        o["node_id"].alias("node_id"),
        o["url"].alias("url"),
        o["issue_url"].alias("issue_url"),
        o["body"].alias("body"),
        o["user"]["login"].alias("user__login"),
        as_bigint(o["user"]["id"]).alias("user__id"),
        o["user"]["type"].alias("user__type"),
        o["author_association"].alias("author_association"),
        parse_iso(o["created_at"]).alias("created_at"),
        parse_iso(o["updated_at"]).alias("updated_at"),
        as_bigint(o["reactions"]["total_count"]).alias("reactions__total_count"),
    )


def accepted(records: DataFrame) -> DataFrame:
    """Records a load can merge: non-null id and a full ISO-8601 updated_at."""
    return records.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull())


def once_per_position(objects: DataFrame) -> DataFrame:
    """One row per (response_id, pos): removes records of landed copies.

    Apply after projecting to the columns a query needs, so only those move.
    """
    return objects.dropDuplicates(["response_id", "pos"])


def landed_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issue objects of every landed row (copies of a response included)."""
    return issue_objects(tables.read(spark, folder, landing.ISSUE_RESPONSES))


def accepted_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted issue records; a copy of a response repeats its records."""
    return accepted(landed_issues(spark, folder))


def accepted_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted comment objects; a copy of a response repeats its records."""
    return accepted(comment_objects(tables.read(spark, folder, landing.COMMENT_RESPONSES)))


def issue_table_row(records: DataFrame, load_id: Column | str) -> DataFrame:
    """Records shaped as rows of the destination issues table."""
    lid = F.lit(load_id) if isinstance(load_id, str) else load_id
    return records.select(
        *[c for c in ISSUE_TABLE_COLUMNS if c not in ("estimate", "_load_id")],
        F.col("estimate_raw").alias("estimate"),
        lid.alias("_load_id"),
    )


def comment_table_row(comments: DataFrame, load_id: Column | str) -> DataFrame:
    """Comment objects (with ``_issues_id``) shaped as destination rows."""
    lid = F.lit(load_id) if isinstance(load_id, str) else load_id
    return comments.select(
        *[c for c in COMMENT_TABLE_COLUMNS if c != "_load_id"], lid.alias("_load_id")
    )


def label_rows(records: DataFrame, load_id: Column | str) -> DataFrame:
    """The labels array of each record as child-table rows."""
    lid = F.lit(load_id) if isinstance(load_id, str) else load_id
    return records.select(
        F.col("id").alias("_root_id"), F.posexplode("labels").alias("_idx", "l")
    ).select(
        "_root_id",
        F.col("_idx").cast("bigint").alias("_idx"),
        F.col("l.id").alias("id"),
        F.col("l.name").alias("name"),
        F.col("l.color").alias("color"),
        lid.alias("_load_id"),
    )
