"""What a source offers, as data: its resources, and the defaults they share.

A resource needs no more than its path, and may be given as that text alone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.timestamps import format_iso_compact, utc_literal
from pagetide.functions.urls import bind_template


@dataclass(frozen=True)
class Resource:
    """One collection below a repository's address.

    ``cursor`` names the field whose saved value limits the next listing; without one, each load
    lists everything.  ``parent`` names the resource whose records fill the path's placeholders.
    Unset values come from the source's defaults.
    """

    path: str
    name: str | None = None
    params: dict[str, str] = field(default_factory=dict)
    cursor: str | None = None
    parent: str | None = None
    key: str | None = None
    per_page: int | None = None


@dataclass(frozen=True)
class Source:
    resources: tuple[Resource | str, ...]
    key: str = "id"
    per_page: int = 100

    def __getitem__(self, name: str) -> Resource:
        for given in self.resources:
            resource = Resource(given) if isinstance(given, str) else given
            if (resource.name or resource.path) == name:
                return replace(resource, name=name, key=resource.key or self.key, per_page=resource.per_page or self.per_page)
        raise KeyError(name)


FORGE = Source((
    Resource("issues", params={"state": "open", "sort": "updated", "direction": "desc"}, cursor="updated_at"),
    Resource("issues/{number}/comments", name="issue_comments", parent="issues"),
    "pulls",
))

REQUEST_COLUMNS = ["resource", "repo_id", "parent_number", "request_url"]


def first_requests(resource: Resource, owners: DataFrame, start: dt.datetime | None = None) -> DataFrame:
    """The first page of a resource for each owner: resource, repo_id, parent_number, request_url.

    ``owners`` has repo_id and api_url; for a resource with a cursor also ``cursor``, where null means
    ``start``; for one with a parent also ``number``, the parent's.
    """
    path = bind_template(resource.path, number=F.col("number")) if resource.parent else F.lit(resource.path)
    query: list[Column] = [F.lit(f"{name}={value}&") for name, value in resource.params.items()]
    if resource.cursor:
        query += [F.lit("since="), format_iso_compact(F.coalesce(F.col("cursor"), utc_literal(start))), F.lit("&")]
    url = F.concat(F.col("api_url"), F.lit("/"), path, F.lit("?"), *query, F.lit(f"per_page={resource.per_page}&page=1"))
    number = F.col("number") if resource.parent else F.lit(None)
    return owners.select(
        F.lit(resource.name).alias("resource"), "repo_id", number.cast("bigint").alias("parent_number"), url.alias("request_url")
    ).distinct()
