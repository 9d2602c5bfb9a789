"""Request paths: binding path templates and splitting query strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLACEHOLDER = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def bind_template(template: str, **fields: Column) -> Column:
    """Fill ``{field}`` placeholders from columns, e.g. ``issues/{number}/comments``.

    Values are rendered as text (integers in decimal, no padding) and
    percent-encoded; a null value gives a null path rather than 'null'.
    """
    parts: list[Column] = []
    pos = 0
    for match in _PLACEHOLDER.finditer(template):
        if match.start() > pos:
            parts.append(F.lit(template[pos : match.start()]))
        value = fields[match.group(1)].cast("string")
        parts.append(F.regexp_replace(F.url_encode(value), r"\+", "%20"))
        pos = match.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def path_part(request_path: Column) -> Column:
    """The path of a request, before '?'."""
    return F.split(request_path, r"\?", 2).getItem(0)


def query_param(request_path: Column, name: str) -> Column:
    """Last value of query parameter ``name``, percent-decoded ('+' kept).

    The query is split on '&' and each pair on its first '='.
    """
    query = F.when(F.instr(request_path, "?") > 0, F.substring_index(request_path, "?", -1))
    pairs = F.split(F.element_at(F.split(request_path, r"\?", 2), 2), "&")
    matching = F.filter(pairs, lambda p: F.split(p, "=", 2).getItem(0) == F.lit(name))
    last = F.element_at(matching, -1)
    raw = F.when(F.size(matching) > 0, F.coalesce(F.element_at(F.split(last, "=", 2), 2), F.lit("")))
    # url_decode turns '+' into a space; protect literal '+' first.
    decoded = F.try_url_decode(F.regexp_replace(raw, r"\+", "%2B"))
    return F.when(query.isNotNull(), decoded)


def int_param(request_path: Column, name: str) -> Column:
    value = query_param(request_path, name)
    return F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast("int"))
