"""Parent/child links between resources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def include_from_parent(
    child: DataFrame,
    parent: DataFrame,
    child_keys: list[str],
    parent_keys: list[str],
    fields: dict[str, str],
) -> DataFrame:
    """Copy parent fields onto each child row (``{field: new_name}``).

    The child is matched to the parent its request was made for (the bound
    path values).  Parents are reduced to distinct (keys, fields) first, so
    a parent listed on two pages does not duplicate its children.  Children
    without a parent are dropped.
    """
    renamed = parent.select(
        *[F.col(p).alias(c) for p, c in zip(parent_keys, child_keys)],
        *[F.col(f).alias(n) for f, n in fields.items()],
    ).distinct()
    return child.join(renamed, child_keys, "inner")
