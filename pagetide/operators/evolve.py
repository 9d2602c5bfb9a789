"""Schema evolution: combine frames whose columns appear late or change type.

Types widen along one lattice instead of failing: integers -> bigint ->
double -> string; any other disagreement becomes string.  Columns missing
from a frame are filled with nulls.  Casts are explicit so that ANSI mode
never has to guess (an implicit long/text union would fail at run time).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type both values fit into under the widening rules."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    if isinstance(a, _INTEGRAL + _FRACTIONAL) and isinstance(b, _INTEGRAL + _FRACTIONAL):
        return T.DoubleType()
    return T.StringType()


def align_to(frame: DataFrame, like: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both frames with the same columns and widened types (frame, like)."""
    both = [frame, like]
    order: list[str] = list(like.columns) + [c for c in frame.columns if c not in like.columns]
    types = {}
    for name in order:
        ts = [f.schema[name].dataType for f in both if name in f.columns]
        types[name] = reduce(common_type, ts)

    def aligned(f: DataFrame) -> DataFrame:
        present = set(f.columns)
        return f.select(
            *[(F.col(f"`{n}`") if n in present else F.lit(None)).cast(types[n]).alias(n) for n in order]
        )

    return aligned(frame), aligned(like)
