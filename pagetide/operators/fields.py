"""Tables from JSON records whose fields nobody declared.

:func:`find` goes through all records and reports which kinds of values each path holds.
From that, :func:`tree` makes the record's shape, which gives the schema to parse with, the
type of every column, and the tables: one for the records themselves, with nested objects
flattened into columns, and one for each array, nested arrays included, linked by the
record's key and the positions of its elements.

All work on records is done by built-in expressions; only paths and kinds reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.functions.naming import SEPARATOR, normalize_key
from pagetide.functions.timestamps import parse_iso

BOOLEAN, INTEGER, FRACTION, DATETIME, TEXT, CONTAINER = "boolean", "integer", "fraction", "datetime", "text", "container"
_DEEPER = "deeper"

ROOT_KEY = "_root_id"

# A path is a tuple of object keys; None steps into the elements of an array.
Path = tuple[str | None, ...]


def allow_repeated_keys(spark) -> None:
    """JSON objects may repeat a key; the last value counts.  Otherwise such records could not be parsed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _kind(value: Column) -> Column:
    """The kind of a value that holds no other; null for JSON's null."""
    schema = F.schema_of_variant(value)
    # Whole numbers beyond 64 bits are kept as text, so that no digit is lost.
    large = F.regexp_extract(schema, r"^DECIMAL\((\d+),0\)$", 1).try_cast("int") >= 19
    return (
        F.when(schema.isNull() | (schema == "VOID"), F.lit(None))
        .when(schema == "BOOLEAN", BOOLEAN)
        .when(schema == "BIGINT", INTEGER)
        .when(schema == "STRING", F.when(parse_iso(F.try_variant_get(value, "$", "string")).isNotNull(), DATETIME).otherwise(TEXT))
        .when(schema.isin("OBJECT<>", "ARRAY<VOID>"), CONTAINER)
        .when(schema.startswith("OBJECT<") | schema.startswith("ARRAY<"), _DEEPER)
        .when(large, TEXT)
        .otherwise(FRACTION)
    )


def _one_deeper(level: DataFrame, by: list[str]) -> DataFrame:
    """Replace every object and array by its members; other values stay."""
    members = level.sparkSession.tvf.variant_explode_outer(F.col("value").outer()).toDF("_pos", "_key", "_member")
    inside = F.col("_pos").isNotNull()
    keys = F.when(inside, F.array_append("keys", F.col("_key"))).otherwise(F.col("keys"))
    value = F.when(inside, F.col("_member")).otherwise(F.col("value"))
    return level.lateralJoin(members).select(*by, keys.alias("keys"), value.alias("value"))


def find(records: DataFrame, column: str, by: Iterable[str] = (), depth: int = 6) -> dict[tuple, dict[Path, set[str]]]:
    """For each value of ``by`` (one empty tuple without it), the kinds of non-null values at each path.

    Objects nested deeper than ``depth`` are found as well, by going through the records again.
    Texts that aren't JSON hold nothing.
    """
    by = list(by)
    allow_repeated_keys(records.sparkSession)
    level = records.select(*by, F.array().cast("array<string>").alias("keys"), F.try_parse_json(F.col(column)).alias("value"))
    for _ in range(depth):
        level = _one_deeper(level, by)
    kinds = level.select(*by, "keys", _kind(F.col("value")).alias("kind")).where("kind IS NOT NULL")
    rows = kinds.groupBy(*by, "keys").agg(F.collect_set("kind").alias("kinds")).collect()
    if any(_DEEPER in row.kinds for row in rows):
        return find(records, column, by, 2 * depth)
    found: dict[tuple, dict[Path, set[str]]] = {}
    for row in rows:
        paths = found.setdefault(tuple(row[: len(by)]), {})
        path = tuple(row["keys"])
        paths.setdefault(path, set()).update(row["kinds"])
        for end in range(1, len(path)):
            paths.setdefault(path[:end], set()).add(CONTAINER)
    for paths in found.values():
        paths.pop((), None)
    return found


def data_type(kinds: set[str]) -> str | None:
    """The narrowest column type for all values of a path; null if it holds no scalar."""
    scalars = kinds - {CONTAINER}
    if not scalars:
        return None
    if scalars == kinds:
        for held, name in (({BOOLEAN}, "boolean"), ({INTEGER}, "bigint"), ({INTEGER, FRACTION}, "double"), ({DATETIME}, "timestamp")):
            if scalars <= held:
                return name
    return "string"


def path_text(path: Path) -> str:
    """Keys joined by '.', '[]' for array elements: ``labels[].name``."""
    return "".join("[]" if key is None else f".{key}" for key in path).removeprefix(".")


def column_place(root: str, path: Path) -> tuple[str, str]:
    """(table, column) of a path.  Each array has a table of its own, named by the keys that lead to it.

    An array's elements that aren't objects go to the column ``value``; so does an array that
    is itself an element, as part of the table's name.
    """
    table, names = root, []
    for place, key in enumerate(path):
        if key is not None:
            names.append(normalize_key(key))
            continue
        if place and path[place - 1] is None:
            names = ["value"]
        table, names = SEPARATOR.join([table, *names]), []
    return table, SEPARATOR.join(names) or "value"


@dataclass
class Node:
    """What records hold at one path."""

    kinds: set[str] = field(default_factory=set)
    members: dict[str | None, Node] = field(default_factory=dict)

    @property
    def mixed(self) -> bool:
        """Whether values must be told apart when they are read: scalars beside containers, numbers beside text."""
        scalars = self.kinds - {CONTAINER}
        numbers = scalars & {INTEGER, FRACTION}
        arrays = None in self.members
        return bool(scalars and CONTAINER in self.kinds) or bool(numbers and scalars - numbers) or (arrays and len(self.members) > 1)

    def schema(self) -> T.DataType:
        """The type to parse with.  Scalars are read as the text they arrived in."""
        return T.VariantType() if self.mixed else self._container() or T.StringType()

    def _container(self) -> T.DataType | None:
        objects = [T.StructField(key, node.schema()) for key, node in self.members.items() if key is not None]
        if objects:
            return T.StructType(objects)
        return T.ArrayType(self.members[None].schema()) if None in self.members else None

    def scalar(self, value: Column) -> Column | None:
        """The column of this path's scalars; null if there are none."""
        kind = data_type(self.kinds)
        if kind is None:
            return None
        if self.mixed:
            return variant_text(value)
        return {"timestamp": parse_iso, "string": lambda text: text}.get(kind, lambda text: text.try_cast(kind))(value)

    def object(self, value: Column) -> Column:
        return self._as(value, T.StructType([T.StructField(k, n.schema()) for k, n in self.members.items() if k is not None]))

    def array(self, value: Column) -> Column:
        return self._as(value, T.ArrayType(self.members[None].schema()))

    def _as(self, value: Column, kind: T.DataType) -> Column:
        return F.from_json(F.to_json(value), kind) if self.mixed else value


def variant_text(value: Column) -> Column:
    """A value as text: strings as given, whole numbers in digits, fractions as the shortest exact decimal with a point."""
    schema, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    # Numbers in scientific notation arrive as doubles.
    plain = F.regexp_replace(F.try_variant_get(value, "$", "decimal(38,18)").cast("string"), r"0+$", "")
    decimal = F.when(schema == "DOUBLE", F.when(plain.rlike("[1-9]"), plain).otherwise(text)).otherwise(text)
    pointed = F.when(decimal.contains("."), F.regexp_replace(decimal, r"\.$", ".0")).otherwise(F.concat(decimal, F.lit(".0")))
    large = schema.rlike(r"^DECIMAL\((19|[2-3]\d),0\)$")
    return F.when((schema == "DOUBLE") | (schema.startswith("DECIMAL") & ~large), pointed).otherwise(text)


def tree(paths: dict[Path, set[str]]) -> Node:
    """The shape of records with the given kinds of values."""
    root = Node({CONTAINER})
    for path, kinds in sorted(paths.items(), key=lambda item: path_text(item[0])):
        node = root
        for key in path:
            node = node.members.setdefault(key, Node())
        node.kinds |= kinds
    return root


def columns(root: str, paths: dict[Path, set[str]]) -> dict[str, dict[str, str]]:
    """The type of every column of every table.  Two paths that need the same column are an error."""
    out: dict[str, dict[str, str]] = {}
    origin: dict[tuple[str, str], Path] = {}
    for path, kinds in sorted(paths.items(), key=lambda item: path_text(item[0])):
        kind = data_type(kinds)
        if kind is None:
            continue
        place = column_place(root, path)
        if place in origin:
            raise ValueError(f"{path_text(origin[place])} and {path_text(path)} both need column {'.'.join(place)}")
        origin[place] = path
        out.setdefault(place[0], {})[place[1]] = kind
    return out


def parse(records: DataFrame, column: str, shape: Node, key: str, carried: Iterable[str] = ()) -> DataFrame:
    """(_root_id, carried columns, _record): each record parsed once with everything it can hold."""
    return records.select(F.col(key).alias(ROOT_KEY), *carried, F.from_json(F.col(column), shape.schema()).alias("_record"))


def project(parsed: DataFrame, root: str, shape: Node) -> dict[str, DataFrame]:
    """All tables of parsed records.

    The root table keeps ``_root_id`` and the carried columns.  Array tables have one row per element, with the record's
    ``_root_id`` and the element's position ``_idx``, both from 0; elements of arrays inside
    elements have ``_idx_2`` as well, and so on.
    """
    out: dict[str, DataFrame] = {}
    carried = [column for column in parsed.columns if column != "_record"]

    def visit(frame: DataFrame, links: list[str], value: Column, node: Node, path: Path) -> None:
        table = column_place(root, (*path, ""))[0]
        found: list[Column] = []
        arrays: list[tuple[Column, Node, Path]] = []

        def walk(value: Column, node: Node, path: Path) -> None:
            scalar = node.scalar(value) if node is not shape else None
            if scalar is not None:
                found.append(scalar.alias(column_place(root, path)[1]))
            if None in node.members:
                arrays.append((node.array(value), node.members[None], (*path, None)))
            if any(key is not None for key in node.members):
                inner = node.object(value)
                for key, member in node.members.items():
                    if key is not None:
                        walk(inner.getField(key), member, (*path, key))

        walk(value, node, path)
        out[table] = frame.select(*(carried if node is shape else links), *found)
        for array, element, inside in arrays:
            position = "_idx" if len(links) == 1 else f"_idx_{len(links)}"
            elements = frame.select(*links, F.posexplode(array).alias(position, "_element"))
            elements = elements.withColumn(position, F.col(position).cast("bigint"))
            visit(elements, [*links, position], F.col("_element"), element, inside)

    visit(parsed, [ROOT_KEY], F.col("_record"), shape, ())
    return out


def choose(table: DataFrame | None, like: DataFrame) -> DataFrame:
    """The columns of ``like``, typed as there, from a table of found fields.

    A field that no record had is null, and so is a value that isn't of the wanted type.
    """
    if table is None:
        return like

    def column(name: str, kind: T.DataType) -> Column:
        if name not in table.columns:
            return F.lit(None).cast(kind)
        given = table.schema[name].dataType
        if isinstance(kind, T.TimestampType) and isinstance(given, T.StringType):
            return parse_iso(name)
        return F.col(name) if given == kind else F.col(name).try_cast(kind)

    return table.select(*[column(f.name, f.dataType).alias(f.name) for f in like.schema.fields])
