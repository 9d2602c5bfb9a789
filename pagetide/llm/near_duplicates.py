"""Near-duplicate documents: SimHash fingerprints that differ in a few bits, found with pivot distances.

Exact copies share a fingerprint and are folded into one row first.  The Hamming
distances from each fingerprint to a set of reference fingerprints are computed
once.  Two fingerprints at distance d can't differ by more than d in any of those,
which discards most pairs before their own distance is taken.

Pairs meet without comparing all with all: cut into ``distance + 2`` bands of bits,
two fingerprints within ``distance`` agree in at least two whole bands, so only rows
that share two bands are joined.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import components, simhash, staging

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PIVOTS = 8


def references(count: int = PIVOTS) -> list[int]:
    """Reference fingerprints, spread over all bit patterns: multiples of the golden ratio's bits, signed."""
    values = [(k * 0x9E3779B97F4A7C15) % (1 << 64) for k in range(1, count + 1)]
    return [v - (1 << 64) if v >> 63 else v for v in values]


def links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values in ``fingerprint`` that differ in at most ``distance`` bits.

    A pair can appear more than once.
    """
    n_bands = distance + 2
    edges = [simhash.BITS * i // n_bands for i in range(n_bands + 1)]
    band = [F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1) for low, high in zip(edges, edges[1:])]
    keys = [F.xxhash64(F.lit(i), F.lit(j), band[i], band[j]) for i, j in combinations(range(n_bands), 2)]
    pivots = {f"p{i}": F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).cast("tinyint") for i, r in enumerate(references())}
    table = fingerprints.select("fingerprint").withColumns(pivots).withColumn("key", F.explode(F.array(*keys)))
    a, b = table.alias("a"), table.alias("b")
    apart = F.greatest(*[F.abs(F.col(f"a.{p}") - F.col(f"b.{p}")) for p in pivots])
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance
    return (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & (apart <= distance) & near)
        .select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    )


def groups(documents: DataFrame, distance: int = MAX_DISTANCE, size: int = SHINGLE_WORDS) -> DataFrame:
    """All columns but the text, with each row's ``fingerprint``, ``component`` and ``component_id``.

    ``component_id`` is the smallest doc_id that can be reached over links of at most
    ``distance`` bits, ``component`` the smallest fingerprint; unlike ids, fingerprints
    never belong to two groups.  Texts without words, nulls included, have the fingerprint zero
    and are linked like any other.  Repeated rows stay; a null doc_id is never the smallest.
    Given columns named like one of these three are replaced.
    """
    given = documents.drop("fingerprint", "component", "component_id")
    rows = staging.written(simhash.fingerprints(given, size), "fingerprints")
    classes = staging.written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "copies")
    reached = components.components(links(classes, distance)).withColumnRenamed("node", "fingerprint")
    placed = staging.written(classes.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "classes")
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staging.written(placed.join(smallest, "component").select("fingerprint", "component", "component_id"), "classes")
    return rows.join(named, "fingerprint")


def without_copies(documents: DataFrame, distance: int = MAX_DISTANCE, size: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id; columns stay.

    Of rows that share that id, one stays.  A group in which no row has an id keeps one row as well.
    """
    row_key = F.xxhash64("doc_id", "text")
    found = groups(documents.select("doc_id", "text", row_key.alias("__row")), distance, size)
    best = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    best = best.groupBy("component").agg(F.min("__row").alias("__row"))
    kept = documents.withColumn("__row", row_key).join(best.select("__row").distinct(), "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).drop("__row")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and its group of near-duplicates."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return groups(documents).select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
