"""Primary-key merges: deduplicate a batch, upsert it, report what changed.

* :func:`latest_per_key` keeps one record per key.  It is a hash aggregate
  (``max`` over a struct whose leading fields are the ordering keys), so each
  task pre-aggregates before the shuffle and a hot key costs one row per
  task, not a sorted partition.
* :func:`upsert` is an anti join of the stored table with the batch keys plus
  the batch: existing keys are replaced whole (nulls included), new keys
  inserted, the rest kept.  The batch key set is usually small, so adaptive
  execution broadcasts it and the stored table is never shuffled; past the
  broadcast threshold it falls back to a shuffle join.
* :func:`replace_children` applies the same rule to a child table keyed by
  its root id: every child row of a replaced root is dropped, so an emptied
  array removes the old rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.operators.evolve import align_to


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """One row per key: the greatest by ``order`` (lexicographic, descending).

    ``order`` must make rows of one key distinct (end it with a unique
    tiebreak such as ``response_id, pos``).  Nulls in ``order`` sort first.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        F.struct(*[F.col(f"`{c}`") for c in payload]).alias("_row"),
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best._row")[c].alias(c) for c in payload])


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """Top ``n`` rows per key by ``order`` with a 1-based rank column.

    Planned as a window group limit, which drops rows past ``n`` in each task
    before the shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


# Most batch keys sent to every task instead of shuffling the stored table.
BROADCAST_KEY_LIMIT = 2_000_000


def key_side(keys_df: DataFrame, broadcast_limit: int | None, broadcast: bool | None = None) -> DataFrame:
    """Broadcast a key set when it is known to be small; otherwise leave it to the planner.

    ``broadcast`` states the size check's outcome when the caller already
    counted; else ``broadcast_limit`` counts here.  Only count a key set that
    is cheap to count (read from a written or cached batch); counting a lazy
    plan would compute it twice.
    """
    if broadcast is None and broadcast_limit is not None:
        broadcast = keys_df.count() <= broadcast_limit
    return F.broadcast(keys_df) if broadcast else keys_df


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    broadcast_limit: int | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Insert new keys, replace existing rows whole, keep the rest.

    With ``broadcast_limit``, a batch of at most that many keys is broadcast
    so the stored table is filtered in place and never shuffled.
    """
    keys = list(keys)
    batch_aligned, target_aligned = align_to(batch, target)
    batch_keys = key_side(batch_aligned.select(*keys), broadcast_limit, broadcast)
    kept = target_aligned.join(batch_keys, keys, "left_anti")
    return kept.unionByName(batch_aligned)


def replace_children(
    children: DataFrame,
    new_children: DataFrame,
    replaced_roots: DataFrame,
    root_key: str = "_root_id",
    broadcast_limit: int | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Drop every child of a replaced root, then add the new children.

    ``replaced_roots`` holds the root keys of the batch (one column named
    ``root_key``); taking them from the batch roots, not from the new child
    rows, is what lets an emptied array remove its old rows.
    """
    new_aligned, children_aligned = align_to(new_children, children)
    roots = key_side(replaced_roots.select(root_key).distinct(), broadcast_limit, broadcast)
    kept = children_aligned.join(roots, root_key, "left_anti")
    return kept.unionByName(new_aligned)


def null_safe_equal(columns: Sequence[str], left: str = "b", right: str = "t") -> Column:
    """All columns equal between two aliases, null equal to null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def summarize(target: DataFrame, batch: DataFrame, keys: Sequence[str], compare: Sequence[str]) -> DataFrame:
    """Outcome counts of merging ``batch`` into ``target``.

    'inserted' (batch only), 'updated' (both, some compared column differs),
    'unchanged' (both, all equal) and 'kept' (target only); zero counts are
    included.  One full outer join on the key, then one small aggregate.
    """
    keys = list(keys)
    b = batch.select(*keys, *compare, F.lit(True).alias("_in_batch")).alias("b")
    t = target.select(*keys, *compare, F.lit(True).alias("_in_target")).alias("t")
    cond = [F.col(f"b.{k}") == F.col(f"t.{k}") for k in keys]
    joined = b.join(t, cond, "full_outer")
    same = null_safe_equal(compare)
    outcome = (
        F.when(F.col("t._in_target").isNull(), "inserted")
        .when(F.col("b._in_batch").isNull(), "kept")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    counts = joined.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    spark = batch.sparkSession
    outcomes = spark.createDataFrame([("inserted",), ("updated",), ("unchanged",), ("kept",)], "outcome string")
    return outcomes.join(counts, "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )
