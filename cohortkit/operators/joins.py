"""Following a set of IDs into a large table: a size-checked membership join.

The ID side is counted first. Up to ``broadcast_max_ids`` distinct IDs it is
broadcast, and the large side is filtered map-side with no shuffle at all,
whatever its skew. Beyond that bound both sides shuffle on the key. A key can
hold a third of the rows (a placeholder ID does). A semi join leaves its
partition to adaptive execution, which splits it. An inner join splits such
keys off first: they are found on a sample of the large side, their rows are
matched against a broadcast of just those IDs, and only the remaining, evenly
spread keys go through the shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 60 MB as a broadcast hash relation of 36-character IDs.
BROADCAST_MAX_IDS = 1_000_000
# A key is hot when it holds at least this share of the sampled rows; at
# most 1 / HOT_SHARE keys can qualify, which bounds the hot-key broadcast.
HOT_SHARE = 0.01
HOT_SAMPLE_FRACTION = 0.01


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def hot_keys(rows: DataFrame, key: str | Sequence[str], share: float = HOT_SHARE,
             sample_fraction: float = HOT_SAMPLE_FRACTION, seed: int = 7) -> DataFrame:
    """Keys holding at least ``share`` of a sample of ``rows``; at most 1/share of them.

    The result is checkpointed, so it is computed once and can be broadcast.
    """
    keys = _keys(key)
    not_null = None
    for k in keys:
        term = F.col(k).isNotNull()
        not_null = term if not_null is None else not_null & term
    sample = rows.select(*keys).where(not_null).sample(False, sample_fraction, seed)
    counts = sample.groupBy(*keys).count()
    # The total is a scalar subquery over the same counts; Spark reuses the
    # exchange, so the sample is scanned once.
    total = counts.select(F.sum("count")).scalar()
    return counts.where(F.col("count") >= F.lit(share) * total).select(*keys).checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows (counted)."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_by_key(
    rows: DataFrame,
    side: DataFrame,
    key: str | Sequence[str],
    how: str,
    *,
    materialize: bool = False,
    broadcast_max_rows: int = BROADCAST_MAX_IDS,
) -> DataFrame:
    """Join a large ``rows`` with a keyed ``side``, choosing the strategy by measured size.

    ``how`` is ``"left_semi"`` or ``"inner"``. The output holds the columns
    of ``rows`` in order, then (for an inner join) the non-key columns of
    ``side``. ``side`` is counted (after an optional checkpoint); up to
    ``broadcast_max_rows`` rows it is broadcast, else both sides shuffle on
    the key with hot keys split off and matched by a bounded broadcast.
    """
    keys = _keys(key)
    if materialize:
        side = side.checkpoint(eager=True)
    extra = [c for c in side.columns if c not in keys] if how == "inner" else []
    columns = rows.columns + extra
    if side.count() <= broadcast_max_rows:
        return rows.join(F.broadcast(side), keys, how).select(*columns)
    hot = hot_keys(rows, keys)
    hot_rows = rows.join(F.broadcast(hot), keys, "left_semi")
    cold_rows = rows.join(F.broadcast(hot), keys, "left_anti")
    hot_side = side.join(F.broadcast(hot), keys, "left_semi")
    cold_side = side.join(F.broadcast(hot), keys, "left_anti")
    matched_hot = hot_rows.join(F.broadcast(hot_side), keys, how).select(*columns)
    matched_cold = cold_rows.join(cold_side, keys, how).select(*columns)
    return matched_hot.unionByName(matched_cold)


def follow_ids(
    rows: DataFrame,
    ids: DataFrame,
    key: str | Sequence[str] = "did",
    *,
    keep_duplicates: bool = False,
    materialize: bool = False,
    broadcast_max_ids: int = BROADCAST_MAX_IDS,
) -> DataFrame:
    """Rows of ``rows`` whose key is in ``ids``.

    With ``keep_duplicates=False`` (a semi join) every matching row appears
    once, however often its ID repeats in ``ids``. With ``True`` (a plain
    inner join on the key) a row appears once per copy of its ID. NULL keys
    never match. ``materialize=True`` checkpoints the ID set first, for ID
    sets that are expensive to recompute. The output keeps the columns of
    ``rows`` in their order.

    A semi join ignores repeats on its build side, so a broadcast ID set is
    not de-duplicated first (its raw count bounds its size). A larger ID set is
    shuffled with the rows, which are read once. Adaptive execution only splits
    a hot key's partition when both sides are shuffled for the join itself, so
    IDs that are already partitioned by the key are rebalanced first.
    """
    keys = _keys(key)
    ids = ids.select(*keys)
    for k in keys:
        ids = ids.where(F.col(k).isNotNull())
    if materialize:
        ids = ids.checkpoint(eager=True)
    if keep_duplicates:
        return join_by_key(rows, ids, keys, "inner", broadcast_max_rows=broadcast_max_ids)
    if ids.count() <= broadcast_max_ids:
        return rows.join(F.broadcast(ids), keys, "left_semi").select(*rows.columns)
    return rows.join(ids.hint("rebalance").hint("merge"), keys, "left_semi").select(*rows.columns)
