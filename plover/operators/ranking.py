"""Top-n, nested top-n and size-checked broadcasts.

Counting always happens before ranking, so a hot key only ever reaches the
ranking step as one pre-aggregated row.  Global top-n uses ``orderBy().limit()``
which Spark plans as ``TakeOrderedAndProject`` (a bounded per-partition heap);
per-group top-n filters ``row_number()`` which Spark turns into a
``WindowGroupLimit`` applied before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Dictionaries up to this size are broadcast; larger ones are joined by shuffle.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` (from file sizes), or None if unknown."""
    try:
        size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None
    return None if size >= (1 << 62) else size


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its size is known to be small.

    Used for lookup dictionaries.  The size comes from the plan's statistics
    (file sizes, no job).  When it is unknown or beyond the bound the DataFrame is
    returned unmarked, and Spark (with AQE) picks the join from actual sizes.
    """
    size = estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= max_bytes else df


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order (end with the key) so ties are deterministic.
    """
    head = df.orderBy(*order).limit(n)
    # The limited relation has at most n rows, so the unpartitioned window is tiny.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of every group by ``order`` with a 1-based rank."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def nested_top_n(
    df: DataFrame,
    parent: str,
    child: str,
    metric: str,
    parent_n: int,
    child_n: int,
    parent_metric: DataFrame,
    parent_order: Sequence[Column],
    child_order: Sequence[Column],
    parent_rank: str = "parent_rank",
    child_rank: str = "child_rank",
) -> DataFrame:
    """Top ``child_n`` children within each of the top ``parent_n`` parents.

    ``df`` holds one pre-aggregated row per (parent, child) with ``metric``;
    ``parent_metric`` one row per parent with its own full metric (computed on its
    own, since distinct counts do not add up).  Parents are ranked on that full
    metric before children are cut.
    """
    parents = top_n(parent_metric, parent_order, parent_n, parent_rank)
    kept = df.join(F.broadcast(parents), parent, "inner")
    return top_n_per_group(kept, [parent], child_order, child_n, child_rank)
