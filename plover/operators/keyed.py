"""Keyed-table operators: last write wins per key, and aggregate upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, version: Sequence[str]) -> DataFrame:
    """One row per non-null ``key``: the row with the greatest ``version`` wins whole.

    ``max_by`` is an ordinary aggregate, so Spark combines map-side before the
    shuffle and a hot key reaches the reducer as one row per map task instead of
    all of its rows.  Nulls of the winner are kept, never filled from older rows.
    """
    cols = df.columns
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(v) for v in version]))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(winner.alias("_winner"))
        .select(*[F.col("_winner")[c].alias(c) for c in cols])
    )


def aggregate_upsert(old: DataFrame, new: DataFrame, key: str, mode: str = "merge") -> DataFrame:
    """Write ``new`` rows into ``old`` by key.

    ``merge`` keeps every new row and every old row whose key is not among them;
    ``replace`` gives the new rows only.
    """
    if mode == "replace":
        return new
    if mode != "merge":
        raise ValueError(f"mode must be 'merge' or 'replace', not {mode!r}")
    kept = old.join(new.select(key), on=old[key].eqNullSafe(new[key]), how="left_anti")
    return new.unionByName(kept.select(*new.columns))
