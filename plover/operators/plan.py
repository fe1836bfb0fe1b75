"""Small plan-shaping helpers used where per-row work is heavy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Pass all columns through a one-row generator.

    Catalyst pushes filters (and the not-null filters it infers for join keys)
    down through projections by inlining the projected expressions.  Above an
    expensive parse (JSON, addresses) that would evaluate the parse again inside
    the filter, or copy a deep expression chain once per reference.  Filters are
    not pushed below a Generate, so a fence keeps them above the parse.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster's cores when it has fewer than two partitions for each.

    Spark cuts files into one split per core as long as these stay small, often
    smaller than a Parquet row group.  A row group is read whole by one task, so
    most of those splits are empty and a few cores would parse everything.
    Larger inputs arrive as many full splits and are returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < 2 * target else df


def join_resolved(df: DataFrame, resolved: DataFrame, key: str, salts: int = 16,
                  blank_matches: bool = False) -> DataFrame:
    """Left-join ``resolved``, one row per value of ``key``, to rows among which values repeat heavily.

    Rows of one value are spread over ``salts`` tasks by a hash of their other
    columns, each with its own copy of the resolved row.  Rows with a null value,
    and unless ``blank_matches`` also those with an empty one, match nothing and
    spread over all tasks.
    """
    plain = [f.name for f in df.schema if f.dataType.typeName() not in ("map", "variant")]
    h = F.xxhash64(*plain)
    known = F.col(key).isNotNull() if blank_matches else F.col(key) != ""
    salt = F.when(known, F.pmod(h, F.lit(salts))).otherwise(-1 - F.pmod(h, F.lit(1 << 40)))
    copies = resolved.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return df.withColumn("_salt", salt).join(copies, [key, "_salt"], "left").drop("_salt")
