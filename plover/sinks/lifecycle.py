"""Creating, truncating, altering and dropping versioned tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.sinks import snapshots


def create_table(spark: SparkSession, root: str, schema: str) -> int:
    """Create the table at ``root`` as an empty first version (a no-op if it exists)."""
    if snapshots.latest_version(spark, root) is not None:
        return snapshots.latest_version(spark, root)
    return snapshots.write_snapshot(spark.createDataFrame([], schema), root)


def truncate_table(spark: SparkSession, root: str) -> int:
    """Publish an empty version with the current schema; older versions stay readable."""
    current = snapshots.read_snapshot(spark, root)
    if current is None:
        raise ValueError(f"no table at {root}")
    return snapshots.write_snapshot(current.limit(0), root)


def alter_columns(df: DataFrame, add: Mapping[str, str] | None = None, drop: Sequence[str] = (),
                  rename: Mapping[str, str] | None = None, retype: Mapping[str, str] | None = None) -> DataFrame:
    """A table's rows under a changed schema: added columns are null, retyped ones use try_cast."""
    out = df
    for name, kind in (add or {}).items():
        out = out.withColumn(name, F.lit(None).cast(kind))
    for name, kind in (retype or {}).items():
        out = out.withColumn(name, F.col(name).try_cast(kind))
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    return out.drop(*drop)


def alter_table(spark: SparkSession, root: str, **changes) -> int:
    """Rewrite the latest version of the table under a changed schema, as a new version."""
    current = snapshots.read_snapshot(spark, root)
    if current is None:
        raise ValueError(f"no table at {root}")
    return snapshots.write_snapshot(alter_columns(current, **changes), root)


def drop_table(spark: SparkSession, root: str) -> None:
    """Hide the table at ``root`` from readers (a no-op if there is none); it can be created anew."""
    last = snapshots.latest_version(spark, root)
    if last is not None:
        snapshots.drop_versions(spark, root, last)


def replace_table(table: DataFrame, root: str, drop_old: bool = False) -> int:
    """Publish ``table`` as the new content of the table at ``root``, with any columns.

    Readers see the old table until the new one is complete.  Older versions
    stay readable unless ``drop_old`` is set.
    """
    version = snapshots.write_snapshot(table, root)
    if drop_old and version > 0:
        snapshots.drop_versions(table.sparkSession, root, version - 1)
    return version
