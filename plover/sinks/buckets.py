"""A keyed table split into hash buckets, where each version rewrites only touched buckets.

Layout: ``<root>/v=<n>/bucket=<b>/``.  A version holds the buckets written in
it and is complete once its ``_SUCCESS`` marker exists.  The current table is,
for every bucket, that bucket's folder in the newest complete version holding
it.  An upsert of a batch reads and rewrites only the buckets its keys hash
to, so its cost follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.keyed import latest_by_key
from plover.sinks.snapshots import _hadoop_path, committed_versions, version_path

DEFAULT_BUCKETS = 64


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def bucket_paths(spark: SparkSession, root: str, below: int | None = None,
                 only: Sequence[int] | None = None) -> dict[int, str]:
    """bucket -> folder of its newest complete version (optionally below ``below``)."""
    newest: dict[int, str] = {}
    wanted = None if only is None else set(only)
    for v in committed_versions(spark, root):
        if below is not None and v >= below:
            continue
        p, fs = _hadoop_path(spark, version_path(root, v))
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("bucket="):
                b = int(name[len("bucket="):])
                if wanted is None or b in wanted:
                    newest[b] = f"{version_path(root, v)}/{name}"
    return newest


def read_buckets(spark: SparkSession, root: str, below: int | None = None,
                 only: Sequence[int] | None = None) -> DataFrame | None:
    """The current rows of the table (or of the ``only`` buckets), or None if there are none."""
    paths = bucket_paths(spark, root, below, only)
    if not paths:
        return None
    return spark.read.parquet(*paths.values())


def changed_buckets(spark: SparkSession, root: str, version: int) -> tuple[DataFrame | None, DataFrame | None]:
    """(before, after): the rows of the buckets that ``version`` has written; None if there are none."""
    written = {b: path for b, path in bucket_paths(spark, root, below=version + 1).items() if path.startswith(f"{version_path(root, version)}/")}
    after = spark.read.parquet(*written.values()) if written else None
    return (read_buckets(spark, root, below=version, only=list(written)) if written else None), after


def fold_buckets(rows: DataFrame, root: str, version: int, key: str, fold: Callable[[DataFrame], DataFrame],
                 buckets: int = DEFAULT_BUCKETS) -> None:
    """Write version ``version`` of the buckets that ``rows`` fall into: ``fold`` of their stored and new rows.

    ``fold`` must keep at least one row for every stored ``key``, as a bucket
    without rows leaves no folder to replace the stored one.
    """
    spark = rows.sparkSession
    cols = rows.columns
    touched = [r["bucket"] for r in rows.select(bucket_of(F.col(key), buckets).alias("bucket")).distinct().collect()]
    current = read_buckets(spark, root, below=version, only=touched) if touched else None
    merged = rows if current is None else current.select(*cols).unionByName(rows)
    out = fold(merged).select(*cols).withColumn("bucket", bucket_of(F.col(key), buckets))
    out.write.mode("overwrite").partitionBy("bucket").parquet(version_path(root, version))


def upsert_buckets(rows: DataFrame, root: str, version: int, key: str, order: Sequence[str],
                   buckets: int = DEFAULT_BUCKETS) -> None:
    """Fold ``rows`` into the table as version ``version``, rewriting only touched buckets.

    Per key the row with the greatest ``order`` wins whole, whether it is new or
    already stored.
    """
    fold_buckets(rows, root, version, key, lambda merged: latest_by_key(merged, key, order), buckets)
