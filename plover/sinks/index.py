"""A search-index sink on Parquet: documents replaced by id, one folder per index.

An index store is a folder of generations ``v=<n>``, each partitioned by
``index_name``.  A write creates one generation holding the complete new
content of every index it touches (older documents of those indexes with other
ids, plus the new documents), so writing the same documents again replaces
them instead of adding copies.  Readers take each index from the newest
complete generation that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.sinks.snapshots import _hadoop_path, committed_versions, version_path

INDEX_KEY = ["index_name", "doc_id"]


def _latest_generation_paths(spark: SparkSession, root: str) -> list[str]:
    newest: dict[str, int] = {}
    for v in committed_versions(spark, root):
        p, fs = _hadoop_path(spark, version_path(root, v))
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("index_name="):
                newest[name] = v
    return [f"{version_path(root, v)}/{name}" for name, v in sorted(newest.items())]


def read_index(spark: SparkSession, root: str) -> DataFrame | None:
    """All current documents of the store, or None when nothing was written yet."""
    paths = _latest_generation_paths(spark, root)
    if not paths:
        return None
    return spark.read.option("basePath", root).parquet(*paths).drop("v")


def write_index(docs: DataFrame, root: str) -> int:
    """Write documents (index_name, doc_id, document, ...) replacing equal ids."""
    spark = docs.sparkSession
    cols = docs.columns
    versions = committed_versions(spark, root)
    new = docs.dropDuplicates(INDEX_KEY)
    current = read_index(spark, root)
    if current is not None:
        touched = new.select("index_name").distinct()
        old = current.join(touched, "index_name", "left_semi").join(new.select(*INDEX_KEY), INDEX_KEY, "left_anti")
        new = new.unionByName(old.select(*cols), allowMissingColumns=True)
    version = versions[-1] + 1 if versions else 0
    new.write.mode("overwrite").partitionBy("index_name").parquet(version_path(root, version))
    return version


def json_documents(df: DataFrame, index_name, id_col, columns: list[str] | None = None,
                   keep_nulls: bool = True) -> DataFrame:
    """(index_name, doc_id, document) with ``document`` the JSON of ``columns``."""
    cols = columns or df.columns
    opts = {"ignoreNullFields": "false"} if keep_nulls else {}
    name = index_name if not isinstance(index_name, str) else F.lit(index_name)
    return df.select(
        name.alias("index_name"),
        (F.col(id_col) if isinstance(id_col, str) else id_col).cast("string").alias("doc_id"),
        F.to_json(F.struct(*[F.col(c) for c in cols]), opts).alias("document"),
    )
