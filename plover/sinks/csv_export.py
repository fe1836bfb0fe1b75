"""Bulk CSV export of the change log, in log order, with a cap on rows per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.utc import utc_text
from plover.tables import stored

EXPORT_COLUMNS = ["change_id", "row_key", "column_name", "op", "value", "elements", "map_key", "write_ts",
                  "ttl_seconds", "batch_id"]
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS+0000"
ROWS_PER_RANGE = 1_000_000


def _quoted(v: Column, separator: str) -> Column:
    """Empty for null; enclosed in double quotes (inner ones doubled) when it holds the
    separator, a quote, CR or LF, or is '' (so that '' reads back apart from null)."""
    q = F.concat(F.lit('"'), F.regexp_replace(v, '"', '""'), F.lit('"'))
    return F.when(v.isNull(), F.lit("")).when(v.contains(separator) | v.rlike('["\r\n]') | (v == ""), q).otherwise(v)


def _list_text(elements: Column) -> Column:
    """A list as ['a', 'b'] with single quotes inside elements doubled; [] when empty."""
    items = F.transform(elements, lambda e: F.concat(F.lit("'"), F.regexp_replace(e, "'", "''"), F.lit("'")))
    return F.concat(F.lit("["), F.array_join(items, ", ", "null"), F.lit("]"))


def export_line(separator: str = ",") -> Column:
    fields = []
    for c in EXPORT_COLUMNS:
        col = F.col(c)
        if c == "write_ts":
            col = utc_text(col, TIME_FORMAT)
        elif c == "elements":
            col = _list_text(col)
        fields.append(_quoted(col.cast("string"), separator))
    return F.concat_ws(separator, *fields)


def positions(df: DataFrame, order: str) -> DataFrame:
    """``df`` with ``_pos``, the 1-based position of each row by ``order``, a column of unique values.

    Rows are cut into ranges of about ROWS_PER_RANGE rows, however far apart
    their values lie, and numbered within each.  The rows before each range come
    from a small table with one row per range.
    """
    ranges = df.count() // ROWS_PER_RANGE + 1
    ranged = stored(df.repartitionByRange(ranges, order).withColumn("_range", F.spark_partition_id()))
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    starts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).select("_range", before.alias("_before"))
    local = F.row_number().over(Window.partitionBy("_range").orderBy(order))
    return ranged.withColumn("_local", local).join(starts, "_range").withColumn(
        "_pos", F.col("_before") + F.col("_local")).drop("_range", "_before", "_local")


def export_lines(log: DataFrame, max_rows: int = 100_000, separator: str = ",") -> DataFrame:
    """(file, line_no, line): files numbered from 1, each with a header at line 0."""
    spark = log.sparkSession
    body = positions(log, "change_id").select(
        ((F.col("_pos") - 1) / max_rows).cast("bigint").cast("int").alias("file") + 1,
        ((F.col("_pos") - 1) % max_rows + 1).cast("bigint").alias("line_no"),
        export_line(separator).alias("line"),
    )
    body = body.withColumnRenamed(body.columns[0], "file")
    total = log.count()
    files = max(1, -(-total // max_rows))
    header = spark.range(1, files + 1).select(
        F.col("id").cast("int").alias("file"), F.lit(0).cast("bigint").alias("line_no"),
        F.lit(separator.join(EXPORT_COLUMNS)).alias("line"))
    return header.unionByName(body)


def write_export(lines: DataFrame, path: str) -> None:
    """Write each file's lines, in order, as text below ``path/file=<n>``."""
    (lines.repartition("file").sortWithinPartitions("file", "line_no").select("file", "line")
     .write.mode("overwrite").partitionBy("file").text(path))
