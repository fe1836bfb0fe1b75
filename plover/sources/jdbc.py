"""Polling a table over JDBC as a snapshot with its poll time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_poll(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                  partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
                  partitions: int = 8) -> DataFrame:
    """Read ``table`` whole over JDBC and add ``polled_at``.

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries.  The caller sets the cadence (for
    example a scheduler running one poll a minute) and writes the rows to an
    index keyed by the table key, so repeated polls replace documents.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", partitions))
    return reader.load().withColumn("polled_at", F.current_timestamp())
