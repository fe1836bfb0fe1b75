"""Streams over files arriving one by one, restarted after every file, equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from plover.operators import tweets
from plover.operators.plan import spread
from plover.tables import new_run_dir

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _msg(part, off, minutes, obj):
    value = obj if isinstance(obj, (bytes, type(None))) else json.dumps(obj).encode()
    return (None, bytearray(value) if value is not None else None, "tweets", part, off,
            T0 + dt.timedelta(minutes=minutes), 0)


# Messages made up for the test: a re-sent id with new tags, a late message that
# carries an older timestamp, a truncated value and one without an id.
BATCHES = [
    [_msg(0, 0, 0, {"_unit_id": "1", "text": "#a x", "hashtags": ["a"], "tweet_count": "5",
                    "normalized_location": "Bexqua"}),
     _msg(1, 0, 1, {"_unit_id": "2", "text": "#c", "hashtags": ["c", "c"], "tweet_count": 2,
                    "normalized_location": "Zuvor"})],
    [_msg(0, 1, 30, {"_unit_id": "1", "text": "#b y", "hashtags": ["b"], "tweet_count": "7",
                     "normalized_location": "Bexqua"}),
     _msg(1, 1, 2, b'{"_unit_id": "3", "text": "cut'),
     _msg(1, 2, 3, {"text": "no id"})],
    [_msg(0, 2, -90, {"_unit_id": "2", "text": "late", "hashtags": [], "tweet_count": "1",
                      "normalized_location": "Zuvor"}),
     _msg(1, 3, 45, {"_unit_id": "4", "text": "#b", "hashtags": ["b"], "tweet_count": None,
                     "normalized_location": ""})],
]


def test_one_row_group_cut_into_many_splits_is_spread(spark, tmp_path):
    spark.range(200_000).coalesce(1).write.parquet(f"{tmp_path}/t")
    size = sum(f.stat().st_size for f in (tmp_path / "t").glob("*.parquet"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(size // 5))
    try:
        df = spark.read.parquet(f"{tmp_path}/t")
        assert df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
        rows = spread(df).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == spark.sparkContext.defaultParallelism and max(r["count"] for r in rows) < 100_000
