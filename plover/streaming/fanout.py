"""One tweet topic feeding several consumers, each at its own pace.

Every consumer is a streaming query with a checkpoint of its own, so it can be
stopped, restarted or moved without the others noticing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.operators.plan import spread
from plover.plans.tweets import channel_documents
from plover.sinks.buckets import read_buckets
from plover.streaming.jobs import start_relay, start_tweet_upsert

SINKS = ("table", "index", "relay")


def start_index(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Write each message as a document of the tweet index, with its partition and offset.

    A replayed batch replaces its own documents, so none is kept twice.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        place = F.split("doc_id", ":")
        docs = channel_documents(spread(batch)).withColumns({"partition": place[0].cast("int"), "offset": place[1].cast("bigint")})
        docs.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")

    return stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).start()


def start_broker_relay(stream: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Copy every message value to a second topic of Kafka brokers, without keys.

    Kafka takes a batch again if the query fails while writing it; ``start_relay``
    to files repeats nothing.
    """
    return (stream.select("value").writeStream.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())


def start_fanout(read: Callable[[], DataFrame], root: str, sinks: Iterable[str] = SINKS) -> dict[str, StreamingQuery]:
    """Start the consumers ``sinks`` of a topic, each on a stream of its own that ``read`` returns.

    Results go to ``<root>/<sink>``; a consumer that ran before goes on where it
    stopped.
    """
    start = {"table": start_tweet_upsert, "index": start_index, "relay": start_relay}
    return {sink: start[sink](read(), f"{root}/{sink}", f"{root}/checkpoints/{sink}") for sink in sinks}


def read_fanout(spark: SparkSession, root: str) -> DataFrame:
    """What the consumers have taken in: sink, unit_id, partition, offset and value, null where a sink has no such thing."""
    columns = {"unit_id": "string", "partition": "int", "offset": "bigint", "value": "binary"}
    table = read_buckets(spark, f"{root}/table/table")
    parts = {
        "table": None if table is None else table.select(
            "unit_id", F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset")),
        "index": spark.read.parquet(f"{root}/index").select("partition", "offset"),
        "relay": spark.read.parquet(f"{root}/relay").select("value"),
    }
    rows = spark.createDataFrame([], "sink string, " + ", ".join(f"{name} {kind}" for name, kind in columns.items()))
    for sink, part in parts.items():
        if part is not None:
            rows = rows.unionByName(part.withColumn("sink", F.lit(sink)), allowMissingColumns=True)
    return rows
