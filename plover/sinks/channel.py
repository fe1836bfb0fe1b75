"""Publishing payloads to a pub/sub channel, and printing results."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def channel_publish(df: DataFrame, client_factory: Callable[[], Any], value_col: str = "value",
                    channel: str = "tweets") -> None:
    """Forward every payload unchanged, from the executors, one client per partition.

    ``client_factory`` builds a client with ``publish(channel, payload)`` (for
    example a Redis client); it runs inside each task, so nothing passes
    through the Spark driver.
    """
    def run(rows) -> None:
        client = None
        for row in rows:
            if client is None:
                client = client_factory()
            client.publish(channel, row[value_col])
        if client is not None and hasattr(client, "close"):
            client.close()

    df.select(value_col).foreachPartition(run)


def start_channel_publish(stream: DataFrame, client_factory: Callable[[], Any], checkpoint: str,
                          value_col: str = "value", channel: str = "tweets") -> StreamingQuery:
    """Publish each micro-batch with ``channel_publish`` (at least once across restarts)."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _id: channel_publish(batch, client_factory, value_col, channel)).start())


def console_sink(df: DataFrame, n: int = 20) -> StreamingQuery | None:
    """Print results: the first ``n`` rows of a batch result, or each micro-batch of a stream."""
    if df.isStreaming:
        return df.writeStream.format("console").option("numRows", n).option("truncate", False).start()
    df.show(n, truncate=False)
    return None
