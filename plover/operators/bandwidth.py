"""Billable bandwidth: what each exporter carries in five-minute buckets, and a high percentile of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 300


def bucket_loads(flows: DataFrame, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """exporter, bucket (number since 1970) and bits per second, where there was a flow.

    The bytes of each flow are spread evenly from first_switched to last_switched,
    or fall on last_switched if that isn't later.  Flows without last_switched or
    bytes add nothing.
    """
    width = seconds * 1_000_000
    stop = F.unix_micros("last_switched")
    start = F.least(F.coalesce(F.unix_micros("first_switched"), stop), stop)
    known = flows.where(F.col("last_switched").isNotNull() & F.col("bytes").isNotNull()).select("exporter", "bytes", start.alias("start"), stop.alias("stop"))
    number = lambda at: F.floor(F.col(at) / width)
    spread = known.select("*", F.explode(F.sequence(number("start"), number("stop"))).alias("bucket"))
    inside = F.least("stop", (F.col("bucket") + 1) * width) - F.greatest("start", F.col("bucket") * width)
    part = F.when(F.col("stop") > F.col("start"), F.col("bytes") * (inside / (F.col("stop") - F.col("start")))).otherwise(F.col("bytes"))
    return spread.groupBy("exporter", "bucket").agg((F.sum(part.cast("double")) * 8 / seconds).alias("bps"))


def billable(flows: DataFrame, percent: int = 95, seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Mean, percentile and peak load of every exporter in ``flows`` (exporter, first_switched, last_switched, bytes).

    All exporters share the buckets from the first flow's start to the last
    flow's end; those without traffic count as 0.  The percentile is the least
    load that ``percent`` of the buckets don't exceed.  Without any flow there are
    no buckets, and all three are null.  An exporter's window holds one row per
    bucket, however many flows it sent.
    """
    loads = bucket_loads(flows, seconds)
    span = loads.agg((F.max("bucket") - F.min("bucket") + 1).alias("buckets"))
    quiet = F.col("buckets") - F.count(F.lit(1)).over(Window.partitionBy("exporter"))
    rank = F.row_number().over(Window.partitionBy("exporter").orderBy("bps"))
    ranked = loads.crossJoin(F.broadcast(span)).withColumns({"quiet": quiet, "rank": quiet + rank})
    enough = lambda buckets: buckets * 100 >= F.col("buckets") * percent
    found = ranked.groupBy(F.col("exporter").alias("sender")).agg(
        (F.sum("bps") / F.first("buckets")).alias("mean_bps"),
        F.min(F.when(enough(F.col("quiet")), F.lit(0.0)).when(enough(F.col("rank")), F.col("bps"))).alias("p95_bps"),
        F.max("bps").alias("peak_bps"))
    idle = F.when(F.col("buckets").isNotNull(), F.lit(0.0))
    return (flows.select("exporter").distinct().crossJoin(F.broadcast(span))
            .join(found, F.col("exporter").eqNullSafe(F.col("sender")), "left")
            .select("exporter", *(F.coalesce(c, idle).alias(c) for c in ("mean_bps", "p95_bps", "peak_bps"))))
