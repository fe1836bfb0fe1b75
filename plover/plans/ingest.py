"""Tweet CSV ingest: read the file, add hashtags and a country, publish JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import text as T
from plover.operators import places
from plover.sinks.quarantine import write_quarantine
from plover.sources.csv import read_tweet_csv

MESSAGE_FIELDS = ["_unit_id", "gender", "text", "hashtags", "tweet_count", "tweet_location",
                  "normalized_location", "user_timezone"]


def enrich_csv_rows(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """CSV rows (all text) to the eight wire fields plus the encoded message ``value``."""
    text_cols = ["_unit_id", "gender", "text", "tweet_count", "tweet_location", "user_timezone"]
    r = rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text_cols])
    r = places.location_country(r, "tweet_location", gazetteer, "normalized_location")
    r = r.withColumn("hashtags", T.hashtags("text"))
    value = F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return r.select(*MESSAGE_FIELDS, value.alias("value"))


def ingest_csv(spark: SparkSession, path: str, gazetteer: DataFrame, out: str) -> DataFrame:
    """Read the tweet CSV at ``path``, quarantine bad lines, publish messages below ``out``."""
    rows, bad = read_tweet_csv(spark, path)
    write_quarantine(bad, f"{out}/quarantine")
    msgs = enrich_csv_rows(rows, gazetteer)
    msgs.write.mode("overwrite").parquet(f"{out}/topic")
    return spark.read.parquet(f"{out}/topic")
