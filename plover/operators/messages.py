"""Decoding tweet topic messages into stored-row shape, with a quarantine.

A message value is good when it is valid UTF-8 holding exactly one JSON object
whose ``_unit_id`` is a non-empty string or an integer.  Everything is done with
Spark's built-in UTF-8 validation, variant parsing and JSON functions; one
variant parse per message gives both the strictness check and the field types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions.text import parse_integer
from plover.operators.plan import fence

# Wire fields of a tweet message, in message order.
WIRE_FIELDS = [
    "_unit_id", "gender", "text", "hashtags", "tweet_count",
    "tweet_location", "normalized_location", "user_timezone",
]

# Appended after the value inside a JSON array: a value that is one complete
# JSON object parses as a two-element array ending with this marker, while
# trailing junk, a second object or a truncated value does not.
_END_MARK = "plover:end-of-value:5d41402abc4b"

REASON_NOT_UTF8 = "not_utf8"
REASON_NOT_JSON_OBJECT = "not_json_object"
REASON_MISSING_ID = "missing_id"

_INTEGER_JSON = r"^-?[0-9]+$"


def with_object(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_text`` (value as text), ``_utf8`` (whether it is valid) and ``_obj`` (its one JSON object as a variant, or null)."""
    text = F.col(value_col).cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _END_MARK + '"]')))
    out = df.withColumn("_text", text).withColumn(
        "_utf8", F.coalesce(F.is_valid_utf8(text), F.lit(False))
    ).withColumn("_wrapped", F.when(F.col("_utf8"), wrapped))
    whole = (
        (F.try_variant_get("_wrapped", "$[1]", "string") == F.lit(_END_MARK))
        & F.try_variant_get("_wrapped", "$[2]", "variant").isNull()
    )
    obj = F.variant_get("_wrapped", "$[0]", "variant")
    # The value parsed as one JSON value; it is an object when its first non-blank character is '{'.
    is_object = F.col("_text").rlike(r"^[ \t\r\n]*\{")
    return out.withColumn("_obj", F.when(whole & is_object, obj)).drop("_wrapped")


def classify(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded wire fields and a ``reason`` (null for good messages).

    Adds ``_text`` (value as text), ``_obj`` (the object as a variant) and one
    typed column per wire field; callers drop what they do not need.
    """
    out = with_object(df, value_col)
    # Raw JSON text of the two fields that may be numbers, so that 3.0 and 3 stay apart.
    raw = F.from_json(
        F.col("_text"), "struct<_unit_id:string,tweet_count:string>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    out = out.withColumn("_raw", F.when(F.col("_obj").isNotNull(), raw))
    # All wire fields in one variant cast; each field's JSON type is read from the
    # first character of its (small) JSON text: '"' string, '[' array, digit or '-'
    # number, 'n' null, and so on.
    field_struct = "struct<" + ",".join(f"{f}:variant" for f in WIRE_FIELDS) + ">"
    out = out.withColumn("_f", F.variant_get("_obj", "$", field_struct))
    out = out.withColumn("_k", F.struct(*[F.substring(F.to_json(F.col("_f")[f]), 1, 1).alias(f) for f in WIRE_FIELDS]))

    def kind(name: str) -> Column:
        return F.col("_k")[name]

    def as_string(name: str) -> Column:
        return F.when(kind(name) == '"', F.variant_get(F.col("_f")[name], "$", "string"))

    def is_number(name: str) -> Column:
        return kind(name).rlike("^[-0-9]$")

    raw_id = F.col("_raw._unit_id")
    unit_id = F.when((kind("_unit_id") == '"') & (as_string("_unit_id") != ""), as_string("_unit_id")).when(
        is_number("_unit_id") & raw_id.rlike(_INTEGER_JSON), raw_id)
    raw_count = F.col("_raw.tweet_count")
    count_text = F.when(kind("tweet_count") == '"', as_string("tweet_count")).when(
        is_number("tweet_count") & raw_count.rlike(_INTEGER_JSON), raw_count)
    count_long = F.when(kind("tweet_count") == '"', parse_integer(as_string("tweet_count"))).when(
        is_number("tweet_count") & raw_count.rlike(_INTEGER_JSON), raw_count.try_cast("bigint"))
    tags = F.when(kind("hashtags") == "[", F.try_variant_get(F.col("_f")["hashtags"], "$", "array<string>"))
    out = out.select(
        "*",
        unit_id.alias("unit_id"),
        as_string("gender").alias("gender"),
        as_string("text").alias("tweet_text"),
        tags.alias("hashtags"),
        count_text.alias("tweet_count_text"),
        count_long.alias("tweet_count_long"),
        as_string("tweet_location").alias("tweet_location"),
        as_string("normalized_location").alias("normalized_location"),
        as_string("user_timezone").alias("user_timezone"),
    )
    reason = (
        F.when(~F.col("_utf8"), F.lit(REASON_NOT_UTF8))
        .when(F.col("_obj").isNull(), F.lit(REASON_NOT_JSON_OBJECT))
        .when(F.col("unit_id").isNull(), F.lit(REASON_MISSING_ID))
    )
    return fence(out.withColumn("reason", reason).drop("_utf8", "_raw", "_f", "_k"))


_WORK_COLS = ["_text", "_obj"]

#: The wire fields as ``classify`` decodes them.
DECODED_COLUMNS = [
    "unit_id", "gender", "tweet_text", "hashtags", "tweet_count_text", "tweet_count_long",
    "tweet_location", "normalized_location", "user_timezone",
]


def quarantine_flags(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset, good and reason."""
    c = classify(messages.select("partition", "offset", "value"))
    return c.select(
        "partition", "offset", F.col("reason").isNull().alias("good"), "reason"
    )


def split(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad) messages; bad rows keep partition, offset, timestamp and reason."""
    return split_classified(classify(messages))


def split_classified(c: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same from the output of ``classify``, which a job that uses both parts stores first."""
    good = c.where(F.col("reason").isNull()).drop(*_WORK_COLS, "reason")
    bad = c.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "reason")
    return good, bad


def decode(messages: DataFrame) -> DataFrame:
    """Good messages in stored-row shape, repeats kept (tweet_count as sent text)."""
    good, _ = split(messages)
    return good.select(
        "partition", "offset", "unit_id", "gender", "tweet_text", "hashtags",
        F.col("tweet_count_text").alias("tweet_count"),
        "tweet_location", "normalized_location", "user_timezone",
    )


TWEET_TABLE_COLUMNS = [
    "unit_id", "gender", "tweet_text", "hashtags", "tweet_count", "tweet_location",
    "normalized_location", "user_timezone", "ingest_ts", "source_partition", "source_offset",
]


def stored_rows(good: DataFrame) -> DataFrame:
    """Good decoded messages as tweet-table rows, one per message."""
    return good.select(
        "unit_id", "gender", "tweet_text", "hashtags",
        F.col("tweet_count_long").alias("tweet_count"),
        "tweet_location", "normalized_location", "user_timezone",
        F.col("timestamp").alias("ingest_ts"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
