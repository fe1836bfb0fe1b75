"""Reading tweet CSV files: bound by header or by position, and typed.

``plover.sources.quoted`` parses the records, many tasks to a file.  Everything
after that (typing, validation, quarantine) is plain Spark.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import records as R
from plover.functions.text import parse_integer
from plover.sources.quoted import read_csv_records

REASON_FIELD_COUNT = "wrong_field_count"
REASON_TOO_SHORT = "too_few_fields"


def _quarantined(records: DataFrame, reason: str) -> DataFrame:
    return records.select("path", "line_no", "line", F.lit(reason).alias("reason"), F.size("fields").alias("n_fields"))


def bind_fields(records: DataFrame, columns: Sequence[str], header: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): records bound to ``columns`` by position.

    With ``header`` the first record of each file is skipped.  Records whose
    field count differs from ``columns`` go to the quarantine with a reason.
    """
    recs = records.where("line_no > 1") if header else records
    ok = F.size("fields") == len(columns)
    rows = recs.where(ok).select("path", "line_no", "line", *[F.col("fields")[i].alias(c) for i, c in enumerate(columns)])
    return rows, _quarantined(recs.where(~ok), REASON_FIELD_COUNT)


def pick_fields(records: DataFrame, positions: Mapping[str, int], header: bool = True) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine): the fields at ``positions``, counted from 0, of records of any width, as text.

    Records that end before the last of these go to the quarantine with a
    reason; further fields don't matter.  Empty fields keep what the reader
    gives: null, or '' if quoted.
    """
    recs = records.where("line_no > 1") if header else records
    ok = F.size("fields") > max(positions.values())
    rows = recs.where(ok).select(*[F.col("fields")[i].alias(c) for c, i in positions.items()])
    return rows, _quarantined(recs.where(~ok), REASON_TOO_SHORT)


#: Where the wide raw tweet file has the fields that tweets are made from.
WIDE_FILE_POSITIONS = {"_unit_id": 0, "gender": 5, "text": 19, "tweet_count": 21, "tweet_location": 24, "user_timezone": 25}


def read_wide_tweet_csv(spark: SparkSession, path: str, positions: Mapping[str, int] = WIDE_FILE_POSITIONS) -> tuple[DataFrame, DataFrame]:
    """The used fields of the wide raw tweet file (Latin-1, with a header), and its quarantine of short lines.

    An empty field is '', quoted or not.
    """
    rows, short = pick_fields(read_csv_records(spark, path), positions)
    return rows.fillna(""), short


TWEET_FILE_COLUMNS = [
    "row_no", "_unit_id", "gender", "profile_name", "description", "retweet_count", "text", "tweet_coord",
    "tweet_count", "tweet_created", "tweet_location", "user_timezone",
]


def read_tweet_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                   columns: Sequence[str] = TWEET_FILE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """The raw tweet CSV as all-text columns, and its quarantine of malformed lines."""
    return bind_fields(read_csv_records(spark, path, encoding), columns, header=True)


#: Where the cleaned wide file has its fields, counted from 0; it has 27.
CLEANED_POSITIONS = {"row_no": 1, "_unit_id": 0, "gender": 5, "text": 19, "tweet_count": 21, "tweet_location": 26}


def read_cleaned_csv(spark: SparkSession, path: str) -> DataFrame:
    """The 27-field cleaned tweet file (UTF-8, spreadsheet quoting, no header).

    Fields are taken by position; empty fields, quoted or not, are null, as are
    fields that a line lacks.  The tweet count is read as a 64-bit number.
    """
    records = read_csv_records(spark, path, "UTF-8")
    fields = records.select(*[F.nullif(F.get("fields", F.lit(i)), F.lit("")).alias(c) for c, i in CLEANED_POSITIONS.items()])
    return fields.withColumns({"row_no": F.col("row_no").try_cast("bigint"), "tweet_count": parse_integer("tweet_count")})


def read_delimited(spark: SparkSession, path: str, columns: Sequence[str] = ("name", "text", "hashtags", "tweet_count"),
                   sep: str = "\t") -> DataFrame:
    """Typed text separated by ``sep``, taken literally, with no quoting: one row per LF-terminated line.

    Missing fields are null, extra fields dropped, empty fields null; the last
    column is a 32-bit integer count (null when not an integer in range).
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), re.escape(sep), -1)

    def field(i: int):
        c = F.try_element_at(parts, F.lit(i + 1))
        return F.when(c != "", c)

    cols = [field(i).alias(c) for i, c in enumerate(columns)]
    cols[-1] = parse_integer(field(len(columns) - 1), "int").alias(columns[-1])
    return lines.select(*cols)


def typed_import(rows: DataFrame, reject_limit: int | None = None, malformed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Bulk-load tweet-file rows (all text) into typed columns; (loaded, rejected).

    The empty field is the null marker; spaces around values are ignored.  A row
    is rejected when row_no is null or any non-null typed field fails to parse.
    Rejected rows come with their line, its number and the reason; lines that
    were ``malformed`` before typing are among them.  With ``reject_limit``, more
    rejects than that stop the job with an error.
    """
    def blank(c: str):
        t = F.trim(F.col(c))
        return F.when(t != "", t)

    created_txt = blank("tweet_created")
    coord_txt = blank("tweet_coord")
    where = ["path", "line_no", "line"]
    typed = rows.select(
        *where,
        parse_integer(blank("row_no")).alias("row_no"),
        parse_integer(blank("_unit_id")).alias("unit_id"),
        F.col("gender"),
        F.col("text"),
        parse_integer(blank("tweet_count")).alias("tweet_count"),
        parse_integer(blank("retweet_count"), "int").alias("retweet_count"),
        R.created_ts(created_txt).alias("created"),
        R.coord_array(coord_txt).alias("coord"),
        blank("row_no").alias("_row_no_t"),
        blank("_unit_id").alias("_unit_id_t"),
        blank("tweet_count").alias("_count_t"),
        blank("retweet_count").alias("_retweet_t"),
        created_txt.alias("_created_t"),
        coord_txt.alias("_coord_t"),
    )
    checks = [
        ("row_no", "_row_no_t"), ("unit_id", "_unit_id_t"), ("tweet_count", "_count_t"),
        ("retweet_count", "_retweet_t"), ("created", "_created_t"), ("coord", "_coord_t"),
    ]
    reason = F.when(F.col("row_no").isNull() & F.col("_row_no_t").isNull(), F.lit("null_key"))
    for target, source in checks:
        reason = reason.when(F.col(source).isNotNull() & F.col(target).isNull(), F.lit(f"bad_{target}"))
    typed = typed.withColumn("reason", reason)
    loaded = typed.where(F.col("reason").isNull()).select(
        "row_no", "unit_id", "gender", "text", "tweet_count", "retweet_count", "created", "coord")
    rejected = typed.where(F.col("reason").isNotNull()).select(*where, "reason")
    if malformed is not None:
        rejected = rejected.unionByName(malformed.select(*where, "reason"))
    if reject_limit is not None:
        n = rejected.limit(reject_limit + 1).count()
        if n > reject_limit:
            raise ValueError(f"more than {reject_limit} rejected rows")
    return loaded, rejected
