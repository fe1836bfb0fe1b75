"""Tweet jobs over a folder of tables: the keyed tweet table and its reports.

Each function takes a SparkSession and the folder holding the input tables and
returns the job's result DataFrame.  Jobs that store results write them below
the session's shared checkpoint folder and return what they stored.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover import tables
from plover.functions import blob
from plover.functions import records as R
from plover.functions import text as T
from plover.functions.utc import utc_instant, utc_text
from plover.operators import influence, messages, places, tweets
from plover.operators import keyed
from plover.operators.plan import fence
from plover.sinks import index, lifecycle, snapshots
from plover.sinks.channel import channel_publish
from plover.sinks.quarantine import write_quarantine


def _topic(spark: SparkSession, root: str, parsed: bool = True) -> DataFrame:
    """Messages of the tweet topic; those to be parsed are spread over all cores first."""
    return tables.read_table(spark, root, "tweet_messages", spread=parsed)


def _records(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "tweet_records")


def _places(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "places")


def tweet_table(spark: SparkSession, root: str) -> DataFrame:
    """The keyed tweet table over all messages of the tweet topic."""
    return tweets.tweet_table(_topic(spark, root))


# --- entities and words of the tweet file -------------------------------------------------

def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).select("row_no", T.hashtags("text").alias("hashtags"))


def extract_mentions(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).select("row_no", T.mentions("text").alias("mentions"))


def extract_urls(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).select("row_no", T.urls("text").alias("urls"))


def tokenize_words(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).select("row_no", T.words("text").alias("words"))


def word_frequency(spark: SparkSession, root: str) -> DataFrame:
    return tweets.word_counts(_records(spark, root), "text")


def latest_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Last line per tweet id of the tweet file (row_no is the version)."""
    recs = _records(spark, root)
    return keyed.latest_by_key(recs, "_unit_id", ["row_no"]).select(*recs.columns)


def filter_blank_key(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).where(T.has_content("tweet_location")).select("row_no", "tweet_location")


def schema_bind_cast(spark: SparkSession, root: str) -> DataFrame:
    return _records(spark, root).select(
        "row_no",
        F.col("_unit_id").alias("unit_id"),
        "gender",
        T.parse_integer("tweet_count").alias("tweet_count"),
        T.parse_integer("retweet_count").alias("retweet_count"),
        "tweet_location",
    )


def coerce_with_defaults(spark: SparkSession, root: str) -> DataFrame:
    recs = _records(spark, root).where(F.col("text").isNotNull() & (F.col("text") != ""))
    lat, lon = R.coord_parts(F.col("tweet_coord"))
    both = lat.isNotNull() & lon.isNotNull()
    return recs.select(
        "row_no",
        F.coalesce(T.parse_integer("tweet_count"), F.lit(0).cast("bigint")).alias("tweet_count"),
        F.coalesce(T.parse_integer("retweet_count", "int"), F.lit(0)).alias("retweet_count"),
        F.coalesce(R.created_ts(F.col("tweet_created")), utc_instant(R.EPOCH)).alias("created"),
        F.when(both, lat).otherwise(F.lit(0.0)).alias("latitude"),
        F.when(both, lon).otherwise(F.lit(0.0)).alias("longitude"),
    )


def location_totals(spark: SparkSession, root: str) -> DataFrame:
    return tweets.location_totals(_records(spark, root))


def location_country(spark: SparkSession, root: str) -> DataFrame:
    recs = _records(spark, root).select("row_no", "tweet_location")
    return places.location_country(recs, "tweet_location", _places(spark, root)).select(
        "row_no", "tweet_location", "country"
    )


def place_context(spark: SparkSession, root: str) -> DataFrame:
    recs = _records(spark, root).select("row_no", "tweet_location")
    return places.place_context(recs, "tweet_location", _places(spark, root)).select(
        "row_no", "countries", "regions", "cities"
    )


# --- the tweet topic -----------------------------------------------------------------------

def quarantine_split(spark: SparkSession, root: str) -> DataFrame:
    """Good/bad flag and reason per message; bad messages go to a quarantine folder."""
    topic = _topic(spark, root)
    flags = messages.quarantine_flags(topic)
    write_quarantine(flags.where(~F.col("good")).select("partition", "offset", "reason"),
                     tables.new_run_dir(spark, "quarantine_split"))
    return flags


def tweet_decode(spark: SparkSession, root: str) -> DataFrame:
    return messages.decode(_topic(spark, root))


def tweet_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Decode, quarantine, keep the latest message per id and write a snapshot."""
    return store_tweets(_topic(spark, root), tables.new_run_dir(spark, "tweet_store"))


def store_tweets(topic: DataFrame, store: str) -> DataFrame:
    """Load ``topic`` into the tweet table at ``<store>/table`` and return the snapshot.

    Bad messages go to ``<store>/quarantine``.  The table is written as a new
    version; the one being read is never overwritten.
    """
    spark = topic.sparkSession
    parsed = messages.classify(topic).select("partition", "offset", "timestamp", *messages.DECODED_COLUMNS, "reason")
    good, bad = messages.split_classified(tables.stored(parsed))
    write_quarantine(bad, f"{store}/quarantine")
    table = keyed.latest_by_key(messages.stored_rows(good), "unit_id", tweets.TWEET_VERSION).select(
        *messages.TWEET_TABLE_COLUMNS
    )
    v = snapshots.write_snapshot(table, f"{store}/table")
    return spark.read.parquet(snapshots.version_path(f"{store}/table", v))


def tweet_encode(spark: SparkSession, root: str) -> DataFrame:
    return encode_tweets(tweet_table(spark, root))


def encode_tweets(table: DataFrame) -> DataFrame:
    """The eight-field JSON wire message of each stored tweet, nulls written as null."""
    wire = F.struct(
        F.col("unit_id").alias("_unit_id"),
        F.col("gender"),
        F.col("tweet_text").alias("text"),
        F.col("hashtags"),
        F.col("tweet_count").cast("string").alias("tweet_count"),
        F.col("tweet_location"),
        F.col("normalized_location"),
        F.col("user_timezone"),
    )
    return table.select("unit_id", F.to_json(wire, {"ignoreNullFields": "false"}).alias("value"))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return tweets.hashtag_counts(tweet_table(spark, root))


def top_hashtags(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return tweets.top_hashtags_from_text(tweet_table(spark, root), k)


def legacy_hashtag_text(spark: SparkSession, root: str, clean: bool = False) -> DataFrame:
    return tweets.legacy_hashtag_tokens(tweet_table(spark, root), clean)


def country_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return tweets.country_top_hashtags(tweet_table(spark, root))


def hashtag_daily_top(spark: SparkSession, root: str) -> DataFrame:
    topic = _topic(spark, root)
    good, _ = messages.split(topic)
    return tweets.daily_top_hashtags(good.select("timestamp", "hashtags"))


def hashtag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Tags used together, with the number of stored tweets that hold both."""
    return tweets.hashtag_pairs(tweet_table(spark, root))


def tweet_hourly_countries(spark: SparkSession, root: str) -> DataFrame:
    """Tweets and messages per hour of broker time and country."""
    good, _ = messages.split(_topic(spark, root))
    return tweets.hourly_countries(good)


def tweet_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Tweets of the file that the table lacks or holds with other values, and those only the table has."""
    return tweets.load_audit(_records(spark, root), tweet_table(spark, root))


def field_match(spark: SparkSession, root: str, terms: tuple[str, ...] = ("breaking", "katen")) -> DataFrame:
    """Stored tweets whose text has a whole word equal to one of ``terms``."""
    table = tweet_table(spark, root)
    w = T.place_words(F.col("tweet_text"))
    found = F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.array_contains(w, t))
    return table.select("unit_id", found.alias("matched")).where(F.size("matched") > 0)


def entity_report(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags, mentions and named places of each stored tweet with text."""
    table = tweet_table(spark, root).where(F.col("tweet_text").isNotNull())
    ctx = places.place_context(table.select("unit_id", "tweet_text", "tweet_location"), "tweet_location",
                               _places(spark, root))
    return ctx.select(
        "unit_id",
        F.array_join(T.hashtags("tweet_text"), ",").alias("hashtags"),
        F.array_join(T.mentions("tweet_text"), ",").alias("mentions"),
        F.array_join("countries", ",").alias("countries"),
        F.array_join("regions", ",").alias("regions"),
        F.array_join("cities", ",").alias("cities"),
    )


def blob_convert(spark: SparkSession, root: str) -> DataFrame:
    topic = _topic(spark, root, parsed=False)
    return topic.select(
        "partition", "offset",
        F.octet_length("value").cast("int").alias("n_bytes"),
        blob.to_hex(F.col("value")).alias("hex"),
        blob.utf8_text(F.col("value")).alias("text"),
    )


def time_histogram(spark: SparkSession, root: str, interval: str = "1 hour") -> DataFrame:
    topic = _topic(spark, root, parsed=False)
    return (
        topic.groupBy(F.window("timestamp", interval).start.alias("bucket_start"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def time_range_filter(spark: SparkSession, root: str, start: str = "2026-03-08 00:00:00",
                      end: str = "2026-03-09 00:00:00") -> DataFrame:
    topic = _topic(spark, root, parsed=False)
    ts = F.col("timestamp")
    return topic.where((ts >= utc_instant(start)) & (ts < utc_instant(end))).select(
        "partition", "offset", "timestamp", "value"
    )


def row_count(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Rows of each table, and the count taken after a limit (a quick check)."""
    names = ["tweet_records", "tweet_messages", "access_lines", "flow_records", "cell_writes"]
    parts = []
    for name in names:
        t = tables.read_table(spark, root, name)
        total = t.agg(F.count(F.lit(1)).alias("rows"))
        limited = t.limit(limit).agg(F.count(F.lit(1)).alias("limited_rows"))
        parts.append(total.select(F.lit(name).alias("table_name"), "rows", limited.scalar().alias("limited_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- stored aggregates and their dashboards ------------------------------------------------

def hashtag_top20_job(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 tags of the tweet table, stored by key and indexed."""
    run = tables.new_run_dir(spark, "hashtag_top20_job")
    return run_hashtag_job(tweet_table(spark, root), run)


def run_hashtag_job(table: DataFrame, run: str, k: int = 20) -> DataFrame:
    top = tweets.top_tags(tweets.hashtag_counts(table), k).select("hashtag", "count")
    return _store_aggregate(top, f"{run}/hashtagcount", f"{run}/index", "hashtagcount", "hashtag")


def country_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """tweet_count summed per country, stored by key and indexed."""
    run = tables.new_run_dir(spark, "country_totals_job")
    return run_country_job(tweet_table(spark, root), run)


def run_country_job(table: DataFrame, run: str) -> DataFrame:
    totals = tweets.country_totals(table)
    return _store_aggregate(totals, f"{run}/tweetcount", f"{run}/index", "tweetcount", "tweet_location")


def _store_aggregate(rows: DataFrame, table_root: str, index_root: str, index_name: str, key: str,
                     mode: str = "merge") -> DataFrame:
    spark = rows.sparkSession
    old = snapshots.read_snapshot(spark, table_root)
    merged = rows if old is None else keyed.aggregate_upsert(old, rows, key, mode)
    v = snapshots.write_snapshot(merged, table_root)
    stored = spark.read.parquet(snapshots.version_path(table_root, v))
    index.write_index(index.json_documents(stored, index_name, key), index_root)
    return stored


def aggregate_poll_index(spark: SparkSession, root: str, polls: int = 2) -> DataFrame:
    """Poll both aggregate tables into the search index, keyed by table key."""
    run = tables.new_run_dir(spark, "aggregate_poll_index")
    table = tweet_table(spark, root)
    run_hashtag_job(table, run)
    run_country_job(table, run)
    for _ in range(polls):
        poll_tables(spark, {"hashtagcount": ("hashtag", f"{run}/hashtagcount"),
                            "tweetcount": ("tweet_location", f"{run}/tweetcount")}, f"{run}/polled")
    return index.read_index(spark, f"{run}/polled").select("index_name", "doc_id", "document", "polled_at")


def poll_tables(spark: SparkSession, sources: dict[str, tuple[str, str]], index_root: str) -> None:
    """Read each table whole and write its rows as documents with the key as id."""
    docs = None
    for name, (key, path) in sources.items():
        t = snapshots.read_snapshot(spark, path)
        if t is None:
            continue
        d = index.json_documents(t, name, key).withColumn("polled_at", F.current_timestamp())
        docs = d if docs is None else docs.unionByName(d)
    if docs is not None:
        index.write_index(docs, index_root)


def channel_documents(topic: DataFrame) -> DataFrame:
    """Tweet-index documents of channel payloads; unparsable ones are tagged."""
    c = fence(messages.with_object(topic.select("partition", "offset", "timestamp", "value")))
    iso = utc_text(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    parsed = F.col("_obj").isNotNull()
    body = F.expr(r"trim(BOTH ' \t\r\n' FROM _text)")
    empty_obj = F.coalesce(F.size(F.json_object_keys(body)) == 0, F.lit(False))
    with_ts = F.concat(
        F.expr("substring(trim(BOTH ' \\t\\r\\n' FROM _text), 1, length(trim(BOTH ' \\t\\r\\n' FROM _text)) - 1)"),
        F.when(empty_obj, F.lit("")).otherwise(F.lit(",")),
        F.lit('"@timestamp":"'), iso, F.lit('"}'),
    )
    failed = F.to_json(
        F.struct(
            F.make_valid_utf8(F.col("_text")).alias("message"),
            iso.alias("@timestamp"),
            F.array(F.lit("_jsonparsefailure")).alias("tags"),
        ),
        {"ignoreNullFields": "false"},
    )
    return c.select(
        F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("doc_id"),
        parsed.alias("parsed"),
        F.col("timestamp").alias("event_ts"),
        F.when(parsed, with_ts).otherwise(failed).alias("document"),
    )


def channel_to_index(spark: SparkSession, root: str, client_factory: Callable[[], Any] | None = None) -> DataFrame:
    """Forward every message to the channel and index it as a timestamped document.

    Without a client, the channel is the folder ``channel`` of this run.
    """
    run = tables.new_run_dir(spark, "channel_to_index")
    topic = _topic(spark, root)
    if client_factory is None:
        topic.select("value").write.parquet(f"{run}/channel")
    else:
        channel_publish(topic, client_factory)
    docs = channel_documents(topic)
    index.write_index(docs.withColumn("index_name", F.lit("tweets")), f"{run}/index")
    return index.read_index(spark, f"{run}/index").select("doc_id", "parsed", "event_ts", "document")


def migrate_legacy_table(spark: SparkSession, table: str, quarantine: str, drop_old: bool = False) -> DataFrame:
    """Replace the old all-text tweet table stored at ``table`` by a typed one, and return that.

    Rows whose tags are no list go to ``quarantine``.  The old table stays
    readable as an earlier version unless ``drop_old`` is set.
    """
    rows, bad = tweets.typed_from_legacy(snapshots.read_snapshot(spark, table))
    write_quarantine(bad, quarantine)
    lifecycle.replace_table(rows, table, drop_old)
    return snapshots.read_snapshot(spark, table)


def mention_influence(spark: SparkSession, root: str) -> DataFrame:
    """Users ranked by who mentions them in the tweet file."""
    return influence.influence(influence.mention_pairs(tables.read_table(spark, root, "tweet_records")))


# --- reference SQL (DuckDB, over the tables as views) --------------------------------------
# Each constant states what the query of the same name returns, written
# independently of the DataFrame code, and is compared with it in the tests.

_INT_TEXT = "'^[+-]?[0-9]+$'"

# Good messages with their wire fields typed as the tweet table stores them.
_MESSAGE_FIELDS_SQL = f"""
WITH decoded AS (
  SELECT "partition", "offset", "timestamp", try(decode(value)) AS s FROM tweet_messages
), objects AS (
  SELECT "partition", "offset", "timestamp", s::JSON AS j FROM decoded
  WHERE s IS NOT NULL AND json_valid(s) AND json_type(s::JSON) = 'OBJECT'
), fields AS (
  SELECT "partition", "offset", "timestamp",
    CASE WHEN json_type(j, '$._unit_id') = 'VARCHAR' AND j->>'$._unit_id' <> '' THEN j->>'$._unit_id'
         WHEN json_type(j, '$._unit_id') IN ('BIGINT', 'UBIGINT') THEN j->>'$._unit_id' END AS unit_id,
    CASE WHEN json_type(j, '$.gender') = 'VARCHAR' THEN j->>'$.gender' END AS gender,
    CASE WHEN json_type(j, '$.text') = 'VARCHAR' THEN j->>'$.text' END AS tweet_text,
    CASE WHEN json_type(j, '$.hashtags') = 'ARRAY' THEN from_json(json_extract(j, '$.hashtags'), '["VARCHAR"]') END
      AS hashtags,
    CASE WHEN json_type(j, '$.tweet_count') = 'VARCHAR' AND regexp_matches(trim(j->>'$.tweet_count', ' '), {_INT_TEXT})
           THEN TRY_CAST(trim(j->>'$.tweet_count', ' ') AS BIGINT)
         WHEN json_type(j, '$.tweet_count') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.tweet_count' AS BIGINT)
    END AS tweet_count,
    CASE WHEN json_type(j, '$.tweet_count') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN j->>'$.tweet_count' END
      AS tweet_count_text,
    CASE WHEN json_type(j, '$.tweet_location') = 'VARCHAR' THEN j->>'$.tweet_location' END AS tweet_location,
    CASE WHEN json_type(j, '$.normalized_location') = 'VARCHAR' THEN j->>'$.normalized_location' END
      AS normalized_location,
    CASE WHEN json_type(j, '$.user_timezone') = 'VARCHAR' THEN j->>'$.user_timezone' END AS user_timezone
  FROM objects
)
"""

# The keyed tweet table: good messages, the latest per unit_id by (timestamp, partition, offset).
TWEET_TABLE_SQL = _MESSAGE_FIELDS_SQL + """
SELECT unit_id, gender, tweet_text, hashtags, tweet_count, tweet_location, normalized_location, user_timezone,
       "timestamp" AS ingest_ts, "partition" AS source_partition, "offset" AS source_offset
FROM fields WHERE unit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

# Every good message in stored-row shape, tweet_count as sent.
TWEET_DECODE_SQL = _MESSAGE_FIELDS_SQL + """
SELECT "partition", "offset", unit_id, gender, tweet_text, hashtags, tweet_count_text AS tweet_count,
       tweet_location, normalized_location, user_timezone
FROM fields WHERE unit_id IS NOT NULL
"""

TWEET_STORE_UPSERT_SQL = TWEET_TABLE_SQL

HASHTAG_PATTERN_SQL = T.HASHTAG_PATTERN.replace("'", "''")

EXTRACT_HASHTAGS_SQL = f"""
SELECT row_no, coalesce(regexp_extract_all(text, '{HASHTAG_PATTERN_SQL}', 1), []::VARCHAR[]) AS hashtags
FROM tweet_records
"""

EXTRACT_MENTIONS_SQL = f"""
SELECT row_no, coalesce(regexp_extract_all(text, '{T.MENTION_PATTERN}', 1), []::VARCHAR[]) AS mentions
FROM tweet_records
"""

EXTRACT_URLS_SQL = f"""
SELECT row_no, coalesce(regexp_extract_all(text, '{T.URL_PATTERN}', 1), []::VARCHAR[]) AS urls
FROM tweet_records
"""

TOKENIZE_WORDS_SQL = """
SELECT row_no, coalesce(regexp_extract_all(text, '[^ ",()*]+', 0), []::VARCHAR[]) AS words FROM tweet_records
"""

WORD_FREQUENCY_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^ ",()*]+', 0)) AS word FROM tweet_records WHERE text IS NOT NULL)
GROUP BY word
"""

LATEST_BY_KEY_SQL = """
SELECT * FROM tweet_records WHERE _unit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _unit_id ORDER BY row_no DESC) = 1
"""

FILTER_BLANK_KEY_SQL = """
SELECT row_no, tweet_location FROM tweet_records
WHERE tweet_location IS NOT NULL AND regexp_matches(tweet_location, '[^\\x{00}-\\x{20}]')
"""

_PARSE_LONG = "CASE WHEN regexp_matches(trim({c}, ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({c}, ' ') AS BIGINT) END"

SCHEMA_BIND_CAST_SQL = f"""
SELECT row_no, _unit_id AS unit_id, gender, {_PARSE_LONG.format(c='tweet_count')} AS tweet_count,
       {_PARSE_LONG.format(c='retweet_count')} AS retweet_count, tweet_location
FROM tweet_records
"""

LOCATION_TOTALS_SQL = f"""
SELECT tweet_location, sum({_PARSE_LONG.format(c='tweet_count')})::BIGINT AS tweet_count
FROM tweet_records GROUP BY tweet_location
"""

TIME_HISTOGRAM_SQL = """
SELECT make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS bucket_start, count(*) AS messages
FROM tweet_messages GROUP BY 1
"""

TIME_RANGE_FILTER_SQL = """
SELECT "partition", "offset", "timestamp", value FROM tweet_messages
WHERE "timestamp" >= TIMESTAMPTZ '2026-03-08 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-03-09 00:00:00+00'
"""

ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT * FROM {t} LIMIT 10)) AS limited_rows"
    for t in ["tweet_records", "tweet_messages", "access_lines", "flow_records", "cell_writes"]
)

BLOB_CONVERT_SQL = """
SELECT "partition", "offset", octet_length(value)::INTEGER AS n_bytes, lower(hex(value)) AS hex,
       try(decode(value)) AS text
FROM tweet_messages
"""

HASHTAG_COUNTS_SQL = f"""
WITH tweet AS ({TWEET_TABLE_SQL})
SELECT tag AS hashtag, count(*) AS count
FROM (SELECT unnest(hashtags) AS tag FROM tweet) WHERE tag IS NOT NULL AND tag <> '' GROUP BY tag
"""

TOP_HASHTAGS_SQL = f"""
WITH tweet AS ({TWEET_TABLE_SQL}),
counts AS (
  SELECT tag AS hashtag, count(*) AS count
  FROM (SELECT unnest(regexp_extract_all(tweet_text, '{HASHTAG_PATTERN_SQL}', 1)) AS tag FROM tweet
        WHERE tweet_text IS NOT NULL)
  GROUP BY tag
)
SELECT (row_number() OVER (ORDER BY count DESC, hashtag))::INTEGER AS rank, hashtag, count
FROM counts ORDER BY count DESC, hashtag LIMIT 20
"""

HASHTAG_TOP20_JOB_SQL = f"""
WITH counts AS ({HASHTAG_COUNTS_SQL})
SELECT hashtag, count FROM counts ORDER BY count DESC, hashtag LIMIT 20
"""

COUNTRY_TOTALS_JOB_SQL = f"""
WITH tweet AS ({TWEET_TABLE_SQL})
SELECT normalized_location AS tweet_location, sum(tweet_count)::BIGINT AS tweet_count
FROM tweet WHERE regexp_matches(normalized_location, '[^\\x{{00}}-\\x{{20}}]')
GROUP BY normalized_location
"""

QUARANTINE_SPLIT_SQL = """
WITH d AS (SELECT "partition", "offset", try(decode(value)) AS s FROM tweet_messages),
c AS (
  SELECT "partition", "offset",
    CASE WHEN s IS NULL THEN 'not_utf8'
         WHEN NOT json_valid(s) OR json_type(s::JSON) <> 'OBJECT' THEN 'not_json_object'
         WHEN NOT coalesce((json_type(s::JSON, '$._unit_id') = 'VARCHAR' AND s::JSON->>'$._unit_id' <> '')
                           OR json_type(s::JSON, '$._unit_id') IN ('BIGINT', 'UBIGINT'), false) THEN 'missing_id'
    END AS reason
  FROM d
)
SELECT "partition", "offset", reason IS NULL AS good, reason FROM c
"""

COUNTRY_TOP_HASHTAGS_SQL = f"""
WITH tweet AS ({TWEET_TABLE_SQL}),
pairs AS (
  SELECT normalized_location AS country, tag AS hashtag, count(*) AS count
  FROM (SELECT normalized_location, unnest(hashtags) AS tag FROM tweet
        WHERE regexp_matches(normalized_location, '[^\\x{{00}}-\\x{{20}}]'))
  WHERE tag IS NOT NULL AND tag <> '' GROUP BY 1, 2
),
parents AS (
  SELECT country, sum(count)::BIGINT AS country_tags,
         row_number() OVER (ORDER BY sum(count) DESC, country) AS country_rank
  FROM pairs GROUP BY country
)
SELECT p.country, p.country_rank::INTEGER AS country_rank, p.country_tags, c.hashtag,
       (row_number() OVER (PARTITION BY c.country ORDER BY c.count DESC, c.hashtag))::INTEGER AS tag_rank, c.count
FROM pairs c JOIN parents p USING (country) WHERE p.country_rank <= 10
QUALIFY tag_rank <= 5
"""


HASHTAG_DAILY_TOP_SQL = _MESSAGE_FIELDS_SQL + """,
counts AS (
  SELECT day, tag AS hashtag, count(*) AS count
  FROM (SELECT timezone('UTC', "timestamp")::DATE AS day, unnest(hashtags) AS tag FROM fields
        WHERE unit_id IS NOT NULL)
  WHERE tag IS NOT NULL AND tag <> '' GROUP BY 1, 2
)
SELECT day, hashtag, rank::INTEGER AS rank, count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, hashtag) AS rank FROM counts
) WHERE rank <= 5
"""
