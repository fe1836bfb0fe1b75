"""Tweet analytics: the keyed tweet table and its aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions import text as T
from plover.functions.utc import utc_date
from plover.operators import messages
from plover.operators.keyed import latest_by_key
from plover.operators.ranking import top_n

TWEET_VERSION = ["ingest_ts", "source_partition", "source_offset"]

TWEET_TABLE_SCHEMA = (
    "unit_id string, gender string, tweet_text string, hashtags array<string>, tweet_count bigint, "
    "tweet_location string, normalized_location string, user_timezone string, ingest_ts timestamp, "
    "source_partition int, source_offset bigint"
)


def tweet_table(topic: DataFrame) -> DataFrame:
    """The keyed tweet table built from tweet topic messages.

    Per unit_id the good message with the greatest (timestamp, partition, offset)
    wins whole.
    """
    good, _ = messages.split(topic)
    rows = messages.stored_rows(good)
    return latest_by_key(rows, "unit_id", TWEET_VERSION).select(*messages.TWEET_TABLE_COLUMNS)


def _tag_occurrences(tags: Column) -> Column:
    return F.explode(F.filter(tags, lambda t: t.isNotNull() & (t != "")))


def hashtag_counts(table: DataFrame, tags_col: str = "hashtags") -> DataFrame:
    """Occurrences of every tag over all lists; a tag twice in a list counts twice."""
    return (
        table.select(_tag_occurrences(F.col(tags_col)).alias("hashtag"))
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_tags(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tags, ties to the tag first by code point."""
    return top_n(counts, [F.col("count").desc(), F.col("hashtag").asc()], k)


def top_hashtags_from_text(table: DataFrame, k: int = 20, text_col: str = "tweet_text") -> DataFrame:
    """Top ``k`` tags re-extracted from each row's latest text, with rank."""
    counts = table.select(F.explode(T.hashtags(F.col(text_col))).alias("hashtag")).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("count")
    )
    return top_tags(counts, k).select("rank", "hashtag", "count")


def country_totals(table: DataFrame) -> DataFrame:
    """Sum of tweet_count per normalized_location, blank countries dropped.

    The filter runs after the aggregate on purpose: it is on the grouping key, so
    Catalyst pushes it below the aggregate and into the scan anyway.
    """
    return (
        table.groupBy("normalized_location")
        .agg(F.try_sum("tweet_count").alias("tweet_count"))
        .where(T.has_content(F.col("normalized_location")))
        .select(F.col("normalized_location").alias("tweet_location"), "tweet_count")
    )


AGGREGATE_SCHEMA = "target string, agg_key string, rows bigint, counted bigint, amount decimal(38,0)"


def aggregate_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """What tag counts and country totals change by when ``before`` is replaced by ``after`` in the tweet table.

    ``rows`` counts tags, or tweets of a country; ``amount`` sums the ``counted``
    tweet counts that are not null.
    """
    def entries(table: DataFrame, sign: int) -> DataFrame:
        tags = F.transform(F.filter("hashtags", lambda t: t.isNotNull() & (t != "")), lambda t: F.struct(
            F.lit("hashtagcount").alias("target"), t.alias("agg_key"), F.lit(None).cast("bigint").alias("tweet_count")))
        country = F.array(F.struct(F.lit("tweetcount").alias("target"), F.col("normalized_location").alias("agg_key"), "tweet_count"))
        none = F.array().cast("array<struct<target: string, agg_key: string, tweet_count: bigint>>")
        both = F.concat(F.coalesce(tags, none), F.when(T.has_content("normalized_location"), country).otherwise(none))
        return table.select(F.inline(both)).withColumn("sign", F.lit(sign))

    changes = entries(after, 1) if before is None else entries(after, 1).union(entries(before, -1))
    summed = changes.groupBy("target", "agg_key").agg(
        F.sum("sign").alias("rows"), F.sum(F.when(F.col("tweet_count").isNotNull(), F.col("sign")).otherwise(0)).alias("counted"),
        F.coalesce(F.sum(F.col("tweet_count").cast("decimal(20,0)") * F.col("sign")), F.lit(0)).cast("decimal(38,0)").alias("amount"))
    return summed.where("rows <> 0 OR counted <> 0 OR amount <> 0")


def summed_aggregates(changes: DataFrame) -> DataFrame:
    """One row per target and key; keys whose tweets have all gone keep a row of zeros."""
    return changes.groupBy("target", "agg_key").agg(
        F.sum("rows").alias("rows"), F.sum("counted").alias("counted"), F.sum("amount").cast("decimal(38,0)").alias("amount"))


def current_aggregates(summed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tag counts, country totals) as ``hashtag_counts`` and ``country_totals`` give them."""
    there = summed.where("rows > 0")
    total = F.when(F.col("counted") > 0, F.col("amount").try_cast("bigint")).alias("tweet_count")
    return (there.where("target = 'hashtagcount'").select(F.col("agg_key").alias("hashtag"), F.col("rows").alias("count")),
            there.where("target = 'tweetcount'").select(F.col("agg_key").alias("tweet_location"), total))


def location_totals(records: DataFrame) -> DataFrame:
    """Sum of parsed tweet_count per raw tweet_location, null and '' kept as groups."""
    return records.groupBy("tweet_location").agg(F.try_sum(T.parse_integer("tweet_count")).alias("tweet_count"))


def word_counts(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of every word over all texts, compared exactly."""
    return (
        df.select(F.explode(T.words(F.col(text_col))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def country_top_hashtags(table: DataFrame, countries: int = 10, tags: int = 5) -> DataFrame:
    """Top ``tags`` tags within each of the top ``countries`` countries by tag use."""
    from plover.operators.ranking import nested_top_n

    pairs = (
        table.where(T.has_content(F.col("normalized_location")))
        .select(F.col("normalized_location").alias("country"), _tag_occurrences(F.col("hashtags")).alias("hashtag"))
        .groupBy("country", "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    parents = pairs.groupBy("country").agg(F.sum("count").alias("country_tags"))
    out = nested_top_n(
        pairs, "country", "hashtag", "count", countries, tags, parents,
        [F.col("country_tags").desc(), F.col("country").asc()],
        [F.col("count").desc(), F.col("hashtag").asc()],
        parent_rank="country_rank", child_rank="tag_rank",
    )
    return out.select("country", "country_rank", "country_tags", "hashtag", "tag_rank", "count")


def daily_top_hashtags(decoded: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` tags per UTC day of message time, every message counting."""
    from plover.operators.ranking import top_n_per_group

    counts = (
        decoded.select(utc_date(F.col("timestamp")).alias("day"), _tag_occurrences(F.col("hashtags")).alias("hashtag"))
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_n_per_group(counts, ["day"], [F.col("count").desc(), F.col("hashtag").asc()], k)
    return ranked.select("day", "hashtag", "rank", "count")


# Python 2 wrote unicode list elements as u'...' with these escapes.
_PY2_PLAIN = r"^[ -&(-\[\]-~]*$"
def legacy_list_text(tags: Column) -> Column:
    """A tag list as the text of a Python 2 list literal: None, [] or [u'a', u'b']."""
    def element(e: Column) -> Column:
        def char(ch: Column) -> Column:
            hex8 = F.lower(F.hex(F.encode(ch, "UTF-32")))
            code = F.conv(hex8, 16, 10).cast("bigint")
            return (
                F.when(ch == "\\", F.lit("\\\\"))
                .when(ch == "'", F.lit("\\'"))
                .when(ch == "\t", F.lit("\\t"))
                .when(ch == "\n", F.lit("\\n"))
                .when(ch == "\r", F.lit("\\r"))
                .when((code >= 0x20) & (code < 0x7F), ch)
                .when(code <= 0xFF, F.concat(F.lit("\\x"), F.substring(hex8, 7, 2)))
                .when(code <= 0xFFFF, F.concat(F.lit("\\u"), F.substring(hex8, 5, 4)))
                .otherwise(F.concat(F.lit("\\U"), hex8))
            )

        body = F.when(e.rlike(_PY2_PLAIN), e).otherwise(
            F.array_join(F.transform(F.regexp_extract_all(e, F.lit("(?s)."), 0), char), "")
        )
        return F.when(e.isNull(), F.lit("None")).otherwise(F.concat(F.lit("u'"), body, F.lit("'")))

    return F.when(tags.isNull(), F.lit("None")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(tags, element), ", "), F.lit("]"))
    )


def _py2_unescape(piece: Column) -> Column:
    """Trim, unquote and unescape one legacy token (u'a' gives a)."""
    t = F.trim(piece)
    inner = F.when(t.rlike(r"(?s)^u'.*'$"), t.substr(F.lit(3), F.length(t) - 3)).otherwise(t)

    def unit(u: Column) -> Column:
        return (
            F.when(u.rlike(r"^\\x[0-9a-fA-F]{2}$|^\\u[0-9a-fA-F]{4}$|^\\U[0-9a-fA-F]{8}$"),
                   F.decode(F.unhex(F.lpad(F.substring(u, 3, 8), 8, "0")), "UTF-32"))
            .when(u == "\\t", F.lit("\t"))
            .when(u == "\\n", F.lit("\n"))
            .when(u == "\\r", F.lit("\r"))
            .when(u.startswith("\\") & (F.length(u) == 2), F.substring(u, 2, 1))
            .otherwise(u)
        )

    units = F.regexp_extract_all(
        inner, F.lit(r"(?s)\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\.|."), 0
    )
    return F.array_join(F.transform(units, unit), "")


_LEGACY_ELEMENT = r"(?:u'[^'\\]*+(?:\\.[^'\\]*+)*+'|None)"
REASON_NOT_A_LIST = "hashtags_not_a_list"


def legacy_list(text: Column) -> Column:
    """The tag list that ``legacy_list_text`` wrote as text; null for None and for what is no such list."""
    whole = text.rlike(rf"(?s)\A\[(?:{_LEGACY_ELEMENT}(?:, {_LEGACY_ELEMENT})*+)?\]\z")
    elements = F.regexp_extract_all(text, F.lit(f"(?s){_LEGACY_ELEMENT}"), 0)
    return F.when(whole, F.transform(elements, lambda e: F.when(e != "None", _py2_unescape(e))))


def typed_from_legacy(old: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) of the old tweet table, whose columns are all text, in today's types.

    Tag lists are parsed from list text, counts become integers, and the text
    None is null.  The old table has no time zones.  Rows whose tags are no list
    go to the quarantine with a reason.
    """
    listed = old.withColumn("_tags", legacy_list(F.col("hashtags")))
    ok = F.col("_tags").isNotNull() | F.coalesce(F.col("hashtags") == "None", F.lit(True))
    rows = listed.where(ok).select(
        "unit_id", "gender", F.nullif("tweet_text", F.lit("None")).alias("tweet_text"), F.col("_tags").alias("hashtags"),
        T.parse_integer("tweet_count").alias("tweet_count"), "tweet_location", "normalized_location",
        F.lit(None).cast("string").alias("user_timezone"))
    return rows, listed.where(~ok).drop("_tags").withColumn("reason", F.lit(REASON_NOT_A_LIST))


def legacy_hashtag_tokens(table: DataFrame, clean: bool = False) -> DataFrame:
    """Tag counts as the legacy job computed them from list text split on commas."""
    txt = legacy_list_text(F.col("hashtags"))
    pieces = F.filter(F.split(F.regexp_replace(txt, r"[\[\]]", ""), ",", -1), lambda p: p != "")
    exploded = table.select(F.explode(pieces).alias("_piece"))
    if clean:
        exploded = exploded.select(_py2_unescape(F.col("_piece")).alias("_piece"))
    return exploded.groupBy(F.col("_piece").alias("token")).agg(F.count(F.lit(1)).alias("count"))


def hashtag_pairs(table: DataFrame, tags_col: str = "hashtags") -> DataFrame:
    """In how many tweets each pair of different tags occurs together; ``tag_a`` sorts before ``tag_b``.

    Pairs are formed within one tweet's list, which a tweet's length bounds.
    """
    tags = F.array_sort(F.array_distinct(F.filter(tags_col, lambda t: t.isNotNull() & (t != ""))))
    firsts = table.select(tags.alias("_tags")).where(F.size("_tags") > 1).select(
        "_tags", F.posexplode("_tags").alias("_i", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.slice("_tags", F.col("_i") + 2, F.size("_tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("tweets"))


def hourly_countries(good: DataFrame) -> DataFrame:
    """Messages and distinct tweets per hour and country of decoded messages; blank countries are left out.

    Messages are first counted per tweet, so a tweet sent over and over reaches
    the second count as one row.
    """
    per_tweet = (
        good.where(T.has_content("normalized_location"))
        .groupBy(F.window("timestamp", "1 hour").start.alias("hour_start"), F.col("normalized_location").alias("country"),
                 "unit_id")
        .agg(F.count(F.lit(1)).alias("_sent"))
    )
    return per_tweet.groupBy("hour_start", "country").agg(
        F.count(F.lit(1)).alias("tweets"), F.sum("_sent").alias("messages"))


# Columns of the tweet file and those of the tweet table that hold them.
_AUDITED = {"gender": "gender", "text": "tweet_text", "tweet_count": "tweet_count", "tweet_location": "tweet_location",
            "user_timezone": "user_timezone"}


def load_audit(records: DataFrame, table: DataFrame) -> DataFrame:
    """Compare the last file line of each tweet id with its stored row: (unit_id, status, differing).

    status is 'missing' (only in the file), 'extra' (only in the table), 'same'
    or 'differs'; differing names the file columns whose values differ.  Null
    and '' are equal; counts compare as numbers.
    """
    lines = latest_by_key(records.where(F.col("_unit_id") != ""), "_unit_id", ["row_no"]).withColumn(
        "tweet_count", T.parse_integer("tweet_count"))
    file = lines.select(F.col("_unit_id").alias("unit_id"), F.struct(*_AUDITED).alias("_file"))
    stored = table.select("unit_id", F.struct(*_AUDITED.values()).alias("_stored"))

    def value(side: str, column: str) -> Column:
        v = F.col(side)[column]
        return v if column == "tweet_count" else F.coalesce(v, F.lit(""))

    differs = [F.when(~value("_file", f).eqNullSafe(value("_stored", t)), F.lit(f)) for f, t in _AUDITED.items()]
    both = F.col("_file").isNotNull() & F.col("_stored").isNotNull()
    out = file.join(stored, "unit_id", "full").select(
        "unit_id", "_file", "_stored",
        F.when(both, F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>")).alias("differing"))
    status = F.when(F.col("_stored").isNull(), "missing").when(F.col("_file").isNull(), "extra").when(
        F.size("differing") > 0, "differs").otherwise("same")
    return out.select("unit_id", status.alias("status"), "differing")
