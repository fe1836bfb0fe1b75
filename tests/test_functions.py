"""Hand-written expectations for column functions and small operators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plover.functions import text as T
from plover.functions.logtime import log_time
from plover.functions.net import locality, with_address
from plover.functions.tcp import flag_label, flag_names
from plover.operators import messages, places, tweets


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0]["r"]


def test_hashtags_keep_case_order_and_repeats(spark):
    text = "#Spark, #café #123 a#b &#39; http://x.com/#top ＃wide #a_1 #Spark"
    assert one(spark, text, T.hashtags("s")) == ["Spark", "café", "wide", "a_1", "Spark"]
    assert one(spark, "#été #日本 x", T.hashtags("s")) == []
    assert one(spark, None, T.hashtags("s")) == []


def test_mentions_and_urls(spark):
    assert one(spark, "@bob me@x.com", T.mentions("s")) == ["bob"]
    assert one(spark, "@" + "a" * 25, T.mentions("s")) == ["a" * 20]
    assert one(spark, "see http://x.com/a?b=1, (www.y.org).", T.urls("s")) == ["http://x.com/a?b=1", "www.y.org"]
    assert one(spark, "HTTP://X.COM no", T.urls("s")) == []


def test_words_split_only_on_the_listed_characters(spark):
    assert one(spark, 'a,b (c)*d "e" f.', T.words("s")) == ["a", "b", "c", "d", "e", "f."]
    assert one(spark, "tab\there​zero", T.words("s")) == ["tab\there​zero"]
    assert one(spark, None, T.words("s")) == []


def test_integer_parsing(spark):
    cases = {" 17": 17, "+5": 5, "-0": 0, "1,204": None, "3.0": None, "n/a": None, "": None,
             "\t5": None, "99999999999999999999": None, "9223372036854775807": 9223372036854775807}
    for text, want in cases.items():
        assert one(spark, text, T.parse_integer("s")) == want, text
    assert one(spark, "3000000000", T.parse_integer("s", "int")) is None


def test_blank_keys(spark):
    for text, want in {None: False, "": False, " \t\n": False, " ": True, "​": True, " x ": True}.items():
        assert one(spark, text, T.has_content("s")) is want, repr(text)


def test_log_time_with_offsets(spark):
    assert one(spark, "10/Oct/2000:13:55:36 -0700", log_time(F.col("s"))) == dt.datetime(2000, 10, 10, 20, 55, 36)
    for bad in ["31/Apr/2000:13:55:36 +0000", "10/Oct/2000:24:00:00 +0000", "10/oct/2000:13:55:36 +0000",
                "10/Foo/2000:13:55:36 +0000"]:
        assert one(spark, bad, log_time(F.col("s"))) is None, bad


def test_tcp_flags(spark):
    df = spark.createDataFrame([(0,), (18,), (255,), (300,), (None,)], "f int")
    names = flag_names(F.col("f"))
    rows = df.select("f", names.alias("n"), flag_label(F.col("f"), names).alias("l")).collect()
    got = {r["f"]: (r["n"], r["l"]) for r in rows}
    assert got[0] == ([], "none")
    assert got[18] == (["SYN", "ACK"], "SYN-ACK")
    assert got[255][1] == "FIN-SYN-RST-PSH-ACK-URG-ECE-CWR"
    assert got[300][1] == "300"
    assert got[None] == (None, None)


def test_locality_by_address_ranges(spark):
    cases = {"172.31.255.255": "private", "172.32.0.0": "public", "fe80::1": "private", "10.1.2.3": "private",
             "8.8.8.8": "public", "::1": "private", "FE80:0:0::9": "private", "2001:db8::1": "public",
             "255.255.255.255": "private", "not-an-address": "public", None: None}
    df = with_address(spark.createDataFrame([(k,) for k in cases], "a string"), "a", "ip")
    got = {r["a"]: r["loc"] for r in df.select("a", locality(F.col("a"), F.col("ip")).alias("loc")).collect()}
    assert got == cases


def test_message_quarantine_reasons(spark):
    # Message values made up for the test: good, malformed and id-less payloads.
    values = {
        b'{"_unit_id": "1", "text": "x"}': None,
        b'{"_unit_id": 12}': None,
        b'  {"_unit_id": "2"}  ': None,
        b'{"_unit_id": "3"} junk': "not_json_object",
        b'{"_unit_id": "4"}{"a": 1}': "not_json_object",
        b'[{"_unit_id": "5"}]': "not_json_object",
        b'{"_unit_id": "6"': "not_json_object",
        b"": "not_json_object",
        b'"text"': "not_json_object",
        b'{"_unit_id": ""}': "missing_id",
        b'{"_unit_id": null}': "missing_id",
        b'{"_unit_id": 3.0}': "missing_id",
        b'{"_unit_id": true}': "missing_id",
        b'{"text": "no id"}': "missing_id",
        b'{"_unit_id": "caf\xe9"}': "not_utf8",
    }
    rows = [(0, i, bytearray(v)) for i, v in enumerate(values)] + [(0, len(values), None)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value binary")
    got = {r["offset"]: r["reason"] for r in messages.quarantine_flags(df).collect()}
    want = {i: r for i, r in enumerate(values.values())}
    want[len(values)] = "not_utf8"
    assert got == want


def _gazetteer(spark):
    rows = [
        (1, "bexqua", "country", "Bexqua", "Bexqua", 1),
        (2, "be", "country", "Bexqua", "Bexqua", 5),
        (3, "republic of bexqua", "country", "Bexqua", "Bexqua", 2),
        (4, "zuvor", "country", "Zuvor", "Zuvor", 1),
        (5, "paris", "city", "Paris", "Zuvor", 1),
        (6, "paris", "city", "Paris", "Bexqua", 2),
        (7, "north coast", "region", "North Coast", None, 1),
        (8, "new paris", "city", "New Paris", "Bexqua", 1),
    ]
    return spark.createDataFrame(rows, "place_id int, phrase string, kind string, name string, country string, priority int")


def test_location_country_rules(spark):
    locs = [(1, None), (2, ""), (3, "somewhere"), (4, "PARIS"), (5, "Paris, Zuvor"), (6, "paris  bexqua!"),
            (7, "Republic of Bexqua"), (8, "North Coast"), (9, "new paris"), (10, "  zuvor 🌍 ")]
    df = spark.createDataFrame(locs, "row_no int, loc string")
    got = {r["row_no"]: r["country"] for r in places.location_country(df, "loc", _gazetteer(spark)).collect()}
    assert got == {1: "", 2: "", 3: "", 4: "Zuvor", 5: "Zuvor", 6: "Bexqua", 7: "Bexqua", 8: "", 9: "Bexqua",
                   10: "Zuvor"}


def test_place_context_lists(spark):
    df = spark.createDataFrame([(1, "new paris, north coast, zuvor"), (2, None)], "row_no int, loc string")
    got = {r["row_no"]: (r["countries"], r["regions"], r["cities"])
           for r in places.place_context(df, "loc", _gazetteer(spark)).collect()}
    assert got[1] == (["Bexqua", "Zuvor"], ["North Coast"], ["New Paris", "Paris"])
    assert got[2] == ([], [], [])


def test_country_totals_sum_and_blank_keys(spark):
    rows = [("Bexqua", 5), ("Bexqua", None), ("Bexqua", 7), (None, 3), ("", 4), ("\t", 1), ("Zuvor", None)]
    df = spark.createDataFrame(rows, "normalized_location string, tweet_count bigint")
    got = {r["tweet_location"]: r["tweet_count"] for r in tweets.country_totals(df).collect()}
    assert got == {"Bexqua": 12, "Zuvor": None}


def test_top_tags_break_ties_by_name(spark):
    names = [f"t{i:02d}" for i in range(21)]
    df = spark.createDataFrame([(n, 3) for n in reversed(names)], "hashtag string, count bigint")
    got = [r["hashtag"] for r in tweets.top_tags(df, 20).orderBy("rank").collect()]
    assert got == names[:20]


def test_legacy_list_text_tokens(spark):
    df = spark.createDataFrame([(["a", "b"],), (["b"],), ([],), (None,), (["it's", "x,y", "é"],)], "hashtags array<string>")
    raw = {r["token"]: r["count"] for r in tweets.legacy_hashtag_tokens(df, clean=False).collect()}
    assert raw == {"u'a'": 1, " u'b'": 1, "u'b'": 1, "None": 1, "u'it\\'s'": 1, " u'x": 1, "y'": 1, " u'\\xe9'": 1}
    clean = {r["token"]: r["count"] for r in tweets.legacy_hashtag_tokens(df, clean=True).collect()}
    assert clean["a"] == 1 and clean["b"] == 2 and clean["it's"] == 1 and clean["é"] == 1
