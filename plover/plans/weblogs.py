"""Web access-log jobs over a folder of tables: parsing, enrichment and panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover import tables
from plover.functions.geo import with_geohash
from plover.functions.logtime import log_time
from plover.functions.utc import utc_date, utc_text
from plover.operators import lookups, sessions, weblogs
from plover.sinks import index
from plover.sinks.quarantine import write_quarantine


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "access_lines", spread=True)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "agent_patterns")


def _blocks(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "ip_blocks")


def parsed_lines(spark: SparkSession, root: str) -> DataFrame:
    good, _ = weblogs.split_lines(_lines(spark, root))
    return good


def access_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Lines split into fields; lines matching neither pattern go to a quarantine."""
    good, bad = weblogs.split_parsed(tables.stored(weblogs.parse_lines(_lines(spark, root))))
    write_quarantine(bad, tables.new_run_dir(spark, "access_log_parse"))
    return good.select("host", "source", "offset", "read_ts", *weblogs.PARSED_COLUMNS)


def event_time_parse(spark: SparkSession, root: str) -> DataFrame:
    p = parsed_lines(spark, root)
    return p.select("host", "source", "offset", "read_ts", "raw_time", log_time(F.col("raw_time")).alias("event_ts"))


def user_agent_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lookups.user_agents(parsed_lines(spark, root), "agent", _rules(spark, root))


def ip_geo_lookup(spark: SparkSession, root: str) -> DataFrame:
    g = lookups.ip_geo(parsed_lines(spark, root), "remote_ip", _blocks(spark, root))
    return g.withColumnRenamed("remote_ip", "ip").select("ip", *lookups.BLOCK_COLUMNS)


def web_events(spark: SparkSession, root: str, columns: Sequence[str] = weblogs.EVENT_COLUMNS) -> DataFrame:
    """Web events, one per shipped line that parses, enriched as far as ``columns`` need it."""
    return weblogs.enrich(parsed_lines(spark, root), _rules(spark, root), _blocks(spark, root), columns)


def access_log_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Enriched events written per UTC day; unparsable lines quarantined."""
    run = tables.new_run_dir(spark, "access_log_enrich")
    good, bad = weblogs.split_parsed(tables.stored(weblogs.parse_lines(_lines(spark, root))))
    write_quarantine(bad, f"{run}/quarantine")
    write_events_by_day(weblogs.enrich(good, _rules(spark, root), _blocks(spark, root)), f"{run}/events")
    return spark.read.parquet(f"{run}/events").select(*weblogs.EVENT_COLUMNS)


def write_events_by_day(ev: DataFrame, path: str) -> None:
    """Write events partitioned by UTC day of event_ts (null days in their own folder)."""
    ev.withColumn("day", utc_date(F.col("event_ts"))).write.mode("overwrite").partitionBy("day").parquet(path)


def conditional_route(spark: SparkSession, root: str) -> DataFrame:
    ev = web_events(spark, root, [*weblogs.LINE_KEY, "method", "url", "response_code", "browser"])
    return ev.select("host", "source", "offset", weblogs.route(ev).alias("route"))


def latest_records(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return weblogs.latest_events(
        web_events(spark, root, [*weblogs.LINE_KEY, "event_ts", "remote_ip", "method", "url", "response_code"]), n)


def nested_terms(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.codes_of_top_urls(web_events(spark, root, ["url", "response_code"]))


def time_histogram_by_term(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.codes_over_time(web_events(spark, root, ["event_ts", "response_code"]))


def geo_grid(spark: SparkSession, root: str, precision: int = 3) -> DataFrame:
    ev = web_events(spark, root, ["remote_ip", "latitude", "longitude"]).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return with_geohash(ev, "latitude", "longitude", precision, "cell").groupBy("cell").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("remote_ip").alias("distinct_ips"))


def web_documents(ev: DataFrame) -> DataFrame:
    """Search documents of events: one index per UTC day, id host|source|offset."""
    e = ev.where(F.col("event_ts").isNotNull())
    iso = utc_text(F.col("event_ts"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    struct = F.struct(*[iso.alias("event_ts") if c == "event_ts" else F.col(c) for c in weblogs.EVENT_COLUMNS])
    return e.select(
        F.concat(F.lit("weblogs-"), utc_text(F.col("event_ts"), "yyyy.MM.dd")).alias("index_name"),
        F.concat_ws("|", "host", "source", F.col("offset").cast("string")).alias("doc_id"),
        F.to_json(struct).alias("document"),
    )


def index_sink_daily(spark: SparkSession, root: str) -> DataFrame:
    """Write events to per-day indexes twice; documents are replaced by id."""
    run = tables.new_run_dir(spark, "index_sink_daily")
    docs = tables.stored(web_documents(web_events(spark, root)))
    index.write_index(docs, f"{run}/index")
    index.write_index(docs, f"{run}/index")
    return index.read_index(spark, f"{run}/index").select("index_name", "doc_id", "document")


def web_browser_share(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.share_by_visitors(web_events(spark, root, ["remote_ip", "browser", "browser_major"]), "browser", "browser_major")


def web_os_share(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.share_by_visitors(web_events(spark, root, ["remote_ip", "os", "os_major"]), "os", "os_major")


def distinct_count_exact(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.daily_visitors(web_events(spark, root, ["event_ts", "remote_ip"]), exact=True)


def distinct_count_approx(spark: SparkSession, root: str) -> DataFrame:
    return weblogs.daily_visitors(web_events(spark, root, ["event_ts", "remote_ip"]), exact=False)


def multi_index_union(spark: SparkSession, root: str) -> DataFrame:
    """Web events and flow events as one collection, duplicates kept, with each row's source."""
    from plover.plans.flows import flow_events

    web = web_events(spark, root, ["event_ts", "remote_ip", "body_bytes", "country", "response_code"]).select(
        F.lit("weblogs").alias("source"), "event_ts", F.col("remote_ip").alias("address"),
        F.col("body_bytes").alias("bytes"), "country", "response_code")
    fl = flow_events(spark, root, ["event_ts", "src_addr", "bytes", "geo_country", "protocol"]).select(
        F.lit("flows").alias("source"), "event_ts", F.col("src_addr").alias("address"), "bytes",
        F.col("geo_country").alias("country"), "protocol")
    return web.unionByName(fl, allowMissingColumns=True).select(
        "source", "event_ts", "address", "bytes", "country", "response_code", "protocol")


def web_device_share(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Devices by distinct visitors: the top ``n`` device names, with events."""
    from plover.operators.ranking import top_n

    ev = web_events(spark, root, ["remote_ip", "device"]).where(F.col("device").isNotNull())
    g = ev.groupBy("device").agg(F.count_distinct("remote_ip").alias("ips"), F.count(F.lit(1)).alias("events"))
    return top_n(g, [F.col("ips").desc(), F.col("device")], n).select("rank", "device", "ips", "events")


def web_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each client address: duration, pages, entry and exit page."""
    columns = [*weblogs.LINE_KEY, "event_ts", "remote_ip", "url", "body_bytes"]
    return sessions.web_sessions(web_events(spark, root, columns))


def web_page_paths(spark: SparkSession, root: str) -> DataFrame:
    """How visitors move through the site: each page and the page after it within a visit."""
    columns = [*weblogs.LINE_KEY, "event_ts", "remote_ip", "url"]
    return sessions.page_moves(tables.stored(web_events(spark, root, columns)))


def web_crawler_pace(spark: SparkSession, root: str) -> DataFrame:
    """The most different pages that each client address requested within ten minutes, which tells crawlers from people."""
    return sessions.busiest_spans(tables.stored(web_events(spark, root, ["event_ts", "remote_ip", "url"])))


# --- reference SQL (DuckDB, over the tables as views) --------------------------------------

_A = weblogs._A_WRAPPED
_B = weblogs.LINE_PATTERN_B

_GROUPS_A = "[" + ", ".join(f"'a{i}'" for i in range(1, 13)) + "]"
_GROUPS_B = "[" + ", ".join(f"'b{i}'" for i in range(1, 5)) + "]"

ACCESS_LOG_PARSE_SQL = f"""
WITH m AS (
  SELECT host, source, "offset", read_ts, message,
         regexp_matches(message, '{_A}') AS is_a,
         NOT regexp_matches(message, '{_A}') AND regexp_matches(message, '{_B}') AS is_b,
         regexp_extract(message, '{_A}', {_GROUPS_A}) AS ga,
         regexp_extract(message, '{_B}', {_GROUPS_B}) AS gb
  FROM access_lines WHERE message IS NOT NULL
)
SELECT host, source, "offset", read_ts,
  CASE WHEN is_a THEN ga.a1 ELSE gb.b1 END AS remote_ip,
  CASE WHEN is_a THEN ga.a2 ELSE gb.b2 END AS user_name,
  CASE WHEN is_a THEN ga.a3 ELSE gb.b3 END AS raw_time,
  CASE WHEN is_a THEN ga.a4 END AS method,
  CASE WHEN is_a THEN ga.a5 END AS url,
  CASE WHEN is_a THEN ga.a6 END AS http_version,
  TRY_CAST(CASE WHEN is_a THEN ga.a7 ELSE gb.b4 END AS INTEGER) AS response_code,
  CASE WHEN is_a THEN TRY_CAST(nullif(ga.a8, '') AS BIGINT) END AS body_bytes,
  CASE WHEN is_a AND ga.a9 <> '' THEN ga.a10 END AS referrer,
  CASE WHEN is_a AND ga.a11 <> '' THEN ga.a12 END AS agent
FROM m WHERE is_a OR is_b
"""

_PARSED_WITH_MESSAGE_SQL = ACCESS_LOG_PARSE_SQL.replace('SELECT host, source, "offset", read_ts,\n  CASE',
                                                        'SELECT host, source, "offset", read_ts, message,\n  CASE')

EVENT_TIME_PARSE_SQL = f"""
WITH p AS ({ACCESS_LOG_PARSE_SQL})
SELECT host, source, "offset", read_ts, raw_time,
  CASE WHEN regexp_matches(raw_time, '/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/')
       THEN try_strptime(raw_time, '%d/%b/%Y:%H:%M:%S %z') END AS event_ts
FROM p
"""

# Events without the agent and place columns: one per shipped line, its earliest read.
_WEB_EVENT_BASE_SQL = f"""
WITH p AS ({_PARSED_WITH_MESSAGE_SQL}),
first AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY host, source, "offset" ORDER BY read_ts, message) = 1
)
SELECT host, source, "offset", remote_ip, method, url, response_code,
  CASE WHEN regexp_matches(raw_time, '/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/')
       THEN try_strptime(raw_time, '%d/%b/%Y:%H:%M:%S %z') END AS event_ts
FROM first
"""

LATEST_RECORDS_SQL = f"""
WITH e AS ({_WEB_EVENT_BASE_SQL})
SELECT (row_number() OVER (ORDER BY event_ts DESC, host, source, "offset"))::INTEGER AS rank,
       host, source, "offset", event_ts, remote_ip, method, url, response_code
FROM e WHERE event_ts IS NOT NULL ORDER BY event_ts DESC, host, source, "offset" LIMIT 50
"""

NESTED_TERMS_SQL = f"""
WITH e AS ({_WEB_EVENT_BASE_SQL}),
pairs AS (SELECT url, response_code, count(*) AS events FROM e WHERE url IS NOT NULL GROUP BY 1, 2),
parents AS (
  SELECT url, sum(events)::BIGINT AS url_events, row_number() OVER (ORDER BY sum(events) DESC, url) AS url_rank
  FROM pairs GROUP BY url
)
SELECT p.url, p.url_rank::INTEGER AS url_rank, p.url_events, c.response_code,
  (row_number() OVER (PARTITION BY c.url ORDER BY c.events DESC, c.response_code NULLS LAST))::INTEGER AS code_rank,
  c.events
FROM pairs c JOIN parents p USING (url) WHERE p.url_rank <= 10
QUALIFY code_rank <= 5
"""

TIME_HISTOGRAM_BY_TERM_SQL = f"""
WITH e AS ({_WEB_EVENT_BASE_SQL}),
c AS (
  SELECT make_timestamp((epoch_us(event_ts) // 3600000000) * 3600000000) AS bucket_start, response_code,
         count(*) AS events
  FROM e WHERE event_ts IS NOT NULL GROUP BY 1, 2
)
SELECT bucket_start, response_code, rank::INTEGER AS rank, events FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY events DESC, response_code NULLS LAST) AS rank
  FROM c
) WHERE rank <= 5
"""

DISTINCT_COUNT_EXACT_SQL = f"""
WITH e AS ({_WEB_EVENT_BASE_SQL})
SELECT timezone('UTC', event_ts)::DATE AS day, count(DISTINCT remote_ip) AS distinct_ips, count(*) AS events
FROM e WHERE event_ts IS NOT NULL GROUP BY 1
"""
