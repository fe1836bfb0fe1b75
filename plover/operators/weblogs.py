"""Web access logs: line parsing, enrichment and the dashboard aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions.logtime import log_time
from plover.functions.utc import utc_date
from plover.operators.lookups import AGENT_COLUMNS, with_agents, with_blocks_per_row
from plover.operators.ranking import nested_top_n, top_n, top_n_per_group

_T = r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
# Combined or common log format (referrer and agent optional), and the "-" 408 form.
# '.' matches everything but LF ((?d)), as line-oriented log tools do.
LINE_PATTERN_A = (
    r'(\S+) - (.*?) \[(' + _T + r')\] "(\w+) (.*?) HTTP/([0-9]+(?:\.[0-9]+)?)" ([0-9]+) (?:([0-9]+)|-)'
    r'(?: "(.*?)")?(?: "(.*?)")?'
)
LINE_PATTERN_B = r'(\S+) - (.*?) \[(' + _T + r')\] "-" ([0-9]+) -'

# Pattern A with each optional part wrapped in its own group, so that an absent
# part (empty wrapper) is told apart from a present but empty one.
_A_WRAPPED = (
    r'(\S+) - (.*?) \[(' + _T + r')\] "(\w+) (.*?) HTTP/([0-9]+(?:\.[0-9]+)?)" ([0-9]+) (?:([0-9]+)|-)'
    r'(?:( "(.*?)"))?(?:( "(.*?)"))?'
)
_SEP = "\u0000\u001f\u0000"
_A_FIELDS = 12
_A_REPLACE = _SEP.join(f"${i}" for i in range(1, _A_FIELDS + 1))
_A_WHOLE = r"(?sd)^.*?" + _A_WRAPPED + r".*$"

PARSED_COLUMNS = [
    "remote_ip", "user_name", "raw_time", "method", "url", "http_version", "response_code",
    "body_bytes", "referrer", "agent",
]


def parse_lines(lines: DataFrame, msg_col: str = "message") -> DataFrame:
    """Add the parsed fields and ``_pattern`` ('A', 'B' or null for no match).

    Pattern A is applied once per line: a single regexp_replace writes all of its
    groups, joined by a separator, and the result is split, instead of running
    the expression once per group.
    """
    m = F.col(msg_col)
    is_a = m.rlike("(?d)" + LINE_PATTERN_A)
    is_b = ~is_a & m.rlike("(?d)" + LINE_PATTERN_B)
    parts = F.split(F.regexp_replace(m, _A_WHOLE, _A_REPLACE), _SEP, -1)
    fallback = F.array(*[F.regexp_extract(m, "(?d)" + _A_WRAPPED, i) for i in range(1, _A_FIELDS + 1)])
    out = lines.withColumn("_pattern", F.when(is_a, F.lit("A")).when(is_b, F.lit("B")))
    out = out.withColumn(
        "_g", F.when(is_a, F.when(F.size(parts) == _A_FIELDS, parts).otherwise(fallback))
    )

    def g(i: int) -> Column:
        return F.col("_g")[i - 1]

    def b(i: int) -> Column:
        return F.regexp_extract(m, "(?d)" + LINE_PATTERN_B, i)

    a = F.col("_pattern") == "A"
    bb = F.col("_pattern") == "B"
    out = out.select(
        "*",
        F.when(a, g(1)).when(bb, b(1)).alias("remote_ip"),
        F.when(a, g(2)).when(bb, b(2)).alias("user_name"),
        F.when(a, g(3)).when(bb, b(3)).alias("raw_time"),
        F.when(a, g(4)).alias("method"),
        F.when(a, g(5)).alias("url"),
        F.when(a, g(6)).alias("http_version"),
        F.when(a, g(7)).when(bb, b(4)).try_cast("int").alias("response_code"),
        F.when(a & (g(8) != ""), g(8).try_cast("bigint")).alias("body_bytes"),
        F.when(a & (g(9) != ""), g(10)).alias("referrer"),
        F.when(a & (g(11) != ""), g(12)).alias("agent"),
    )
    return out.drop("_g")


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed lines, quarantine rows with host, source, offset and reason)."""
    return split_parsed(parse_lines(lines))


def split_parsed(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The same from the output of ``parse_lines``, which a job that uses both parts stores first."""
    good = p.where(F.col("_pattern").isNotNull()).drop("_pattern")
    reason = F.when(F.col("message").isNull() | (F.trim("message") == ""), F.lit("empty_line")).otherwise(
        F.lit("no_pattern_match"))
    bad = p.where(F.col("_pattern").isNull()).select("host", "source", "offset", "read_ts", reason.alias("reason"))
    return good, bad


EVENT_COLUMNS = [
    "host", "source", "offset", "event_ts", "remote_ip", "user_name", "method", "url", "http_version",
    "response_code", "body_bytes", "referrer", "browser", "browser_major", "os", "os_major", "device",
    "country", "city", "latitude", "longitude",
]

LINE_KEY = ["host", "source", "offset"]


def first_reads(parsed: DataFrame, columns: Sequence[str] = PARSED_COLUMNS) -> DataFrame:
    """``columns`` of the earliest read of each shipped line (host, source, offset)."""
    carried = [c for c in columns if c not in LINE_KEY]
    first = parsed.groupBy(*LINE_KEY).agg(F.min(F.struct("read_ts", *carried)).alias("_f"))
    return first.select(*LINE_KEY, *[F.col("_f")[c].alias(c) for c in carried])


PLACE_COLUMNS = ["country", "city", "latitude", "longitude"]


def enrich(parsed: DataFrame, rules: DataFrame, blocks: DataFrame,
           columns: Sequence[str] = EVENT_COLUMNS) -> DataFrame:
    """Parsed lines to events, one per shipped line, with the wanted ``columns``.

    Only fields and lookups that these columns need are carried and done.
    """
    agent = [c for c in columns if c in AGENT_COLUMNS]
    place = [c for c in columns if c in PLACE_COLUMNS]
    fields = {c for c in columns if c in PARSED_COLUMNS}
    fields |= {f for f, used in (("agent", agent), ("remote_ip", place), ("raw_time", "event_ts" in columns)) if used}
    ev = first_reads(parsed, [c for c in PARSED_COLUMNS if c in fields])
    if "event_ts" in columns:
        ev = ev.withColumn("event_ts", log_time(F.col("raw_time")))
    if agent:
        ev = with_agents(ev, "agent", rules, agent)
    if place:
        ev = with_blocks_per_row(ev, "remote_ip", blocks, "_geo_", place)
        ev = ev.select("*", *[F.when(~F.col("_geo_private"), F.col(f"_geo_{c}")).alias(c) for c in place])
    return ev.select(*columns)


def enrich_lines(lines: DataFrame, rules: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw shipped lines to (events, quarantine)."""
    good, bad = split_lines(lines)
    return enrich(good, rules, blocks), bad


def route(ev: DataFrame) -> Column:
    """The route of each web event; the first branch that holds wins.

    'not in' on a missing method holds, so the method test is negated after
    treating null as not found.
    """
    from plover.operators.events import conditional_route

    code = F.col("response_code")
    return conditional_route([
        (code >= 500, "server_error"),
        (code.isin(401, 403), "denied"),
        (F.col("url").rlike(r"\.(css|js|png|ico)(\?|$)"), "static"),
        (F.col("browser").isin("ExampleBot", "curl"), "bot"),
        (~F.coalesce(F.col("method").isin("GET", "HEAD"), F.lit(False)), "write"),
    ], "page")


def latest_events(ev: DataFrame, n: int = 50) -> DataFrame:
    ranked = top_n(ev.where(F.col("event_ts").isNotNull()),
                   [F.col("event_ts").desc(), F.col("host"), F.col("source"), F.col("offset")], n)
    return ranked.select("rank", "host", "source", "offset", "event_ts", "remote_ip", "method", "url", "response_code")


def codes_of_top_urls(ev: DataFrame, urls: int = 10, codes: int = 5) -> DataFrame:
    e = ev.where(F.col("url").isNotNull())
    pairs = e.groupBy("url", "response_code").agg(F.count(F.lit(1)).alias("events"))
    parents = pairs.groupBy("url").agg(F.sum("events").alias("url_events"))
    out = nested_top_n(pairs, "url", "response_code", "events", urls, codes, parents,
                       [F.col("url_events").desc(), F.col("url")],
                       [F.col("events").desc(), F.col("response_code").asc_nulls_last()],
                       parent_rank="url_rank", child_rank="code_rank")
    return out.select("url", "url_rank", "url_events", "response_code", "code_rank", "events")


def codes_over_time(ev: DataFrame, interval: str = "1 hour", k: int = 5) -> DataFrame:
    e = ev.where(F.col("event_ts").isNotNull())
    counts = e.groupBy(F.window("event_ts", interval).start.alias("bucket_start"), "response_code").agg(
        F.count(F.lit(1)).alias("events"))
    ranked = top_n_per_group(counts, ["bucket_start"], [F.col("events").desc(), F.col("response_code").asc_nulls_last()], k)
    return ranked.select("bucket_start", "response_code", "rank", "events")


def share_by_visitors(ev: DataFrame, parent: str, child: str, parents_n: int = 5, children_n: int = 5) -> DataFrame:
    """Top children within top parents by exact distinct remote_ip counts."""
    e = ev.where(F.col(parent).isNotNull())
    parent_ips = e.groupBy(parent).agg(F.count_distinct("remote_ip").alias(parent + "_ips"))
    pairs = e.where(F.col(child).isNotNull()).groupBy(parent, child).agg(F.count_distinct("remote_ip").alias("ips"))
    out = nested_top_n(pairs, parent, child, "ips", parents_n, children_n, parent_ips,
                       [F.col(parent + "_ips").desc(), F.col(parent)],
                       [F.col("ips").desc(), F.col(child)])
    return out.select(parent, parent + "_ips", child, "ips")


def daily_visitors(ev: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    e = ev.where(F.col("event_ts").isNotNull()).withColumn("day", utc_date(F.col("event_ts")))
    if exact:
        return e.groupBy("day").agg(F.count_distinct("remote_ip").alias("distinct_ips"),
                                    F.count(F.lit(1)).alias("events"))
    return e.groupBy("day").agg(F.approx_count_distinct("remote_ip", rsd).cast("double").alias("distinct_ips_est"),
                                F.count(F.lit(1)).alias("events"))
