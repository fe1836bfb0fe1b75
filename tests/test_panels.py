"""Dashboard queries against plain Python over the fully enriched events, and new reports on small rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from plover.operators import tweets
from plover.plans import flows, weblogs
from plover.sinks import csv_export


@pytest.fixture(scope="module")
def flow_rows(spark, sf001):
    return [r.asDict() for r in flows.flow_events(spark, sf001).collect()]


@pytest.fixture(scope="module")
def web_rows(spark, sf001):
    return [r.asDict() for r in weblogs.web_events(spark, sf001).collect()]


def rows(df):
    return [tuple(r) for r in df.collect()]


def totals(events, key):
    """Per key: bytes, packets and events."""
    out = defaultdict(lambda: [0, 0, 0])
    for e in events:
        k = key(e)
        if k is not None:
            t = out[k]
            t[0] += e["bytes"] or 0
            t[1] += e["packets"] or 0
            t[2] += 1
    return out


def test_flow_top_lists(spark, sf001, flow_rows):
    def top(key):
        return sorted(totals(flow_rows, key).items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]

    ports = top(lambda e: e["dst_port_name"])
    assert sorted(rows(flows.terms_top_n(spark, sf001))) == [(i, k, b, n) for i, (k, (b, _, n)) in enumerate(ports, 1)]
    seen = defaultdict(set)
    for e in flow_rows:
        seen[e["src_addr"]].add(e["dst_addr"])
    talkers = top(lambda e: e["src_addr"])
    assert sorted(rows(flows.flow_top_talkers(spark, sf001))) == [
        (i, k, b, p, n, len(seen[k] - {None})) for i, (k, (b, p, n)) in enumerate(talkers, 1)]
    owners = [(side, k, i, b, n) for side in ("src", "dst")
              for i, (k, (b, _, n)) in enumerate(top(lambda e, c=f"{side}_as": e[c]), 1)]
    assert sorted(rows(flows.flow_as_traffic(spark, sf001))) == sorted(owners)
    pairs = top(lambda e: (e["src_addr"], e["dst_addr"]) if e["src_addr"] and e["dst_addr"] else None)
    want = [(i, *k, *t) for i, (k, t) in enumerate(pairs, 1)]
    want.insert(0, (0, None, None, *[sum(t[j] for _, t in pairs) for j in range(3)]))
    assert sorted(rows(flows.metrics_table(spark, sf001)), key=lambda r: r[0]) == want


def test_flow_totals(spark, sf001, flow_rows):
    outside = defaultdict(set)
    for e in flow_rows:
        outside[e["geo_country"]].add(e["src_addr"] if e["src_locality"] == "public" else e["dst_addr"])
    want = {(k, *t, len(outside[k])) for k, t in totals(flow_rows, lambda e: e["geo_country"]).items()}
    assert set(rows(flows.flow_country_traffic(spark, sf001))) == want
    dated = [e for e in flow_rows if e["event_ts"]]
    got = {(d, loc): (b, n) for d, loc, b, n in rows(flows.flow_locality_bytes(spark, sf001))}
    assert got == {k: (b, n) for k, (b, _, n) in totals(dated, lambda e: (e["event_ts"].date(), e["flow_locality"])).items()}
    flags = totals([e for e in flow_rows if e["protocol"] == 6], lambda e: e["tcp_flags_label"])
    top = sorted(flags.items(), key=lambda kv: (-kv[1][2], kv[0]))[:10]
    assert sorted(rows(flows.flow_tcp_flags_top(spark, sf001))) == [(i, k, n, b) for i, (k, (b, _, n)) in enumerate(top, 1)]
    assert {r["flow_id"]: (r["src_as"], r["dst_as"]) for r in flows.as_label(spark, sf001).collect()} == {
        e["flow_id"]: (e["src_as"], e["dst_as"]) for e in flow_rows}


def test_service_rates(spark, sf001, flow_rows):
    dated = [e for e in flow_rows if e["event_ts"]]
    hour = {id(e): e["event_ts"].replace(minute=0, second=0, microsecond=0) for e in dated}
    named = totals(dated, lambda e: e["dst_port_name"])
    series = sorted(named, key=lambda k: (-named[k][0], k))[:10]
    filled = totals(dated, lambda e: (e["dst_port_name"], hour[id(e)]))
    first, last = min(hour.values()), max(hour.values())
    want, h = {}, first + dt.timedelta(hours=2)
    while h < last:
        want |= {(s, h): filled[s, h][0] / 3600 if (s, h) in filled else 0.0 for s in series}
        h += dt.timedelta(hours=1)
    assert {(s, h): v for s, h, v in rows(flows.flow_service_rates(spark, sf001))} == pytest.approx(want)


def test_flow_documents(spark, sf001, flow_rows):
    docs = {r["doc_id"]: json.loads(r["document"]) for r in flows.flow_documents_daily(spark, sf001).collect()}
    assert len(docs) == len(flow_rows)
    for e in flow_rows:
        d = docs[str(e["flow_id"])]
        n = d["netflow"]
        for c in ("src_addr", "dst_addr", "bytes", "src_port_name", "tcp_flags_label", "flow_locality", "protocol_name"):
            assert n.get(c) == e[c]
        assert d.get("tags", []) == e["tags"]
        assert d.get("geoip", {}).get("country_name") == e["geo_country"]
        assert d.get("geoip_dst", {}).get("autonomous_system") == e["dst_as"]
        assert None not in n.values() and {} not in d.values() and [] not in n.values()


def test_web_shares_and_union(spark, sf001, web_rows, flow_rows):
    for query, parent in ((weblogs.web_browser_share, "browser"), (weblogs.web_os_share, "os")):
        ips, pair_ips = defaultdict(set), defaultdict(set)
        for e in web_rows:
            if e[parent] is not None:
                ips[e[parent]].add(e["remote_ip"])
                if e[parent + "_major"] is not None:
                    pair_ips[e[parent], e[parent + "_major"]].add(e["remote_ip"])
        want = set()
        for p in sorted(ips, key=lambda k: (-len(ips[k]), k))[:5]:
            kids = sorted((k for k in pair_ips if k[0] == p), key=lambda k: (-len(pair_ips[k]), k[1]))[:5]
            want |= {(p, len(ips[p]), c, len(pair_ips[p, c])) for _, c in kids}
        assert set(rows(query(spark, sf001))) == want
    union = Counter(("weblogs", e["event_ts"], e["remote_ip"], e["body_bytes"], e["country"], e["response_code"], None)
                    for e in web_rows)
    union += Counter(("flows", e["event_ts"], e["src_addr"], e["bytes"], e["geo_country"], None, e["protocol"])
                     for e in flow_rows)
    assert Counter(rows(weblogs.multi_index_union(spark, sf001))) == union
    indexed = {r["doc_id"]: json.loads(r["document"]) for r in weblogs.index_sink_daily(spark, sf001).collect()}
    dated = {f"{e['host']}|{e['source']}|{e['offset']}": e for e in web_rows if e["event_ts"]}
    assert indexed.keys() == dated.keys()
    assert all(indexed[k].get("url") == e["url"] and indexed[k].get("city") == e["city"] for k, e in dated.items())


def test_panels_do_only_the_lookups_they_need(spark, sf001):
    def plan(query):
        return query(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()

    for query in (flows.flow_top_talkers, weblogs.latest_records, weblogs.time_histogram_by_term):
        assert "Join" not in plan(query)
    for column in ("browser", "_key"):
        assert column not in plan(weblogs.nested_terms)


def test_hashtag_pairs(spark):
    table = spark.createDataFrame([(["b", "a", "b"],), (["a", "B", None, ""],), (["b", "a"],), (None,), ([],)], "hashtags array<string>")
    assert sorted(rows(tweets.hashtag_pairs(table))) == [("B", "a", 1), ("a", "b", 2)]


def test_hourly_countries(spark):
    t = dt.datetime(2026, 3, 1, 10, 59, 59)
    later = dt.datetime(2026, 3, 1, 11)
    good = spark.createDataFrame([(t, "X", "1"), (t, "X", "1"), (t, "x ", "2"), (later, "X", "1"), (t, " \t", "3"), (t, None, "4")],
                                 "timestamp timestamp, normalized_location string, unit_id string")
    ten = dt.datetime(2026, 3, 1, 10)
    assert sorted(rows(tweets.hourly_countries(good))) == [(ten, "X", 1, 2), (ten, "x ", 1, 1), (later, "X", 1, 1)]


def test_load_audit(spark):
    records = spark.createDataFrame(
        [(1, "a", "f", "old", "1", None, ""), (2, "a", "f", "new", "+1", None, ""), (3, "b", "m", "t", "x", "P", "z"),
         (4, "c", None, None, None, None, None), (5, "", "f", "t", "1", "P", "z"), (6, None, "f", "t", "1", "P", "z")],
        "row_no long, _unit_id string, gender string, text string, tweet_count string, tweet_location string, user_timezone string")
    table = spark.createDataFrame(
        [("a", "f", "new", 1, "", None), ("b", "M", "t", 0, "P", "z"), ("d", None, None, None, None, None)],
        "unit_id string, gender string, tweet_text string, tweet_count long, tweet_location string, user_timezone string")
    assert sorted(rows(tweets.load_audit(records, table))) == [
        ("a", "same", []), ("b", "differs", ["gender", "tweet_count"]), ("c", "missing", []), ("d", "extra", [])]


def test_export_positions_cross_ranges(spark, monkeypatch):
    monkeypatch.setattr(csv_export, "ROWS_PER_RANGE", 7)
    ids = spark.range(-20, 200, 3)
    got = sorted((r["id"], r["_pos"]) for r in csv_export.positions(ids, "id").collect())
    assert got == [(v, i) for i, v in enumerate(range(-20, 200, 3), 1)]
