"""Queries checked against straightforward Python versions over sf0.01."""

from __future__ import annotations

import bisect
import datetime as dt
import ipaddress
import json
import re

import pyarrow.parquet as pq
import pytest

from comparing import rows_of
from plover.plans import flows as flow_plans
from plover.plans import tweets as tweet_plans
from plover.plans import weblogs as web_plans


def table(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


_T = r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
PA = re.compile(r'(\S+) - (.*?) \[(' + _T + r')\] "(\w+) (.*?) HTTP/([0-9]+(?:\.[0-9]+)?)" ([0-9]+) (?:([0-9]+)|-)'
                r'(?: "(.*?)")?(?: "(.*?)")?', re.ASCII)
PB = re.compile(r'(\S+) - (.*?) \[(' + _T + r')\] "-" ([0-9]+) -', re.ASCII)


def parse_line(msg):
    if msg is None:
        return None
    m = PA.search(msg)
    if m:
        g = m.groups()
        return (g[0], g[1], g[2], g[3], g[4], g[5], int(g[6]), int(g[7]) if g[7] is not None else None, g[8], g[9])
    m = PB.search(msg)
    if m:
        g = m.groups()
        return (g[0], g[1], g[2], None, None, None, int(g[3]), None, None, None)
    return None


def test_access_log_parse(spark, sf001):
    want = []
    for r in table(sf001, "access_lines"):
        p = parse_line(r["message"])
        if p is not None:
            want.append((r["host"], r["source"], r["offset"]) + p)
    got = [r[:3] + r[4:] for r in rows_of(web_plans.access_log_parse(spark, sf001))]
    assert got == sorted(want, key=repr)


def test_event_time_parse(spark, sf001):
    got = {r["raw_time"]: r["event_ts"] for r in web_plans.event_time_parse(spark, sf001).collect()}
    for raw, ts in got.items():
        try:
            want = dt.datetime.strptime(raw, "%d/%b/%Y:%H:%M:%S %z").astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            want = None
        assert ts == want, raw


def test_user_agent_lookup(spark, sf001):
    rules = sorted(table(sf001, "agent_patterns"), key=lambda r: (r["priority"], r["rule_id"]))
    for r in web_plans.user_agent_lookup(spark, sf001).collect():
        for kind, col in (("browser", "browser"), ("os", "os"), ("device", "device")):
            win = next((x for x in rules if x["kind"] == kind and re.search(x["pattern"], r["agent"])), None)
            assert r[col] == (win["name"] if win else "Other"), (r["agent"], kind)
            if kind != "device":
                m = re.search(win["pattern"], r["agent"]) if win else None
                want = m.group(1) if (m and m.re.groups >= 1) else None
                assert r[f"{col}_major"] == want


PRIVATE = [ipaddress.ip_network(n) for n in [
    "0.0.0.0/32", "::/128", "10.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16", "fc00::/7", "127.0.0.0/8",
    "::1/128", "169.254.0.0/16", "fe80::/10", "224.0.0.0/4", "ff00::/8", "255.255.255.255/32"]]


def test_ip_geo_lookup(spark, sf001):
    blocks = [(ipaddress.ip_network(b["network"]), b) for b in table(sf001, "ip_blocks")]
    by_family = {4: sorted([x for x in blocks if x[0].version == 4], key=lambda x: int(x[0].network_address)),
                 6: sorted([x for x in blocks if x[0].version == 6], key=lambda x: int(x[0].network_address))}
    starts = {f: [int(x[0].network_address) for x in v] for f, v in by_family.items()}
    for r in web_plans.ip_geo_lookup(spark, sf001).collect():
        try:
            a = ipaddress.ip_address(r["ip"])
        except ValueError:
            assert r["country"] is None
            continue
        want = None
        if not any(a.version == n.version and a in n for n in PRIVATE):
            i = bisect.bisect_right(starts[a.version], int(a)) - 1
            if i >= 0 and a in by_family[a.version][i][0]:
                want = by_family[a.version][i][1]
        assert (r["country"], r["city"], r["asn"]) == ((want["country"], want["city"], want["asn"]) if want else
                                                       (None, None, None)), r["ip"]


def _words(s):
    return re.findall(r"[^\W]+", s.lower()) if s else []


def test_location_country_and_place_context(spark, sf001):
    gaz = table(sf001, "places")
    by_phrase = {}
    for p in gaz:
        by_phrase.setdefault(p["phrase"], []).append(p)
    recs = table(sf001, "tweet_records")
    got_c = {r["row_no"]: r["country"] for r in tweet_plans.location_country(spark, sf001).collect()}
    got_p = {r["row_no"]: (r["countries"], r["regions"], r["cities"]) for r in
             tweet_plans.place_context(spark, sf001).collect()}
    for rec in recs:
        w = _words(rec["tweet_location"])
        matches = []
        for i in range(len(w)):
            for n in (1, 2, 3):
                if i + n <= len(w):
                    for p in by_phrase.get(" ".join(w[i:i + n]), []):
                        matches.append((i, -n, p["priority"], p["name"], p))
        cands = [m for m in matches if m[4]["kind"] in ("country", "city")]
        cands.sort(key=lambda m: (m[4]["kind"] != "country", m[0], m[1], m[2], m[4]["country"]))
        assert got_c[rec["row_no"]] == (cands[0][4]["country"] if cands else ""), rec["tweet_location"]
        matches.sort(key=lambda m: m[:4])

        def firsts(vals):
            out = []
            for v in vals:
                if v is not None and v not in out:
                    out.append(v)
            return out
        want = (firsts(m[4]["country"] for m in matches if m[4]["kind"] in ("country", "city")),
                firsts(m[4]["name"] for m in matches if m[4]["kind"] == "region"),
                firsts(m[4]["name"] for m in matches if m[4]["kind"] == "city"))
        assert got_p[rec["row_no"]] == want, rec["tweet_location"]


def test_coerce_with_defaults(spark, sf001):
    got = {r["row_no"]: r for r in tweet_plans.coerce_with_defaults(spark, sf001).collect()}
    num = re.compile(r"^\[ *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) *, *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) *\]$")
    n = 0
    for rec in table(sf001, "tweet_records"):
        if rec["text"] in (None, ""):
            assert rec["row_no"] not in got
            continue
        n += 1
        r = got[rec["row_no"]]
        t = (rec["tweet_created"] or "").strip(" ")
        m = re.match(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})$", t)
        try:
            want = dt.datetime(2000 + int(m.group(3)), int(m.group(1)), int(m.group(2)), int(m.group(4)),
                               int(m.group(5))) if m else dt.datetime(1970, 1, 1)
        except ValueError:
            want = dt.datetime(1970, 1, 1)
        assert r["created"] == want, rec["tweet_created"]
        c = num.match(rec["tweet_coord"] or "")
        assert (r["latitude"], r["longitude"]) == ((float(c.group(1)), float(c.group(2))) if c else (0.0, 0.0))
    assert n == len(got)


def test_approximate_distinct_counts_stay_within_five_percent(spark, sf001):
    exact = {r["day"]: r["distinct_ips"] for r in web_plans.distinct_count_exact(spark, sf001).collect()}
    approx = {r["day"]: r["distinct_ips_est"] for r in web_plans.distinct_count_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for d in exact:
        assert abs(approx[d] - exact[d]) <= 0.05 * exact[d]


def test_tweet_encode_decodes_back(spark, sf001):
    table_rows = {r["unit_id"]: r for r in tweet_plans.tweet_table(spark, sf001).collect()}
    for r in tweet_plans.tweet_encode(spark, sf001).collect():
        v = json.loads(r["value"])
        t = table_rows[r["unit_id"]]
        assert list(v) == ["_unit_id", "gender", "text", "hashtags", "tweet_count", "tweet_location",
                           "normalized_location", "user_timezone"]
        assert (v["_unit_id"], v["text"], v["hashtags"], v["user_timezone"]) == (
            t["unit_id"], t["tweet_text"], t["hashtags"], t["user_timezone"])
        assert v["tweet_count"] == (None if t["tweet_count"] is None else str(t["tweet_count"]))


def test_rate_series_fills_gaps_and_drops_edges(spark, sf001):
    got = rows_of(flow_plans.rate_series(spark, sf001))
    norm = flow_plans.flow_normalize(spark, sf001).select("event_ts", "protocol", "bytes").collect()
    codes = {r["code"]: r["label"] for r in table(sf001, "protocol_codes")}
    hours = [r["event_ts"].replace(minute=0, second=0, microsecond=0) for r in norm if r["event_ts"]]
    lo, hi = min(hours), max(hours)
    totals, per = {}, {}
    for r in norm:
        if r["event_ts"] is None or r["protocol"] is None:
            continue
        name = codes.get(r["protocol"], "UNKNOWN")
        h = r["event_ts"].replace(minute=0, second=0, microsecond=0)
        totals[name] = totals.get(name, 0) + (r["bytes"] or 0)
        per[(name, h)] = per.get((name, h), 0) + (r["bytes"] or 0)
    top = sorted(totals, key=lambda n: (-totals[n], n))[:10]
    want = []
    h = lo + dt.timedelta(hours=2)
    while h < hi:
        for n in top:
            want.append((n, h, round(max(per.get((n, h), 0) / 3600.0, 0.0), 6)))
        h += dt.timedelta(hours=1)
    assert got == sorted(want, key=repr)


def test_flow_enrich_localities_equal_the_per_row_rule(spark, sf001):
    per_row = {r["flow_id"]: tuple(r)[1:] for r in flow_plans.cidr_locality(spark, sf001).collect()}
    enriched = {r["flow_id"]: (r["src_locality"], r["dst_locality"], r["flow_locality"])
                for r in flow_plans.flow_events(spark, sf001).collect()}
    assert enriched == per_row


def test_flow_enrich_geo_prefers_a_public_source(spark, sf001):
    ev = flow_plans.flow_events(spark, sf001).collect()
    geo = {r["ip"]: r["country"] for r in web_plans.lookups.ip_geo(
        spark.createDataFrame([(a,) for r in ev for a in (r["src_addr"], r["dst_addr"]) if a], "ip string"),
        "ip", spark.read.parquet(f"{sf001}/ip_blocks.parquet")).collect()}
    for r in ev:
        want = geo.get(r["src_addr"]) if r["src_locality"] == "public" else (
            geo.get(r["dst_addr"]) if r["dst_locality"] == "public" else None)
        assert r["geo_country"] == want, r["flow_id"]


def test_field_match_whole_words(spark, sf001):
    table = {r["unit_id"]: r["tweet_text"] for r in tweet_plans.tweet_table(spark, sf001).collect()}
    got = {r["unit_id"]: r["matched"] for r in tweet_plans.field_match(spark, sf001).collect()}
    terms = ["breaking", "katen"]
    want = {}
    for uid, text in table.items():
        words = set(_words(text))
        found = [t for t in terms if t in words]
        if found:
            want[uid] = found
    assert got == want


def _py2_repr(s):
    out = []
    for ch in s:
        c = ord(ch)
        if ch == "\\":
            out.append("\\\\")
        elif ch == "'":
            out.append("\\'")
        elif ch == "\t":
            out.append("\\t")
        elif ch == "\n":
            out.append("\\n")
        elif ch == "\r":
            out.append("\\r")
        elif 0x20 <= c < 0x7F:
            out.append(ch)
        elif c <= 0xFF:
            out.append(f"\\x{c:02x}")
        elif c <= 0xFFFF:
            out.append(f"\\u{c:04x}")
        else:
            out.append(f"\\U{c:08x}")
    return "u'" + "".join(out) + "'"


def test_legacy_hashtag_tokens(spark, sf001):
    got = {r["token"]: r["count"] for r in tweet_plans.legacy_hashtag_text(spark, sf001).collect()}
    want = {}
    for r in tweet_plans.tweet_table(spark, sf001).select("hashtags").collect():
        tags = r["hashtags"]
        text = "None" if tags is None else "[" + ", ".join("None" if t is None else _py2_repr(t) for t in tags) + "]"
        for piece in text.replace("[", "").replace("]", "").split(","):
            if piece:
                want[piece] = want.get(piece, 0) + 1
    assert got == want


def test_web_device_share(spark, sf001):
    ev = web_plans.web_events(spark, sf001).collect()
    ips, events = {}, {}
    for r in ev:
        if r["device"] is not None:
            ips.setdefault(r["device"], set()).add(r["remote_ip"])
            events[r["device"]] = events.get(r["device"], 0) + 1
    order = sorted(ips, key=lambda d: (-len({i for i in ips[d] if i is not None}), d))[:10]
    want = [(i + 1, d, len({x for x in ips[d] if x is not None}), events[d]) for i, d in enumerate(order)]
    got = [tuple(r) for r in web_plans.web_device_share(spark, sf001).orderBy("rank").collect()]
    assert got == want


def test_conditional_route_branches(spark, sf001):
    ev = {(r["host"], r["source"], r["offset"]): r for r in web_plans.web_events(spark, sf001).collect()}
    static = re.compile(r"\.(css|js|png|ico)(\?|$)")
    for r in web_plans.conditional_route(spark, sf001).collect():
        e = ev[(r["host"], r["source"], r["offset"])]
        code, url, method = e["response_code"], e["url"], e["method"]
        if code is not None and code >= 500:
            want = "server_error"
        elif code in (401, 403):
            want = "denied"
        elif url is not None and static.search(url):
            want = "static"
        elif e["browser"] in ("ExampleBot", "curl"):
            want = "bot"
        elif method not in ("GET", "HEAD"):
            want = "write"
        else:
            want = "page"
        assert r["route"] == want
