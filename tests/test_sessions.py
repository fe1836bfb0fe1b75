"""Visits against plain Python that walks through each visitor's events in order."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

from plover.operators import sessions
from plover.plans import weblogs

SCHEMA = "host string, source string, offset long, event_ts timestamp, remote_ip string, url string, body_bytes long"


def plain_sessions(events):
    visitors = defaultdict(list)
    for e in events:
        if e["event_ts"] is not None:
            visitors[e["remote_ip"]].append(e)
    out = []
    for ip, own in visitors.items():
        own.sort(key=lambda e: (e["event_ts"], e["host"], e["source"], e["offset"]))
        visits = [[own[0]]]
        for before, e in zip(own, own[1:], strict=False):
            if e["event_ts"] - before["event_ts"] > dt.timedelta(minutes=30):
                visits.append([])
            visits[-1].append(e)
        for visit in visits:
            urls = [e["url"] for e in visit if e["url"] is not None]
            out.append((ip, visit[0]["event_ts"], visit[-1]["event_ts"], len(visit), len(set(urls)), urls[0] if urls else None,
                        urls[-1] if urls else None, sum(e["body_bytes"] or 0 for e in visit)))
    return sorted(out, key=repr)


def plain_moves(events):
    visitors = defaultdict(list)
    for e in events:
        if e["event_ts"] is not None:
            visitors[e["remote_ip"]].append(e)
    moves, visits = Counter(), defaultdict(set)
    for ip, own in visitors.items():
        own.sort(key=lambda e: (e["event_ts"], e["host"], e["source"], e["offset"]))
        visit, page, last = 0, None, own[0]["event_ts"]
        for e in own:
            if e["event_ts"] - last > dt.timedelta(minutes=30):
                visit, page = visit + 1, None
            last = e["event_ts"]
            if e["url"] is not None:
                if page is not None:
                    moves[page, e["url"]] += 1
                    visits[page, e["url"]].add((ip, visit))
                page = e["url"]
    return {pair: (n, len(visits[pair])) for pair, n in moves.items()}


def plain_pace(events):
    visitors = defaultdict(list)
    for e in events:
        if e["event_ts"] is not None:
            visitors[e["remote_ip"]].append((e["event_ts"], e["url"]))
    out = {}
    for ip, own in visitors.items():
        own.sort(key=lambda e: e[0])
        best = None
        for i, (t, _) in enumerate(own):
            if i and own[i - 1][0] == t:
                continue
            inside = [u for x, u in itertools.takewhile(lambda e: e[0] < t + dt.timedelta(minutes=10), own[i:])]
            urls = len(set(inside) - {None})
            if best is None or urls > best[0]:
                best = (urls, t, len(inside))
        out[ip] = best
    return out


def found(df):
    return sorted((tuple(r[c] for c in ("remote_ip", "session_start", "session_end", "events", "urls", "entry_url", "exit_url", "bytes"))
                   for r in df.collect()), key=repr)


def moves(df):
    rows = df.collect()
    assert len({(r.from_url, r.to_url) for r in rows}) == len(rows)
    return {(r.from_url, r.to_url): (r.moves, r.sessions) for r in rows}


def pace(df):
    return {r.remote_ip: (r.urls, r.span_start, r.requests) for r in df.collect()}


def made_up_events(spark):
    start = dt.datetime(2026, 3, 1, 23, 40)
    minutes = {"a": [0, 30, 60, 90.02, 95], "b": [0, 0, 0, 31, 61, 91, 121.5], "c": [5], None: [1, 2, 40], "busy": [i / 7 for i in range(3000)]}
    rows = [("h", f"s{i % 3}", i, start + dt.timedelta(minutes=m), ip, None if i % 4 == 0 else f"/p{i % 11}", None if i % 5 == 0 else i)
            for ip, all_minutes in minutes.items() for i, m in enumerate(all_minutes)]
    rows.append(("h", "s", 1, None, "a", "/", 1))
    return spark.createDataFrame(rows, SCHEMA)


def test_pauses_ties_and_midnight(spark):
    events = made_up_events(spark)
    got = found(sessions.web_sessions(events))
    assert got == plain_sessions([r.asDict() for r in events.collect()])
    assert sum(r[0] == "a" for r in got) == 2 and sum(r[0] == "busy" for r in got) == 1


def test_sessions_of_the_access_log(spark, sf001):
    events = [r.asDict() for r in weblogs.web_events(spark, sf001, [*SCHEMA.replace(",", "").split()[::2]]).collect()]
    got = found(weblogs.web_sessions(spark, sf001))
    assert got == plain_sessions(events)
    assert sum(r[3] for r in got) == sum(e["event_ts"] is not None for e in events)


def test_page_moves(spark, sf001):
    events = made_up_events(spark)
    assert moves(sessions.page_moves(events)) == plain_moves([r.asDict() for r in events.collect()])
    events = [r.asDict() for r in weblogs.web_events(spark, sf001, [*SCHEMA.replace(",", "").split()[::2]]).collect()]
    assert moves(weblogs.web_page_paths(spark, sf001)) == plain_moves(events)


def test_busiest_spans(spark, sf001):
    events = made_up_events(spark)
    assert pace(sessions.busiest_spans(events)) == plain_pace([r.asDict() for r in events.collect()])
    events = [r.asDict() for r in weblogs.web_events(spark, sf001, [*SCHEMA.replace(",", "").split()[::2]]).collect()]
    assert pace(weblogs.web_crawler_pace(spark, sf001)) == plain_pace(events)


def test_no_events(spark):
    assert sessions.page_moves(spark.createDataFrame([], SCHEMA)).count() == 0
    assert sessions.busiest_spans(spark.createDataFrame([], SCHEMA)).count() == 0
    assert sessions.web_sessions(spark.createDataFrame([], SCHEMA)).count() == 0
