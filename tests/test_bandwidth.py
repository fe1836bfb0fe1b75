"""Billable bandwidth against plain Python that fills every bucket of every exporter."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from plover.operators import bandwidth
from plover.plans import flows

SCHEMA = "exporter string, first_switched timestamp, last_switched timestamp, bytes long"
STEP = 300_000_000


def plain(rows):
    micros = lambda t: round((t - dt.datetime(1970, 1, 1)) / dt.timedelta(microseconds=1))
    loads, ends = defaultdict(lambda: defaultdict(float)), []
    for r in rows:
        if r["last_switched"] is None or r["bytes"] is None:
            continue
        stop = micros(r["last_switched"])
        start = stop if r["first_switched"] is None else min(stop, micros(r["first_switched"]))
        ends += [start // STEP, stop // STEP]
        for k in range(start // STEP, stop // STEP + 1):
            share = 1 if start == stop else (min(stop, (k + 1) * STEP) - max(start, k * STEP)) / (stop - start)
            loads[r["exporter"]][k] += r["bytes"] * share * 8 / 300
    out = {}
    for exporter in {r["exporter"] for r in rows}:
        own = sorted(loads[exporter].get(k, 0.0) for k in range(min(ends), max(ends) + 1))
        out[exporter] = pytest.approx((sum(own) / len(own), own[math.ceil(len(own) * 95 / 100) - 1], own[-1]))
    return out


def found(df):
    return {r.exporter: (r.mean_bps, r.p95_bps, r.peak_bps) for r in df.collect()}


def test_long_instant_and_unknown_flows(spark):
    at = lambda minutes: dt.datetime(2026, 3, 1, 23, 0) + dt.timedelta(minutes=minutes)
    rows = [("a", at(i), at(i + 7.3), 1000 * i) for i in range(0, 90, 3)] + [
        ("a", None, at(20), 5000), ("a", at(30), at(20), 700), ("a", at(0), None, 9), ("a", at(0), at(500), None),
        ("b", at(10), at(10), 300), ("idle", None, None, 5), (None, at(5), at(15), 600)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(bandwidth.billable(df)) == plain([r.asDict() for r in df.collect()])


def test_flow_table(spark, sf001):
    sent = flows.flow_events(spark, sf001, ["exporter", "first_switched", "last_switched", "bytes"])
    assert found(flows.flow_bandwidth_billing(spark, sf001)) == plain([r.asDict() for r in sent.collect()])


def test_without_flows_there_are_no_buckets(spark):
    assert bandwidth.billable(spark.createDataFrame([], SCHEMA)).count() == 0
    assert found(bandwidth.billable(spark.createDataFrame([("a", None, None, 1)], SCHEMA))) == {"a": (None, None, None)}
