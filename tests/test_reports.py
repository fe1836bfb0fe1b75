"""Reports and sinks against plain Python over the rows they are made from."""

import ipaddress
import json
import re
from collections import defaultdict

import pyarrow.parquet as pq

from plover.functions import text as T
from plover.plans import flows, tweets, weblogs
from plover.sinks.channel import console_sink
from plover.tables import new_run_dir


def plain_geohash(latitude, longitude, precision):
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], 0
    for i in range(5 * precision):
        own, value = ranges[i % 2], (longitude, latitude)[i % 2]
        middle = sum(own) / 2
        upper = value >= middle
        own[0 if upper else 1] = middle
        bits = bits * 2 + upper
    return "".join("0123456789bcdefghjkmnpqrstuvwxyz"[bits >> 5 * k & 31] for k in range(precision - 1, -1, -1))


def test_visitors_by_map_cell(spark, odd):
    cells = defaultdict(list)
    for r in weblogs.web_events(spark, odd, ["remote_ip", "latitude", "longitude"]).collect():
        if r.latitude is not None and r.longitude is not None:
            cells[plain_geohash(r.latitude, r.longitude, 3)].append(r.remote_ip)
    assert cells and {r.cell: (r.events, r.distinct_ips) for r in weblogs.geo_grid(spark, odd).collect()} == {
        cell: (len(ips), len(set(ips))) for cell, ips in cells.items()}


def test_network_owner_labels(spark, odd):
    blocks = [(ipaddress.ip_network(b["network"]), b) for b in pq.read_table(f"{odd}/ip_blocks.parquet").to_pylist()]
    known = {}

    def label(address, locality):
        if locality != "public":
            return "PRIVATE" if locality == "private" else None
        if address not in known:
            ip = ipaddress.ip_address(address)
            block = next((b for network, b in blocks if ip.version == network.version and ip in network), {})
            owner, asn = block.get("as_org"), block.get("asn")
            known[address] = f"{owner} ({asn})" if owner and asn is not None else owner or (None if asn is None else str(asn))
        return known[address]

    ends = flows.flow_normalize(spark, odd).select("flow_id", "src_addr", "dst_addr").join(flows.cidr_locality(spark, odd), "flow_id").collect()
    expected = {r.flow_id: (label(r.src_addr, r.src_locality), label(r.dst_addr, r.dst_locality)) for r in ends}
    assert {r.flow_id: (r.src_as, r.dst_as) for r in flows.as_label(spark, odd).collect()} == expected
    assert len({label for pair in expected.values() for label in pair}) > 5


def test_entity_report_joins_what_texts_and_locations_name(spark, odd):
    table = {r.unit_id: r for r in tweets.tweet_table(spark, odd).where("tweet_text IS NOT NULL").collect()}
    got = {r.unit_id: r for r in tweets.entity_report(spark, odd).collect()}
    assert set(got) == set(table)
    for unit_id, row in got.items():
        assert row.hashtags == ",".join(re.findall(T.HASHTAG_PATTERN, table[unit_id].tweet_text))
        assert row.mentions == ",".join(re.findall(T.MENTION_PATTERN, table[unit_id].tweet_text))
        if not table[unit_id].tweet_location:
            assert row.countries == row.regions == row.cities == ""
    assert any(row.countries and row.cities for row in got.values())


def test_polled_aggregates_are_one_document_a_key(spark, odd):
    expected = {("hashtagcount", r.hashtag): {"hashtag": r.hashtag, "count": r["count"]} for r in tweets.hashtag_top20_job(spark, odd).collect()}
    expected |= {("tweetcount", r.tweet_location): {"tweet_location": r.tweet_location, "tweet_count": r.tweet_count}
                 for r in tweets.country_totals_job(spark, odd).collect()}
    rows = tweets.aggregate_poll_index(spark, odd, polls=3).collect()
    assert len(rows) == len(expected) and {(r.index_name, r.doc_id): json.loads(r.document) for r in rows} == expected


def test_channel_messages_become_documents(spark, odd):
    rows = tweets.channel_to_index(spark, odd).collect()
    got = {r.doc_id: r for r in rows}
    sent = {f"{m['partition']}:{m['offset']}": m for m in pq.read_table(f"{odd}/tweet_messages.parquet").to_pylist()}
    assert len(rows) == len(got) and set(got) == set(sent)
    for doc_id, message in sent.items():
        document, value = json.loads(got[doc_id].document), message["value"] or b""
        at = document.pop("@timestamp")
        assert at.startswith(message["timestamp"].strftime("%Y-%m-%dT%H:%M:%S")) and at.endswith("Z")
        try:
            body = json.loads(value.decode("utf-8"))
        except ValueError:
            body = None
        assert got[doc_id].parsed == isinstance(body, dict)
        if got[doc_id].parsed:
            assert document == body
        else:
            assert document["tags"] == ["_jsonparsefailure"]


def test_console_shows_rows(spark, capsys):
    assert console_sink(spark.createDataFrame([("a long text that is shown whole", 1)], "t string, n int"), 5) is None
    assert "a long text that is shown whole" in capsys.readouterr().out
