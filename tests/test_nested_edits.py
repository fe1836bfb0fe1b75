"""Edits of nested events against plain Python on dictionaries."""

import json

import pyarrow.parquet as pq
import pytest

from plover.operators import nested
from plover.plans import flows


def edited(spark, event, schema, *edits):
    df = spark.createDataFrame([(event,)], f"event struct<{schema}>")
    return json.loads(df.select(nested.edited_events(df, "event", edits)).first()[0])


def test_edits_follow_each_events_own_fields(spark):
    schema = "a: int, b: string, o: struct<x: int, y: array<string>>"
    full, empty = (1, "b", (2, ["p"])), (None, "b", (None, None))
    run = lambda event, *edits: edited(spark, event, schema, *edits)
    assert run(full) == {"a": 1, "b": "b", "o": {"x": 2, "y": ["p"]}} and run(empty) == {"b": "b"}
    assert run(full, nested.rename("a", "b")) == {"b": 1, "o": {"x": 2, "y": ["p"]}}
    assert run(empty, nested.rename("a", "b")) == {"b": "b"}
    assert run(full, nested.rename("o.x", "new.deep.x"), nested.remove("o.y"), nested.remove("none.at.all")) == {"a": 1, "b": "b", "new": {"deep": {"x": 2}}}
    assert run(full, nested.rename("o", "p"), nested.add("p.y", "q")) == {"a": 1, "b": "b", "p": {"x": 2, "y": ["p", "q"]}}
    assert run(full, nested.add("a", "z"), nested.add("a", 5))["a"] == [1, "z", 5]
    assert run(empty, nested.add("a", "z"))["a"] == "z" and run(empty, nested.add("a", "z"), nested.add("a", 5))["a"] == ["z", 5]
    assert run(full, nested.convert("b", "int"), nested.convert("a", "string")) == {"a": "1", "o": {"x": 2, "y": ["p"]}}
    assert run(full, nested.remove("a"), nested.remove("b"), nested.remove("o")) == {}
    with pytest.raises(ValueError, match="no object"):
        run(full, nested.rename("a.x", "b"))


def test_flow_events(spark, sf001):
    got = {r.flow_id: json.loads(r.event) for r in flows.field_mutate(spark, sf001).collect()}
    records = pq.read_table(f"{sf001}/flow_records.parquet").to_pylist()
    assert len(got) == len(records)
    for record in records:
        flow = {k: v for k, v in record.items() if v is not None and k not in ("flow_id", "exporter", "received_ts", "first_switched", "last_switched", "flow_seq_num")}
        for old in ("in_bytes", "out_bytes"):
            if old in flow:
                flow["bytes"] = flow.pop(old)
        event = {"host": [record["exporter"], "collector"], "netflow": flow}
        if "src_tos" in flow:
            event["qos"] = {"tos": flow.pop("src_tos")}
        flow["version"] = f"Netflow v{flow['version']}"
        if "protocol" in flow:
            flow["protocol"] = str(flow["protocol"])
        assert got[record["flow_id"]] == event
