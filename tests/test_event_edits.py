"""Event edits, channel publishing, table lifecycle and custom transforms."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plover.operators.custom import custom_transform
from plover.operators.events import conditional_route, field_mutate, tag_edit
from plover.sinks import lifecycle
from plover.sinks.channel import channel_publish
from plover.tables import new_run_dir


def test_conditional_route_first_branch_wins_and_null_does_not_hold(spark):
    df = spark.createDataFrame([(1, 503, "GET"), (2, 403, None), (3, None, None), (4, 200, "GET")],
                               "id int, code int, method string")
    route = conditional_route([
        (F.col("code") >= 500, "server_error"), (F.col("code").isin(401, 403), "denied"),
        (~F.coalesce(F.col("method").isin("GET", "HEAD"), F.lit(False)), "write")], "page")
    got = {r["id"]: r["r"] for r in df.select("id", route.alias("r")).collect()}
    assert got == {1: "server_error", 2: "denied", 3: "write", 4: "page"}


def test_field_mutate_and_tag_edit(spark):
    df = spark.createDataFrame([("a", "7", ["x", "y", "x"]), ("b", "n/a", None)], "host string, size string, tags array<string>")
    out = field_mutate(df, rename={"host": "hostname"}, convert={"size": "int"}, add={"hostname": F.lit("z")},
                       remove=["nothing"])
    rows = {r["size"]: r for r in out.collect()}
    assert rows[7]["hostname"] == ["a", "z"] and rows[None]["hostname"] == ["b", "z"]
    tagged = tag_edit(df, add=["x", "new"], remove=["y"], when=F.col("host") == "a").collect()
    got = {r["host"]: r["tags"] for r in tagged}
    assert got == {"a": ["x", "x", "x", "new"], "b": []}


def test_channel_publish_forwards_every_payload(spark):
    class FileClient:
        """A stand-in channel client made up for the test: appends payloads to a file per task."""

        def __init__(self, folder):
            self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.txt")

        def publish(self, channel, payload):
            with open(self.path, "ab") as fh:
                fh.write(bytes(payload) + b"\n")

    folder = new_run_dir(spark, "test_channel").replace("file:", "")
    os.makedirs(folder)
    df = spark.createDataFrame([(bytearray(f"m{i}".encode()),) for i in range(50)], "value binary").repartition(4)
    channel_publish(df, lambda: FileClient(folder))
    got = sorted(line for f in os.listdir(folder) for line in open(os.path.join(folder, f), "rb").read().split())
    assert got == sorted(f"m{i}".encode() for i in range(50))


def test_custom_transform_can_drop_and_multiply_rows(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "n long")

    def fn(pdf):
        kept = pdf[pdf["n"] % 2 == 0]
        return kept.loc[kept.index.repeat(2)].reset_index(drop=True)

    assert sorted(r["n"] for r in custom_transform(df, fn, "n long").collect()) == [0, 0, 2, 2, 4, 4, 6, 6, 8, 8]
