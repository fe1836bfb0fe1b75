"""Restoring exported files, moving the old tweet table, and dropping tables."""

import datetime as dt
import os
from plover.sinks import csv_export
from plover.sources.typed import read_typed_csv
from plover.tables import new_run_dir


def test_restored_log_equals_the_exported_one(spark, odd, monkeypatch):
    monkeypatch.setattr(csv_export, "ROWS_PER_RANGE", 40)
    log = spark.read.parquet(f"{odd}/cell_writes.parquet")
    at = dt.datetime(2026, 3, 1, 2, 3, 4, 5)
    # Values made up for the test: separators, quotes, line ends and null-like texts; ids lie far apart.
    odd_rows = [(10**15 * i, "k", "c", "set", v, e, m, at, i, 1) for i, (v, e, m) in enumerate([
        ("a|b", ["x|y", "it's", "", "null", "a', 'b"], ""), ('say "hi"\r\nthere\n', [], None), ("", None, "null"), (None, ["\n", "['", "''"], "é\t☃"), ("|", ["'"], "\r")], 1)]
    log = log.where("change_id < 1000000000000000").dropDuplicates(["change_id"]).union(spark.createDataFrame(odd_rows, log.schema))
    for separator in ("|", ","):
        folder = new_run_dir(spark, "test_restore")
        csv_export.write_export(csv_export.export_lines(log, max_rows=100, separator=separator), folder)
        rows, bad = read_typed_csv(spark, folder, log.schema, separator)
        assert bad.count() == 0 and rows.schema.simpleString() == log.schema.simpleString()
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, log.collect()))


def test_records_that_do_not_fit_are_quarantined(spark):
    folder = new_run_dir(spark, "test_typed").replace("file:", "")
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w") as file:
        file.write("""id.tags.at\n1.['a'].\n2.[a].\nx..\n4..2026-03-01\n5.\n"6"."['b', null]".\n""")
    schema = spark.createDataFrame([], "id int, tags array<string>, at timestamp").schema
    rows, bad = read_typed_csv(spark, folder, schema, ".")
    assert sorted(map(tuple, rows.collect())) == [(1, ["a"], None), (6, ["b", None], None)]
    assert sorted((r.line_no, r.line, r.reason) for r in bad.collect()) == [
        (3, "2.[a].", "bad_tags"), (4, "x..", "bad_id"), (5, "4..2026-03-01", "bad_at"), (6, "5.", "wrong_field_count")]
