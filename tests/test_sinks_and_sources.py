"""Sinks and CSV sources, on small rows written by the tests themselves."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from plover.operators.keyed import aggregate_upsert, latest_by_key
from plover.sinks import index
from plover.sources import csv as csvsrc
from plover.sources import quoted
from plover.tables import new_run_dir


def test_index_replaces_documents_by_id(spark):
    root = new_run_dir(spark, "test_index")
    d1 = spark.createDataFrame([("i1", "a", "{}"), ("i1", "b", "{}"), ("i2", "a", "{}")],
                               "index_name string, doc_id string, document string")
    index.write_index(d1, root)
    index.write_index(d1, root)
    d2 = spark.createDataFrame([("i1", "a", '{"v":2}')], "index_name string, doc_id string, document string")
    index.write_index(d2, root)
    got = sorted(map(tuple, index.read_index(spark, root).select("index_name", "doc_id", "document").collect()))
    assert got == [("i1", "a", '{"v":2}'), ("i1", "b", "{}"), ("i2", "a", "{}")]


def test_aggregate_upsert_merge_and_replace(spark):
    old = spark.createDataFrame([("a", 1), ("b", 2), ("Rain", 3)], "hashtag string, count bigint")
    new = spark.createDataFrame([("b", 5), ("rain", 1)], "hashtag string, count bigint")
    merged = sorted(map(tuple, aggregate_upsert(old, new, "hashtag").collect()))
    assert merged == [("Rain", 3), ("a", 1), ("b", 5), ("rain", 1)]
    assert sorted(map(tuple, aggregate_upsert(old, new, "hashtag", "replace").collect())) == [("b", 5), ("rain", 1)]


def test_latest_by_key_keeps_the_winner_whole_and_is_idempotent(spark):
    rows = [("k", 1, "old", "x"), ("k", 2, None, "y"), ("j", 1, "j", None), (None, 9, "none", "z")]
    df = spark.createDataFrame(rows, "key string, ver int, a string, b string")
    once = latest_by_key(df, "key", ["ver"])
    twice = latest_by_key(once, "key", ["ver"])
    want = [("j", 1, "j", None), ("k", 2, None, "y")]
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(want, key=repr)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(want, key=repr)


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_raw_tweet_csv_reads_latin1_mixed_line_ends_and_quotes(spark):
    folder = new_run_dir(spark, "test_csv").replace("file:", "")
    cols = ",".join(csvsrc.TWEET_FILE_COLUMNS)
    # Lines made up for the test: a Latin-1 byte, doubled quotes, a quoted newline,
    # '' against null, all three line endings, and one line with too few fields.
    body = (cols + "\n"
            + '1,7,female,,,0,"caf\xe9 ""quoted"", two\r\nlines",,12,3/1/26 1:02,"",UTC\r\n'
            + "2,8,male,p,d,1,plain,,n/a,3/2/26 2:03,Paris,\r"
            + "3,9,short\n")
    _write(f"{folder}/a.csv", body.encode("latin-1"))
    rows, bad = csvsrc.read_tweet_csv(spark, folder)
    got = {r["row_no"]: r for r in rows.collect()}
    assert got["1"]["text"] == 'café "quoted", two\r\nlines'
    assert got["1"]["tweet_location"] == "" and got["1"]["profile_name"] is None
    assert got["2"]["tweet_location"] == "Paris" and got["2"]["user_timezone"] is None
    assert [r["reason"] for r in bad.collect()] == [csvsrc.REASON_FIELD_COUNT]


def test_delimited_text_splits_every_line_feed(spark):
    folder = new_run_dir(spark, "test_tsv").replace("file:", "")
    _write(f"{folder}/a.tsv", "n1\tsome text\t\t 17\nn2\tbroken\ntext\t\t\t1,204\n\n".encode())
    got = [tuple(r) for r in csvsrc.read_delimited(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted([("n1", "some text", None, 17), ("n2", "broken", None, None),
                                            ("text", None, None, None), (None, None, None, None)], key=repr)


def test_typed_import_rejects_rows_that_do_not_fit(spark):
    rows = spark.createDataFrame(
        [("p", 1, 2, "a", "1", "10", "m", "t", " 5 ", "2", "3/1/26 1:02", "[1.5, -2]"),
         ("p", 2, 3, "b", "2", "x", "m", "t", "5", "2", "3/1/26 1:02", None),
         ("p", 3, 5, "c", None, "11", "m", "t", None, None, None, None),
         ("p", 4, 6, "d", "4", "12", "m", "t", "5", "2", "13/1/26 1:02", None)],
        "path string, record bigint, line_no bigint, line string, row_no string, _unit_id string, gender string, text string, "
        "tweet_count string, retweet_count string, tweet_created string, tweet_coord string")
    loaded, rejected = csvsrc.typed_import(rows)
    got = {r["row_no"]: r for r in loaded.collect()}
    assert list(got) == [1]
    assert got[1]["tweet_count"] == 5 and got[1]["coord"] == [1.5, -2.0]
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_created", "bad_unit_id", "null_key"]
    try:
        csvsrc.typed_import(rows, reject_limit=1)
    except ValueError:
        pass
    else:
        raise AssertionError("the reject limit did not stop the load")


def test_csv_export_reads_back_to_the_log(spark, sf001, monkeypatch):
    import csv
    import datetime as dt
    import io

    from plover.sinks import csv_export
    monkeypatch.setattr(csv_export, "ROWS_PER_RANGE", 300)
    log = spark.read.parquet(f"{sf001}/cell_writes.parquet")
    lines = sorted(csv_export.export_lines(log, max_rows=500).collect(), key=lambda r: (r["file"], r["line_no"]))
    files = {}
    for r in lines:
        files.setdefault(r["file"], []).append(r)
    assert sorted(files) == list(range(1, len(files) + 1)) and len(files) > 1
    back = []
    for f, rows in files.items():
        assert [r["line_no"] for r in rows] == list(range(len(rows)))
        assert rows[0]["line"] == ",".join(csv_export.EXPORT_COLUMNS)
        assert len(rows) <= 501
        for rec in csv.reader(io.StringIO("\n".join(r["line"] for r in rows[1:]), newline=""),
                              quoting=csv.QUOTE_NOTNULL):
            back.append(rec)
    log_rows = sorted(log.collect(), key=lambda r: r["change_id"])
    assert len(back) == len(log_rows)

    def elements(text):
        if text is None:
            return None
        inner = text[1:-1]
        return [] if inner == "" else [p[1:-1].replace("''", "'") for p in re.findall(r"'(?:[^']|'')*'", inner)]

    import re
    for rec, row in zip(back, log_rows):
        assert int(rec[0]) == row["change_id"]
        assert (rec[1], rec[2], rec[3], rec[4], rec[6]) == (row["row_key"], row["column_name"], row["op"],
                                                             row["value"], row["map_key"])
        assert elements(rec[5]) == row["elements"]
        ts = dt.datetime.strptime(rec[7], "%Y-%m-%d %H:%M:%S.%f+0000")
        assert ts == row["write_ts"]
        assert int(rec[8]) == row["ttl_seconds"] and int(rec[9]) == row["batch_id"]


def test_unclosed_quote_quarantines_the_rest_with_its_line(spark):
    folder = new_run_dir(spark, "test_quote").replace("file:", "")
    _write(f"{folder}/a.csv", ("a,b\r\n1,\"x\ny\"\n2,z\n3,\"open" + " and long" * 30_000 + "\n4,w\n").encode())
    rows, bad = csvsrc.bind_fields(quoted.read_csv_records(spark, folder), ["a", "b"])
    got = {r["a"]: (r["line_no"], r["b"], r["line"]) for r in rows.collect()}
    assert got["1"] == (2, "x\ny", '1,"x\ny"') and got["2"] == (4, "z", "2,z")
    assert set(got) == {"1", "2"}
    assert [(r["line_no"], r["line"][-4:]) for r in bad.collect()] == [(5, "\n4,w")]
    rows, bad = csvsrc.bind_fields(quoted.read_csv_records(spark, folder), ["a", "b", "c"])
    assert rows.count() == 0 and sorted(r["line_no"] for r in bad.collect()) == [2, 4, 5]


def test_cleaned_csv_keeps_carriage_returns_in_quotes(spark):
    folder = new_run_dir(spark, "test_cr").replace("file:", "")
    fields = [""] * 27
    fields[0], fields[1], fields[19] = "7", "1", '"one\rtwo"'
    _write(f"{folder}/a.csv", (",".join(fields) + "\n").encode())
    assert csvsrc.read_cleaned_csv(spark, folder).first()["text"] == "one\rtwo"


def test_fields_by_position_from_lines_of_uneven_width(spark):
    folder = new_run_dir(spark, "test_wide").replace("file:", "")
    _write(f"{folder}/a.csv", b'h0,h1,h2\n1,x,"",4\n2,y\n3,"a\nb",c\n\n')
    records = quoted.read_csv_records(spark, folder)
    rows, short = csvsrc.pick_fields(records, {"third": 2, "first": 0})
    assert rows.columns == ["third", "first"]
    assert sorted(map(tuple, rows.collect())) == [("", "1"), ("c", "3")]
    assert sorted((r.line_no, r.n_fields, r.reason) for r in short.collect()) == [(3, 2, "too_few_fields"), (6, 0, "too_few_fields")]


def test_separator_is_taken_literally(spark):
    folder = new_run_dir(spark, "test_pipe").replace("file:", "")
    _write(f"{folder}/a.txt", b"n.1|some text||17\n")
    assert tuple(csvsrc.read_delimited(spark, folder, sep="|").first()) == ("n.1", "some text", None, 17)
