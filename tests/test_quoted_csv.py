"""CSV files cut into ranges at every place give the records of one pass over the whole file."""

import csv
import io
import os
import random

import pyarrow as pa
import pytest

from plover.sources import quoted
from plover.tables import new_run_dir

PIECES = ["a", "é", ",", "|", '"', '""', '","', "\n", "\r", "\r\n", '"\n"', "word", " ", "'"]


def plain_records(text, separator=","):
    """(line_no, fields) of every record; fields are None for one that is never closed."""
    asked = []

    def lines():
        yield from io.StringIO(text, newline="")
        asked.append(True)

    reader = csv.reader(lines(), quoting=csv.QUOTE_NOTNULL, delimiter=separator)
    first, out = 1, []
    for fields in reader:
        out.append((first, None if asked else fields))
        first = reader.line_num + 1
    return out


def parsed_in_ranges(text, cuts, separator=","):
    """What the two passes give for a text cut after some of its line feeds."""
    lines = text.encode("latin-1").split(b"\n")
    if lines[-1] == b"":
        lines.pop()
    starts = [max((c for c in cuts if c <= i), default=0) for i in range(len(lines))]
    rows = pa.RecordBatch.from_pydict({"path": ["f"] * len(lines), "start": starts, "line": lines})
    notes = [row for batch in quoted._scan(separator)(iter([rows])) for row in batch.to_pylist()]
    found = [row for batch in quoted._tokenize("latin-1", separator, quoted.range_starts(notes))(iter([rows])) for row in batch.to_pylist()]
    owners = {}
    for row in found:
        if row["owner"] is not None:
            owners.setdefault(row["owner"], []).append(row)
    whole = [(r["line_no"], r["fields"] or None if r["line"] else []) for r in found if r["owner"] is None]
    for parts in owners.values():
        parts.sort(key=lambda r: r["start"])
        whole.append((parts[0]["line_no"], next(quoted.records(iter(["".join(p["line"] for p in parts)]), separator))[2]))
    return sorted(whole, key=lambda r: r[0])


@pytest.mark.parametrize("separator", [",", "|"])
def test_any_cut_gives_the_same_records(separator):
    rng = random.Random(5)
    across = unclosed = 0
    for _ in range(4000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(1, 40)))
        lines = text.count("\n") + 1
        cuts = rng.sample(range(lines), rng.randrange(lines))
        expected, got = plain_records(text, separator), parsed_in_ranges(text, cuts, separator)
        across += len(cuts) > 0
        if expected and expected[-1][1] is None:
            unclosed += 1
            last = expected.pop()[0]
            assert all(not fields for line_no, fields in got if line_no >= last)
            got = [r for r in got if r[0] < last]
        assert got == expected, (text, cuts)
    assert across > 1000 and unclosed > 500


def test_one_file_is_parsed_by_many_tasks(spark):
    # Names and remarks are made up for the test.
    rng = random.Random(2)
    rows = [[str(i), "".join(rng.choices(["x", " ", ",", '"', "\n", "é", "\r"], k=rng.randrange(30))), "end"] for i in range(3000)]
    rows[1500][1] = "long\n" * 3000
    folder = new_run_dir(spark, "test_ranges")
    out = io.StringIO(newline="")
    writer = csv.writer(out, quoting=csv.QUOTE_ALL, lineterminator="\n")
    writer.writerows(rows)
    path = folder.replace("file:", "")
    os.makedirs(path)
    with open(f"{path}/a.csv", "w", encoding="latin-1", newline="") as file:
        file.write(out.getvalue())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        assert spark.read.option("lineSep", "\n").text(path).rdd.getNumPartitions() > 10
        got = sorted((int(r.fields[0]), r.line_no, list(r.fields)) for r in quoted.read_csv_records(spark, path).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [fields for _, _, fields in got] == rows
    assert [line_no for _, line_no, _ in got] == [line_no for line_no, _ in plain_records(out.getvalue())]
