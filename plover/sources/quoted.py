"""Quoted CSV, parsed in ranges so that one large file keeps many tasks busy.

Spark's text reader deals out byte ranges of a file, cut at line feeds.  Whether
a range starts between two records or within quotes depends on everything
before it.  A first pass therefore notes what each range does in either case;
strung together, these notes tell where every range starts.  The second pass
hands each range to Python's ``csv`` module and puts records together that lie
across ranges.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plover.tables import new_run_dir

#: Records that the tokenizer hands over at a time.
BATCH_RECORDS = 5000
_PHYSICAL_LINE = re.compile(r"[^\r\n]*(?:\r\n|\r|\n)")


def text_lines(files: DataFrame) -> DataFrame:
    """Lines of a text source, batch or stream, each with its file and the start of its range."""
    return files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                        F.col("value").cast("binary").alias("line"))


def read_csv_records(spark: SparkSession, path: str, encoding: str = "ISO-8859-1", separator: str = ",") -> DataFrame:
    """One row per CSV record of every file below ``path``; see ``parse_records``."""
    return parse_records(text_lines(spark.read.option("lineSep", "\n").text(path)), encoding, separator)


def parse_records(lines: DataFrame, encoding: str = "ISO-8859-1", separator: str = ",") -> DataFrame:
    """path, line_no, line and fields of every CSV record in ``lines`` (see ``text_lines``).

    Records end at LF, CRLF or CR outside quotes.  Unquoted empty fields are
    null, quoted ones ''.  ``line_no`` counts a file's physical lines from 1, so
    a header is at 1, and ``line`` is the record as it stands in the file.  A
    quote that is never closed takes in the rest of its file, which is returned
    without fields, one row for every range.

    ``encoding`` must keep ASCII characters as single bytes.  The records are
    parsed once and kept below the shared folder.  Between the passes the
    driver holds a few numbers for each range of input.
    """
    spark = lines.sparkSession
    notes = lines.mapInArrow(_scan(separator), "path string, start long, lines long, open_after boolean, open_if_quoted boolean, ends boolean")
    starts = range_starts(notes.collect())
    folder = new_run_dir(spark, "csv")
    lines.mapInArrow(_tokenize(encoding, separator, starts), "path string, start long, line_no long, line string, fields array<string>, owner long").write.parquet(folder)
    found = spark.read.parquet(folder)
    parts = found.where("owner IS NOT NULL").groupBy("path", "owner").agg(
        F.sort_array(F.collect_list(F.struct("start", "line_no", "line"))).alias("parts"))
    joined = parts.select("path", F.col("parts")[0]["line_no"].alias("line_no"), F.array_join("parts.line", "").alias("line"))
    whole = joined.mapInArrow(_split(separator), "path string, line_no long, line string, fields array<string>")
    return found.where("owner IS NULL").select(*whole.columns).union(whole)


@dataclass(frozen=True)
class Start:
    """How a range starts: its first line's number and, if that lies within a record, the range where the record began."""

    line_no: int
    owner: int | None


@dataclass
class Starts:
    """The start of every range, and the records that are never closed, both by path and offset."""

    at: dict[tuple[str, int], Start]
    unclosed: set[tuple[str, int]]


def range_starts(notes: list[Row]) -> Starts:
    """String the notes on all ranges together, file by file."""
    starts = Starts({}, set())
    for path, ranges in groupby(sorted(notes, key=itemgetter("path", "start")), itemgetter("path")):
        line_no, owner = 1, None
        for note in ranges:
            starts.at[path, note["start"]] = Start(line_no, owner)
            line_no += note["lines"]
            if owner is None:
                owner = note["start"] if note["open_after"] else None
            elif note["ends"]:
                owner = note["start"] if note["open_if_quoted"] else None
        if owner is not None:
            starts.unclosed.add((path, owner))
    return starts


def _by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("path", "start", "line")), strict=True))
    for (path, start), own in groupby(rows, itemgetter(0, 1)):
        yield path, start, (line for _, _, line in own)


def quote_patterns(separator: str) -> tuple[re.Pattern[bytes], re.Pattern[bytes]]:
    """Patterns for a line that starts between fields: it ends within quotes, and its first record ends before it does.

    As in the ``csv`` module, a quote opens a field only as its first character.
    """
    sep = re.escape(separator.encode())
    field = rb'(?:"(?:[^"]++|"")*+"[^%b\r]*+|[^"%b\r][^%b\r]*+)?' % (sep, sep, sep)
    return re.compile(rb'(?:%b[%b\r])*+"(?:[^"]++|"")*+\Z' % (field, sep)), re.compile(rb"(?:%b%b)*+%b\r" % (field, sep, field))


def _scan(separator: str):
    """For each range: its lines, and what it does if it starts between records or within quotes."""
    ends_open, ends_record = quote_patterns(separator)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, lines in _by_range(batches):
            count, plain, quoted, ends = 0, False, True, False
            for line in lines:
                count += 1 + line.count(b"\r") - line.endswith(b"\r")
                if b'"' in line:
                    ends = ends or ends_record.match(b'"' + line) is not None
                    same = plain == quoted
                    plain = ends_open.match(b'"' + line if plain else line) is not None
                    quoted = plain if same else ends_open.match(b'"' + line if quoted else line) is not None
                    ends = ends or not quoted
            yield pa.RecordBatch.from_pydict({
                "path": [path], "start": [start], "lines": [count], "open_after": [plain], "open_if_quoted": [quoted], "ends": [ends]})
    return run


def _physical_lines(lines: Iterator[str], seen: list[str | None]) -> Iterator[str]:
    """Lines as the ``csv`` module wants them, noted in ``seen``; None there stands for asking beyond the last one."""
    for line in lines:
        for part in _PHYSICAL_LINE.findall(line) if "\r" in line else (line,):
            seen.append(part)
            yield part
    seen.append(None)


def records(lines: Iterator[str], separator: str) -> Iterator[tuple[int, str, list[str | None], bool]]:
    """Number of lines before each record, its raw text, its fields, and whether it is still open at the end."""
    csv.field_size_limit(2**31 - 1)
    seen: list[str | None] = []
    reader = csv.reader(_physical_lines(lines, seen), quoting=csv.QUOTE_NOTNULL, delimiter=separator)
    before = 0
    for fields in reader:
        yield before, "".join(line for line in seen if line is not None), fields, seen[-1] is None
        before = reader.line_num
        seen.clear()


def _tokenize(encoding: str, separator: str, starts: Starts):
    """Records of each range; ``owner`` is set for parts of a record that lies across ranges."""

    def found(path: str, start: int, lines: Iterator[bytes]) -> Iterator[tuple]:
        begin = starts.at[path, start]
        within = begin.owner is not None
        texts = (('"' if within and k == 0 else "") + line.decode(encoding, "replace") + "\n" for k, line in enumerate(lines))
        for k, (before, text, fields, still_open) in enumerate(records(texts, separator)):
            leading = within and k == 0
            if not leading and not still_open:
                yield path, start, begin.line_no + before, text.rstrip("\r\n"), fields, None
                continue
            owner, text = (begin.owner, text[1:]) if leading else (start, text)
            if (path, owner) in starts.unclosed:
                yield path, start, begin.line_no + before, text.rstrip("\r\n"), [], None
            else:
                yield path, start, begin.line_no + before, text, None, owner

    schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("line_no", pa.int64()), ("line", pa.string()),
                        ("fields", pa.list_(pa.string())), ("owner", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, lines in _by_range(batches):
            for some in batched(found(path, start, lines), BATCH_RECORDS):
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)
    return run


def _split(separator: str):
    """Fields of records that were put together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["line"].to_pylist()
            fields = [next(records(iter([text]), separator))[2] for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["path"], batch["line_no"], pa.array([t.rstrip("\r\n") for t in texts], pa.string()), pa.array(fields, pa.list_(pa.string()))],
                names=["path", "line_no", "line", "fields"])
    return run
