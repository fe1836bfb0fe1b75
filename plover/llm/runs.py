"""Periodic runs: stretches of a text in which the same few words come round again and again.

A run of period ``q`` holds each of its words at least ``LEAST_TURNS`` times.
Words that are rarer than that in a segment can't be part of a run, so they
split it; the pieces are split again by their own counts until nothing changes.
What survives is little, and only there words are compared lag by lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run is at least so many words and so many times its period long.
LEAST_WORDS, LEAST_TURNS = 6, 4
#: Words that are split at a time; a longer text is split on its own.
_WORDS = 1 << 20


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that are true."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]])))
    return edges[::2], edges[1::2]


def segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments in which every word occurs at least ``LEAST_TURNS`` times.

    ``words`` are word numbers of one text after another, ``text`` says which.
    """
    place, segment = np.arange(len(words)), text
    while True:
        key = segment.astype(np.int64) * (int(words.max(initial=0)) + 1) + words[place]
        _, which, count = np.unique(key, return_inverse=True, return_counts=True)
        often = count[which] >= LEAST_TURNS
        settled = often.all()
        place, segment = place[often], segment[often]
        new = np.ones(len(place), bool)
        new[1:] = (np.diff(place) > 1) | (np.diff(segment) != 0)
        starts = np.flatnonzero(new)
        lengths = np.diff(np.append(starts, len(place)))
        if settled:
            return place[starts], place[starts] + lengths
        wide = np.repeat(lengths >= LEAST_WORDS, lengths)
        place, segment = place[wide], np.cumsum(new)[wide]


def lag_scan(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in one segment.

    A lag is first tried at four places per period.  Only where these agree for
    long enough is every word compared, so a scan takes about n log n steps.
    """
    n, runs = len(words), []
    reach = np.zeros(n + 1, np.int64)  # how far runs of smaller periods reach that hold this place
    for lag in range(1, n // LEAST_TURNS + 1):
        least = max(LEAST_WORDS, LEAST_TURNS * lag) - lag
        step = max(1, lag // 4)
        first, last = _stretches(words[: n - lag : step] == words[lag::step])
        hit = last - first >= least // step
        first, last = first[hit], last[hit]
        new = reach[first * step] <= (last - 1) * step + lag
        for a, b in zip(first[new].tolist(), last[new].tolist(), strict=True):
            low, high = max(0, (a - 1) * step + 1), min(n - lag, b * step)
            starts, ends = _stretches(words[low:high] == words[low + lag : high + lag])
            for start, end in zip((starts + low).tolist(), (ends + low).tolist(), strict=True):
                if end - start >= least and reach[start] < end + lag:
                    runs.append((start, end - start + lag, lag))
                    reach[start : end + lag] = np.maximum(reach[start : end + lag], end + lag)
    return runs


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, given as words; by start, then period."""
    lengths = [len(words) for words in texts]
    begins = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if begins[-1]:
        numbers = pd.factorize(np.array([word for words in texts for word in words], dtype=object))[0]
        text = np.repeat(np.arange(len(texts)), lengths)
        for a, b in zip(*segments(numbers, text), strict=True):
            own = int(text[a])
            found[own] += [(int(a - begins[own]) + start, length, period) for start, length, period in lag_scan(numbers[a:b])]
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    stays = np.ones(len(words), bool)
    for start, length, period in runs:
        stays[start + period : start + length] = False
    return b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed text of every row of ``docs`` (doc_id, text).

    Words are what ASCII white space separates.  ``runs`` lists start, length
    and period in words; in ``collapsed`` each run is left with its first period
    and words are joined by one space.  A null or empty text has no words, no
    runs and an empty collapsed text.  Rows are treated one by one, repeated
    ones too; other columns are neither read nor returned.
    """
    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
            runs = find_runs(texts)
            rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
            collapsed = [_collapsed(words, own) for words, own in zip(texts, runs, strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip((ids, [len(t) for t in texts], rows, collapsed), schema.types, strict=True)], schema=schema)

        ids, texts, held = [], [], 0
        for batch in batches:
            for own, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                if texts and held + len(words) > _WORDS:
                    yield result(ids, texts)
                    ids, texts, held = [], [], 0
                ids.append(own)
                texts.append(words)
                held += len(words)
        if texts:
            yield result(ids, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run and digests of all runs and of the collapsed text, for every row of ``docs``.

    Of equally long runs the first counts, then the one with the smaller period;
    without runs its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
