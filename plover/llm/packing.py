"""Packing documents into training sequences of a fixed length.

Only the histogram of piece lengths decides the packing, so its cost does not
grow with the corpus: few-piece patterns that fill a sequence exactly are fitted
to the histogram by non-negative least squares, their repeat counts are rounded,
and what is left over is packed best fit, longest pieces first.  Spark then
numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.tokens import word_tokens
from plover.tables import stored

#: Pieces of one length are numbered in so many groups, for one length can hold most pieces.
GROUPS = 64
#: Documents whose texts a task holds as Python strings at a time.
ROWS = 256


def _patterns(counts: np.ndarray, splits: int = 4) -> np.ndarray:
    """Patterns of one to three lengths that fill a sequence; rows of lengths, padded with 0.

    Each length goes with its complement and, for the most frequent choices,
    with two shorter lengths.
    """
    size, there = len(counts) - 1, np.flatnonzero(counts)
    out = [(size, 0, 0)]
    for a in there[there < size]:
        if 2 * a >= size and counts[size - a]:
            out.append((a, size - a, 0))
        b = np.arange((size - a + 1) // 2, min(a, size - a - 1) + 1)
        if len(b):
            often = np.minimum(counts[b], counts[size - a - b])
            best = np.argsort(-often, kind="stable")[:splits]
            out += [(a, b[i], size - a - b[i]) for i in best if often[i]]
    return np.array(out, np.int64)


def fit_patterns(counts: np.ndarray, passes: int = 300) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and repeat counts that use up most of ``counts`` (pieces by length), and never more than that.

    Repeat counts minimise the squared misfit to the histogram by multiplicative
    updates, which keep them from falling below 0, and are then rounded.
    """
    patterns = _patterns(counts)
    used = patterns > 0
    row = np.nonzero(used)[0]
    length, n = patterns[used], len(patterns)
    target = np.bincount(row, counts[length], n)
    times = np.ones(n)
    for _ in range(passes):
        fitted = np.bincount(length, times[row], len(counts))
        times *= target / np.maximum(np.bincount(row, fitted[length], n), 1e-9)
    left, out = counts.copy(), []
    for i in np.argsort(-times, kind="stable"):
        own, each = np.unique(patterns[i][used[i]], return_counts=True)
        k = int(min(round(times[i]), (left[own] // each).min()))
        if k > 0:
            left[own] -= k * each
            out.append((tuple(patterns[i][used[i]].tolist()), k))
    return out


def plan(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Places for ``counts[l]`` pieces of each length l, and how many sequences they take.

    A row (length, first, sequence, offset) says that from the ``first`` piece
    of that length on, pieces go to consecutive sequences from ``sequence`` on,
    each at ``offset``.
    """
    size = len(counts) - 1
    placed, rows, sequences = np.zeros(size + 1, np.int64), [], 0

    def put(length: int, times: int, sequence: int, offset: int) -> None:
        rows.append((length, placed[length], sequence, offset))
        placed[length] += times

    for pattern, times in fit_patterns(counts):
        offset = 0
        for length in pattern:
            put(length, times, sequences, offset)
            offset += length
        sequences += times
    gaps: list[int] = []
    open_at: dict[int, list[tuple[int, int]]] = {}
    for length in range(size, 0, -1):
        while (n := int(counts[length] - placed[length])) > 0:
            i = bisect_left(gaps, length)
            if i == len(gaps):
                gap, first, there = size, sequences, n
                sequences += n
            else:
                gap = gaps[i]
                first, there = open_at[gap].pop()
                if there > n:
                    open_at[gap].append((first + n, there - n))
                    there = n
                elif not open_at[gap]:
                    del open_at[gap], gaps[i]
            put(length, there, first, size - gap)
            if gap > length:
                if gap - length not in open_at:
                    insort(gaps, gap - length)
                open_at.setdefault(gap - length, []).append((first, there))
    table = np.array(rows, np.int64).reshape(-1, 4)
    return table[np.lexsort((table[:, 1], table[:, 0]))], sequences


def cut(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """Pieces of at most ``size`` ids of every document: doc_id, piece, start, length, ids_crc32.

    A document is its whole text's ids and then ``end``; a null text is empty.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = word_tokens(tokenizer), np.array([end], "<u4").tobytes()
        for some in (batch[i : i + ROWS] for batch in batches for i in range(0, len(batch), ROWS)):
            rows = []
            for doc_id, ids in zip(some["doc_id"].to_pylist(), encode(some["text"].to_pylist())):
                ids += last
                rows += [(doc_id, k, k * size, len(part := ids[i : i + 4 * size]) // 4, zlib.crc32(part))
                         for k, i in enumerate(range(0, len(ids), 4 * size))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0) -> DataFrame:
    """The pieces of ``cut`` with their sequence_id and offset there; sequences have no gaps.

    Repeated rows are packed once each, rows without a doc_id like any other.
    Other columns of ``docs`` are neither read nor returned.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(GROUPS)).cast("int")
    pieces = stored(cut(docs, tokenizer, size, end)).withColumn("group", group)
    counts = np.zeros((size + 1, GROUPS), np.int64)
    for length, k, n in pieces.groupBy("length", "group").count().collect():
        counts[length, k] = n
    table, _ = plan(counts.sum(axis=1))
    before = np.cumsum(counts, axis=1) - counts
    shared = docs.sparkSession.sparkContext.broadcast((table, before))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, before = shared.value
        reach = int(table[:, 1].max(initial=0)) + int(before.max(initial=0)) + (1 << 20)
        keys = table[:, 0] * reach + table[:, 1]
        for batch in batches:
            length = batch["length"].to_numpy()
            nth = batch["nth"].to_numpy() + before[length, batch["group"].to_numpy()]
            at = table[np.searchsorted(keys, length * reach + nth, "right") - 1]
            yield batch.drop(columns=["nth", "group"]).assign(sequence_id=at[:, 2] + nth - at[:, 1], offset=at[:, 3])

    order = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("nth", F.row_number().over(order).cast("long") - 1)
    return numbered.mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
