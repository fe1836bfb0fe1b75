"""Removing long passages that occur more than once in a corpus.

Every string of ``SPAN`` bytes holds an anchor: the 40-byte string with the
smallest hash in it.  Equal strings have equal anchors at equal places, so only
contexts of anchors that occur twice need comparing.  Contexts that are equal
as a whole repeat as a whole; the others are compared in a suffix array per
batch of anchors, where equal strings are neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.suffixes import suffix_array
from plover.tables import stored

SPAN, ANCHOR = 200, 40
_REACH = SPAN - ANCHOR
#: Contexts of one anchor that a task compares; those of more frequent anchors are counted string by string.
MOST = 20_000
_BLOCK = 40
_STEP = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2 ** 64
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, kept up to one step's length."""
    if not _POWERS or len(_POWERS[0]) < n:
        m = max(n, 1 << 16)
        _POWERS.clear()
        for b in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(m, b, np.uint64)
            steps[0] = 1
            _POWERS.append(np.cumprod(steps))
    return _POWERS[0], _POWERS[1]


def _hashes(data: np.ndarray):
    """A function from starts and ends to 64-bit hashes of the strings between them."""
    up, down = _powers(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * up[: len(data)])])
    return lambda a, b: _mix((sums[b] - sums[a]) * down[a])


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all anchors in ``data``, with hashes of the anchor and of its context.

    An anchor's context is what strings of ``SPAN`` bytes around it can cover.
    Long texts are worked through in overlapping steps.
    """
    found = []
    for begin in range(0, max(len(data) - SPAN, 0) + 1, _STEP):
        if len(data) < SPAN:
            break
        lo, stop = max(begin - _REACH, 0), min(begin + _STEP + SPAN - 1, len(data))
        part = data[lo : min(stop + SPAN, len(data))]
        of, first, windows = _hashes(part), begin - lo, stop - begin - SPAN + 1
        at = np.arange(first, first + windows + _REACH)
        keys = of(at, at + ANCHOR)
        low = np.uint64((1 << 22) - 1)
        best = (keys & ~low) | (low - at.astype(np.uint64))  # of equal hashes the last wins
        width = 1
        while 2 * width <= _REACH + 1:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width <= _REACH:
            best = np.minimum(best[: windows], best[_REACH + 1 - width :])
        place = (low - (best[:windows] & low)).astype(np.int64)
        place = place[np.flatnonzero(np.diff(place, prepend=-1))]
        a, b = np.maximum(place - _REACH, 0), np.minimum(place + SPAN, len(part))
        context = _mix(of(a, b) ^ ((place - a) * 1000 + b - place).astype(np.uint64))
        found.append((place + lo, keys[place - first], context))
    if not found:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.uint64))
    at, key, context = (np.concatenate(x) for x in zip(*found))
    once = np.flatnonzero(np.diff(at, prepend=-1))
    return at[once], key[once], context[once]


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _anchor_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [anchors(np.frombuffer(_bytes(t), np.uint8)) for t in batch["text"]]
        yield pd.DataFrame({
            "row": np.repeat(batch["row"].to_numpy(), [len(r[0]) for r in rows]),
            "at": np.concatenate([r[0] for r in rows] or [np.empty(0, np.int64)]),
            "anchor": np.concatenate([r[1] for r in rows] or [np.empty(0, np.uint64)]).view(np.int64),
            "context": np.concatenate([r[2] for r in rows] or [np.empty(0, np.uint64)]).view(np.int64)})


def repeated_starts(contexts: np.ndarray, group: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which strings of ``SPAN`` bytes in rows of ``contexts`` also occur at the same place of another row.

    Rows of one ``group`` share an anchor.  A row's strings start from ``first``
    to ``last``.  The suffix array orders the rows' blocks of 40 bytes; strings
    that start within a block are ordered by their part of it and then by the
    next block's place, so equal strings are neighbours.
    """
    n, width = contexts.shape
    blocks = np.ascontiguousarray(contexts).view(f"V{_BLOCK}").ravel()
    symbols = np.unique(blocks, return_inverse=True)[1].reshape(n, -1) + 1
    text = np.hstack([symbols, np.zeros((n, 1), np.int64)]).ravel()
    rank = np.empty(len(text), np.int64)
    rank[suffix_array(text.tolist())] = np.arange(len(text))
    rank = rank.reshape(n, -1)
    out = np.zeros((n, _REACH + 1), bool)
    part = np.zeros(n, np.uint64)
    for a in range(_REACH, -1, -1):
        if a % _BLOCK == 0:
            order = np.lexsort((rank[:, a // _BLOCK], group))
            part = np.zeros(n, np.uint64)
        else:
            if a % _BLOCK == _BLOCK - 1:
                part = np.zeros(n, np.uint64)
            part = _mix(part + _BYTES[contexts[:, a]])
            order = np.lexsort((rank[:, a // _BLOCK + 1], part, group))
        order = order[(first[order] <= a) & (a <= last[order])]
        x, y = order[:-1], order[1:]
        same = np.flatnonzero((group[x] == group[y]) & (part[x] == part[y]))
        same = same[(contexts[x[same], a : a + SPAN] == contexts[y[same], a : a + SPAN]).all(axis=1)]
        out[x[same], a] = out[y[same], a] = True
    return out


def _runs(starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Row, first and last of each run of true values in the rows of ``starts``."""
    edge = np.diff(np.pad(starts, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, begin = np.nonzero(edge == 1)
    return zip(rows.tolist(), begin.tolist(), (np.nonzero(edge == -1)[1] - 1).tolist())


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated spans of contexts, sorted by anchor; whole anchors are gathered into batches of a few thousand rows."""
    kept: list[pd.DataFrame] = []

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        before = rows["before"].to_numpy(np.int64)
        raw = b"".join(bytes(_REACH - b) + c + bytes(_REACH + SPAN - (_REACH - b) - len(c)) for b, c in zip(before, rows["bytes"]))
        data = np.frombuffer(raw, np.uint8).reshape(len(rows), _REACH + SPAN)
        first = _REACH - before
        last = first + rows["bytes"].map(len).to_numpy(np.int64) - SPAN
        starts = repeated_starts(data, rows["anchor"].to_numpy(np.int64), first, last)
        starts[~rows["open"].to_numpy(bool)] = False
        row, at = rows["row"].to_numpy(), rows["at"].to_numpy()
        found = [(row[i], at[i] - _REACH + a, at[i] - _REACH + b + SPAN) for i, a, b in _runs(starts)]
        return pd.DataFrame(found, columns=["row", "start", "stop"]).astype("int64")

    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) >= 4000:
            rows = pd.concat(kept)
            whole = rows["anchor"].to_numpy() != rows["anchor"].iloc[-1]
            if whole.any():
                yield spans(rows[whole])
            kept = [rows[~whole]]
    if kept and sum(map(len, kept)):
        yield spans(pd.concat(kept))


def _cut_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for row, text, wanted in zip(batch["_row"], batch["text"], batch["_wanted"]):
            data = _bytes(text)
            out += [(row, w["at"], w["anchor"], w["open"], w["many"], min(w["at"], _REACH), data[max(w["at"] - _REACH, 0) : w["at"] + SPAN]) for w in wanted]
        yield pd.DataFrame(out, columns=["row", "at", "anchor", "open", "many", "before", "bytes"])


def _counted(contexts: DataFrame) -> DataFrame:
    """Repeated spans of very frequent anchors: every string is a row, counted by a 256-bit digest."""
    size = F.length("bytes") - SPAN
    strings = contexts.select("row", "at", "anchor", "before", "open", "bytes", F.explode(F.sequence(F.lit(0), size)).alias("i"))
    digest = F.sha2(F.substring(F.col("bytes"), F.col("i") + 1, F.lit(SPAN)), 256)
    start = (F.col("at") - F.col("before") + F.col("i")).alias("start")
    strings = strings.select("row", start, "open", F.struct("anchor", F.col("before") - F.col("i"), F.unhex(digest)).alias("string"))
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    return strings.where("open").join(twice, "string").select("row", "start", (F.col("start") + SPAN).alias("stop"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """row, start and stop of byte spans that repeated strings of ``SPAN`` bytes cover, for ``texts`` (_row, text).

    Texts are shuffled by _row, with all columns that ``texts`` has: Spark uses
    that shuffle again if they are joined to the spans in the same job.
    """
    found = stored(texts.select(F.col("_row").alias("row"), "text").mapInPandas(_anchor_rows, "row long, at long, anchor long, context long"))
    contexts = found.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min("row").alias("row"), F.min_by("at", "row").alias("at"))
    # Counting row and at keeps these columns, so that both uses of the contexts share a shuffle.
    totals = contexts.groupBy("anchor").agg(F.sum("n").alias("total"), F.expr("count(row, at)").alias("distinct"), F.min("n").alias("least"))
    repeating = stored(contexts.join(totals.where("total > 1"), "anchor"))
    whole = repeating.where("n > 1").select("anchor", "context")
    equal = found.join(whole, ["anchor", "context"]).select("row", F.greatest(F.col("at") - _REACH, F.lit(0)).alias("start"), (F.col("at") + SPAN).alias("stop"))
    unequal = repeating.where("least = 1").select("row", F.struct(
        "at", "anchor", (F.col("n") == 1).alias("open"), (F.col("distinct") > MOST).alias("many")).alias("w"))
    wanted = unequal.groupBy(F.col("row").alias("_row")).agg(F.collect_list("w").alias("_wanted"))
    cut = texts.join(wanted, "_row").mapInPandas(_cut_contexts, "row long, at long, anchor long, open boolean, many boolean, before int, bytes binary")
    few = cut.where("NOT many").repartition("anchor").sortWithinPartitions("anchor")
    return equal.union(few.mapInPandas(_compared, "row long, start long, stop long")).union(_counted(cut.where("many")))


def _joined(spans, size: int) -> np.ndarray:
    """Maximal runs that sorted ``spans`` cover, as rows of start and stop within ``size``."""
    if spans is None or not len(spans):
        return np.empty((0, 2), np.int64)
    spans = np.array([(s["start"], s["stop"]) for s in spans], np.int64)
    spans = np.minimum(spans[np.argsort(spans[:, 0])], size)
    stop = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > stop[:-1]]))
    return np.stack([spans[new, 0], np.append(stop[new[1:] - 1], stop[-1])], axis=1)


def _rest(data: bytes, runs: np.ndarray) -> bytes:
    edges = [0, *runs.ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with _row and _spans, the repeated spans of each row's text (null for none).

    Rows equal in id and text share their spans.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    by_row = repeated_spans(rows).groupBy(F.col("row").alias("_row")).agg(F.collect_set(F.struct("start", "stop")).alias("_spans"))
    return rows.join(by_row, "_row", "left")


def removal_report(docs: DataFrame) -> DataFrame:
    """What removing repeated strings leaves of every row of ``docs``.

    doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and kept_sha256
    of the remaining bytes.  A null text is empty; rows that occur twice are
    each other's copies.  Other columns of ``docs`` are neither read nor returned.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def report(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, spans):
            data = _bytes(text)
            runs = _joined(own, len(data))
            rows.append((len(data), int((runs[:, 1] - runs[:, 0]).sum()), len(runs), hashlib.sha256(_rest(data, runs)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_spans(docs.select("doc_id", "text")).select("doc_id", report("text", "_spans").alias("r")).select("doc_id", "r.*")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs``, all rows and columns, with repeated strings cut out of ``text``.

    A character that loses some of its bytes goes as a whole; null texts stay
    null.  ``n_chars``, if there is such a column, follows the new text.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if own is None else _rest(data := _bytes(t), _joined(own, len(data))).decode("utf-8", "ignore")
                          for t, own in zip(texts, spans)], dtype="object")

    counted = "n_chars" in docs.columns
    # The old n_chars isn't needed: left out of one use of the texts only, it would keep Spark from sharing their shuffle.
    out = _with_spans(docs.drop("n_chars") if counted else docs).withColumn("text", cut("text", "_spans"))
    if counted:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
