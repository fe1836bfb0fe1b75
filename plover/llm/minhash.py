"""Near-duplicate documents by bottom-k sketches, confirmed by exact Jaccard similarity.

One hash function orders the shingles; a sketch keeps the smallest ``KEPT``
values of a document's set.  Documents meet in the inverted lists of retained
values, the rarest first, so a passage that very many documents share brings
nobody together by itself.  The sketch of the union, which two sketches hold,
estimates their similarity; what passes is compared by its full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.components import components
from plover.operators.plan import join_resolved
from plover.tables import new_run_dir, stored

#: Retained values of a sketch, and how many of them have an inverted list.
KEPT, LISTED = 64, 16
#: Sketches of one list and shingles of one group that a task compares at a time; more are dealt out in pairs of parts.
LIST_PART, SET_PART = 4096, 1 << 20
#: Chance that a sketch hides a pair of just the similarity asked for.
RISK = 1e-9
_END = (1 << 63) - 1  # fills sketches of small sets; larger than any hash


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int = 3) -> np.ndarray:
    """Ascending 63-bit hashes of the distinct ``width``-word shingles of a whole text.

    Words are runs without ASCII white space, A-Z in lower case.  A text of
    fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - width + 1)
    mixed = np.zeros(count, np.uint64)
    for i in range(min(width, len(words))):
        mixed = _mixed(mixed, hashes[i : i + count])
    return np.unique((_mixed(mixed, np.uint64(min(width, len(words)))) >> np.uint64(1)).view(np.int64))


def least_hits(size: int, similarity: float, risk: float = RISK) -> int:
    """Common values that ``size`` values of a union hold at least, but for a chance of ``risk``, if the sets are that similar."""
    chance = 0.0
    for hits in range(size + 1):
        chance += comb(size, hits) * similarity**hits * (1 - similarity) ** (size - hits)
        if chance > risk:
            return hits
    return size


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, digest of the set and sketch of every row."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n, digests, kept = [], [], []
            for text in batch.pop("text"):
                own = shingle_set(text, width)
                n.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own.tobytes()))
                kept.append(np.pad(own[:KEPT], (0, max(0, KEPT - len(own))), constant_values=_END))
            yield batch.assign(n_shingles=n, digest=digests, sketch=kept)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(
        sketch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, digest binary, sketch array<long>")


def chained(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what chains of near items join, fewer than there are items.

    ``near(i, others)`` says which others are near item i.  An item that a
    chain has taken in is not compared with that chain again.
    """
    left, a, b = np.arange(count), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            own = queue.pop()
            hit = near(own, left)
            if hit.any():
                a.append(left[hit])
                b.append(np.full(len(a[-1]), own))
                queue += a[-1].tolist()
                left = left[~hit]
    return np.concatenate(a), np.concatenate(b)


def maybe_similar(some: np.ndarray, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the union sketches of rows of ``some`` and ``others`` allow this similarity."""
    end = some.dtype.type(_END >> 32) if some.dtype == np.int32 else _END
    both = np.sort(np.concatenate(np.broadcast_arrays(some, others), axis=1), axis=1)
    common = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] < end)
    before = np.cumsum(common, axis=1)
    place = np.arange(1, both.shape[1]) - before
    hits = (common & (place < KEPT)).sum(axis=1)
    union = (both < end).sum(axis=1) - before[:, -1]
    return hits >= np.where(union < KEPT, np.ceil(similarity * union - 1e-9), least_hits(KEPT, similarity))


def similar_sets(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the places of ``sets`` with a Jaccard similarity of at least ``percent``; they join what all such pairs would."""
    sizes = np.array([len(own) for own in sets])
    begins = np.cumsum(sizes) - sizes
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(values.max(initial=0) + 1, np.int64)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        result = np.zeros(len(others), bool)
        fits = np.flatnonzero(100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))
        if len(fits):
            own = values[begins[i] : begins[i] + sizes[i]]
            marked[own] = 1
            n = sizes[others[fits]]
            ends = np.cumsum(n)
            common = np.add.reduceat(marked[values[np.arange(ends[-1]) + np.repeat(begins[others[fits]] - ends + n, n)]], ends - n)
            marked[own] = 0
            result[fits] = 100 * common >= percent * (n + sizes[i] - common)
        return result

    return chained(len(sets), near)


def _dealt(rows: DataFrame, key: str, parts: str) -> DataFrame:
    """``rows`` (node, ...) with ``unit``: any two rows of one ``key`` meet in a unit, which holds two of its parts at most."""
    return (rows.withColumn("own", F.expr(f"pmod(xxhash64(node, 1), {parts})"))
            .withColumn("other", F.explode(F.expr(f"sequence(0L, {parts} - 1L)")))
            .withColumn("unit", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
            .drop("own", "other", key))


def _linked(units: DataFrame, column: str, links: Callable[[list[np.ndarray], np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Links (a, b) that ``links`` finds within units of ``column``; it gets many whole units at a time, and where they start."""

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in _then_end(batches):
            if batch is not None and (not held or held[-1]["unit"].iat[-1] == batch["unit"].iat[-1]):
                held.append(batch)
                continue
            rows = pd.concat([*held, *([] if batch is None else [batch])], ignore_index=True) if held else None
            if rows is None:
                return
            edges = np.append(np.flatnonzero(np.diff(rows["unit"], prepend=rows["unit"].iat[0] - 1)), len(rows))
            whole = len(rows) if batch is None else int(edges[-2])
            held = [rows.iloc[whole:]] if batch is not None else []
            nodes = rows["node"].to_numpy()
            for a, b in links(rows[column].to_numpy()[:whole], edges[edges <= whole]):
                yield pd.DataFrame({"a": nodes[a], "b": nodes[b]})

    return (units.select("unit", "node", column).repartition("unit").sortWithinPartitions("unit")
            .mapInPandas(linked, "a long, b long").where("a <> b").distinct())


def _then_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from (batch for batch in batches if len(batch))
    yield None


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """node and group of all ``sets`` (node, sketch) that chains of pairs with sketches alike enough connect."""
    similarity = percent / 100
    listed = sets.select("node", "n_shingles", F.explode(F.filter(F.slice("sketch", 1, LISTED), lambda x: x < _END)).alias("value"))
    counts = listed.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = join_resolved(listed, counts, "value", blank_matches=True).where("n IS NOT NULL")
    # Similar sets have at least ``least`` listed values in common, so one of these is among each one's rarest but ``least`` - 1.
    least = F.when(F.col("n_shingles") >= LISTED, least_hits(LISTED, similarity, RISK * 10)).otherwise(1)
    rarest = (shared.groupBy("node", least.alias("least")).agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("lists"))
              .where("size(lists) >= least").select("node", F.explode(F.expr("slice(lists, 1, size(lists) - least + 1)")).alias("list")))
    short = sets.select("node", F.transform("sketch", lambda x: F.shiftright(x, 32).cast("int")).alias("sketch"))
    units = _dealt(rarest.join(short, "node").select("node", "sketch", "list.*"), "value", f"ceil(n / {LIST_PART})")

    def alike(sketches: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if not len(sketches):
            return
        kept, sizes = np.stack(sketches), np.diff(edges)
        two = edges[:-1][sizes == 2]
        for i in range(0, len(two), 4096):
            some = two[i : i + 4096]
            some = some[maybe_similar(kept[some], kept[some + 1], similarity)]
            yield some, some + 1
        for start, size in zip(edges[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            own = kept[start : start + size]
            a, b = chained(size, lambda i, others, own=own: maybe_similar(own[i : i + 1], own[others], similarity))
            yield start + a, start + b

    roots = components(_linked(units, "sketch", alike))
    return roots.select("node", F.col("root").alias("group")).union(roots.select("root", "root").distinct()).distinct()


def _links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between nodes of ``sets`` whose full shingle sets are similar."""
    members = stored(_candidates(sets, percent).join(sets.select("node", "n_shingles", "least.*"), "node"))
    parts = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / SET_PART).alias("parts"))
    members = join_resolved(members, parts, "group", blank_matches=True).select(
        "node", "group", "parts", F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.xxhash64("text"))
    texts = docs.select("doc_id", "text").join(members, same).select("node", "group", "parts", "text")

    def confirmed(texts: np.ndarray, edges: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(edges, edges[1:], strict=False):
            if end - start > 1:
                a, b = similar_sets([shingle_set(text, width) for text in texts[start:end]], percent)
                yield start + a, start + b

    return _linked(_dealt(texts, "group", "parts"), "text", confirmed)


def near_duplicates(docs: DataFrame, width: int = 3, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more.  A component is what chains of
    links connect; its id is its smallest doc_id, and that document is kept.
    Documents without words are linked with nothing.  Rows without a doc_id take
    part but name no component; where no row of it has one, all are kept.
    Repeated rows are returned as often as they occur.  Other columns are
    neither read nor returned.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "sketches")
    _sketches(docs, width).write.parquet(path)
    rows = spark.read.parquet(path)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("least")
    sets = stored(rows.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(first, F.first("sketch").alias("sketch"), F.count("*").alias("copies"))
                  .withColumn("node", F.monotonically_increasing_id()))
    roots = components(_links(docs, sets, width, percent))
    roots = roots.union(roots.select("root", "root").distinct()).distinct()
    rooted = sets.select("digest", "node", "copies", F.col("least.doc_id").alias("id")).join(roots, "node", "left").where("copies > 1 OR root IS NOT NULL")
    rooted = rooted.select("digest", "id", F.coalesce("root", "node").alias("root"))
    named = join_resolved(rooted, rooted.groupBy("root").agg(F.min("id").alias("component")), "root", blank_matches=True)
    found = named.select("digest", "component", F.lit(True).alias("found"))
    component = F.when(F.col("found"), F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    return join_resolved(rows.select("doc_id", "n_shingles", "digest"), found, "digest", blank_matches=True).select("doc_id", "n_shingles", component).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
