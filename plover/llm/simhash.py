"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are cut into blocks.  Two fingerprints that differ in at most
``most_bits`` bits agree in all but ``most_bits`` blocks, so they meet under the
key of at least one choice of the agreeing blocks; candidates that share a key
are verified by their Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.llm.components import components
from plover.tables import stored

#: Fingerprints of one bucket that a task compares at a time; larger buckets are dealt out in pairs of parts.
PART = 8192


def fingerprint(text: str | None, width: int = 4, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the ``width``-word shingles of a whole text, repeats included.

    Words are runs without ASCII white space, A-Z in lower case.  A shorter text
    is one shingle; a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - width + 1)
    starts = [0, *(gaps[: n - 1] + 1).tolist()]
    ends = [*gaps[width - 1 :].tolist(), len(joined)] if len(words) > width else [len(joined)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends, strict=True)), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _fingerprints(docs: DataFrame, width: int) -> DataFrame:
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("fp"))


def close_pairs(values: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what chains of close values join, fewer than there are values.

    A value that a group has taken in is not compared with that group again, so
    a dense group costs little more than one pass over its values.
    """
    left, a, b = np.arange(len(values)), [], []
    while len(left) > 1:
        queue, left = left[:1], left[1:]
        while len(queue) and len(left):
            some, queue = queue[:64], queue[64:]
            near = np.bitwise_count(values[some][:, None] ^ values[left]) <= most_bits
            hit = near.any(axis=0)
            if hit.any():
                a.append(left[hit])
                b.append(some[near[:, hit].argmax(axis=0)])
                queue, left = np.concatenate([queue, left[hit]]), left[~hit]
    join = lambda x: values[np.concatenate(x)] if x else values[:0]
    return join(a), join(b)


def links(prints: DataFrame, most_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Links (a, b) between the distinct values of ``prints`` (fp) within ``most_bits`` bits.

    They connect the same values as all such pairs would, but a bucket gives
    fewer links than it has values.  More ``blocks`` make keys longer, for more
    documents: 6 blocks give 15 keys of about 21 bits, 8 give 70 keys of 32.
    """
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    block = [F.shiftrightunsigned(F.shiftleft("fp", 64 - hi), 64 - hi + lo) for lo, hi in zip(cuts, cuts[1:])]
    keys = [F.struct(F.lit(k).alias("which"), F.xxhash64(*(block[i] for i in some)).alias("key"))
            for k, some in enumerate(combinations(range(blocks), blocks - most_bits))]
    buckets = prints.select("fp", F.explode(F.array(*keys)).alias("at")).select("fp", "at.*")
    parts = buckets.groupBy("which", "key").agg(F.count("*").alias("n")).where("n > 1").select(
        "which", "key", F.ceil(F.col("n") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("parts")).cast("int")
    units = (buckets.join(parts, ["which", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("which", "key", F.least("own", "other"), F.greatest("own", "other")).alias("unit"), "fp"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest_unit, rest = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _then_end(batches):
            last = batch is None
            if not last:
                rest_unit = np.concatenate([rest_unit, batch["unit"].to_numpy(np.int64)])
                rest = np.concatenate([rest, batch["fp"].to_numpy(np.int64).view(np.uint64)])
            edges = [0, *(np.flatnonzero(np.diff(rest_unit)) + 1).tolist()] + [len(rest)] * last
            found = [close_pairs(rest[i:j], most_bits) for i, j in zip(edges, edges[1:]) if j - i > 1]
            rest_unit, rest = rest_unit[edges[-1] :], rest[edges[-1] :]
            if found:
                yield pd.DataFrame({k: np.concatenate([f[i] for f in found]).view(np.int64) for i, k in enumerate("ab")})

    return units.repartition("unit").sortWithinPartitions("unit").mapInPandas(linked, "a long, b long").distinct()


def _then_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _grouped(docs: DataFrame, width: int, most_bits: int) -> DataFrame:
    """doc_id, text_hash and fp of every row, and first: the least doc_id (nulls last) and text_hash of its component."""
    prints = stored(_fingerprints(docs, width))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = prints.groupBy("fp").agg(F.min(key).alias("least"))
    roots = components(links(distinct.select("fp"), most_bits))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("first"))
    return prints.join(rooted.join(named, "root").select("fp", "first"), "fp")


def near_duplicates(docs: DataFrame, width: int = 4, most_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every row of ``docs``.

    A component is what chains of fingerprints within ``most_bits`` bits
    connect; its id is its smallest doc_id.  Texts without words share
    fingerprint 0.  Rows without a doc_id take part, but name no component.
    Other columns of ``docs`` are neither read nor returned.
    """
    return _grouped(docs, width, most_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, width: int = 4, most_bits: int = 4) -> DataFrame:
    """``docs`` with exactly one row of each component, all columns.

    It is the row with the smallest doc_id, nulls last, and then the smallest
    hash of its text; of rows with the same id and text, any one.
    """
    first = (F.col("first.text_hash") == F.col("text_hash")) & F.col("first.doc_id").eqNullSafe(F.col("doc_id"))
    rows = _grouped(docs, width, most_bits).groupBy("doc_id", "text_hash", first.alias("first")).agg(F.count("*").alias("n"))
    taken = stored(rows.where("NOT first OR n > 1").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "first"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.xxhash64("text"))
    single = docs.join(taken, same, "left_anti")
    repeated = docs.join(taken.where("first"), same, "left_semi").withColumn("hash", F.xxhash64("text")).dropDuplicates(["doc_id", "hash"])
    return single.select(*docs.columns).unionByName(repeated.select(*docs.columns))
