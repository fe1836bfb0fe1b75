"""Choosing documents that resemble good ones, by importance resampling.

Two generative models of hashed words and word pairs, one of good documents and
one of the whole corpus, weigh each document by the ratio of its probabilities.
Adding Gumbel noise to the logarithms and taking the largest k draws k documents
without replacement in proportion to their weights.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.tables import stored

BUCKETS = 10_000


def ngrams(text: str | None, known: dict[str, int]) -> np.ndarray:
    """Bucket numbers of all lower-case words and word pairs of a whole text, repeats included.

    ``known`` remembers words between calls; it is emptied when it gets large.
    """
    words = (text or "").lower().split()
    if len(known) > 500_000:
        known.clear()
    for w in set(words).difference(known):
        known[w] = zlib.crc32(w.encode("utf-8", "replace"))
    one = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    return np.concatenate([one, one[:-1] * 31 + one[1:] * 17 + 7]) % BUCKETS


def _counts(docs: DataFrame) -> np.ndarray:
    """How many n-grams of ``text`` fall in each bucket, over all rows."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(ngrams(text, known), minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    out = np.zeros(BUCKETS)
    for r in docs.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def kth_largest(rows: DataFrame, value: str, k: int) -> float:
    """The k-th largest ``value`` (double, no nulls), by counting ever narrower ranges."""
    least, most, n = rows.agg(F.min(value), F.max(value), F.count("*")).first()
    while k <= n and least < most and n > 10_000:
        width = (most - least) / 1000
        cell = F.least(F.floor((F.col(value) - least) / width), F.lit(999))
        cells = rows.where(F.col(value).between(least, most)).groupBy(cell.alias("cell")).agg(
            F.min(value).alias("least"), F.max(value).alias("most"), F.count("*").alias("n"))
        for c in sorted(cells.collect(), key=lambda c: -c["cell"]):
            if k <= c["n"]:
                least, most, n = c["least"], c["most"], c["n"]
                break
            k -= c["n"]
    if k > n or least == most:
        return least
    return rows.where(F.col(value).between(least, most)).orderBy(F.desc(value)).limit(k).agg(F.min(value)).first()[0]


def _gumbel(doc_id: Column, seed: int) -> Column:
    """Standard Gumbel noise that follows from seed and id."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(uniform))


def resample(docs: DataFrame, good: DataFrame, share: float, seed: int = 1, most_good: int = 20_000) -> DataFrame:
    """doc_id, log_weight and kept of every row of ``docs``; the share ``share`` of the rows is kept.

    ``good`` holds the doc_id of good documents; the model of these learns from
    the ``most_good`` whose ids have the smallest hashes, the model of the corpus
    from all of it.  A null or empty text has weight 1.  Rows that tie with the
    last one kept, which only repeated ids do, are kept as well.
    """
    ids = good.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_good)
    target, raw = _counts(docs.join(F.broadcast(ids), "doc_id", "left_semi")), _counts(docs)
    chance = lambda n: (n + 1) / (n.sum() + BUCKETS)
    ratios = docs.sparkSession.sparkContext.broadcast(np.log(chance(target) / chance(raw)) if target.any() else np.zeros(BUCKETS))

    @F.pandas_udf("double")
    def log_weight(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for batch in texts:
            yield pd.Series([float(ratios.value[ngrams(t, known)].sum()) for t in batch], dtype="float64")

    weighed = stored(docs.select("doc_id", log_weight("text").alias("log_weight")).withColumn("drawn", F.col("log_weight") + _gumbel(F.col("doc_id"), seed)))
    k = round(share * weighed.count())
    last = kth_largest(weighed, "drawn", k) if k else float("inf")
    return weighed.select("doc_id", "log_weight", (F.col("drawn") >= last).alias("kept"))


def resample_by_labels(docs: DataFrame, labels: DataFrame, seed: int = 1) -> DataFrame:
    """``resample`` towards documents of quality 1, keeping as large a share as they have among the labelled ones."""
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return resample(docs, labels.where("quality = 1"), 1.0 if share is None else share, seed)
