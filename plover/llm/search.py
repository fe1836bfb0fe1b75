"""Exact top-k search by inner product, by columnar branch and bound.

Vectors lie dimension by dimension.  Inner products are summed up over blocks of
dimensions; after each block, what the remaining dimensions can still add is at
most the product of the remaining lengths, so candidates that can't reach the
k-th best any more are dropped and the others compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a tile: every block of queries meets every block of candidates in a task of its own.
CANDIDATES, QUERIES = 8192, 2048
_BLOCK = 16


def quantized(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as long; null for a null vector, or one with a null, infinite or NaN component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _rest(vectors: np.ndarray) -> np.ndarray:
    """Length of what follows each block of dimensions; slightly too long, never too short."""
    squares = np.add.reduceat(vectors.astype(np.float64) ** 2, np.arange(0, len(vectors), _BLOCK), axis=0)
    after = np.cumsum(squares[::-1], axis=0)[::-1]
    return np.sqrt(np.vstack([after[1:], np.zeros((1, vectors.shape[1]))])) * (1 + 1e-9)


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with ids and scores of its ``k`` best vectors but itself, ties to smaller ids.

    ``queries`` and ``vectors`` are (dimensions, rows) arrays of integers, with
    ``ids`` ascending.
    """
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * len(queries) < 2.0**52
    kind = np.float64 if exact else np.int64
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    rest_q, rest_v = _rest(queries), _rest(vectors)
    first = queries[:_BLOCK].T @ vectors[:_BLOCK]
    for i, own in enumerate(query_ids):
        left = np.flatnonzero(ids != own)
        score = first[i, left]
        for block, start in enumerate(range(_BLOCK, len(queries) + _BLOCK, _BLOCK)):
            if len(left) > k:
                spare = rest_q[block, i] * rest_v[block, left]
                least = np.partition(score - spare, -k)[-k]
                stays = score + spare >= least - 1
                left, score = left[stays], score[stays]
            if start < len(queries):
                score = score + queries[start : start + _BLOCK, i] @ vectors[start : start + _BLOCK, left]
        order = np.lexsort((ids[left], -score))[:k]
        yield int(own), ids[left[order]], score[order].astype(np.int64)


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` best vectors of every query among all rows but its own id: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and vector, an array of integers; rows with a null in
    either take no part, and vectors only meet those of their own length.
    Repeated ids are candidates once each, and as queries answer once.  Ties go
    to smaller ids.
    """
    usable = vectors.select("vec_id", "vector", is_query.alias("query")).where("vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")
    n, m = usable.agg(F.count("*"), F.count_if("query")).first()
    parts, query_parts = -(-n // CANDIDATES) or 1, -(-m // QUERIES) or 1
    group = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    size = F.size("vector").alias("size")
    candidates = usable.select(size, group(parts).alias("part"), every(query_parts).alias("query_part"), "vec_id", "vector")
    queries = usable.where("query").dropDuplicates(["vec_id"]).select(
        size, every(parts).alias("part"), group(query_parts).alias("query_part"), "vec_id", "vector")

    def tile(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            columns = lambda x: np.ascontiguousarray(np.stack(x["vector"].to_numpy()).T)
            for own, ids, scores in best_of_tile(columns(queries), queries["vec_id"].to_numpy(), columns(rows), rows["vec_id"].to_numpy(), k):
                out += [(own, i, s) for i, s in zip(ids.tolist(), scores.tolist())]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")

    keys = ["size", "part", "query_part"]
    found = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInPandas(tile, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
