"""Top-k search against all inner products."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.llm import search


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 40))
    vectors = [(centres[i % 5] + rng.normal(size=40) * 0.3).tolist() for i in range(400)]
    vectors = [[float(np.float32(x / np.linalg.norm(v))) for x in v] for v in vectors]
    vectors[7] = vectors[57] = vectors[107] = vectors[50]
    vectors[11], vectors[100] = None, None
    vectors[12], vectors[13], vectors[150] = [None] * 40, [math.nan] + [0.1] * 39, [math.inf] * 40
    return list(enumerate(vectors))


def plain(rows, k):
    whole = {i: np.array([math.floor(256 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in whole:
        if q % 50 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    return sorted(out)


@pytest.mark.parametrize("tile", [8192, 64])
def test_search_equals_brute_force(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(search, "CANDIDATES", tile)
    monkeypatch.setattr(search, "QUERIES", tile // 16)
    df = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, embedding array<float>, score double")
    df = df.select("vec_id", search.quantized(F.col("embedding")).alias("vector"), "score")
    got = search.search(df, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5)


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4]), (2, [5]), (None, [1, 1])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in search.search(df, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 11), (1, 1, 0, 11)]
    assert search.search(df.limit(0), F.lit(True)).count() == 0
    large = spark.createDataFrame([(0, [1 << 30, 1]), (1, [1 << 30, 2]), (2, [1 << 30, 3])], "vec_id long, vector array<long>")
    assert search.search(large, F.col("vec_id") == 0, 1).first().score == (1 << 60) + 3
