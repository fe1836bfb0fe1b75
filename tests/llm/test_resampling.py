"""Importance resampling: accuracy on unlabelled documents, exact sizes and proportional draws."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.llm import resampling


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(9)
    good = ["".join(rng.choice("aeiourst") for _ in range(5)) for _ in range(200)]
    junk = ["".join(rng.choice("xzqwk") for _ in range(4)) for _ in range(100)]
    docs = [(i, " ".join(rng.choices(junk if i % 4 == 0 else good, k=60)), 1.0) for i in range(1000)]
    labels = [(i, int(i % 4 != 0)) for i in range(0, 1000, 3)]
    return (spark.createDataFrame(docs + [(5000, None, 1.0), (5001, "", 1.0), (None, docs[1][1], 1.0)], "doc_id long, text string, kept double"),
            spark.createDataFrame(labels + [(None, 1), (1, None)], "doc_id long, quality int"))


def test_keeps_documents_like_the_good_ones(corpus):
    rows = resampling.resample_by_labels(*corpus).collect()
    assert len(rows) == 1003
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id < 1000 and r.doc_id % 3]
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in unseen) >= 0.97 * len(unseen)
    assert {r.log_weight for r in rows if r.doc_id in (5000, 5001)} == {0.0}


def test_draws_follow_the_weights(spark):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, F.log(F.lit(3.0))).otherwise(0.0).alias("w"))
    drawn = ids.withColumn("drawn", F.col("w") + resampling._gumbel(F.col("doc_id"), 3))
    last = resampling.kth_largest(drawn, "drawn", 400)
    kept = drawn.where(F.col("drawn") >= last)
    assert kept.count() == 400
    assert 270 <= kept.where("doc_id % 2 = 0").count() <= 330


def test_kth_largest_with_ties(spark):
    values = np.random.default_rng(1).integers(0, 50, 30_000).astype(float)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (1, 777, 29_999, 30_000):
        assert resampling.kth_largest(df, "v", k) == np.sort(values)[-k]


def test_empty_tables(spark, corpus):
    assert resampling.resample_by_labels(corpus[0].limit(0), corpus[1]).count() == 0
    assert resampling.resample_by_labels(corpus[0], corpus[1].limit(0)).where("kept").count() == 1003
