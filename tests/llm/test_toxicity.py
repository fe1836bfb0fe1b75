"""Toxicity: accuracy on documents that training never sees; all insults here are made up for the test."""

import random
import zlib

import pytest

from plover.llm import toxicity

BAD = ["blorgface", "snivelwit", "grubhead", "dunkworth", "mugsnout"]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(800)]
    docs, labels = [], []
    for i in range(1500):
        text = rng.choices(words, k=rng.randrange(5, 300))
        toxic = i % 8 == 0
        if toxic:
            for w in rng.sample(BAD, 3):
                text.insert(rng.randrange(len(text)), w + rng.choice(["", ".", "s"]))
        docs.append((i, " ".join(text), 0.5))
        if i % 2 == 0:
            labels.append((i, int(toxic), "x"))
    odd = [(9000, None, 0.1), (9001, "", 0.1), (None, "no id", 0.1), (9002, "long " * 200_000, 0.1), (3, docs[3][1], 0.5)]
    return (spark.createDataFrame(docs + odd, "doc_id long, text string, score double"),
            spark.createDataFrame(labels + [(None, 1, "x"), (5, None, "x")], "doc_id long, toxic int, text string"))


def test_held_out_accuracy(corpus):
    rows = toxicity.score_documents(*corpus).collect()
    assert len(rows) == 1505
    held = [r for r in rows if r.doc_id is not None and r.doc_id < 1500 and r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows if r.doc_id is not None)
    assert sum(r.predicted == (r.doc_id % 8 == 0) for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.predicted == 0 for r in rows if r.doc_id in (9000, 9001, None))


def test_filter_keeps_clean_rows_and_columns(corpus):
    docs, labels = corpus
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {9000, 9001, None} <= ids
    assert sum(i % 8 != 0 for i in ids if i is not None and i < 1500) >= 0.98 * 1500 * 7 / 8


def test_corpus_far_more_toxic_than_its_labels(spark):
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 9))) for _ in range(800)]
    docs, labels = [], []
    for i in range(3000):
        labelled = i < 1000
        toxic = i % 10 == 0 if labelled else i % 2 == 0
        docs.append((i, " ".join(rng.choices(words, k=60) + (rng.sample(BAD, 2) if toxic else [])), toxic))
        if labelled:
            labels.append((i, int(toxic)))
    out = toxicity.score_documents(spark.createDataFrame(docs, "doc_id long, text string, toxic boolean"), spark.createDataFrame(labels, "doc_id long, toxic int"))
    right = sum(r.predicted == docs[r.doc_id][2] for r in out.collect())
    assert right >= 0.98 * len(docs)


def test_without_labels_nothing_is_toxic(spark, corpus):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_documents(corpus[0], none).where("predicted = 1").count() == 0
    assert toxicity.score_documents(spark.createDataFrame([], "doc_id long, text string"), corpus[1]).count() == 0
