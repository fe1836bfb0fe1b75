"""Repeated strings against a brute-force count of every 200-byte string."""

import hashlib
import random
from collections import Counter

import pytest

from plover.llm import repeats
from plover.llm.suffixes import suffix_array


def plain_report(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\x01" * 200
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choice("abcdé") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    shared, page = text(60), text(300)
    out = [None, "", "short", "a" * 199, "a" * 200, "b" * 201, "c" * 5000, "xy" * 400, page, page, page[3:], "é" + page[:-5]]
    out += [text(rng.randrange(1, 60)) + shared[rng.randrange(30) : len(shared) - rng.randrange(30)] + text(rng.randrange(1, 60)) for _ in range(12)]
    for _ in range(12):
        words = page.split()
        for _ in range(rng.randrange(1, 5)):
            words[rng.randrange(len(words))] = text(1)
        out.append(" ".join(words))
    edge = text(40)
    out += [edge[:k] + text(30) + edge[k:] for k in (199, 200, 201)] + [edge[:199], edge[:200], edge[1:201]]
    return out + [text(50) + shared + shared]


def test_suffix_array_sorts_suffixes():
    rng = random.Random(2)
    for _ in range(3000):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randrange(16))]
        assert suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


@pytest.mark.parametrize("most, step", [(20_000, 1 << 20), (1, 1 << 20), (20_000, 700)])
def test_report_equals_brute_force(spark, texts, monkeypatch, most, step):
    monkeypatch.setattr(repeats, "MOST", most)
    monkeypatch.setattr(repeats, "_STEP", step)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, row int, start int")
    got = {r.doc_id: tuple(r)[1:] for r in repeats.removal_report(docs).collect()}
    assert [got[i] for i in range(len(texts))] == plain_report(texts)


def test_removal_keeps_rows_and_columns(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 5)], "doc_id long, text string, n_chars int")
    out = repeats.remove_repeats(docs)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    assert len(rows) == len(texts) + 1
    assert rows[0].text is None and rows[2].text == "short" and rows[8].text == "" and rows[8].n_chars == 0


def test_removal_shuffles_texts_once(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_chars int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [line for line in plan.splitlines() if "- Exchange hashpartitioning(_row#" in line]
    assert len(shuffles) == 1, plan


def test_empty_table(spark):
    assert repeats.removal_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
