"""Quality counts against plain Python, exact tests against sums, and kept shares of good documents."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plover.llm import quality


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(400)]
    texts = [None, "", " \n\t ", "\xa0 a\x1cb c", "a b c d e", "a b c d e a b c d e", "x " * 30, "same line\nsame line\n\n \nsame line\n" * 3,
             "w " * 100_000, "one|two <b> #tag 100% & $5 *", "🙂 é\r\nfoo\vbar\fbaz"]
    for i in range(1800):  # about 1,300 good ones: fewer could not show that a rule errs on under 1%
        some = rng.choices(words, k=rng.randrange(12, 80))
        if i % 6 == 0:
            some = [w + " |" for w in some]
        if i % 5 == 0:
            some += some[3 : rng.randrange(4, 14)]
        texts.append(" ".join(some))
    return spark.createDataFrame([(i, t, None if i == 4 else "en", True) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept boolean"), texts


def test_counts_and_verdicts(spark, docs):
    df, texts = docs
    clean = [i for i in range(11, len(texts)) if (i - 11) % 6]
    labels = spark.createDataFrame([(i, 1) for i in clean] + [(0, None), (None, 1), (11, 0)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.judge(df, labels).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r, want = rows[i], plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
    passed = [i for i in clean if not rows[i].base_failed]
    assert sum(rows[i].kept for i in passed) >= 0.95 * len(passed)
    assert not any(rows[i].kept for i in range(11, len(texts), 6))


def test_rare_languages_are_filtered(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(480):
        some = ["".join(rng.choice("abcde") for _ in range(rng.randrange(3, 8))) for _ in range(40)]
        lang, bad = ("en", "de", "fr", "es")[i % 4], i % 24 >= 20
        rows.append((i, " | ".join(some) if bad else " ".join(some), lang))
        labels.append((i, int(not bad)))
    out = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {r.doc_id for r in out.where("kept").collect()} == {i for i, good in labels if good}


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (3, 900), (9, 1000), (0, 1), (40, 5000), (12, 1000)]
    df = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.01).alias("p"))
    for r in df.collect():
        want = sum(math.comb(r.n, i) * 0.01**i * 0.99 ** (r.n - i) for i in range(r.k + 1)) if r.k < r.n * 0.01 else 1
        assert r.p == pytest.approx(want, rel=1e-9)


def test_without_labels_rules_reject_nothing(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge(docs[0], none).where("kept = base_failed").count() == 0
    assert quality.judge(docs[0].limit(0), none).count() == 0
