"""Periodic runs against a brute-force version that tries every period at every place."""

import hashlib

import numpy as np

from plover.llm import runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                if not any(s <= i and j + q <= s + n for s, n, _ in found):
                    found[i, j + q - i, q] = True
            i = max(j, i) + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_collapsed(words):
    gone = {i for s, n, q in plain_runs(words) for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_texts():
    rng = np.random.default_rng(4)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 300, ["a", "b"] * 4, ["a", "b"] * 3, ["é", "É"] * 9]
    for alphabet in (1, 2, 3, 40):
        for _ in range(60):
            words = []
            while len(words) < rng.integers(1, 160):
                some = [f"w{i}" for i in rng.integers(0, alphabet, rng.integers(1, 14))]
                words += (some * int(rng.integers(1, 8)))[: rng.integers(1, 100)]
            texts.append(words)
    return texts


def test_runs_equal_brute_force():
    texts = periodic_texts()
    got = runs.find_runs([[w.encode() for w in words] for words in texts])
    assert got == [plain_runs(words) for words in texts]
    assert sum(map(len, got)) > 200


def test_rows_with_nulls_repeats_and_long_texts(spark):
    long = " ".join(f"w{i}" for i in range(60_000)) + " x y z" * 30_000
    texts = [None, "", " \n\t", "a  b\na b a b a\tb", "a  b\na b a b a\tb", "no run here", long, *(" ".join(t) for t in periodic_texts()[:80])]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = runs.run_report(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        words = (texts[row.doc_id or 0] or "").split()
        expected = [(60_000, 90_000, 3)] if row.doc_id == 6 else plain_runs(words)
        longest = max(expected, key=lambda run: (run[1], -run[0], -run[2]), default=(None,) * 3)
        assert (row.n_words, row.n_runs, row.start, row.length, row.period) == (len(words), len(expected), *longest)
        assert row.exponent_milli == (1000 * longest[1] // longest[2] if expected else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in expected).encode()).hexdigest()
        left = " ".join(words[:60_003]) if row.doc_id == 6 else plain_collapsed(words)
        assert row.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()


def test_empty_table(spark):
    assert runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
