"""Near-duplicate components by Jaccard similarity against a brute-force version over all pairs."""

import numpy as np
import pytest

from plover.llm import minhash


def plain_set(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def plain_components(sets):
    root = {i: i for i in sets}
    find = lambda x: x if root[x] == x else find(root[x])
    for i, one in sets.items():
        for j, two in sets.items():
            if i < j and one and 100 * len(one & two) >= 85 * len(one | two):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in sets}


def changed(rng, text, share):
    words = text.split()
    for i in np.flatnonzero(rng.random(len(words)) < share):
        words[i] = f"new{rng.integers(1000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(7)
    vocabulary = [f"w{i}é" for i in range(400)]
    notice = " ".join(f"notice{i}" for i in range(60))
    base = [" ".join(rng.choice(vocabulary, n)) for n in (3, 8, 15, 18, 22, 40, 120, 120, 300, 900)]
    out = [None, "", " \n\t", None, "One two", "one TWO", "one", "a b c", "A\tb\nc", "É é è", "é é è", "x" * 200_000, "a b c d " * 20_000]
    for text in base:
        out += [changed(rng, text, share) for share in (0.0, 0.01, 0.02, 0.03, 0.05, 0.1) for _ in range(4)]
        out += [text.upper().replace("É", "é"), f"{text} {notice}", f"{text} end"]
    return out + [" ".join(rng.choice(vocabulary, 30)) + " " + notice for _ in range(40)]


@pytest.mark.parametrize("part", [(4096, 1 << 20), (5, 300)], ids=["whole groups", "groups in parts"])
def test_components_equal_brute_force(spark, texts, monkeypatch, part):
    monkeypatch.setattr(minhash, "LIST_PART", part[0])
    monkeypatch.setattr(minhash, "SET_PART", part[1])
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digest string")
    sets = {i * 3: plain_set(t) for i, t in enumerate(texts)}
    expected = {i: (len(sets[i]), root, i == root) for i, root in plain_components(sets).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()} == expected
    assert 50 < sum(i != root for i, (_, root, _) in expected.items()) < len(texts) - 50


def test_repeated_rows_and_missing_ids(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(5, one), (5, one), (None, one), (7, one + " more"), (None, two), (None, two), (None, None), (9, three), (9, two + " x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()), key=repr)
    assert got == sorted([
        (5, 48, 5, True), (5, 48, 5, True), (None, 48, 5, False), (7, 49, 5, False), (None, 48, 9, False), (None, 48, 9, False),
        (None, 0, None, True), (9, 48, 9, True), (9, 51, 9, True)], key=repr)


def test_least_hits_leaves_the_stated_risk():
    rng = np.random.default_rng(1)
    least = minhash.least_hits(64, 0.85, 0.01)
    below = (rng.binomial(64, 0.85, 200_000) < least).mean()
    assert 0.001 < below <= 0.011


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
