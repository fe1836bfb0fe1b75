"""Near-duplicate components against a brute-force version over all pairs."""

import numpy as np
import pytest
import xxhash

from plover.llm import repeats, simhash


def plain_print(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    root = {i: i for i in prints}
    find = lambda x: x if root[x] == x else find(root[x])
    for i in prints:
        for j in prints:
            if i < j and bin(prints[i] ^ prints[j]).count("1") <= 4:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = [f"w{i}é" for i in range(300)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(12)]
    out = [None, "", " \n\t", "One two", "one TWO", "one two three four", "É é", "x" * 200_000, "a b c d " * 20_000]
    for text in base:
        for _ in range(6):
            w = text.split()
            w[rng.integers(len(w))] = "changed"
            out.append(" ".join(w))
    return out + base[:4] + base[:2]


def test_components_equal_brute_force(spark, texts):
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i * 3: plain_print(t) for i, t in enumerate(texts)}
    assert got == {i: (f"{prints[i]:016x}", c) for i, c in plain_components(prints).items()}


def test_one_document_of_each_component_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)] + [(None, "kept", 0)], "doc_id long, text string, component_id int")
    left = simhash.drop_near_duplicates(docs)
    kept = {i for i, c in plain_components({i: plain_print(t) for i, t in enumerate(texts)}).items() if i == c}
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == kept | {None}


def test_repeated_rows_and_copies_without_id_leave_one_text(spark):
    rng = np.random.default_rng(8)
    one, two, three, four = (" ".join(f"w{i}" for i in rng.integers(0, 5000, 150)) for _ in range(4))
    rows = [(1, one), (1, one), (None, one), (2, two), (3, two), (3, three), (None, four), (None, four)]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(1, one), (2, two), (3, three), (0, four)])
    assert sorted(r.text for r in repeats.remove_repeats(left).collect()) == sorted([one, two, three, four])


def test_large_bucket_in_parts_links_the_same(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre = 0x1234_5678_9ABC_DEF0
    values = {centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(120)}
    values = {i: v for i, v in enumerate(sorted(values))}
    monkeypatch.setattr(simhash, "PART", 10)
    prints = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values.values()], "fp long")
    pairs = simhash.links(prints).collect()
    index = {v: i for i, v in values.items()}
    root = {i: i for i in values}
    find = lambda x: x if root[x] == x else find(root[x])
    for r in pairs:
        a, b = r.a % (1 << 64), r.b % (1 << 64)
        assert bin(a ^ b).count("1") <= 4
        a, b = sorted((find(index[a]), find(index[b])))
        root[b] = a
    assert {i: find(i) for i in values} == plain_components(values)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
