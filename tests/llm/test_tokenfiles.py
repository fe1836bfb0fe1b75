"""Token files: exact round trips of blocks and documents."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from plover.llm import idcoder, tokenfiles
from plover.llm.tokens import tokenizer_path


def test_blocks_round_trip_and_shrink():
    rng = np.random.default_rng(1)
    blocks = [rng.integers(0, 1 << 17, k) for k in (0, 1, 2, 1999, 2048)]
    blocks += [np.zeros(2048, int), np.tile([5, 9, 131071], 600), np.minimum(rng.zipf(1.3, 2048), 49_000), rng.integers(0, 3, 2048)]
    coded = idcoder.encode(blocks)
    for a, b in zip(blocks, idcoder.decode(coded)):
        assert np.array_equal(a, b)
    assert np.array_equal(idcoder.decode(coded[4:5])[0], blocks[4])
    assert len(coded[6]) < 100 and len(coded[7]) < 2 * 2048
    assert idcoder.decode(idcoder.encode([])) == []


def test_frequent_ids_take_less_room_than_rare_ones():
    rng = np.random.default_rng(2)
    names = rng.permutation(49_000)
    ids = names[np.minimum(rng.zipf(1.5, 3 * idcoder.BLOCK), 49_000) - 1]
    blocks = [ids[i : i + idcoder.BLOCK] for i in range(0, len(ids), idcoder.BLOCK)]
    coded = idcoder.encode(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, idcoder.decode(coded)))
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    assert 8 * sum(map(len, coded)) < 1.15 * len(ids) * -(share * np.log2(share)).sum()


def test_blocks_of_all_kinds_of_counts():
    thrice, once = np.repeat(np.arange(11_000), 3)[: idcoder.BLOCK], np.arange(idcoder.BLOCK) * 15
    blocks = [thrice, once, once[:1025], np.array([(1 << idcoder.BITS) - 1] * 1024), np.tile(np.arange(700), 40)]
    for a, b in zip(blocks, idcoder.decode(idcoder.encode(blocks))):
        assert np.array_equal(a, b)
    with pytest.raises(ValueError):
        idcoder.encode([np.array([1 << idcoder.BITS])])


def test_damaged_blocks_are_errors():
    coded = bytearray(idcoder.encode([np.arange(500)])[0])
    coded[200] ^= 1
    with pytest.raises(ValueError):
        idcoder.decode([bytes(coded)])


def test_documents_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenfiles, "TOGETHER", 3)
    texts = [None, "", "one two", "word " * 9000, "Hello, \U0001f642!"] + [f"document number {i} " * (i % 50) for i in range(200)]
    docs = spark.createDataFrame([(i * 7, t, 3) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    tokenfiles.write(docs, str(tmp_path / "a"), tokenizer_path())
    plain, start, want = Tokenizer.from_file(tokenizer_path()), 0, []
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((i * 7, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, tokenfiles.read(spark, str(tmp_path / "a")).collect())) == want
    odd = docs.limit(3).union(docs.limit(3)).union(spark.createDataFrame([(None, "x", 1)], docs.schema))
    tokenfiles.write(odd, str(tmp_path / "b"), tokenizer_path())
    rows = tokenfiles.read(spark, str(tmp_path / "b")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 0, 0, 7, 7, 14, 14]
    tokenfiles.write(docs.limit(0), str(tmp_path / "c"), tokenizer_path())
    assert tokenfiles.read(spark, str(tmp_path / "c")).count() == 0


def test_a_document_over_several_blocks(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b"), (2, "word " * 3 * idcoder.BLOCK), (3, "c")], "doc_id long, text string")
    tokenfiles.write(docs, str(tmp_path / "a"), tokenizer_path())
    rows = tokenfiles.read(spark, str(tmp_path / "a")).orderBy("doc_id").collect()
    assert [(r.start, r.n_tokens) for r in rows] == [(0, 3), (3, 3 * idcoder.BLOCK + 1), (3 * idcoder.BLOCK + 4, 2)]
