"""Packing: every id placed once, sequences without gaps, and few of them."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from plover.llm import packing
from plover.llm.tokens import WordTokens, tokenizer_path

TEXTS = [None, "", " ", "Hello, World!", "ÉTÉ été. l'été's <|endoftext|> <|ENDOFTEXT|> 123,4 ß×÷ é. ΣΑΣ. 字 x\x1cy \U0001f642!",
         "word " * 5000, "a.b,c!! d.. .. , xİ. O'Neill's we'll"] + [f"text number {i} " * (i % 90 + 1) for i in range(300)]


def test_cached_ids_equal_the_tokenizer():
    plain = Tokenizer.from_file(tokenizer_path())
    got = list(WordTokens(tokenizer_path(), most=40)(TEXTS))
    assert got == [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in TEXTS]


def test_pieces_fill_sequences_without_gaps(spark):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(TEXTS)] + [(None, "no id", 1, 2), (3, TEXTS[3], 1, 2)],
                                 "doc_id long, text string, length int, group int")
    rows = packing.pack(docs, tokenizer_path()).collect()
    plain = Tokenizer.from_file(tokenizer_path())
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, own in ids.items():
        parts = sorted(pieces[i], key=lambda r: r.piece)[:: 2 if i == 3 else 1]
        assert [(r.piece, r.start, r.length) for r in parts] == [(k, 2048 * k, min(2048, len(own) - 2048 * k)) for k in range(len(parts))]
        assert sum(r.length for r in parts) == len(own)
        for r in parts:
            assert r.ids_crc32 == zlib.crc32(np.array(own[r.start : r.start + r.length], "<u4").tobytes())
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 2048
    assert len(sequences) <= -(-sum(r.length for r in rows) // 2048) + 1


@pytest.mark.parametrize("pieces", [50, 2000, 400_000])
def test_plan_stays_close_to_the_least_possible(pieces):
    rng = np.random.default_rng(pieces)
    lengths = np.minimum(rng.lognormal(5.8, 1, pieces).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    table, sequences = packing.plan(counts)
    assert sequences <= 1.005 * lengths.sum() / 2048 + 1
    fits = packing.fit_patterns(counts)
    assert all(sum(p) == 2048 for p, _ in fits)
    assert pieces < 100_000 or 2048 * sum(n for _, n in fits) > 0.5 * lengths.sum()


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0


def test_few_texts_are_held_at_a_time(spark, monkeypatch):
    def encoder(path):
        encode = WordTokens(path)

        def checked(texts):
            assert len(texts) <= 256
            return encode(texts)
        return checked

    monkeypatch.setattr(packing, "word_tokens", encoder)
    docs = spark.range(1000, numPartitions=1).selectExpr("id AS doc_id", "'some words' AS text")
    assert packing.cut(docs, tokenizer_path()).count() == 1000
