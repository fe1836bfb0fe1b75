"""Subword pieces: equal to the library without dropout, varied and lossless with it."""

import os

import sentencepiece

from plover.llm.pieces import Pieces, segment

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "Hello  world, this is internationalization!", "a\tb\n c ", "é①ﬁ  ", "a\0b", "　x", "é \U0001f642", "    four spaces",
         "<s> </s> <unk> <0x41>", "x" * 3000, "the quick brown fox " * 50, "Donaudampfschiffahrtsgesellschaft ÇA VA"]


def test_without_dropout_equals_the_library():
    own, library = Pieces(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in TEXTS:
        assert own.encode(text).tolist() == library.encode(text), text


def test_dropout_varies_by_seed_and_decodes_losslessly():
    seen = set()
    for seed in range(4):
        own, again = Pieces(MODEL, 0.3, seed), Pieces(MODEL, 0.3, seed, most=1)
        for variant in range(2):
            for text in [*TEXTS, "▁ marks ▁▁"]:
                ids = own.encode(text, variant)
                assert own.decode(ids) == text
                assert ids == again.encode(text, variant)
            seen.add(tuple(own.encode(TEXTS[2], variant)))
    assert len(seen) > 4
    assert Pieces(MODEL, 1.0).encode("abc").tolist() == [sentencepiece.SentencePieceProcessor(model_file=MODEL).piece_to_id(p) for p in "▁abc"]


def test_each_occurrence_is_cut_anew():
    word = " internationalization"
    own, plain = Pieces(MODEL, 0.1, 1), Pieces(MODEL)
    ids = own.encode((word * 4000)[1:], 7)
    words, now = [], []
    for i in ids:
        if own.spelt[i].startswith(b" ") and now:
            words.append(tuple(now))
            now = []
        now.append(i)
    words.append(tuple(now))
    assert len(words) == 4000 and len(set(words)) > 20
    # " of" comes whole if both its merges are made, or the first is skipped and the two others are made.
    short = Pieces(MODEL, 0.1, 1).encode("of " * 20_000, 3).tolist()
    assert abs(short.count(plain.encode("of")[0]) / 20_000 - 0.891) < 0.01
    assert len({tuple(own.encode(word * 3, key)) for key in range(8)}) > 2


def test_runs_merged_side_by_side_equal_those_merged_alone():
    texts = [*TEXTS, None, "▁ marks ▁▁", "a" + " " * 40 + "b", "supercalifragilisticexpialidocious " * 9]
    for dropout in (0.0, 0.02, 0.4, 1.0):
        together, alone = Pieces(MODEL, dropout, 3), Pieces(MODEL, dropout, 3)
        alone.letters[:] = -1
        assert together.encode_all(texts, range(len(texts))) == [alone.encode(t, k) for k, t in enumerate(texts)]


def test_long_texts_are_cut_between_runs(monkeypatch):
    text = "a  bc   d, e " * 40
    whole = Pieces(MODEL).encode(text)
    monkeypatch.setattr("plover.llm.pieces._SPAN", 7)
    assert Pieces(MODEL).encode(text) == whole


def test_documents(spark):
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(TEXTS)] + [(None, "x", [1]), (99, None, [1]), (2, TEXTS[2], [1])], "doc_id long, text string, ids array<int>")
    rows = segment(docs, MODEL).collect()
    assert len(rows) == len(TEXTS) + 3
    for r in rows:
        assert (r.ids, r.restored) == (None, None) if r.doc_id == 99 else r.restored
    assert segment(docs.limit(0), MODEL).count() == 0
