"""Token ids of whole texts, remembering the ids of words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

from tokenizers import Tokenizer

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


#: Words that are one run of Latin letters and maybe one mark.
_PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,!]?)").fullmatch


def _byte_letters() -> dict[int, str]:
    """Accented Latin letters as byte-level vocabularies spell them: each UTF-8 byte is a printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in printable]
    spelt = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(other)}
    return {c: "".join(spelt[b] for b in chr(c).encode()) for c in range(0xDF, 0x100)}


_BYTE_LETTERS = _byte_letters()


class WordTokens:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens around them.

    For tokenizers that treat text between white space on its own, such as
    ``TOKENIZER_FILE``.  Most of a text's words have been seen before, so their
    ids are looked up; new words are encoded together.  At most ``most`` words
    are remembered, some 200 MB by default; a dict's table doubles at 1.4 million.
    """

    def __init__(self, path: str, most: int = 1_300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        self.most = most
        self.marks = {"": b""} | {m: array("I", self.tokenizer.encode(m, add_special_tokens=False).ids).tobytes() for m in ".,!"}

    def _learn(self, new: set[bytes]) -> None:
        """Encode new words, each lower-case stem once; a mark after a letter is a token of its own.

        Stems of Latin letters need no normalising or splitting, so they go
        straight to the merges.
        """
        stems: dict[str, list[tuple[bytes, bytes]]] = {}
        odd = []
        for word in new:
            found = _PLAIN(word.decode("utf-8", "replace").lower())
            if found:
                stems.setdefault(found[1], []).append((word, self.marks[found[2]]))
            else:
                odd.append(word)
        tokenize, known = self.tokenizer.model.tokenize, self.known
        for stem, words in stems.items():
            ids = array("I", [t.id for t in tokenize(stem if stem.isascii() else stem.translate(_BYTE_LETTERS))]).tobytes()
            for word, mark in words:
                known[word] = ids + mark
        for some in batched(odd, 10_000):
            texts = [word.decode("utf-8", "replace") for word in some]
            for word, e in zip(some, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                known[word] = array("I", e.ids).tobytes()

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for some in batched(texts, 256):
            split = [(t or "").encode("utf-8", "replace").split() for t in some]
            words = set().union(*split)
            if len(self.known) + len(words) > self.most:
                self.known.clear()
            self._learn(words.difference(self.known))
            for own in split:
                yield b"".join(map(self.known.__getitem__, own))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The encoder of this Python worker, with what it remembers from earlier tasks."""
    return WordTokens(path)
