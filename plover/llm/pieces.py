"""Subword pieces with seeded merge-dropout, and back to text.

Characters are merged as the vocabulary ranks their pieces, best first.  With
dropout, each candidate merge of each occurrence of a word is skipped or not by
a draw of its own, keyed by seed, document and place.  So one seed always gives
the same segmentation, a word that comes again is cut anew, and all
segmentations decode to the text.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: Runs from space to space, and the same cut between letters and other characters.
_RUNS = re.compile(" *[^ ]+| +")
_LETTERS_APART = re.compile(r" *[^\W\d_²³¹]+| *(?:[^\w ]+|[\d_²³¹]+)+| +")


#: Where a text may be cut between runs, and the characters that are cut into runs at a time.
_CUT = re.compile("(?<! ) ")
_SPAN = 500_000
#: Documents whose ids are handed back at a time.
_ROWS = 500
#: Characters up to which runs are merged side by side, and what marks that nothing can be merged.
_WIDE, _NONE = 32, np.iinfo(np.int32).max


def _spans(text: str) -> Iterator[str]:
    """A text in parts of about ``_SPAN`` characters, so that a very long one is never all runs at once."""
    start = 0
    while cut := _CUT.search(text, start + _SPAN):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def _uniform(keys: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """The draw of that number for each key, above 0 and up to 1 (SplitMix64)."""
    x = keys + (draws.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


class Pieces:
    """Encoder and decoder for a BPE model with byte fallback and a space put before the text.

    No piece of such a model holds a space after another character, so runs
    from space to space are encoded on their own, and cut between letters and
    other characters if no piece of the model holds both.  The ids of at most ``most``
    runs are remembered; skips are drawn, and the runs that have some merged, for
    each occurrence.
    """

    def __init__(self, path: str, dropout: float = 0.0, seed: int = 0, most: int = 600_000):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        names = {i: model.id_to_piece(i) for i in ids}
        self.bytes = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        self.ids = {names[i].replace(SPACE, " "): i for i in ids if not model.is_byte(i)}
        self.costs = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.spelt = {i: bytes([b]) for b, i in self.bytes.items()} | {i: p.encode() for p, i in self.ids.items()}
        self.runs = _LETTERS_APART if all(_LETTERS_APART.fullmatch(p) for p in self.ids) else _RUNS
        self.seed, self.dropout, self.most = seed, dropout, most
        # Merges until the next skipped one are log(uniform) times this.
        self.stretch = 1 / math.log1p(-dropout) if 0 < dropout < 1 else 0.0
        self.known: dict[str, bytes] = {}
        self.tried: dict[str, int] = {}
        self._number_pieces()

    def _number_pieces(self) -> None:
        """Number the pieces by rank, and list which two make which other one."""
        ranked = sorted(self.costs, key=self.costs.get)
        rank = {p: i for i, p in enumerate(ranked)}
        self.letters = np.full(0x110000, -1, np.int32)
        single = [p for p in ranked if len(p) == 1]
        self.letters[[ord(p) for p in single]] = [rank[p] for p in single]
        # Pieces of equal cost are merged from left to right.
        self.order = np.unique([self.costs[p] for p in ranked], return_inverse=True)[1]
        self.ranked = np.array([self.ids[p] for p in ranked], np.int32)
        pairs = sorted((rank[p[:k]] * (len(ranked) + 1) + rank[p[k:]], i) for i, p in enumerate(ranked) for k in range(1, len(p)) if p[:k] in rank and p[k:] in rank)
        self.pairs, self.made = np.array([*pairs, (1 << 62, 0)], np.int64).T.copy()
        # One pair of each slot; an empty slot names the last entry, which is no pair.
        self.slots = np.full(1 << 21, len(pairs), np.int32)
        self.slots[self._slot(self.pairs[:-1])] = np.arange(len(pairs))

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return pairs * 0x9E3779B97F4A7C1 >> 40 & len(self.slots) - 1

    def _agenda(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost and place of the merges of two pieces each, as one number, and what they make."""
        pair = left.astype(np.int64) * (len(self.ranked) + 1) + right
        at = self.slots.take(self._slot(pair))
        found = self.pairs.take(at) == pair
        other = np.flatnonzero(~found & (at < len(self.pairs) - 1))
        at[other] = np.searchsorted(self.pairs, pair[other])
        found[other] = self.pairs[at[other]] == pair[other]
        made = self.made.take(at)
        return np.where(found, self.order[made] * 2 * _WIDE + place, _NONE), made

    def _merge_group(self, letters: np.ndarray, length: np.ndarray, keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``_merge`` for many chunks at once, one merge of each at a time: all ids, how many each has, and merges tried.

        Pieces lie at their first character's place; a row of places holds all chunks.
        """
        n, wide, end = len(length), int(length.max()), len(self.ranked)
        rows = np.full((n, wide + 2), end, np.int32)
        rows[np.arange(wide + 2) < length[:, None]] = letters
        piece = rows.T.ravel()
        after, before = np.arange(n, len(piece) + n), np.arange(-n, len(piece) - n)
        before[:n] = np.arange(len(piece) - n, len(piece))
        agenda, made = np.full(len(piece), _NONE, np.int32), np.zeros(len(piece), np.int32)
        agenda[: wide * n], made[: wide * n] = self._agenda(piece[: wide * n], piece[n : (wide + 1) * n], np.repeat(np.arange(wide), n))
        tried, draws = np.zeros(n, np.int64), np.zeros(n, np.int64)
        skip = None if keys is None else self._gaps(keys, draws)
        while True:
            best = agenda[: wide * n].reshape(wide, n).min(axis=0)
            live = np.flatnonzero(best != _NONE)
            if not len(live):
                break
            at = (best[live] & 2 * _WIDE - 1) * np.int64(n) + live
            if skip is not None:
                left_out = tried[live] == skip[live]
                own = live[left_out]
                agenda[at[left_out]] = _NONE
                draws[own] += 1
                skip[own] += 1 + self._gaps(keys[own], draws[own])
                at = at[~left_out]
            tried[live] += 1
            taken, new = after[at], made[at]
            follows, leads = after[taken], before[at]
            piece[at], piece[taken], agenda[taken] = new, -1, _NONE
            after[at], before[follows] = follows, at
            agenda[at], made[at] = self._agenda(new, piece[follows], at // n)
            agenda[leads], made[leads] = self._agenda(piece[leads], new, leads // n)
        rows = piece.reshape(wide + 2, n).T
        there = (rows >= 0) & (rows < end)
        return self.ranked[rows[there]], there.sum(axis=1), tried

    def _merge_all(self, chunks: list[str], keys: np.ndarray | None = None) -> tuple[list[bytes], list[int]]:
        """Ids of each chunk and how many merges were possible, with the skips of each key if there are keys."""
        out, tried = [b""] * len(chunks), [0] * len(chunks)
        length = np.fromiter(map(len, chunks), np.int64, len(chunks))
        letters = self.letters[np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), "<u4")]
        start = np.cumsum(length) - length
        plain = (length <= _WIDE) & (np.minimum.reduceat(letters, start) >= 0) if len(chunks) else length > 0
        for i in np.flatnonzero(~plain).tolist():
            out[i], tried[i] = self._merge(chunks[i], iter(()) if keys is None else self._skips(keys[i : i + 1]))
        for low, high in ((0, 4), (4, 7), (7, 11), (11, _WIDE)):
            own = np.flatnonzero(plain & (length > low) & (length <= high))
            if len(own):
                places = np.repeat(start[own] - np.cumsum(length[own]) + length[own], length[own]) + np.arange(length[own].sum())
                ids, sizes, times = self._merge_group(letters[places], length[own], None if keys is None else keys[own])
                data, ends = ids.tobytes(), (4 * np.cumsum(sizes)).tolist()
                for i, a, b, k in zip(own.tolist(), [0, *ends], ends, times.tolist()):
                    out[i], tried[i] = data[a:b], k
        return out, tried

    def _merge(self, chunk: str, skips: Iterator[int]) -> tuple[bytes, int]:
        """Ids of a chunk, and how many merges were possible; ``skips`` numbers those left out, in order.

        Every merge that becomes possible joins the agenda.
        """
        tried, skip = 0, next(skips, -1)
        n, cost = len(chunk), self.costs.get
        # A symbol's end by its start (0: taken in by another one), and the start of the symbol before it.
        stop, before = [*range(1, n + 1), -1], list(range(-1, n))
        agenda = [(c, a, a + 2) for a in range(n - 1) if (c := cost(chunk[a : a + 2])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, a, end = heapq.heappop(agenda)
            b = stop[a]
            if not b or stop[b] != end:
                continue
            tried += 1
            if tried - 1 == skip:
                skip = next(skips, -1)
                continue
            stop[a], stop[b], before[end] = end, 0, a
            if end < n and (c := cost(chunk[a : stop[end]])) is not None:
                heapq.heappush(agenda, (c, a, stop[end]))
            if a and (c := cost(chunk[before[a] : end])) is not None:
                heapq.heappush(agenda, (c, before[a], end))
        ids, a = array("i"), 0
        while a < n:
            piece = chunk[a : stop[a]]
            found = self.ids.get(piece)
            ids.extend([self.bytes[x] for x in piece.encode("utf-8", "replace")] if found is None else [found])
            a = stop[a]
        return ids.tobytes(), tried

    def _gaps(self, keys: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """How many merges are made before the next skipped one."""
        return np.floor(np.log(_uniform(keys, draws)) * self.stretch).astype(np.int64)

    def _skips(self, key: np.ndarray) -> Iterator[int]:
        """Numbers of all skipped merges of one occurrence, without end."""
        at = -1
        for draw in count():
            at += 1 + int(self._gaps(key, np.array([draw]))[0])
            yield at

    def _encode_runs(self, chunks: list[str], keys: np.ndarray | None) -> list[bytes]:
        """Ids of each run, with the skips of its key."""
        if len(self.known) > self.most:
            self.known.clear()
            self.tried.clear()
        new = list(set(chunks).difference(self.known))
        ids, tried = self._merge_all(new)
        self.known.update(zip(new, ids))
        self.tried.update(zip(new, tried))
        parts = list(map(self.known.__getitem__, chunks))
        if keys is not None:
            tries = np.fromiter(map(self.tried.__getitem__, chunks), np.int64, len(chunks))
            hit = np.flatnonzero(self._gaps(keys, np.zeros(1)) < tries)
            rows = hit.tolist()
            for row, ids in zip(rows, self._merge_all([chunks[i] for i in rows], keys[hit])[0]):
                parts[row] = ids
        return parts

    def encode_all(self, texts: Iterable[str | None], keys: Iterable[int]) -> list[array]:
        """Ids of whole texts; a null text has none.  Each key gives other segmentations under the same seed."""
        out: list[array] = []
        chunks: list[str] = []
        places: list[np.ndarray] = []
        owners: list[tuple[array, int]] = []
        size = 0

        def flush() -> None:
            parts, at = self._encode_runs(chunks, np.concatenate(places) if self.dropout and places else None), 0
            for ids, n in owners:
                ids.frombytes(b"".join(parts[at : at + n]))
                at += n
            for done in (chunks, places, owners):
                done.clear()

        for text, key in zip(texts, keys):
            out.append(array("i"))
            start, done = np.uint64(xxhash.xxh64_intdigest(f"{key}", self.seed)), 0
            for span in _spans(" " + text) if text else ():
                own = self.runs.findall(span)
                chunks += own
                owners.append((out[-1], len(own)))
                places.append(start ^ np.arange(done, done + len(own), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
                done, size = done + len(own), size + len(span)
                if size >= _SPAN:
                    flush()
                    size = 0
        flush()
        return out

    def encode(self, text: str | None, key: int = 0) -> array:
        """Ids of one text, as ``encode_all`` gives them."""
        return self.encode_all([text], [key])[0]

    def decode(self, ids) -> str:
        return b"".join(map(self.spelt.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _pieces(path: str, dropout: float, seed: int) -> Pieces:
    """The encoder of this Python worker, with what it remembers from earlier tasks."""
    return Pieces(path, dropout, seed)


def segment(docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 1) -> DataFrame:
    """doc_id, ids of the whole text, and restored: whether they decode to it, for every row of ``docs``.

    Segmentations differ from document to document, by a hash of id and text.
    A null text has null ids, an empty one none.  Other columns of ``docs`` are
    neither read nor returned.
    """
    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = _pieces(model, dropout, seed)
        for batch in (b[i : i + _ROWS] for b in batches for i in range(0, len(b), _ROWS)):
            ids = [None if t is None else i for t, i in zip(batch["text"], pieces.encode_all(batch["text"], batch["key"]))]
            same = [None if t is None else pieces.decode(i) == t for t, i in zip(batch["text"], ids)]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64").array, "ids": [None if i is None else np.frombuffer(i, np.int32) for i in ids], "restored": pd.array(same, "boolean")})

    return docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("doc_id", "text").alias("key")).mapInPandas(encoded, "doc_id long, ids array<int>, restored boolean")
