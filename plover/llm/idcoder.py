"""Compact blocks of token ids: a range coder driven by id counts and context predictions.

A block begins with what its ids are coded by: which id mostly follows the
previous one or the previous two, and how often the other ids come.  An id that
its context predicts takes the least room, others take room by how often they
come, and rare ones are spelt out.  Blocks carry checksums and can each be read
alone.  They are cut into runs, and the runs of many blocks are coded side by
side, one id of each at a time.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Ids in a full block and in a full run; ids are below 2 ** BITS.
BLOCK, RUN, BITS = 1 << 15, 1 << 10, 19
#: An id that comes less often is spelt out; so every other one gets some of the 2 ** _TOTAL places (half of ``BLOCK``).
_OFTEN, _TOTAL = 3, 14
_PREDICTED, _RARE = -1, -2
#: Contexts of one id, and as many of two; one and an id fit into 32 bits.
_HALF = 1 << 13
_CONTEXTS = 2 * _HALF
_HEAD = struct.Struct("<2sIIII")
_MAGIC = b"TC"


def _contexts(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers below ``_CONTEXTS`` for the previous id, and for the previous two."""
    first = one * 0x9E3779B1
    return first >> 19, (first + two * 0x85EBCA6B >> 19) + _HALF


def _predict(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id that follows each context more often than not (-1: none), and which ids are so predicted."""
    one, two = np.zeros_like(ids), np.zeros_like(ids)
    one[1:], two[2:] = ids[:-1], ids[:-2]
    one[::RUN] = two[::RUN] = two[1::RUN] = 0
    after, hit = np.full(_CONTEXTS, -1), np.zeros(len(ids), bool)
    for first, context in zip((0, _HALF), _contexts(one, two)):
        left = ~hit
        pairs = np.sort((context << BITS | ids)[left])
        found, times = np.unique(pairs[_OFTEN:][pairs[_OFTEN:] == pairs[:-_OFTEN]], return_counts=True)
        where = found >> BITS
        others = np.searchsorted(pairs, where << BITS | (1 << BITS) - 1, "right") - np.searchsorted(pairs, where << BITS)
        where = where.astype(np.int64) + first
        most = 2 * (times + _OFTEN) > others + np.bincount(context[hit], minlength=_CONTEXTS)[where]
        after[where[most]] = found[most] & (1 << BITS) - 1
        guess = after.take(context)
        hit = np.where(guess < 0, hit, guess == ids)
    return after, hit


def _places(predicted: int, rare: int, counts: np.ndarray) -> np.ndarray:
    """Where the places of predicted ids, rare ids and each other id begin, and the end."""
    ends = np.cumsum([0, max(predicted, _OFTEN), max(rare, _OFTEN), *counts.tolist()])
    return (ends << _TOTAL) // ends[-1]


def _side_by_side(sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Block and length of each run, and the order of the runs by falling length."""
    runs = [-(-n // RUN) for n in sizes]
    block = np.repeat(np.arange(len(sizes)), runs)
    length = np.full(len(block), RUN)
    for n, end in zip(sizes, np.cumsum(runs)):
        if n % RUN:
            length[end - 1] = n % RUN
    return block, length, np.argsort(-length, kind="stable")


def encode(blocks: list[np.ndarray]) -> list[bytes]:
    """Each block of at most ``BLOCK`` ids as bytes: mark, number of ids, checksums, length and code."""
    if any(b.max(initial=0) >= 1 << BITS for b in blocks):
        raise ValueError(f"ids must be below {1 << BITS}")
    block, length, order = _side_by_side([len(b) for b in blocks])
    ranges, tables, run = np.zeros((len(block), RUN), np.uint32), [], 0
    for ids in (np.asarray(b, np.uint32) for b in blocks):
        n, runs = len(ids), -(-len(ids) // RUN)
        after, hit = _predict(ids)
        counts = np.bincount(ids[~hit], minlength=int(ids.max(initial=0)) + 1)
        often = np.flatnonzero(counts >= _OFTEN)
        kind = np.ones(len(counts), np.int64)
        kind[often] = np.arange(2, len(often) + 2)
        kind = np.where(hit, 0, kind.take(ids))
        rare = kind == 1
        start = _places(int(hit.sum()), int(rare.sum()), counts[often])
        ranges[run : run + runs].reshape(-1)[:n] = (start[:-1] | np.diff(start) << _TOTAL).astype(np.uint32).take(kind)
        known = np.flatnonzero(after >= 0)
        tables.append([[len(often), len(known), int(hit.sum())], np.diff(often, prepend=0), counts[often], np.diff(known, prepend=0), after[known],
                       np.add.reduceat(rare, np.arange(0, n, RUN), dtype=np.int64) if n else [], ids[rare]])
        run += runs
    ranges = np.ascontiguousarray(ranges[order].T)
    state = np.full(len(block), 1 << 16, np.uint32)
    words, full = np.zeros(ranges.shape, np.uint16), np.zeros(ranges.shape, bool)
    active = np.searchsorted(-length[order], -np.arange(RUN))
    for t in range(RUN - 1, -1, -1):
        m = active[t]
        x, start, width = state[:m], ranges[t, :m] & (1 << _TOTAL) - 1, ranges[t, :m] >> _TOTAL
        over = np.greater_equal(x >> 18, width, out=full[t, :m])
        words[t, :m] = x
        x >>= over.view(np.uint8) << 4
        x += x // width * ((1 << _TOTAL) - width) + start
    back = np.argsort(order)
    words, full, state = words.T[back], full.T[back], state[back].astype("<u4")
    used, coded, run = full.sum(axis=1), [], 0
    for ids, table in zip(blocks, tables):
        own = slice(run, run := run + -(-len(ids) // RUN))
        head = np.concatenate([*table, used[own]]).astype("<u4")
        head = zlib.compress(head.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
        data = struct.pack("<I", len(head)) + head + state[own].tobytes() + words[own][full[own]].astype("<u2").tobytes()
        coded.append(_HEAD.pack(_MAGIC, len(ids), zlib.crc32(np.asarray(ids, "<u4").tobytes()), zlib.crc32(data), len(data)) + data)
    return coded


def decode(coded: list[bytes]) -> list[np.ndarray]:
    """The ids of each block; a damaged block is an error."""
    heads = [_HEAD.unpack_from(c) for c in coded]
    if any(h[0] != _MAGIC or h[4] + _HEAD.size != len(c) for h, c in zip(heads, coded)):
        raise ValueError("not a block of ids")
    if any(h[3] != zlib.crc32(memoryview(c)[_HEAD.size :]) for h, c in zip(heads, coded)):
        raise ValueError("a block of ids is damaged")
    block, length, order = _side_by_side([h[1] for h in heads])
    places, after = np.zeros((len(coded), 1 << _TOTAL), np.int64), np.zeros((len(coded), _CONTEXTS), np.int64)
    states, words, used, spelt, rare = [], [], [], [], []
    for b, (c, h) in enumerate(zip(coded, heads)):
        at, runs = _HEAD.size + 4, -(-h[1] // RUN)
        end = at + struct.unpack_from("<I", c, _HEAD.size)[0]
        table = np.frombuffer(zlib.decompress(c[at:end]), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
        n, known, hits = table[:3].tolist()
        often, counts, context, guess, spelt_here, ids, used_here = np.split(table[3:], np.cumsum([n, n, known, known, runs, len(table) - 3 - 2 * (n + known + runs)]))
        start = _places(hits, len(ids), counts)
        width = np.diff(start)
        each = np.concatenate([[_PREDICTED, _RARE], np.cumsum(often)]) << 2 * _TOTAL + 1 | width << _TOTAL
        places[b] = np.repeat(each - start[:-1], width) + np.arange(1 << _TOTAL)
        after[b] = -1
        after[b, np.cumsum(context)] = guess
        states.append(np.frombuffer(c, "<u4", runs, end))
        words.append(np.frombuffer(c, "<u2", -1, end + 4 * runs))
        used.append(used_here)
        spelt.append(spelt_here)
        rare.append(ids)
    if not len(block):
        return [np.empty(0, "<u4") for _ in coded]
    # The word and the rare id that each run reads next.
    words, rare = np.concatenate([*words, [0]]).astype(np.int64), np.concatenate(rare)
    word, spelt = ((np.cumsum(x) - x)[order] for x in map(np.concatenate, (used, spelt)))
    state, own = np.concatenate(states).astype(np.int64)[order], block[order]
    first, places, out = own << _TOTAL, places.ravel(), np.zeros((RUN + 2, len(block)), np.uint32)
    active = np.searchsorted(-length[order], -np.arange(RUN))
    for t, m in enumerate(active.tolist()):
        x = state[:m]
        found = places.take(first[:m] + (x & (1 << _TOTAL) - 1))
        x >>= _TOTAL
        x *= found >> _TOTAL & (2 << _TOTAL) - 1
        x += found & (1 << _TOTAL) - 1
        low = np.flatnonzero(x < 1 << 16)
        x[low] = x[low] << 16 | words[word[low]]
        word[low] += 1
        found >>= 2 * _TOTAL + 1
        k = np.flatnonzero(found < 0)
        new, k = k[found[k] == _RARE], k[found[k] == _PREDICTED]
        found[new] = rare[spelt[new]]
        spelt[new] += 1
        one, two = _contexts(out[t + 1, k], out[t, k])
        guess = after[own[k], two]
        found[k] = np.where(guess < 0, after[own[k], one], guess)
        out[t + 2, :m] = found
    ids, run, blocks = out[2:].T[np.argsort(order)], 0, []
    for h in heads:
        blocks.append(ids[run : run + -(-h[1] // RUN)].reshape(-1)[: h[1]].astype("<u4"))
        run += -(-h[1] // RUN)
        if zlib.crc32(blocks[-1].tobytes()) != h[2]:
            raise ValueError("a block of ids is damaged")
    return blocks
