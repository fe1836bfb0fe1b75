"""Suffix arrays by linear grouping.

Suffixes are first grouped by their Lyndon prefixes: groups are processed in
descending order, and the previous smaller suffix of each member moves to a
group just above its own.  The final groups then give the order in one pass,
without renaming and recursion.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``symbols`` in ascending order."""
    n = len(symbols)
    members = defaultdict(list)
    for i, s in enumerate(symbols):
        members[s].append(i)
    # A group is named by the first of the places that its members take in the result.
    group, size, first_by_last = [0] * n, {}, [0] * n
    by_start, at = {}, 0
    for s in sorted(members):
        own = members[s]
        by_start[at], size[at] = own, len(own)
        for i in own:
            group[i] = at
        first_by_last[at + len(own) - 1] = at
        at += len(own)
    smaller = [-1] * n
    last = n - 1
    while last >= 0:
        g = first_by_last[last]
        times: Counter[int] = Counter()
        for i in by_start[g]:
            if group[i] == g:
                p = i - 1
                while p >= 0 and group[p] >= g:
                    p = smaller[p]
                smaller[i] = p
                if p >= 0:
                    times[p] += 1
        moved = defaultdict(list)
        for p in sorted(times):
            moved[times[p], group[p]].append(p)
        for k, old in sorted(moved, reverse=True):
            own = moved[k, old]
            end = old + size[old]
            new = end - len(own)
            if new > old:
                size[old] = new - old
                size[new], by_start[new] = len(own), own
                first_by_last[end - 1], first_by_last[new - 1] = new, old
                for p in own:
                    group[p] = new
        last = g - 1
    order, place = [-1] * n, list(range(n))
    done = [False] * n
    for i in range(-1, n):
        p = (order[i] if i >= 0 else n) - 1
        while p >= 0 and not done[p]:
            g = group[p]
            order[place[g]] = p
            place[g] += 1
            done[p] = True
            p = smaller[p]
    return order
