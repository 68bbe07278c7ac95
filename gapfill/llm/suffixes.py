"""Suffix arrays by linear grouping.

Suffixes are first grouped by their longest Lyndon prefix, then each group's
order is emitted (Baier, 2016). A suffix's Lyndon prefix is its first symbol
followed by the Lyndon prefixes of the suffixes that have it as previous
smaller suffix. So groups are final once all larger ones are done: they are
visited in descending order, and each one moves the previous smaller suffixes
of its members up inside their own groups. No symbol is ever renamed.
"""

from __future__ import annotations


def suffix_array(s: list[int]) -> list[int]:
    """Start positions of the suffixes of ``s`` in ascending order."""
    n = len(s)
    if not n:
        return []
    order = sorted(range(n), key=s.__getitem__)
    place, group, last = [0] * n, [0] * n, [0] * n  # last: of a group, by its first place
    start = 0
    for k, i in enumerate(order):
        if s[i] != s[order[start]]:
            start = k
        place[i], group[i], last[start] = k, start, k

    smaller = [-1] * n  # previous smaller suffix
    top = n - 1
    while top >= 0:
        low = group[order[top]]
        children: dict[int, int] = {}
        for j in sorted(order[low : top + 1]):
            i = j - 1
            while i >= 0 and group[i] >= low:
                i = smaller[i]
            smaller[j] = i
            if i >= 0:
                children[i] = children.get(i, 0) + 1
        by_group: dict[tuple[int, int], list[int]] = {}
        for i, count in children.items():
            by_group.setdefault((group[i], count), []).append(i)
        # Within a group, suffixes with more members of this group as children are larger.
        for (old, _), moved in sorted(by_group.items(), reverse=True):
            to = last[old]
            for i in moved:
                other, at = order[to], place[i]
                order[to], order[at], place[i], place[other] = i, other, to, at
                to -= 1
            new = to + 1
            if new > old:
                last[new], last[old] = last[old], to
                for i in moved:
                    group[i] = new
        top = low - 1

    # A suffix follows its group's earlier ones if what comes after its Lyndon prefix does.
    out, free = [0] * n, list(range(n))
    done = n
    for k in range(-1, n):
        stop = -1 if k < 0 else smaller[done := out[k]]
        i = done - 1
        while i > stop:
            at = group[i]
            out[free[at]] = i
            free[at] += 1
            i = smaller[i]
    return out


def common_prefixes(s: list[int], order: list[int]) -> list[int]:
    """For each suffix in ``order``, the symbols it shares with the one before it (Kasai et al., 2001)."""
    n = len(s)
    rank, out, h = [0] * n, [0] * n, 0
    for k, i in enumerate(order):
        rank[i] = k
    for i in range(n):
        if rank[i]:
            j = order[rank[i] - 1]
            while i + h < n and j + h < n and s[i + h] == s[j + h]:
                h += 1
            out[rank[i]] = h
            h = max(0, h - 1)
        else:
            h = 0
    return out
