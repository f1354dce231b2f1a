"""Suffix arrays by linear grouping."""

from __future__ import annotations


def suffix_array(x: list[int]) -> list[int]:
    """Start places of all suffixes of ``x`` in ascending order.

    First, suffixes are grouped by their Lyndon prefix (Baier, 2016). Groups are
    visited from the highest down. Each member of a visited group is the next
    piece of the nearest suffix before it that lies in a lower group; suffixes
    that get equal numbers of pieces leave their group for a new one above it.
    Then every suffix is its prefix followed by a smaller suffix, so one pass over
    the suffixes in ascending order fills each group in its final order.
    """
    n = len(x)
    if not n:
        return []
    members: dict[int, list[int]] = {}
    for i, c in enumerate(x):
        members.setdefault(c, []).append(i)
    groups = [members[c] for c in sorted(members)]
    below = list(range(-1, len(groups) - 1))  # next lower group
    above = [g + 1 for g in range(len(groups))]
    of = [0] * n
    for g, m in enumerate(groups):
        for i in m:
            of[i] = g
    length = [1] * n
    smaller = list(range(-1, n - 1))  # nearest suffix before in a group not visited
    done = bytearray(n + 1)
    g = top = len(groups) - 1
    above[top] = -1
    while g >= 0:
        own = [i for i in groups[g] if of[i] == g]
        groups[g] = own
        for i in own:
            done[i] = 1
        pieces: dict[int, int] = {}
        for i in own:
            p = smaller[i]
            while p >= 0 and done[p]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pieces[p] = pieces.get(p, 0) + 1
        if pieces:
            step = length[own[0]]
            moving = list(pieces)
            taken = 0
            while moving:
                taken += 1
                fresh: dict[int, int] = {}
                for p in moving:
                    old = of[p]
                    new = fresh.get(old)
                    if new is None:
                        new = fresh[old] = len(groups)
                        groups.append([])
                        up = above[old]
                        below.append(old)
                        above.append(up)
                        above[old] = new
                        below[up] = new
                    groups[new].append(p)
                    of[p] = new
                    length[p] += step
                moving = [p for p in moving if pieces[p] > taken]
        g = below[g]

    slot, at, g = [0] * len(groups), 0, 0
    while g >= 0:
        slot[g] = at
        at += sum(1 for i in groups[g] if of[i] == g)
        g = above[g]
    first, following = [-1] * (n + 1), [-1] * n  # suffixes by the one after their prefix
    for i in range(n):
        after = i + length[i]
        following[i], first[after] = first[after], i
    order = [0] * n
    for k in range(-1, n):
        i = first[order[k] if k >= 0 else n]
        while i >= 0:
            order[slot[of[i]]] = i
            slot[of[i]] += 1
            i = following[i]
    return order
