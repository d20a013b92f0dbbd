"""Linear-time suffix sorting by Lyndon grouping.

Suffixes are first grouped by the longest Lyndon word that they start with.  The
groups are met in descending order; each member points to the nearest earlier
suffix of a smaller group, and the suffixes pointed at move into groups of their
own just above their old one.  Once all groups stand, one walk over the order
emits the suffixes of each group along the same pointers.  Nothing is renamed or
sorted again.
"""

from __future__ import annotations


def suffix_array(text: list[int]) -> list[int]:
    """Starts of the suffixes of a list of integers in ascending order; a prefix comes before what it begins."""
    n = len(text)
    symbols = sorted(set(text))
    number = {c: k for k, c in enumerate(symbols)}
    group = [number[c] for c in text]
    members: list[list[int]] = [[] for _ in symbols]
    for i, g in enumerate(group):
        members[g].append(i)
    size = [len(m) for m in members]
    below, above = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    smaller = [-1] * n
    done = bytearray(n)

    def lift(chosen: list[int], old: int) -> None:
        """Move some suffixes of a group into a new one just above it; a whole group stays as it is."""
        if size[old] == len(chosen):
            return
        new, top = len(size), above[old]
        size[old] -= len(chosen)
        size.append(len(chosen))
        members.append(chosen)
        for p in chosen:
            group[p] = new
        above[old] = below[top] = new
        above.append(top)
        below.append(old)

    descending = []
    g = len(symbols) - 1
    while g >= 0:
        current = members[g]
        if len(current) != size[g]:
            current = [i for i in current if group[i] == g]
        descending.append(g)
        for i in current:
            done[i] = 1
        pointed: dict[int, int] = {}
        for i in current:
            p = i - 1
            while p >= 0 and done[p]:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        if len(pointed) == 1:
            (p,) = pointed
            lift([p], group[p])
        elif pointed:
            # More pointers mean more repeats of this group's word, hence a larger suffix: those move first.
            parts: dict[tuple[int, int], list[int]] = {}
            for p in sorted(pointed):
                parts.setdefault((-pointed[p], group[p]), []).append(p)
            for count, old in sorted(parts):
                lift(parts[count, old], old)
        g = below[g]

    free, at = [0] * len(size), 0
    for g in reversed(descending):
        free[g] = at
        at += size[g]
    order = [0] * n
    placed = bytearray(n)
    for k in range(-1, n):
        i = (order[k] if k >= 0 else n) - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[free[g]] = i
            free[g] += 1
            placed[i] = 1
            i = smaller[i]
    return order
