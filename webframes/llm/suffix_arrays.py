"""Suffix arrays by linear grouping.

First the suffixes are grouped by their Lyndon prefixes.  Groups are processed
from the highest to the lowest: each suffix of a group points to the nearest
one before it that stands in a lower group, and suffixes that are pointed to
rise above their own group, the more pointers the higher.  Then the groups'
orders are emitted in one sweep from the smallest suffix on.  Nothing is
renamed or sorted again at a higher level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence


def _lyndon_groups(symbols: Sequence[int]) -> tuple[list[int], list[int], list[int]]:
    """Group of each suffix, its previous smaller suffix (-1: none), and the
    groups in ascending order."""
    members: list[list[int]] = []
    places: dict[int, int] = {}
    group = []
    for i, symbol in enumerate(symbols):
        if symbol not in places:
            places[symbol] = len(members)
            members.append([])
        group.append(places[symbol])
        members[places[symbol]].append(i)
    ascending = [places[symbol] for symbol in sorted(places)]
    below, above = [-1] * len(members), [-1] * len(members)
    for low, high in zip(ascending, ascending[1:]):
        below[high], above[low] = low, high
    smaller = [-1] * len(group)
    # Nearest suffix at or before each position that has not been processed, by pointers that are shortened as they are followed.
    waiting = list(range(len(group)))
    top = ascending[-1] if ascending else -1
    current = top
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        for i in own:
            waiting[i] = i - 1
        pointed: dict[int, int] = {}
        for i in own:
            at = i - 1
            while at >= 0 and waiting[at] != at:
                onward = waiting[at]
                if onward >= 0:
                    waiting[at] = waiting[onward]
                at = onward
            waiting[i] = smaller[i] = at
            if at >= 0:
                pointed[at] = pointed.get(at, 0) + 1
        risen: dict[tuple[int, int], list[int]] = {}
        for i, pointers in pointed.items():
            risen.setdefault((pointers, group[i]), []).append(i)
        for pointers, old in sorted(risen, reverse=True) if len(risen) > 1 else risen:
            new, moved = len(members), risen[pointers, old]
            members.append(moved)
            for i in moved:
                group[i] = new
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
        members[current] = own
        current = below[current]
    order = []
    while top >= 0:
        order.append(top)
        top = below[top]
    return group, smaller, order[::-1]


def suffix_array(symbols: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``symbols`` in lexicographic order;
    a suffix comes after its own prefixes."""
    group, smaller, order = _lyndon_groups(symbols)
    sizes = Counter(group)
    free, start = {}, 0
    for g in order:
        free[g] = start
        start += sizes[g]
    found, placed = [-1] * len(group), [False] * len(group)
    at = len(group) - 1
    for rank in range(-1, len(group)):
        if rank >= 0:
            at = found[rank] - 1
        while at >= 0 and not placed[at]:
            placed[at] = True
            found[free[group[at]]] = at
            free[group[at]] += 1
            at = smaller[at]
    return found
