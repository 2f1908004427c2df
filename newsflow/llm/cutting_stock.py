"""Which item lengths to put together so that few containers hold all items.

This is the cutting-stock problem: a *pattern* says how many items of each
length share one container, and a linear program decides how often each pattern
is used.  There are far too many patterns to list, so they are generated as
needed: the program's prices say what an item of each length is worth, a
knapsack finds the pattern worth most, and if that is worth more than the one
container it costs, it joins the program.

Only the histogram of lengths is needed.  Its size is the number of different
lengths, so the work here does not grow with the number of items.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Stop when no pattern could improve the plan by more than this share.
GAP = 1e-4


class Pattern(NamedTuple):
    times: int
    items: dict[int, int]  # length -> items of that length in each container


def best_pattern(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable content of one container, by dynamic programming over its capacity."""
    value = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(lengths, room, side="right")
        value[room] = value[room - 1]
        if fitting:
            worth = prices[:fitting] + value[room - lengths[:fitting]]
            item = int(worth.argmax())
            if worth[item] > value[room]:
                value[room], chosen[room] = worth[item], item
    counts, room = np.zeros(len(lengths)), capacity
    while room > 0:
        if chosen[room] < 0:
            room -= 1
        else:
            counts[chosen[room]] += 1
            room -= lengths[chosen[room]]
    return float(value[capacity]), counts


def relaxed_plan(lengths: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, fractions allowed.

    A simplex method that keeps the inverse of its basis.  It begins with one
    pattern per length, that holds as many such items as fit.
    """
    fit = capacity // lengths
    patterns, inverse = np.diag(fit.astype(float)), np.diag(1.0 / fit)
    times = wanted / fit
    for _ in range(40 * len(lengths)):
        value, pattern = best_pattern(inverse.sum(0), lengths, capacity)
        if value <= 1 + GAP:
            break
        change = inverse @ pattern
        rising = change > 1e-9
        steps = np.full(len(lengths), np.inf)
        steps[rising] = times[rising] / change[rising]
        out = int(steps.argmin())
        times = np.maximum(times - steps[out] * change, 0)
        times[out] = steps[out]
        patterns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return patterns, times


def packing_plan(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that together hold exactly the items of ``histogram`` (length -> number of items).

    The fractional plan is rounded down; the few items left over (fewer than
    one container for each length) go, largest first, to the first container
    with room.
    """
    lengths = np.array(sorted(length for length, n in histogram.items() if n > 0), dtype=np.int64)
    if not len(lengths):
        return []
    wanted = np.array([histogram[length] for length in lengths.tolist()], dtype=np.int64)
    patterns, times = relaxed_plan(lengths, wanted.astype(float), capacity)
    left, plan = wanted.copy(), []
    for column, share in zip(patterns.T.astype(np.int64), times):
        held = column > 0
        whole = min(int(share + 1e-6), *(left[held] // column[held]).tolist()) if held.any() else 0
        if whole > 0:
            left -= whole * column
            plan.append(Pattern(whole, {int(n): int(c) for n, c in zip(lengths[held], column[held])}))
    rest: list[tuple[int, dict[int, int]]] = []
    for length, count in zip(lengths[::-1].tolist(), left[::-1].tolist()):
        for _ in range(count):
            at = next((i for i, (room, _) in enumerate(rest) if room >= length), None)
            if at is None:
                at = len(rest)
                rest.append((capacity, {}))
            room, items = rest[at]
            items[length] = items.get(length, 0) + 1
            rest[at] = (room - length, items)
    return plan + [Pattern(1, items) for _, items in rest]
