"""Cutting-stock patterns by column generation.

Given how many items there are of each length class, find patterns (how many
items of each class share one bin) and how often to use each, so that few
bins are used. A linear program over the patterns known so far prices the
classes, a knapsack by dynamic programming finds the most valuable new
pattern, and both repeat until no pattern is worth adding. The work depends
on the number of classes alone, never on the number of items.
"""

from __future__ import annotations

import numpy as np

_EPSILON = 1e-9


def _best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..len(prices) of total size at
    most ``capacity``, any number of each."""
    n = len(prices)
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        top = min(room, n)
        values = best[room - top:room][::-1] + prices[:top]
        k = int(values.argmax())
        if values[k] > best[room - 1] + _EPSILON:
            best[room], choice[room] = values[k], k + 1
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(n, np.int64), capacity
    while room:
        if choice[room]:
            pattern[choice[room] - 1] += 1
            room -= choice[room]
        else:
            room -= 1
    return float(best[capacity]), pattern


def _relaxed(demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Solve the linear program: patterns (as columns) and their real-valued
    uses. ``demand`` is positive for every class."""
    sizes = np.arange(1, len(demand) + 1)
    basis = np.diag((capacity // sizes).astype(float))
    uses = demand / np.diag(basis)
    used = demand > 0
    for _ in range(40 * len(demand)):  # any basis is a usable answer
        prices = np.linalg.solve(basis.T, np.ones(len(demand)))
        value, pattern = _best_pattern(np.where(used, prices, 0), capacity)
        if value <= 1 + 1e-6:
            break
        step = np.linalg.solve(basis, pattern.astype(float))
        ratios = np.where(step > _EPSILON, uses / np.where(step > _EPSILON, step, 1), np.inf)
        leaves = int(ratios.argmin())
        entering = ratios[leaves]
        uses = np.maximum(uses - entering * step, 0)
        basis[:, leaves], uses[leaves] = pattern, entering
    return basis.round().astype(np.int64), uses


def patterns(demand: list[int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Bins for ``demand[c - 1]`` items of each size ``c``: pairs of how often
    a pattern is used and its items (size: number). Together the patterns
    hold every item exactly once."""
    wanted = np.array(demand, np.int64)
    out: list[tuple[int, dict[int, int]]] = []
    if wanted.any():
        columns, uses = _relaxed(wanted.astype(float), capacity)
        whole = np.floor(uses + 1e-7).astype(np.int64)
        for k in np.flatnonzero(whole):
            column = columns[:, k]
            held = np.flatnonzero(column)
            if not len(held):
                continue
            times = min(int(whole[k]), int((wanted[held] // column[held]).min()))
            if times:
                wanted = wanted - times * column
                out.append((times, {int(c) + 1: int(column[c]) for c in held}))
    # What rounding leaves is less than one use of each pattern: fill bins
    # with the largest items that still fit.
    while wanted.any():
        room, pattern = capacity, {}
        while room and (fits := np.flatnonzero(wanted[:room])).size:
            size = int(fits[-1]) + 1
            number = min(int(wanted[size - 1]), room // size)
            pattern[size] = number
            wanted[size - 1] -= number
            room -= number * size
        times = min(int((wanted[s - 1] // n)) for s, n in pattern.items()) + 1
        for s, n in pattern.items():
            wanted[s - 1] -= (times - 1) * n
        out.append((times, pattern))
    return out
