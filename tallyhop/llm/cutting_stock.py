"""Cutting-stock plans by column generation, for a histogram of item sizes."""

from __future__ import annotations

import numpy as np


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the most valuable multiset of sizes 1..capacity that fits."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=int)
    for room in range(1, capacity + 1):
        totals = values[:room] + best[room - 1 :: -1][:room]
        top = int(np.argmax(totals))
        best[room], choice[room] = totals[top], top + 1
        if best[room - 1] >= best[room]:
            best[room], choice[room] = best[room - 1], 0
    pattern, room = np.zeros(capacity, dtype=int), capacity
    while room:
        if choice[room]:
            pattern[choice[room] - 1] += 1
        room -= choice[room] or 1
    return best[capacity], pattern


def plan(demand: np.ndarray, tolerance: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that every item is packed.

    ``demand[i]`` items have size ``i + 1``; bins hold ``len(demand)``. The
    linear program over patterns starts with one pattern per size and takes in
    the pattern that the knapsack prices best, until the bound shows that no
    plan needs fewer bins by more than ``tolerance``. Its solution is rounded
    down, and what remains (less than one bin per size) is packed first-fit by
    decreasing size.
    """
    capacity = len(demand)
    sizes = np.arange(1, capacity + 1)
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / (capacity // sizes))
    amounts = inverse @ demand
    for _ in range(40 * capacity):
        prices = inverse.sum(axis=0)
        worth, pattern = _best_pattern(np.maximum(prices, 0), capacity)
        if worth <= 1 + tolerance:
            break
        entering = inverse @ pattern
        ratios = np.where(entering > 1e-9, amounts / np.where(entering > 1e-9, entering, 1), np.inf)
        leaving = int(np.argmin(ratios))
        amounts = np.maximum(amounts - ratios[leaving] * entering, 0)
        amounts[leaving] = ratios[leaving]
        basis[:, leaving] = pattern
        row = inverse[leaving] / entering[leaving]
        inverse -= np.outer(entering, row)
        inverse[leaving] = row
    rest, plans = demand.astype(int), []
    for column in np.argsort(-amounts):
        pattern = basis[:, column].astype(int)
        used = pattern > 0
        times = min(int(amounts[column] + 1e-6), int((rest[used] // pattern[used]).min()))
        if times:
            plans.append((pattern, times))
            rest = rest - times * pattern
    rooms, bins = np.empty(0, dtype=int), []
    for size in np.repeat(sizes, rest)[::-1]:
        fits = np.flatnonzero(rooms >= size)
        if len(fits):
            at = fits[0]
        else:
            at, rooms = len(bins), np.append(rooms, capacity)
            bins.append(np.zeros(capacity, dtype=int))
        bins[at][size - 1] += 1
        rooms[at] -= size
    return plans + [(pattern, 1) for pattern in bins]
