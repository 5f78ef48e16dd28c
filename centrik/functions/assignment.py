"""Optimal one-to-one pairing of two small sets."""

from __future__ import annotations

import numpy as np


def best_pairs(gain: np.ndarray) -> list[tuple[int, int]]:
    """Pairs (row, column) of the largest summed gain; no row or column is used
    twice and the larger side keeps some alone.

    Rows are added one by one, each along the shortest path of exchanges that
    keeps the pairing optimal (the Hungarian method), so a table of n by n takes
    about n**3 steps.
    """
    if gain.shape[0] > gain.shape[1]:
        return sorted((row, column) for column, row in best_pairs(gain.T))
    cost = gain.max(initial=0) - gain.astype(np.float64)
    rows, columns = cost.shape
    row_price, column_price = np.zeros(rows), np.zeros(columns)
    owner = np.full(columns, -1)
    for new in range(rows):
        length, came_from = np.full(columns, np.inf), np.full(columns, -1)
        done = np.zeros(columns, dtype=bool)
        row, column, so_far = new, -1, 0.0
        while True:
            through = so_far + cost[row] - row_price[row] - column_price
            shorter = ~done & (through < length)
            length[shorter], came_from[shorter] = through[shorter], column
            column = int(np.argmin(np.where(done, np.inf, length)))
            so_far, done[column] = length[column], True
            if owner[column] < 0:
                break
            row = owner[column]
        row_price[new] += so_far
        passed = done & (owner >= 0)
        row_price[owner[passed]] += so_far - length[passed]
        column_price[done] -= so_far - length[done]
        while column >= 0:
            before = came_from[column]
            owner[column] = owner[before] if before >= 0 else new
            column = before
    return sorted((int(row), column) for column, row in enumerate(owner) if row >= 0)
