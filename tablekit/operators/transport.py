"""The cheapest way to move units from places with too many to places with too few."""

from __future__ import annotations

import numpy as np

UNREACHED = np.iinfo(np.int64).max // 4


def cheapest_moves(cost: np.ndarray, supply: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """How many units go from each row to each column, at the least total cost.

    ``cost`` holds whole numbers of at least 0 for moving one unit, ``supply`` what
    each row has and ``demand`` what each column takes. As many units move as the
    smaller of both totals. Rows are served one by one along shortest paths that may
    redirect earlier moves; prices on rows and columns keep every step's cost at 0 or
    more, so a search stops at the first column with room. The result is exact.
    """
    if supply.sum() > demand.sum():
        return cheapest_moves(cost.T, demand, supply).T
    left, room = supply.copy(), demand.copy()
    moved = np.zeros(cost.shape, np.int64)
    row_price, column_price = (np.zeros(n, np.int64) for n in cost.shape)
    for start in np.flatnonzero(left):
        while left[start]:
            reach, from_row = np.full(len(room), UNREACHED), np.zeros(len(room), np.int64)
            passed = np.zeros(len(room), bool)
            row_reach, from_column = {start: 0}, {}
            rows, so_far = np.array([start]), 0
            while True:
                if len(rows):
                    offers = so_far + cost[rows] - row_price[rows, None] - column_price
                    best = offers.argmin(axis=0)
                    offers = offers[best, np.arange(len(room))]
                    closer = ~passed & (offers < reach)
                    reach[closer], from_row[closer] = offers[closer], rows[best[closer]]
                column = int(np.where(passed, UNREACHED, reach).argmin())
                so_far = reach[column]
                if room[column]:
                    break
                passed[column] = True
                rows = np.array([r for r in np.flatnonzero(moved[:, column]) if r not in row_reach], np.int64)
                for row in rows:
                    row_reach[row], from_column[row] = so_far, column
            for row, cost_there in row_reach.items():
                row_price[row] += so_far - cost_there
            column_price[passed] -= so_far - reach[passed]

            units, steps = min(left[start], room[column]), []
            end = column
            while True:
                row = from_row[end]
                steps.append((row, end, 1))
                if row == start:
                    break
                end = from_column[row]
                steps.append((row, end, -1))
                units = min(units, moved[row, end])
            for row, end, sign in steps:
                moved[row, end] += sign * units
            left[start] -= units
            room[column] -= units
    return moved
