"""How well groupings of the same rows agree, whatever their groups are called."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_matching(shared: np.ndarray) -> int:
    """Most rows that agree when every group is paired with at most one of the other grouping.

    ``shared`` has the rows that each two groups share. Groups are paired one after another,
    each time along the cheapest way to rearrange the pairs made so far.
    """
    size = max(shared.shape)
    cost = np.zeros((size, size), dtype=object)
    cost[: shared.shape[0], : shared.shape[1]] = -shared.astype(object)
    row_price, column_price = [0] * size, [0] * size
    row_of = [-1] * size
    for row in range(size):
        way, least, done = [-1] * size, [None] * size, [False] * size
        current, column = row, -1
        while True:
            step = next_column = None
            for j in range(size):
                if done[j]:
                    continue
                reduced = cost[current, j] - row_price[current] - column_price[j]
                if least[j] is None or reduced < least[j]:
                    least[j], way[j] = reduced, column
                if step is None or least[j] < step:
                    step, next_column = least[j], j
            row_price[row] += step
            for j in range(size):
                if done[j]:
                    row_price[row_of[j]] += step
                    column_price[j] -= step
                elif least[j] is not None:
                    least[j] -= step
            column = next_column
            done[column] = True
            if row_of[column] < 0:
                break
            current = row_of[column]
        while column >= 0:
            before = way[column]
            row_of[column] = row if before < 0 else row_of[before]
            column = before
    return -sum(cost[row_of[j], j] for j in range(size))


def adjusted_rand(shared: np.ndarray) -> float:
    """Share of row pairs on which two groupings agree, corrected for chance: 1 if they are equal."""

    def pairs(sizes) -> int:
        return sum(int(m) * (int(m) - 1) // 2 for m in np.ravel(sizes))

    both, a, b = pairs(shared), pairs(shared.sum(axis=1)), pairs(shared.sum(axis=0))
    every = pairs(shared.sum()) if shared.size else 0
    if not every or 2 * a * b == every * (a + b):
        return 1.0
    expected = a * b / every
    return (both - expected) / ((a + b) / 2 - expected)


def agreements(df: DataFrame, pairs: list[tuple[str, str]]) -> list[tuple[str, str, int, int, float]]:
    """Per pair of grouping columns: both names, rows, best matching and adjusted Rand index.

    One scan counts the rows of every combination of groups; only these counts are fetched, so
    the groupings should have few groups. NULL is a group of its own.
    """
    columns = list(dict.fromkeys(c for pair in pairs for c in pair))
    counts = df.groupBy(*columns).agg(F.count("*").alias("rows")).collect()
    out = []
    for a, b in pairs:
        rows, columns_of = ({v: i for i, v in enumerate(dict.fromkeys(r[c] for r in counts))} for c in (a, b))
        shared = np.zeros((len(rows), len(columns_of)), dtype="int64")
        for r in counts:
            shared[rows[r[a]], columns_of[r[b]]] += r["rows"]
        out.append((a, b, int(shared.sum()), best_matching(shared) if shared.size else 0, float(adjusted_rand(shared))))
    return out
