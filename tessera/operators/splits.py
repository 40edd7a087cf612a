"""Repeatable train / validate / test splits of exact sizes, and exact-size samples.

Every row gets a 64-bit hash of ``(seed, key)``. A split is a contiguous range
of rows in ``(hash, key)`` order, so assignment is a pure projection against
two boundary rows: the same input and seed give the same split on any
partitioning, retried tasks recompute the same labels, and no window or single
task ever sees the whole table. The boundary rows are found exactly with
:func:`tessera.operators.ranks.select_ranks`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import seeded_hash
from tessera.functions.missing import quoted
from tessera.operators.ranks import group_stats, select_ranks

HASH = "_split_hash"


def holdout_sizes(n: int, test_size: float, validate_size: float) -> tuple[int, int]:
    """Test takes ceil(test_size n), validate ceil(validate_size (n - test)) of the rest."""
    test = math.ceil(test_size * n)
    validate = math.ceil(validate_size * (n - test))
    return test, validate


def keep_sizes(n: int, keep: float, keep_again: float) -> tuple[int, int]:
    """Keep floor(keep n) rows; of those m, keep floor(keep_again m); the rest are validate."""
    m = math.floor(keep * n)
    validate = m - math.floor(keep_again * m)
    return n - m, validate


def _less(cols: list[Column], values: tuple) -> Column:
    """Lexicographic ``cols < values``."""
    head, *rest = cols
    v = F.lit(values[0])
    if not rest:
        return head < v
    return (head < v) | ((head == v) & _less(rest, values[1:]))


def assign_splits(df: DataFrame, key_cols: list[str], seed: int, sizes, labels=("test", "validate", "train"),
                  column: str = "split") -> DataFrame:
    """Add ``column`` with the first ``sizes(n)[0]`` rows in hash order labelled test, the
    next ``sizes(n)[1]`` validate and the rest train. Keys must identify rows."""
    hashed = df.withColumn(HASH, seeded_hash(seed, *[quoted(k) for k in key_cols]))
    order = [HASH, *key_cols]
    data = hashed.select(F.col(HASH).cast("double").alias("_v"), *[quoted(c).alias(c) for c in order])
    stats = group_stats(data, [], "_v")
    n = int(stats["n"][0])
    first, second = sizes(n)
    cuts = [first, first + second]
    inside = [c for c in cuts if 0 < c < n]
    found = select_ranks(data, [], "_v", stats, [((), c) for c in inside], tie_cols=tuple(order)) if inside else {}
    order_cols = [F.col(c) for c in order]

    def before(c: int) -> Column:
        if c <= 0:
            return F.lit(False)
        if c >= n:
            return F.lit(True)
        return _less(order_cols, found[((), c)][1:])

    label = F.when(before(cuts[0]), labels[0]).when(before(cuts[1]), labels[1]).otherwise(labels[2])
    return hashed.withColumn(column, label).drop(HASH)


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """``min(n, rows)`` distinct rows without replacement, equally likely, repeatable.

    The sample is the first ``n`` rows in seeded-hash order: the exact boundary row is found
    and the rest is a filter, so no task holds the sample.
    """
    h = seeded_hash(f"sample:{seed}", *[quoted(k) for k in key_cols])
    if n <= 0:
        return df.where(F.lit(False))
    hashed = df.withColumn(HASH, h)
    order = [HASH, *key_cols]
    data = hashed.select(F.col(HASH).cast("double").alias("_v"), *[quoted(c).alias(c) for c in order])
    stats = group_stats(data, [], "_v")
    rows = int(stats["n"][0])
    if n >= rows:
        return df
    boundary = select_ranks(data, [], "_v", stats, [((), n)], tie_cols=tuple(order))[((), n)][1:]
    return hashed.where(_less([F.col(c) for c in order], boundary)).drop(HASH)
