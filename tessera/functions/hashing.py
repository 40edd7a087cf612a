"""Seeded, partition-independent pseudo-random values derived from row keys.

A value computed from ``(seed, key)`` is the same on every run, every executor
and every partitioning, so splits, samples and synthetic attributes are
repeatable and survive task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def seeded_hash(seed: int | str, *cols: Column | str) -> Column:
    """64-bit xxhash of the seed text followed by the given columns."""
    return F.xxhash64(F.lit(str(seed)), *cols)


def uniform(seed: int | str, salt: str, *cols: Column | str) -> Column:
    """A double in [0, 1) per key, independent across salts."""
    h = F.xxhash64(F.lit(f"{seed}:{salt}"), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def md5_prefix_rank(prefix: str, col: Column | str) -> Column:
    """Integer value of the first 15 hex digits of md5(prefix || col), a 60-bit number.

    Used for reproducible starting points that plain SQL engines can recompute.
    """
    c = F.col(col) if isinstance(col, str) else col
    digest = F.md5(F.concat(F.lit(prefix), c.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
