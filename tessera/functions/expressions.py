"""Scalar column expressions: recoding, labels, clamps and seeded random attributes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform

# County names of the three FIPS county codes in the property records.
COUNTY_NAMES = {6037: "LA", 6059: "Orange", 6111: "Ventura"}


def recode(col: Column, mapping: Mapping) -> Column:
    """Map codes to labels; NULL or an unmapped code gives NULL."""
    out = None
    for code, label in mapping.items():
        out = F.when(col == F.lit(code), F.lit(label)) if out is None else out.when(col == F.lit(code), F.lit(label))
    return out if out is not None else F.lit(None)


def label_prefix(col: Column, prefix: str = "cluster_") -> Column:
    """Text label such as ``cluster_3``."""
    return F.concat(F.lit(prefix), col.cast("string"))


def clamp_above(col: Column, upper: float | None) -> Column:
    """max(x - upper, 0), keeping NULL for a missing x or unknown upper."""
    if upper is None:
        return F.lit(None).cast("double")
    return F.when(col.isNotNull(), F.greatest(col.cast("double") - F.lit(float(upper)), F.lit(0.0)))


def python_round_half_even(x: float) -> int:
    """Half-to-even rounding of a threshold (2.5 gives 2, 4.5 gives 4)."""
    return int(round(x))


def random_category(seed: int, salt: str, key: Column, values: Sequence[str],
                    weights: Sequence[float] | None = None) -> Column:
    """A categorical value per key drawn with the given weights (uniform if none)."""
    if weights is None:
        weights = [1.0 / len(values)] * len(values)
    total = float(sum(weights))
    u = uniform(seed, salt, key)
    acc = 0.0
    out = None
    for v, w in zip(values[:-1], weights[:-1]):
        acc += w / total
        out = F.when(u < F.lit(acc), F.lit(v)) if out is None else out.when(u < F.lit(acc), F.lit(v))
    last = F.lit(values[-1])
    return last if out is None else out.otherwise(last)


def random_int(seed: int, salt: str, key: Column, low: int, high: int) -> Column:
    """A whole number in [low, high) per key, equally likely."""
    u = uniform(seed, salt, key)
    return (F.lit(low) + F.floor(u * F.lit(high - low))).cast("int")
