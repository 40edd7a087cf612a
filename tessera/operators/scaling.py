"""Min-max scaling fitted on one split and applied to all, or fitted per split.

Fitted state is a small ``(column, min, max)`` table; applying it is a
projection. A zero range scales to 0, values outside the fitted range are not
clipped, and missing values (NULL or NaN) become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.missing import as_double_or_null, quoted


def fit_minmax(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    row = df.agg(
        *[F.min(as_double_or_null(df, c)).alias(f"_mn{i}") for i, c in enumerate(columns)],
        *[F.max(as_double_or_null(df, c)).alias(f"_mx{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (row[f"_mn{i}"], row[f"_mx{i}"]) for i, c in enumerate(columns)}


def minmax_table(spark: SparkSession, fitted: dict[str, tuple]) -> DataFrame:
    return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in fitted.items()], "column_name string, min double, max double")


def scaled_expr(v: Column, lo, hi) -> Column:
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(lo)) / F.lit(hi - lo)


def apply_minmax(df: DataFrame, fitted: dict[str, tuple]) -> DataFrame:
    """Replace each fitted column by its scaled value, keeping column order."""
    out = []
    for c in df.columns:
        if c in fitted:
            out.append(scaled_expr(as_double_or_null(df, c), *fitted[c]).alias(c))
        else:
            out.append(quoted(c))
    return df.select(*out)


def minmax_per_group(df: DataFrame, columns: list[str], group: str) -> DataFrame:
    """Scale each column within each group by that group's own range.

    Meant for a column with few values, such as a split: the driver gets one row of ranges per
    group and scaling is a projection, so rows are never shuffled onto the few groups.
    Rows without a group get NULLs.
    """
    ranges = df.where(quoted(group).isNotNull()).groupBy(group).agg(
        *[F.min(as_double_or_null(df, c)).alias(f"_mn{i}") for i, c in enumerate(columns)],
        *[F.max(as_double_or_null(df, c)).alias(f"_mx{i}") for i, c in enumerate(columns)],
    ).collect()

    def scaled(c: str) -> Column:
        i, v = columns.index(c), as_double_or_null(df, c)
        parts = [F.when(quoted(group) == r[group], scaled_expr(v, r[f"_mn{i}"], r[f"_mx{i}"])) for r in ranges]
        return F.coalesce(*parts, F.lit(None).cast("double"))

    return df.select(*[scaled(c).alias(c) if c in columns else quoted(c) for c in df.columns])
