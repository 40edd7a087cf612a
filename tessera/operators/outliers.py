"""Interquartile fences: filtering rows inside them and scoring values above them.

Fitting computes exact quartiles (a small action); applying is a projection or
filter with the fences as literals, so it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import clamp_above
from tessera.functions.missing import as_double_or_null, numeric_columns, quoted
from tessera.operators.quantiles import iqr_fences


def fences_frame(spark: SparkSession, fences: dict[str, tuple]) -> DataFrame:
    rows = [(c, u, l) for c, (u, l) in fences.items()]
    return spark.createDataFrame(rows, "column_name string, upper double, lower double")


def inside_fences(df: DataFrame, column: str, m: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly between the fences; missing values and a zero IQR drop all."""
    upper, lower = iqr_fences(df, [column], m)[column]
    if upper is None:
        return df.where(F.lit(False))
    v = as_double_or_null(df, column)
    return df.where((v < F.lit(upper)) & (v > F.lit(lower)))


def upper_outlier_scores(df: DataFrame, k: float = 1.5, columns: list[str] | None = None) -> DataFrame:
    """Append ``<col>_outliers = max(x - upper, 0)`` per numeric column; missing stays NULL."""
    cols = numeric_columns(df) if columns is None else columns
    fences = iqr_fences(df, cols, k)
    scores = [
        clamp_above(as_double_or_null(df, c), fences[c][0]).alias(f"{c}_outliers") for c in cols
    ]
    return df.select(*[quoted(c) for c in df.columns], *scores)
