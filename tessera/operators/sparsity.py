"""Pruning sparse columns and rows.

Thresholds follow Python's ``round`` (half to even): 5 rows at 0.5 need 2
values, 6 columns at 0.75 need 4. Column pruning needs one counting action;
row pruning is a filter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.expressions import python_round_half_even
from tessera.functions.missing import is_present, missing_count_expr, quoted


@dataclass(frozen=True)
class ColumnPruning:
    rows: int
    threshold: int
    non_missing: dict[str, int]
    kept: list[str]


def fit_column_pruning(df: DataFrame, proportion: float, exempt: list[str] = ()) -> ColumnPruning:
    """Count non-missing values per column; keep those with at least round(p n)."""
    cols = [c for c in df.columns if c not in set(exempt)]
    row = df.agg(F.count("*").alias("_n"), *[F.count_if(is_present(df, c)).alias(f"_c{i}") for i, c in enumerate(cols)]).first()
    n = int(row["_n"])
    threshold = python_round_half_even(proportion * n)
    counts = {c: int(row[f"_c{i}"]) for i, c in enumerate(cols)}
    kept = [c for c in df.columns if c in set(exempt) or counts[c] >= threshold]
    return ColumnPruning(n, threshold, counts, kept)


def drop_sparse_columns(df: DataFrame, proportion: float = 0.5, exempt: list[str] = ()) -> DataFrame:
    """Keep columns with at least round(proportion * rows) non-missing values, in table order."""
    fit = fit_column_pruning(df, proportion, exempt)
    return df.select(*[quoted(c) for c in fit.kept])


def row_threshold(columns: int, proportion: float) -> int:
    return python_round_half_even(proportion * columns)


def drop_sparse_rows(df: DataFrame, proportion: float = 0.75, exempt: list[str] = ()) -> DataFrame:
    """Keep rows with at least round(proportion * columns) non-missing values."""
    cols = [c for c in df.columns if c not in set(exempt)]
    need = row_threshold(len(cols), proportion)
    present = F.lit(len(cols)) - missing_count_expr(df, cols)
    return df.where(present >= F.lit(need))


def handle_missing(df: DataFrame, prop_required_column: float = 0.5, prop_required_row: float = 0.75,
                   exempt: list[str] = ()) -> DataFrame:
    """Prune sparse columns, then sparse rows over the surviving columns."""
    return drop_sparse_rows(drop_sparse_columns(df, prop_required_column, exempt), prop_required_row, exempt)
