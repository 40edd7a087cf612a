"""Small text helpers for the DuckDB reference SQL that states what some jobs return.

The reference SQL is an independent statement of a job's result, used by the
tests to check the Spark plans; it is never used to run the jobs.
"""

from __future__ import annotations

from pyspark.sql import types as T


def ident(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def missing(name: str, dtype: T.DataType) -> str:
    c = ident(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return f"({c} IS NULL OR isnan({c}))"
    return f"({c} IS NULL)"


def value(name: str, dtype: T.DataType) -> str:
    """The column as DOUBLE with NaN as NULL."""
    c = ident(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"
    return f"CAST({c} AS DOUBLE)"


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
