"""Missing-value tests and column-type selection.

Throughout the library a value is *missing* when it is NULL or, for floating
columns, NaN: NaN would otherwise be counted, poison averages and sort above
every number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.FloatType, T.DoubleType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _field(df: DataFrame, name: str) -> T.StructField:
    for f in df.schema.fields:
        if f.name == name:
            return f
    raise KeyError(f"no column {name!r}")


def quoted(name: str) -> Column:
    """A column by exact name, dots and odd characters included."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_missing(df: DataFrame, name: str) -> Column:
    """True where the column is NULL, or NaN for floating columns."""
    c = quoted(name)
    if isinstance(_field(df, name).dataType, FLOATING):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present(df: DataFrame, name: str) -> Column:
    return ~is_missing(df, name)


def as_double_or_null(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into NULL."""
    c = quoted(name).cast("double")
    if isinstance(_field(df, name).dataType, FLOATING):
        return F.when(~F.isnan(c), c)
    return c


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer, floating and decimal columns in table order (booleans and dates excluded)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def missing_count_expr(df: DataFrame, names: list[str]) -> Column:
    """Per-row number of missing values among ``names`` (an int column)."""
    if not names:
        return F.lit(0)
    terms = [is_missing(df, n).cast("int") for n in names]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total
