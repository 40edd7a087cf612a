"""Profiling: shapes, schemas, missing values, zeros, frequencies and summary statistics.

Each profile is one wide aggregate over the table, reshaped into long form with
``inline``; only the per-row null profile stays a full-size distributed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tessera.functions.missing import (
    as_double_or_null,
    is_missing,
    is_present,
    missing_count_expr,
    numeric_columns,
    quoted,
    string_columns,
)
from tessera.operators.quantiles import exact_quantiles


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, rows, columns)`` for every named table, in one job."""
    parts = [
        df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_info(df: DataFrame) -> DataFrame:
    """``(position, column_name, data_type, non_missing)`` per column."""
    items = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count_if(is_present(df, f.name)).alias("non_missing"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(F.array(*items).alias("a")).select(F.inline("a"))


def nulls_by_column(df: DataFrame) -> DataFrame:
    """``(column_name, num_rows_missing, percent_rows_missing)``; an empty table gives NULL percentages."""
    items = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(is_missing(df, c)).alias("num_rows_missing"))
        for c in df.columns
    ]
    agg = df.agg(F.count("*").alias("rows"), F.array(*items).alias("a"))
    return agg.select("rows", F.inline("a")).select(
        "column_name",
        "num_rows_missing",
        F.try_divide(F.col("num_rows_missing") * 100.0, F.col("rows")).alias("percent_rows_missing"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """The column null profile under report-style headings."""
    return nulls_by_column(df).select(
        F.col("column_name").alias("Attribute"),
        F.col("num_rows_missing").alias("Missing Count"),
        F.col("percent_rows_missing").alias("Missing Percentage"),
    )


def nulls_by_row(df: DataFrame, id_col: str) -> DataFrame:
    """Per row: id, missing count among the other columns and its percentage, worst first."""
    others = [c for c in df.columns if c != id_col]
    n = missing_count_expr(df, others)
    return df.select(
        quoted(id_col).alias(id_col),
        n.cast("int").alias("num_cols_missing"),
        (n * 100.0 / F.lit(len(others))).alias("percent_cols_missing"),
    ).orderBy(F.desc("num_cols_missing"), F.asc(id_col))


def sparsest_rows(df: DataFrame, id_col: str, n: int = 100) -> DataFrame:
    """The first ``n`` rows by missing count (desc) then id, with their rank.

    A top-n: each partition keeps its own best ``n`` before one small merge.
    """
    others = [c for c in df.columns if c != id_col]
    top = (
        df.select(quoted(id_col).alias(id_col), missing_count_expr(df, others).cast("int").alias("num_cols_missing"))
        .orderBy(F.desc("num_cols_missing"), F.asc(id_col))
        .limit(n)
    )
    rows = top.collect()
    spark = df.sparkSession
    ranked = [(i + 1, r[id_col], r["num_cols_missing"]) for i, r in enumerate(rows)]
    return spark.createDataFrame(ranked, f"rank int, {id_col} bigint, num_cols_missing int")


def zero_value_audit(df: DataFrame) -> DataFrame:
    """Per numeric column: values equal to zero (-0.0 included) and their share of all rows."""
    cols = numeric_columns(df)
    items = [
        F.struct(F.lit(c).alias("column_name"), F.count_if(quoted(c) == 0).alias("zero_rows")) for c in cols
    ]
    agg = df.agg(F.count("*").alias("rows"), F.array(*items).alias("a"))
    return agg.select("rows", F.inline("a")).select(
        "column_name", "zero_rows", F.try_divide(F.col("zero_rows") * 100.0, F.col("rows")).alias("zero_percent")
    )


def value_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, value, rows)`` for every non-null value of the string columns.

    Unpivoted once, then counted with map-side partial aggregation, so hot
    values are combined before the shuffle.
    """
    cols = string_columns(df) if columns is None else columns
    items = [F.struct(F.lit(c).alias("column_name"), quoted(c).alias("value")) for c in cols]
    long = df.select(F.inline(F.array(*items))).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: count, mean, sample std, min and max of non-missing values, in one pass."""
    items = []
    for c in columns:
        v = as_double_or_null(df, c)
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*items).alias("a")).select(F.inline("a"))


def column_summary(df: DataFrame) -> list[Row]:
    """Per column: type, rows, missing rows and, of numeric ones, mean, std, min and max, in one pass."""
    numeric, items = set(numeric_columns(df)), []
    for f in df.schema.fields:
        v = as_double_or_null(df, f.name) if f.name in numeric else F.lit(None).cast("double")
        items.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.lit(f.name in numeric).alias("is_numeric"),
                F.count("*").alias("num_rows"),
                F.count_if(is_missing(df, f.name)).alias("missing"),
                F.avg(v).alias("mean"),
                F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            )
        )
    return df.agg(F.array(*items).alias("columns")).first()["columns"]


def describe(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """count, mean, std, min, exact quartiles and max per numeric column."""
    spark = df.sparkSession
    cols = numeric_columns(df) if columns is None else columns
    mom = moments(df, cols)
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    wide = q.pivot_table(index="column_name", columns="p", values="value", aggfunc="first", dropna=False)
    rows = []
    for c in cols:
        vals = [wide.loc[c, p] if c in wide.index and p in wide.columns else None for p in (0.25, 0.5, 0.75)]
        rows.append((c, *[None if v is None or v != v else float(v) for v in vals]))
    qdf = spark.createDataFrame(rows, "column_name string, q25 double, q50 double, q75 double")
    order = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    return (
        mom.join(F.broadcast(qdf), "column_name").join(F.broadcast(order), "column_name")
        .orderBy("_pos")
        .select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")
    )


def fence_audit(df: DataFrame, fences: dict[str, tuple]) -> DataFrame:
    """Per numeric column: missing rows, zeros, upper fence, rows above it and the largest excess."""
    items = []
    for c, (upper, _lower) in fences.items():
        v = as_double_or_null(df, c)
        up = F.lit(upper).cast("double")
        above = v > up
        items.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count_if(is_missing(df, c)).alias("rows_missing"),
                F.count_if(quoted(c) == 0).alias("zero_rows"),
                up.alias("upper"),
                F.coalesce(F.count_if(above), F.lit(0)).alias("rows_above"),
                F.when(up.isNotNull(), F.coalesce(F.max(F.when(above, v - up)), F.lit(0.0))).alias("max_excess"),
            )
        )
    return df.agg(F.array(*items).alias("a")).select(F.inline("a"))
