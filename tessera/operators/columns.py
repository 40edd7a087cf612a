"""Column-level operators: dropping, renaming, normalising and classifying columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.missing import FLOATING, INTEGRAL, is_missing, quoted


def remove_columns(df: DataFrame, names: list[str] | str) -> DataFrame:
    """Drop columns by exact name; an unknown name is an error (Spark would ignore it)."""
    names = [names] if isinstance(names, str) else list(names)
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"no such columns: {unknown}")
    return df.select(*[quoted(c) for c in df.columns if c not in set(names)])


def _check_unique(names: list[str]) -> None:
    seen = {}
    for n in names:
        low = n.lower()
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {n!r} collide")
        seen[low] = n


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """The i-th column takes the i-th name; extra columns keep theirs, extra names are ignored."""
    new = list(names[: len(df.columns)]) + df.columns[len(names):]
    _check_unique(new)
    return df.select(*[quoted(old).alias(n) for old, n in zip(df.columns, new)])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case every name and turn dots into underscores; collisions are errors."""
    new = [c.lower().replace(".", "_") for c in df.columns]
    _check_unique(new)
    return df.select(*[quoted(old).alias(n) for old, n in zip(df.columns, new)])


def column_kind(dtype: T.DataType) -> str | None:
    """'object' for text, 'numeric' for integer and floating types, else None."""
    if isinstance(dtype, T.StringType):
        return "object"
    if isinstance(dtype, INTEGRAL + FLOATING):
        return "numeric"
    return None


def column_kinds(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: ``column_name`` and ``kind``."""
    rows = [(f.name, column_kind(f.dataType)) for f in df.schema.fields]
    return spark.createDataFrame(rows, "column_name string, kind string")


def distinct_value_counts(df: DataFrame) -> DataFrame:
    """Per column: distinct non-missing values plus one if any value is missing.

    Values are unpivoted as text next to their column's position, and repeats are removed
    before the shuffle; -0.0 and 0.0 are one value.
    """
    items = []
    for i, f in enumerate(df.schema.fields):
        c = quoted(f.name)
        if isinstance(f.dataType, FLOATING):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        value = F.when(~is_missing(df, f.name), c.cast("string"))
        items.append(F.struct(F.lit(i).alias("position"), value.alias("value")))
    values = df.select(F.inline(F.array(*items))).distinct()
    counts = values.groupBy("position").agg(
        F.count("*").alias("distinct_values"), F.bool_or(F.col("value").isNull()).alias("has_missing")
    )
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "position int, column_name string")
    return names.join(counts, "position", "left").select(
        "column_name",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        F.coalesce("has_missing", F.lit(False)).alias("has_missing"),
    )


def classify_columns(df: DataFrame, max_levels: int = 4) -> DataFrame:
    """'categorical' for string columns or fewer than ``max_levels`` distinct values, else 'numeric'."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = distinct_value_counts(df)
    return counts.select(
        "column_name",
        "distinct_values",
        F.when(F.col("column_name").isin(strings) | (F.col("distinct_values") < max_levels), "categorical")
        .otherwise("numeric")
        .alias("category"),
    )


def approx_distinct_counts(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per column: HLL sketch estimate of distinct non-missing values.

    Values are unpivoted to ``(column_name, 64-bit hash)`` (floating -0.0 folded
    into 0.0) and counted with one grouped, mergeable DataFrame sketch. With
    ``lg_config_k = 14`` the relative standard error is about 0.8%.
    """
    items = []
    for f in df.schema.fields:
        c = quoted(f.name)
        if isinstance(f.dataType, FLOATING):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        h = F.when(~is_missing(df, f.name), F.xxhash64(c))
        items.append(F.struct(F.lit(f.name).alias("column_name"), h.alias("h")))
    long = df.select(F.inline(F.array(*items)))
    est = long.groupBy("column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("h", lg_config_k)).alias("approx_distinct")
    )
    spark = df.sparkSession
    order = spark.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column_name string, _pos int")
    return F.broadcast(order).join(est, "column_name", "left").select(
        "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct")
    )
