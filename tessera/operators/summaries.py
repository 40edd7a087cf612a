"""Summaries of batches that can be merged, so that a profile grows without old rows.

A summary has counts, moments and two sketches: one of the values' order, from which quantiles
are read, and one of the distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.missing import as_double_or_null, is_missing, quoted

# The order sketch errs by about 0.4% of the rows, the distinct count by about 0.8%.
_ORDER_SKETCH, _DISTINCT_SKETCH = 1024, 14


def summarise(df: DataFrame, batch: str, value: str, key: str, filled: list[str]) -> DataFrame:
    """One summary per ``batch``: of the numbers in ``value`` and the distinct ``key`` values.

    ``missing`` holds the number of missing values of each column in ``filled``.
    """
    v = as_double_or_null(df, value)
    return df.groupBy(quoted(batch).alias("batch")).agg(
        F.count("*").alias("rows"),
        F.array(*[F.count_if(is_missing(df, c)) for c in filled]).alias("missing"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        (F.var_pop(v) * F.count(v)).alias("squares"),
        F.min(v).alias("least"),
        F.max(v).alias("greatest"),
        F.kll_sketch_agg_double(v, F.lit(_ORDER_SKETCH)).alias("order"),
        F.hll_sketch_agg(quoted(key), F.lit(_DISTINCT_SKETCH)).alias("keys"),
    )


def running(summaries: DataFrame, filled: int) -> DataFrame:
    """Every summary merged with all those of earlier batches.

    There is one small row per batch, so a single task merges them in order.
    """
    so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Squares are moved to a common centre, the first mean; far from the values they would lose digits.
    centre = F.first("mean", ignorenulls=True).over(so_far)
    n, total = F.sum("n").over(so_far), F.sum(F.col("n") * F.col("mean")).over(so_far)
    centred = summaries.withColumns({"_centre": centre, "_n": n, "_mean": total / F.nullif(n, F.lit(0))})
    spread = F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("_centre"), 2)).over(so_far)
    return centred.select(
        "batch",
        F.sum("rows").over(so_far).alias("rows"),
        F.array(*[F.sum(F.col("missing")[i]).over(so_far) for i in range(filled)]).alias("missing"),
        F.col("_n").alias("n"),
        F.col("_mean").alias("mean"),
        F.greatest(F.lit(0.0), spread - F.col("_n") * F.pow(F.col("_mean") - F.col("_centre"), 2)).alias("squares"),
        F.min("least").over(so_far).alias("least"),
        F.max("greatest").over(so_far).alias("greatest"),
        F.kll_merge_agg_double("order").over(so_far).alias("order"),
        F.hll_union_agg("keys").over(so_far).alias("keys"),
    )
