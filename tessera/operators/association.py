"""How strongly columns go with a numeric target: explained variance and F tests.

Numeric columns use the squared correlation, the others the share of the sum of squares
that lies between their groups. Spark computes the sums; the driver sees a row per column.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.missing import as_double_or_null, is_missing, is_present, quoted
from tessera.operators.columns import distinct_value_counts


def _log_beta(p: float, q: float) -> float:
    """Logarithm of the beta function, exact to rounding also for very large arguments."""
    p, q = sorted((p, q))
    if q < 1000:
        return math.lgamma(p) + math.lgamma(q) - math.lgamma(p + q)
    # Stirling's series for the difference of the two large terms.
    gap = -(q - 0.5) * math.log1p(p / q) - p * math.log(p + q) + p + (1 / q - 1 / (p + q)) / 12
    return math.lgamma(p) + gap


def f_upper_tail(f: float, a: float, b: float) -> float:
    """Probability that an F variable with ``a`` and ``b`` degrees of freedom exceeds ``f``."""
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    p, q, odds = b / 2, a / 2, a * f / b
    x, y = 1 / (1 + odds), odds / (1 + odds)
    log_x, log_y = -math.log1p(odds), -math.log1p(1 / odds)
    swap = x > (p + 1) / (p + q + 2)
    if swap:
        p, q, x = q, p, y
        log_x, log_y = log_y, log_x
    # Continued fraction of the incomplete beta function (modified Lentz method).
    tiny = 1e-300
    c, d = 1.0, 1 / ((1 - (p + q) * x / (p + 1)) or tiny)
    total, m, change = d, 0, 0.0
    while abs(change - 1) > 1e-14:
        m += 1
        even = m * (q - m) * x / ((p + 2 * m - 1) * (p + 2 * m))
        odd = -(p + m) * (p + q + m) * x / ((p + 2 * m) * (p + 2 * m + 1))
        for step in (even, odd):
            d = 1 / ((1 + step * d) or tiny)
            c = (1 + step / c) or tiny
            change = c * d
            total *= change
    tail = math.exp(p * log_x + q * log_y - _log_beta(p, q)) * total / p
    return min(1.0, max(0.0, 1 - tail if swap else tail))


def explained_variance(df: DataFrame, target: str, max_levels: int = 4) -> DataFrame:
    """Per column other than ``target``: ``kind``, ``n``, ``groups``, ``explained``, ``f_value``, ``p_value``.

    Text, dates and columns with fewer than ``max_levels`` distinct values (missing counts as
    one) are categorical. Rows without a target take no part. The test is NULL where it has
    no degree of freedom, or where the target does not vary.
    """
    df = df.where(is_present(df, target))
    others = [c for c in df.columns if c != target]
    levels = {r["column_name"]: r["distinct_values"] for r in distinct_value_counts(df.select(*map(quoted, others))).collect()}
    measured = (T.NumericType,)
    grouped = [c for c in others if not isinstance(df.schema[c].dataType, measured) or levels[c] < max_levels]
    numeric = [c for c in others if c not in grouped]
    mean = df.agg(F.avg(target)).first()[0]
    y = quoted(target) - F.lit(mean)
    found: dict[str, tuple] = {}
    if numeric:
        sums = df.agg(
            *[F.count_if(is_present(df, c)).alias(f"n{i}") for i, c in enumerate(numeric)],
            *[F.corr(as_double_or_null(df, c), F.when(is_present(df, c), y)).alias(f"r{i}") for i, c in enumerate(numeric)],
        ).first()
        for i, c in enumerate(numeric):
            n, r = sums[f"n{i}"], sums[f"r{i}"]
            found[c] = ("numeric", n, None, None if r is None or math.isnan(r) else r * r, 1, n - 2)
    if grouped:
        items = [
            F.struct(F.lit(c).alias("c"), F.when(~is_missing(df, c), quoted(c).cast("string")).alias("v"), y.alias("y"))
            for c in grouped
        ]
        per_level = df.select(F.inline(F.array(*items))).where("v is not null").groupBy("c", "v").agg(
            F.count("*").alias("n"), F.sum("y").alias("s"), F.sum(F.col("y") * F.col("y")).alias("ss")
        )
        per_column = per_level.groupBy("c").agg(
            F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("ss").alias("ss"),
            F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between"),
        )
        for r in per_column.collect():
            middle = r["s"] ** 2 / r["n"]
            total = r["ss"] - middle
            share = (r["between"] - middle) / total if total > 0 else None
            found[r["c"]] = ("categorical", r["n"], r["groups"], share, r["groups"] - 1, r["n"] - r["groups"])
    rows = []
    for c in others:
        kind, n, groups, share, a, b = found.get(c, ("categorical", 0, 0, None, -1, 0))
        if share is None or a < 1 or b < 1:
            rows.append((c, kind, n, groups, None, None, None))
            continue
        share = min(1.0, max(0.0, share))
        f = (share / a) / ((1 - share) / b) if share < 1 else math.inf
        rows.append((c, kind, n, groups, share, f, f_upper_tail(f, a, b)))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, kind string, n long, groups long, explained double, f_value double, p_value double"
    )
