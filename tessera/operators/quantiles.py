"""Exact and approximate quantiles of one or many columns, optionally per group.

Exact quantiles are linearly interpolated between order statistics at position
``p (n - 1)``, as pandas, NumPy and ``quantile_cont`` define them. For whole
columns they are bracketed by sketches and then counted out; per
group they are counted out by a join and windows over value counts. Either way
no task or driver ever holds a whole column or group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.missing import as_double_or_null, quoted
from tessera.operators.ranks import interpolate, interpolation_ranks

# Ranges of values that the rows of all groups are cut into, about equally full.
VALUE_RANGES = 256
# Size of a column's sketch, its rank error, and how many counts one scan may return.
_SKETCH_SIZE, _SKETCH_ERROR, _PIECES = 4096, 0.002, 400_000
_MOST = 1.7976931348623157e308


def unpivot_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Long form ``(column_name, value)`` of the non-missing values as doubles."""
    items = [
        F.struct(F.lit(c).alias("column_name"), as_double_or_null(df, c).alias("value"))
        for c in columns
    ]
    return df.select(F.inline(F.array(*items))).where(F.col("value").isNotNull())


def _brackets(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, tuple]:
    """Per column: number of values, least and greatest one, and values around each quantile.

    One scan fills a mergeable sketch per column; quantiles a little below and above each
    wanted one are read from it.
    """
    # The sketch errs by less than a rank's _SKETCH_ERROR in 99 of 100 cases.
    asked = F.array(*[F.lit(min(1.0, max(0.0, p + e))) for p in probs for e in (-_SKETCH_ERROR, _SKETCH_ERROR)])
    values = df.select(*[as_double_or_null(df, c).alias(f"v{i}") for i, c in enumerate(columns)])
    sketched = values.agg(*[
        F.struct(F.count(v).alias("n"), F.min(v).alias("least"), F.max(v).alias("greatest"),
                 F.when(F.count(v) > 0, F.kll_sketch_agg_double(v, F.lit(_SKETCH_SIZE))).alias("sketch")).alias(v)
        for v in values.columns
    ])
    around = [
        F.struct(f"{v}.n", f"{v}.least", f"{v}.greatest",
                 F.when(F.col(f"{v}.n") > 0, F.kll_sketch_get_quantile_double(f"{v}.sketch", asked)).alias("around"))
        for v in values.columns
    ]
    return dict(zip(columns, sketched.select(*around).first()))


def _merged(windows: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """Sorted windows, those that meet or overlap as one."""
    out: list[tuple[float, float]] = []
    for low, high in sorted(windows):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], high))
        else:
            out.append((low, high))
    return out


def _counted(df: DataFrame, windows: dict[str, list[tuple[float, float, bool]]], parts: int) -> dict[str, list[tuple]]:
    """Per column, ``(least, greatest, rows)`` of pieces that hold all its values, in order.

    Values outside the windows are one piece between each two. Inside a window every value is a
    piece, or where the window is marked as wide, every one of ``parts`` equal steps.
    """
    items = []
    for i, (column, own) in enumerate(windows.items()):
        v = as_double_or_null(df, column)
        zone, part = F.lit(2 * len(own)), F.lit(None).cast("double")
        for j, (low, high, wide) in reversed(list(enumerate(own))):
            # Halves, so that the distance of two finite doubles is finite.
            first, span = max(low, -_MOST) / 2, min(high, _MOST) / 2 - max(low, -_MOST) / 2
            step = F.floor((v / 2 - F.lit(first)) / F.lit(span or 1.0) * parts).cast("double")
            finite = F.abs(v) != float("inf")
            zone = F.when(v < low, 2 * j).when(v <= high, 2 * j + 1).otherwise(zone)
            part = F.when(v < low, None).when(v <= high, F.when(finite, step).otherwise(v) if wide else v).otherwise(part)
        items.append(F.struct(F.lit(i).alias("column"), zone.alias("zone"), part.alias("part"), v.alias("v")))
    pieces = df.select(F.inline(F.array(*items))).where("v is not null").groupBy("column", "zone", "part").agg(
        F.min("v").alias("least"), F.max("v").alias("greatest"), F.count("*").alias("rows")
    )
    found: dict[str, list[tuple]] = {c: [] for c in windows}
    names = list(windows)
    for r in pieces.collect():
        found[names[r["column"]]].append((r["least"], r["greatest"], r["rows"]))
    return {c: sorted(rows) for c, rows in found.items()}


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> pd.DataFrame:
    """Rows ``(column_name, p, value, n)``; value is NULL for a column with no values.

    A first scan sketches every column to bracket the wanted ranks, a second one counts the
    values inside the brackets. Only brackets of a great many values are narrowed in further
    scans, and one that missed its rank is widened. The driver sees some 400,000 counts at most.
    """
    stats = _brackets(df, columns, probs)
    wanted: dict[tuple[str, int], tuple[float, float, float]] = {}
    for c, (n, least, greatest, around) in stats.items():
        for i, p in enumerate(probs if n else ()):
            low, high = around[2 * i], around[2 * i + 1]
            for rank in interpolation_ranks(n, p)[:2]:
                wanted[c, rank] = (least if rank == 0 else low, greatest if rank == n - 1 else high, 3 * _SKETCH_ERROR * n)
    found: dict[tuple[str, int], float] = {}
    while wanted:
        windows: dict[str, list] = {c: _merged([w[:2] for (own, _), w in wanted.items() if own == c]) for c in dict.fromkeys(c for c, _ in wanted)}
        parts = max(64, _PIECES // sum(map(len, windows.values())))
        for c, own in windows.items():
            held = [sum(w[2] for (name, _), w in wanted.items() if name == c and low <= w[0] <= high) for low, high in own]
            windows[c] = [(low, high, rows > parts) for (low, high), rows in zip(own, held)]
        counted = _counted(df, windows, parts)
        for (c, rank), (low, high, _) in list(wanted.items()):
            below = 0
            for least, greatest, rows in counted[c]:
                if rank < below + rows:
                    break
                below += rows
            if least == greatest:
                found[c, rank] = least
                del wanted[c, rank]
            else:
                wanted[c, rank] = (least, greatest, rows)
    out = []
    for c, (n, *_) in stats.items():
        for p in probs:
            low, high, share = interpolation_ranks(n, p) if n else (0, 0, 0.0)
            out.append((c, p, interpolate(found[c, low], found[c, high], share) if n else None, n))
    return pd.DataFrame(out, columns=["column_name", "p", "value", "n"])


def group_value_counts(df: DataFrame, value: str, group: str) -> DataFrame:
    """``(group, value, rows)`` of the non-missing values as doubles; rows without a group are left out."""
    long = df.select(quoted(group).alias("group"), as_double_or_null(df, value).alias("value"))
    return long.where(F.col("group").isNotNull() & F.col("value").isNotNull()).groupBy("group", "value").agg(
        F.count("*").alias("rows")
    )


def grouped_quantiles(counts: DataFrame, names: dict[str, float]) -> DataFrame:
    """Exact quantiles per group: ``group`` and one column for each name and probability.

    ``counts`` comes from :func:`group_value_counts`. Values are cut into ranges that hold
    about equally many distinct ones over all groups, so a large group spreads over many
    ranges; only ranges that hold a wanted rank are looked at value by value.
    """
    steps = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    cuts = sorted(set(counts.agg(F.percentile_approx("value", steps).alias("cuts")).first()["cuts"] or []))
    cut_points = F.array(*[F.lit(c) for c in cuts]).cast("array<double>")
    ranged = counts.withColumn("range", F.size(F.filter(cut_points, lambda c: c < F.col("value"))))
    before = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("group", "range").agg(F.sum("rows").alias("in_range")).select(
        "group", "range", "in_range",
        F.coalesce(F.sum("in_range").over(before), F.lit(0)).alias("below"),
        F.sum("in_range").over(Window.partitionBy("group")).alias("n"),
    )
    places = {name: F.lit(p) * (F.col("n") - 1) for name, p in names.items()}
    ranks = {name: (F.floor(at), F.ceil(at)) for name, at in places.items()}
    wanted = F.lit(False)
    for rank in [r for pair in ranks.values() for r in pair]:
        wanted = wanted | ((rank >= F.col("below")) & (rank < F.col("below") + F.col("in_range")))
    upto = Window.partitionBy("group", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.join(ranges.where(wanted), ["group", "range"]).withColumn("end", F.col("below") + F.sum("rows").over(upto))

    def at_rank(rank):
        return F.max(F.when((rank < F.col("end")) & (rank >= F.col("end") - F.col("rows")), F.col("value")))

    found = placed.groupBy("group", "n").agg(
        *[at_rank(r).alias(f"{side}_{name}") for name, pair in ranks.items() for side, r in zip(("low", "high"), pair)]
    )
    out = []
    for name, at in places.items():
        low, high = F.col(f"low_{name}"), F.col(f"high_{name}")
        out.append(F.when(low == high, low).otherwise(low + (high - low) * (at - F.floor(at))).alias(name))
    return found.select("group", *out)


def quartiles(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """``{column: (q1, q3)}`` with NULLs for columns without values."""
    q = exact_quantiles(df, columns, [0.25, 0.75])
    values = {(c, p): _none(v) for c, p, v in zip(q["column_name"], q["p"], q["value"])}
    return {c: (values[c, 0.25], values[c, 0.75]) for c in columns}


def _none(x):
    return None if x is None or pd.isna(x) else float(x)


def iqr_fences(df: DataFrame, columns: list[str], m: float = 1.5) -> dict[str, tuple]:
    """``{column: (upper, lower)}`` with ``q3 + m iqr`` and ``q1 - m iqr``; NULLs if no values."""
    out = {}
    for col, (q1, q3) in quartiles(df, columns).items():
        if q1 is None or q3 is None:
            out[col] = (None, None)
        else:
            iqr = q3 - q1
            out[col] = (q3 + m * iqr, q1 - m * iqr)
    return out


def approx_quantiles(df: DataFrame, column: str, probs: list[float], relative_error: float = 1e-4) -> DataFrame:
    """``(p, value)`` from Spark's mergeable quantile sketch; each value is a data value
    whose rank is within ``relative_error * n`` of ``p n``."""
    accuracy = int(round(1.0 / relative_error))
    v = as_double_or_null(df, column)
    qs = df.select(v.alias("v")).where(F.col("v").isNotNull()).agg(
        F.percentile_approx("v", probs, accuracy).alias("qs")
    )
    return qs.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("qs").alias("value")))
    )
