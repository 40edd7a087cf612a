"""Exact order statistics without sorting or gathering a whole column.

``select_ranks`` finds the row at given 0-based ranks (ascending order of a
double column, optional tie-break columns) within each group. It narrows a
value window per target by repeated equal-width bucket counts: each pass is a
single aggregate returning about ``bucket_budget`` small rows in all (count,
min and max per bucket), and the rows of a window are fetched only once the
window holds at most ``collect_limit`` of them. Memory on the driver and in
every task is therefore bounded whatever the data size or skew, and the answer
is exact. A window whose values are all equal is resolved without fetching.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_KEY = "_group_key"
MAX_PASSES = 200


@dataclass
class _Target:
    group: tuple
    rank: int
    lo: float
    hi: float
    below: int
    count: int
    row: tuple | None = None
    done: bool = False


def group_stats(data: DataFrame, group_cols: list[str], value_col: str) -> pd.DataFrame:
    """Per group: n, infinite counts and the finite min and max of ``value_col``."""
    v = F.col(value_col)
    finite = F.when((v != F.lit(float("inf"))) & (v != F.lit(float("-inf"))), v)
    aggs = [
        F.count(v).alias("n"),
        F.count_if(v == F.lit(float("-inf"))).alias("n_neg_inf"),
        F.count_if(v == F.lit(float("inf"))).alias("n_pos_inf"),
        F.min(finite).alias("fmin"),
        F.max(finite).alias("fmax"),
    ]
    out = data.groupBy(*group_cols).agg(*aggs) if group_cols else data.agg(*aggs)
    return out.toPandas()


def _with_group_key(data: DataFrame, group_cols: list[str]) -> DataFrame:
    if group_cols:
        return data
    return data.withColumn(GROUP_KEY, F.lit(0))


def select_ranks(
    data: DataFrame,
    group_cols: list[str],
    value_col: str,
    stats: pd.DataFrame,
    targets: list[tuple[tuple, int]],
    tie_cols: tuple[str, ...] = (),
    buckets: int | None = None,
    collect_limit: int = 4096,
    bucket_budget: int = 65_536,
) -> dict[tuple[tuple, int], tuple]:
    """Row ``(value, *tie_cols)`` at each ``(group, rank)``; ranks count from 0.

    ``data`` holds non-null, non-NaN doubles in ``value_col``. ``stats`` comes
    from :func:`group_stats` over the same data. A window's rows are fetched once it
    holds at most ``collect_limit`` of them (at most 16 such windows' worth per pass);
    larger windows are cut into buckets, about ``bucket_budget`` bucket rows per pass.
    """
    spark = data.sparkSession
    by_group = {tuple(r[c] for c in group_cols): r for _, r in stats.iterrows()}
    state: list[_Target] = []
    for group, rank in targets:
        s = by_group[group]
        n, neg, pos = int(s["n"]), int(s["n_neg_inf"]), int(s["n_pos_inf"])
        if not 0 <= rank < n:
            raise ValueError(f"rank {rank} outside 0..{n - 1} for group {group}")
        t = _Target(group, rank, s["fmin"], s["fmax"], neg, n - neg - pos)
        if rank < neg:
            t.row, t.done = (float("-inf"),), True
        elif rank >= n - pos:
            t.row, t.done = (float("inf"),), True
        state.append(t)

    keyed = _with_group_key(data, group_cols)
    join_cols = list(group_cols) if group_cols else [GROUP_KEY]
    v = F.col(value_col)

    for _ in range(MAX_PASSES):
        for t in state:
            if not t.done and t.lo == t.hi and not tie_cols:
                t.row, t.done = (float(t.lo),), True
        open_targets = [t for t in state if not t.done]
        if not open_targets:
            break
        windows: dict[tuple, int] = {}
        for t in open_targets:
            windows.setdefault((t.group, t.lo, t.hi, t.count), len(windows))
        small = [w for w in windows if w[3] <= collect_limit]
        total = 0
        fetch = []
        for w in sorted(small, key=lambda w: w[3]):
            if total + w[3] <= collect_limit * 16:
                fetch.append(w)
                total += w[3]
        fetched = set(fetch)
        split = [w for w in windows if w not in fetched]
        n_buckets = buckets or int(min(4096, max(64, bucket_budget // max(1, len(split)))))

        def window_frame(ws):
            rows = [
                (*(w[0] if group_cols else (0,)), windows[w], float(w[1]), float(w[2]))
                for w in ws
            ]
            schema_cols = join_cols + ["_wid", "_lo", "_hi"]
            pdf = pd.DataFrame(rows, columns=schema_cols)
            wdf = spark.createDataFrame(pdf)
            for c in join_cols:
                wdf = wdf.withColumn(c, F.col(c).cast(keyed.schema[c].dataType))
            # The window table has one row per open target at most: safe to broadcast.
            return (
                keyed.join(F.broadcast(wdf), on=join_cols, how="inner")
                .where((v >= F.col("_lo")) & (v <= F.col("_hi")))
            )

        if split:
            joined = window_frame(split)
            half_span = F.col("_hi") * 0.5 - F.col("_lo") * 0.5
            scaled = (v * 0.5 - F.col("_lo") * 0.5) / half_span
            bucket = F.when(
                half_span > 0,
                F.least(F.greatest(F.floor(scaled * F.lit(n_buckets)), F.lit(0)), F.lit(n_buckets - 1)),
            ).otherwise(F.lit(0))
            counts = (
                joined.groupBy("_wid", bucket.cast("int").alias("_b"))
                .agg(F.count("*").alias("c"), F.min(v).alias("bmin"), F.max(v).alias("bmax"))
                .toPandas()
                .sort_values(["_wid", "_b"])
            )
            per_window = {}
            for wid, g in counts.groupby("_wid"):
                c = g["c"].to_numpy(dtype=np.int64)
                per_window[wid] = (np.cumsum(c), c, g["bmin"].to_numpy(), g["bmax"].to_numpy())
            split_set = set(split)
            for t in open_targets:
                w = (t.group, t.lo, t.hi, t.count)
                if w not in split_set:
                    continue
                cum, c, bmin, bmax = per_window[windows[w]]
                i = int(np.searchsorted(cum, t.rank - t.below, side="right"))
                before = int(cum[i - 1]) if i else 0
                if bmin[i] == t.lo and bmax[i] == t.hi and int(c[i]) == t.count and tie_cols:
                    raise RuntimeError("too many exact ties to order by the tie columns")
                t.lo, t.hi, t.below, t.count = float(bmin[i]), float(bmax[i]), t.below + before, int(c[i])
        if fetch:
            joined = window_frame(fetch)
            rows = joined.select("_wid", v.alias("_v"), *tie_cols).collect()
            per_window: dict[int, list] = {}
            for r in rows:
                per_window.setdefault(r["_wid"], []).append(tuple(r[1:]))
            for vals in per_window.values():
                vals.sort(key=_sort_key)
            for t in open_targets:
                w = (t.group, t.lo, t.hi, t.count)
                if w in fetched:
                    t.row, t.done = per_window[windows[w]][t.rank - t.below], True
    else:
        raise RuntimeError("rank selection did not converge")
    return {(t.group, t.rank): t.row for t in state}


def _sort_key(row: tuple):
    return tuple((x is None, x) for x in row)


def interpolation_ranks(n: int, p: float) -> tuple[int, int, float]:
    """Lower and upper 0-based ranks and weight of the linear quantile at p."""
    pos = p * (n - 1)
    lo = math.floor(pos)
    frac = pos - lo
    hi = lo + 1 if frac > 0 else lo
    return lo, min(hi, n - 1), frac


def interpolate(lo_value: float, hi_value: float, frac: float) -> float:
    if frac == 0 or lo_value == hi_value:
        return float(lo_value)
    return float(lo_value + (hi_value - lo_value) * frac)
