import math
import random

import numpy as np
import pandas as pd
import pytest

from tessera.operators import quantiles
from tessera.operators.quantiles import approx_quantiles, exact_quantiles, group_value_counts, grouped_quantiles, iqr_fences
from tessera.operators.ranks import group_stats, select_ranks


def test_quartiles_with_null_and_nan(spark):
    for missing in (None, float("nan")):
        df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (missing,)], "x double")
        q = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])
        assert list(q["value"]) == [1.75, 3.0, 5.0]


def test_fences_of_known_quartiles(spark):
    # quartiles 41.5 and 78 give fences 132.75 and -13.25
    vals = [float(v) for v in [10, 41.5, 41.5, 60, 78, 78, 100]]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    q = exact_quantiles(df, ["x"], [0.25, 0.75])
    q1, q3 = list(q["value"])
    assert (q1, q3) == (np.quantile(vals, 0.25), np.quantile(vals, 0.75))
    upper, lower = iqr_fences(df, ["x"])["x"]
    assert upper == pytest.approx(q3 + 1.5 * (q3 - q1)) and lower == pytest.approx(q1 - 1.5 * (q3 - q1))


def test_empty_column_gives_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k long, x double")
    q = exact_quantiles(df, ["k", "x"], [0.5])
    got = dict(zip(q["column_name"], q["value"]))
    assert got["k"] == 1.5 and pd.isna(got["x"])


def test_matches_numpy_with_skew_and_refinement(spark):
    rng = random.Random(5)
    # heavy tail, a hot repeated value and infinities, to force several passes
    vals = [rng.gauss(0, 1) ** 3 for _ in range(30000)] + [0.5] * 10000 + [float("inf"), float("-inf")]
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(vals)], "x double, g long").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    long = df.selectExpr("x as value")
    stats = group_stats(long, [], "value")
    n = len(vals)
    ranks = [0, 1, n // 3, n // 2, n - 2, n - 1]
    found = select_ranks(long, [], "value", stats, [((), r) for r in ranks], buckets=16, collect_limit=100)
    ordered = sorted(vals)
    for r in ranks:
        assert found[((), r)][0] == ordered[r]
    names = {f"p{i}": p for i, p in enumerate(probs)}
    for row in grouped_quantiles(group_value_counts(df, "x", "g"), names).collect():
        own = np.sort([v for i, v in enumerate(vals) if i % 3 == row["group"]])
        for name, p in list(names.items())[1:-1]:
            assert row[name] == pytest.approx(np.quantile(own, p), rel=1e-12, abs=1e-12)
        assert (row["p0"], row["p6"]) == (own[0], own[-1])


def test_grouped_quantiles_of_many_uneven_groups(spark):
    rng = random.Random(8)
    groups = {g: [rng.choice([rng.gauss(g, 2), 1.0]) for _ in range(1 + g * g % 37)] for g in range(300)}
    groups[999] = [rng.lognormvariate(0, 3) for _ in range(20000)]
    rows = [(g, v) for g, own in groups.items() for v in own] + [(5, None), (None, 3.0), (5, float("nan")), (1000, None)]
    df = spark.createDataFrame(rows, "g long, x double")
    got = {r["group"]: (r["low"], r["mid"]) for r in grouped_quantiles(group_value_counts(df, "x", "g"), {"low": 0.1, "mid": 0.5}).collect()}
    assert set(got) == set(groups)
    for g, own in groups.items():
        assert got[g] == pytest.approx(tuple(np.quantile(own, [0.1, 0.5])), rel=1e-12, abs=1e-12)


def test_grouped_quantiles_of_nothing(spark):
    df = spark.createDataFrame([("a", None)], "g string, x double")
    assert grouped_quantiles(group_value_counts(df, "x", "g"), {"mid": 0.5}).count() == 0


def test_approx_rank_error(spark):
    vals = [float(i % 977) for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    out = approx_quantiles(df, "x", [0.01, 0.5, 0.99]).collect()
    s = np.sort(vals)
    n = len(vals)
    for r in out:
        below = np.searchsorted(s, r["value"], "left")
        upto = np.searchsorted(s, r["value"], "right")
        assert below - 0.001 * n <= r["p"] * n <= upto + 0.001 * n


def test_quantiles_of_heavy_tails_ties_and_infinities_take_few_scans(spark, monkeypatch):
    rng = random.Random(6)
    x = [rng.gauss(0, 1) ** 5 for _ in range(20_000)] + [0.5] * 9000 + [float("inf")] * 30 + [float("-inf"), 1e300, -1e300]
    df = spark.createDataFrame([(v, i % 7, None) for i, v in enumerate(x)], "x double, g long, empty double").repartition(5)
    probs = [0.0, 0.001, 0.25, 0.5, 0.9, 0.999, 1.0]
    scans, counted = [], quantiles._counted
    monkeypatch.setattr(quantiles, "_counted", lambda *a: scans.append(1) or counted(*a))
    for pieces, most in ((quantiles._PIECES, 1), (100, 60)):
        scans.clear()
        monkeypatch.setattr(quantiles, "_PIECES", pieces)
        q = exact_quantiles(df, ["x", "g", "empty"], probs).set_index(["column_name", "p"])["value"]
        ordered = sorted(x)
        for p in probs:
            at = p * (len(x) - 1)
            low, high = ordered[math.floor(at)], ordered[math.ceil(at)]
            assert q["x", p] == pytest.approx(low if low == high else low + (high - low) * (at - math.floor(at)), rel=1e-12)
            assert q["g", p] == np.quantile([i % 7 for i in range(len(x))], p) and pd.isna(q["empty", p])
        assert len(scans) <= most


def test_a_bracket_that_misses_its_rank_is_widened(spark, monkeypatch):
    df = spark.range(5000).selectExpr("cast(id as double) as x")
    monkeypatch.setattr(quantiles, "_brackets", lambda *_: {"x": (5000, 0.0, 4999.0, [10.0, 20.0])})
    assert exact_quantiles(df, ["x"], [0.5])["value"].tolist() == [2499.5]
