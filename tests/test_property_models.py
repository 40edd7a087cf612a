"""Cleaning, features, clusters and models fitted on train rows: their laws on the small tables."""

import math

import numpy as np
import pytest

from tessera.operators import association
from tessera.operators.encoding import level_vectors
from tessera.plans import property_models as pm
from tessera.session import work_dir
from tessera.sources.saved import current_version, result_key


@pytest.fixture(scope="module")
def cleaned(spark, sf01):
    return pm.property_train_fit_clean(spark, sf01).toPandas()


def test_train_fit_clean_follows_rules_of_train_rows(spark, sf01, cleaned):
    n = len(cleaned)
    test = math.ceil(0.2 * n)
    validate = math.ceil(0.25 * (n - test))
    assert cleaned["split"].value_counts().to_dict() == {"test": test, "validate": validate, "train": n - test - validate}
    q1, q3 = np.nanquantile(cleaned[cleaned["split"] == "train"]["logerror"], [0.25, 0.75])
    inside = cleaned["logerror"].gt(q1 - 1.5 * (q3 - q1)) & cleaned["logerror"].lt(q3 + 1.5 * (q3 - q1))
    assert ((cleaned["status"] == "outlier") == ~inside).all()
    assert {"kept"} < set(cleaned["status"])
    assert set(cleaned["fips"].dropna()) <= {"LA", "Orange", "Ventura"}
    stored = spark.read.parquet(current_version(spark, work_dir(spark, "property_train_fit", result_key(sf01)) + "/rows"))
    assert stored.count() == (cleaned["status"] == "kept").sum()


def test_features_use_ranges_and_levels_of_train_rows(spark, sf01, cleaned):
    got = pm.property_features(spark, sf01).toPandas().set_index(["id", "sale_id"])
    kept = cleaned[cleaned["status"] == "kept"].set_index(["id", "sale_id"])
    assert len(got) == len(kept) and got.index.is_unique
    train = kept[kept["split"] == "train"]
    low, high = train["yearbuilt"].min(), train["yearbuilt"].max()
    want = (kept["yearbuilt"] - low) / (high - low)
    assert np.allclose(got["yearbuilt"].sort_index(), want.sort_index(), equal_nan=True)
    levels = {c: sorted(train[c].dropna().unique())[1:] for c in pm.TEXT_COLUMNS}
    names = {key: sorted(f"{c}_{row[c]}" for c in pm.TEXT_COLUMNS if row[c] in levels[c]) for key, row in kept.iterrows()}
    assert {key: list(v) for key, v in got["indicators"].items()} == names


def test_cluster_models_have_least_squared_error(spark, sf01):
    got = pm.property_cluster_models(spark, sf01).toPandas()
    folder = work_dir(spark, "property_cluster_models", result_key(sf01))
    rows = spark.read.parquet(current_version(spark, f"{folder}/input")).toPandas().set_index(["id", "sale_id"])
    got = got.set_index(["id", "sale_id"]).join(rows[pm.CLUSTER_FEATURES])
    train = got[got["split"] == "train"]
    assert set(train["cluster"]) == {0, 1, 2, 3}
    x = train[pm.CLUSTER_FEATURES].astype(float)
    scaled = (x - x.min()) / (x.max() - x.min())
    centres = scaled.groupby(train["cluster"]).mean().to_numpy()
    gaps = ((scaled.to_numpy()[:, None] - centres[None]) ** 2).sum(axis=2)
    assert np.array_equal(gaps.argmin(axis=1), train["cluster"])
    assert centres.tolist() == sorted(centres.tolist())
    error = {m: ((train[m] - train["logerror"]) ** 2).sum() for m in ("baseline", "single_model", "cluster_model")}
    assert error["baseline"] >= error["single_model"] >= error["cluster_model"]
    for _, part in train.groupby("cluster"):
        left = part["cluster_model"] - part["logerror"]
        assert abs(left.sum()) < 1e-7
        assert np.abs((scaled.loc[part.index].mul(left, axis=0)).sum()).max() < 1e-7


def test_upper_tail_of_f():
    # With two degrees of freedom above or below, the tail has a closed form.
    for f in (0.01, 0.7, 3.0, 40.0):
        for b in (1, 5, 80, 10_000, 10**9):
            assert association.f_upper_tail(f, 2, b) == pytest.approx((1 + 2 * f / b) ** (-b / 2), abs=1e-6)
            assert association.f_upper_tail(f, b, 2) == pytest.approx(1 - (1 + 2 / (b * f)) ** (-b / 2), abs=1e-6)


def test_explained_variance(spark):
    rows = [(i, "ab"[i % 2], float(i % 7) if i % 5 else None, float(i % 2) + i / 50) for i in range(60)]
    df = spark.createDataFrame(rows, "n int, kind string, x double, y double")
    got = {r["column_name"]: r for r in association.explained_variance(df, "y").collect()}
    p = df.toPandas()
    assert got["n"]["explained"] == pytest.approx(np.corrcoef(p["n"], p["y"])[0, 1] ** 2)
    used = p.dropna()
    assert (got["x"]["n"], got["x"]["groups"]) == (len(used), None)
    assert got["x"]["explained"] == pytest.approx(np.corrcoef(used["x"], used["y"])[0, 1] ** 2)
    means = p.groupby("kind")["y"].transform("mean")
    share = ((means - p["y"].mean()) ** 2).sum() / ((p["y"] - p["y"].mean()) ** 2).sum()
    assert (got["kind"]["kind"], got["kind"]["groups"]) == ("categorical", 2)
    assert got["kind"]["explained"] == pytest.approx(share)
    assert got["kind"]["f_value"] == pytest.approx(share / (1 - share) * 58)


def test_error_model_is_the_exact_ridge_solution(spark, sf01):
    got = pm.property_error_model(spark, sf01).toPandas().set_index(["id", "sale_id"]).sort_index()
    folder = work_dir(spark, "property_error_model", result_key(sf01))
    rows = spark.read.parquet(current_version(spark, f"{folder}/vectors")).toPandas().set_index(["id", "sale_id"]).sort_index()
    x, y = np.array([v.toArray() for v in rows["features"]]), rows["logerror"].to_numpy()
    complete = ~np.isnan(x).any(axis=1)
    used = complete & (rows["split"] == "train").to_numpy()
    centre, mean = x[used].mean(axis=0), y[used].mean()
    a = x[used] - centre
    weights = np.linalg.solve(a.T @ a + np.eye(a.shape[1]), a.T @ (y[used] - mean))
    assert np.allclose(got["prediction"][complete], ((x - centre) @ weights + mean)[complete], atol=1e-6)
    assert got["prediction"][~complete].isna().all() and np.allclose(got["baseline"], mean)
    assert spark.read.parquet(current_version(spark, f"{folder}/model")).count() == x.shape[1] + 1


def test_level_vectors_take_any_number_of_levels(spark):
    df = spark.createDataFrame([(i, float(i), [f"l{i}", "all"]) for i in range(1500)] + [(1500, None, [])], "id long, x double, levels array<string>")
    out, names = level_vectors(df, df.where("id < 1400"), ["x"], "levels", "v")
    assert len(names) == 1402 and names[:2] == ["x", "all"]
    rows = {r["id"]: r["v"] for r in out.collect()}
    assert [names[i] for i in rows[7].indices] == ["x", "all", "l7"] and list(rows[1450].indices) == [0, 1] and math.isnan(rows[1500][0])
    plain, names = level_vectors(df.where("id = 1500"), df.where("id = 1500"), ["x"], "levels", "v")
    assert names == ["x"] and plain.count() == 1
