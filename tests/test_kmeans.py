import numpy as np
import pytest

from tessera.functions.hashing import md5_prefix_rank
from tessera.operators import kmeans


def test_two_pairs(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([0, 1, 10, 11])], "id long, x double")
    fit = kmeans.fit_kmeans(df, "id", ["x"], 2, seed=1, n_init=3)
    assert fit.centres[:, 0].tolist() == [0.5, 10.5]
    assert fit.total_inertia == pytest.approx(1.0)
    assert fit.members.tolist() == [2, 2]


def _blobs(spark, n=3000, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [5, 5], [0, 8], [9, 1]], dtype=float)
    pts = centres[rng.integers(0, 4, n)] + rng.normal(0, 0.8, (n, 2))
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    # odd rows: missing coordinates are left out of the fit
    rows += [(n, None, 1.0), (n + 1, float("nan"), 2.0)]
    return spark.createDataFrame(rows, "id long, x double, y double"), pts


def test_laws_hold_after_fit(spark):
    df, pts = _blobs(spark)
    fits = kmeans.fit_many(df, "id", ["x", "y"], [3, 4, 5], seed=42, n_init=4)
    for k, fit in fits.items():
        d = ((pts[:, None, :] - fit.assign_centres[None]) ** 2).sum(-1)
        labels = d.argmin(1)
        assert np.bincount(labels, minlength=k).tolist() == fit.members.tolist()
        means = np.array([pts[labels == j].mean(0) for j in range(k)])
        assert np.allclose(means, fit.centres, atol=1e-9)
        assert (fit.members > 0).all() and fit.members.sum() == len(pts)
        assert list(fit.centres[:, 0]) == sorted(fit.centres[:, 0])
        inertia = sum(((pts[labels == j] - fit.centres[j]) ** 2).sum() for j in range(k))
        assert fit.total_inertia == pytest.approx(inertia, rel=1e-9)


def test_assign_matches_labels_and_nulls(spark):
    df, pts = _blobs(spark, 500)
    fit = kmeans.fit_kmeans(df, "id", ["x", "y"], 4, seed=5, n_init=2)
    got = {r["id"]: r["cluster"] for r in kmeans.assign(df, fit).collect()}
    assert got[500] is None and got[501] is None
    assert sum(1 for i in range(500) if got[i] is not None) == 500


def test_fixed_start_lloyd_matches_brute_force(spark):
    df, pts = _blobs(spark, 800, seed=9)
    used = kmeans.feature_rows(df, "id", ["x", "y"])
    start = kmeans.fixed_start_points(used, "id", md5_prefix_rank("7:", used["id"]), 4, ["x", "y"])
    fit = kmeans.fit_runs(used, "id", ["x", "y"], {0: start}, max_iter=20, renumber=False)[0]
    c = start.copy()
    prev = None
    for _ in range(20):
        labels = ((pts[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([pts[labels == j].mean(0) if (labels == j).any() else c[j] for j in range(4)])
        c = new
        if prev is not None and (prev == labels).all():
            break
        prev = labels
    assert np.allclose(fit.centres, c, atol=1e-9)
    assert fit.members.tolist() == np.bincount(labels, minlength=4).tolist()
    assert fit.total_inertia == pytest.approx(((pts - c[labels]) ** 2).sum(), rel=1e-9)


def test_no_complete_rows_is_a_clear_error(spark):
    df = spark.createDataFrame([(1, None), (2, float("nan"))], "id long, x double")
    with pytest.raises(ValueError):
        kmeans.fit_kmeans(df, "id", ["x"], 2, seed=1, n_init=1)


def test_fewer_distinct_rows_than_k(spark):
    df = spark.createDataFrame([(i, float(i % 2)) for i in range(10)], "id long, x double")
    fit = kmeans.fit_kmeans(df, "id", ["x"], 2, seed=1, n_init=2)
    assert sorted(fit.centres[:, 0].tolist()) == [0.0, 1.0] and fit.members.tolist() == [5, 5]
