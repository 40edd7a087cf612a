"""Small weighted samples of large tables, and k-means fits on them.

A coreset keeps a bounded number of rows whose weights stand for all the others. Half of a
row's chance comes from its weight and half from its squared distance to the mean, so outlying
groups stay represented. K-means run on a coreset ends close to where it would end on all rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import uniform


def coreset(points: DataFrame, key: str, features: list[str], weight: str, size: int, seed: int | str) -> tuple[np.ndarray, np.ndarray]:
    """About ``size`` rows of ``points`` (all if there are fewer) and their weights.

    The draw depends on the seed and each row's ``key`` alone.
    """
    w = F.col(weight)
    sums = points.agg(
        F.sum(weight), *[F.sum(w * F.col(f)) for f in features], *[F.min(f) for f in features], *[F.max(f) for f in features]
    ).first()
    if not sums[0]:
        raise ValueError("k-means needs at least one row with every feature present")
    mean = [s / sums[0] for s in sums[1 : len(features) + 1]]
    spread = sum(((F.col(f) - F.lit(m)) * (F.col(f) - F.lit(m)) for f, m in zip(features, mean)), F.lit(0.0))
    total = points.agg(F.sum(w * spread)).first()[0] or 1.0
    chance = F.least(F.lit(1.0), F.lit(size / 2) * w * (F.lit(1.0 / sums[0]) + spread / F.lit(total)))
    drawn = points.select(key, *features, w.alias("_w"), chance.alias("_chance"))
    drawn = drawn.where(uniform(seed, "coreset", key) < F.col("_chance")).orderBy(key).toPandas()
    return drawn[features].to_numpy(dtype=float), (drawn["_w"] / drawn["_chance"]).to_numpy(dtype=float)


def _squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1), 0)


def _fit(x: np.ndarray, weight: np.ndarray, k: int, seed: str, tolerance: float = 1e-6) -> np.ndarray:
    """K-means from one k-means++ start on rows in memory."""
    draw = np.random.default_rng(int.from_bytes(hashlib.sha256(seed.encode()).digest()[:8], "little"))
    centres = x[draw.choice(len(x), p=weight / weight.sum())][None]
    while len(centres) < k:
        chance = weight * _squared_distances(x, centres).min(axis=1)
        chance = chance / chance.sum() if chance.sum() > 0 else None
        centres = np.vstack([centres, x[draw.choice(len(x), p=chance)]])
    while True:
        nearest = _squared_distances(x, centres).argmin(axis=1)
        members = np.bincount(nearest, weights=weight, minlength=k)
        sums = np.stack([np.bincount(nearest, weights=weight * column, minlength=k) for column in x.T], axis=1)
        moved = np.where(members[:, None] > 0, sums / np.maximum(members, 1e-300)[:, None], centres)
        if np.abs(moved - centres).max() <= tolerance * (1 + np.abs(centres).max()):
            return moved
        centres = moved


def fit_on_coreset(points: DataFrame, key: str, features: list[str], weight: str, runs: dict[int, tuple[int, str]],
                   size: int, seed: int | str) -> dict[int, np.ndarray]:
    """Centres of every run ``{run: (k, seed)}`` after k-means on one coreset; tasks share the runs."""
    x, w = coreset(points, key, features, weight, size, seed)
    centre = x.mean(axis=0)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fits = [_fit(x - centre, w, k, text) + centre for k, text in zip(batch["k"], batch["seed"])]
            yield pd.DataFrame({"run": batch["run"], "centres": [f.ravel().tolist() for f in fits]})

    spark = points.sparkSession
    table = spark.createDataFrame([(r, k, text) for r, (k, text) in runs.items()], "run int, k int, seed string")
    spread = max(1, min(len(runs), spark.sparkContext.defaultParallelism))
    fitted = table.repartition(spread).mapInPandas(fit, "run int, centres array<double>").collect()
    return {r["run"]: np.array(r["centres"]).reshape(-1, len(features)) for r in fitted}
