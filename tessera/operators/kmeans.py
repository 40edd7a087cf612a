"""K-means on DataFrames: many fits advanced together, one scan per iteration.

A *run* is one fit (a ``k`` and a start). Each Lloyd iteration is a single
pass over the persisted feature rows: within each partition NumPy assigns
every row, for every active run, to its nearest centre (ties to the lower id)
and emits per ``(run, cluster)`` counts and coordinate sums; Spark adds these
partial rows up and at most ``runs x k`` small rows reach the driver. The plan
is the same every iteration, so nothing is recompiled, and an elbow sweep with
restarts costs as many scans as its slowest run needs iterations, not one
scan per fit. Final labels are plain column expressions (``array_min`` over
``(distance, id)`` structs) so they stay in generated JVM code.

Seeded fits start on a small weighted sample (``operators/coresets.py``), where every start
runs k-means++ and converges. One pass over all rows then tells which start is best for each k,
and that one goes on with every row until it no longer changes (``converge``). Fixed starts can
also be given explicitly.

After a fit, clusters are renumbered by ascending centre (lexicographic over
the features), each centre is its members' mean, and the inertia is the sum
of squared distances of members to it.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.missing import as_double_or_null, quoted
from tessera.operators.coresets import fit_on_coreset


@dataclass
class Fit:
    """Result of one run: centres (k x d, renumbered), members and inertia per cluster."""

    k: int
    centres: np.ndarray
    members: np.ndarray
    inertia: np.ndarray
    iterations: int
    converged: bool
    start: int = 0
    assign_centres: np.ndarray | None = None
    features: list[str] = field(default_factory=list)

    @property
    def total_inertia(self) -> float:
        return float(self.inertia.sum())

    def centres_rows(self) -> list[tuple]:
        return [(j, *map(float, self.centres[j]), int(self.members[j]), float(self.inertia[j])) for j in range(self.k)]


def feature_rows(df: DataFrame, key: str, features: list[str], keep: list[str] = ()) -> DataFrame:
    """``(key, keep..., features...)``, features as doubles, for rows with every feature present."""
    out = df.select(*[quoted(c).alias(c) for c in [key, *keep]], *[as_double_or_null(df, f).alias(f) for f in features])
    for f in features:
        out = out.where(F.col(f).isNotNull())
    return out


WEIGHT = "_rows"


def persisted_features(df: DataFrame, key: str, features: list[str], merge_equal: bool = False) -> DataFrame:
    """Feature rows kept in memory (spilling to disk) for the iterations, spread so that every
    core takes part in each pass.

    With ``merge_equal``, rows with equal features become one (with the smallest key) that
    counts as many times: the fit is the same, over far fewer rows when values repeat.
    """
    rows = feature_rows(df, key, features)
    if merge_equal:
        rows = rows.groupBy(*features).agg(F.min(key).alias(key), F.count("*").cast("double").alias(WEIGHT))
    else:
        rows = rows.withColumn(WEIGHT, F.lit(1.0))
    spark = df.sparkSession
    spread = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(spread).persist(StorageLevel.MEMORY_AND_DISK)


def _sq_dist(features: list[str], centre: np.ndarray) -> Column:
    terms = [(F.col(f) - F.lit(float(c))) * (F.col(f) - F.lit(float(c))) for f, c in zip(features, centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest(features: list[str], centres: np.ndarray) -> Column:
    """Index of the nearest centre, ties to the lower index."""
    pairs = [F.struct(_sq_dist(features, c).alias("d"), F.lit(j).alias("j")) for j, c in enumerate(centres)]
    return F.array_min(F.array(*pairs)).getField("j")


def _partials(points: DataFrame, features: list[str], assign_by_run: dict[int, np.ndarray],
              measure_by_run: dict[int, np.ndarray] | None = None) -> dict[int, tuple]:
    """Per run and cluster: members, coordinate sums and squared distances to ``measure`` centres.

    Each partition assigns its rows with NumPy and emits one small row per
    (run, cluster); Spark adds those partial rows up.
    """
    d = len(features)
    runs = {r: np.asarray(c, dtype=float) for r, c in assign_by_run.items()}
    measure = {r: np.asarray(c, dtype=float) for r, c in (measure_by_run or assign_by_run).items()}

    # Runs with the same k are stacked and assigned together: (rows, runs, k) distances.
    groups: dict[int, list[int]] = {}
    for r, c in runs.items():
        groups.setdefault(len(c), []).append(r)
    stacked = {k: np.stack([runs[r] for r in rs]) for k, rs in groups.items()}
    measured = {k: np.stack([measure[r] for r in rs]) for k, rs in groups.items()}

    def partition_sums(batches):
        acc = {k: [np.zeros(len(rs) * k), np.zeros((len(rs) * k, d)), np.zeros(len(rs) * k)] for k, rs in groups.items()}
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            if not len(x):
                continue
            weight = pdf[WEIGHT].to_numpy(dtype=float)
            for k, rs in groups.items():
                n_runs = len(rs)
                diff = x[:, None, None, :] - stacked[k][None]
                a = (diff * diff).sum(axis=3).argmin(axis=2)
                flat = (np.arange(n_runs)[None, :] * k + a).ravel()
                n, s, ss = acc[k]
                n += np.bincount(flat, weights=np.repeat(weight, n_runs), minlength=n_runs * k)
                for i in range(d):
                    s[:, i] += np.bincount(flat, weights=np.repeat(x[:, i] * weight, n_runs), minlength=n_runs * k)
                centre = measured[k][np.arange(n_runs)[None, :], a]
                gap = x[:, None, :] - centre
                ss += np.bincount(flat, weights=((gap * gap).sum(axis=2) * weight[:, None]).ravel(), minlength=n_runs * k)
        rows = []
        for k, rs in groups.items():
            n, s, ss = acc[k]
            for slot in np.nonzero(n)[0]:
                rows.append((rs[slot // k], int(slot % k), int(n[slot]), *map(float, s[slot]), float(ss[slot])))
        yield pd.DataFrame(rows, columns=["run", "cluster", "n", *[f"s{i}" for i in range(d)], "ss"])

    schema = "run int, cluster int, n long, " + ", ".join(f"s{i} double" for i in range(d)) + ", ss double"
    agg = points.select(*features, WEIGHT).mapInPandas(partition_sums, schema).groupBy("run", "cluster").agg(
        F.sum("n").alias("n"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)], F.sum("ss").alias("ss")
    )
    out = {r: (np.zeros(len(c), dtype=np.int64), np.zeros((len(c), d)), np.zeros(len(c))) for r, c in runs.items()}
    for row in agg.collect():
        n, s, ss = out[row["run"]]
        n[row["cluster"]] = row["n"]
        s[row["cluster"]] = [row[f"s{i}"] for i in range(d)]
        ss[row["cluster"]] = row["ss"]
    return out


def lloyd(points: DataFrame, features: list[str], starts: dict[int, np.ndarray], max_iter: int | None = None,
          tol: float = 1e-12) -> dict[int, dict]:
    """Run Lloyd iterations for every start together until each run stops changing.

    Step ``s`` assigns rows to the nearest of the centres ``C[s-1]`` and moves each centre
    to its members' mean (a centre without members stays). A run stops once its centres
    no longer move - its assignment no longer changes - or after ``max_iter`` steps, if given.
    Returns per run: ``assign`` (centres of the final assignment), ``centres`` (means of
    the final members), ``iterations`` and ``converged``.
    """
    state = {r: {"cur": np.array(c, dtype=float), "assign": None, "iterations": 0, "converged": False}
             for r, c in starts.items()}
    for _ in itertools.count() if max_iter is None else range(max_iter):
        active = {r: s["cur"] for r, s in state.items() if not s["converged"]}
        if not active:
            break
        sums = _partials(points, features, active)
        for r, old in active.items():
            n, s, _ = sums[r]
            new = old.copy()
            filled = n > 0
            new[filled] = s[filled] / n[filled][:, None]
            st = state[r]
            st["assign"], st["cur"] = old, new
            st["iterations"] += 1
            scale = 1.0 + float(np.max(np.abs(old))) if old.size else 1.0
            if float(np.max(np.abs(new - old))) <= tol * scale:
                st["converged"] = True
    return {r: {"assign": s["assign"] if s["assign"] is not None else s["cur"], "centres": s["cur"],
                "iterations": s["iterations"], "converged": s["converged"]} for r, s in state.items()}


def _order(centres: np.ndarray) -> np.ndarray:
    """Permutation sorting centres ascending by first coordinate, then the next ones."""
    return np.lexsort(centres.T[::-1])


def _by_size(centres: dict[int, np.ndarray]) -> list[tuple[list[int], np.ndarray]]:
    """Runs of equal k together, with their centres stacked."""
    groups: dict[int, list[int]] = {}
    for run, own in centres.items():
        groups.setdefault(len(own), []).append(run)
    return [(runs, np.stack([centres[r] for r in runs])) for runs in groups.values()]


def _two_nearest(x: np.ndarray, stacked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row and run: the nearest centre, and how much farther away the next one is."""
    diff = x[:, None, None, :] - stacked[None]
    distance = np.sqrt((diff * diff).sum(axis=3))
    nearest = distance.argmin(axis=2)
    if stacked.shape[1] == 1:
        return nearest, np.full(nearest.shape, np.inf)
    two = np.partition(distance, 1, axis=2)
    return nearest, two[..., 1] - two[..., 0]


# Rows near a border between clusters that one task may move about at a time.
BORDER_ROWS = 50_000
_STEPS = 4  # widths of borders per power of two


def _border_widths(points: DataFrame, features: list[str], centres: dict[int, np.ndarray], most: int) -> dict[int, float]:
    """Per run, how far centres may move so that at most ``most`` rows could change cluster.

    Negative where more rows than that lie right on a border.
    """
    groups = _by_size(centres)

    def count(batches):
        found: dict[tuple[int, int], int] = {}
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            for runs, stacked in groups if len(x) else ():
                gaps = _two_nearest(x, stacked)[1]
                widths = np.floor(_STEPS * np.log2(np.maximum(gaps, 1e-30))).clip(max=4000).astype(int)
                for i, run in enumerate(runs):
                    for width, n in zip(*np.unique(widths[:, i], return_counts=True)):
                        found[run, int(width)] = found.get((run, int(width)), 0) + int(n)
        yield pd.DataFrame([(*at, n) for at, n in found.items()], columns=["run", "width", "n"])

    counted = points.select(*features).mapInPandas(count, "run int, width int, n long").groupBy("run", "width").agg(F.sum("n").alias("n"))
    out = {run: -1.0 for run in centres}
    total = dict.fromkeys(centres, 0)
    for row in sorted(counted.collect(), key=lambda r: (r["run"], r["width"])):
        total[row["run"]] += row["n"]
        if total[row["run"]] <= most:
            out[row["run"]] = 2.0 ** min((row["width"] + 1) / _STEPS, 1000) / 2
    return out


def _settle(points: DataFrame, features: list[str], centres: dict[int, np.ndarray], widths: dict[int, float],
            tol: float) -> dict[int, tuple[bool, np.ndarray, np.ndarray]]:
    """Lloyd steps for every run, until it stops changing or a centre has moved by more than its width.

    Rows farther from a border than that keep their cluster and are added up once. The others
    travel to one task per run, which makes all the steps. Returns whether the run has stopped,
    its last assignment's centres and their members' means.
    """
    d, groups = len(features), _by_size(centres)
    columns = ["run", "cluster", "rows", *[f"s{i}" for i in range(d)]]

    def split(batches):
        sums = {run: np.zeros((len(own), d + 1)) for run, own in centres.items()}
        for pdf in batches:
            x, weight = pdf[features].to_numpy(dtype=float), pdf[WEIGHT].to_numpy(dtype=float)
            out = []
            for runs, stacked in groups if len(x) else ():
                nearest, gaps = _two_nearest(x, stacked)
                for i, run in enumerate(runs):
                    border = gaps[:, i] <= 2 * widths[run]
                    own, far = nearest[~border, i], ~border
                    for j, column in enumerate([weight[far], *(x[far] * weight[far, None]).T]):
                        sums[run][:, j] += np.bincount(own, weights=column, minlength=stacked.shape[1])
                    out.append(np.column_stack([np.full(border.sum(), run), np.full(border.sum(), -1), weight[border], x[border]]))
            if out:
                yield pd.DataFrame(np.vstack(out), columns=columns)
        yield pd.DataFrame([(run, j, *row) for run, own in sums.items() for j, row in enumerate(own)], columns=columns)

    def advance(group: pd.DataFrame) -> pd.DataFrame:
        run = int(group["run"].iloc[0])
        border = group["cluster"] == -1
        rows = group.loc[border].sort_values(columns[2:]).to_numpy(dtype=float)
        weight, x = rows[:, 2], rows[:, 3:]
        settled = group.loc[~border, columns[1:]].groupby("cluster").sum().sort_index().to_numpy(dtype=float)
        start = old = centres[run]
        seen = set()
        while True:
            diff = x[:, None, :] - old[None]
            own = (diff * diff).sum(axis=2).argmin(axis=1)
            sums = settled + np.stack([np.bincount(own, weights=c, minlength=len(old)) for c in [weight, *(x * weight[:, None]).T]], axis=1)
            filled = sums[:, 0] > 0
            new = old.copy()
            new[filled] = sums[filled, 1:] / sums[filled, :1]
            stopped = np.abs(new - old).max() <= tol * (1 + np.abs(old).max()) or new.tobytes() in seen
            if stopped or np.sqrt(((new - start) ** 2).sum(axis=1)).max() > widths[run]:
                return pd.DataFrame({"run": [run], "stopped": [stopped], "old": [old.ravel().tolist()], "new": [new.ravel().tolist()]})
            seen.add(new.tobytes())
            old = new

    schema = "run int, cluster int, rows double, " + ", ".join(f"s{i} double" for i in range(d))
    moved = points.select(*features, WEIGHT).mapInPandas(split, schema).groupBy("run").applyInPandas(
        advance, "run int, stopped boolean, old array<double>, new array<double>"
    )
    return {r["run"]: (r["stopped"], np.array(r["old"]).reshape(-1, d), np.array(r["new"]).reshape(-1, d)) for r in moved.collect()}


def converge(points: DataFrame, features: list[str], starts: dict[int, np.ndarray], tol: float = 1e-12) -> dict[int, dict]:
    """Exact Lloyd iterations for every start until it stops changing, in few passes over the rows.

    The result is that of :func:`lloyd`. Close to the end only rows near the borders between
    clusters still change, so each round makes many steps with two passes over all rows. A run
    also stops when its centres come back to an earlier state.
    """
    state = {r: np.asarray(c, dtype=float) for r, c in starts.items()}
    out: dict[int, dict] = {}
    seen = {(r, c.tobytes()) for r, c in state.items()}
    rounds = 0
    while state:
        rounds += 1
        widths = _border_widths(points, features, state, BORDER_ROWS)
        for r, (stopped, old, new) in _settle(points, features, state, widths, tol).items():
            if stopped or (r, new.tobytes()) in seen:
                out[r] = {"assign": old, "centres": new, "iterations": rounds, "converged": True}
                del state[r]
            else:
                seen.add((r, new.tobytes()))
                state[r] = new
    return out


def fit_runs(points: DataFrame, key: str, features: list[str], starts: dict[int, np.ndarray],
             max_iter: int | None = None, renumber: bool = True) -> dict[int, Fit]:
    """Fit every start; clusters are renumbered by ascending centre unless ``renumber`` is off,
    in which case they keep the order of the starting centres. Members are counted after
    renumbering, so that a row between two centres counts where its label puts it."""
    if WEIGHT not in points.columns:
        points = points.withColumn(WEIGHT, F.lit(1.0))
    runs = converge(points, features, starts) if max_iter is None else lloyd(points, features, starts, max_iter)
    for res in runs.values():
        order = _order(res["centres"]) if renumber else np.arange(len(res["centres"]))
        res["assign"], res["centres"] = res["assign"][order], res["centres"][order]
    stats = _partials(points, features, {r: res["assign"] for r, res in runs.items()},
                      {r: res["centres"] for r, res in runs.items()})
    fits = {}
    for r, res in runs.items():
        members, sums, inertia = stats[r]
        filled = members > 0
        res["centres"][filled] = sums[filled] / members[filled][:, None]
        fits[r] = Fit(
            k=len(res["centres"]),
            centres=res["centres"],
            members=members,
            inertia=inertia,
            iterations=res["iterations"],
            converged=res["converged"],
            assign_centres=res["assign"],
            features=list(features),
        )
    return fits


CORESET_ROWS = 20_000


def fit_many(df: DataFrame, key: str, features: list[str], ks: list[int], seed: int | str, n_init: int = 10) -> dict[int, Fit]:
    """Best of ``n_init`` seeded starts for each k.

    All starts converge on a coreset and are compared over all rows. The one with the lowest
    inertia then converges over all rows; if that leaves a cluster without members, the next
    one is tried.
    """
    points = persisted_features(df, key, features, merge_equal=True)
    try:
        specs = {i: (k, f"{seed}:{s}") for i, (k, s) in enumerate(itertools.product(ks, range(n_init)))}
        centres = fit_on_coreset(points, key, features, WEIGHT, specs, CORESET_ROWS, seed)
        compared = _partials(points, features, centres)
        order = sorted(specs, key=lambda r: (bool((compared[r][0] == 0).any()), float(compared[r][2].sum()), r))
        waiting = {k: [r for r in order if specs[r][0] == k] for k in ks}
        best: dict[int, Fit] = {}
        while waiting:
            tried = {k: runs.pop(0) for k, runs in waiting.items()}
            for r, fit in fit_runs(points, key, features, {r: centres[r] for r in tried.values()}).items():
                fit.start = r % n_init
                if fit.k not in best or (fit.members > 0).all():
                    best[fit.k] = fit
            waiting = {k: runs for k, runs in waiting.items() if runs and (best[k].members == 0).any()}
    finally:
        points.unpersist()
    return best


def fit_kmeans(df: DataFrame, key: str, features: list[str], k: int, seed: int | str, n_init: int = 10) -> Fit:
    return fit_many(df, key, features, [k], seed, n_init)[k]


def assign(df: DataFrame, fit: Fit, features: list[str] | None = None, column: str = "cluster") -> DataFrame:
    """Append the nearest-centre cluster (NULL when a feature is missing)."""
    features = features or fit.features
    present = None
    for f in features:
        p = F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
        present = p if present is None else present & p
    centres = fit.assign_centres if fit.assign_centres is not None else fit.centres
    scaled = [F.col(f).cast("double").alias(f"_kf{i}") for i, f in enumerate(features)]
    names = [f"_kf{i}" for i in range(len(features))]
    tmp = df.select("*", *scaled)
    return tmp.withColumn(column, F.when(present, nearest(names, centres))).drop(*names)


def separation(rows: DataFrame, features: list[str], centres: dict[int, np.ndarray]) -> DataFrame:
    """``k``, ``inertia`` and ``silhouette`` of several clusterings of the same rows, in one scan.

    A row's silhouette is how much nearer its own centre is than the next one, as a share of
    the latter's distance; 0 where both are on the row. The mean over all rows is returned.
    """

    def measure(batches):
        sums = {k: np.zeros(3) for k in centres}
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            for k, own in centres.items() if len(x) else ():
                diff = x[:, None, :] - own[None]
                near, following = np.partition(np.sqrt((diff * diff).sum(axis=2)), 1, axis=1)[:, :2].T
                score = np.divide(following - near, following, out=np.zeros(len(x)), where=following > 0)
                sums[k] += len(x), (near * near).sum(), score.sum()
        yield pd.DataFrame([(k, *s) for k, s in sums.items()], columns=["k", "rows", "squares", "scores"])

    measured = rows.select(*features).mapInPandas(measure, "k int, rows double, squares double, scores double")
    return measured.groupBy("k").agg(F.sum("squares").alias("inertia"), (F.sum("scores") / F.sum("rows")).alias("silhouette"))


def fixed_start_points(df: DataFrame, key: str, rank: Column, k: int, features: list[str]) -> np.ndarray:
    """The ``k`` rows with the smallest ``rank`` (ties by key) as starting centres, in that order."""
    rows = df.select(rank.alias("_r"), quoted(key).alias(key), *features).orderBy("_r", key).limit(k).collect()
    return np.array([[r[f] for f in features] for r in rows], dtype=float)


def centres_frame(spark, fit: Fit, features: list[str]):
    """Centres as a table: cluster, coordinates, members and inertia."""
    cols = ", ".join(f"{f} double" for f in features)
    return spark.createDataFrame(fit.centres_rows(), f"cluster int, {cols}, members bigint, inertia double")
