"""K-means studies of the 2-D points: fixed-start Lloyd runs, elbow curves and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import label_prefix
from tessera.functions.hashing import md5_prefix_rank
from tessera.operators import kmeans
from tessera.session import work_dir
from tessera.sources.saved import publish_version, result_key
from tessera.sources.tables import read_table

FEATURES = ["x", "y"]
KEY = "point_id"
FIXED_START_PREFIX = "7:"
SEED = 123


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points")


def fixed_start_fits(spark: SparkSession, data_dir: str, ks: list[int], max_iter: int = 20) -> dict[int, kmeans.Fit]:
    """Lloyd runs from the points with the smallest md5-prefix rank, one run per k, together."""
    pts = kmeans.persisted_features(points(spark, data_dir), KEY, FEATURES)
    try:
        first = kmeans.fixed_start_points(pts, KEY, md5_prefix_rank(FIXED_START_PREFIX, F.col(KEY)), max(ks), FEATURES)
        starts = {k: first[:k] for k in ks}
        return kmeans.fit_runs(pts, KEY, FEATURES, starts, max_iter=max_iter, renumber=False)
    finally:
        pts.unpersist()


def lloyd_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four clusters from fixed starts, 20 steps at most: centre, members and inertia."""
    fit = fixed_start_fits(spark, data_dir, [4])[4]
    rows = [(j, float(fit.centres[j][0]), float(fit.centres[j][1]), int(fit.members[j]), float(fit.inertia[j]))
            for j in range(fit.k)]
    return spark.createDataFrame(rows, "cluster int, x double, y double, members bigint, inertia double")


def elbow_curve_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total inertia for k = 2..11, each from fixed starts."""
    fits = fixed_start_fits(spark, data_dir, list(range(2, 12)))
    return spark.createDataFrame([(k, fits[k].total_inertia) for k in sorted(fits)], "k int, inertia double")


def labelled_points(df: DataFrame, fits: dict[int, kmeans.Fit]) -> DataFrame:
    """``(point_id, k, cluster, x, y)`` for every point with both coordinates, in one scan."""
    used = kmeans.feature_rows(df, KEY, FEATURES)
    items = [F.struct(F.lit(k).alias("k"), kmeans.nearest(FEATURES, f.assign_centres).alias("cluster"))
             for k, f in sorted(fits.items())]
    return used.select(KEY, "x", "y", F.inline(F.array(*items))).select(KEY, "k", "cluster", "x", "y")


def multi_k_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of every point under fits with k = 2, 3, 4 and 5."""
    df = points(spark, data_dir)
    fits = kmeans.fit_many(df, KEY, FEATURES, [2, 3, 4, 5], SEED)
    return labelled_points(df, fits)


def point_cluster_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text labels ``cluster_N`` from a four-cluster fit (seed 123)."""
    df = points(spark, data_dir)
    fit = kmeans.fit_kmeans(df, KEY, FEATURES, 4, SEED)
    used = kmeans.feature_rows(df, KEY, FEATURES)
    return used.select(KEY, "x", "y", label_prefix(kmeans.nearest(FEATURES, fit.assign_centres)).alias("label"))


def point_cluster_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels under k = 4 and k = 8; both centre tables are written to the work folder."""
    df = points(spark, data_dir)
    fits = kmeans.fit_many(df, KEY, FEATURES, [4, 8], SEED)
    base = work_dir(spark, "point_cluster_study", result_key(data_dir))
    for k, fit in fits.items():
        publish_version(spark, kmeans.centres_frame(spark, fit, FEATURES), f"{base}/centres_k{k}")
    used = kmeans.feature_rows(df, KEY, FEATURES)
    return used.select(
        KEY, "x", "y",
        kmeans.nearest(FEATURES, fits[4].assign_centres).alias("cluster_4"),
        kmeans.nearest(FEATURES, fits[8].assign_centres).alias("cluster_8"),
    )


# DuckDB reference SQL: fixed-start Lloyd runs as a recursive query of exactly 20 steps
# (once no assignment changes, further steps leave the centres as they are). ``kk`` is
# each run's k; a row joins the nearest centre, ties to the lower number, and a centre
# without members stays.
_FIXED_START_STEPS = 20


def fixed_start_lloyd_sql(table: str, key: str, features: list[str], ks: list[int],
                          steps: int = _FIXED_START_STEPS, prefix: str = FIXED_START_PREFIX) -> str:
    """The recursive reference query; it ends with a ``members`` CTE of (kk, cluster,
    centre coordinates c_<feature>, members, inertia)."""
    present = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f})" for f in features)
    dist = " + ".join(f"(p.{f} - c.c_{f}) * (p.{f} - c.c_{f})" for f in features)
    gap = " + ".join(f"(a.{f} - f.c_{f}) * (a.{f} - f.c_{f})" for f in features)
    coords = ", ".join(f"c_{f}" for f in features)
    feats = ", ".join(features)
    moved = ", ".join(f"coalesce(avg({f}) FILTER (WHERE cluster = a), c_{f})" for f in features)
    return f"""
WITH RECURSIVE pts AS (SELECT {key} AS rid, {feats} FROM {table} WHERE {present}),
ranked AS (
    SELECT {feats}, row_number() OVER (
        ORDER BY ('0x' || substr(md5('{prefix}' || CAST(rid AS VARCHAR)), 1, 15))::BIGINT, rid) - 1 AS cluster
    FROM pts),
runs AS (SELECT unnest({list(ks)}) AS kk),
c(step, kk, cluster, {coords}) AS (
    SELECT 0, kk, cluster, {feats} FROM ranked, runs WHERE cluster < kk
    UNION ALL
    SELECT step + 1, kk, cluster, {moved}
    FROM (
        SELECT *, min(CASE WHEN d = md THEN cluster END) OVER (PARTITION BY kk, rid) AS a
        FROM (SELECT c.*, p.rid, {", ".join(f"p.{f}" for f in features)}, {dist} AS d,
                     min({dist}) OVER (PARTITION BY c.kk, p.rid) AS md
              FROM c, pts p))
    WHERE step < {steps}
    GROUP BY step, kk, cluster, {coords}),
assigned AS (
    SELECT kk, rid, {feats}, min(CASE WHEN d = md THEN cluster END) AS cluster FROM (
        SELECT c.kk, c.cluster, p.rid, {", ".join(f"p.{f}" for f in features)}, {dist} AS d,
               min({dist}) OVER (PARTITION BY c.kk, p.rid) AS md
        FROM c, pts p WHERE c.step = {steps} - 1)
    GROUP BY kk, rid, {feats}),
final AS (SELECT kk, cluster, {coords} FROM c WHERE step = {steps}),
members AS (
    SELECT f.kk, f.cluster, {", ".join(f"f.c_{f}" for f in features)}, count(a.rid) AS members,
           coalesce(sum({gap}), 0.0) AS inertia
    FROM final f LEFT JOIN assigned a ON a.kk = f.kk AND a.cluster = f.cluster
    GROUP BY f.kk, f.cluster, {", ".join(f"f.c_{f}" for f in features)})
"""


LLOYD_FIXED_START_SQL = (
    fixed_start_lloyd_sql("points", KEY, FEATURES, [4])
    + "SELECT CAST(cluster AS INTEGER) AS cluster, c_x AS x, c_y AS y, members, inertia FROM members"
)

ELBOW_CURVE_FIXED_START_SQL = (
    fixed_start_lloyd_sql("points", KEY, FEATURES, list(range(2, 12)))
    + "SELECT CAST(kk AS INTEGER) AS k, sum(inertia) AS inertia FROM members GROUP BY kk"
)
