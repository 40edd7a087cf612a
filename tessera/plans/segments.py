"""Shopper segmentation and the datasets built on its segments.

Shoppers are split 90.25 / 4.75 / 5 (seed 123); age, income and spending score
are min-max scaled with the train range; train rows with all three present form
four k-means segments (best of 10 seeded starts, seed 42), numbered by
ascending centre and named. The elbow table comes from the same sweep over k = 2..11 (10
starts each). The fitted
state - scaler ranges and centres, a few hundred numbers - is saved under the
work folder keyed by the input files and parameters, so every job below reuses
one fit; applying it is a projection.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import random_category, random_int
from tessera.operators import distributions, kmeans, scaling, splits
from tessera.session import work_dir
from tessera.sources import fs
from tessera.sources.saved import publish_version, result_key, saved_result
from tessera.sources.tables import read_table, table_path

FEATURES = ["age", "annual_income", "spending_score"]
KEY = "customer_id"
SPLIT_SEED = 123
KMEANS_SEED = 42
N_INIT = 10
MODEL_VERSION = "segment-model-4"

# Segment names by cluster number (clusters numbered by ascending age, income, score centre).
SEGMENT_NAMES = ["young_ballers", "old_poor", "young_spending_above", "frugal"]

# Seeded extra attributes per shopper: values and weights.
TRANSPORTATION = (["personal_vehicle", "walking", "dropoff"], [0.75, 0.05, 0.2])
HAIR_COLORS = ["black", "brown", "blonde", "grey", "other"]
ATTRIBUTE_SEED = 123


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def split_shoppers(df: DataFrame) -> DataFrame:
    return splits.assign_splits(df, [KEY], SPLIT_SEED, lambda n: splits.holdout_sizes(n, 0.05, 0.05))


ELBOW_KS = list(range(2, 12))


def _fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every k on the scaled train rows in one sweep. One row per (k, cluster)."""
    split = split_shoppers(shoppers(spark, data_dir))
    train = split.where(F.col("split") == "train")
    fitted = scaling.fit_minmax(train, FEATURES)
    scaled = scaling.apply_minmax(train.select(KEY, *FEATURES), fitted)
    fits = kmeans.fit_many(scaled, KEY, FEATURES, ELBOW_KS, KMEANS_SEED, N_INIT)
    rows = []
    for k, fit in sorted(fits.items()):
        for j in range(fit.k):
            rows.append((
                k, j, SEGMENT_NAMES[j] if k == len(SEGMENT_NAMES) else None, int(fit.members[j]), float(fit.inertia[j]),
                *[float(v) for v in fit.centres[j]], *[float(v) for v in fit.assign_centres[j]],
                *[float(fitted[f][0]) for f in FEATURES], *[float(fitted[f][1]) for f in FEATURES],
            ))
    cols = (
        ["k int", "cluster int", "segment string", "members bigint", "inertia double"]
        + [f"{f} double" for f in FEATURES]
        + [f"assign_{f} double" for f in FEATURES]
        + [f"min_{f} double" for f in FEATURES]
        + [f"max_{f} double" for f in FEATURES]
    )
    return spark.createDataFrame(rows, ", ".join(cols))


def saved_fits(spark: SparkSession, data_dir: str) -> list:
    """The saved fits (one row per k and cluster), fitting all of them on first use."""
    key = f"{MODEL_VERSION}\n" + fs.fingerprint(spark, [table_path(data_dir, "shoppers")])
    model = saved_result(spark, work_dir(spark, "segment_models"), key, lambda: _fit_model(spark, data_dir))
    return sorted(model.collect(), key=lambda r: (r["k"], r["cluster"]))


def segment_model(spark: SparkSession, data_dir: str) -> list:
    """The four named segments with their centres and scaling."""
    return [r for r in saved_fits(spark, data_dir) if r["k"] == len(SEGMENT_NAMES)]


def _scaler(model: list) -> dict[str, tuple]:
    first = model[0]
    return {f: (first[f"min_{f}"], first[f"max_{f}"]) for f in FEATURES}


def segment_expr(model: list, scaled_cols: list[str]):
    """Segment name of the nearest centre over scaled columns; NULL if any is missing."""
    centres = np.array([[r[f"assign_{f}"] for f in FEATURES] for r in model])
    present = None
    for c in scaled_cols:
        p = F.col(c).isNotNull()
        present = p if present is None else present & p
    names = F.array(*[F.lit(r["segment"]) for r in model])
    return F.when(present, F.element_at(names, kmeans.nearest(scaled_cols, centres) + 1))


def segmented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper with split, scaled features (``scaled_*``) and segment."""
    model = segment_model(spark, data_dir)
    fitted = _scaler(model)
    split = split_shoppers(shoppers(spark, data_dir))
    scaled = [scaling.scaled_expr(F.col(f).cast("double"), *fitted[f]).alias(f"scaled_{f}") for f in FEATURES]
    out = split.select("*", *scaled)
    return out.withColumn("segment", segment_expr(model, [f"scaled_{f}" for f in FEATURES]))


def shopper_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train shoppers with their named segment.

    Also writes the elbow table (k = 2..11, 10 starts, seed 42), the four centres in
    scaled and original units, and the validate and test rows with scaled features.
    """
    model = segment_model(spark, data_dir)
    seg = segmented(spark, data_dir)
    base = work_dir(spark, "shopper_segmentation", result_key(data_dir))
    train = seg.where(F.col("split") == "train")
    totals: dict[int, float] = {}
    for r in saved_fits(spark, data_dir):
        totals[r["k"]] = totals.get(r["k"], 0.0) + r["inertia"]
    elbow = spark.createDataFrame(sorted(totals.items()), "k int, inertia double")
    publish_version(spark, elbow, f"{base}/elbow")
    fitted = _scaler(model)
    centre_rows = []
    for r in model:
        raw = [r[f] * (fitted[f][1] - fitted[f][0]) + fitted[f][0] for f in FEATURES]
        centre_rows.append((r["cluster"], r["segment"], *[r[f] for f in FEATURES], *raw))
    centre_cols = ", ".join([f"scaled_{f} double" for f in FEATURES] + [f"{f} double" for f in FEATURES])
    publish_version(spark, spark.createDataFrame(centre_rows, f"cluster int, segment string, {centre_cols}"),
                    f"{base}/centres")
    holdout = seg.where(F.col("split") != "train").select(KEY, "split", *[f"scaled_{f}" for f in FEATURES])
    publish_version(spark, holdout, f"{base}/holdout", partition_by=["split"])
    return train.select(KEY, "gender", *FEATURES, "segment")


def train_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train shoppers with a segment (all three features present)."""
    seg = segmented(spark, data_dir)
    return seg.where((F.col("split") == "train") & F.col("segment").isNotNull())


def segment_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members and mean raw age, income and score per segment."""
    return train_segments(spark, data_dir).groupBy("segment").agg(
        F.count("*").alias("members"), *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES]
    )


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train shoppers per segment; every segment appears."""
    model = segment_model(spark, data_dir)
    names = spark.createDataFrame([(r["segment"],) for r in model], "segment string")
    counts = train_segments(spark, data_dir).groupBy("segment").agg(F.count("*").alias("members"))
    return F.broadcast(names).join(counts, "segment", "left").select(
        "segment", F.coalesce("members", F.lit(0)).cast("long").alias("members")
    )


def segment_facet_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, 10 x 10 binned scaled income against score with mean scaled age."""
    train = train_segments(spark, data_dir).select(
        "segment", F.col("scaled_annual_income").alias("x"), F.col("scaled_spending_score").alias("y"),
        F.col("scaled_age").alias("age"),
    )
    return distributions.binned_scatter(train, "segment", "x", "y", "age", 10)


def segment_predict_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and test shoppers assigned to the train segments with the train scaling."""
    seg = segmented(spark, data_dir)
    return seg.where(F.col("split") != "train").select(KEY, "split", "segment")


def with_attributes(df: DataFrame) -> DataFrame:
    """Seeded transportation, group size and hair colour per customer_id."""
    key = F.col(KEY)
    values, weights = TRANSPORTATION
    return df.withColumns({
        "transportation": random_category(ATTRIBUTE_SEED, "transportation", key, values, weights),
        "group_size": random_int(ATTRIBUTE_SEED, "group_size", key, 1, 10),
        "hair_color": random_category(ATTRIBUTE_SEED, "hair_color", key, HAIR_COLORS),
    })


def attributed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_attributes(train_segments(spark, data_dir)).select(
        KEY, "gender", "transportation", "group_size", "hair_color", "segment"
    )


def shopper_segment_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented train shoppers with seeded attributes, written as one dataset per segment."""
    out = attributed_segments(spark, data_dir)
    publish_version(spark, out, work_dir(spark, "segment_datasets", result_key(data_dir)), partition_by=["segment"])
    return out


def training_set(df: DataFrame, features: list[str], target: str, excluded: list[str]) -> DataFrame:
    """``(key, features..., target)``; a feature that built the target is an error."""
    leaked = [f for f in features if f in excluded]
    if leaked:
        raise ValueError(f"features {leaked} were used to build the target")
    return df.select(KEY, *features, F.col(target).alias("target"))


def cluster_as_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transportation from gender, segment, group size and hair colour."""
    return training_set(attributed_segments(spark, data_dir), ["gender", "segment", "group_size", "hair_color"],
                        "transportation", excluded=FEATURES)


def cluster_as_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the segment from gender, transportation, group size and hair colour."""
    return training_set(attributed_segments(spark, data_dir), ["gender", "transportation", "group_size", "hair_color"],
                        "segment", excluded=FEATURES)


def _scaled_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All shoppers with every feature present, scaled over these rows."""
    used = kmeans.feature_rows(shoppers(spark, data_dir), KEY, FEATURES)
    return scaling.apply_minmax(used, scaling.fit_minmax(used, FEATURES))


def shopper_elbow_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per k = 2..11: centres (scaled), members and inertia of each cluster. The fits are saved."""

    def fit() -> DataFrame:
        fits = kmeans.fit_many(_scaled_shoppers(spark, data_dir), KEY, FEATURES, ELBOW_KS, KMEANS_SEED, N_INIT)
        rows = [(k, *row) for k, fit in sorted(fits.items()) for row in fit.centres_rows()]
        cols = ", ".join(f"{f} double" for f in FEATURES)
        return spark.createDataFrame(rows, f"k int, cluster int, {cols}, members bigint, inertia double")

    key = f"elbow {MODEL_VERSION}\n" + fs.fingerprint(spark, [table_path(data_dir, "shoppers")])
    return saved_result(spark, work_dir(spark, "segment_models"), key, fit)


def shopper_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How clearly each k = 2..11 separates the shoppers, and the k that does so best."""
    centres: dict[int, list] = {}
    for r in shopper_elbow_curve(spark, data_dir).orderBy("k", "cluster").collect():
        centres.setdefault(r["k"], []).append([r[f] for f in FEATURES])
    scores = kmeans.separation(_scaled_shoppers(spark, data_dir), FEATURES, {k: np.array(c) for k, c in centres.items()}).collect()
    best = min(scores, key=lambda r: (-r["silhouette"], r["k"]))["k"] if scores else None
    rows = [(r["k"], centres[r["k"]], r["inertia"], r["silhouette"], r["k"] == best) for r in sorted(scores)]
    return spark.createDataFrame(rows, "k int, centres array<array<double>>, inertia double, silhouette double, chosen boolean")


def segment_profile_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment and gender (as stored; NULL kept as its own group): members and mean raw
    age, income and spending score of the segmented train shoppers."""
    return train_segments(spark, data_dir).groupBy("segment", "gender").agg(
        F.count("*").alias("members"), *[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES]
    )
