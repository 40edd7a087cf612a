"""Property rows for modelling the valuation log error, with everything fitted on train rows.

The snapshot is split first; fences, sparsity rules, scaling ranges, indicator levels,
clusters and linear models then learn from train rows alone and are applied to all rows as
projections. Each fit is a few numbers (or a table of levels) and is written to the work
folder, so that new rows can be treated alike.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import COUNTY_NAMES, recode
from tessera.functions.missing import as_double_or_null, missing_count_expr
from tessera.operators import association, kmeans, quantiles, scaling, sparsity, splits
from tessera.operators.encoding import level_vectors
from tessera.plans.property import ROW_KEY, SCALED_MEASURES, SPLIT_SEED, keyed_snapshot, property_clean
from tessera.session import work_dir
from tessera.sources.saved import publish_version, result_key

KEPT_COLUMNS = [
    "fips", "latitude", "longitude", "bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "fullbathcnt",
    "roomcnt", "unitcnt", "yearbuilt", "regionidzip", "taxvaluedollarcnt", "taxamount", "lotsizesquarefeet",
    "assessmentyear", "propertyzoningdesc", "propertycountylandusecode", "logerror", "transactiondate", "heating",
    "property_type",
]
TEXT_COLUMNS = ["fips", "propertyzoningdesc", "propertycountylandusecode", "heating", "property_type"]
CLUSTER_FEATURES = ["latitude", "longitude", "calculatedfinishedsquarefeet", "taxvaluedollarcnt"]
CLUSTERS, CLUSTER_SEED = 4, 42


def _folder(spark: SparkSession, data_dir: str, name: str) -> str:
    return work_dir(spark, name, result_key(data_dir))


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def cleaning_status(rows: DataFrame, lower: float, upper: float, kept: list[str]) -> Column:
    """``outlier``, ``sparse`` or ``kept`` by fitted fences of the log error and the columns that pruning kept."""
    error = as_double_or_null(rows, "logerror")
    inside = F.coalesce((error < F.lit(upper)) & (error > F.lit(lower)), F.lit(False))
    present = F.lit(len(kept)) - missing_count_expr(rows, kept)
    return F.when(~inside, "outlier").when(present < sparsity.row_threshold(len(kept), 0.75), "sparse").otherwise("kept")


def property_train_fit_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot row with its split and whether cleaning rules fitted on train rows keep it.

    ``status`` is ``outlier`` (log error missing or outside the fences), ``sparse`` (too few
    values in the columns that remain) or ``kept``. Writes the fences and columns, and the
    kept rows as train, validate and test tables.
    """
    rows = splits.assign_splits(
        keyed_snapshot(spark, data_dir), ROW_KEY, SPLIT_SEED, lambda n: splits.holdout_sizes(n, 0.2, 0.25)
    )
    upper, lower = quantiles.iqr_fences(_train(rows), ["logerror"])["logerror"]
    inside = cleaning_status(rows, lower, upper, []) != "outlier"
    pruning = sparsity.fit_column_pruning(_train(rows).where(inside), 0.5, exempt=[*ROW_KEY, "split"])
    kept = [c for c in pruning.kept if c not in (*ROW_KEY, "split")]
    status = cleaning_status(rows, lower, upper, kept)
    values = {c: F.col(c) if c in kept else F.lit(None).cast(rows.schema[c].dataType) for c in KEPT_COLUMNS}
    values["fips"] = recode(values["fips"], COUNTY_NAMES)
    out = rows.select(
        F.col("record_id").alias("id"), "sale_id", "split", status.alias("status"), *[v.alias(c) for c, v in values.items()]
    )
    folder = _folder(spark, data_dir, "property_train_fit")
    rules = spark.createDataFrame([(lower, upper, kept)], "lower double, upper double, columns array<string>")
    publish_version(spark, rules, f"{folder}/rules")
    publish_version(spark, out.where("status = 'kept'").drop("status"), f"{folder}/rows", partition_by=["split"])
    return out


def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return property_train_fit_clean(spark, data_dir).where("status = 'kept'")


def property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with scaled measures and the names of their indicators.

    Levels are a table joined by value, so a column may have any number of them. Writes the
    ranges and the levels.
    """
    rows = _kept(spark, data_dir)
    folder = _folder(spark, data_dir, "property_features")
    ranges = scaling.fit_minmax(_train(rows), SCALED_MEASURES)
    publish_version(spark, scaling.minmax_table(spark, ranges), f"{folder}/ranges")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in TEXT_COLUMNS])
    levels = _train(rows).select(F.inline(values)).where("level is not null").distinct()
    levels = publish_version(spark, levels, f"{folder}/levels")
    first = {r["column_name"]: r["level"] for r in levels.groupBy("column_name").agg(F.min("level").alias("level")).collect()}
    out = rows
    for c in TEXT_COLUMNS:
        of_column = levels.where((F.col("column_name") == c) & (F.col("level") != F.lit(first.get(c))))
        named = of_column.select(F.col("level").alias(c), F.concat(F.lit(f"{c}_"), "level").alias(f"is_{c}"))
        out = out.join(named, c, "left")
    indicators = F.sort_array(F.array_compact(F.array(*[F.col(f"is_{c}") for c in TEXT_COLUMNS])))
    scaled = scaling.apply_minmax(out, ranges)
    return scaled.select("id", "sale_id", "split", "logerror", *SCALED_MEASURES, indicators.alias("indicators"))


def ridge(train: DataFrame, vector: str, label: str, penalty: float = 1.0) -> LinearRegressionModel:
    """The linear model with the least sum of squared errors plus ``penalty`` times its squared weights."""
    n, spread = train.agg(F.count("*"), F.stddev_samp(label)).first()
    # Spark averages the errors, and scales the penalty by the label's deviation.
    fit = LinearRegression(featuresCol=vector, labelCol=label, regParam=penalty * (spread or 0.0) / n, standardization=False, solver="l-bfgs", tol=1e-14, maxIter=5000)
    return fit.fit(train)


def property_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error predicted from all features, with an indicator for every text level, and by its mean.

    Writes the features' places, a vector of them per row, the model's weights, and the root mean
    squared error per split.
    """
    folder = _folder(spark, data_dir, "property_error_model")
    rows = property_features(spark, data_dir)
    vectors, names = level_vectors(rows, _train(rows), SCALED_MEASURES, "indicators", "features")
    vectors = publish_version(spark, vectors.select("id", "sale_id", "split", "logerror", *SCALED_MEASURES, "features"), f"{folder}/vectors")
    complete = reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in SCALED_MEASURES])
    used = _train(vectors).where(complete)
    model = ridge(used, "features", "logerror")
    weights = [(None, "intercept", float(model.intercept))] + [(i, n, float(w)) for i, (n, w) in enumerate(zip(names, model.coefficients.toArray()))]
    publish_version(spark, spark.createDataFrame(weights, "place int, feature string, weight double"), f"{folder}/model")
    baseline = used.agg(F.avg("logerror")).first()[0]
    out = model.transform(vectors).select(
        "id", "sale_id", "split", "logerror", F.lit(baseline).cast("double").alias("baseline"), F.when(complete, F.col("prediction")).alias("prediction")
    )
    errors = out.where("prediction is not null").groupBy("split").agg(
        *[F.sqrt(F.avg((F.col(m) - F.col("logerror")) ** 2)).alias(m) for m in ("baseline", "prediction")]
    )
    publish_version(spark, errors, f"{folder}/errors")
    return out


def property_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows with their cluster by place, size and value; NULL if one of these is missing.

    Writes the scaling, the centres, and members, mean features and mean log error per cluster.
    """
    rows = _kept(spark, data_dir).select("id", "sale_id", "split", *CLUSTER_FEATURES, "logerror")
    folder = _folder(spark, data_dir, "property_clusters")
    ranges = scaling.fit_minmax(_train(rows), CLUSTER_FEATURES)
    scaled = {f"scaled_{f}": scaling.scaled_expr(as_double_or_null(rows, f), *ranges[f]) for f in CLUSTER_FEATURES}
    rows = rows.withColumns(scaled)
    keyed = _train(rows).withColumn("row_key", F.xxhash64("id", "sale_id"))
    fit = kmeans.fit_kmeans(keyed, "row_key", list(scaled), CLUSTERS, CLUSTER_SEED)
    out = kmeans.assign(rows, fit).drop(*scaled)
    publish_version(spark, scaling.minmax_table(spark, ranges), f"{folder}/ranges")
    publish_version(spark, kmeans.centres_frame(spark, fit, list(scaled)), f"{folder}/centres")
    means = out.where("cluster is not null").groupBy("cluster").agg(
        F.count("*").alias("members"), *[F.avg(c).alias(c) for c in [*CLUSTER_FEATURES, "logerror"]]
    )
    publish_version(spark, means, f"{folder}/clusters")
    return out.select("id", "sale_id", "split", *CLUSTER_FEATURES, "logerror", "cluster")


def _moments(rows: DataFrame, terms: list[Column]) -> dict[int, np.ndarray]:
    """Per cluster, the sums of products of every two terms."""
    pairs = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy("cluster").agg(*[F.sum(terms[i] * terms[j]).alias(f"s{i}_{j}") for i, j in pairs])
    out = {}
    for row in sums.collect():
        out[row["cluster"]] = m = np.zeros((len(terms), len(terms)))
        for i, j in pairs:
            m[i, j] = m[j, i] = row[f"s{i}_{j}"]
    return out


def property_cluster_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log error predicted by its mean, by one linear model and by a linear model per cluster.

    Least squares needs only sums of products, so Spark makes one pass and the driver solves
    five equations per model. Writes the models and the error per split and model.
    """
    rows = property_clusters(spark, data_dir).where("cluster is not null")
    folder = _folder(spark, data_dir, "property_cluster_models")
    rows = publish_version(spark, rows, f"{folder}/input")
    stats = _train(rows).agg(*[f(c).alias(f"{n}_{c}") for c in CLUSTER_FEATURES for n, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    centred = {c: (F.col(c) - F.lit(stats[f"mean_{c}"])) / F.lit(stats[f"sd_{c}"] or 1.0) for c in CLUSTER_FEATURES}
    terms = [F.lit(1.0), *centred.values()]
    moments = _moments(_train(rows), [*terms, F.col("logerror")])
    total = sum(moments.values())

    def solve(m: np.ndarray) -> list[float]:
        return [float(b) for b in np.linalg.pinv(m[:-1, :-1], rcond=1e-13, hermitian=True) @ m[:-1, -1]]

    def predicted(weights: list[float]) -> Column:
        return reduce(lambda a, b: a + b, [F.lit(w) * t for w, t in zip(weights, terms)])

    single, by_cluster = solve(total), {j: solve(m) for j, m in sorted(moments.items())}
    of_cluster = F.coalesce(*[F.when(F.col("cluster") == j, predicted(w)) for j, w in by_cluster.items()])
    out = rows.select(
        "id", "sale_id", "split", "cluster", "logerror", F.lit(float(total[0, -1] / total[0, 0])).alias("baseline"),
        predicted(single).alias("single_model"), of_cluster.alias("cluster_model"),
    )
    scale = [(c, float(stats[f"mean_{c}"]), float(stats[f"sd_{c}"] or 1.0)) for c in CLUSTER_FEATURES]
    mean = float(total[0, -1] / total[0, 0])
    fitted = [(j, mean, w[0], [(*s, b) for s, b in zip(scale, w[1:])]) for j, w in [(None, single), *by_cluster.items()]]
    kinds = "cluster int, baseline double, intercept double, features array<struct<name: string, mean: double, sd: double, weight: double>>"
    publish_version(spark, spark.createDataFrame(fitted, kinds), f"{folder}/models")
    models = ["baseline", "single_model", "cluster_model"]
    errors = out.groupBy("split").agg(*[F.sqrt(F.avg((F.col(m) - F.col("logerror")) ** 2)).alias(m) for m in models])
    publish_version(spark, errors, f"{folder}/errors")
    return out


def logerror_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the log error's variance each property attribute explains, with an F test."""
    return association.explained_variance(property_clean(spark, data_dir), "logerror")
