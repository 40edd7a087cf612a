"""Jobs over the mall shoppers: splits, scaling, sampling, renaming and file round trips."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.expressions import recode
from tessera.operators import columns as col_ops
from tessera.operators import scaling, splits
from tessera.session import work_dir
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.saved import cached_sql, publish_version, result_key
from tessera.sources.schemas import SHOPPERS
from tessera.sources.tables import read_table

SEED = 123
FEATURES = ["age", "annual_income", "spending_score"]
KEY = ["customer_id"]

# Leading column names used by the positional rename.
RENAMED_LEADING = ["shopper_id", "sex"]

# The saved query of high-income shoppers.
HIGH_INCOME_SQL = "SELECT * FROM shoppers WHERE annual_income > 100"


def shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def split_shoppers(df: DataFrame, test_size: float = 0.2, validate_size: float = 0.25, seed: int = SEED) -> DataFrame:
    return splits.assign_splits(df, KEY, seed, lambda n: splits.holdout_sizes(n, test_size, validate_size))


def split_60_20_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers split 60/20/20 with seed 123, exact sizes."""
    return split_shoppers(shoppers(spark, data_dir))


def split_small_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers split with 5% test and 5% of the rest as validate."""
    return split_shoppers(shoppers(spark, data_dir), 0.05, 0.05)


def split_xy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers split 56/24/20 with spending_score separated as the target.

    Also writes the row and column counts of each split's feature and target views.
    """
    df = shoppers(spark, data_dir)
    out = splits.assign_splits(df, KEY, SEED, lambda n: splits.keep_sizes(n, 0.8, 0.7))
    out = out.select("customer_id", "split", "gender", "age", "annual_income", F.col("spending_score").alias("target"))
    features = [c for c in out.columns if c not in ("target", "split")]
    shapes = out.groupBy("split").agg(F.count("*").alias("rows")).select(
        "split", "rows", F.lit(len(features)).alias("feature_columns"), F.lit(2).alias("target_columns")
    )
    publish_version(spark, shapes, work_dir(spark, "split_xy_shapes", result_key(data_dir)))
    return out


def feature_view(split_table: DataFrame, split: str, target: str = "target") -> DataFrame:
    return split_table.where(F.col("split") == split).drop(target, "split")


def target_view(split_table: DataFrame, split: str, key: str = "customer_id", target: str = "target") -> DataFrame:
    return split_table.where(F.col("split") == split).select(key, target)


def minmax_scale_train_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, income and score scaled by the train range, applied to every split.

    The fitted minimum and maximum per column are written as a small table.
    """
    split = split_shoppers(shoppers(spark, data_dir))
    fitted = scaling.fit_minmax(split.where(F.col("split") == "train"), FEATURES)
    publish_version(spark, scaling.minmax_table(spark, fitted), work_dir(spark, "shopper_minmax", result_key(data_dir)))
    return scaling.apply_minmax(split.select("customer_id", "split", *FEATURES), fitted)


def minmax_scale_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, income and score scaled within each split by its own range."""
    split = split_shoppers(shoppers(spark, data_dir)).select("customer_id", "split", *FEATURES)
    return scaling.minmax_per_group(split, FEATURES, "split")


# Spellings of gender, without padding and in lower case, and their ``Male`` indicator.
MALE_INDICATOR = {"male": 1, "m": 1, "female": 0, "f": 0}


def shopper_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready shoppers: a ``Male`` indicator (NULL where gender is unknown), the 56/24/20 split
    (seed 123), and age and income scaled with the train range; spending_score is the target."""
    df = shoppers(spark, data_dir)
    encoded = df.withColumn("Male", recode(F.lower(F.trim("gender")), MALE_INDICATOR))
    split = splits.assign_splits(encoded, KEY, SEED, lambda n: splits.keep_sizes(n, 0.8, 0.7))
    fitted = scaling.fit_minmax(split.where(F.col("split") == "train"), ["age", "annual_income"])
    out = scaling.apply_minmax(split, fitted)
    return out.select("customer_id", "split", "gender", "Male", "age", "annual_income",
                      F.col("spending_score").alias("target"))


def shopper_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of exactly 1,000 shoppers (all if fewer)."""
    return splits.sample_exact(shoppers(spark, data_dir), 1000, SEED, KEY)


def rename_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers with the first two columns renamed shopper_id and sex."""
    return col_ops.rename_by_position(shoppers(spark, data_dir), RENAMED_LEADING)


def shopper_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers written to a headed CSV folder and read back with the declared schema."""
    path = work_dir(spark, "csv_round_trip", uuid.uuid4().hex)
    write_csv(shoppers(spark, data_dir), path)
    return read_csv(spark, path, SHOPPERS)


def cached_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-income shoppers, computed once and reused from the saved result afterwards."""
    shoppers(spark, data_dir).createOrReplaceTempView("shoppers")
    folder = work_dir(spark, "query_cache", result_key(data_dir))
    return cached_sql(spark, HIGH_INCOME_SQL, folder)


# DuckDB reference SQL over the same tables, stating what the jobs above return.
RENAME_BY_POSITION_SQL = (
    "SELECT customer_id AS shopper_id, gender AS sex, age, annual_income, spending_score FROM shoppers"
)
SHOPPER_CSV_ROUND_TRIP_SQL = "SELECT customer_id, gender, age, annual_income, spending_score FROM shoppers"
CACHED_QUERY_RESULT_SQL = HIGH_INCOME_SQL
