"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import io

import numpy as np

from tessera.operators import kmeans, relational, splits
from tessera.plans import parcel_profile, property


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_split_is_a_projection(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "customer_id")
    text = plan(splits.assign_splits(df, ["customer_id"], 123, lambda n: splits.holdout_sizes(n, 0.2, 0.25)))
    assert "Window" not in text and "Sort" not in text and "Exchange" not in text


def test_latest_rows_are_limited_before_their_only_shuffle(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/parcel_sales.parquet")
    text = plan(relational.latest_per_key(sales, "parcelid", "transactiondate"))
    tree = text[: text.index("(1) ")]
    assert tree.count("Exchange") == 1 and tree.count("WindowGroupLimit") == 2
    assert tree.rindex("WindowGroupLimit") > tree.index("Exchange")


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan(parcel_profile.county_recode(spark, sf001))
    assert "ReadSchema: struct<id:bigint,fips:bigint>" in text
    snap = plan(property.build_snapshot(spark, sf001))
    assert "IsNotNull(latitude)" in snap and "IsNotNull(longitude)" in snap
    # the cutoff applies to a parcel's latest sale, so all dates are read, but only once
    assert "IsNotNull(transactiondate)" in snap and snap.count("parcel_sales.parquet]") == 1


def test_cluster_labels_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(10)], "id long, x double")
    fit = kmeans.Fit(k=2, centres=np.array([[1.0], [8.0]]), members=np.array([5, 5]),
                     inertia=np.zeros(2), iterations=1, converged=True,
                     assign_centres=np.array([[1.0], [8.0]]), features=["x"])
    text = plan(kmeans.assign(df, fit))
    assert not any(op in text for op in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"))
