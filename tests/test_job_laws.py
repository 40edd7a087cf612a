"""Laws that the seeded jobs keep, and the tables that they write beside their result."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.plans import parcel_profile, points, property, sales, segments, shoppers
from tessera.session import work_dir
from tessera.sources.saved import current_version, result_key


def written_table(spark, data_dir, name, *inside):
    folder = work_dir(spark, name, result_key(data_dir), *inside)
    return spark.read.parquet(current_version(spark, folder))


def nearest(x, centres):
    return ((x[:, None, :] - centres[None]) ** 2).sum(-1).min(1)


@pytest.mark.parametrize("job, test, validate", [(shoppers.split_60_20_20, 0.2, 0.25), (shoppers.split_small_holdout, 0.05, 0.05)])
def test_split_sizes_are_exact(spark, sf001, job, test, validate):
    rows = job(spark, sf001).toPandas()
    n = len(rows)
    n_test = int(np.ceil(n * test))
    n_validate = int(np.ceil((n - n_test) * validate))
    assert rows["customer_id"].is_unique
    assert rows["split"].value_counts().to_dict() == {"train": n - n_test - n_validate, "validate": n_validate, "test": n_test}


def test_split_xy_writes_the_shape_of_each_view(spark, sf001):
    out = shoppers.split_xy(spark, sf001)
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    shapes = written_table(spark, sf001, "split_xy_shapes").collect()
    assert {r["split"]: r["rows"] for r in shapes} == counts
    for r in shapes:
        assert len(shoppers.feature_view(out, r["split"]).columns) == r["feature_columns"]
        assert len(shoppers.target_view(out, r["split"]).columns) == r["target_columns"]


@pytest.mark.parametrize("job, per_split", [(shoppers.minmax_scale_train_fit, False), (shoppers.minmax_scale_per_split, True)])
def test_scaling_uses_the_right_range(spark, sf001, job, per_split):
    scaled = job(spark, sf001).toPandas().set_index("customer_id").sort_index()
    raw = shoppers.shoppers(spark, sf001).toPandas().set_index("customer_id").sort_index()
    for split, part in scaled.groupby("split"):
        for column in shoppers.FEATURES:
            fitted = raw.loc[scaled.index[scaled["split"] == (split if per_split else "train")], column]
            expected = (raw.loc[part.index, column] - fitted.min()) / (fitted.max() - fitted.min())
            assert np.allclose(part[column].astype(float), expected.astype(float), equal_nan=True)


def test_sample_is_repeatable_and_whole(spark, sf001):
    everyone = shoppers.shoppers(spark, sf001)
    first, again = (shoppers.shopper_sample(spark, sf001) for _ in range(2))
    assert first.count() == min(1000, everyone.count())
    assert first.exceptAll(again).count() == 0 and first.exceptAll(everyone).count() == 0


def test_gender_spellings_share_an_indicator(spark, sf001):
    rows = shoppers.shopper_features(spark, sf001).select("gender", "Male").distinct().collect()
    spelled = {"male": 1, "m": 1, "female": 0, "f": 0}
    assert all(r["Male"] == spelled.get((r["gender"] or "").strip().lower()) for r in rows)


def test_segmentation_writes_elbow_centres_and_holdout(spark, sf001):
    train = segments.shopper_segmentation(spark, sf001)
    elbow = [r["inertia"] for r in written_table(spark, sf001, "shopper_segmentation", "elbow").orderBy("k").collect()]
    assert len(elbow) == 10 and all(a > b for a, b in zip(elbow, elbow[1:]))
    centres = written_table(spark, sf001, "shopper_segmentation", "centres").toPandas()
    assert sorted(centres["segment"]) == sorted(segments.SEGMENT_NAMES)
    means = train.where(F.col("segment").isNotNull()).groupBy("segment").agg(F.avg("age").alias("age")).collect()
    assert {r["segment"]: r["age"] for r in means} == pytest.approx(dict(zip(centres["segment"], centres["age"])))
    holdout = written_table(spark, sf001, "shopper_segmentation", "holdout")
    predicted = segments.segment_predict_holdout(spark, sf001)
    assert holdout.select("customer_id", "split").exceptAll(predicted.select("customer_id", "split")).count() == 0
    assert train.count() + holdout.count() == shoppers.shoppers(spark, sf001).count() and predicted.count() == holdout.count()


def test_facets_and_training_sets_hold_every_segmented_shopper(spark, sf001):
    members = segments.train_segments(spark, sf001).count()
    assert segments.segment_facet_grid(spark, sf001).agg(F.sum("rows")).first()[0] == members
    for job in (segments.cluster_as_feature, segments.cluster_as_target):
        out = job(spark, sf001)
        assert out.count() == members and not set(segments.FEATURES) & set(out.columns)


def test_points_are_labelled_under_every_k(spark, sf001):
    labels = points.multi_k_assign(spark, sf001).toPandas()
    study = points.point_cluster_study(spark, sf001).toPandas()
    for k, part in labels.groupby("k"):
        assert len(part) == len(study) and sorted(part["cluster"].unique()) == list(range(k))
    for k in (4, 8):
        centres = written_table(spark, sf001, "point_cluster_study", f"centres_k{k}").orderBy("cluster").toPandas()[["x", "y"]].to_numpy()
        x = study[["x", "y"]].to_numpy()
        own = ((x - centres[study[f"cluster_{k}"]]) ** 2).sum(1)
        assert np.allclose(own, nearest(x, centres))


def test_sketches_are_close_to_exact_answers(spark, sf001):
    exact = {r["column_name"]: r["distinct_values"] - r["has_missing"] for r in parcel_profile.distinct_value_counts(spark, sf001).collect()}
    for r in parcel_profile.distinct_counts_approx(spark, sf001).collect():
        assert r["approx_distinct"] == pytest.approx(exact[r["column_name"]], rel=0.05)
    errors = np.sort(sales.sales(spark, sf001).select("logerror").dropna().toPandas()["logerror"])
    for r in sales.logerror_quantiles_approx(spark, sf001).collect():
        low, high = (np.searchsorted(errors, r["value"], side) / len(errors) for side in ("left", "right"))
        assert low - 0.001 <= r["p"] <= high + 0.001


def test_segment_count_follows_from_shoppers_and_centres(spark, sf001):
    curve = segments.shopper_elbow_curve(spark, sf001).toPandas()
    x = segments._scaled_shoppers(spark, sf001).select(segments.FEATURES).toPandas().to_numpy()
    rows = segments.shopper_segment_count(spark, sf001).collect()
    assert [r["k"] for r in rows] == list(range(2, 12))
    for r in rows:
        own = curve[curve["k"] == r["k"]].sort_values("cluster")
        assert np.allclose(own[segments.FEATURES], r["centres"]) and own["members"].min() > 0 and own["members"].sum() == len(x)
        labels = ((x[:, None, :] - np.array(r["centres"])[None]) ** 2).sum(-1).argmin(1)
        assert np.allclose([x[labels == j].mean(0) for j in range(r["k"])], r["centres"])
        near, following = np.sort(np.sqrt(((x[:, None, :] - np.array(r["centres"])[None]) ** 2).sum(-1)), axis=1)[:, :2].T
        assert r["inertia"] == pytest.approx((near**2).sum()) and r["inertia"] == pytest.approx(own["inertia"].sum())
        assert r["silhouette"] == pytest.approx(((following - near) / following).mean())
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))
    assert [r["k"] for r in rows if r["chosen"]] == [best["k"]]


def test_properties_are_scaled_within_each_split(spark, sf01):
    out = property.property_minmax_per_split(spark, sf01).toPandas()
    for _, rows in out.groupby("split"):
        for measure in property.SCALED_MEASURES:
            if measure in out and rows[measure].nunique() > 1:
                assert rows[measure].min() == 0 and rows[measure].max() == 1


def test_sale_profile_grows_by_months(spark, sf001, scratch):
    days = sales.sales(spark, sf001)
    exact = days.toPandas()
    early = f"{scratch}/data"
    days.where("loaded_at < timestamp_ntz'2017-03-10'").write.parquet(f"{early}/parcel_sales.parquet/part=1")
    first = sales.sale_profile_to_date(spark, early).collect()
    days.where("loaded_at >= timestamp_ntz'2017-03-10'").write.parquet(f"{early}/parcel_sales.parquet/part=2")
    grown = {r["month"]: r for r in sales.sale_profile_to_date(spark, early).collect()}
    assert [grown[r["month"]] for r in first[:-1]] == first[:-1]
    for month, r in grown.items():
        upto = exact[exact["loaded_at"].dt.to_period("M") <= pd.Period(month, "M")]
        errors = np.sort(upto["logerror"].dropna())
        assert (r["rows"], r["undated"], r["missing"]) == (len(upto), upto["transactiondate"].isna().sum(), upto["logerror"].isna().sum())
        assert (r["mean"], r["std"]) == (pytest.approx(errors.mean()), pytest.approx(errors.std(ddof=1)))
        assert (r["min"], r["max"]) == (errors[0], errors[-1])
        low, high = (np.searchsorted(errors, r["median"], side) / len(errors) for side in ("left", "right"))
        assert low - 0.01 <= 0.5 <= high + 0.01
        assert r["distinct_parcels"] == pytest.approx(upto["parcelid"].nunique(), rel=0.05)
    assert len(grown) == exact["loaded_at"].dt.to_period("M").nunique()
