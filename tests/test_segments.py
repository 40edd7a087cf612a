import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import points, segments


def test_segments_follow_the_laws(spark, sf001):
    model = segments.segment_model(spark, sf001)
    assert [r["segment"] for r in model] == segments.SEGMENT_NAMES
    seg = segments.segmented(spark, sf001)
    train = seg.where((F.col("split") == "train") & F.col("segment").isNotNull()).collect()
    names = {r["segment"]: r for r in model}
    x = np.array([[r[f"scaled_{f}"] for f in segments.FEATURES] for r in train])
    labels = [r["segment"] for r in train]
    centres = np.array([[names[n][f] for f in segments.FEATURES] for n in segments.SEGMENT_NAMES])
    nearest = ((x[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert [segments.SEGMENT_NAMES[i] for i in nearest] == labels
    for j, name in enumerate(segments.SEGMENT_NAMES):
        members = x[[lab == name for lab in labels]]
        assert len(members) == names[name]["members"] > 0
        assert np.allclose(members.mean(0), centres[j], atol=1e-9)


def test_sizes_and_centroids(spark, sf001):
    sizes = {r["segment"]: r["members"] for r in segments.segment_sizes(spark, sf001).collect()}
    seg = segments.segmented(spark, sf001)
    complete = seg.where((F.col("split") == "train") & F.col("age").isNotNull() & F.col("annual_income").isNotNull()
                         & F.col("spending_score").isNotNull()).count()
    assert set(sizes) == set(segments.SEGMENT_NAMES) and sum(sizes.values()) == complete
    model = {r["segment"]: r for r in segments.segment_model(spark, sf001)}
    lo_hi = segments._scaler(list(model.values()))
    for r in segments.segment_centroids(spark, sf001).collect():
        for f in segments.FEATURES:
            lo, hi = lo_hi[f]
            assert (r[f] - lo) / (hi - lo) == pytest.approx(model[r["segment"]][f], abs=1e-9)


def test_cluster_as_target_rejects_leaks(spark):
    df = spark.createDataFrame([(1, 30, "a")], "customer_id long, age long, segment string")
    with pytest.raises(ValueError):
        segments.training_set(df, ["age"], "segment", excluded=segments.FEATURES)


def test_attributes_are_repeatable_per_key(spark):
    a = segments.with_attributes(spark.range(1, 3001).withColumnRenamed("id", "customer_id").repartition(3))
    b = segments.with_attributes(spark.range(1, 3001).withColumnRenamed("id", "customer_id").repartition(7))
    cols = ["customer_id", "transportation", "group_size", "hair_color"]
    assert sorted(a.select(cols).collect()) == sorted(b.select(cols).collect())
    sizes = {r["group_size"] for r in a.select("group_size").distinct().collect()}
    assert sizes == set(range(1, 10))


def test_point_labels_use_cluster_prefix(spark, sf001):
    labels = {r["label"] for r in points.point_cluster_labels(spark, sf001).select("label").distinct().collect()}
    assert labels == {"cluster_0", "cluster_1", "cluster_2", "cluster_3"}


def test_shopper_features_scale_train_to_unit_range(spark, sf001):
    from tessera.plans import shoppers

    df = shoppers.shopper_features(spark, sf001)
    train = df.where(F.col("split") == "train")
    row = train.agg(F.min("age"), F.max("age"), F.min("annual_income"), F.max("annual_income")).first()
    assert tuple(row) == (0.0, 1.0, 0.0, 1.0)
    male = df.where(F.col("gender") == "Male").agg(F.min("Male")).first()[0]
    assert male == 1 and df.where(F.col("gender").isNull()).agg(F.max("Male")).first()[0] in (0, None)


def test_segment_datasets_are_written_per_segment(spark, sf001):
    import os

    from tessera.session import work_dir
    from tessera.sources.saved import current_version, result_key

    out = segments.shopper_segment_datasets(spark, sf001)
    folder = current_version(spark, work_dir(spark, "segment_datasets", result_key(sf001)))
    local = folder.replace("file:", "")
    names = sorted(n for n in os.listdir(local) if n.startswith("segment="))
    assert names == sorted(f"segment={s}" for s in segments.SEGMENT_NAMES)
    one = spark.read.parquet(f"{folder}/{names[0]}")
    assert "segment" not in one.columns and "age" not in one.columns
    assert one.count() == out.where(F.col("segment") == names[0].split("=", 1)[1]).count()


def test_gender_profile_adds_up_to_segment_sizes(spark, sf001):
    sizes = {r["segment"]: r["members"] for r in segments.segment_sizes(spark, sf001).collect()}
    totals = {}
    for r in segments.segment_profile_by_gender(spark, sf001).collect():
        totals[r["segment"]] = totals.get(r["segment"], 0) + r["members"]
    assert totals == {s: n for s, n in sizes.items() if n}
