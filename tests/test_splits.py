from collections import Counter

from tessera.operators import splits


def _shoppers(spark, n):
    return spark.createDataFrame([(i, i % 7) for i in range(1, n + 1)], "customer_id long, v long")


def test_exact_sizes_for_200_rows(spark):
    df = _shoppers(spark, 200)
    for sizes, expected in [
        (lambda n: splits.holdout_sizes(n, 0.2, 0.25), {"train": 120, "validate": 40, "test": 40}),
        (lambda n: splits.keep_sizes(n, 0.8, 0.7), {"train": 112, "validate": 48, "test": 40}),
        (lambda n: splits.holdout_sizes(n, 0.05, 0.05), {"train": 180, "validate": 10, "test": 10}),
    ]:
        got = Counter(r["split"] for r in splits.assign_splits(df, ["customer_id"], 123, sizes).collect())
        assert dict(got) == expected


def test_split_repeatable_across_partitioning(spark):
    df = _shoppers(spark, 5000)
    sizes = lambda n: splits.holdout_sizes(n, 0.2, 0.25)
    a = {r["customer_id"]: r["split"] for r in splits.assign_splits(df.repartition(3), ["customer_id"], 123, sizes).collect()}
    b = {r["customer_id"]: r["split"] for r in splits.assign_splits(df.repartition(11), ["customer_id"], 123, sizes).collect()}
    c = {r["customer_id"]: r["split"] for r in splits.assign_splits(df, ["customer_id"], 124, sizes).collect()}
    assert a == b and len(a) == 5000 and a != c
    assert Counter(a.values()) == {"test": 1000, "validate": 1000, "train": 3000}


def test_split_exact_with_many_refinement_passes(spark, monkeypatch):
    from tessera.operators import ranks

    df = _shoppers(spark, 3001)
    original = ranks.select_ranks

    def small(*args, **kwargs):
        kwargs.update(buckets=4, collect_limit=10)
        return original(*args, **kwargs)

    monkeypatch.setattr(splits, "select_ranks", small)
    got = Counter(r["split"] for r in splits.assign_splits(df, ["customer_id"], 7, lambda n: splits.holdout_sizes(n, 0.2, 0.25)).collect())
    assert got == {"test": 601, "validate": 600, "train": 1800}


def test_sample_exact_and_repeatable(spark):
    df = _shoppers(spark, 3000)
    a = [r["customer_id"] for r in splits.sample_exact(df.repartition(5), 1000, 1, ["customer_id"]).collect()]
    b = [r["customer_id"] for r in splits.sample_exact(df.repartition(2), 1000, 1, ["customer_id"]).collect()]
    assert len(set(a)) == 1000 and sorted(a) == sorted(b)
    assert splits.sample_exact(_shoppers(spark, 10), 1000, 1, ["customer_id"]).count() == 10


def test_large_sample_path_matches_top_n(spark, monkeypatch):
    df = _shoppers(spark, 4000)
    small = sorted(r["customer_id"] for r in splits.sample_exact(df, 1500, 9, ["customer_id"]).collect())
    large = sorted(r["customer_id"] for r in splits.sample_exact(df.repartition(6), 1500, 9, ["customer_id"]).collect())
    assert large == small and len(large) == 1500
    assert splits.sample_exact(df, 5000, 9, ["customer_id"]).count() == 4000
