import pytest

from tessera.operators import encoding, outliers, scaling, sparsity

NAN = float("nan")


def test_column_threshold_rounds_half_to_even(spark):
    # 5 rows at 0.5 need round(2.5) = 2 values: a column with 2 values stays
    df = spark.createDataFrame([(i, 1.0 if i < 2 else None, 1.0 if i < 1 else NAN) for i in range(5)], "id long, a double, b double")
    assert sparsity.drop_sparse_columns(df, 0.5).columns == ["id", "a"]


def test_row_threshold_over_surviving_columns(spark):
    # 6 columns at 0.75 need round(4.5) = 4 values
    rows = [(1, 1, 1, 1, None, None), (2, 2, None, None, None, 2)]
    df = spark.createDataFrame(rows, "a long, b long, c long, d long, e long, f long")
    kept = sparsity.drop_sparse_rows(df, 0.75).collect()
    assert [r["a"] for r in kept] == [1]


def test_handle_missing_prunes_columns_first(spark):
    rows = [(i, float(i), None if i else 1.0) for i in range(4)]
    df = spark.createDataFrame(rows, "id long, x double, sparse double")
    out = sparsity.handle_missing(df, 0.5, 0.75)
    assert out.columns == ["id", "x"] and out.count() == 4


def test_fence_filter_is_strict_and_drops_missing(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None, NAN]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    kept = sorted(r["x"] for r in outliers.inside_fences(df, "x").collect())
    assert kept == [1.0, 2.0, 3.0, 4.0]
    # q1 = 2, q3 = 4: the lower fence is -1; a value on a fence goes
    on_fence = spark.createDataFrame([(v,) for v in [-1.0, 2.0, 2.0, 3.0, 4.0, 4.0, 7.0]], "x double")
    assert -1.0 not in [r["x"] for r in outliers.inside_fences(on_fence, "x").collect()]


def test_constant_column_filters_everything(spark):
    df = spark.createDataFrame([(5.0,)] * 4, "x double")
    assert outliers.inside_fences(df, "x").count() == 0


def test_upper_outlier_scores(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (7.0,), (100.0,), (None,)], "x double")
    got = [r["x_outliers"] for r in outliers.upper_outlier_scores(df).orderBy("x").collect()]
    # q1 = 2.25, q3 = 6.25, upper = 12.25
    assert got == [None, 0.0, 0.0, 0.0, 0.0, 0.0, 87.75]


def test_minmax_train_fit_not_clipped(spark):
    train = spark.createDataFrame([(0.0, 5.0), (10.0, 5.0)], "a double, c double")
    fitted = scaling.fit_minmax(train, ["a", "c"])
    other = spark.createDataFrame([(20.0, 5.0), (None, None)], "a double, c double")
    got = scaling.apply_minmax(other, fitted).collect()
    assert (got[0]["a"], got[0]["c"]) == (2.0, 0.0) and got[1]["a"] is None


def test_minmax_per_group_spans_unit_range(spark):
    rows = [("t", 1.0), ("t", 3.0), ("v", 10.0), ("v", 20.0), ("v", None)]
    df = spark.createDataFrame(rows, "split string, a double")
    got = scaling.minmax_per_group(df, ["a"], "split").collect()
    assert sorted((r["split"], r["a"]) for r in got if r["a"] is not None) == [("t", 0.0), ("t", 1.0), ("v", 0.0), ("v", 1.0)]


def test_one_hot_drop_first_and_nulls(spark):
    df = spark.createDataFrame([("LA",), ("Orange",), (None,), ("Ventura",)], "fips string")
    out = encoding.one_hot(df, "fips", encoding.fit_levels(df, "fips"), drop_first=True, prefix=True)
    assert out.columns == ["fips", "fips_Orange", "fips_Ventura"]
    assert [tuple(r)[1:] for r in out.collect()] == [(0, 0), (1, 0), (0, 0), (0, 1)]


def test_one_hot_name_collision(spark):
    df = spark.createDataFrame([("Male",), ("male",), ("x",)], "g string")
    with pytest.raises(ValueError):
        encoding.one_hot(df, "g", ["x", "Male", "male"], drop_first=True, prefix=False)
