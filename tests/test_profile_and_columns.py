from pyspark.sql import functions as F
import pytest

from tessera.operators import columns as col_ops
from tessera.operators import profile

NAN = float("nan")


@pytest.fixture()
def odd(spark):
    # Small hand-made rows with NULL, NaN, -0.0 and padded text.
    rows = [
        (1, 0.0, "a", 5),
        (2, -0.0, " a ", None),
        (3, NAN, "A", 7),
        (4, None, None, 7),
        (5, 2.5, "a", 0),
    ]
    return spark.createDataFrame(rows, "id long, x double, s string, n long")


def test_nulls_by_column_counts_nan(odd):
    got = {r["column_name"]: (r["num_rows_missing"], r["percent_rows_missing"]) for r in profile.nulls_by_column(odd).collect()}
    assert got["x"] == (2, 40.0) and got["s"] == (1, 20.0) and got["id"] == (0, 0.0)


def test_nulls_by_column_empty_table_is_null(spark):
    empty = spark.createDataFrame([], "id long, x double")
    got = profile.nulls_by_column(empty).collect()
    assert all(r["percent_rows_missing"] is None and r["num_rows_missing"] == 0 for r in got)


def test_nulls_by_row_excludes_id_and_sorts(odd):
    got = profile.nulls_by_row(odd, "id").collect()
    assert [r["id"] for r in got] == [4, 2, 3, 1, 5]
    assert got[0]["num_cols_missing"] == 2 and got[0]["percent_cols_missing"] == pytest.approx(200 / 3)


def test_zero_audit_counts_negative_zero(odd):
    got = {r["column_name"]: r["zero_rows"] for r in profile.zero_value_audit(odd).collect()}
    assert got["x"] == 2 and got["n"] == 1


def test_distinct_values_missing_counts_once(odd):
    got = {r["column_name"]: (r["distinct_values"], r["has_missing"]) for r in col_ops.distinct_value_counts(odd).collect()}
    # x: {0.0, 2.5} plus one for NULL/NaN together
    assert got["x"] == (3, True)
    assert got["s"] == (4, True)
    assert got["id"] == (5, False)


def test_classify_columns(odd):
    got = {r["column_name"]: r["category"] for r in col_ops.classify_columns(odd).collect()}
    assert got == {"id": "numeric", "x": "categorical", "s": "categorical", "n": "numeric"}


def test_value_counts_exact_text(odd):
    got = {(r["column_name"], r["value"]): r["rows"] for r in profile.value_counts(odd).collect()}
    assert got == {("s", "a"): 2, ("s", " a "): 1, ("s", "A"): 1}


def test_describe_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "v double")
    r = profile.describe(df).collect()[0]
    assert (r["count"], r["q25"], r["q50"], r["q75"], r["min"], r["max"]) == (4, 1.75, 3.0, 5.0, 1.0, 8.0)
    assert r["std"] == pytest.approx(3.0956959, rel=1e-6)


def test_describe_single_value_has_null_std(spark):
    df = spark.createDataFrame([(3.0,), (None,)], "v double")
    r = profile.describe(df).collect()[0]
    assert r["count"] == 1 and r["std"] is None


def test_schema_info(odd):
    got = [(r["position"], r["column_name"], r["data_type"], r["non_missing"]) for r in profile.schema_info(odd).collect()]
    assert got == [(1, "id", "bigint", 5), (2, "x", "double", 3), (3, "s", "string", 4), (4, "n", "bigint", 4)]


def test_remove_columns_rejects_unknown(odd):
    with pytest.raises(ValueError):
        col_ops.remove_columns(odd, ["x", "nope"])
    assert col_ops.remove_columns(odd, ["x"]).columns == ["id", "s", "n"]


def test_rename_by_position(odd):
    assert col_ops.rename_by_position(odd, ["a", "b"]).columns == ["a", "b", "s", "n"]
    assert col_ops.rename_by_position(odd, ["a", "b", "c", "d", "e"]).columns == ["a", "b", "c", "d"]
    with pytest.raises(ValueError):
        col_ops.rename_by_position(odd, ["S"])


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2.0)], "`Sepal.Length` long, `Petal.Width` double")
    assert col_ops.normalize_column_names(df).columns == ["sepal_length", "petal_width"]
    clash = spark.createDataFrame([(1, 2)], "`A.b` long, `a_B` long")
    with pytest.raises(ValueError):
        col_ops.normalize_column_names(clash)


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 20000).selectExpr("id", "id % 7000 AS k", "CAST(id % 3000 AS DOUBLE) / 7 AS d")
    got = {r["column_name"]: r["approx_distinct"] for r in col_ops.approx_distinct_counts(df).collect()}
    assert abs(got["k"] - 7000) <= 350 and abs(got["d"] - 3000) <= 150 and abs(got["id"] - 20000) <= 1000


def test_missing_report_headings(odd):
    got = {r["Attribute"]: r["Missing Count"] for r in profile.missing_report(odd).collect()}
    assert got == {"id": 0, "x": 2, "s": 1, "n": 1}


def test_profiles_describe_the_stored_columns(spark, sf001, scratch):
    from tessera.plans import parcel_profile

    stored = spark.read.parquet(f"{sf001}/parcels.parquet").drop("poolcnt")
    stored.withColumn("extra", F.lit("x")).withColumn("fips", F.col("fips").cast("int")).write.parquet(f"{scratch}/parcels.parquet")
    info = {r[1]: r[2] for r in parcel_profile.column_schema_info(spark, scratch).collect()}
    assert "poolcnt" not in info and "extra" in info and info["fips"] == "int"
    assert "extra" in {r[0] for r in parcel_profile.column_kinds(spark, scratch).collect()}
