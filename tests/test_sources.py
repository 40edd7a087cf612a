import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.sources import csv, fs
from tessera.sources.csv import read_csv, read_exported_csv, write_csv
from tessera.sources.saved import cached_sql, current_version, publish_version, saved_result
from tessera.sources.schemas import SHOPPERS
from tessera.sources.tables import check_stored_schema


def test_csv_round_trip_keeps_nulls_spaces_and_text(spark, scratch):
    # Made-up shoppers with awkward text: padding, a non-ASCII letter, empty string and NULLs.
    rows = [(1, " Female ", 20, 15, 39), (2, "Mâle", None, 16, 81), (3, "", 30, None, 6),
            (4, None, 0, 200, None), (5, 'say "hi", ok', 40, 50, 50)]
    df = spark.createDataFrame(rows, SHOPPERS)
    path = f"{scratch}/csv"
    write_csv(df, path)
    back = read_csv(spark, path, SHOPPERS)
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0], encoding="utf-8") as fh:
        assert fh.readline().strip() == "customer_id,gender,age,annual_income,spending_score"


def test_saved_result_hit_equals_miss(spark, scratch):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5).withColumn("sq", F.col("id") * F.col("id"))

    miss = saved_result(spark, scratch, "key-a", build)
    hit = saved_result(spark, scratch, "key-a", build)
    other = saved_result(spark, scratch, "key-b", lambda: spark.range(2))
    assert len(calls) == 1
    assert miss.schema == hit.schema and sorted(miss.collect()) == sorted(hit.collect())
    assert other.count() == 2


def test_incomplete_attempt_is_ignored(spark, scratch):
    from tessera.sources.saved import result_key

    entry = f"{scratch}/{result_key('key-c')}/attempt-partial"
    os.makedirs(entry)
    open(f"{entry}/part-0.parquet", "w").close()
    out = saved_result(spark, scratch, "key-c", lambda: spark.range(3))
    assert out.count() == 3


def test_cached_sql_keys_on_text(spark, scratch):
    spark.range(10).createOrReplaceTempView("numbers")
    a = cached_sql(spark, "SELECT * FROM numbers WHERE id > 5", scratch)
    b = cached_sql(spark, "SELECT * FROM numbers WHERE id > 7", scratch)
    assert a.count() == 4 and b.count() == 2
    assert len(fs.list_dirs(spark, scratch)) == 2


def test_publish_version_replaces(spark, scratch):
    publish_version(spark, spark.range(3), f"{scratch}/t")
    publish_version(spark, spark.range(5), f"{scratch}/t")
    assert spark.read.parquet(current_version(spark, f"{scratch}/t")).count() == 5


def test_exported_csv_drops_row_numbers_and_null_tokens(spark, scratch):
    os.makedirs(f"{scratch}/export")
    with open(f"{scratch}/export/a.csv", "w", newline="") as out:
        out.write(',n,t\n0,1,"a\nb, ""c"""\n1,NA, NA\n2,,"NULL"\n3,4,Null\n')
    with open(f"{scratch}/export/b.csv", "w", newline="") as out:
        out.write(',n,t\n0,5,""\n')
    got = read_exported_csv(spark, f"{scratch}/export", T.StructType.fromDDL("n bigint, t string"), ["NA", "NULL"])
    want = [(1, 'a\nb, "c"'), (None, " NA"), (None, None), (4, "Null"), (5, None)]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_csv_keeps_line_breaks_and_quotes(spark, scratch):
    rows = list(enumerate(["a\nb", 'say "x"\\', "c\r\nd", "", None, " e "]))
    df = spark.createDataFrame(rows, "n int, t string")
    write_csv(df, f"{scratch}/breaks")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/breaks", df.schema).collect()), key=repr) == sorted(rows, key=repr)


def test_wrong_stored_types_fail(spark, scratch):
    spark.range(3).selectExpr("cast(id as int) id", "id parcelid").write.parquet(f"{scratch}/parcel_sales.parquet")
    with pytest.raises(TypeError, match="logerror"):
        check_stored_schema(spark, scratch, "parcel_sales")


def test_types_are_found_from_all_values(spark, scratch):
    columns = {
        "whole": ["1", "-20", None], "number": ["1", "2.50", "-3.0E-5"], "too_long": ["12345678901234567", "0.5", None],
        "code": ["007", "12", "13"], "day": ["2017-01-31", None, "2016-02-29"], "no_day": ["2017-02-30", "2017-01-01", None],
        "moment": ["2017-01-31 10:00:00.123456", "2017-01-31", None], "text": ["a, \"b\"\nc", "1", "NaN"], "nothing": [None, "", "NaN"],
    }
    texts = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} string" for c in columns))
    csv.write_csv(texts.limit(1), f"{scratch}/files/day=1")
    csv.write_csv(texts.exceptAll(texts.limit(1)), f"{scratch}/files/day=2")
    got = csv.read_csv_inferring_types(spark, f"{scratch}/files")
    types = ["bigint", "double", "string", "string", "date", "string", "timestamp_ntz", "string", "string"]
    assert got.dtypes == list(zip(columns, types))
    first = got.where("whole = 1").first()
    assert (first["number"], first["text"], str(first["moment"])) == (1.0, 'a, "b"\nc', "2017-01-31 10:00:00.123456")
    assert got.count() == 3 and got.where("nothing is null").count() == 3


def test_files_with_columns_in_another_order_are_refused(spark, scratch):
    csv.write_csv(spark.createDataFrame([(1, 2)], "a int, b int"), f"{scratch}/files/1")
    csv.write_csv(spark.createDataFrame([(1, 2)], "b int, a int"), f"{scratch}/files/2")
    with pytest.raises(Exception, match="header"):
        csv.read_csv_inferring_types(spark, f"{scratch}/files").collect()
