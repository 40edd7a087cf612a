import datetime as dt

import pytest

from tessera.plans import property
from tessera.sources.schemas import CODE_TABLES, PARCEL_SALES, PARCELS, SCHEMAS

D = dt.date
T = dt.datetime(2018, 1, 1)


def _parcel(i, parcelid, land=261, lat=34.0, fips=6037, baths=2.0):
    values = {f.name: None for f in PARCELS.fields}
    values.update(id=i, parcelid=parcelid, propertylandusetypeid=land, latitude=lat, longitude=-118.0,
                  fips=fips, bathroomcnt=baths, bedroomcnt=3.0, heatingorsystemtypeid=2)
    return tuple(values[f.name] for f in PARCELS.fields)


@pytest.fixture()
def folder(spark, scratch):
    parcels = [
        _parcel(1, 100),                 # two sales on its last date: both kept
        _parcel(2, 200),                 # last sale after the cutoff: absent
        _parcel(3, 300, land=999),       # land-use code without a row: decoded NULL, dropped
        _parcel(4, 400, lat=None),       # no coordinates: dropped
        _parcel(5, 500, fips=6111),      # repeated identical sale rows count once
    ]
    sales = [
        (10, 100, 0.01, D(2017, 3, 1), T), (11, 100, 0.02, D(2017, 6, 1), T), (12, 100, 0.03, D(2017, 6, 1), T),
        (20, 200, 0.04, D(2017, 5, 1), T), (21, 200, 0.05, D(2018, 2, 1), T),
        (30, 300, 0.06, D(2017, 1, 1), T), (40, 400, 0.07, D(2017, 1, 1), T),
        (50, 500, 0.08, D(2017, 2, 1), T), (50, 500, 0.08, D(2017, 2, 1), T),
        (60, 600, 0.09, D(2017, 2, 1), T),  # sale of a parcel without a record
    ]
    spark.createDataFrame(parcels, PARCELS).write.parquet(f"{scratch}/parcels.parquet")
    spark.createDataFrame(sales, PARCEL_SALES).write.parquet(f"{scratch}/parcel_sales.parquet")
    codes = {"propertylandusetype": [(261, "Single Family Residential"), (266, "Condominium")],
             "heatingorsystemtype": [(2, "Central")]}
    for table, *_ in CODE_TABLES:
        spark.createDataFrame(codes.get(table, [(1, "Other")]), SCHEMAS[table]).write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def test_snapshot_rules(spark, folder):
    snap = property.property_snapshot(spark, folder)
    got = sorted((r["id"], r["logerror"]) for r in snap.collect())
    assert got == [(1, 0.02), (1, 0.03), (5, 0.08)]
    row = snap.where("id = 5").first()
    assert row["property_type"] == "Single Family Residential" and row["heating"] == "Central"
    assert row["ac_type"] is None
    assert snap.columns[:2] == ["id", "parcelid"] and snap.columns[-7:] == [a for *_, a in CODE_TABLES]


def test_snapshot_is_saved_and_rebuilt_when_inputs_change(spark, folder):
    first = property.keyed_snapshot(spark, folder)
    again = property.keyed_snapshot(spark, folder)
    assert first.inputFiles() == again.inputFiles()
    spark.createDataFrame([_parcel(7, 700)], PARCELS).write.mode("append").parquet(f"{folder}/parcels.parquet")
    rebuilt = property.keyed_snapshot(spark, folder)
    assert rebuilt.inputFiles() != first.inputFiles()


def test_clean_and_split_keep_identical_rows_separate(spark, folder):
    clean = property.property_clean(spark, folder)
    assert "id" not in clean.columns and "parcelid" not in clean.columns
    assert {"fips_Orange", "fips_Ventura"} <= set(clean.columns)
    split = property.property_train_split(spark, folder)
    assert split.count() == clean.count()
    assert sorted(r["split"] for r in split.collect()).count("test") == -(-clean.count() * 2 // 10)
