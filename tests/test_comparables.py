"""Nearest sales against a comparison of all pairs."""

import glob
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import neighbours
from tessera.plans import comparables


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple(map(repr, r)))


@pytest.mark.parametrize("area_places", [2_000, 100])
def test_comparable_sales_equal_reference_sql(spark, sf01, monkeypatch, area_places):
    monkeypatch.setattr(neighbours, "AREA_PLACES", area_places)
    con = duckdb.connect()
    for p in glob.glob(f"{sf01}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    want = _sorted(con.sql(comparables.COMPARABLE_SALES_SQL).fetchall())
    got = _sorted(map(tuple, comparables.comparable_sales(spark, sf01).collect()))
    assert [(r[0], r[1], r[3]) for r in got] == [(r[0], r[1], r[3]) for r in want]
    for column in (4, 5):
        assert np.allclose(*[np.array([r[column] for r in rows], dtype=float) for rows in (got, want)], rtol=1e-9, equal_nan=True)


def test_nearest_rows_around_the_globe(spark, monkeypatch):
    """Poles, the date line, a crowded place, one owner at many places, and impossible coordinates."""
    monkeypatch.setattr(neighbours, "AREA_PLACES", 10)
    rng = np.random.default_rng(5)
    spots = [(float(a), float(o)) for a, o in zip(rng.uniform(-90, 90, 150), rng.uniform(-180, 180, 150))]
    spots += [(90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, -180.0), (0.0, -179.9)] + [(10.0, 10.0)] * 40
    spots += [(10.0 + i / 1000, 10.0) for i in range(40)]
    rows = [(i, i % 7, 7 if i >= 195 else i // 2, a, o, None if i % 5 == 0 else i / 10) for i, (a, o) in enumerate(spots)]
    rows += [(900, 0, 900, math.nan, 1.0, 1.0), (901, 0, 901, 91.0, 1.0, 1.0), (902, 0, 902, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id long, sale long, parcel long, latitude double, longitude double, error double")
    out = neighbours.nearest_of_others(df, 3, "parcel", ["id", "sale"], "error", F.col("error").isNotNull()).collect()
    assert len(out) == len(rows)
    for r in out:
        if r["id"] >= 900:
            assert r["near"] == []
            continue
        others = [(float(neighbours._distance(r["latitude"], r["longitude"], a, o)), i) for i, _, p, a, o, e in rows
                  if i < 900 and p != r["parcel"] and e is not None]
        want = sorted(others)[:3]
        assert np.allclose([s["distance"] for s in r["near"]], [d for d, _ in want], atol=1e-6)
        if len({round(d, 3) for d, _ in sorted(others)[:4]}) == 4:
            assert [s["id"] for s in r["near"]] == [i for _, i in want]


def test_nearest_rows_of_none(spark):
    df = spark.createDataFrame([], "id long, sale long, parcel long, latitude double, longitude double, error double")
    assert neighbours.nearest_of_others(df, 3, "parcel", ["id", "sale"], "error", F.lit(True)).collect() == []
