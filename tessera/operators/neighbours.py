"""The nearest rows on the globe for every row, exactly and without comparing all pairs.

Rows are dealt into areas of about equally many places. Each place is first compared with its
own area, which bounds how far away its nearest rows can be. Only the few other areas within
that distance are searched as well. A place that many rows share is searched once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_base

EARTH_RADIUS = 6_371_000.0
AREA_PLACES = 2_000
# Areas grow beyond this many, so the driver and the tasks hold a few megabytes of their limits at most.
MOST_AREAS = 2**16
VISITS_PER_TASK = 20_000
_CHUNK = 256


def on_globe(lat: Column, lon: Column) -> Column:
    """True for coordinates in degrees that exist; false for NULL and NaN."""
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def _distance(lat_a, lon_a, lat_b, lon_b):
    """Great-circle metres between coordinates in degrees."""
    rise, turn = np.radians(lat_b - lat_a), np.radians(lon_b - lon_a)
    half = np.sin(rise / 2) ** 2 + np.cos(np.radians(lat_a)) * np.cos(np.radians(lat_b)) * np.sin(turn / 2) ** 2
    return 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def _unit(rows: pd.DataFrame) -> np.ndarray:
    lat, lon = np.radians(rows["lat"].to_numpy()), np.radians(rows["lon"].to_numpy())
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


def _search(places: pd.DataFrame, sites: pd.DataFrame, order: list[str], n: int) -> pd.DataFrame:
    """For every place its first ``2 n`` sites by distance and ``order``, at most ``n`` of one owner.

    Whichever owner is left out later, the first ``n`` sites of the others are among them.
    """
    found = []
    targets = _unit(sites)
    for at in range(0, len(places) if len(sites) else 0, _CHUNK):
        waiting, wanted = places.iloc[at : at + _CHUNK], 6 * n
        while len(waiting):
            # The cosine tells near from far up to its rounding; the distance itself then decides.
            cosine = _unit(waiting) @ targets.T
            if wanted < len(sites):
                last = np.partition(cosine, len(sites) - wanted, axis=1)[:, len(sites) - wanted]
                place, site = np.nonzero(cosine >= last[:, None] - 1e-14)
            else:
                place, site = (i.ravel() for i in np.indices(cosine.shape))
            near = sites.iloc[site].reset_index(drop=True)
            own = waiting.iloc[place].reset_index(drop=True)
            near["distance"] = _distance(own["lat"], own["lon"], near["lat"], near["lon"])
            near["lat"], near["lon"], near["place"] = own["lat"], own["lon"], place
            near = near.sort_values(["place", "distance", *order])
            near = near[near.groupby(["place", "owner"]).cumcount() < n]
            near = near[near.groupby("place").cumcount() < 2 * n]
            full = np.bincount(near["place"], minlength=len(waiting)) == 2 * n
            if wanted >= len(sites):
                full[:] = True
            found.append(near[full[near["place"]]])
            waiting, wanted = waiting[~full], 4 * wanted
    columns = ["lat", "lon", "distance", *order, "owner", "value"]
    return pd.concat(found)[columns] if found else pd.DataFrame(columns=columns)


def _areas_within(places: pd.DataFrame, metres: np.ndarray, areas: pd.DataFrame, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place, area), as positions, where the area may have a site within ``metres`` of the place.

    Places with infinite ``metres`` are bounded by the farthest corner of an area with enough owners.
    """
    low_lat, high_lat, low_lon, high_lon = (areas[c].to_numpy()[None] for c in ("low_lat", "high_lat", "low_lon", "high_lon"))
    reach = EARTH_RADIUS * np.radians((high_lat - low_lat + high_lon - low_lon) / 2)
    enough = areas["owners"].to_numpy() >= 2 * n
    pairs = []
    for at in range(0, len(places), _CHUNK):
        lat, lon = (places[c].to_numpy()[at : at + _CHUNK, None] for c in ("lat", "lon"))
        limit = metres[at : at + _CHUNK, None]
        if np.isinf(limit).any() and enough.any():
            farthest = _distance(lat, lon, (low_lat + high_lat) / 2, (low_lon + high_lon) / 2) + reach
            limit = np.minimum(limit, farthest[:, enough].min(axis=1, keepdims=True))
        angle = np.minimum(limit / EARTH_RADIUS * (1 + 1e-9) + 1e-12, math.pi)
        south, north = lat - np.degrees(angle), lat + np.degrees(angle)
        polar = (south <= -90) | (north >= 90)
        width = np.sin(angle) / np.maximum(np.cos(np.radians(lat)), 1e-300)
        turn = np.where(polar, 180.0, np.degrees(np.arcsin(np.clip(width, 0, 1))) + 1e-9)
        beside = np.zeros((len(lat), len(areas)), dtype=bool)
        for around in (-360.0, 0.0, 360.0):
            beside |= (low_lon <= lon + turn + around) & (high_lon >= lon - turn + around)
        place, area = np.nonzero(beside & (low_lat <= north) & (high_lat >= south))
        pairs.append((place + at, area))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def nearest_of_others(
    rows: DataFrame, n: int, owner: str, order: list[str], value: str, eligible: Column, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """``rows`` with ``near``: the ``n`` nearest eligible rows of other owners, nearest first.

    ``near`` is a list of (``distance`` in metres, the ``order`` columns, ``owner``, ``value``);
    equal distances go by the ``order`` columns, which are whole numbers like ``owner``. Fewer
    than ``n`` are returned only if there are no more. Repeated rows count as often as they occur.
    Rows with missing or impossible coordinates have an empty list and are in nobody's.
    """
    spark = rows.sparkSession
    checkpoint_base(spark)
    placed = rows.where(on_globe(F.col(lat), F.col(lon))).withColumns({"_lat": F.col(lat).cast("double"), "_lon": F.col(lon).cast("double")})
    # No more rows of one place can matter; Spark applies these limits before it shuffles, too.
    of_owner, of_place = (Window.partitionBy("_lat", "_lon", *by).orderBy(*order) for by in (["owner"], []))
    sites = placed.where(eligible).select("_lat", "_lon", *order, F.col(owner).alias("owner"), F.col(value).cast("double").alias("value"))
    sites = sites.withColumn("_n", F.row_number().over(of_owner))
    sites = sites.where(F.col("_n") <= n).withColumn("_n", F.row_number().over(of_place)).where(F.col("_n") <= 2 * n).drop("_n")
    places = placed.select("_lat", "_lon").distinct().join(sites, ["_lat", "_lon"], "left")
    places = places.withColumnsRenamed({"_lat": "lat", "_lon": "lon"}).checkpoint()

    count = min(MOST_AREAS, max(1, places.count() // AREA_PLACES))
    bands = math.isqrt(count)
    limits = places.agg(F.percentile_approx("lat", [i / bands for i in range(1, bands)] or [0.5])).first()[0] or []
    band = F.size(F.filter(F.lit(limits[: bands - 1]), lambda limit: limit < F.col("lat"))) if bands > 1 else F.lit(0)
    dealt = places.withColumn("band", band).repartitionByRange(count, "band", "lon", "lat").drop("band")
    dealt = dealt.withColumn("area", F.spark_partition_id()).checkpoint()
    areas = dealt.where("owner is not null").groupBy("area").agg(
        F.min("lat").alias("low_lat"), F.max("lat").alias("high_lat"), F.min("lon").alias("low_lon"), F.max("lon").alias("high_lon"),
        F.count_distinct("owner").alias("owners"),
    ).toPandas()

    def search_own(group: pd.DataFrame) -> pd.DataFrame:
        asked = group[["lat", "lon"]].drop_duplicates(ignore_index=True)
        found = _search(asked, group[group["owner"].notna()], order, n)
        size = found.groupby(["lat", "lon"])["distance"].agg(["size", "max"]).reindex(pd.MultiIndex.from_frame(asked))
        metres = np.where(size["size"] == 2 * n, size["max"], np.inf)
        if not len(areas):
            return found.assign(visit=None)
        place, area = _areas_within(asked, metres, areas, n)
        visits = asked.iloc[place].assign(visit=areas["area"].to_numpy()[area])
        return pd.concat([found, visits[visits["visit"] != group["area"].iloc[0]]])

    def search_visited(asked: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        return _search(asked[["lat", "lon"]], group, order, n)

    ordered = ", ".join(f"{c} long" for c in order)
    schema = f"lat double, lon double, distance double, {ordered}, owner long, value double"
    first = dealt.groupBy("area").applyInPandas(search_own, f"{schema}, visit int").checkpoint()
    visits = first.where("visit is not null").select(F.col("visit").alias("area"), "lat", "lon")
    # An area that very many places ask for is copied to several tasks.
    copies = visits.groupBy("area").agg(F.ceil(F.count("*") / VISITS_PER_TASK).cast("int").alias("copies"))
    asked = visits.join(copies, "area").withColumn("copy", F.pmod(F.xxhash64("lat", "lon"), F.col("copies")).cast("int")).drop("copies")
    visited = dealt.where("owner is not null").join(copies, "area").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))).drop("copies")
    second = asked.groupBy("area", "copy").cogroup(visited.groupBy("area", "copy")).applyInPandas(search_visited, schema)
    found = first.where("visit is null").drop("visit").union(second)
    near = found.groupBy(F.col("lat").alias("_lat"), F.col("lon").alias("_lon")).agg(
        F.sort_array(F.collect_list(F.struct("distance", *order, "owner", "value"))).alias("near")
    )
    keyed = rows.withColumns({"_lat": F.col(lat).cast("double"), "_lon": F.col(lon).cast("double")})
    others = F.slice(F.filter("near", lambda site: site["owner"] != F.col(owner)), 1, n)
    return keyed.join(near, ["_lat", "_lon"], "left").withColumn("near", F.coalesce(others, F.array())).drop("_lat", "_lon")
