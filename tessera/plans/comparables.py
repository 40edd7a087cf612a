"""Comparable sales: the nearest sold properties around each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.missing import is_present
from tessera.operators.neighbours import nearest_of_others
from tessera.plans.property import SNAPSHOT_CUTOFF, SNAPSHOT_LAND_USE, keyed_snapshot

COMPARABLES = 5


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest sales of other parcels for every sold single-family property.

    Their mean log error beside the property's own tells whether a valuation errs alone or with
    its neighbourhood. Sales without a log error are no comparables but have some.
    """
    sold = keyed_snapshot(spark, data_dir).select("id", "sale_id", "parcelid", "latitude", "longitude", "logerror")
    out = nearest_of_others(sold, COMPARABLES, "parcelid", ["id", "sale_id"], "logerror", is_present(sold, "logerror"))
    errors = F.aggregate("near", F.lit(0.0), lambda total, site: total + site["value"])
    return out.select(
        "id", "sale_id", "logerror",
        F.col("near.sale_id").alias("comparables"),
        F.try_element_at("near", F.lit(-1))["distance"].alias("farthest"),
        F.when(F.size("near") > 0, errors / F.size("near")).alias("local_logerror"),
    )


# DuckDB reference SQL: every sold property against every other one.
COMPARABLE_SALES_SQL = f"""
WITH ranked AS (
    SELECT id, parcelid, logerror, transactiondate, rank() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC) AS place
    FROM (SELECT DISTINCT * FROM parcel_sales WHERE transactiondate IS NOT NULL)
), sold AS (
    SELECT row_number() OVER () AS n, home.id, home.parcelid, ranked.id AS sale_id, logerror, latitude AS lat, longitude AS lon
    FROM ranked JOIN parcels home USING (parcelid) JOIN propertylandusetype USING (propertylandusetypeid)
    WHERE place = 1 AND transactiondate <= DATE '{SNAPSHOT_CUTOFF}' AND propertylandusedesc = '{SNAPSHOT_LAND_USE}'
      AND latitude IS NOT NULL AND longitude IS NOT NULL
), placed AS (
    SELECT * FROM sold WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), pairs AS (
    SELECT a.n, b.id, b.sale_id, b.logerror, 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance
    FROM placed a JOIN placed b ON a.parcelid <> b.parcelid WHERE b.logerror IS NOT NULL AND NOT isnan(b.logerror)
), near AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY n ORDER BY distance, id, sale_id) <= {COMPARABLES}
), listed AS (
    SELECT n, list(sale_id ORDER BY distance, id, sale_id) AS comparables, max(distance) AS farthest, avg(logerror) AS local_logerror
    FROM near GROUP BY n
)
SELECT sold.id, sold.sale_id, sold.logerror, coalesce(comparables, []) AS comparables, farthest, local_logerror
FROM sold LEFT JOIN listed USING (n)
"""
