"""The property pipeline: snapshot, cleaning, splitting and per-split scaling.

The snapshot joins each single-family property record to its parcel's latest
sale on or before a cutoff, decodes the seven code ids and keeps rows with
coordinates. It is saved under the work folder, keyed by its parameters and a
fingerprint of the nine input files, and read back from there on later runs.
Cleaning and splitting carry a hidden row key ``(record_id, sale_id)`` so that
identical-looking rows stay separate rows and splits are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.expressions import COUNTY_NAMES, recode
from tessera.functions.missing import is_missing
from tessera.operators import encoding, outliers, relational, scaling, sparsity, splits
from tessera.operators.quantiles import group_value_counts, grouped_quantiles
from tessera.plans import duckdb_text as sq
from tessera.session import work_dir
from tessera.sources import fs
from tessera.sources.saved import publish_version, result_key, saved_result
from tessera.sources.schemas import CODE_TABLES, PARCELS, PROPERTY_TABLES
from tessera.sources.tables import read_table, table_path

SNAPSHOT_CUTOFF = "2017-12-31"
SNAPSHOT_LAND_USE = "Single Family Residential"
ROW_KEY = ["record_id", "sale_id"]

# Id columns removed at the end of cleaning (when they survived pruning).
CLEAN_DROPPED_IDS = ["id", "parcelid", "buildingqualitytypeid", "heatingorsystemtypeid", "propertylandusetypeid"]

# Measures rescaled per split.
SCALED_MEASURES = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "yearbuilt"]

SPLIT_SEED = 123

# Bumped whenever the snapshot's logic changes, so older saved snapshots are not reused.
SNAPSHOT_VERSION = "snapshot-1"


def sold_properties(spark: SparkSession, data_dir: str, sales: DataFrame, land_use: str = SNAPSHOT_LAND_USE) -> DataFrame:
    """Property records of one land use with coordinates, each with its parcel's ``sales`` and decoded codes.

    The hidden row key columns come first. ``sales`` may be a stream.
    """
    parcels = read_table(spark, data_dir, "parcels")
    sold = sales.select(F.col("id").alias("sale_id"), "parcelid", "logerror", "transactiondate")
    joined = parcels.join(sold, "parcelid").select(
        F.col("id").alias("record_id"), "sale_id", *parcels.columns, "logerror", "transactiondate"
    )
    lookups = [(read_table(spark, data_dir, t), key, desc, alias) for t, key, desc, alias in CODE_TABLES]
    decoded = relational.decode_codes(joined, lookups)
    return decoded.where(
        (F.col("property_type") == F.lit(land_use)) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def build_snapshot(spark: SparkSession, data_dir: str, cutoff: str = SNAPSHOT_CUTOFF,
                   land_use: str = SNAPSHOT_LAND_USE) -> DataFrame:
    """The snapshot as a lazy plan, with the hidden row key columns first."""
    sales = read_table(spark, data_dir, "parcel_sales")
    latest = relational.latest_per_key(sales.drop("loaded_at"), "parcelid", "transactiondate")
    return sold_properties(spark, data_dir, latest, land_use).where(F.col("transactiondate") <= F.lit(cutoff).cast("date"))


def keyed_snapshot(spark: SparkSession, data_dir: str, cutoff: str = SNAPSHOT_CUTOFF,
                   land_use: str = SNAPSHOT_LAND_USE) -> DataFrame:
    """The saved snapshot with its row key; rebuilt when parameters or input files change."""
    inputs = [table_path(data_dir, t) for t in PROPERTY_TABLES]
    key = f"{SNAPSHOT_VERSION}\ncutoff={cutoff}\nland_use={land_use}\n" + fs.fingerprint(spark, inputs)
    return saved_result(spark, work_dir(spark, "snapshots"), key,
                        lambda: build_snapshot(spark, data_dir, cutoff, land_use))


def property_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-family records with their latest sale up to 2017-12-31 and decoded codes."""
    return keyed_snapshot(spark, data_dir).drop(*ROW_KEY)


def clean_properties(snapshot: DataFrame, key_cols: list[str] = ROW_KEY) -> DataFrame:
    """Fence log error, prune sparse columns then rows, recode county, add county indicators,
    drop id columns. Key columns are kept and take no part in pruning."""
    fenced = outliers.inside_fences(snapshot, "logerror", 1.5)
    pruned = sparsity.handle_missing(fenced, 0.5, 0.75, exempt=key_cols)
    if "fips" in pruned.columns:
        pruned = pruned.withColumn("fips", recode(F.col("fips"), COUNTY_NAMES))
        levels = sorted(COUNTY_NAMES.values())
        pruned = encoding.one_hot(pruned, "fips", levels, drop_first=True, prefix=True)
    return pruned.drop(*[c for c in CLEAN_DROPPED_IDS if c in pruned.columns])


def property_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned snapshot rows."""
    return clean_properties(keyed_snapshot(spark, data_dir)).drop(*ROW_KEY)


def prune_report(df: DataFrame, prop_column: float = 0.5, prop_row: float = 0.75,
                 key_cols: list[str] = ()) -> DataFrame:
    """Missing-value profile before and after pruning, one row per column."""
    spark = df.sparkSession
    cols = [c for c in df.columns if c not in set(key_cols)]
    before = df.agg(F.count("*").alias("_n"), *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)]).first()
    pruned = sparsity.handle_missing(df, prop_column, prop_row, exempt=key_cols)
    kept = [c for c in cols if c in pruned.columns]
    after = pruned.agg(F.count("*").alias("_n"), *[F.count_if(is_missing(pruned, c)).alias(f"_m{i}") for i, c in enumerate(kept)]).first()
    rows = []
    for i, c in enumerate(cols):
        if c in kept:
            j = kept.index(c)
            rows.append((c, before[f"_m{i}"], before["_n"], True, after[f"_m{j}"], after["_n"]))
        else:
            rows.append((c, before[f"_m{i}"], before["_n"], False, None, None))
    return spark.createDataFrame(
        rows, "column_name string, missing_before bigint, rows_before bigint, kept boolean, "
        "missing_after bigint, rows_after bigint"
    )


def snapshot_prune_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per snapshot column before and after pruning sparse columns and rows."""
    return prune_report(keyed_snapshot(spark, data_dir), 0.5, 0.75, key_cols=ROW_KEY)


def split_clean(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    clean = clean_properties(keyed_snapshot(spark, data_dir))
    return splits.assign_splits(clean, ROW_KEY, seed, lambda n: splits.holdout_sizes(n, 0.2, 0.25))


def property_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows split 60/20/20 (seed 123); train, validate and test are written as tables."""
    out = split_clean(spark, data_dir)
    columns = [c for c in out.columns if c not in ROW_KEY]
    base = work_dir(spark, "property_split", result_key(data_dir))
    return publish_version(spark, out.select(*columns), base, partition_by=["split"]).select(*columns)


def property_minmax_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five measures of the split rows rescaled within each split by its own range."""
    out = split_clean(spark, data_dir)
    measures = [c for c in SCALED_MEASURES if c in out.columns]
    return scaling.minmax_per_group(out, measures, "split").drop(*ROW_KEY)


# DuckDB reference SQL: dated sales are ranked within their parcel by date, and each code is
# decoded by a subquery, so neither a grouped maximum nor a join decides which rows remain.
_DECODED = ", ".join(
    f"(SELECT c.{description} FROM {table} c WHERE c.{key} = home.{key}) AS {name}" for table, key, description, name in CODE_TABLES
)
PROPERTY_SNAPSHOT_SQL = f"""
WITH ranked AS (
    SELECT parcelid, logerror, transactiondate, rank() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC) AS place
    FROM (SELECT DISTINCT * FROM parcel_sales WHERE transactiondate IS NOT NULL)
)
SELECT home.*, ranked.logerror, ranked.transactiondate, {_DECODED}
FROM ranked, parcels home
WHERE place = 1 AND ranked.parcelid = home.parcelid AND transactiondate <= DATE '{SNAPSHOT_CUTOFF}'
  AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND propertylandusetypeid IN (
      SELECT propertylandusetypeid FROM propertylandusetype WHERE propertylandusedesc = '{SNAPSHOT_LAND_USE}')
"""


def logerror_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valuation log error of the snapshot's latest sales per county: sales, mean and exact quartiles.

    Shows where the valuation model errs most; counties come from the FIPS codes (NULL for
    others), and missing log errors are left out.
    """
    snap = keyed_snapshot(spark, data_dir).select(recode(F.col("fips"), COUNTY_NAMES).alias("county"), "logerror")
    snap = snap.withColumn("county", F.coalesce("county", F.lit("other")))
    counts = group_value_counts(snap, "logerror", "county")
    quartiles = grouped_quantiles(counts, {"q25": 0.25, "median": 0.5, "q75": 0.75}).withColumnRenamed("group", "county")
    v = F.when(~F.isnan("logerror"), F.col("logerror"))
    moments = snap.groupBy("county").agg(F.count(v).alias("sales"), F.avg(v).alias("mean"))
    return moments.join(quartiles, "county", "left").select("county", "sales", "mean", "q25", "median", "q75")


LOGERROR_BY_COUNTY_SQL = (
    "WITH s AS (SELECT coalesce(CASE fips " + " ".join(f"WHEN {c} THEN '{n}'" for c, n in COUNTY_NAMES.items())
    + " END, 'other') AS county, CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS v FROM ("
    + PROPERTY_SNAPSHOT_SQL + ")) SELECT county, count(v) AS sales, avg(v) AS mean, quantile_cont(v, 0.25) AS q25, "
    "quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q75 FROM s GROUP BY county"
)


def _snapshot_fields() -> list[tuple[str, T.DataType]]:
    return ([(f.name, f.dataType) for f in PARCELS.fields] + [("logerror", T.DoubleType()), ("transactiondate", T.DateType())]
            + [(alias, T.StringType()) for *_, alias in CODE_TABLES])


def _prune_report_sql() -> str:
    fields = _snapshot_fields()
    miss = {n: sq.missing(n, t) for n, t in fields}
    flags = ", ".join(
        f"count(*) FILTER (WHERE NOT {miss[n]}) >= round_even(0.5 * count(*), 0) AS {sq.ident('k_' + n)}"
        for n, _ in fields
    )
    kept_count = " + ".join(f"CAST(f.{sq.ident('k_' + n)} AS INTEGER)" for n, _ in fields)
    present_kept = " + ".join(f"CAST(f.{sq.ident('k_' + n)} AND NOT {miss[n]} AS INTEGER)" for n, _ in fields)
    parts = []
    for n, _ in fields:
        k = f"any_value(f.{sq.ident('k_' + n)})"
        parts.append(
            f"SELECT {sq.lit(n)} AS column_name, count(*) FILTER (WHERE {miss[n]}) AS missing_before, "
            f"count(*) AS rows_before, {k} AS kept, "
            f"CASE WHEN {k} THEN count(*) FILTER (WHERE {miss[n]} AND keep_row) END AS missing_after, "
            f"CASE WHEN {k} THEN count(*) FILTER (WHERE keep_row) END AS rows_after FROM r, f"
        )
    return (
        f"WITH s AS ({PROPERTY_SNAPSHOT_SQL}), f AS (SELECT {flags} FROM s), "
        f"r AS (SELECT s.*, ({present_kept}) >= round_even(0.75 * ({kept_count}), 0) AS keep_row FROM s, f)\n"
        + sq.union_all(parts)
    )


SNAPSHOT_PRUNE_REPORT_SQL = _prune_report_sql()
