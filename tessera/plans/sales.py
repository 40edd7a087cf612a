"""Jobs over the sale records (``parcel_sales``) and their link to the property records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import outliers, quantiles, relational, summaries
from tessera.session import work_dir
from tessera.sources import fs
from tessera.sources.saved import current_version, publish_version, result_key
from tessera.sources.schemas import CODE_TABLES
from tessera.sources.tables import check_stored_schema, read_table, table_path
from tessera.streaming import latest_sales

# Probabilities reported for the valuation log error.
LOGERROR_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]

SALE_COLUMNS = ["id", "parcelid", "logerror", "transactiondate"]


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcel_sales")


def latest_sale_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's records on its latest sale date, ties kept, repeats once."""
    return relational.latest_per_key(sales(spark, data_dir), "parcelid", "transactiondate").select(*SALE_COLUMNS)


def last_sale_date_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest dated sale of every parcel with sale records (NULL if none is dated)."""
    return relational.group_max(sales(spark, data_dir), "parcelid", "transactiondate", "last_sale_date")


def parcels_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records whose parcel has a dated sale, with its latest sale date."""
    last = relational.group_max(
        sales(spark, data_dir).where(F.col("transactiondate").isNotNull()), "parcelid", "transactiondate",
        "last_sale_date",
    )
    parcels = read_table(spark, data_dir, "parcels").select("id", "parcelid")
    return parcels.join(last, "parcelid").select("id", "parcelid", "last_sale_date")


def single_latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one latest sale of every parcel: by date, then arrival, then id."""
    last = relational.last_per_key(sales(spark, data_dir), "parcelid", ["transactiondate", "loaded_at", "id"])
    return last.select("parcelid", "id", "logerror", "transactiondate", "loaded_at")


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each join behind the property snapshot loses or leaves undecoded."""
    parcels, sold = read_table(spark, data_dir, "parcels"), sales(spark, data_dir)
    joins = [("parcels", parcels, "parcelid", "parcel_sales", sold, "parcelid"),
             ("parcel_sales", sold, "parcelid", "parcels", parcels, "parcelid")]
    joins += [("parcels", parcels, key, name, read_table(spark, data_dir, name), key) for name, key, _, _ in CODE_TABLES]
    return relational.unmatched_keys(joins)


def code_lookups(spark: SparkSession, data_dir: str) -> list[tuple]:
    return [(read_table(spark, data_dir, t), key, desc, alias) for t, key, desc, alias in CODE_TABLES]


def parcel_code_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven code descriptions of every property record."""
    parcels = read_table(spark, data_dir, "parcels")
    decoded = relational.decode_codes(parcels, code_lookups(spark, data_dir))
    return decoded.select("id", "parcelid", *[alias for *_, alias in CODE_TABLES])


def logerror_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quantiles of the log error over every sale row, repeats included."""
    q = quantiles.exact_quantiles(sales(spark, data_dir), ["logerror"], LOGERROR_PROBS)
    rows = [(float(p), None if v != v else float(v)) for p, v in zip(q["p"], q["value"])]
    return spark.createDataFrame(rows, "p double, value double")


def logerror_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quantiles of the log error with rank error under 0.1% of rows."""
    return quantiles.approx_quantiles(sales(spark, data_dir), "logerror", LOGERROR_PROBS, relative_error=1e-4)


def logerror_fence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows with log error strictly inside its 1.5 IQR fences."""
    return outliers.inside_fences(sales(spark, data_dir), "logerror", 1.5)


def sale_records_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales table: declared schema, repeats collapsed, undated rows quarantined.

    A stored column that is missing or has another type fails the job.

    Writes a new version of ``sales_clean`` and ``sales_quarantine`` under the work
    folder on every run (a rerun replaces the current tables, never appends) and
    returns the clean table as written.
    """
    check_stored_schema(spark, data_dir, "parcel_sales")
    distinct = sales(spark, data_dir).dropDuplicates()
    base = work_dir(spark, "sale_records_load", result_key(data_dir))
    undated = F.col("transactiondate").isNull()
    publish_version(spark, distinct.where(undated), f"{base}/sales_quarantine")
    return publish_version(spark, distinct.where(~undated), f"{base}/sales_clean")


def sale_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival month of the sale records (repeated loads counted once): records, dated
    records, mean and maximum days from sale to arrival, and records arriving more than 60
    days after the sale - the window the stored latest-sale table must stay open for."""
    rows = sales(spark, data_dir).dropDuplicates()
    lag = F.datediff(F.to_date("loaded_at"), F.col("transactiondate"))
    return rows.groupBy(F.date_trunc("month", "loaded_at").cast("date").alias("arrival_month")).agg(
        F.count("*").alias("records"),
        F.count("transactiondate").alias("dated"),
        F.avg(lag).alias("mean_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > 60).alias("late_records"),
    )


# Version of the stored-table layout; a new layout starts new tables.
STORE_VERSION = "store-4"


def _store_path(spark: SparkSession, name: str, data_dir: str) -> str:
    return work_dir(spark, name, STORE_VERSION, result_key(data_dir))


def sale_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored latest-sale-per-parcel table kept current by merging daily arrival batches.

    Pending days are merged up to a month at a time, so a rerun goes on after the last merge.
    """
    return latest_sales.upsert_by_day(sales(spark, data_dir), _store_path(spark, "sale_snapshot", data_dir), days_per_merge=31)


def sale_stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sale records per parcel maintained by a Structured Streaming job over the sale files.

    The table may be one file or a folder of part files.
    """
    base, source = _store_path(spark, "sale_stream", data_dir), table_path(data_dir, "parcel_sales")
    folder, pattern = (source, None) if fs.is_dir(spark, source) else (data_dir, "parcel_sales.parquet")
    return latest_sales.run_stream(spark, folder, f"{base}/table", f"{base}/checkpoint", file_pattern=pattern)


def sale_profile_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of all sale records that had arrived by the end of each month, kept as a stored table.

    Every arrival month is summed up once and merged with the profile before it. A rerun reads
    only the newest month again, which may have grown, and later ones.
    """
    folder = _store_path(spark, "sale_profile", data_dir)
    stored, rows = current_version(spark, folder), sales(spark, data_dir).where("loaded_at is not null")
    before = None
    if stored:
        before = spark.read.parquet(stored)
        newest = before.agg(F.max("batch")).first()[0]
        if newest is not None:
            rows = rows.where(F.col("loaded_at") >= F.lit(newest.isoformat()).cast("timestamp_ntz"))
            before = before.where(F.col("batch") < F.lit(newest))
    filled = ["transactiondate", "logerror"]
    months = rows.withColumn("_month", F.trunc(F.to_date("loaded_at"), "month"))
    new = summaries.summarise(months, "_month", "logerror", "parcelid", filled)
    if before is None:
        profile = summaries.running(new, len(filled))
    else:
        last = before.orderBy(F.desc("batch")).limit(1)
        merged = summaries.running(last.unionByName(new), len(filled))
        profile = before.unionByName(merged.join(last.select("batch"), "batch", "left_anti"))
    profile = publish_version(spark, profile, folder)
    n = F.col("n")
    return profile.select(
        F.col("batch").alias("month"), "rows", F.col("missing")[0].alias("undated"), F.col("missing")[1].alias("missing"), "mean",
        F.when(n > 1, F.sqrt(F.col("squares") / (n - 1))).alias("std"), F.col("least").alias("min"), F.col("greatest").alias("max"),
        F.when(n > 0, F.kll_sketch_get_quantile_double("order", F.lit(0.5))).alias("median"),
        F.hll_sketch_estimate("keys").alias("distinct_parcels"),
    )


# DuckDB reference SQL over the same tables, stating what the jobs above return.

_LATEST_ROWS = (
    "WITH d AS (SELECT DISTINCT id, parcelid, logerror, transactiondate, loaded_at FROM parcel_sales "
    "WHERE transactiondate IS NOT NULL AND parcelid IS NOT NULL), "
    "m AS (SELECT parcelid, max(transactiondate) AS md FROM d GROUP BY parcelid) "
    "SELECT d.* FROM d JOIN m ON d.parcelid = m.parcelid AND d.transactiondate = m.md"
)

LATEST_SALE_PER_PARCEL_SQL = f"SELECT id, parcelid, logerror, transactiondate FROM ({_LATEST_ROWS})"

LATEST_SALE_RECORDS_SQL = f"SELECT id, parcelid, logerror, transactiondate, loaded_at FROM ({_LATEST_ROWS})"

LAST_SALE_DATE_PER_PARCEL_SQL = "SELECT parcelid, max(transactiondate) AS last_sale_date FROM parcel_sales GROUP BY parcelid"

PARCELS_WITH_SALES_SQL = (
    "SELECT p.id, p.parcelid, s.last_sale_date FROM parcels p JOIN (SELECT parcelid, max(transactiondate) "
    "AS last_sale_date FROM parcel_sales WHERE transactiondate IS NOT NULL GROUP BY parcelid) s USING (parcelid)"
)

PARCEL_CODE_DECODE_SQL = (
    "SELECT p.id, p.parcelid, " + ", ".join(f"t{i}.{desc} AS {alias}" for i, (_, _, desc, alias) in enumerate(CODE_TABLES))
    + " FROM parcels p " + " ".join(
        f"LEFT JOIN {t} t{i} ON p.{key} = t{i}.{key}" for i, (t, key, _, _) in enumerate(CODE_TABLES)
    )
)

_LOGERROR = "(CASE WHEN isnan(logerror) THEN NULL ELSE logerror END)"

LOGERROR_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT CAST({p} AS DOUBLE) AS p, quantile_cont({_LOGERROR}, {p}) AS value FROM parcel_sales" for p in LOGERROR_PROBS
)

LOGERROR_FENCE_FILTER_SQL = (
    f"WITH q AS (SELECT quantile_cont({_LOGERROR}, 0.25) AS q1, quantile_cont({_LOGERROR}, 0.75) AS q3 FROM parcel_sales) "
    f"SELECT s.* FROM parcel_sales s, q WHERE {_LOGERROR.replace('logerror', 's.logerror')} < q.q3 + 1.5 * (q.q3 - q.q1) "
    f"AND {_LOGERROR.replace('logerror', 's.logerror')} > q.q1 - 1.5 * (q.q3 - q.q1)"
)

SALE_RECORDS_LOAD_SQL = "SELECT DISTINCT * FROM parcel_sales WHERE transactiondate IS NOT NULL"

SINGLE_LATEST_SALE_SQL = """
SELECT parcelid, id, logerror, transactiondate, loaded_at FROM parcel_sales
WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY parcelid
    ORDER BY transactiondate DESC, loaded_at DESC NULLS LAST, id DESC NULLS LAST, logerror DESC NULLS LAST) = 1
"""


def _join_loss_sql(source: str, column: str, target: str) -> str:
    lost = f"{column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{column} = s.{column})"
    return (
        f"SELECT '{source}' AS from_table, '{column}' AS column_name, '{target}' AS to_table, count(*) AS rows, "
        f"count(*) FILTER (WHERE {column} IS NULL) AS null_rows, count(*) FILTER (WHERE lost) AS unmatched_rows, "
        f"count(DISTINCT {column}) FILTER (WHERE lost) AS unmatched_values FROM (SELECT {column}, {lost} AS lost FROM {source} s)"
    )


JOIN_KEY_AUDIT_SQL = " UNION ALL ".join(
    _join_loss_sql(*join) for join in [("parcels", "parcelid", "parcel_sales"), ("parcel_sales", "parcelid", "parcels")]
    + [("parcels", key, name) for name, key, _, _ in CODE_TABLES]
)

SALE_ARRIVAL_LAG_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM parcel_sales), "
    "l AS (SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month, transactiondate, "
    "CAST(loaded_at AS DATE) - transactiondate AS lag FROM d) "
    "SELECT arrival_month, count(*) AS records, count(transactiondate) AS dated, avg(lag) AS mean_lag_days, "
    "CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag > 60) AS late_records FROM l GROUP BY 1"
)
