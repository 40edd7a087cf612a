"""Profiling and column jobs over the property records (``parcels``).

Each function takes a session and the folder holding the input tables and
returns a DataFrame; the work runs on Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.expressions import COUNTY_NAMES, recode
from tessera.functions.missing import numeric_columns
from tessera.operators import columns as col_ops
from tessera.operators import distributions, outliers, profile, quantiles, relational, sparsity
from tessera.plans import duckdb_text as sq
from tessera.sources.schemas import PARCELS
from tessera.sources.tables import read_table

# Tables described by the shape report, in this order.
SHAPE_TABLES = [
    "parcels", "parcel_sales", "airconditioningtype", "architecturalstyletype", "buildingclasstype",
    "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype", "shoppers",
    "points", "flowers",
]

# The five property measures shown in the pair grid, in plot order.
PAIR_GRID_COLUMNS = ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "taxvaluedollarcnt", "yearbuilt"]

# Code columns dropped in the column-removal example.
EXAMPLE_DROPPED_COLUMNS = ["architecturalstyletypeid", "buildingclasstypeid", "storytypeid"]


def parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property records with the columns and types that are stored."""
    return read_table(spark, data_dir, "parcels", declared=False)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of every input table."""
    return profile.table_shapes({t: read_table(spark, data_dir, t, declared=False) for t in SHAPE_TABLES})


def column_schema_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, Spark type and non-missing count of every property-record column."""
    return profile.schema_info(parcels(spark, data_dir))


def nulls_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage per property-record column."""
    return profile.nulls_by_column(parcels(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values of the property-record columns under headings for a report, most first."""
    return profile.missing_report(parcels(spark, data_dir)).orderBy(F.desc("Missing Count"), "Attribute")


def nulls_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing columns per property record (id excluded), worst first."""
    return profile.nulls_by_row(parcels(spark, data_dir), "id")


def sparsest_records_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 property records with the most missing columns, ranked."""
    return profile.sparsest_rows(parcels(spark, data_dir), "id", 100)


def zero_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible zeros per numeric property-record column."""
    return profile.zero_value_audit(parcels(spark, data_dir))


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text ('object') and numeric property-record columns."""
    return col_ops.column_kinds(spark, parcels(spark, data_dir))


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical or numeric label per property-record column, for exploration."""
    return col_ops.classify_columns(parcels(spark, data_dir))


def distinct_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values per column, missing counted as one value."""
    return col_ops.distinct_value_counts(parcels(spark, data_dir))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """HLL sketch estimates of distinct non-missing values per column (about 0.8% error)."""
    return col_ops.approx_distinct_counts(parcels(spark, data_dir), lg_config_k=14)


def string_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of every value of every string column, compared exactly."""
    return profile.value_counts(parcels(spark, data_dir))


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, exact quartiles and max of every numeric column."""
    return profile.describe(parcels(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper and lower 1.5 IQR fences of every numeric column."""
    df = parcels(spark, data_dir)
    fences = quantiles.iqr_fences(df, numeric_columns(df), 1.5)
    return outliers.fences_frame(spark, fences)


def upper_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every property record with ``<col>_outliers`` distances above the upper fences."""
    return outliers.upper_outlier_scores(parcels(spark, data_dir), 1.5)


def property_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, zeros, upper fence and values above it, per numeric column."""
    df = parcels(spark, data_dir)
    fences = quantiles.iqr_fences(df, numeric_columns(df), 1.5)
    return profile.fence_audit(df, fences)


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins per numeric column."""
    df = parcels(spark, data_dir)
    return distributions.histograms(df, numeric_columns(df), 10)


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 10 x 10 binned counts of each pair of five measures, diagonal included."""
    return distributions.pair_grid(parcels(spark, data_dir), PAIR_GRID_COLUMNS, 10)


def remove_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property records without three rarely filled code columns."""
    return col_ops.remove_columns(parcels(spark, data_dir), EXAMPLE_DROPPED_COLUMNS)


def county_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """County name for each record's FIPS code."""
    df = parcels(spark, data_dir)
    return df.select("id", recode(F.col("fips"), COUNTY_NAMES).alias("county"))


def parcel_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels with more than one record, and their record ids."""
    return relational.duplicate_keys(parcels(spark, data_dir), "parcelid", "id")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records without the columns that are mostly missing (p = 0.5)."""
    return sparsity.drop_sparse_columns(parcels(spark, data_dir), 0.5)


def drop_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property records with at least round(0.75 c) filled columns."""
    return sparsity.drop_sparse_rows(parcels(spark, data_dir), 0.75)


def handle_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse columns (0.5) then sparse rows (0.75) pruned from the property records."""
    return sparsity.handle_missing(parcels(spark, data_dir), 0.5, 0.75)


# DuckDB reference SQL over the same tables, stating what the jobs above return.

_FIELDS = [(f.name, f.dataType) for f in PARCELS.fields]
_NUMERIC = [(n, t) for n, t in _FIELDS if isinstance(t, T.NumericType)]
_STRINGS = [n for n, t in _FIELDS if isinstance(t, T.StringType)]
_OTHERS = [(n, t) for n, t in _FIELDS if n != "id"]
_MISSING_IN_ROW = " + ".join(f"CAST({sq.missing(n, t)} AS INTEGER)" for n, t in _OTHERS)


def _quartile_cte(probs=(0.25, 0.75)) -> str:
    parts = []
    for n, t in _NUMERIC:
        qs = ", ".join(f"quantile_cont({sq.value(n, t)}, {p}) AS q{int(p * 100)}" for p in probs)
        parts.append(f"SELECT {sq.lit(n)} AS column_name, {qs} FROM parcels")
    return sq.union_all(parts)


TABLE_SHAPE_SQL = sq.union_all([
    f"SELECT {sq.lit(t)} AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = {sq.lit(t)}) AS columns"
    for t in SHAPE_TABLES
])

COLUMN_SCHEMA_INFO_SQL = (
    "WITH counts AS (" + sq.union_all([
        f"SELECT {sq.lit(n)} AS column_name, count(*) FILTER (WHERE NOT {sq.missing(n, t)}) AS non_missing FROM parcels"
        for n, t in _FIELDS
    ]) + ")\n"
    "SELECT CAST(c.ordinal_position AS INTEGER) AS position, c.column_name, "
    "CASE c.data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' "
    "WHEN 'INTEGER' THEN 'int' WHEN 'DATE' THEN 'date' ELSE lower(c.data_type) END AS data_type, n.non_missing "
    "FROM information_schema.columns c JOIN counts n ON n.column_name = c.column_name "
    "WHERE c.table_name = 'parcels'"
)

NULLS_BY_COLUMN_SQL = sq.union_all([
    f"SELECT {sq.lit(n)} AS column_name, count(*) FILTER (WHERE {sq.missing(n, t)}) AS num_rows_missing, "
    f"100.0 * count(*) FILTER (WHERE {sq.missing(n, t)}) / nullif(count(*), 0) AS percent_rows_missing FROM parcels"
    for n, t in _FIELDS
])

MISSING_VALUE_REPORT_SQL = (
    'SELECT column_name AS "Attribute", num_rows_missing AS "Missing Count", percent_rows_missing AS "Missing Percentage" '
    f"FROM ({NULLS_BY_COLUMN_SQL})"
)

NULLS_BY_ROW_SQL = (
    f"SELECT id, CAST({_MISSING_IN_ROW} AS INTEGER) AS num_cols_missing, "
    f"100.0 * ({_MISSING_IN_ROW}) / {len(_OTHERS)} AS percent_cols_missing FROM parcels"
)

SPARSEST_RECORDS_TOP_SQL = (
    f"SELECT CAST(rank AS INTEGER) AS rank, id, num_cols_missing FROM ("
    f"SELECT row_number() OVER (ORDER BY {_MISSING_IN_ROW} DESC, id) AS rank, id, "
    f"CAST({_MISSING_IN_ROW} AS INTEGER) AS num_cols_missing FROM parcels) WHERE rank <= 100"
)

ZERO_VALUE_AUDIT_SQL = sq.union_all([
    f"SELECT {sq.lit(n)} AS column_name, count(*) FILTER (WHERE {sq.ident(n)} = 0) AS zero_rows, "
    f"100.0 * count(*) FILTER (WHERE {sq.ident(n)} = 0) / nullif(count(*), 0) AS zero_percent FROM parcels"
    for n, _ in _NUMERIC
])

COLUMN_KINDS_SQL = (
    "SELECT column_name, CASE WHEN data_type = 'VARCHAR' THEN 'object' "
    "WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE') OR data_type LIKE 'DECIMAL%' "
    "THEN 'numeric' END AS kind FROM information_schema.columns WHERE table_name = 'parcels'"
)


def _distinct_expr(n: str, t) -> str:
    v = sq.ident(n)
    if isinstance(t, (T.FloatType, T.DoubleType)):
        v = f"(CASE WHEN {v} = 0 THEN 0.0 ELSE {v} END)"
    m = sq.missing(n, t)
    return (f"count(DISTINCT CASE WHEN NOT {m} THEN {v} END) "
            f"+ CAST(count(*) FILTER (WHERE {m}) > 0 AS BIGINT)")


DISTINCT_VALUE_COUNTS_SQL = sq.union_all([
    f"SELECT {sq.lit(n)} AS column_name, {_distinct_expr(n, t)} AS distinct_values, "
    f"count(*) FILTER (WHERE {sq.missing(n, t)}) > 0 AS has_missing FROM parcels"
    for n, t in _FIELDS
])

CLASSIFY_COLUMNS_SQL = (
    f"SELECT column_name, distinct_values, CASE WHEN column_name IN ({', '.join(sq.lit(s) for s in _STRINGS)}) "
    f"OR distinct_values < 4 THEN 'categorical' ELSE 'numeric' END AS category FROM ({DISTINCT_VALUE_COUNTS_SQL})"
)

STRING_VALUE_COUNTS_SQL = sq.union_all([
    f"SELECT {sq.lit(n)} AS column_name, {sq.ident(n)} AS value, count(*) AS rows FROM parcels "
    f"WHERE {sq.ident(n)} IS NOT NULL GROUP BY {sq.ident(n)}"
    for n in _STRINGS
])

NUMERIC_DESCRIBE_SQL = sq.union_all([
    f"SELECT {sq.lit(n)} AS column_name, count(v) AS count, avg(v) AS mean, "
    f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
    f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
    f"FROM (SELECT {sq.value(n, t)} AS v FROM parcels)"
    for n, t in _NUMERIC
])

IQR_FENCES_SQL = (
    f"SELECT column_name, q75 + 1.5 * (q75 - q25) AS upper, q25 - 1.5 * (q75 - q25) AS lower "
    f"FROM ({_quartile_cte()})"
)

UPPER_OUTLIER_SCORES_SQL = (
    "WITH f AS (SELECT " + ", ".join(
        f"max(CASE WHEN column_name = {sq.lit(n)} THEN upper END) AS {sq.ident('u_' + n)}" for n, _ in _NUMERIC
    ) + f" FROM ({IQR_FENCES_SQL}))\n"
    "SELECT p.*, " + ", ".join(
        f"CASE WHEN {sq.value(n, t).replace(sq.ident(n), 'p.' + sq.ident(n))} IS NULL THEN NULL "
        f"ELSE greatest({sq.value(n, t).replace(sq.ident(n), 'p.' + sq.ident(n))} - f.{sq.ident('u_' + n)}, 0.0) END "
        f"AS {sq.ident(n + '_outliers')}"
        for n, t in _NUMERIC
    ) + " FROM parcels p CROSS JOIN f"
)

PROPERTY_COLUMN_AUDIT_SQL = (
    f"WITH f AS ({IQR_FENCES_SQL})\n" + sq.union_all([
        f"SELECT {sq.lit(n)} AS column_name, count(*) FILTER (WHERE {sq.missing(n, t)}) AS rows_missing, "
        f"count(*) FILTER (WHERE {sq.ident(n)} = 0) AS zero_rows, any_value(f.upper) AS upper, "
        f"count(*) FILTER (WHERE {sq.value(n, t)} > f.upper) AS rows_above, "
        f"CASE WHEN any_value(f.upper) IS NULL THEN NULL ELSE "
        f"coalesce(max({sq.value(n, t)} - f.upper) FILTER (WHERE {sq.value(n, t)} > f.upper), 0.0) END AS max_excess "
        f"FROM parcels, f WHERE f.column_name = {sq.lit(n)}"
        for n, t in _NUMERIC
    ])
)


def _bin_sql(v: str, lo: str, hi: str, bins: int = 10) -> str:
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {hi} = {lo} THEN 1 ELSE "
            f"CAST(least(greatest(floor(({v} - {lo}) / ({hi} - {lo}) * {bins}) + 1, 1), {bins}) AS INTEGER) END")


NUMERIC_HISTOGRAMS_SQL = sq.union_all([
    f"SELECT * FROM (WITH r AS (SELECT min({sq.value(n, t)}) AS lo, max({sq.value(n, t)}) AS hi FROM parcels), "
    f"b AS (SELECT CAST(g.generate_series AS INTEGER) AS bin, r.lo, r.hi FROM r, generate_series(1, 10) g "
    f"WHERE r.lo IS NOT NULL AND (r.hi > r.lo OR g.generate_series = 1)), "
    f"c AS (SELECT {_bin_sql(sq.value(n, t), 'r.lo', 'r.hi')} AS bin, count(*) AS rows FROM parcels, r "
    f"WHERE {sq.value(n, t)} IS NOT NULL GROUP BY 1) "
    f"SELECT {sq.lit(n)} AS column_name, b.bin, "
    f"CASE WHEN b.hi = b.lo THEN b.lo ELSE b.lo + (b.bin - 1) * (b.hi - b.lo) / 10 END AS lower, "
    f"CASE WHEN b.hi = b.lo OR b.bin = 10 THEN b.hi ELSE b.lo + b.bin * (b.hi - b.lo) / 10 END AS upper, "
    f"coalesce(c.rows, 0) AS rows FROM b LEFT JOIN c ON b.bin = c.bin)"
    for n, t in _NUMERIC
])

PAIR_GRID_SQL = (
    "WITH r AS (SELECT " + ", ".join(
        f"min({sq.value(n, T.DoubleType())}) AS lo{i}, max({sq.value(n, T.DoubleType())}) AS hi{i}"
        for i, n in enumerate(PAIR_GRID_COLUMNS)
    ) + " FROM parcels), b AS (SELECT " + ", ".join(
        f"{_bin_sql(sq.value(n, T.DoubleType()), f'r.lo{i}', f'r.hi{i}')} AS b{i}" for i, n in enumerate(PAIR_GRID_COLUMNS)
    ) + " FROM parcels, r)\n" + sq.union_all([
        f"SELECT {sq.lit(cx)} AS col_x, {sq.lit(PAIR_GRID_COLUMNS[j])} AS col_y, b{i} AS bin_x, b{j} AS bin_y, "
        f"count(*) AS rows FROM b WHERE b{i} IS NOT NULL AND b{j} IS NOT NULL GROUP BY b{i}, b{j}"
        for i, cx in enumerate(PAIR_GRID_COLUMNS) for j in range(i, len(PAIR_GRID_COLUMNS))
    ])
)

REMOVE_COLUMNS_SQL = f"SELECT * EXCLUDE ({', '.join(EXAMPLE_DROPPED_COLUMNS)}) FROM parcels"

COUNTY_RECODE_SQL = (
    "SELECT id, CASE fips " + " ".join(f"WHEN {code} THEN {sq.lit(name)}" for code, name in COUNTY_NAMES.items())
    + " END AS county FROM parcels"
)

PARCEL_KEY_CHECK_SQL = (
    "SELECT parcelid, count(*) AS records, list(id ORDER BY id) AS ids FROM parcels "
    "GROUP BY parcelid HAVING count(*) > 1"
)

DROP_SPARSE_ROWS_SQL = (
    f"SELECT * FROM parcels WHERE {len(_FIELDS)} - ("
    + " + ".join(f"CAST({sq.missing(n, t)} AS INTEGER)" for n, t in _FIELDS)
    + f") >= round_even(0.75 * {len(_FIELDS)}, 0)"
)
