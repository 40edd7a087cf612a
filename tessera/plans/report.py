"""One profiling report of the property records, in long form.

Sections: ``head`` (first rows by key, as JSON), ``schema`` (type and
non-missing count), ``describe`` (summary statistics), ``nulls_by_column``,
``nulls_by_row`` (how many records miss how many columns, and the worst
records), ``value_counts`` (every string value) and ``histogram`` (ten bins per
numeric column). Counts, moments and ranges of all columns come from one pass that the
sections share; quartiles, frequencies and bins need passes of their own. The report is the
union of its sections, so it stays a distributed table whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.missing import missing_count_expr, quoted
from tessera.operators import distributions, profile
from tessera.operators.quantiles import exact_quantiles
from tessera.sources.tables import read_table

REPORT_SCHEMA = "section string, column_name string, item string, value double, text string"


def _rows(df: DataFrame, section: str, column: str | None, item, value=None, text=None) -> DataFrame:
    def as_col(x, cast):
        if x is None:
            return F.lit(None).cast(cast)
        return (F.col(x) if isinstance(x, str) and x in df.columns else F.lit(x)).cast(cast)

    return df.select(
        F.lit(section).alias("section"),
        as_col(column, "string").alias("column_name"),
        as_col(item, "string").alias("item"),
        as_col(value, "double").alias("value"),
        as_col(text, "string").alias("text"),
    )


def profile_report(df: DataFrame, key: str, head_rows: int = 3, bins: int = 10) -> DataFrame:
    others = [c for c in df.columns if c != key]
    head = df.orderBy(quoted(key)).limit(head_rows).select(
        F.lit("head").alias("section"), F.lit(None).cast("string").alias("column_name"),
        quoted(key).cast("string").alias("item"), F.lit(None).cast("double").alias("value"),
        F.to_json(F.struct(*[quoted(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("text"),
    )
    summary = profile.column_summary(df)
    numeric = [c for c in summary if c["is_numeric"]]
    found = exact_quantiles(df, [c["column_name"] for c in numeric], [0.25, 0.5, 0.75])
    quartiles = {(c, p): v for c, p, v in zip(found["column_name"], found["p"], found["value"])}
    lines = []
    for c in summary:
        name, rows, missing = c["column_name"], c["num_rows"], c["missing"]
        lines.append(("schema", name, c["data_type"], float(rows - missing), None))
        lines.append(("nulls_by_column", name, "num_rows_missing", float(missing), None))
        lines.append(("nulls_by_column", name, "percent_rows_missing", missing * 100.0 / rows if rows else None, None))
    for c in numeric:
        name = c["column_name"]
        lines.append(("describe", name, "count", float(c["num_rows"] - c["missing"]), None))
        lines += [("describe", name, item, c[item], None) for item in ("mean", "std", "min", "max")]
        for item, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            value = quartiles[name, p]
            lines.append(("describe", name, item, None if value is None or value != value else float(value), None))
    columns = df.sparkSession.createDataFrame(lines, REPORT_SCHEMA)
    per_row = df.select(missing_count_expr(df, others).alias("m")).groupBy("m").agg(F.count("*").alias("records"))
    per_row = _rows(per_row.withColumn("item", F.concat(F.lit("records_missing_"), F.col("m").cast("string"))),
                    "nulls_by_row", None, "item", "records")
    worst = profile.sparsest_rows(df, key, 5)
    worst = _rows(worst.withColumn("item", F.concat(F.lit("rank_"), F.col("rank").cast("string")))
                  .withColumn("text", F.col(key).cast("string")), "nulls_by_row", None, "item", "num_cols_missing", "text")
    counts = _rows(profile.value_counts(df), "value_counts", "column_name", "value", "rows")
    ranges = {c["column_name"]: (c["min"], c["max"]) for c in numeric}
    hist = distributions.histograms(df, list(ranges), bins, ranges).withColumn(
        "item", F.concat(F.lit("bin_"), F.col("bin").cast("string"))
    ).withColumn("text", F.concat_ws(" to ", F.col("lower").cast("string"), F.col("upper").cast("string")))
    hist = _rows(hist, "histogram", "column_name", "item", "rows", "text")
    out = head
    for part in [columns, per_row, worst, counts, hist]:
        out = out.unionByName(part)
    return out


def property_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head, schema, statistics, null profiles, frequencies and histograms of the property records."""
    return profile_report(read_table(spark, data_dir, "parcels"), "id")
