"""Keeping the latest sale records per parcel current as records arrive.

The stored table holds, per parcel, its distinct records on its latest sale date. Merging a
batch means taking the latest records of the stored and the new ones together. That changes
nothing when a batch comes twice, treats late records like any other, and does not depend on
how arrivals are cut into batches. So no step needs more than the table itself: each merge
writes the whole current result as a new version of an ordinary Parquet table, and a stop in
between leaves the version before it in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import latest_per_key
from tessera.sources.saved import current_version, publish_version
from tessera.sources.schemas import PARCEL_SALES

COLUMNS = ["id", "parcelid", "logerror", "transactiondate", "loaded_at"]


def current_sales(spark: SparkSession, table: str) -> DataFrame:
    """The stored latest records; none before the first merge."""
    path = current_version(spark, table)
    return spark.read.schema(PARCEL_SALES).parquet(path) if path else spark.createDataFrame([], PARCEL_SALES)


def merge_sales(rows: DataFrame, table: str) -> DataFrame:
    """Merge sale records into the stored table and return it."""
    spark = rows.sparkSession
    both = current_sales(spark, table).select(*COLUMNS).unionAll(rows.select(*COLUMNS))
    return publish_version(spark, latest_per_key(both, "parcelid", "transactiondate"), table)


def upsert_by_day(sales: DataFrame, folder: str, days_per_merge: int = 1) -> DataFrame:
    """Merge sale records into the table ``latest`` in ``folder`` by arrival day, oldest first.

    The table ``days`` beside it has a checksum of every merged day's rows. Days that are
    new or whose rows have changed are merged, so a rerun goes on after the last merge. Up to
    ``days_per_merge`` neighbouring days are merged at a time, which gives the same table.
    """
    spark, table, log = sales.sparkSession, f"{folder}/latest", f"{folder}/days"
    checksum = F.sum(F.xxhash64(*COLUMNS).cast("decimal(38,0)"))
    days = sales.groupBy(F.to_date("loaded_at").alias("day")).agg(F.count("*").alias("rows"), checksum.alias("checksum")).where("day is not null")
    merged = current_version(spark, log)
    new = days.join(spark.read.parquet(merged), days.columns, "left_anti") if merged else days
    pending = [r["day"] for r in new.select("day").orderBy("day").collect()]
    for i in range(0, len(pending), days_per_merge):
        first, last = pending[i], pending[i : i + days_per_merge][-1]
        # A range on loaded_at itself reaches the Parquet reader, which skips row groups
        # outside the batch (the records arrive sorted by loaded_at).
        start = F.lit(first.isoformat()).cast("timestamp_ntz")
        end = F.lit((last + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        merge_sales(sales.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end)), table)
        before = F.col("day") <= F.lit(last)
        done = days.where(before)
        if merged:
            done = done.unionAll(spark.read.parquet(merged).where(~before))
        publish_version(spark, done, log)
    return current_sales(spark, table)


def run_stream(spark: SparkSession, source_dir: str, table: str, checkpoint_path: str,
               file_pattern: str | None = None, max_files_per_trigger: int = 64) -> DataFrame:
    """Stream sale files from ``source_dir`` (those matching ``file_pattern``) into the stored
    table until all present files are read.

    Every micro-batch of up to ``max_files_per_trigger`` files leaves the current result as the
    table. The stream's checkpoint keeps its progress; a batch that comes again after a stop
    changes nothing, and neither does a new checkpoint over an existing table.
    """
    reader = spark.readStream.schema(PARCEL_SALES).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)

    def merge_batch(batch: DataFrame, _: int) -> None:
        merge_sales(batch, table)

    query = (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_sales(spark, table)
