"""Saved results: run a query once, keep its output, return the saved copy afterwards.

An entry lives in ``<folder>/<sha256 of the key text>/<attempt>/``. Every build
writes a new attempt folder and only an attempt with Spark's ``_SUCCESS``
marker counts, so a crash mid-write is never read back and nothing written
earlier has to be deleted. Hit and miss both return ``spark.read`` of the saved
files, so they have the same rows and schema.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import fs


def result_key(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:32]


def completed_attempt(spark: SparkSession, entry: str) -> str | None:
    for name in fs.list_dirs(spark, entry):
        if fs.exists(spark, f"{entry}/{name}/_SUCCESS"):
            return f"{entry}/{name}"
    return None


def saved_result(
    spark: SparkSession,
    folder: str,
    key_text: str,
    build: Callable[[], DataFrame],
    partition_by: list[str] | None = None,
) -> DataFrame:
    """The saved result for ``key_text`` under ``folder``, building it if absent."""
    entry = f"{folder.rstrip('/')}/{result_key(key_text)}"
    done = completed_attempt(spark, entry)
    if done is None:
        attempt = f"{entry}/attempt-{uuid.uuid4().hex}"
        writer = build().write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt)
        done = attempt
    return spark.read.parquet(done)


def cached_sql(spark: SparkSession, sql_text: str, folder: str) -> DataFrame:
    """Run ``sql_text`` once over the registered views and reuse its saved result.

    The key is the query text itself, so a different text never reuses another's result.
    """
    return saved_result(spark, folder, "sql\n" + sql_text, lambda: spark.sql(sql_text))


def publish_version(spark: SparkSession, df: DataFrame, folder: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of the table at ``folder`` and return it as read back.

    A rerun replaces the table: readers take the newest complete version
    (:func:`current_version`). Earlier versions are left for their owner to remove.
    """
    import time

    path = f"{folder.rstrip('/')}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version of a published table, if any."""
    done = [n for n in fs.list_dirs(spark, folder) if n.startswith("v-") and fs.exists(spark, f"{folder}/{n}/_SUCCESS")]
    return f"{folder.rstrip('/')}/{max(done)}" if done else None
