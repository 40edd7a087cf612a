"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema: a column whose stored type
    does not match fails the job instead of silently changing type.
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def check_stored_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail unless every declared column of the table is stored with its declared type.

    A read with a declared schema alone widens smaller numbers and fills missing columns with NULL.
    """
    stored = {f.name: f.dataType for f in read_table(spark, data_dir, name, declared=False).schema}
    wrong = [f"{f.name}: {stored.get(f.name)}, not {f.dataType}" for f in SCHEMAS[name] if stored.get(f.name) != f.dataType]
    if wrong:
        raise TypeError(f"{name} is not stored as declared ({'; '.join(wrong)})")
