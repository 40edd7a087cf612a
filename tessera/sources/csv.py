"""Headed CSV folders that round-trip exactly.

Spark's CSV writer trims spaces by default and its reader turns both an empty
field and a quoted empty string into NULL; here spaces are kept, NULL is
written as an empty field and an empty string as a quoted empty field, and
files are read back with a declared schema whose names must match the header.
Values may hold line breaks, so a file is read by one task; the writer bounds its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.missing import quoted

_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write a CSV folder. Tables need two columns or more: a lone NULL is a blank line, which readers skip."""
    df.write.mode("errorifexists").options(**_OPTIONS, maxRecordsPerFile=rows_per_file).csv(path)


# On read, an unquoted empty field maps to this token and then to NULL, while a
# quoted empty field stays an empty string.
_READ_NULL_TOKEN = "\u0000NULL\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    opts = dict(_OPTIONS, nullValue=_READ_NULL_TOKEN, emptyValue="", enforceSchema="false", mode="FAILFAST", multiLine="true")
    return spark.read.schema(schema).options(**opts).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType, null_tokens: list[str]) -> DataFrame:
    """Read files whose first column is a saved row number without a name, which is dropped.

    A field that is empty or equals one of ``null_tokens`` exactly, quoted or not, is NULL;
    other text stays as it is, and text that does not fit a declared type fails the job.
    """
    texts = T.StructType([T.StructField("row_number", T.StringType()), *[T.StructField(f.name, T.StringType()) for f in schema]])
    opts = dict(_OPTIONS, nullValue=_READ_NULL_TOKEN, emptyValue="", mode="FAILFAST", multiLine="true")
    rows = spark.read.schema(texts).options(**opts).csv(path)
    value = {f.name: F.when(~F.col(f.name).isin("", *null_tokens), F.col(f.name)) for f in schema}
    return rows.select(*[value[f.name].cast(f.dataType).alias(f.name) for f in schema])


# Types from the narrowest to the widest, and what their values look like.
_WHOLE = r"^(0|-?[1-9][0-9]*)$"
_NUMBER = r"^-?((0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?|Infinity)$"
_DAY, _TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def _as_exact_double(text: Column) -> Column:
    """True where a number's text names a double, or has no more digits than one keeps."""
    value = text.try_cast("double")
    digits = F.length(F.regexp_replace(F.regexp_replace(text, "[eE].*$", ""), r"^-?0*\.?0*|\.", ""))
    exact = "decimal(38,15)"
    equal = F.coalesce(value.cast("string").try_cast(exact) == text.try_cast(exact), F.lit(False))
    return text.rlike(_NUMBER) & value.isNotNull() & ((digits <= 15) | (value.cast("string") == text) | ((digits <= 19) & equal))


def infer_types(texts: DataFrame) -> T.StructType:
    """The first of bigint, double, date, timestamp and string that keeps all values of each column.

    ``texts`` has string columns, with NULL for missing values; a column without any value is a
    string. One aggregate looks at every value, so the order and number of files don't matter.
    Numbers with leading zeros stay text, and so do whole numbers that a double would round.
    """

    def fits(text: Column) -> dict[str, Column]:
        return {
            "bigint": text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull(),
            "double": _as_exact_double(text),
            "date": text.rlike(f"{_DAY}$") & text.try_cast("date").isNotNull(),
            "timestamp_ntz": text.rlike(f"{_DAY}({_TIME})?$") & text.try_cast("timestamp_ntz").isNotNull(),
        }

    found = texts.agg(*[F.struct(*[F.bool_and(F.when(quoted(c).isNotNull(), fit)).alias(t) for t, fit in fits(quoted(c)).items()]) for c in texts.columns]).first()
    types = [next((t for t, fit in own.asDict().items() if fit), "string") for own in found]
    return T._parse_datatype_string(", ".join(f"`{c.replace('`', '``')}` {t}" for c, t in zip(texts.columns, types)))


def read_csv_inferring_types(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = ("NaN",)) -> DataFrame:
    """Read headed CSV files, in a folder and those below it, without a declared schema.

    Names come from the header, which must be the same in all files, and types from all values
    (:func:`infer_types`). An empty field or one of ``null_tokens`` is NULL.
    """
    opts = dict(_OPTIONS, nullValue=_READ_NULL_TOKEN, emptyValue="", enforceSchema="false", mode="FAILFAST", multiLine="true",
                recursiveFileLookup="true")
    rows = spark.read.options(**opts).csv(path)
    texts = rows.select(*[F.when(~quoted(c).isin("", *null_tokens), quoted(c)).alias(c) for c in rows.columns])
    return texts.select(*[quoted(f.name).cast(f.dataType).alias(f.name) for f in infer_types(texts)])
