"""Relational building blocks: latest records per key, code decoding, key checks.

The latest rows of a key are found with a rank that Spark limits before it shuffles, so a key
that holds a large share of all rows sends only its latest ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.missing import quoted


def group_max(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """``(key, alias)`` with the maximum non-null ``value`` per key (NULL if none)."""
    return df.groupBy(key).agg(F.max(value).alias(alias))


def latest_per_key(df: DataFrame, key: str, date: str, distinct_rows: bool = True) -> DataFrame:
    """Rows of each key on its latest non-null ``date``; ties kept, NULL dates never qualify.

    With ``distinct_rows`` identical repeated rows count once. Rows are ranked by date within
    their key. Spark applies the rank limit before the shuffle as well, so a task only passes on
    the latest rows that it has seen of a key, however many there are. The rows of a key are then
    together, and repeats are removed without another shuffle.
    """
    dated = df.where(quoted(date).isNotNull() & quoted(key).isNotNull())
    newest_first = Window.partitionBy(quoted(key)).orderBy(quoted(date).desc())
    latest = dated.withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1").drop("_rank")
    return latest.dropDuplicates() if distinct_rows else latest


def last_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The one row of each key that is greatest by the ``order`` columns in turn.

    Rows with a NULL key or a NULL first ``order`` column never qualify. Equal ``order`` values
    are settled by the other columns, so the answer does not depend on partitioning. The
    maximum is combined map-side.
    """
    others = [c for c in df.columns if c != key and c not in order]
    rows = df.where(quoted(key).isNotNull() & quoted(order[0]).isNotNull())
    last = rows.groupBy(key).agg(F.max(F.struct(*[quoted(c) for c in order + others])).alias("_last"))
    return last.select(*[quoted(key) if c == key else F.col("_last").getField(c).alias(c) for c in df.columns])


def unmatched_keys(joins: list[tuple[str, DataFrame, str, str, DataFrame, str]]) -> DataFrame:
    """What each join ``(from name, from table, column, to name, to table, key)`` would lose.

    Returns per join ``rows``, ``null_rows``, ``unmatched_rows`` (no partner) and
    ``unmatched_values`` (distinct ones). Ids are counted before they are joined, so a
    frequent id is one row there. Columns of one table are counted in one scan.
    """
    spark = joins[0][1].sparkSession
    sources: dict[str, tuple[DataFrame, list]] = {}
    for source, df, column, target, _, _ in joins:
        sources.setdefault(source, (df, []))[1].append(
            F.struct(F.lit(source).alias("from_table"), F.lit(column).alias("column_name"),
                     F.lit(target).alias("to_table"), quoted(column).alias("id"))
        )
    counts = [df.select(F.inline(F.array(*items))) for df, items in sources.values()]
    names = ["from_table", "column_name", "to_table"]
    counted = reduce(DataFrame.unionByName, counts).groupBy(*names, "id").agg(F.count("*").alias("n"))
    keys = reduce(DataFrame.unionByName, [
        to.select(F.lit(target).alias("to_table"), quoted(key).alias("id")) for _, _, _, target, to, key in joins
    ]).where("id is not null").distinct().withColumn("found", F.lit(True))
    lost = F.col("id").isNotNull() & F.col("found").isNull()
    totals = counted.join(keys, ["to_table", "id"], "left").groupBy(*names).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(lost, F.col("n"))).alias("unmatched_rows"),
        F.count_if(lost).alias("unmatched_values"),
    )
    every = spark.createDataFrame([(s, c, t) for s, _, c, t, _, _ in joins], ", ".join(f"{n} string" for n in names))
    measures = ["rows", "null_rows", "unmatched_rows", "unmatched_values"]
    return every.join(totals, names, "left").select(*names, *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures])


def decode_codes(df: DataFrame, lookups: list[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Left-join each ``(code_table, id_column, description_column, output_name)``.

    A NULL id or an id missing from its code table gives NULL. The code tables are
    joined as they are; the planner broadcasts them when their size allows.
    """
    out = df
    for code_df, id_col, desc_col, alias in lookups:
        codes = code_df.select(F.col(id_col).alias(f"_code_{alias}"), F.col(desc_col).alias(alias))
        out = out.join(codes, out[id_col] == codes[f"_code_{alias}"], "left").drop(f"_code_{alias}")
    return out


def duplicate_keys(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Keys occurring in more than one row: ``(key, records, ids)`` with ids ascending.

    Counts first (combined map-side), then gathers ids only for the repeated keys.
    """
    counts = df.groupBy(key).agg(F.count("*").alias("records")).where(F.col("records") > 1)
    repeated = df.select(key, id_col).join(counts.select(key), key, "left_semi")
    ids = repeated.groupBy(key).agg(F.sort_array(F.collect_list(id_col)).alias("ids"))
    return counts.join(ids, key).select(key, "records", "ids")
