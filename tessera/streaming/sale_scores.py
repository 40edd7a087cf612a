"""Scoring sales as they stream in, with rules and models that were fitted and saved before."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessera.functions.missing import as_double_or_null
from tessera.operators.kmeans import nearest
from tessera.operators.scaling import scaled_expr
from tessera.plans import property_models as fitted
from tessera.plans.property import SNAPSHOT_CUTOFF, sold_properties
from tessera.session import work_dir
from tessera.sources import fs
from tessera.sources.saved import current_version, result_key
from tessera.sources.schemas import PARCEL_SALES
from tessera.sources.tables import table_path

SCORES = (
    "id long, sale_id long, logerror double, transactiondate date, status string, cluster int, "
    "baseline double, single_model double, cluster_model double"
)


@dataclass
class Scorer:
    """Saved cleaning rules, scaling ranges, cluster centres and linear models: a few numbers each."""

    rules: Row
    ranges: dict[str, tuple[float, float]]
    centres: np.ndarray
    models: dict[int | None, Row]

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Scorer:
        """What the model jobs saved for this data folder; they run first if they never did."""

        def saved(name: str) -> list[Row] | None:
            version = current_version(spark, work_dir(spark, name.split("/")[0], result_key(data_dir), name.split("/")[1]))
            return spark.read.parquet(version).collect() if version else None

        if saved("property_cluster_models/models") is None:
            fitted.property_cluster_models(spark, data_dir)
        centres = sorted(saved("property_clusters/centres"), key=lambda r: r["cluster"])
        return cls(
            rules=saved("property_train_fit/rules")[0],
            ranges={r["column_name"]: (r["min"], r["max"]) for r in saved("property_clusters/ranges")},
            centres=np.array([[r[f"scaled_{f}"] for f in fitted.CLUSTER_FEATURES] for r in centres]),
            models={r["cluster"]: r for r in saved("property_cluster_models/models")},
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Status, cluster and predictions of snapshot-like rows, as column expressions only.

        Cluster and model predictions are NULL where one of the four features is missing.
        """
        values = {f: as_double_or_null(rows, f) for f in fitted.CLUSTER_FEATURES}
        complete = reduce(lambda a, b: a & b, [v.isNotNull() for v in values.values()])
        status = fitted.cleaning_status(rows, self.rules["lower"], self.rules["upper"], self.rules["columns"])
        scaled = {f"_scaled_{f}": scaled_expr(v, *self.ranges[f]) for f, v in values.items()}
        placed = rows.withColumns({"status": status, **scaled})
        placed = placed.withColumn("cluster", F.when(complete, nearest(list(scaled), self.centres)).cast("int"))

        def predicted(model: Row) -> Column:
            terms = [F.lit(t["weight"]) * (values[t["name"]] - F.lit(t["mean"])) / F.lit(t["sd"]) for t in model["features"]]
            return reduce(lambda a, b: a + b, terms, F.lit(model["intercept"]))

        by_cluster = [F.when(F.col("cluster") == c, predicted(m)) for c, m in self.models.items() if c is not None]
        return placed.select(
            F.col("record_id").alias("id"), "sale_id", "logerror", "transactiondate", "status", "cluster",
            F.lit(self.models[None]["baseline"]).alias("baseline"),
            F.when(complete, predicted(self.models[None])).alias("single_model"),
            F.coalesce(*by_cluster).alias("cluster_model"),
        )


def score_stream(spark: SparkSession, data_dir: str, scorer: Scorer, source: str, folder: str,
                 file_pattern: str | None = None, max_files_per_trigger: int = 64, after: str = SNAPSHOT_CUTOFF) -> DataFrame:
    """Score sales after the date ``after`` from the files in ``source`` that were not read yet.

    Returns all scores so far, from the table in ``folder``. The checkpoint beside it keeps the
    files read and the sales seen, and the table's own log says which files count, so a stop
    neither loses nor doubles a row. Identical sale records count once, in whichever batch they
    come; what is kept to tell them grows with the new sales alone.
    """
    reader = spark.readStream.schema(PARCEL_SALES).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    new = reader.parquet(source).where(F.col("transactiondate") > F.lit(after).cast("date")).dropDuplicates()
    query = (
        scorer.score(sold_properties(spark, data_dir, new))
        .writeStream.format("parquet")
        .option("path", f"{folder}/scores")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SCORES).parquet(f"{folder}/scores")


def new_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every single-family sale since the snapshot with its cleaning status, cluster and predicted log error.

    The sales table may be one file or a folder of part files.
    """
    source = table_path(data_dir, "parcel_sales")
    files, pattern = (source, None) if fs.is_dir(spark, source) else (data_dir, "parcel_sales.parquet")
    folder = work_dir(spark, "new_sale_scores", result_key(data_dir))
    return score_stream(spark, data_dir, Scorer.load(spark, data_dir), files, folder, pattern)
