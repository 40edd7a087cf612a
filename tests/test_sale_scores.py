"""Streamed scores against the saved models' own predictions, in one batch and in many."""

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import property_models
from tessera.plans.property import keyed_snapshot, sold_properties
from tessera.sources.tables import read_table
from tessera.streaming import sale_scores


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_saved_models_score_known_rows_alike(spark, sf01):
    want = property_models.property_cluster_models(spark, sf01).toPandas().set_index(["id", "sale_id"]).sort_index()
    scorer = sale_scores.Scorer.load(spark, sf01)
    got = scorer.score(keyed_snapshot(spark, sf01)).toPandas().set_index(["id", "sale_id"])
    status = property_models.property_train_fit_clean(spark, sf01).toPandas().set_index(["id", "sale_id"])["status"]
    assert got["status"].sort_index().equals(status.sort_index())
    got = got.loc[want.index]
    assert (got["cluster"] == want["cluster"]).all()
    for model in ("baseline", "single_model", "cluster_model"):
        assert np.allclose(got[model], want[model], rtol=1e-9)


def test_batches_and_repeats_do_not_change_scores(spark, sf01, scratch):
    sales = read_table(spark, sf01, "parcel_sales")
    scorer = sale_scores.Scorer.load(spark, sf01)
    new = sales.dropDuplicates().where("transactiondate > date'2017-12-31'")
    want = _rows(scorer.score(sold_properties(spark, sf01, new)))
    assert want and _rows(sale_scores.new_sale_scores(spark, sf01)) == want
    parts = [sales.where(F.pmod(F.xxhash64("id"), F.lit(3)) == i) for i in range(3)]
    for part in (parts[2], parts[0], parts[0].limit(500), parts[1]):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/arrivals")
        got = sale_scores.score_stream(spark, sf01, scorer, f"{scratch}/arrivals", f"{scratch}/out", max_files_per_trigger=1)
    assert _rows(got) == want
