import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import relational
from tessera.plans import sales as sales_plans
from tessera.sources import fs
from tessera.sources.saved import current_version
from tessera.sources.schemas import PARCEL_SALES
from tessera.streaming import latest_sales

D = dt.date
T = dt.datetime


def _sales(spark):
    rows = [
        (1, 10, 0.1, D(2017, 5, 1), T(2017, 5, 2)),
        (2, 10, 0.2, D(2017, 6, 1), T(2017, 6, 2)),
        (3, 10, 0.3, D(2017, 6, 1), T(2017, 6, 3)),   # same-day tie, kept
        (3, 10, 0.3, D(2017, 6, 1), T(2017, 6, 3)),   # repeated load, counted once
        (4, 20, None, None, T(2017, 1, 1)),            # undated, never qualifies
        (5, 30, 0.5, D(2016, 1, 1), T(2018, 1, 1)),    # arrives late
        (6, 30, 0.6, D(2017, 12, 31), T(2018, 1, 2)),
        (7, 40, 0.7, D(2018, 2, 1), T(2018, 2, 2)),
        (8, 40, 0.8, D(2015, 2, 1), T(2018, 3, 2)),   # late and older: ignored
    ]
    return spark.createDataFrame(rows, PARCEL_SALES)


EXPECTED = {2, 3, 6, 7}


def test_latest_keeps_ties_once(spark):
    got = [r["id"] for r in relational.latest_per_key(_sales(spark), "parcelid", "transactiondate").collect()]
    assert sorted(got) == sorted(EXPECTED)


def test_group_max_and_duplicates(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, 6), (4, 5)], "id long, parcelid long")
    got = relational.duplicate_keys(df, "parcelid", "id").collect()
    assert [(r["parcelid"], r["records"], r["ids"]) for r in got] == [(5, 3, [1, 2, 4])]


def ids(df):
    return sorted(r["id"] for r in df.collect())


def stored_ids(spark, table):
    """Ids in the files of the newest version, read as an ordinary table."""
    return ids(spark.read.parquet(current_version(spark, table)))


def test_upsert_by_day_equals_batch_and_resumes(spark, scratch):
    sales = _sales(spark)
    out = latest_sales.upsert_by_day(sales, scratch)
    assert ids(out) == stored_ids(spark, f"{scratch}/latest") == sorted(EXPECTED)
    version = current_version(spark, f"{scratch}/latest")
    # a rerun finds every day merged and changes nothing
    assert ids(latest_sales.upsert_by_day(sales, scratch)) == sorted(EXPECTED)
    assert current_version(spark, f"{scratch}/latest") == version
    # nor does a batch that is merged again
    assert ids(latest_sales.merge_sales(sales.where(F.col("id") <= 3), f"{scratch}/latest")) == sorted(EXPECTED)


def test_a_stopped_run_goes_on_after_the_last_merged_day(spark, scratch, monkeypatch):
    merge, merged = latest_sales.merge_sales, []

    def stop_at_third(rows, table):
        if len(merged) == 2:
            raise RuntimeError("stopped")
        merged.append(ids(rows))
        return merge(rows, table)

    monkeypatch.setattr(latest_sales, "merge_sales", stop_at_third)
    with pytest.raises(RuntimeError):
        latest_sales.upsert_by_day(_sales(spark), scratch)
    assert merged == [[4], [1]]
    monkeypatch.setattr(latest_sales, "merge_sales", lambda rows, table: merged.append(ids(rows)) or merge(rows, table))
    assert ids(latest_sales.upsert_by_day(_sales(spark), scratch)) == sorted(EXPECTED)
    assert merged[2:] == [[2], [3, 3], [5], [6], [7], [8]]


def test_days_merged_together_give_the_same_table(spark, scratch):
    assert ids(latest_sales.upsert_by_day(_sales(spark), scratch, days_per_merge=5)) == sorted(EXPECTED)


def test_stream_restarts_from_checkpoint(spark, scratch):
    sales = _sales(spark)
    src = f"{scratch}/landing"
    # two arrival files now, a third after a restart
    sales.where(F.col("id") <= 3).coalesce(1).write.parquet(f"{src}/part=1")
    sales.where(F.col("id").between(4, 6)).coalesce(1).write.parquet(f"{src}/part=2")
    first = latest_sales.run_stream(spark, f"{src}/*", f"{scratch}/st", f"{scratch}/ck", max_files_per_trigger=1)
    assert sorted(r["id"] for r in first.collect()) == [2, 3, 6]
    sales.where(F.col("id") >= 7).coalesce(1).write.parquet(f"{src}/part=3")
    second = latest_sales.run_stream(spark, f"{src}/*", f"{scratch}/st", f"{scratch}/ck", max_files_per_trigger=1)
    # one version per file: two before the restart, one after
    assert len(fs.list_dirs(spark, f"{scratch}/st")) == 3
    assert stored_ids(spark, f"{scratch}/st") == sorted(EXPECTED)
    assert sorted(r["id"] for r in second.collect()) == sorted(EXPECTED)


def test_days_that_grow_or_change_are_merged_again(spark, scratch):
    sales = _sales(spark)
    latest_sales.upsert_by_day(sales.where("id not in (3, 6)"), scratch, days_per_merge=9)
    more = spark.createDataFrame([(9, 50, 0.9, D(2016, 1, 1), T(2017, 5, 2, 23))], PARCEL_SALES)
    assert ids(latest_sales.upsert_by_day(sales.unionByName(more), scratch, days_per_merge=9)) == sorted(EXPECTED | {9})
    # as many rows as before, but another sale
    other = spark.createDataFrame([(10, 60, 0.9, D(2016, 1, 1), T(2017, 5, 2, 23))], PARCEL_SALES)
    assert ids(latest_sales.upsert_by_day(sales.unionByName(other), scratch, days_per_merge=9)) == sorted(EXPECTED | {9, 10})


def test_a_new_checkpoint_over_an_existing_table_loses_nothing(spark, scratch):
    sales, src = _sales(spark), f"{scratch}/landing"
    sales.where("id <= 5").coalesce(1).write.parquet(f"{src}/part=1")
    latest_sales.run_stream(spark, f"{src}/*", f"{scratch}/st", f"{scratch}/ck1")
    sales.where("id > 5").coalesce(1).write.parquet(f"{src}/part=2")
    out = latest_sales.run_stream(spark, f"{src}/*", f"{scratch}/st", f"{scratch}/ck2")
    assert sorted(r["id"] for r in out.collect()) == sorted(EXPECTED)


def test_stream_reads_a_table_that_is_a_folder(spark, scratch):
    _sales(spark).repartition(3).write.parquet(f"{scratch}/data/parcel_sales.parquet")
    out = sales_plans.sale_stream_latest(spark, f"{scratch}/data")
    assert sorted(r["id"] for r in out.collect()) == sorted(EXPECTED)


def test_a_stop_while_writing_leaves_the_version_before(spark, scratch):
    latest_sales.upsert_by_day(_sales(spark), scratch, days_per_merge=9)
    # What a stopped write leaves behind, made up for the test.
    fs.write_text(spark, f"{scratch}/latest/v-99999999999999999999-0/part-0.parquet", "half a file")
    assert ids(latest_sales.upsert_by_day(_sales(spark), scratch, days_per_merge=9)) == sorted(EXPECTED)


def test_latest_rows_take_one_shuffle(spark):
    rows = [(i, i % 5 if i % 3 else 1, D(2017, 1 + i % 12, 1)) for i in range(300)]
    df = spark.createDataFrame(rows + rows[:50], "id long, k long, d date").repartition(4)
    out = relational.latest_per_key(df, "k", "d")
    newest = {k: max(d for _, own, d in rows if own == k) for _, k, _ in rows}
    assert sorted(map(tuple, out.collect())) == sorted(r for r in rows if newest[r[1]] == r[2])
    plan = relational.latest_per_key(df.where("id >= 0"), "k", "d")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("WindowGroupLimit") == 2
