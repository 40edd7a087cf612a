import json

from tessera.plans import report


def test_report_sections(spark):
    # Small made-up property-like rows with gaps.
    rows = [(1, 2.0, "a"), (2, None, "b"), (3, 4.0, None), (4, 4.0, "a")]
    df = spark.createDataFrame(rows, "id long, x double, s string")
    out = report.profile_report(df, "id", head_rows=2, bins=2)
    sections = {r["section"]: r["count"] for r in out.groupBy("section").count().collect()}
    assert set(sections) == {"head", "schema", "describe", "nulls_by_column", "nulls_by_row", "value_counts", "histogram"}
    head = [json.loads(r["text"]) for r in out.where("section = 'head'").orderBy("item").collect()]
    assert head == [{"id": 1, "x": 2.0, "s": "a"}, {"id": 2, "x": None, "s": "b"}]
    counts = {r["item"]: r["value"] for r in out.where("section = 'value_counts'").collect()}
    assert counts == {"a": 2.0, "b": 1.0}
    per_row = {r["item"]: r["value"] for r in out.where("section = 'nulls_by_row' AND text IS NULL").collect()}
    assert per_row == {"records_missing_0": 2.0, "records_missing_1": 2.0}
    described = {r["item"]: r["value"] for r in out.where("section = 'describe' AND column_name = 'x'").collect()}
    assert described["count"] == 3 and (described["min"], described["q25"], described["q50"], described["max"]) == (2, 3, 4, 4)
    missing = out.where("section = 'nulls_by_column' AND item = 'percent_rows_missing'").collect()
    assert {r["column_name"]: r["value"] for r in missing} == {"id": 0.0, "x": 25.0, "s": 25.0}
    assert {r["column_name"]: r["value"] for r in out.where("section = 'schema'").collect()} == {"id": 4, "x": 3, "s": 3}
