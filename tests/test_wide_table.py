"""The wide feature table on disk: every column when read, but few cells in each file."""

import pyarrow.parquet as pq

from sevora.plans.features import IncidentFeatures
from sevora.sources import wide_table


def test_files_hold_only_the_columns_of_their_sites(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide_table, "LEVELS_A_BLOCK", 3)
    rows = spark.range(60).selectExpr("id", "CAST(id % 12 AS INT) AS site", "id * 0.5D AS last")
    levels, path = {f"site_{k}": k for k in range(10)}, str(tmp_path / "table")
    for _ in range(2):  # the second run replaces the first
        assert wide_table.write_wide_table(rows, "site", levels, ["id", "site"], ["last"], path) == 13
    table = spark.read.parquet(path)
    assert table.columns == ["id", "site", *levels, "last"]
    assert [tuple(r) for r in table.orderBy("id").collect()] == [
        (i, i % 12, *[int(i % 12 == k) for k in range(10)], i * 0.5) for i in range(60)]
    assert table.where("site_4 = 0").count() == 55
    assert max(len(pq.read_schema(p).names) for p in (tmp_path / "table").glob("part-*")) == 6
    assert [p.name for p in tmp_path.iterdir()] == ["table"]


def test_many_rows_of_one_level_come_in_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide_table, "ROWS_A_FILE", 10)
    rows = spark.range(95).selectExpr("id", "if(id < 90, 4, 5) site")
    assert wide_table.write_wide_table(rows, "site", {"site_4": 4, "site_5": 5}, ["id", "site"], [], str(tmp_path / "wide")) == 4
    got = spark.read.parquet(str(tmp_path / "wide"))
    assert got.where("id < 90 AND site_4 = 1 AND site_5 = 0 OR id >= 90 AND site_4 = 0 AND site_5 = 1").count() == got.count() == 95
    assert len(list((tmp_path / "wide").glob("part-*.parquet"))) > 5


def test_indicators_of_more_event_codes_than_bits_of_a_number(spark):
    codes = 70
    text = lambda name, rows: spark.createDataFrame(rows, f"id long, {name} string")
    tables = {
        "train": spark.createDataFrame([(i, "location 1", 0) for i in range(codes)], "id long, location string, fault_severity int"),
        "test": text("location", []), "severity_type": text("severity_type", []), "resource_type": text("resource_type", []),
        "event_type": text("event_type", [(i, f"event_type {i}") for i in range(codes)] * 2),
        "log_feature": spark.createDataFrame([(i, "feature 1", 1, i) for i in range(codes)], "id long, log_feature string, volume int, seq long")}
    wide = IncidentFeatures(tables, threshold=1).wide()
    events = [f"event_type_{i}" for i in range(codes)]
    assert {r.id: [e for e in events if r[e]] for r in wide.collect()} == {i: [e] for i, e in enumerate(events)}
