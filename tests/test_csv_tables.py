"""The six tables read from CSV files.  All rows are made up for the test."""

import os

import pytest

from sevora.plans.features import IncidentFeatures
from sevora.sources.csv_tables import read_csv_table, read_csv_tables
from sevora.sources.tables import MissingInputError

FILES = {
    "train": 'id,location,fault_severity\n1,location 4,0\n2,"location ""4"", \\ or\nso",1\n3,NA,2\n4,location 4,NA\n',
    "test": "location,id\nlocation 4,5\n,6\n",
    "severity_type": "id,severity_type\n1,severity_type 2\n5,severity_type 1\n",
    "event_type": "id,event_type\n1,event_type 11\n5,event_type 11\n",
    "resource_type": "id,resource_type\n1,resource_type 8\n",
    "log_feature": 'id,log_feature,volume\n5,feature 7,1\n1,"feature, 8",2\n1,feature 9,NA\n',
}


@pytest.fixture()
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return str(tmp_path)


def test_fields_and_nulls(spark, folder):
    tables = read_csv_tables(spark, folder)
    assert sorted(map(tuple, tables["train"].collect())) == [
        (1, "location 4", 0), (2, 'location "4", \\ or\nso', 1), (3, None, 2), (4, "location 4", None)]
    assert sorted(map(tuple, tables["test"].collect())) == [(5, "location 4"), (6, None)]
    assert sorted(map(tuple, tables["log_feature"].collect()), key=lambda r: r[3]) == [
        (5, "feature 7", 1, 0), (1, "feature, 8", 2, 1), (1, "feature 9", None, 2)]


def test_features_from_csv(spark, folder):
    rows = {r.id: r for r in IncidentFeatures(read_csv_tables(spark, folder)).core.collect()}
    assert {i: (r.log_order, r.count_log_feature, r.location_count) for i, r in rows.items()} == {5: (0.0, 1, 2), 1: (0.5, 1, 2)}


def test_missing_file_or_column(spark, folder):
    with pytest.raises(MissingInputError):
        read_csv_table(spark, os.path.join(folder, "absent"), "train")
    with open(os.path.join(folder, "train.csv"), "w") as file:
        file.write("id,location\n1,location 4\n")
    with pytest.raises(MissingInputError, match="fault_severity"):
        read_csv_table(spark, folder, "train")
