"""Results do not depend on how the input is partitioned or split."""

import csv
import os

import pandas as pd

from sevora.plans.features import IncidentFeatures
from sevora.sources.csv_order import read_csv_in_order
from sevora.sources.tables import read_incident_tables
from tests.conftest import data_dir


def test_feature_table_ignores_input_partitioning(spark):
    raw = read_incident_tables(spark, data_dir("odd"))
    few = IncidentFeatures({n: df.repartition(2) for n, df in raw.items()}).core.toPandas()
    many = IncidentFeatures({n: df.repartition(13) for n, df in raw.items()},
                            partitions=5).core.toPandas()
    pd.testing.assert_frame_equal(few.sort_values("id").reset_index(drop=True),
                                  many.sort_values("id").reset_index(drop=True))


def test_csv_line_numbers_across_files_and_splits(spark, scratch_dir):
    # made-up log lines, written as three headed files whose names give their order
    lines = [(i % 7, f"feature {i % 11}" if i % 13 else "", i) for i in range(3000)]
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    for part in range(3):
        with open(os.path.join(folder, f"part-{part}.csv"), "w", newline="") as fh:
            writer = csv.writer(fh)
            writer.writerow(["id", "log_feature", "volume"])
            for row in lines[part * 1000:(part + 1) * 1000]:
                writer.writerow(row)
    schema = "id bigint, log_feature string, volume int"
    whole = read_csv_in_order(spark, folder, schema).toPandas()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = read_csv_in_order(spark, folder, schema, partitions=4).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for got in (whole, split):
        got = got.sort_values("line").reset_index(drop=True)
        assert list(got["line"]) == list(range(3000))
        assert list(got["volume"]) == [v for _, _, v in lines]
        assert got["log_feature"].isna().sum() == sum(1 for _, t, _ in lines if t == "")
