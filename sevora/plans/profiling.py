"""Profiling and data-quality queries over a folder of raw incident tables.

These run before features are built, so a user can judge a new data drop:
shapes and types, gaps, repeated rows, orphans, conflicting keys, unparsable
category texts and the rows validation sets aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sevora.operators import profile
from sevora.sources.tables import CHILD_TABLES, read_incident_tables
from sevora.sources.validate import quarantine


def _raw(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    return read_incident_tables(spark, data_dir, names) if names else \
        read_incident_tables(spark, data_dir)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: position, type, rows, non-null, null and empty counts."""
    return profile.profile_tables(_raw(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, extremes and exact quartiles of numeric columns."""
    return profile.describe_numeric(_raw(spark, data_dir))


def null_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every null cell by table, row id, log line and column."""
    return profile.null_cells(_raw(spark, data_dir))


def empty_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every empty-string cell by table, row id, log line and column."""
    return profile.empty_cells(_raw(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows of each table in a stated order."""
    return profile.head_rows(_raw(spark, data_dir))


def distinct_ids_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids per raw location text in train and test."""
    return profile.distinct_ids_per_location(_raw(spark, data_dir, ("train", "test")))


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows whose id is in neither train nor test, per child table."""
    return profile.orphan_child_rows(_raw(spark, data_dir), list(CHILD_TABLES))


def repeated_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies and repeated (id, category) pairs per table."""
    return profile.repeated_child_rows(_raw(spark, data_dir))


def entity_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with more than one train/test row, classified."""
    raw = _raw(spark, data_dir, ("train", "test"))
    return profile.entity_key_conflicts(raw["train"], raw["test"])


def parse_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw category text with its parsed code and level name."""
    return profile.parse_category_codes(_raw(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row that fails validation, with its reason."""
    return quarantine(_raw(spark, data_dir))
