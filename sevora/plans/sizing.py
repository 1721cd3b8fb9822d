"""Cheap, approximate summaries for sizing jobs over very large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.operators import sketches
from sevora.sources.tables import read_incident_tables
from sevora.sources.validate import clean_table


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: exact rows and an approximate count of distinct ids."""
    return sketches.approx_distinct(read_incident_tables(spark, data_dir))


def _clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_incident_tables(spark, data_dir, ("log_feature",))["log_feature"]
    return clean_table(raw, "log_feature")


def approx_log_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of clean log codes and volumes; exact count and extremes."""
    return sketches.approx_quartiles(_clean_log(spark, data_dir),
                                     {"code": "code", "volume": "volume"})


def approx_top_log_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most common clean log codes with bounded-error counts."""
    top = sketches.heavy_hitters(_clean_log(spark, data_dir), "code", top=20)
    return top.select("rank", F.col("value").cast("int").alias("code"), "est_rows")


def approx_median_log_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident: clean log rows and a bounded-memory median log code."""
    return sketches.approx_group_median(_clean_log(spark, data_dir), "id", "code")
