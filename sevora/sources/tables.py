"""Reading the six raw incident tables with declared schemas.

Each table is read from ``<data_dir>/<name>.parquet`` (or any folder of parquet
files under that name).  The declared schema is checked against the file's
own schema before any data is read: a missing table or column fails fast, and
columns are cast to their declared types so later stages can rely on them.
Only the declared columns are selected, so parquet column pruning applies.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of each raw table (column, Spark SQL type).
INCIDENT_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "train": [("id", "bigint"), ("location", "string"), ("fault_severity", "int")],
    "test": [("id", "bigint"), ("location", "string")],
    "severity_type": [("id", "bigint"), ("severity_type", "string")],
    "event_type": [("id", "bigint"), ("event_type", "string")],
    "resource_type": [("id", "bigint"), ("resource_type", "string")],
    "log_feature": [("id", "bigint"), ("log_feature", "string"), ("volume", "int"),
                    ("seq", "bigint")],
}

TABLE_NAMES = tuple(INCIDENT_SCHEMAS)

# Wall-clock times of log lines, which only some jobs need.
SCHEMAS = INCIDENT_SCHEMAS | {"log_time": [("seq", "bigint"), ("id", "bigint"), ("logged_at", "timestamp_ntz")]}
CHILD_TABLES = ("severity_type", "event_type", "resource_type", "log_feature")

# The category column of each table.
CATEGORY_COLUMN = {
    "train": "location",
    "test": "location",
    "severity_type": "severity_type",
    "event_type": "event_type",
    "resource_type": "resource_type",
    "log_feature": "log_feature",
}


class MissingInputError(ValueError):
    """A required table or column is absent from the input folder."""


def struct_schema(name: str) -> T.StructType:
    """The declared schema of a table as a StructType."""
    return T.StructType.fromDDL(", ".join(f"{c} {t}" for c, t in SCHEMAS[name]))


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir \
        else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, verify its columns and cast to the declared types."""
    path = table_path(data_dir, name)
    try:
        raw = spark.read.parquet(path)
    except Exception as exc:  # the reader raises AnalysisException for a missing path
        raise MissingInputError(f"table {name!r} not found at {path}") from exc
    present = {f.name for f in raw.schema.fields}
    missing = [c for c, _ in SCHEMAS[name] if c not in present]
    if missing:
        raise MissingInputError(f"table {name!r} lacks column(s) {missing}")
    return raw.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def read_incident_tables(spark: SparkSession, data_dir: str,
                         names: tuple[str, ...] = TABLE_NAMES) -> dict[str, DataFrame]:
    """Read the named raw tables (all six by default)."""
    return {n: read_table(spark, data_dir, n) for n in names}
