"""Reading the six raw incident tables from headed CSV files.

The files are ``<folder>/<name>.csv``, each one file or a folder of them.  The log has no
line number of its own: the position of a line becomes its ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.sources.csv_order import csv_reader, read_csv_in_order
from sevora.sources.tables import INCIDENT_SCHEMAS, TABLE_NAMES, MissingInputError

#: Fields that mean null.
NULL_TOKENS = ("", "NA")


def read_csv_table(spark: SparkSession, folder: str, name: str,
                   null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Read one table with its declared types; a missing file or column fails.

    Fields equal to one of ``null_tokens`` are null.  Quoted fields may hold commas,
    doubled quotes, backslashes and line breaks.
    """
    path = f"{folder.rstrip('/')}/{name}.csv"
    try:
        header = csv_reader(spark, multi_line=True).csv(path).columns
    except Exception as exc:  # the reader raises AnalysisException for a missing path
        raise MissingInputError(f"table {name!r} not found at {path}") from exc
    declared = [(c, t) for c, t in INCIDENT_SCHEMAS[name] if c != "seq"]
    missing = [c for c, _ in declared if c not in header]
    if missing:
        raise MissingInputError(f"table {name!r} lacks column(s) {missing}")
    text = ", ".join(f"`{c}` string" for c in header)
    if name == "log_feature":
        raw = read_csv_in_order(spark, path, text, "_line", multi_line=True)
    else:
        raw = csv_reader(spark, multi_line=True).schema(text).csv(path)
    columns = [F.when(~F.col(c).isin(*null_tokens), F.col(c)).cast(t).alias(c) for c, t in declared]
    return raw.select(*columns, *([F.col("_line").alias("seq")] if name == "log_feature" else []))


def read_csv_tables(spark: SparkSession, folder: str,
                    null_tokens: tuple[str, ...] = NULL_TOKENS) -> dict[str, DataFrame]:
    """Read all six tables, as ``tables.read_incident_tables`` does from Parquet."""
    return {n: read_csv_table(spark, folder, n, null_tokens) for n in TABLE_NAMES}
