"""Reading headed CSV exports while keeping each line's position.

The log's line order is data, but CSV has no row index.  At the scan, before
any shuffle, each row is tagged with its file, the start of its split and a
per-task increasing id; sorting on those restores the order lines had across
files (in name order) and splits.  A range-partitioned global numbering then
turns that order into a 0-based line number without a single-task sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevora.operators.ordering import with_global_ordinal


def csv_reader(spark: SparkSession, multi_line: bool = False) -> DataFrameReader:
    """A reader of headed CSV with doubled quotes; white space around fields is kept.

    With ``multi_line`` a quoted field may hold line breaks.  A file is then read by one
    task, so a large export should come in several files.
    """
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("mode", "FAILFAST").option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def read_csv_in_order(spark: SparkSession, path: str, schema: T.StructType | str,
                      line_column: str = "line", partitions: int | None = None,
                      multi_line: bool = False) -> DataFrame:
    """Read headed CSV files under ``path`` with a declared schema plus line numbers.

    Empty fields read as null.  Lines are numbered from 0 across files in name
    order, headers excluded; the numbering does not depend on how the files are
    split into tasks.
    """
    raw = csv_reader(spark, multi_line).schema(schema).csv(path)
    cols = raw.columns
    tagged = raw.select(*cols,
                        F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_pos"))
    numbered, _ = with_global_ordinal(tagged, ["_file", "_block", "_pos"], line_column,
                                      partitions)
    return numbered.select(line_column, *cols)
