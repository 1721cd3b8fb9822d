"""Validation of raw rows: clean rows carry parsed codes, bad rows are set aside.

A row is clean when its category text parses (see ``sevora.functions.codes``)
and, for ``train``, its label is 0, 1 or 2.  Test rows take label -1.  A null
log volume does not make a row unclean.  Repeated rows stay rows.  Every
unclean row goes to the quarantine with a reason: ``null_value`` (category is
null), ``malformed`` (present but invalid) or ``bad_label``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevora.functions.codes import CATEGORY_PREFIX, category_code
from sevora.sources.tables import CATEGORY_COLUMN, TABLE_NAMES

QUARANTINE_COLUMNS = ["table_name", "id", "raw_value", "reason", "seq"]


def _code(name: str) -> F.Column:
    col = CATEGORY_COLUMN[name]
    return category_code(col, CATEGORY_PREFIX[col])


def _is_clean(df: DataFrame, name: str) -> F.Column:
    ok = _code(name).isNotNull()
    if name == "train":
        ok = ok & F.coalesce(F.col("fault_severity").isin(0, 1, 2), F.lit(False))
    return ok


def clean_table(df: DataFrame, name: str) -> DataFrame:
    """Clean rows of one raw table, with the parsed code added.

    ``train``/``test`` get ``location_id`` (and test ``fault_severity = -1``);
    child tables get ``code``.
    """
    code = _code(name)
    if name in ("train", "test"):
        label = F.col("fault_severity") if name == "train" else F.lit(-1)
        return (df.withColumn("location_id", code)
                  .filter(_is_clean(df, name))
                  .select("id", "location", "location_id",
                          label.cast("int").alias("fault_severity")))
    out = df.withColumn("code", code).filter(F.col("code").isNotNull())
    return out


def quarantined_rows(df: DataFrame, name: str) -> DataFrame:
    """Unclean rows of one raw table with the reason; repeats stay repeated."""
    raw = F.col(CATEGORY_COLUMN[name])
    reason = (F.when(raw.isNull(), F.lit("null_value"))
               .when(_code(name).isNull(), F.lit("malformed"))
               .otherwise(F.lit("bad_label")))
    seq = F.col("seq") if name == "log_feature" else F.lit(None).cast("bigint")
    return (df.filter(~_is_clean(df, name))
              .select(F.lit(name).alias("table_name"), F.col("id"),
                      raw.alias("raw_value"), reason.alias("reason"), seq.alias("seq")))


def clean_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean rows of every table given."""
    return {n: clean_table(df, n) for n, df in tables.items()}


def quarantine(tables: dict[str, DataFrame]) -> DataFrame:
    """All unclean rows of the given tables in one DataFrame."""
    parts = [quarantined_rows(tables[n], n) for n in TABLE_NAMES if n in tables]
    return reduce(DataFrame.unionByName, parts)


def ingest_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows read, clean and quarantined, from one scan each."""
    parts = []
    for n in TABLE_NAMES:
        if n not in tables:
            continue
        df = tables[n]
        clean = F.sum(F.when(_is_clean(df, n), 1).otherwise(0))
        parts.append(df.agg(F.lit(n).alias("table_name"),
                            F.count(F.lit(1)).alias("rows_read"),
                            F.coalesce(clean, F.lit(0)).cast("bigint").alias("rows_clean")))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("rows_quarantined", F.col("rows_read") - F.col("rows_clean"))
