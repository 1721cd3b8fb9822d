"""Profiling and data-quality operators over raw tables.

Each operator takes a ``{table_name: DataFrame}`` mapping and returns one
DataFrame tagged by table name.  Each table is scanned once per operator; the
per-table results are small and are stacked with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sevora.functions.codes import CATEGORY_PREFIX, category_code, level_name
from sevora.operators.ordering import with_global_ordinal
from sevora.sources.tables import CATEGORY_COLUMN, TABLE_NAMES

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
# Prefix of the feature-style level name of each table's category.
LEVEL_PREFIX = {"train": "location", "test": "location", "severity_type": "severity_type",
                "event_type": "event_type", "resource_type": "resource_type",
                "log_feature": "feature"}


def _ordered(tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    return [(n, tables[n]) for n in TABLE_NAMES if n in tables] + \
        [(n, df) for n, df in tables.items() if n not in TABLE_NAMES]


def _stack(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: position, type, rows, non-null, null and empty counts."""
    parts = []
    for name, df in _ordered(tables):
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            aggs.append(F.count(F.col(f.name)).alias(f"_nn{i}"))
            if isinstance(f.dataType, T.StringType):
                empty = F.sum(F.when(F.col(f.name) == "", 1).otherwise(0))
            else:
                empty = F.lit(0)
            aggs.append(F.coalesce(empty, F.lit(0)).cast("bigint").alias(f"_em{i}"))
        totals = df.agg(*aggs)
        cells = F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                     F.lit(f.dataType.simpleString().lower()).alias("spark_type"),
                     F.col(f"_nn{i}").alias("non_null_count"),
                     F.col(f"_em{i}").alias("empty_count"))
            for i, f in enumerate(df.schema.fields)])).alias("c")
        parts.append(totals.select(F.lit(name).alias("table_name"), "_rows", cells).select(
            "table_name", "c.column_name", F.col("c.position").cast("int").alias("position"),
            "c.spark_type", F.col("_rows").alias("row_count"), "c.non_null_count",
            (F.col("_rows") - F.col("c.non_null_count")).alias("null_count"),
            "c.empty_count"))
    return _stack(parts)


def exact_quantiles(values: DataFrame, group: list[str], probs: list[float],
                    partitions: int | None = None) -> DataFrame:
    """Exact quantiles by linear interpolation at position ``p * (n - 1)``.

    ``values`` has the ``group`` columns and a double ``value`` (no nulls).
    Values are range partitioned and numbered (so no group is sorted in one
    task), then only the order statistics the quantiles need are picked out.
    Returns ``group`` columns plus ``q0, q1, ...`` in the order of ``probs``.
    """
    numbered, _ = with_global_ordinal(values, group + ["value"], "_ord", partitions)
    stats = numbered.groupBy(*group).agg(F.min("_ord").alias("_start"),
                                         F.count(F.lit(1)).alias("_n"))
    wanted = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1).cast("double")
        lo = F.floor(pos).cast("bigint")
        hi = F.ceil(pos).cast("bigint")
        wanted.append(F.struct(F.lit(i).alias("q"), (F.col("_start") + lo).alias("lo"),
                               (F.col("_start") + hi).alias("hi"),
                               (pos - lo.cast("double")).alias("frac")))
    targets = stats.select(*group, F.explode(F.array(*wanted)).alias("t")).select(
        *group, "t.q", "t.lo", "t.hi", "t.frac")
    picks = targets.select(*group, "q", F.col("lo").alias("_ord"), F.lit("lo").alias("side")) \
        .unionByName(targets.select(*group, "q", F.col("hi").alias("_ord"),
                                    F.lit("hi").alias("side")))
    # one row per group, quantile and side: as many rows as groups times quantiles
    found = numbered.select("_ord", "value").join(F.broadcast(picks.select("_ord").distinct()),
                                                  "_ord")
    valued = picks.join(found, "_ord")
    pivoted = valued.groupBy(*group, "q").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("lo_v"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("hi_v"))
    with_frac = pivoted.join(targets.select(*group, "q", "frac"), group + ["q"])
    qv = F.col("lo_v") + F.col("frac") * (F.col("hi_v") - F.col("lo_v"))
    out = with_frac.groupBy(*group).agg(*[
        F.max(F.when(F.col("q") == i, qv)).alias(f"q{i}") for i in range(len(probs))])
    return out


def describe_numeric(tables: dict[str, DataFrame], partitions: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column."""
    longs = []
    for name, df in _ordered(tables):
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
        if not cols:
            continue
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                             F.col(c).cast("double").alias("value"))
                                    for c in cols])).alias("c")
        longs.append(df.select(F.lit(name).alias("table_name"), cells)
                       .select("table_name", "c.column_name", "c.value"))
    cells = _stack(longs)
    group = ["table_name", "column_name"]
    present = cells.filter(F.col("value").isNotNull())
    moments = cells.groupBy(*group).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = exact_quantiles(present, group, [0.25, 0.5, 0.75], partitions)
    out = moments.join(quartiles, group, "left")
    std = F.when(F.col("count") >= 2, F.col("std"))
    return out.select("table_name", "column_name", "count", "mean", std.alias("std"), "min",
                      F.col("q0").alias("q25"), F.col("q1").alias("q50"),
                      F.col("q2").alias("q75"), "max")


def _row_key(name: str, df: DataFrame) -> list:
    seq = F.col("seq") if "seq" in df.columns else F.lit(None).cast("bigint")
    return [F.lit(name).alias("table_name"), F.col("id"), seq.alias("seq")]


def _cells_where(tables: dict[str, DataFrame], test, string_only: bool) -> DataFrame:
    parts = []
    for name, df in _ordered(tables):
        fields = [f for f in df.schema.fields
                  if not string_only or isinstance(f.dataType, T.StringType)]
        if not fields:
            continue
        hits = F.array_compact(F.array(*[F.when(test(F.col(f.name)), F.lit(f.name))
                                         for f in fields]))
        parts.append(df.select(*_row_key(name, df), F.explode(hits).alias("column_name")))
    return _stack(parts)


def null_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per null cell: table, row id, log line (log only) and column."""
    return _cells_where(tables, lambda c: c.isNull(), string_only=False)


def empty_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per string cell exactly equal to ``''`` (no trimming)."""
    return _cells_where(tables, lambda c: c == "", string_only=True)


def head_rows(tables: dict[str, DataFrame], n: int = 5) -> DataFrame:
    """The first ``n`` rows of each table: log by line then id, others by id then text."""
    parts = []
    for name, df in _ordered(tables):
        cat = CATEGORY_COLUMN[name]
        if name == "log_feature":
            order = [F.col("seq").asc(), F.col("id").asc()]
        else:
            order = [F.col("id").asc(), F.col(cat).asc_nulls_first()]
        top = df.orderBy(*order).limit(n)
        pos = F.row_number().over(Window.orderBy(*order)).cast("int")

        def opt(c, t):
            return F.col(c) if c in df.columns else F.lit(None).cast(t)
        parts.append(top.select(F.lit(name).alias("table_name"), pos.alias("position"),
                                "id", F.col(cat).alias("category"),
                                opt("fault_severity", "int").alias("fault_severity"),
                                opt("volume", "int").alias("volume"),
                                opt("seq", "bigint").alias("seq")))
    return _stack(parts)


def distinct_ids_per_location(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct ids per exact raw location text, per table with a location."""
    parts = [df.filter(F.col("location").isNotNull()).groupBy("location")
               .agg(F.count_distinct("id").alias("distinct_ids"))
               .select(F.lit(name).alias("table_name"), "location", "distinct_ids")
             for name, df in _ordered(tables) if "location" in df.columns]
    return _stack(parts)


def orphan_child_rows(tables: dict[str, DataFrame], children: list[str]) -> DataFrame:
    """Per child table: all rows, rows whose id is in neither train nor test, such ids.

    Child rows are first counted per id, so an id with many rows joins once.
    """
    known = tables["train"].select("id").unionByName(tables["test"].select("id")) \
        .distinct().withColumn("_known", F.lit(True))
    parts = []
    for name in children:
        per_id = tables[name].groupBy("id").agg(F.count(F.lit(1)).alias("_n"))
        flagged = per_id.join(known, "id", "left")
        orphan = F.col("_known").isNull()
        parts.append(flagged.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n")).otherwise(0)), F.lit(0))
            .cast("bigint").alias("orphan_rows"),
            F.count(F.when(orphan, 1)).alias("orphan_ids")))
    return _stack(parts)


def repeated_child_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows, exact copies and repeated (id, text) pairs."""
    parts = []
    for name, df in _ordered(tables):
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        pairs = whole.groupBy("id", CATEGORY_COLUMN[name]).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
        totals = pairs.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
                           F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint")
                           .alias("distinct_rows"),
                           F.count(F.lit(1)).alias("_pairs"))
        parts.append(totals.select(
            F.lit(name).alias("table_name"), "total_rows", "distinct_rows",
            (F.col("total_rows") - F.col("distinct_rows")).alias("exact_copies"),
            (F.col("total_rows") - F.col("_pairs")).alias("repeated_pairs")))
    return _stack(parts)


def entity_key_conflicts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Ids with more than one train/test row: repeats, conflicts or both tables."""
    rows = (train.select("id", F.lit("train").alias("src"), "location", "fault_severity")
            .unionByName(test.select("id", F.lit("test").alias("src"), "location",
                                     F.lit(None).cast("int").alias("fault_severity"))))
    versions = rows.groupBy("id", "src", "location", "fault_severity") \
                   .agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id").agg(
        F.coalesce(F.sum(F.when(F.col("src") == "train", F.col("_n"))), F.lit(0))
        .cast("bigint").alias("train_rows"),
        F.coalesce(F.sum(F.when(F.col("src") == "test", F.col("_n"))), F.lit(0))
        .cast("bigint").alias("test_rows"),
        F.count(F.lit(1)).alias("distinct_versions"))
    kind = (F.when((F.col("train_rows") > 0) & (F.col("test_rows") > 0), "both_tables")
             .when(F.col("distinct_versions") > 1, "conflict").otherwise("repeat"))
    return per_id.filter(F.col("train_rows") + F.col("test_rows") > 1) \
                 .select("id", "train_rows", "test_rows", "distinct_versions",
                         kind.alias("kind"))


def parse_category_codes(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct non-null raw category text with its code and level name."""
    parts = []
    for name, df in _ordered(tables):
        col = CATEGORY_COLUMN[name]
        prefix = CATEGORY_PREFIX[col]
        counted = df.filter(F.col(col).isNotNull()).groupBy(col) \
                    .agg(F.count(F.lit(1)).alias("rows"))
        code = category_code(col, prefix)
        parts.append(counted.select(F.lit(name).alias("table_name"),
                                    F.col(col).alias("raw_value"), code.alias("code"),
                                    F.when(code.isNotNull(),
                                           level_name(LEVEL_PREFIX[name], code))
                                    .alias("level_name"),
                                    "rows"))
    return _stack(parts)
