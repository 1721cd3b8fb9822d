"""Bounded-memory summaries for very large tables.

* distinct counts: HyperLogLog sketches (``hll_sketch_agg``), mergeable and
  a few kilobytes per group;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) for whole
  columns and KLL sketches (``kll_sketch_agg_bigint``) per group, so a group
  with millions of rows is summarised in fixed memory;
* heavy hitters: Misra-Gries counters per partition (Misra and Gries 1982,
  "Finding repeated elements"; merged by summation as in Agarwal et al. 2012,
  "Mergeable summaries").  With ``k`` counters the estimate of a count is
  below the true count by at most ``n / (k + 1)``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevora.session import ship_package

HLL_LG_K = 14          # about 0.8% relative standard error
QUANTILE_ACCURACY = 10000
KLL_K = 1000           # normalised rank error well under 1%
HEAVY_HITTER_COUNTERS = 2000


def approx_distinct(tables: dict[str, DataFrame], column: str = "id") -> DataFrame:
    """Per table: exact row count and an HLL estimate of distinct ``column`` values."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.lit(name).alias("table_name"),
                            F.count(F.lit(1)).alias("rows"),
                            F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_K))
                            .alias("_est")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "rows",
                      F.least(F.col("_est"), F.col("rows")).cast("bigint").alias("approx_ids"))


def approx_quartiles(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact count/min/max and approximate quartiles of each named column.

    ``columns`` maps an output name to a column of ``df``.
    """
    parts = []
    for out_name, col in columns.items():
        c = F.col(col).cast("bigint")
        parts.append(df.agg(
            F.lit(out_name).alias("column_name"), F.count(c).alias("count"),
            F.min(c).alias("min"),
            F.percentile_approx(c, [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
            F.max(c).alias("max")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("column_name", "count", "min",
                      F.col("_q")[0].cast("bigint").alias("q25"),
                      F.col("_q")[1].cast("bigint").alias("q50"),
                      F.col("_q")[2].cast("bigint").alias("q75"), "max")


def approx_group_median(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: exact row count and a KLL-sketch median of ``value``."""
    sketch = F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), KLL_K)
    per = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), sketch.alias("_s"))
    return per.select(group, "rows",
                      F.kll_sketch_get_quantile_bigint("_s", F.lit(0.5)).cast("int")
                      .alias("approx_median"))


def _misra_gries(column: str, k: int):
    def summarise(batches):
        counters: dict = {}
        for pdf in batches:
            values = pdf[column].dropna().to_numpy()
            if not len(values):
                continue
            keys, counts = np.unique(values, return_counts=True)
            for key, cnt in zip(keys.tolist(), counts.tolist()):
                counters[key] = counters.get(key, 0) + cnt
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: v - cut for key, v in counters.items() if v > cut}
        if counters:
            yield pd.DataFrame({"value": list(counters.keys()),
                                "count": list(counters.values())})
    return summarise


def heavy_hitters(df: DataFrame, column: str, top: int = 20,
                  counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """The ``top`` most frequent values with Misra-Gries count estimates.

    Each partition keeps at most ``counters`` counters; partition summaries are
    added up by value (at most partitions x counters rows cross the shuffle).
    """
    ship_package(df.sparkSession)
    dtype = dict(df.dtypes)[column]
    summaries = df.select(column).mapInPandas(_misra_gries(column, counters),
                                              f"value {dtype}, count bigint")
    merged = summaries.groupBy("value").agg(F.sum("count").alias("est_rows"))
    order = [F.desc("est_rows"), F.asc("value")]
    best = merged.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "value", "est_rows")
