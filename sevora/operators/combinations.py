"""Codes that occur together in an incident, and how often such incidents are severe."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sevora.functions.codes import CATEGORY_PREFIX, level_name
from sevora.sources.tables import CHILD_TABLES

SEVERE = 2


def incident_items(clean: dict[str, DataFrame]) -> DataFrame:
    """``id`` and the distinct level names (``items``) of its clean child rows, in order."""
    named = [clean[n].select("id", level_name(CATEGORY_PREFIX[n], "code").alias("item")) for n in CHILD_TABLES]
    return reduce(DataFrame.union, named).groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items"))


def severe_combinations(incidents: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sets of two or more items that at least ``min_percent`` percent of incidents carry.

    ``incidents`` has a list ``items`` and a ``fault_severity``.  Frequent sets are mined
    twice: over all incidents, and with the severe ones counted double.  The difference of
    both counts is the number of severe incidents, so no set meets the incidents again.
    """
    severe = F.col("fault_severity") == SEVERE
    total, bad = incidents.agg(F.count("*"), F.count_if(severe)).first()

    def mined(rows: DataFrame, size: int, name: str) -> DataFrame:
        # half an incident below the least count, so that rounding moves no border
        support = (max(1, -(-total * min_percent // 100)) - 0.5) / max(size, 1)
        found = FPGrowth(itemsCol="items", minSupport=support).fit(rows).freqItemsets
        return found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), F.col("freq").alias(name))

    twice = incidents.select("items", F.explode(F.when(severe, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    both = mined(incidents.select("items"), total, "incidents").where(F.col("incidents") * 100 >= total * min_percent) \
        .join(mined(twice.select("items"), total + bad, "weighted"), "items")
    share = F.col("severe") / F.col("incidents")
    return both.withColumn("severe", F.col("weighted") - F.col("incidents")).select(
        F.array_join("items", " ").alias("items"), F.size("items").alias("size"), "incidents", "severe",
        share.alias("severe_share"), (share / F.lit(bad / total if bad else None).cast("double")).alias("lift"))
