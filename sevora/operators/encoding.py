"""Categorical encoding: level frequencies, frequent-level indicators, feature slots.

Indicators are produced in long form ``(id, feature_name, value)``: that form
is sparse, engine-neutral and does not grow in width with the data.  The wide
export pivots it with an explicit level list (see ``sevora.plans.features``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sevora.functions.codes import level_name
from sevora.operators.ordering import with_global_ordinal

DEFAULT_THRESHOLD = 10

# Model inputs that precede and follow the data-dependent indicator blocks.
HEAD_INPUTS = ["severity_type_1", "severity_type_2", "severity_type_3", "severity_type_4",
               "severity_type_5", "event_type_count"]
MIDDLE_INPUTS = ["resource_type_count"] + [f"resource_type_{k}" for k in range(1, 11)] + [
    "count_log_feature", "max_log_feature", "median_log_feature", "mean_log_feature",
    "min_log_feature", "location_count"]
TAIL_INPUTS = ["loc_rank_ascend", "loc_rank_descend", "loc_rank_relative"]
# Columns that describe a feature row but are never model inputs.
NON_INPUTS = ["id", "fault_severity", "location_id", "log_order"]


def event_level_frequency(clean_event: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                          rows: Column | None = None) -> DataFrame:
    """Rows per event code, a frequency flag and a gap-free frequency rank.

    ``rows`` counts the rows of a code where ``clean_event`` is already aggregated.

    The ranking window sees one row per distinct code; the code set is fixed,
    so that window stays small however large the event table grows.
    """
    rows = F.count(F.lit(1)) if rows is None else rows
    counts = clean_event.groupBy("code").agg(rows.alias("row_count"))
    order = Window.orderBy(F.desc("row_count"), F.asc("code"))
    return counts.select(
        "code",
        level_name("event_type", "code").alias("level_name"),
        "row_count",
        (F.col("row_count") > threshold).alias("frequent"),
        F.row_number().over(order).cast("int").alias("frequency_rank"),
    )


def location_entity_counts(ranks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Surviving incidents per location and whether the location gets a column."""
    counts = ranks.groupBy("location_id").agg(F.count(F.lit(1)).alias("location_count"))
    return counts.select(
        "location_id",
        level_name("location", "location_id").alias("level_name"),
        "location_count",
        (F.col("location_count") > threshold).alias("frequent"),
    )


def frequent_event_indicators(clean_event: DataFrame, survivors: DataFrame,
                              levels: DataFrame) -> DataFrame:
    """``(id, event_type_<code>, 1)`` for each surviving id and frequent code it has."""
    frequent = levels.filter("frequent").select("code")
    rows = (clean_event.select("id", "code")
            .join(F.broadcast(frequent), "code", "left_semi")
            .join(survivors.select("id"), "id", "left_semi")
            .dropDuplicates(["id", "code"]))
    return rows.select("id", level_name("event_type", "code").alias("feature_name"),
                       F.lit(1).alias("value"))


def frequent_location_indicators(ranks: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``(id, location_<id>, 1)`` for each surviving id at a frequent location."""
    return (ranks.filter(F.col("location_count") > threshold)
                 .select("id", level_name("location", "location_id").alias("feature_name"),
                         F.lit(1).alias("value")))


def feature_dictionary(event_levels: DataFrame, location_levels: DataFrame) -> DataFrame:
    """Slot, ``f<slot>`` and name of every model input, in feature-table order.

    Event indicators are ordered by level name as text (``event_type_11`` before
    ``event_type_2``); location indicators by number.
    """
    spark = event_levels.sparkSession
    events = [r["level_name"] for r in
              event_levels.filter("frequent").select("level_name").collect()]
    events.sort()
    head = HEAD_INPUTS + events + MIDDLE_INPUTS
    fixed_head = spark.createDataFrame([(i, n) for i, n in enumerate(head)],
                                       "slot int, feature_name string")
    locations = location_levels.filter("frequent").select("location_id", "level_name")
    numbered, n_locations = with_global_ordinal(locations, ["location_id"], "_k")
    loc_part = numbered.select((F.col("_k") + len(head)).cast("int").alias("slot"),
                               F.col("level_name").alias("feature_name"))
    start = len(head) + n_locations
    tail = spark.createDataFrame([(start + i, n) for i, n in enumerate(TAIL_INPUTS)],
                                 "slot int, feature_name string")
    out = fixed_head.unionByName(loc_part).unionByName(tail)
    return out.select("slot", F.concat(F.lit("f"), F.col("slot").cast("string")).alias("f"),
                      "feature_name")
