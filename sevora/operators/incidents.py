"""Per-incident operators: the entity table and the child-table aggregates.

Every aggregate is one ``groupBy("id")`` with partial (map-side) aggregation, so
an incident that owns a large share of the log is combined inside each map task
before the shuffle.  The exact median keeps a value-to-count map per group,
whose size is bounded by the number of distinct codes, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEVERITY_LEVELS = tuple(range(1, 6))
RESOURCE_LEVELS = tuple(range(1, 11))
LOG_STAT_COLUMNS = ["count_log_feature", "max_log_feature", "median_log_feature",
                    "mean_log_feature", "min_log_feature"]


def stack_entities(clean_train: DataFrame, clean_test: DataFrame) -> DataFrame:
    """One row per incident id: label (-1 when unlabelled) and numeric location.

    When an id has clean rows that disagree, a train row wins over a test row,
    then the smallest label, then the smallest location id.
    """
    rows = (clean_train.select("id", F.lit(0).alias("src"), "fault_severity", "location_id")
            .unionByName(clean_test.select("id", F.lit(1).alias("src"),
                                           F.lit(-1).cast("int").alias("fault_severity"),
                                           "location_id")))
    # (source, label, location) packed into one bigint that sorts the same way,
    # so the choice is a plain min with map-side partial aggregation
    key = (F.shiftleft(F.col("src").cast("bigint"), 35)
           + F.shiftleft((F.col("fault_severity") + 1).cast("bigint"), 32)
           + (F.col("location_id").cast("bigint") + F.lit(1 << 31)))
    best = rows.groupBy("id").agg(F.min(key).alias("k"))
    label = (F.shiftright(F.col("k"), 32).bitwiseAND(F.lit(7)) - 1).cast("int")
    location = (F.col("k").bitwiseAND(F.lit((1 << 32) - 1)) - F.lit(1 << 31)).cast("int")
    return best.select("id", label.alias("fault_severity"), location.alias("location_id"))


def indicator_columns(code_col: str, prefix: str, levels) -> list:
    """``max(code == k)`` per fixed level, as 0/1 ints."""
    return [F.max(F.when(F.col(code_col) == k, 1).otherwise(0)).cast("int").alias(f"{prefix}_{k}")
            for k in levels]


def severity_indicators(clean_severity: DataFrame) -> DataFrame:
    """One-hot of the five fixed severity levels per id; other levels set nothing."""
    return clean_severity.groupBy("id").agg(*indicator_columns("code", "severity_type",
                                                               SEVERITY_LEVELS))


def resource_indicators(clean_resource: DataFrame) -> DataFrame:
    """Resource row count and multi-hot of the ten fixed resource levels per id."""
    return clean_resource.groupBy("id").agg(
        F.count(F.lit(1)).alias("resource_type_count"),
        *indicator_columns("code", "resource_type", RESOURCE_LEVELS))


def event_counts(clean_event: DataFrame) -> DataFrame:
    """Clean event rows per id, repeats included."""
    return clean_event.groupBy("id").agg(F.count(F.lit(1)).alias("event_type_count"))


def log_code_stats(clean_log: DataFrame) -> DataFrame:
    """Per id: log row count and max, exact median, mean and min of the log codes."""
    code = F.col("code")
    return clean_log.groupBy("id").agg(
        F.count(F.lit(1)).alias("count_log_feature"),
        F.max(code).alias("max_log_feature"),
        F.median(code).cast("double").alias("median_log_feature"),
        F.avg(code.cast("double")).alias("mean_log_feature"),
        F.min(code).alias("min_log_feature"),
    )


def surviving_entities(entities: DataFrame, events: DataFrame, logs: DataFrame) -> DataFrame:
    """Entities with at least one clean event row and one clean log row.

    ``events`` and ``logs`` are per-id aggregates, already partitioned on ``id``,
    so the two inner joins reuse that partitioning.
    """
    return entities.join(events, "id").join(logs, "id")


def log_volume_profile(clean_log: DataFrame) -> DataFrame:
    """Per id: logged volume in total, on average, its sample spread and its gaps.

    Volume is reported with each log line but is not a model input; this shows
    whether it carries signal.  Nulls are ignored; ``null_volume_rows`` counts them.
    """
    v = F.col("volume")
    return clean_log.groupBy("id").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.sum(v).cast("bigint").alias("total_volume"),
        F.avg(v.cast("double")).alias("mean_volume"),
        F.stddev_samp(v.cast("double")).alias("std_volume"),
        F.max(v).alias("max_volume"),
        F.count(F.when(v.isNull(), 1)).alias("null_volume_rows"))
