"""Features that are known while an incident is young, for models that score incidents live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sevora.operators import incidents, starts
from sevora.operators.ordering import reliable_checkpoint
from sevora.plans.features import CORE_COLUMNS, IncidentFeatures
from sevora.plans.pipeline import stage_done
from sevora.session import job_dir
from sevora.sources.tables import read_table

#: Inputs that depend on incidents or log lines that come later.
LATER = ("location_count", "log_order", "loc_rank_ascend", "loc_rank_descend", "loc_rank_relative")
START_COLUMNS = [*CORE_COLUMNS[:3], "started_at", *[c for c in CORE_COLUMNS[3:] if c not in LATER], "site_earlier", "site_last_day"]


def features_at_start(features: IncidentFeatures, times: DataFrame) -> DataFrame:
    """One row per surviving incident with a known start, from its first hour and its site's past.

    Log lines without a time, later lines and later incidents change nothing.
    """
    lines, began = starts.timed_starts(features.clean["log_feature"], times)
    known = reliable_checkpoint(features.entities.join(features.event_counts, "id").join(began, "id"))
    first_hour = starts.early_lines(lines, known.select("id", "started_at"))
    joined = known.join(incidents.log_code_stats(first_hour), "id").join(starts.site_history(known), "id") \
        .join(features.severity, "id", "left").join(features.resources, "id", "left")
    return joined.fillna(0, [c for c in START_COLUMNS if c.startswith(("severity_type_", "resource_type_"))]).select(*START_COLUMNS)


def extract_features_at_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each incident's features as known one hour after it began, and return them."""
    path = job_dir(spark, "start-features", data_dir)
    if not stage_done(spark, path):
        found = features_at_start(IncidentFeatures.from_dir(spark, data_dir), read_table(spark, data_dir, "log_time"))
        found.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
