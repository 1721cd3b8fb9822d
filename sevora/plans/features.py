"""The feature job: six raw tables to one feature row per surviving incident.

``IncidentFeatures`` builds the job's intermediate DataFrames lazily and once,
so queries that need only a slice (log statistics, location ranks, ...) do
only that work.  Per-id aggregates are computed before any join, the two
inner joins that drop incidents without event or log rows reuse the ``id``
partitioning of those aggregates, and the fixed-level indicators are computed
in the same ``groupBy`` as their counts.

An incident *survives* when it has at least one clean event row and one clean
log row.  Event frequencies and log order are taken over the whole child
tables, while location counts and ranks are taken over survivors only.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.operators import encoding, incidents, ordering
from sevora.sources.tables import read_incident_tables
from sevora.sources.validate import clean_tables
from sevora.sources.wide_table import write_wide_table

CORE_COLUMNS = [
    "id", "fault_severity", "location_id",
    "severity_type_1", "severity_type_2", "severity_type_3", "severity_type_4",
    "severity_type_5", "event_type_count", "resource_type_count",
    *[f"resource_type_{k}" for k in range(1, 11)],
    "count_log_feature", "max_log_feature", "median_log_feature", "mean_log_feature",
    "min_log_feature", "location_count", "log_order",
    "loc_rank_ascend", "loc_rank_descend", "loc_rank_relative",
]

#: Types of ``CORE_COLUMNS`` that are not int.
_CORE_TYPES = {**dict.fromkeys(["id", "event_type_count", "resource_type_count", "count_log_feature", "location_count"], "bigint"),
               **dict.fromkeys(["median_log_feature", "mean_log_feature", "log_order", "loc_rank_ascend", "loc_rank_descend",
                                "loc_rank_relative"], "double")}
CORE_SCHEMA = ", ".join(f"{c} {_CORE_TYPES.get(c, 'int')}" for c in CORE_COLUMNS)


class IncidentFeatures:
    """Lazily built intermediate tables of the feature job over given raw tables."""

    def __init__(self, tables: dict[str, DataFrame], threshold: int = encoding.DEFAULT_THRESHOLD,
                 partitions: int | None = None, clean: dict[str, DataFrame] | None = None):
        self.raw = tables
        if clean:  # tables that were validated and written before
            self.clean = clean
        self.threshold = threshold
        self.partitions = partitions

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kwargs) -> "IncidentFeatures":
        return cls(read_incident_tables(spark, data_dir), **kwargs)

    @cached_property
    def clean(self) -> dict[str, DataFrame]:
        return clean_tables(self.raw)

    @cached_property
    def entities(self) -> DataFrame:
        return incidents.stack_entities(self.clean["train"], self.clean["test"])

    @cached_property
    def event_counts(self) -> DataFrame:
        return incidents.event_counts(self.clean["event_type"])

    @cached_property
    def log_stats(self) -> DataFrame:
        return incidents.log_code_stats(self.clean["log_feature"])

    @cached_property
    def severity(self) -> DataFrame:
        return incidents.severity_indicators(self.clean["severity_type"])

    @cached_property
    def resources(self) -> DataFrame:
        return incidents.resource_indicators(self.clean["resource_type"])

    @cached_property
    def log_order(self) -> DataFrame:
        """``id, first_seq, log_order`` over the whole raw log (clean or not)."""
        return ordering.appearance_order(self.raw["log_feature"].select("id", "seq"),
                                         self.partitions)

    @cached_property
    def survivors(self) -> DataFrame:
        """Surviving entities with their event count, log statistics and log order."""
        base = incidents.surviving_entities(self.entities, self.event_counts, self.log_stats)
        return base.join(self.log_order.select("id", "log_order"), "id")

    @cached_property
    def placed(self) -> DataFrame:
        """Survivors with their ranks, read back from a checkpoint: log statistics are made once."""
        return ordering.location_order_ranks(self.survivors, self.partitions)

    @cached_property
    def ranks(self) -> DataFrame:
        """``id, location_id, location_count, log_order`` and the three ranks."""
        survivors = self.survivors.select("id", "location_id", "log_order")
        placed = self.placed if "placed" in self.__dict__ else ordering.location_order_ranks(survivors, self.partitions)
        return placed.select("id", "location_id", "location_count", "log_order", "loc_rank_ascend", "loc_rank_descend", "loc_rank_relative")

    @cached_property
    def event_levels(self) -> DataFrame:
        return encoding.event_level_frequency(self.clean["event_type"], self.threshold)

    @cached_property
    def location_levels(self) -> DataFrame:
        return encoding.location_entity_counts(self.ranks, self.threshold)

    @cached_property
    def event_indicators(self) -> DataFrame:
        return encoding.frequent_event_indicators(self.clean["event_type"], self.__dict__.get("placed", self.survivors),
                                                  self.event_levels)

    @cached_property
    def location_indicators(self) -> DataFrame:
        return encoding.frequent_location_indicators(self.ranks, self.threshold)

    @cached_property
    def dictionary(self) -> DataFrame:
        return encoding.feature_dictionary(self.event_levels, self.location_levels)

    @cached_property
    def incident_log_profile(self) -> DataFrame:
        """Survivors' log statistics and location ranks, without indicator columns."""
        return self.placed.select("id", "fault_severity", "location_id", *incidents.LOG_STAT_COLUMNS, "location_count",
                                  "log_order", "loc_rank_ascend", "loc_rank_descend", "loc_rank_relative")

    @cached_property
    def core(self) -> DataFrame:
        """One row per survivor with every fixed-width column; no nulls."""
        fill = [c for c in CORE_COLUMNS if c.startswith(("severity_type_", "resource_type_"))]
        joined = (self.placed
                   .join(self.severity, "id", "left")
                   .join(self.resources, "id", "left")
                   .fillna(0, subset=fill))
        return joined.select(*CORE_COLUMNS)

    def labelled(self) -> DataFrame:
        return self.core.filter(F.col("fault_severity") >= 0)

    def feature_names(self) -> list[str]:
        """Model input names in slot order (the dictionary is small)."""
        return [r["feature_name"] for r in self.dictionary.orderBy("slot").collect()]

    def feature_matrix_long(self) -> DataFrame:
        """Non-zero model inputs per survivor in long form, indicators included."""
        labels = self.placed.select("id", "fault_severity")
        dense = [c for c in encoding.HEAD_INPUTS + encoding.MIDDLE_INPUTS + encoding.TAIL_INPUTS]
        stacked = self.core.select(
            "id", "fault_severity",
            F.explode(F.array(*[F.struct(F.lit(c).alias("feature_name"),
                                         F.col(c).cast("double").alias("value"))
                                for c in dense])).alias("kv"))
        dense_long = stacked.select("id", "fault_severity", "kv.feature_name", "kv.value") \
                            .filter(F.col("value") != 0)
        indicators = (self.event_indicators.unionByName(self.location_indicators)
                      .join(labels, "id")
                      .select("id", "fault_severity", "feature_name",
                              F.col("value").cast("double").alias("value")))
        return dense_long.unionByName(indicators)

    def _with_events(self, names: list[str]) -> DataFrame:
        """``core`` with the event indicators among ``names``."""
        names = [n for n in names if n.startswith("event_type_") and n not in CORE_COLUMNS]
        # one bit for each event code, 64 in a number: far less work for a row than sets of names
        places = self.core.sparkSession.createDataFrame(
            [(int(n[len("event_type_"):]), i // 64, 1 << i % 64 if i % 64 < 63 else -1 << 63) for i, n in enumerate(names)],
            "code int, word int, bit bigint")
        words = [F.bit_or(F.when(F.col("word") == w, F.col("bit")).otherwise(0)).alias(f"_events{w}") for w in range(len(names) // 64 + 1)]
        events = self.clean["event_type"].join(F.broadcast(places), "code").groupBy("id").agg(*words)
        cols = [F.coalesce(F.getbit(f"_events{i // 64}", F.lit(i % 64)), F.lit(0)).cast("int").alias(n) for i, n in enumerate(names)]
        return self.core.join(events, "id", "left").select(*CORE_COLUMNS, *cols)

    def wide(self) -> DataFrame:
        """The wide feature table: identifiers, log order, then inputs in slot order.

        It has a column for every frequent site; ``threshold`` makes it narrower.
        """
        self.placed  # made once, also for the names
        names = self.feature_names()
        sites = site_inputs(names)
        return self._with_events(names).select(*encoding.NON_INPUTS, *[
            (F.col("location_id") == F.lit(sites[n])).cast("int").alias(n) if n in sites else F.col(n) for n in names])

    def write_wide(self, path: str) -> int:
        """Write the rows of ``wide`` as Parquet (overwrite), in time linear in the rows; return the number of columns."""
        self.placed  # made once, also for the names
        names = self.feature_names()
        sites = site_inputs(names)
        end = len(names) - len(encoding.TAIL_INPUTS)
        before = encoding.NON_INPUTS + names[:end - len(sites)]
        return write_wide_table(self._with_events(names), "location_id", sites, before, names[end:], path)


def site_inputs(names: list[str]) -> dict[str, int]:
    """The site indicators among the names of model inputs, with their sites."""
    return {n: int(n[len("location_"):]) for n in names if n.startswith("location_") and n not in CORE_COLUMNS}


def read_core(spark: SparkSession, path: str) -> DataFrame:
    """The fixed-width columns of a written feature table, read without its list of indicators."""
    return spark.read.schema(CORE_SCHEMA).parquet(path)


def write_feature_table(features: IncidentFeatures, path: str, fmt: str = "parquet") -> int:
    """Write the wide table (overwrite) and return its number of columns."""
    if fmt == "parquet":
        return features.write_wide(path)
    wide = features.wide()
    wide.write.mode("overwrite").option("header", True).csv(path)
    return len(wide.columns)


# ---------------------------------------------------------------------------
# Queries over a folder of raw tables: each takes (spark, data_dir).
# ---------------------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> IncidentFeatures:
    return IncidentFeatures.from_dir(spark, data_dir)


def stack_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per clean incident id with its label (-1 unlabelled) and location."""
    return _features(spark, data_dir).entities


def severity_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five fixed severity indicators per id with a clean severity row."""
    return _features(spark, data_dir).severity


def resource_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource row count and ten fixed resource indicators per id."""
    return _features(spark, data_dir).resources


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean event rows per id, repeats included."""
    return _features(spark, data_dir).event_counts


def log_code_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: clean log row count and max/median/mean/min log code."""
    return _features(spark, data_dir).log_stats


def first_log_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id in the raw log: first line number and number of lines."""
    log = read_incident_tables(spark, data_dir, ("log_feature",))["log_feature"]
    return ordering.first_appearance(log)


def log_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id in the raw log: 0-to-1 place by first appearance."""
    return _features(spark, data_dir).log_order.select("id", "log_order")


def event_level_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event codes by frequency with the indicator-column flag."""
    return _features(spark, data_dir).event_levels


def location_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surviving incidents per location with the indicator-column flag."""
    return _features(spark, data_dir).location_levels


def location_order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each survivor's rank within its location by log order."""
    return _features(spark, data_dir).ranks


def frequent_event_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form frequent event indicators of survivors."""
    return _features(spark, data_dir).event_indicators


def frequent_location_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form frequent location indicators of survivors."""
    return _features(spark, data_dir).location_indicators


def incident_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survivors' log statistics and place in their location's history."""
    return _features(spark, data_dir).incident_log_profile


def feature_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot, ``f<slot>`` and name of every model input."""
    return _features(spark, data_dir).dictionary


def feature_matrix_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table in long form: one row per survivor and non-zero input."""
    return _features(spark, data_dir).feature_matrix_long()


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global position of each feature row: labelled first, then by log order."""
    f = _features(spark, data_dir)
    return ordering.row_ordinal(f.core.select("id", "fault_severity", "log_order"))


def extract_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job into the job folder and return its fixed-width columns.

    The wide table (with indicator columns) is written beside the clean and
    quarantined tables; see ``sevora.plans.pipeline.run_feature_job``.
    """
    from sevora.plans.pipeline import run_feature_job
    from sevora.session import job_dir
    out = job_dir(spark, "features", data_dir)
    result = run_feature_job(spark, data_dir, out)
    return read_core(spark, result["features"])
