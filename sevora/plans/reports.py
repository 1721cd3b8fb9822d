"""Report queries over the feature job's intermediate tables.

They answer operational questions about a data drop (which incidents drop
out, which sites are busy, which codes go with severe faults, how wide the
feature table would get) and give the baselines a model has to beat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.operators import combinations, sites, validation
from sevora.operators.ordering import reliable_checkpoint
from sevora.plans.features import IncidentFeatures

TOP_N = 20
WIDTH_THRESHOLDS = (5, 10, 20, 50, 100)


def _features(spark: SparkSession, data_dir: str) -> IncidentFeatures:
    return IncidentFeatures.from_dir(spark, data_dir)


def _top(df: DataFrame, order: list, n: int = TOP_N) -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n (a bounded top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def dropped_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents without a feature row, with the reason (no event, no log, neither)."""
    f = _features(spark, data_dir)
    has_event = f.event_counts.select("id", F.lit(True).alias("_e"))
    has_log = f.log_stats.select("id", F.lit(True).alias("_l"))
    flagged = f.entities.join(has_event, "id", "left").join(has_log, "id", "left")
    reason = (F.when(F.col("_e").isNull() & F.col("_l").isNull(), "no_event_no_log")
               .when(F.col("_e").isNull(), "no_event").otherwise("no_log"))
    return flagged.filter(F.col("_e").isNull() | F.col("_l").isNull()) \
                  .select("id", "fault_severity", reason.alias("reason"))


def category_severity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child table and code: labelled incidents of each class carrying it."""
    f = _features(spark, data_dir)
    labelled = f.entities.filter(F.col("fault_severity") >= 0).select("id", "fault_severity")
    parts = []
    for name in ("severity_type", "event_type", "resource_type"):
        pairs = f.clean[name].select("id", "code").distinct()
        counted = pairs.join(labelled, "id").groupBy("code").agg(
            *[F.count(F.when(F.col("fault_severity") == k, 1)).alias(f"n_{k}")
              for k in validation.CLASSES])
        parts.append(counted.select(F.lit(name).alias("table_name"), "code", "n_0", "n_1",
                                    "n_2"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.withColumn("share_2", F.col("n_2") / (F.col("n_0") + F.col("n_1") + F.col("n_2")))


def _location_mix(entities: DataFrame) -> DataFrame:
    label = F.col("fault_severity")
    return entities.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_total"),
        *[F.count(F.when(label == k, 1)).alias(f"n_{k}") for k in validation.CLASSES],
        F.count(F.when(label == -1, 1)).alias("n_unlabelled"))


def location_severity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: incidents per class, unlabelled and the share of class 2."""
    mix = _location_mix(_features(spark, data_dir).entities)
    labelled = F.col("n_0") + F.col("n_1") + F.col("n_2")
    return mix.select("location_id", "n_total", "n_0", "n_1", "n_2", "n_unlabelled",
                      F.when(labelled > 0, F.col("n_2") / labelled).alias("share_2"))


def busiest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty locations with most incidents and their count of class 2."""
    entities = _features(spark, data_dir).entities
    total = entities.count()
    mix = _location_mix(entities).select("location_id", F.col("n_total").alias("incidents"),
                                         "n_2")
    top = _top(mix, [F.desc("incidents"), F.asc("location_id")])
    return top.select("rank", "location_id", "incidents", "n_2",
                      (F.col("incidents") / F.lit(float(max(total, 1)))).alias("share_of_all"))


def busiest_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty incidents with the most clean log rows."""
    f = _features(spark, data_dir)
    per_id = f.clean["log_feature"].groupBy("id").agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_distinct("code").alias("distinct_codes"))
    top = _top(per_id, [F.desc("log_rows"), F.asc("id")])
    known = f.entities.select("id", F.lit(True).alias("_k"))
    return top.join(known, "id", "left").select(
        "rank", "id", "log_rows", "distinct_codes",
        F.coalesce(F.col("_k"), F.lit(False)).alias("known"))


def log_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log code: rows, distinct incidents, total and missing volume."""
    log = _features(spark, data_dir).clean["log_feature"]
    return log.groupBy("code").agg(
        F.count(F.lit(1)).alias("log_rows"), F.count_distinct("id").alias("incidents"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.when(F.col("volume").isNull(), 1)).alias("null_volume_rows"))


def cold_start_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with unlabelled incidents, flagged when none is labelled."""
    mix = _location_mix(_features(spark, data_dir).entities)
    labelled = F.col("n_0") + F.col("n_1") + F.col("n_2")
    return mix.filter(F.col("n_unlabelled") > 0).select(
        "location_id", F.col("n_unlabelled").alias("unlabelled"), labelled.alias("labelled"),
        (labelled == 0).alias("cold"))


def indicator_width_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator columns and covered survivors per kind at several thresholds."""
    f = _features(spark, data_dir)
    levels = f.event_levels.select("code", "row_count")
    per_id = (f.clean["event_type"].select("id", "code").join(F.broadcast(levels), "code")
              .join(f.survivors.select("id"), "id", "left_semi")
              .groupBy("id").agg(F.max("row_count").alias("_best")))
    thresholds = F.explode(F.array(*[F.lit(t) for t in WIDTH_THRESHOLDS])).alias("threshold")

    def per_threshold(df: DataFrame, value: str, out: str) -> DataFrame:
        return (df.select(thresholds, value)
                  .groupBy("threshold")
                  .agg(F.count(F.when(F.col(value) > F.col("threshold"), 1)).alias(out)))

    event = per_threshold(levels, "row_count", "columns").join(
        per_threshold(per_id, "_best", "covered_rows"), "threshold", "full")
    location = per_threshold(f.location_levels, "location_count", "columns").join(
        per_threshold(f.ranks, "location_count", "covered_rows"), "threshold", "full")
    grid = spark.createDataFrame([(t,) for t in WIDTH_THRESHOLDS], "threshold int")
    parts = []
    for kind, df in (("event", event), ("location", location)):
        parts.append(grid.join(df, "threshold", "left").select(
            F.col("threshold").cast("int"), F.lit(kind).alias("kind"),
            F.coalesce("columns", F.lit(0)).cast("bigint").alias("columns"),
            F.coalesce("covered_rows", F.lit(0)).cast("bigint").alias("covered_rows")))
    return parts[0].unionByName(parts[1])


def class_prior_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss of predicting every labelled survivor with the overall class shares."""
    return validation.class_prior_log_loss(_features(spark, data_dir).labelled())


def fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold (0..9, seed 0) of every labelled survivor."""
    return validation.assign_folds(_features(spark, data_dir).labelled())


def _folded(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _features(spark, data_dir).labelled().select("id", "fault_severity")
    return labelled.join(validation.assign_folds(labelled), "id")


def fold_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and held-out sizes and held-out class mix per fold."""
    return validation.fold_sizes(_folded(spark, data_dir))


def fold_prior_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated loss of the class-share predictor."""
    return validation.fold_prior_log_loss(_folded(spark, data_dir))


def prune_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete a stand-in importance table over all inputs and flag kept inputs.

    The stand-in importance of an input is the number of labelled survivors on
    which it is not zero, so an input that is zero on all of them is dropped.
    """
    from sevora.models.selection import complete_importance
    f = _features(spark, data_dir)
    long = f.feature_matrix_long().filter(F.col("fault_severity") >= 0)
    imp = long.groupBy("feature_name").agg(F.count(F.lit(1)).alias("imp"))
    done = complete_importance(f.dictionary, imp)
    return done.select("f", "feature_name", "imp", "kept")


def log_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident with clean log rows: total, mean, spread and maximum volume."""
    from sevora.operators.incidents import log_volume_profile as profile
    return profile(_features(spark, data_dir).clean["log_feature"])


def site_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, how evenly its incidents spread over the log."""
    f = _features(spark, data_dir)
    place = F.round(F.col("log_order") * f.log_order.count()).cast("bigint")
    return sites.history_gaps(f.ranks.select("location_id", F.col("loc_rank_ascend").alias("rank"), place.alias("place")))


def last_known_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident, the latest earlier incident at its site whose severity is known."""
    ranked = _features(spark, data_dir).core.withColumnRenamed("loc_rank_ascend", "rank")
    return sites.last_known(ranked)


def site_severity_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident, the severity shares of the other labelled incidents at its site."""
    f = _features(spark, data_dir)
    return sites.severity_shares(f.core, validation.assign_folds(f.labelled()))


def severe_code_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of codes that at least 1% of labelled survivors carry, and how often these are severe."""
    f = _features(spark, data_dir)
    labelled = f.entities.where("fault_severity >= 0").join(f.event_counts, "id", "left_semi") \
        .join(f.clean["log_feature"], "id", "left_semi")
    rows = labelled.join(combinations.incident_items(f.clean), "id").select("items", "fault_severity")
    return combinations.severe_combinations(reliable_checkpoint(rows))
