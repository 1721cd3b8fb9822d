"""History of a site: gaps between its incidents, its last known state, its severity shares.

A busy site holds a large share of all incidents, so nothing here sorts a site in
one task: neighbours meet through their rank, and runs of ranks carry the last
known state over to the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sevora.operators.validation import CLASSES

#: Incidents of a site that one task reads in order.
RUN = 50_000


def history_gaps(placed: DataFrame) -> DataFrame:
    """Gap statistics of every site from rows of ``location_id``, ``rank`` and ``place``."""
    rank = F.col("rank").cast("bigint")
    before = placed.select("location_id", (rank + 1).alias("rank"), F.col("place").alias("last"))
    gaps = placed.select("location_id", rank.alias("rank"), "place").join(before, ["location_id", "rank"], "left") \
        .withColumn("gap", F.col("place") - F.col("last"))
    out = gaps.groupBy("location_id").agg(
        F.count("*").alias("incidents"), F.min("gap").alias("min_gap"), F.median("gap").alias("median_gap"),
        F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap"), F.stddev_samp("gap").alias("std_gap"))
    return out.withColumn("burstiness", F.col("std_gap") / F.col("mean_gap"))


def last_known(ranked: DataFrame, run: int = RUN) -> DataFrame:
    """The latest earlier labelled incident of the site, for every incident.

    ``ranked`` has ``id``, ``location_id``, ``fault_severity`` (-1 when unknown) and
    ``rank``, the place in the site's history from 1 on.
    """
    known = F.when(F.col("fault_severity") >= 0, F.struct("rank", "id", "fault_severity"))
    rows = ranked.select("id", "location_id", F.col("rank").cast("bigint").alias("rank"), "fault_severity") \
        .withColumn("run", F.floor((F.col("rank") - 1) / run)).withColumn("known", known)
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("location_id", "run").agg(F.max("known").alias("known")).select(
        "location_id", "run", F.last("known", ignorenulls=True).over(earlier("location_id", "run")).alias("carried"))
    found = rows.withColumn("near", F.last("known", ignorenulls=True).over(earlier("location_id", "run", "rank"))) \
        .join(carried, ["location_id", "run"]).withColumn("last", F.coalesce("near", "carried"))
    return found.select("id", "location_id", F.col("last.id").alias("known_id"),
                        F.col("last.fault_severity").alias("known_severity"), (F.col("rank") - F.col("last.rank")).alias("incidents_since"))


def severity_shares(incidents: DataFrame, folds: DataFrame) -> DataFrame:
    """Severity shares of the other labelled incidents at each incident's site.

    A labelled incident sees the labelled ones in other folds, an unlabelled one all
    of them, so no label reaches its own row.
    """
    rows = incidents.select("id", "location_id", "fault_severity").join(folds, "id", "left") \
        .withColumn("fold", F.coalesce("fold", F.lit(-1)))
    counts = [F.sum((F.col("fault_severity") == c).cast("bigint")).alias(f"n{c}") for c in CLASSES]
    by_fold = rows.groupBy("location_id", "fold").agg(*counts)
    site = Window.partitionBy("location_id")  # a few rows for each fold
    others = by_fold.select("location_id", "fold", *[(F.sum(f"n{c}").over(site) - F.col(f"n{c}")).alias(f"n{c}") for c in CLASSES]) \
        .withColumn("site_labelled", sum(F.col(f"n{c}") for c in CLASSES))
    share = lambda c: F.when(F.col("site_labelled") > 0, F.col(f"n{c}") / F.col("site_labelled")).otherwise(0.0)
    return rows.join(others, ["location_id", "fold"]).select(
        "id", "site_labelled", *[share(c).alias(f"site_share_{c}") for c in CLASSES])
