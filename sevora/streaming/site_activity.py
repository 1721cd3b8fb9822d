"""Hourly activity of every site, kept up to date while log lines arrive.

Each micro-batch is reduced to one row per day, site, hour and incident, written
under its day and batch id.  Then the days it touched, and no others, are counted
anew from those rows.  So late lines correct hours that were written before, a
clock that runs ahead makes no other line too late, and a batch that is replayed
after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.operators import incidents
from sevora.operators.ordering import reliable_checkpoint
from sevora.session import job_dir
from sevora.sources.tables import read_incident_tables, table_path
from sevora.sources.validate import clean_tables
from sevora.streaming.incident_streams import run_batches, table_stream

LINE_SCHEMA = "location_id int, hour_start timestamp_ntz, id bigint, lines bigint, day date, batch bigint"
ACTIVITY_SCHEMA = "location_id int, hour_start timestamp_ntz, log_lines bigint, incidents bigint, day date"


def _replace(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows`` in place of the partitions that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def run_site_activity_stream(stream: DataFrame, entities: DataFrame, state_dir: str, processing_time: str | None = None):
    """Count lines and active incidents per site and hour into ``<state_dir>/activity``.

    ``stream`` has ``id`` and ``logged_at``; ``entities`` gives the ``location_id`` of each
    id.  Lines without a time go to ``<state_dir>/untimed``, lines of unknown ids count nowhere.
    """
    at = F.col("logged_at")
    day = F.to_date(at)
    hour = day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(at))
    sites = reliable_checkpoint(entities.select("id", "location_id"))

    def handle(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        batch.where(at.isNull()).write.mode("overwrite").parquet(f"{state_dir}/untimed/batch={batch_id}")
        lines = batch.where(at.isNotNull()).groupBy("id", hour.alias("hour_start"), day.alias("day")).agg(F.count("*").alias("lines"))
        _replace(lines.join(sites, "id").withColumn("batch", F.lit(batch_id)), f"{state_dir}/lines", "day", "batch")
        kept = spark.read.schema(LINE_SCHEMA).parquet(f"{state_dir}/lines")
        days = [r.day for r in kept.where(F.col("batch") == batch_id).select("day").distinct().collect()]
        counts = kept.where(F.col("day").isin(days)).groupBy("day", "location_id", "hour_start", "id").agg(F.sum("lines").alias("lines")) \
            .groupBy("day", "location_id", "hour_start").agg(F.sum("lines").alias("log_lines"), F.count("*").alias("incidents"))
        _replace(counts, f"{state_dir}/activity", "day")

    return run_batches(stream, handle, f"{state_dir}/checkpoint", processing_time)


def site_activity(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts so far: ``location_id``, ``hour_start``, ``log_lines`` and ``incidents``."""
    return spark.read.schema(ACTIVITY_SCHEMA).parquet(f"{state_dir}/activity").drop("day")


def stream_site_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the times of log lines, then return every site's lines and active incidents per hour."""
    state = job_dir(spark, "stream-site-activity", data_dir)
    clean = clean_tables(read_incident_tables(spark, data_dir, ("train", "test")))
    stream = table_stream(spark, table_path(data_dir, "log_time"), "log_time")
    run_site_activity_stream(stream, incidents.stack_entities(clean["train"], clean["test"]), state)
    return site_activity(spark, state)
