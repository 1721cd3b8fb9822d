"""What is known of an incident soon after it began: its first log lines and its site's recent history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR, DAY = 3600, 86400


def timed_starts(clean_log: DataFrame, times: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean log lines with their time, and ``started_at`` of every incident that has one.

    ``times`` has ``seq`` and ``logged_at``.  Lines without a time are left out.
    """
    lines = clean_log.select("id", "code", "seq").join(times.where("logged_at is not null").select("seq", "logged_at"), "seq")
    return lines, lines.groupBy("id").agg(F.min("logged_at").alias("started_at"))


def early_lines(lines: DataFrame, starts: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Lines written less than ``seconds`` after their incident began."""
    until = F.col("started_at") + F.make_dt_interval(secs=F.lit(seconds))
    return lines.join(starts, "id").where(F.col("logged_at") < until).select("id", "code")


def site_history(incidents: DataFrame, seconds: int = DAY) -> DataFrame:
    """``site_earlier`` and ``site_last_day`` of every incident (``id``, ``location_id``, ``started_at``).

    The first counts incidents of the site that started strictly earlier, the second
    those of them that started at most ``seconds`` earlier.  Starts are counted hour by
    hour, so a busy site is split over its hours; only one row an hour is summed up in order.
    """
    start = F.col("started_at")  # without a time zone, so its parts are added up
    at = ((F.unix_date(F.to_date(start)) * 24 + F.hour(start)).cast("bigint") * HOUR + F.minute(start) * 60) * 1_000_000 \
        + (F.extract(F.lit("SECOND"), start) * 1_000_000).cast("bigint")
    rows = incidents.select("id", "location_id", at.alias("at"))
    # each incident asks how many started before it, and how many before the last day
    asked = rows.select("id", "location_id", F.explode(F.array(
        F.struct(F.col("at"), F.lit(1).alias("start")), F.struct((F.col("at") - seconds * 1_000_000).alias("at"), F.lit(0).alias("start")))).alias("p")) \
        .select("id", "location_id", "p.*").withColumn("hour", F.floor(F.col("at") / (HOUR * 1_000_000)))
    hour = Window.partitionBy("location_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    hours = Window.partitionBy("location_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = asked.groupBy("location_id", "hour").agg(F.sum("start").alias("n")) \
        .select("location_id", "hour", F.coalesce(F.sum("n").over(hours), F.lit(0)).alias("before"))
    counted = asked.withColumn("within", F.coalesce(F.sum("start").over(hour), F.lit(0))).join(before, ["location_id", "hour"]) \
        .withColumn("earlier", F.col("before") + F.col("within"))
    both = counted.groupBy("id").agg(F.max(F.when(F.col("start") == 1, F.col("earlier"))).alias("site_earlier"),
                                     F.max(F.when(F.col("start") == 0, F.col("earlier"))).alias("old"))
    return both.select("id", "site_earlier", (F.col("site_earlier") - F.col("old")).alias("site_last_day"))
