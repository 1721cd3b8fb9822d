"""Hourly site activity: any order of arrival, stops and restarts give the counts of the whole table."""

from sevora.operators import incidents
from sevora.plans import oracles
from sevora.sources.tables import TABLE_NAMES, read_incident_tables, read_table, struct_schema
from sevora.sources.validate import clean_tables
from sevora.streaming import site_activity
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def expected(folder):
    return duck(oracles.reference_sql("stream_site_activity"), folder, (*TABLE_NAMES, "log_time"))


def test_late_lines_and_a_restart_change_nothing(spark, scratch_dir):
    folder = data_dir("odd")
    times = read_table(spark, folder, "log_time")
    clean = clean_tables(read_incident_tables(spark, folder, ("train", "test")))
    entities = incidents.stack_entities(clean["train"], clean["test"])
    for part in (2, 0, 1):  # lines of every hour come in each part
        times.where(f"seq % 3 = {part}").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/incoming")
        stream = spark.readStream.schema(struct_schema("log_time")).parquet(f"{scratch_dir}/incoming")
        site_activity.run_site_activity_stream(stream, entities, f"{scratch_dir}/state")
    assert_same(site_activity.site_activity(spark, f"{scratch_dir}/state").toPandas(), expected(folder))
    untimed = spark.read.parquet(f"{scratch_dir}/state/untimed").count()
    assert untimed == times.where("logged_at is null").count()


def test_query_matches_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_same(site_activity.stream_site_activity(spark, folder).toPandas(), expected(folder))
