"""Jobs that write their results: ingest, features and the end-to-end run.

Each stage writes into its own folder under the job folder with ``overwrite``,
so a rerun replaces rather than appends.  Spark's ``_SUCCESS`` marker shows a
finished stage; a rerun after a stop reuses finished stages and redoes the
rest.  Paths go through the Hadoop file system API, so the same code runs on
local disk, HDFS or an object store.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.plans.features import IncidentFeatures, read_core, write_feature_table
from sevora.sources.tables import TABLE_NAMES, read_incident_tables
from sevora.sources.validate import clean_tables, ingest_summary, quarantine


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def stage_done(spark: SparkSession, path: str) -> bool:
    """True when a stage folder holds Spark's success marker."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest) through the Hadoop file system."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file through the Hadoop file system (None when absent)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def run_ingest_job(spark: SparkSession, data: str | dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Validate the six raw tables; write clean tables, quarantine and counts.

    ``data`` is a folder of tables or the tables themselves.  Returns the written
    paths.  Clean tables carry their parsed codes.
    """
    raw = read_incident_tables(spark, data) if isinstance(data, str) else data
    paths = {f"clean/{n}": f"{out_dir}/clean/{n}" for n in TABLE_NAMES}
    paths["quarantine"] = f"{out_dir}/quarantine"
    paths["summary"] = f"{out_dir}/ingest_summary"
    if all(stage_done(spark, p) for p in paths.values()):
        return paths
    for name, df in clean_tables(raw).items():
        df.write.mode("overwrite").parquet(paths[f"clean/{name}"])
    quarantine(raw).write.mode("overwrite").parquet(paths["quarantine"])
    ingest_summary(raw).coalesce(1).write.mode("overwrite").parquet(paths["summary"])
    return paths


def run_feature_job(spark: SparkSession, data: str | dict[str, DataFrame], out_dir: str,
                    threshold: int = 10, fmt: str = "parquet") -> dict[str, str]:
    """Ingest, then write the wide feature table and a report of row counts.

    ``data`` is a folder of tables or the tables themselves.  Features start from the
    clean tables that ingest wrote; only the order of the log needs its raw rows.
    """
    raw = read_incident_tables(spark, data) if isinstance(data, str) else data
    paths = run_ingest_job(spark, raw, f"{out_dir}/ingest")
    features_path = f"{out_dir}/features"
    report_path = f"{out_dir}/feature_report.json"
    result = {"features": features_path, "report": report_path, **paths}
    if stage_done(spark, features_path) and path_exists(spark, report_path):
        return result
    clean = {n: spark.read.parquet(paths[f"clean/{n}"]) for n in TABLE_NAMES}
    features = IncidentFeatures(raw, threshold=threshold, clean=clean)
    width = write_feature_table(features, features_path, fmt)
    written = read_core(spark, features_path) if fmt == "parquet" else \
        spark.read.option("header", True).csv(features_path)
    counts = written.agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.when(F.col("fault_severity") >= 0, 1).otherwise(0))
                         .alias("labelled")).first()
    entities = features.entities.count()
    report = {"surviving": counts["n"], "labelled": counts["labelled"] or 0,
              "dropped": entities - counts["n"], "entities": entities, "columns": width,
              "threshold": threshold}
    write_text(spark, report_path, json.dumps(report))
    return result


def ingest_incident_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest job into the job folder and return its per-table counts."""
    from sevora.session import job_dir
    paths = run_ingest_job(spark, data_dir, job_dir(spark, "ingest", data_dir))
    return spark.read.parquet(paths["summary"])


PREDICTION_SCHEMA = "id bigint, predict_0 double, predict_1 double, predict_2 double"


def run_end_to_end(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate, build features, rank and prune, cross-validate and score.

    Every stage writes into ``out_dir`` and a rerun resumes from the last
    finished stage.  Without ``out_dir`` the run shares the job folders of the
    feature and model jobs over the same inputs, so stages finished by those
    jobs are reused.  Returns the rows of the written prediction file.
    """
    from sevora.plans.modelling import ModelJob
    from sevora.session import job_dir
    features = run_feature_job(spark, data_dir, f"{out_dir}/features" if out_dir else
                               job_dir(spark, "features", data_dir))["features"]
    job = ModelJob(spark, data_dir, f"{out_dir}/model", feature_table=features) if out_dir else \
        ModelJob(spark, data_dir)
    path = job.write_files()
    return spark.read.schema(PREDICTION_SCHEMA).option("header", True).csv(path)
