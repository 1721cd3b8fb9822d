"""Prepare a text corpus for training: reject, de-duplicate, decontaminate, mask and encode.

Every stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables
``labels`` and ``benchmark``, and works on all documents that the stage before it
kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm import contamination, near_duplicates, pieces, privacy, toxicity
from sevora.llm.stages import read_table, written


def keyed(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``text`` and a key of its own as ``doc_id``.

    The key is the row's id.  Only where ids are missing or repeated, rows are written
    once with new keys.
    """
    own = F.col("doc_id").cast("long")
    rows, ids = docs.agg(F.count("*"), F.count_distinct(own)).first()
    if rows > ids:
        fresh = docs.select(F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row"))
        return written(fresh, "keyed-rows").select("doc_id", F.col("row.text").alias("text"), "row")
    return docs.select(own.alias("doc_id"), "text", F.struct("*").alias("row"))


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of ``rows`` but for those whose key is in ``keys``.

    Keys are written first, so Spark knows their size and leaves the documents where
    they are when it can broadcast them.
    """
    return rows.join(written(keys.select("doc_id"), "rejected"), "doc_id", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that score as toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read_table(spark, folder, "labels").where(~toxicity.held_out())))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near copies: one with the smallest id, or any if none has an id."""
    rows = keyed(docs)
    groups = written(near_duplicates.near_duplicates(rows).select("doc_id", "component_id"), "near-copies")
    shared = groups.groupBy("component_id").agg(F.count("*").alias("size")).where("size > 1")
    copies = groups.join(shared, "component_id").join(rows.select("doc_id", F.col("row.doc_id").alias("id")), "doc_id")
    order = F.struct(F.col("id").isNull(), "id", "doc_id")
    first = copies.groupBy("component_id").agg(F.min(order)["doc_id"].alias("first"))
    return without(rows, copies.join(first, "component_id").where("doc_id <> first"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that hold a passage of the benchmark word for word."""
    rows = keyed(docs)
    return without(rows, contamination.contamination(rows, read_table(spark, folder, "benchmark")).where("n_hit > 0"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of every piece of personal data in its place."""
    masked = privacy.masked(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with an end id, and the text that they decode to."""
    return pieces.encode_texts(docs, pieces.default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
