"""Global numbering: bounded tasks and gap-free positions."""

from pyspark.sql import functions as F

from sevora.operators import ordering


def test_more_rows_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SORTED_ROWS", 100)
    rows = spark.range(3000).select((F.col("id") * 7 % 3000).alias("value"))
    numbered, total = ordering.with_global_ordinal(rows, ["value"])
    sizes = [r["count"] for r in numbered.groupBy(F.spark_partition_id()).count().collect()]
    assert total == 3000 and len(sizes) > 20 and max(sizes) < 300
    assert numbered.where("ordinal = value").count() == 3000


def test_numbering_of_no_rows(spark):
    numbered, total = ordering.with_global_ordinal(spark.range(0), ["id"])
    assert total == 0 and numbered.count() == 0
