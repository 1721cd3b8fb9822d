"""Order-based operators: global numbering, first appearance and in-group ranks.

A window with no ``partitionBy`` sorts everything in one task, and a window
partitioned by a skewed key (one site can hold a large share of incidents)
sorts that key's rows in one task.  Both are avoided here.  Rows are range
partitioned on the ordering key (which splits a hot group across partitions),
sorted within partitions, numbered locally, and checkpointed so the numbering is
fixed.  The per-partition row counts (one small row per partition) give each
partition's offset, which is broadcast back.  In-group ranks then follow from
the global number minus the group's first number.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sevora.functions.codes import round_half_even
from sevora.session import checkpoint_dir


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


#: Rows that one task sorts, about, however large the input; and rows that are worth a task of their own.
SORTED_ROWS, FEW_ROWS = 1_000_000, 50_000


def sorted_parts(df: DataFrame) -> int:
    """Number of partitions in which a task has about ``SORTED_ROWS`` rows of ``df`` at most."""
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    return max(-(-rows // SORTED_ROWS), min(cores, -(-rows // FEW_ROWS)), 1)


def with_global_ordinal(df: DataFrame, order: list[Column | str], name: str = "ordinal",
                        partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add a 0-based position in ``order``; return the frame and its row count.

    Rows equal on every order column get consecutive but otherwise arbitrary
    numbers; callers that need ties resolved include a unique column.
    """
    # the range sampler and the partitioning pass both read the input: keep it
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    ranged = (source.repartitionByRange(partitions or sorted_parts(source), *order)
                .sortWithinPartitions(*order)
                .withColumn("_part", pid)
                .withColumn("_local", local))
    ranged = reliable_checkpoint(ranged)
    source.unpersist()
    counts = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, cnt in counts:
        offsets.append((part, total))
        total += cnt
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_part int, _offset bigint")
    out = (ranged.join(F.broadcast(offset_df), "_part")
                 .withColumn(name, F.col("_offset") + F.col("_local"))
                 .drop("_part", "_local", "_offset"))
    return out, total


def first_appearance(log: DataFrame) -> DataFrame:
    """Per id: its smallest log line number and number of log rows."""
    return log.groupBy("id").agg(F.min("seq").alias("first_seq"),
                                 F.count(F.lit(1)).alias("lines"))


def appearance_order(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """``log_order = k / N``: k is the id's 0-based place by first appearance.

    N counts the distinct ids of the log given.  Not ``percent_rank``, which
    divides by N - 1.
    """
    firsts = first_appearance(log).select("id", "first_seq")
    numbered, total = with_global_ordinal(firsts, ["first_seq", "id"], "k", partitions)
    return numbered.select("id", "first_seq",
                           (F.col("k").cast("double") / F.lit(float(max(total, 1))))
                           .alias("log_order"))


def rank_within_groups(df: DataFrame, group: list[str], order: list[str],
                       distinct_order: bool = False, partitions: int | None = None,
                       unique: list[str] | None = None) -> DataFrame:
    """Add ``_rank`` (1-based, ties averaged) and ``_group_size`` within each group.

    Set ``distinct_order`` when order values never repeat within a group; this
    skips the aggregation that averages the ranks of ties.
    """
    keys = group + order + (unique or [])
    numbered, _ = with_global_ordinal(df, keys, "_ord", partitions)
    stats = numbered.groupBy(*group).agg(F.min("_ord").alias("_start"),
                                         F.count(F.lit(1)).alias("_group_size"))
    # read from its checkpoint, the small side lets adaptive execution split a hot group
    out = numbered.join(reliable_checkpoint(stats), group)
    if distinct_order:
        rank = (F.col("_ord") - F.col("_start") + 1).cast("double")
        return out.withColumn("_rank", rank).drop("_ord", "_start")
    ties = numbered.groupBy(*(group + order)).agg(F.min("_ord").alias("_tie_start"),
                                                  F.count(F.lit(1)).alias("_ties"))
    rank = (F.col("_tie_start") - F.col("_start") + 1).cast("double") \
        + (F.col("_ties") - 1).cast("double") / 2.0
    return (out.join(ties, group + order).withColumn("_rank", rank)
               .drop("_ord", "_start", "_tie_start", "_ties"))


def location_order_ranks(survivors: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rank each incident within its location by log order; all its columns stay.

    ``survivors`` has ``id, location_id, log_order``.  ``log_order`` is unique
    per id by construction, so there are no ties to average.  Rows are written once on
    the way, so whatever made them runs once.
    """
    ranked = rank_within_groups(survivors, ["location_id"], ["log_order"], distinct_order=True,
                                partitions=partitions, unique=["id"])
    count = F.col("_group_size")
    return ranked.withColumns({
        "location_count": count,
        "loc_rank_ascend": F.col("_rank"),
        "loc_rank_descend": count.cast("double") + 1.0 - F.col("_rank"),
        "loc_rank_relative": round_half_even(F.col("_rank") / count.cast("double"), 2),
    }).drop("_group_size", "_rank")


def row_ordinal(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """0-based position of each row: labelled rows first, each group by log order."""
    keyed = rows.select("id", (F.col("fault_severity") == -1).alias("_unlabelled"), "log_order")
    numbered, _ = with_global_ordinal(keyed, ["_unlabelled", "log_order", "id"],
                                      "row_ordinal", partitions)
    return numbered.select("id", "row_ordinal")
