"""A wide Parquet table with one 0/1 column for every level of a code, such as a site.

A row is 1 in one of these columns at most, so a table that held every cell would grow
with the square of its input.  Here the levels are split into blocks and a file holds
only the columns of its own block.  The table's ``_common_metadata`` names all columns in
order, with 0 as the default of those that a file leaves out.  Spark reads that file
first, so ``spark.read.parquet`` returns the whole table.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Levels whose columns stand in the same files, and blocks that are written side by side.
LEVELS_A_BLOCK, AT_ONCE = 200, 8
#: Rows of a file, so that several tasks write the block of a site with many rows.
ROWS_A_FILE = 50_000
#: Metadata by which Spark fills in a column that a file lacks.
ZERO = {"CURRENT_DEFAULT": "0", "EXISTS_DEFAULT": "0"}


def write_wide_table(rows: DataFrame, code: str, levels: dict[str, int], before: list[str], after: list[str], path: str) -> int:
    """Write ``rows`` to ``path`` (overwrite) and return the number of columns.

    The columns are ``before``, one for each of ``levels`` (name to value of ``code``), and ``after``.
    """
    spark = rows.sparkSession
    names = list(levels)
    blocks = [names[i:i + LEVELS_A_BLOCK] for i in range(0, len(names), LEVELS_A_BLOCK)]
    found = spark.createDataFrame([(levels[n], k, i) for k, block in enumerate(blocks) for i, n in enumerate(block)],
                                  f"`{code}` int, _block int, _place int")
    parts = f"{path.rstrip('/')}.parts-{uuid.uuid4().hex}"
    rows = rows.select(*before, *after)
    fields = {f.name: f for f in rows.schema}
    # rebalancing splits the block of a site with many rows over several tasks
    (rows.join(found, code, "left").withColumn("_block", F.coalesce("_block", F.lit(-1))).hint("rebalance", "_block")
        .write.option("maxRecordsPerFile", ROWS_A_FILE).partitionBy("_block").parquet(f"{parts}/rows"))
    split = spark.read.schema(StructType([*rows.schema, StructField("_place", IntegerType()), StructField("_block", IntegerType())])) \
        .parquet(f"{parts}/rows")

    def write(k: int) -> None:
        # by its place in the block, so that Spark compiles the same expressions once for all blocks
        own = [f"CAST(_place = {i} AS INT) AS `{n}`" for i, n in enumerate(blocks[k] if k >= 0 else [])]
        quoted = lambda columns: [f"`{c}`" for c in columns]
        split.where(f"_block = {k}").selectExpr(*quoted(before), *own, *quoted(after)).write.parquet(f"{parts}/block{k}")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(write, range(-1, len(blocks))))
    every = StructType([*[fields[c] for c in before], *[StructField(n, IntegerType(), True, ZERO) for n in names], *[fields[c] for c in after]])
    spark.createDataFrame([], every).limit(0).write.parquet(f"{parts}/columns")
    _gather(rows.limit(0), parts, [f"block{k}" for k in range(-1, len(blocks))], path)
    return len(every)


def _gather(empty: DataFrame, parts: str, folders: list[str], path: str) -> None:
    """Replace ``path`` by the files of all blocks and the list of columns; Spark's success marker comes last."""
    spark = empty.sparkSession
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = at(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = lambda folder: [s.getPath() for s in files.listStatus(at(f"{parts}/{folder}")) if s.getPath().getName().startswith("part-")]
    empty.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    moves = [(source, source.getName()) for folder in folders for source in written(folder)]
    moves += [(written("columns")[0], "_common_metadata"), (at(f"{parts}/columns/_SUCCESS"), "_SUCCESS")]
    for source, name in moves:
        if not files.rename(source, at(f"{path}/{name}")):
            raise OSError(f"could not move {source} to {path}/{name}")
    files.delete(at(parts), True)
