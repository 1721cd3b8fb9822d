"""Nearest neighbours of vectors through vantage-point trees, one tree for each shard.

A tree splits its vectors by their distance to a vantage point, half by half.  By
the triangle inequality, a half whose distances to that point differ from the
query's by more than the best distance so far holds no nearer vector.  ``factor``
relaxes the test: 1 searches exactly, and a larger factor leaves out halves that
may still hold a near one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.stages import python_ready, read_table

#: Vectors of a leaf, and queries that walk a tree together.
LEAF, TOGETHER = 64, 1000
NO_ID = np.iinfo(np.int64).max


class VantageTree:
    """The vectors of one shard, searched by many queries at once.

    Of equal vectors only the ``copies`` smallest ids are kept, as others can't be among
    the nearest ``copies - 1`` of a query that is one of them.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        first = np.flatnonzero(new)
        nth = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
        kept = np.random.default_rng(0).permutation(np.flatnonzero(nth < copies))
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.nodes: list[tuple] = []
        self.root = self._grow(0, len(kept))
        self.squares = np.einsum("ij,ij->i", self.vectors, self.vectors)

    def _grow(self, low: int, high: int) -> int:
        """Add the node of the vectors from ``low`` to ``high``; return its number."""
        number = len(self.nodes)
        self.nodes.append((low, high, None, ()))
        if high - low > LEAF:
            point = self.vectors[low].copy()
            far = distances(self.vectors[low:high], point)
            half = (high - low) // 2
            order = np.argpartition(far, half)
            self.ids[low:high], self.vectors[low:high] = self.ids[low:high][order], self.vectors[low:high][order]
            far = far[order]
            halves = [(far[part].min(), far[part].max(), self._grow(low + a, low + b))
                      for part, a, b in ((slice(half), 0, half), (slice(half, None), half, high - low))]
            self.nodes[number] = (low, high, point, halves)
        return number

    def nearest(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest of every query, without its own id; ``NO_ID`` fills up."""
        best = np.full((len(ids), k), np.inf), np.full((len(ids), k), NO_ID)
        squares = np.einsum("ij,ij->i", queries, queries)
        home = np.zeros(len(ids), np.int64)

        def scan(number: int, rows: np.ndarray) -> None:
            low, high = self.nodes[number][:2]
            reach = best[0][rows, -1]
            size = squares[rows, None] + self.squares[low:high]
            rough = size - 2 * queries[rows] @ self.vectors[low:high].T
            # what rounding may have moved across the limit is measured exactly
            row, at = np.nonzero(~(rough > (reach ** 2)[:, None] + 1e-9 * size))
            other = self.ids[low:high][at] != ids[rows[row]]
            row, at = row[other], at[other] + low
            if not len(row):
                return
            some, back = np.unique(row, return_inverse=True)
            place = np.arange(len(row)) - np.searchsorted(row, some)[back]
            far = np.full((len(some), k + place.max() + 1), np.inf)
            who = np.full(far.shape, NO_ID)
            far[:, :k], who[:, :k] = best[0][rows[some]], best[1][rows[some]]
            far[back, k + place] = distances(self.vectors[at], queries[rows[row]])
            who[back, k + place] = self.ids[at]
            order = np.lexsort((who, far), axis=-1)[:, :k]
            best[0][rows[some]], best[1][rows[some]] = np.take_along_axis(far, order, 1), np.take_along_axis(who, order, 1)

        def walk(number: int, rows: np.ndarray, first: bool) -> None:
            _, _, point, halves = self.nodes[number]
            if not halves:
                rows = rows if first else rows[home[rows] != number]
                home[rows] = number if first else home[rows]
                return scan(number, rows)
            far = distances(queries[rows], point)
            if first:  # each query goes to the half that it lies in
                inner = far <= halves[0][1]
                parts = [(halves[0][2], rows[inner]), (halves[1][2], rows[~inner])]
            else:
                parts = [(child, rows[~(factor * np.maximum(low - far, far - high) > best[0][rows, -1] + 1e-9 * far)])
                         for low, high, child in halves]
            for child, part in parts:
                if len(part):
                    walk(child, part, first)

        every = np.arange(len(ids))
        walk(self.root, every, True)
        walk(self.root, every, False)
        return best


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that isn't null, empty or zero and holds finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) \
        .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, factor: float = 1.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` to every one of ``queries``.

    Both have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean distance; ties go
    to the smaller id, and a row with the query's own id is no neighbour.  Vectors of
    different lengths are never compared, and rows that ``usable`` leaves out take no part.

    Vectors are dealt to shards at random.  The number of shards grows with the square
    root of the table, as every query visits each shard: so neither the vectors that a
    task holds nor the copies of queries grow in proportion.  Queries pass in batches.
    """
    spark = vectors.sparkSession
    python_ready(spark)
    vectors = usable(vectors)
    shards = max(1, ceil(sqrt(vectors.count() / 100)))
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.size("embedding").alias("width"),
                           F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.size("embedding").alias("width"),
                                   F.lit(True).alias("asks"), "vec_id", "embedding")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, tree, built = [], None, None
        for width, asks, ids, rows in runs(batches):
            if not asks:
                if built != width:
                    kept, built = [], width
                kept.append((ids, rows))
                tree = None
            elif built == width:
                if tree is None:
                    tree, kept = VantageTree(*map(np.concatenate, zip(*kept)), k + 1), []
                for at in range(0, len(ids), TOGETHER):
                    far, who = tree.nearest(ids[at:at + TOGETHER], rows[at:at + TOGETHER], k, factor)
                    real = who != NO_ID
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.repeat(ids[at:at + TOGETHER], real.sum(axis=1))), pa.array(who[real]), pa.array(far[real])],
                        ["query_id", "vec_id", "score"])

    found = dealt.union(asked).repartitionById(shards, "shard").sortWithinPartitions("width", "asks") \
        .select("width", "asks", "vec_id", "embedding").mapInArrow(run, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Cut sorted batches wherever the width changes or queries begin."""
    for batch in batches:
        width, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((width[1:] != width[:-1]) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(width)]):
            if b > a:
                rows = batch.column(3).slice(a, b - a).flatten().to_numpy(zero_copy_only=False)
                yield int(width[a]), bool(asks[a]), batch.column(2).to_numpy()[a:b], rows.reshape(b - a, -1)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
