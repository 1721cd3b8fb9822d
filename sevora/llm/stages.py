"""Shared steps of the corpus operators: reading tables, written stages, numpy word arrays."""

from __future__ import annotations

import ctypes
import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.session import checkpoint_dir, ship_package

#: Bytes that separate words where a word is anything but ASCII white space.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that separate words where a word is ASCII letters and digits and all other characters.
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


#: Parquet settings for rows of several megabytes: sizes are looked at after every row, not first after 100,
#: and a row group, which readers and writers hold in memory as a whole, ends after 16 MB.
LARGE_ROWS = {"parquet.block.size": 16 << 20, "parquet.block.size.row.check.min": 1, "parquet.block.size.row.check.max": 1,
              "parquet.page.size.row.check.min": 1}


def written(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` once into the shared checkpoint folder and read it back.

    Later steps then start from files that every executor sees, so a lost
    executor costs no earlier work and plans stay short.  ``large_rows`` keeps memory
    bounded where a row takes megabytes.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.options(**(LARGE_ROWS if large_rows else {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def python_ready(spark: SparkSession) -> None:
    """Let Python workers import this package."""
    ship_package(spark)


def spare_memory() -> None:
    """Give back what Arrow and the C library hold for later use: Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def connected(edges: DataFrame, name: str) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (columns ``a``, ``b``).

    Returns ``node``, ``root`` for every node that has an edge.  Every round each
    node takes the smallest label among itself and its neighbours, then jumps to
    the label of its label; rounds stop when no label changes.
    """
    both = written(edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
                   .where("a <> b").distinct(), f"{name}-edges")
    labels = written(both.groupBy(F.col("a").alias("node"))
                     .agg(F.least(F.min("b"), F.first("a")).alias("root")), f"{name}-labels")
    while True:
        near = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = labels.join(near, "node").select(
            "node", "root", F.least("root", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("root").alias("next"))
        step = written(lower.join(jump, "low", "left").select(
            "node", F.least("low", F.coalesce("next", "low")).alias("root"),
            (F.least("low", F.coalesce("next", "low")) != F.col("root")).alias("moved")),
            f"{name}-labels")
        labels = step.select("node", "root")
        if step.where("moved").isEmpty():
            return labels


class Words:
    """The words of a batch of texts as one flat Arrow array.

    ``flat`` holds all words in order, ``starts`` (one longer than the batch) the
    index of each text's first word.  A null text has no words.  ``piece`` numbers the
    pieces that ``breaks``, a part of the separators, and the ends of texts cut.
    """

    def __init__(self, texts: pa.Array, separators: bytes, fold_case: bool = False, breaks: bytes = b""):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = (np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
                if texts.buffers()[2] is not None else np.zeros(0, np.uint8))
        bounds = bounds - bounds[0]
        table = np.ones(256, bool)
        table[list(separators)] = False
        if fold_case:
            lower = np.arange(256, dtype=np.uint8)
            lower[65:91] += 32
            data = lower[data]
        inside = table[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = bounds[:-1][bounds[:-1] < len(data)]
        first[cuts] = inside[cuts]  # a text's first word starts anew
        begins = np.flatnonzero(first)
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        offsets = np.zeros(len(begins) + 1, np.int64)
        np.cumsum(np.flatnonzero(last) - begins + 1, out=offsets[1:])
        self.flat = pa.LargeStringArray.from_buffers(
            len(begins), pa.py_buffer(offsets), pa.py_buffer(data[inside]))
        self.starts = np.searchsorted(begins, bounds)
        self.counts = np.diff(self.starts)
        if breaks:
            ends = np.zeros(256, bool)
            ends[list(breaks)] = True
            self.piece = np.searchsorted(np.flatnonzero(ends[data]), begins) + np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, the same in every process."""
        coded = self.flat.dictionary_encode()
        distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) \
            if len(coded.dictionary) else np.zeros(0, np.uint64)
        return distinct[coded.indices.to_numpy()]


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words that start at each position (none near the end)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for j in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[j:j + n]
    return mixed(total)


def window_owner(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """For ``n`` window positions, true where the whole window lies in one text."""
    inside = np.zeros(n + 1, np.int64)
    size = np.diff(starts)
    long = size >= width
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[1:][long] - width + 1, -1)
    return np.cumsum(inside)[:n] > 0
