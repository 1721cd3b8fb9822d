"""Repeated passages: fixed blocks of words as anchors, extended to whole repeated windows.

Every text is cut into non-overlapping blocks, and every rolling window of a
block's length is looked up among them.  A passage of at least twice that length
holds a whole block wherever it stands, so each repeat is hit.  Hits are extended
to the full windows around them, which are matched word for word by their hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.filters import hash_filter, passes, slot_rows
from sevora.llm.stages import SPACES, Words, mixed, python_ready, read_table, window_hashes, window_owner

WINDOW = 50


def over_texts(docs: DataFrame, schema: str, body: Callable[[np.ndarray, Words, np.ndarray], pa.RecordBatch]) -> DataFrame:
    """Run ``body`` on ids, words and word hashes of batches of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                words = Words(batch.column(1), SPACES)
                yield body(batch.column(0).to_numpy(zero_copy_only=False), words, words.hashes())

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def repeated_blocks(docs: DataFrame, size: int) -> DataFrame:
    """Hashes of blocks (``hash``) whose words also stand in another text."""
    def index(ids: np.ndarray, words: Words, hashes: np.ndarray) -> pa.RecordBatch:
        rolling = window_hashes(hashes, size)
        return slot_rows(rolling[window_owner(words.starts, size, len(rolling)) & aligned(words, len(rolling), size)])

    known = docs.sparkSession.sparkContext.broadcast(hash_filter(over_texts(docs, "slice int, bits binary", index)))

    def probe(ids: np.ndarray, words: Words, hashes: np.ndarray) -> pa.RecordBatch:
        rolling = window_hashes(hashes, size)
        at = np.flatnonzero(window_owner(words.starts, size, len(rolling)))
        at = at[passes(known.value, rolling[at])]
        owner = np.repeat(ids, words.counts)[at]
        found, first, back = np.unique(rolling[at], return_index=True, return_inverse=True)
        low, high, block = owner[first], owner[first], np.zeros(len(found), bool)
        np.minimum.at(low, back, owner)
        np.maximum.at(high, back, owner)
        block[back[aligned(words, len(rolling), size)[at]]] = True
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(low), pa.array(high), pa.array(block)],
                                          ["hash", "low", "high", "block"])

    hits = over_texts(docs, "hash long, low long, high long, block boolean", probe)
    return hits.groupBy("hash").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("block").alias("block")) \
        .where("block and low < high").select("hash")


def aligned(words: Words, n: int, size: int) -> np.ndarray:
    """Positions at which a block of a text starts."""
    place = np.arange(words.starts[-1]) - np.repeat(words.starts[:-1], words.counts)
    return (place % size == 0)[:n]


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``starts`` of the windows that also stand in a text with a smaller id.

    A window that a text holds many times, as in a line repeated to its end, is
    given by one of its places.
    """
    size = (window + 1) // 2
    spark = docs.sparkSession
    python_ready(spark)
    anchors = repeated_blocks(docs, size).mapInArrow(
        lambda batches: (slot_rows(b.column(0).to_numpy().view(np.uint64)) for b in batches), "slice int, bits binary")
    known = spark.sparkContext.broadcast(hash_filter(anchors))

    def extend(ids: np.ndarray, words: Words, hashes: np.ndarray) -> pa.RecordBatch:
        rolling = window_hashes(hashes, size)
        hits = np.zeros(len(rolling) + 1, np.int64)
        np.cumsum(passes(known.value, rolling), out=hits[1:])
        n = max(0, len(hashes) - window + 1)
        # a window holds the anchors that start in its first places
        near = hits[np.arange(n) + window - size + 1] > hits[:n]
        at = np.flatnonzero(near & window_owner(words.starts, window, n))
        found, text = window_hashes(hashes, window), np.repeat(np.arange(len(ids), dtype=np.uint64), words.counts)
        at = at[np.unique(mixed(found[at] ^ mixed(text[at])), return_index=True)[1]]
        place = at - np.repeat(words.starts[:-1], words.counts)[at]
        return pa.RecordBatch.from_arrays([
            pa.array(found[at].view(np.int64)), pa.array(np.repeat(ids, words.counts)[at]),
            pa.array(place.astype(np.int32))], ["hash", "doc_id", "start"])

    windows = over_texts(docs, "hash long, doc_id long, start int", extend)
    owned = windows.withColumn("owner", F.min("doc_id").over(Window.partitionBy("hash")))
    return owned.where("owner < doc_id").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of every text, joined by one space.

    Each word goes that lies in a window which also stands in a text with a smaller
    id.  Windows are judged on the input.  A null text has no words.
    """
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(1), SPACES)
            gone = np.zeros(len(words.flat) + 1, np.int64)
            starts = batch.column(2)
            sizes = starts.value_lengths().fill_null(0).to_numpy()
            hashes = words.hashes()
            for i in np.flatnonzero(sizes):
                begin, end = words.starts[i:i + 2]
                rolling = window_hashes(hashes[begin:end], window)
                first = begin + np.flatnonzero(np.isin(rolling, rolling[starts[int(i)].values.to_numpy()]))
                gone[first] += 1
                gone[first + window] -= 1
            kept = np.cumsum(gone)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[words.starts]
            left = pa.LargeListArray.from_arrays(pa.array(ends), words.flat.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(words.counts), pa.array(words.counts - np.diff(ends)),
                pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    found = repeated_windows(docs, window)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(found, "doc_id", "left") \
        .mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document keeps when passages of earlier documents go."""
    out = without_repeats(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
