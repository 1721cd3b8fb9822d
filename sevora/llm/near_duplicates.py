"""Near-duplicate documents by MinHash bands, Bayesian pruning and exact confirmation.

Documents whose signatures agree in a whole band are candidates.  Candidates are
compared over further batches of their signatures and dropped as soon as the
posterior chance of a similarity at or above the threshold falls below a chosen
miss probability; the others are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.filters import bits_for, hash_filter, passes, slot_rows
from sevora.llm.stages import SPACES, Words, connected, mixed, python_ready, read_table, window_hashes, written

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: With these bands a pair at the threshold is a candidate with probability 0.9999.
BANDS, ROWS = 40, 7
#: Signature values that are compared at once, and the chance at which a pair may be dropped wrongly.
BATCH, MISS = 40, 1e-4
#: Documents of a group that one task compares with each other; larger groups are dealt in blocks.
BLOCK = 512

HASHES = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
FACTORS, SHIFTS = (HASHES >> np.uint64(32)).astype(np.uint32) | np.uint32(1), HASHES.astype(np.uint32)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a text of fewer words is one shingle."""
    words = Words(texts, SPACES, fold_case=True)
    hashes = words.hashes()
    return [np.unique(window_hashes(hashes[a:b], min(width, b - a))) if b > a else np.zeros(0, np.uint64)
            for a, b in zip(words.starts.tolist(), words.starts[1:].tolist())]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, a row for each."""
    out = np.empty((len(sets), len(HASHES)), np.uint32)
    sizes = np.cumsum([len(s) for s in sets])
    at = 0
    while at < len(sets):  # runs of sets that fit the processor's cache
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + 50_000)))
        values = np.concatenate(sets[at:end]).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[at:end]])[:-1]])
        for k, (factor, shift) in enumerate(zip(FACTORS, SHIFTS)):
            out[at:end, k] = np.minimum.reduceat(values * factor + shift, starts)
        at = end
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    rows = signature.reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    total = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(ROWS):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return total


def least_matches(threshold: float) -> list[int]:
    """Matches that a pair needs after each batch to stay.

    With a uniform prior, the chance that the similarity is at least ``t`` after
    ``m`` matches of ``k`` is that of at most ``m`` successes in ``k + 1`` trials of ``t``.
    """
    needed = []
    for k in range(BATCH, len(HASHES) + 1, BATCH):
        total, m = 0.0, -1
        while total < MISS:
            m += 1
            total += comb(k + 1, m) * threshold ** m * (1 - threshold) ** (k + 1 - m)
        needed.append(m)
    return needed


def sketched(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set digest and band keys of every text, written once."""
    python_ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                sets = shingle_sets(batch.column(1), width)
                some = [i for i, s in enumerate(sets) if len(s)]
                keys: list = [None] * len(sets)
                digests: list = [None] * len(sets)
                if some:
                    bands = band_keys(signatures([sets[i] for i in some])).view(np.int64)
                    for i, row in zip(some, bands):
                        keys[i] = row
                        digests[i] = b"".join(int(part.sum(dtype=np.uint64)).to_bytes(8) for part in (
                            mixed(sets[i]), mixed(sets[i] ^ HASHES[0])))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>"), "sketches")


def links_within(ids: np.ndarray, sets: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links that join the documents of one candidate group as all links of the group would.

    Pairs that earlier links already join are skipped.
    """
    signature = signatures(sets)
    bands, needed = band_keys(signature), least_matches(threshold)
    roots, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        others = i + 1 + np.flatnonzero((bands[i + 1:] == bands[i]).any(axis=1))
        others = others[roots[others] != roots[i]]
        matches = np.zeros(len(others), np.int64)
        for k, least in enumerate(needed):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signature[others, part] == signature[i, part]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        for j in others.tolist():
            if roots[j] == roots[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if shared >= threshold * (len(sets[i]) + len(sets[j]) - shared) - 1e-9:
                links.append((int(ids[i]), int(ids[j])))
                roots[roots == roots[j]] = roots[i]
    return links


def candidate_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Texts of the documents of ``members``; a filter on ids keeps the other texts where they are.

    The filter passes through Spark's driver process, so it is as large as ``members`` needs.
    """
    python_ready(docs.sparkSession)
    size = bits_for(members.count())
    hashed = lambda ids: mixed(ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))
    bits = members.select("doc_id").distinct().mapInArrow(
        lambda batches: (slot_rows(hashed(b.column(0)), size) for b in batches), "slice int, bits binary")
    known = docs.sparkSession.sparkContext.broadcast(hash_filter(bits, size))

    def wanted(ids: pa.Array) -> pa.Array:
        return pa.array(passes(known.value, hashed(ids)))

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.where(F.arrow_udf(wanted, "boolean")("doc_id")).join(members, "doc_id")


def compared(docs: DataFrame, members: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` inside each group (``root``) of each task, from rows of ``doc_id``, ``root`` and ``task``."""
    def run(table: pa.Table) -> pa.Table:
        roots = table.column("root").to_numpy()
        order = np.lexsort((table.column("doc_id").to_numpy(), roots))
        roots, table = roots[order], table.take(pa.array(order))
        sets, ids = shingle_sets(table.column("text"), width), table.column("doc_id").to_numpy()
        cuts = np.flatnonzero(np.diff(roots)) + 1
        links = [link for a, b in zip([0, *cuts], [*cuts, len(ids)]) for link in links_within(ids[a:b], sets[a:b], threshold)]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return candidate_texts(docs, written(members, "candidate-members")).groupBy("task").applyInArrow(run, "a long, b long")


def confirmed_links(docs: DataFrame, groups: DataFrame, width: int, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that join the documents of each candidate group (``node``, ``root``) as all its links would.

    Small groups share tasks.  A group of more than ``BLOCK`` documents is cut into
    blocks by a hash of the id, and every block also gets the group's first document.
    Most documents of a large group are near copies of that one, and need no more
    comparison with each other; only the rest meets all blocks.
    """
    sizes = written(groups.groupBy("root").agg(F.count("*").alias("size")), "group-sizes")
    tasks = max(1, groups.count() // BLOCK)
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    deal = lambda parts: F.pmod(F.xxhash64("node"), parts).cast("int")
    first = F.col("node") == F.col("root")
    dealt = groups.join(sizes, "root").select("node", "root", blocks.alias("blocks")).withColumn(
        "own", F.explode(F.when(first, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(deal(F.col("blocks"))))))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("root"), F.lit(tasks))).otherwise(F.xxhash64("root", "own"))
    links = written(compared(docs, dealt.select(F.col("node").alias("doc_id"), "root", task.alias("task")), width, threshold), "links")
    large = sizes.where(F.col("size") > BLOCK)
    if large.isEmpty():
        return links

    joined = connected(links, "block-links").withColumnRenamed("root", "label")
    members = written(groups.join(large, "root").join(joined, "node", "left").select(
        "node", "root", (F.coalesce("label", "node") != F.col("root")).alias("rest")), "large-groups")
    parts = lambda rows: F.ceil(F.count_if(rows) / BLOCK).cast("int")
    counts = written(members.groupBy("root").agg(parts(F.col("rest")).alias("rests"), parts(~F.col("rest")).alias("mains"))
                     .where("rests > 0"), "large-group-sizes")
    # blocks of the rest are numbered first; they meet each other and all blocks behind them
    own = F.when(F.col("rest"), deal(F.col("rests"))).otherwise(F.col("rests") + deal(F.col("mains")))
    last = F.col("rests") + F.when(F.col("rest"), F.col("mains")).otherwise(0) - 1
    pairs = members.join(counts, "root").select("node", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), last)).alias("other"))
    task = F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other"))
    return links.union(compared(docs, pairs.select(F.col("node").alias("doc_id"), "root", task.alias("task")), width, threshold))


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A component is what links of at least ``threshold`` similarity join, named by its
    smallest id.  Documents with equal shingle sets are compared once, through the
    smallest id.  A text without words is linked with nothing.
    """
    sketches = sketched(docs, width)
    firsts = written(sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first")), "first-copies")
    copies = written(sketches.select("doc_id", "n_shingles", "digest").join(firsts, "digest", "left")
                     .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "copies")
    keys = sketches.join(firsts.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("key"))
    hubs = written(keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
                   .where("hub < last").drop("last"), "band-hubs")
    shared = keys.join(hubs, "key").select("doc_id", "hub").distinct()
    # a document joins all its hubs, so each hub may point to the smallest of them instead
    low = shared.withColumn("low", F.min("hub").over(Window.partitionBy("doc_id")))
    candidates = low.select(F.col("hub").alias("a"), F.col("low").alias("b")) \
        .union(low.select("doc_id", "low")).where("a <> b").distinct()
    links = confirmed_links(docs, connected(candidates, "candidates"), width, threshold)
    found = connected(links, "links")
    return copies.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first").alias("component_id"))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, on shingles of four words."""
    found = near_duplicates(read_table(spark, folder, "documents"), width=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
