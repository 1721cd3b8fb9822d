"""Collocations: phrases whose words stand together more often than apart.

Phrases are counted in two passes over hash partitions.  The first summarises a
partition with Misra-Gries counters, more of them than its mass divided by the
threshold, so every phrase that reaches the threshold keeps a counter.  The second
counts the phrases that have one exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.stages import Words, mixed, python_ready, read_table, spare_memory, written

MIN_COUNT, MAX_WORDS = 10, 3
BLANKS, BREAKS = b"\x20\x09", b".,;:!?\x0a\x0b\x0c\x0d"
#: Texts that are split at once, places whose phrases are packed together, and bytes of text whose phrases make a hash partition.
TEXTS, PLACES, PARTITION_BYTES = 1000, 400_000, 4_000_000

PACKS = "lang string, part int, phrases binary, counts binary, mass long"
#: A number for each byte, and the base of the running sums over them.
SCRAMBLED, BASE = mixed(np.arange(1, 257, dtype=np.uint64)), np.uint64(0x9E3779B97F4A7C15)


def packed_phrases(texts: pa.Array, lang: str, parts: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Distinct phrases of up to ``longest`` words with their counts, packed by hash partition."""
    words = Words(texts, BLANKS + BREAKS, fold_case=True, breaks=BREAKS)
    for at in range(0, len(words.flat), PLACES):
        flat, piece = words.flat.slice(at, PLACES + longest - 1), words.piece[at:at + PLACES + longest - 1]
        coded = flat.dictionary_encode()
        codes, terms = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        hashes = pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False)
        number, phrases, counts, marks = codes, [], [], []
        for size in range(1, longest + 1):
            start = np.arange(min(PLACES, len(flat) - size + 1))
            start = start[piece[start] == piece[start + size - 1]]
            # a phrase is the number of its first words and its last word
            key = codes[start] if size == 1 else number[start] * len(terms) + codes[start + size - 1]
            found, first, back, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            if size < longest:
                number = np.zeros(len(flat), np.int64)
                number[start] = back
            own = [codes[start[first] + k] for k in range(size)]
            mark = np.zeros(len(found), np.uint64)
            for code in own:
                mark = mixed(mark * np.uint64(0x9E3779B97F4A7C15) + hashes[code])
            phrases.append(pc.binary_join_element_wise(*[terms.take(pa.array(code)) for code in own], pa.scalar(" ", terms.type)))
            counts.append(count)
            marks.append((mark % np.uint64(parts)).astype(np.int32))
        part = np.concatenate(marks)
        order = np.argsort(part, kind="stable")
        text, count = pa.concat_arrays(phrases).take(pa.array(order)), np.concatenate(counts)[order]
        cuts = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        rows = [(int(part[order[a]]), pack(text.slice(a, b - a)), pa.compress(count[a:b].astype(np.uint32).tobytes(), "zstd", asbytes=True),
                 int(count[a:b].sum()))
                for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(rows)), pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
            pa.array([r[2] for r in rows], pa.binary()), pa.array([r[3] for r in rows], pa.int64())],
            ["lang", "part", "phrases", "counts", "mass"])


def pack(phrases: pa.Array) -> bytes:
    """Phrases as compressed lines behind their length; no word holds a line break."""
    lines = pc.binary_join(pa.LargeListArray.from_arrays(pa.array([0, len(phrases)], pa.int64()), phrases), pa.scalar("\n", phrases.type))[0].as_buffer()
    return len(lines).to_bytes(8) + pa.compress(lines, "zstd", asbytes=True)


def unpack(phrases: bytes, counts: bytes) -> tuple[pa.Array, np.ndarray]:
    """The phrases of a pack and how often each stands."""
    size = int.from_bytes(phrases[:8])
    lines = pa.decompress(phrases[8:], size, "zstd")
    text = pa.LargeStringArray.from_buffers(1, pa.py_buffer(np.array([0, size], np.int64)), lines)
    split = pc.split_pattern(text, "\n").flatten()
    return split, np.frombuffer(pa.decompress(counts, 4 * len(split), "zstd", asbytes=True), np.uint32).astype(np.int64)


def line_hashes(phrases: pa.Array) -> np.ndarray:
    """A hash of every phrase, from running sums over all their bytes."""
    bounds = np.frombuffer(phrases.buffers()[1], np.int64 if pa.types.is_large_string(phrases.type) else np.int32)
    bounds = bounds[phrases.offset:phrases.offset + len(phrases) + 1]
    data = np.frombuffer(phrases.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    powers = np.full(len(data) + 1, BASE)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(SCRAMBLED[data] * powers[:-1], out=sums[1:])
    ends = bounds - bounds[0]
    # dividing by the power of its start makes equal phrases equal wherever they stand
    back = np.full(len(data) + 1, np.uint64(pow(int(BASE), -1, 1 << 64)))
    back[0] = 1
    return mixed((sums[ends[1:]] - sums[ends[:-1]]) * np.cumprod(back)[ends[:-1]])


class Summary:
    """Misra-Gries counters of hashed phrases; summaries merge by adding their counters.

    A phrase loses at most ``mass / (capacity + 1)`` of its count.  Additions wait until
    there are as many as counters.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        if sum(len(k) for k, _ in self.waiting) > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Merge what waits, then lower all counters until no more than the capacity are left."""
        keys, counts = map(np.concatenate, zip((self.keys, self.counts), *self.waiting))
        self.waiting = []
        self.keys, back = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(back, counts, len(self.keys)).astype(np.int64)
        if len(self.keys) > self.capacity:
            place = len(self.keys) - self.capacity - 1
            self.counts -= np.partition(self.counts, place)[place]
            left = self.counts > 0
            self.keys, self.counts = self.keys[left], self.counts[left]


def count_packs(packs: list[tuple[bytes, bytes]], mass: int, least: int) -> tuple[pa.Table, int]:
    """Phrases of one hash partition that stand ``least`` times or more, and its number of words.

    The first pass finds the phrases that may; the second counts those exactly.
    """
    summary, hashes = Summary(mass // least + 1), []
    for phrases, counts in (unpack(*p) for p in packs):
        hashes.append(line_hashes(phrases))
        summary.add(hashes[-1], counts)
    summary.settle()
    found, words = [], 0
    for keys, (phrases, counts) in zip(hashes, (unpack(*p) for p in packs)):
        words += int(counts[~pc.match_substring(phrases, " ").to_numpy(zero_copy_only=False)].sum())
        stays = np.append(summary.keys, np.uint64(0))[np.searchsorted(summary.keys, keys)] == keys
        found.append(pa.table({"phrase": phrases.filter(pa.array(stays)), "n": counts[stays]}))
    exact = pa.concat_tables(found).group_by("phrase").aggregate([("n", "sum")])
    return exact.filter(pc.greater_equal(exact["n_sum"], least)), words


def frequent_phrases(docs: DataFrame, least: int = MIN_COUNT, longest: int = MAX_WORDS) -> DataFrame:
    """``lang, phrase, a`` of every phrase of up to ``longest`` words that stands ``least`` times or more.

    One more row for each language, without a phrase, gives the number of all its words.
    Phrases stay within pieces of text between punctuation marks and line breaks.  Texts
    without a language count as ``und``.
    """
    spark = docs.sparkSession
    python_ready(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PARTITION_BYTES

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique().to_pylist():
                own = batch.column(1).filter(pc.equal(langs, lang))
                for at in range(0, len(own), TEXTS):
                    yield from packed_phrases(own.slice(at, TEXTS), lang, parts, longest)
                    spare_memory()

    def count(table: pa.Table) -> pa.Table:
        packs = list(zip(table.column("phrases").to_pylist(), table.column("counts").to_pylist()))
        exact, words = count_packs(packs, sum(table.column("mass").to_pylist()), least)
        spare_memory()
        return pa.table({"lang": pa.array([table.column("lang")[0].as_py()] * (len(exact) + 1), pa.string()),
                         "phrase": pa.array([None, *exact["phrase"].to_pylist()], pa.string()),
                         "a": pa.array([words, *exact["n_sum"].to_pylist()], pa.int64())})

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.col("text").cast("string"))
    return texts.mapInArrow(summarise, PACKS).groupBy("lang", "part").applyInArrow(count, "lang string, phrase string, a long")


def collocations(docs: DataFrame, top: int = 2000, least: int = MIN_COUNT, longest: int = MAX_WORDS) -> DataFrame:
    """The ``top`` phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase is cut into a first part and a rest where the two belong together least:
    ``score`` is the smallest ``1000000 * a * a / (l * r)``, rounded down, over all cuts,
    with the counts ``a`` of the phrase, ``l`` of the first part and ``r`` of the rest.
    Phrases that stand at least half of the time inside one longer phrase are left out.
    ``n`` is the number of words of the language.  A null text has no words.
    """
    counted = written(frequent_phrases(docs, least, longest), "frequent-phrases")
    frequent = counted.where("phrase is not null")
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    found = frequent.withColumn("words", words).where(F.size("words") > 1)
    cut = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    first, rest = (frequent.select("lang", F.col("phrase").alias(name), F.col("a").alias(count)) for name, count in (("first", "l"), ("rest", "r")))
    wide = "cast({} as decimal(15,0))".format  # products may pass 64 bits
    score = F.expr(f"(1000000 * {wide('a')} * {wide('a')}) div ({wide('l')} * {wide('r')})")
    scored = cut.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).groupBy("lang", "phrase", "a") \
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = found.where(F.size("words") > 2).select(
        "lang", F.col("a").alias("longer"), "words", F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")) \
        .select("lang", "longer", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start")) \
        .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("longer").alias("longer"))
    alone = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = counted.where("phrase is null").groupBy("lang").agg(F.sum("a").alias("n"))
    return alone.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang") \
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(read_table(spark, folder, "documents"))
