"""Benchmark passages in training texts, found through a positional inverted index.

The texts are indexed once, in segments: a segment holds, for every term of its
texts, the places where it stands.  A test phrase is looked up from its rarest
term: the places of that term, shifted by its offset in the phrase, are
intersected with the shifted places of the next rarest term, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.stages import PUNCTUATION, Words, python_ready, read_table, written

WINDOW = 10
#: A word may stand this many places from where the phrase has it in a proximity match.
SLOP = 1
#: Words of a segment; a longer text is a segment of its own.
SEGMENT_WORDS = 400_000
#: Test phrases that are sent to the segments at once; more of them take more rounds.
PHRASES = 200_000
#: Places before every text of a segment, so that no phrase crosses two or starts before the first.
GAP = 2 * WINDOW

INDEX = """doc_ids array<long>, doc_keys array<long>, doc_starts array<int>, doc_words array<int>,
           terms array<string>, term_starts array<int>, places array<int>"""
MATCHES = "doc_key long, item_id long, exact boolean, start int, end int"


def segments(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``SEGMENT_WORDS`` words (six bytes each)."""
    size = np.cumsum(np.array([len(t.as_buffer()) if t.is_valid else 0 for t in texts], np.int64)) // (6 * SEGMENT_WORDS)
    cuts = np.flatnonzero(np.diff(size, prepend=-1, append=-1))
    yield from (slice(int(a), int(b)) for a, b in zip(cuts, cuts[1:]))


def index_texts(docs: DataFrame) -> DataFrame:
    """The inverted index of ``docs``, written to the shared folder; one row per segment.

    A null text has no words but keeps its row.  ``doc_keys`` number the texts, so
    those that repeat an id or have none are told apart.
    """
    python_ready(docs.sparkSession)
    lists = lambda values, kind: pa.array([values], pa.list_(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in segments(batch.column(1)):
                words = Words(batch.column(1)[part], PUNCTUATION, fold_case=True)
                gaps = GAP * np.arange(1, len(words.counts) + 1)
                starts = (words.starts[:-1] + gaps).astype(np.int32)
                place = (np.arange(len(words.flat)) + np.repeat(gaps, words.counts)).astype(np.int32)
                coded = words.flat.dictionary_encode()
                codes = coded.indices.to_numpy()
                order = np.argsort(codes, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))])
                ids = batch.column(0)[part]
                keys = np.arange(key, key := key + len(ids))
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), lists(keys, pa.int64()), lists(starts, pa.int32()),
                    lists(words.counts.astype(np.int32), pa.int32()), lists(coded.dictionary.to_pylist(), pa.string()),
                    lists(ends.astype(np.int32), pa.int32()), lists(place[order], pa.int32())],
                    ["doc_ids", "doc_keys", "doc_starts", "doc_words", "terms", "term_starts", "places"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return written(rows.mapInArrow(run, INDEX), "text-index", large_rows=True)


class Phrases:
    """Distinct test windows as rows of term numbers, and the items that hold them."""

    def __init__(self, ids: list[int | None], texts: list[str | None], width: int = WINDOW):
        self.ids = pa.array(ids, pa.int64())
        words = Words(pa.array(texts, pa.large_string()), PUNCTUATION, fold_case=True)
        coded = words.flat.dictionary_encode()
        self.terms, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        rows, sizes, owners = [], [], []
        for item, (a, b) in enumerate(zip(words.starts, words.starts[1:])):
            if b > a:
                size = min(width, b - a)
                own = np.full((b - a - size + 1, width), -1)
                own[:, :size] = np.lib.stride_tricks.sliding_window_view(codes[a:b], size)
                rows.append(own)
                sizes.append(np.full(len(own), size))
                owners.append(np.full(len(own), item))
        table = np.concatenate(rows) if rows else np.zeros((0, width), np.int64)
        self.rows, which = np.unique(table, axis=0, return_inverse=True)
        self.sizes = np.zeros(len(self.rows), np.int64)
        self.sizes[which.ravel()] = np.concatenate(sizes) if sizes else 0
        self.owners = pd.DataFrame({"phrase": which.ravel(), "item": np.concatenate(owners) if owners else []}) \
            .drop_duplicates()

    def find(self, terms: pa.Array, term_starts: np.ndarray, places: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases and the places where they start.

        With ``slop``, every word may stand up to that many places off.
        """
        at = pc.index_in(pa.array(self.terms, terms.type), terms).fill_null(-1).cast(pa.int64()).to_numpy(zero_copy_only=False)
        filled = self.rows >= 0
        local = np.where(filled, at[self.rows] if len(at) else -1, 0)
        known = np.flatnonzero((local >= 0).all(axis=1))
        local, filled = local[known], filled[known]
        count = np.where(filled, np.diff(term_starts)[local], np.iinfo(np.int64).max)
        rarest = np.argsort(count, axis=1, kind="stable")
        each = np.arange(len(known))
        first = local[each, rarest[:, 0]]
        n = count[each, rarest[:, 0]]
        phrase = np.repeat(each, n)
        begin = np.repeat(term_starts[first] - np.concatenate([[0], np.cumsum(n)])[:-1], n) + np.arange(n.sum())
        start = places[begin].astype(np.int64) - rarest[phrase, 0]
        if slop:
            shifts = np.arange(-slop, slop + 1)
            phrase, start = np.repeat(phrase, len(shifts)), (start[:, None] + shifts).ravel()
        # places are sorted within their term, so term and place together are sorted
        span = int(places.max(initial=0)) + 4 * GAP
        keys = np.repeat(np.arange(len(term_starts) - 1), np.diff(term_starts)) * span + places
        for k in range(self.rows.shape[1]):
            offset = rarest[phrase, k]
            wanted = local[phrase, offset] * span + start + offset
            near = np.searchsorted(keys, wanted - slop)
            hit = keys[np.minimum(near, len(keys) - 1)] if len(keys) else wanted
            ok = ~filled[phrase, offset] | (near < len(keys)) & (hit <= wanted + slop) & (hit >= local[phrase, offset] * span)
            phrase, start = phrase[ok], start[ok]
        return known[phrase], start


def search(index: DataFrame, items: DataFrame, width: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Places of ``items`` (``item_id``, ``text``) in the indexed texts.

    Every window of ``width`` words of an item is a phrase, and an item of fewer
    words is one phrase.  Returns ``doc_key``, ``item_id``, ``exact`` and the covered
    words ``start`` to ``end``: exact rows hold the phrases word for word, the others
    hold each word within ``slop`` places.  Items without an id are found too.  Items are sent to the index in rounds of
    ``PHRASES`` phrases at most, unless one item has more.
    """
    python_ready(index.sparkSession)
    found = None
    for phrases in rounds(items, width):
        def run(batches: Iterator[pa.RecordBatch], phrases: Phrases = phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    yield matches(phrases, *(batch.column(c)[i].values for c in range(6)), slop)

        part = index.select("doc_keys", "doc_starts", "doc_words", "terms", "term_starts", "places").mapInArrow(run, MATCHES)
        part = written_singly(part)  # so that the phrases of one round at a time are held
        found = part if found is None else found.union(part)
    return found if found is not None else index.sparkSession.createDataFrame([], MATCHES)


def written_singly(hits: DataFrame) -> DataFrame:
    """Write ``hits`` while each segment, a row of several megabytes, goes to Python by itself."""
    conf, rows = hits.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(rows)
    conf.set(rows, "1")
    try:
        return written(hits, "benchmark-hits")
    finally:
        conf.set(rows, before)


def rounds(items: DataFrame, width: int) -> Iterator[Phrases]:
    """Items in groups of bounded size, read one group at a time."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text) // 4
        if size > PHRASES:
            yield Phrases(ids, texts, width)
            ids, texts, size = [], [], 0
    if ids:
        yield Phrases(ids, texts, width)


def matches(phrases: Phrases, doc_keys: pa.Array, doc_starts: pa.Array, doc_words: pa.Array, terms: pa.Array,
            term_starts: pa.Array, places: pa.Array, slop: int) -> pa.RecordBatch:
    """Covered runs of words of one segment, a row for each text, item and run."""
    starts, counts = doc_starts.to_numpy(), doc_words.to_numpy()
    tables = []
    for exact, off in ((True, 0), (False, slop))[:1 + (slop > 0)]:
        phrase, start = phrases.find(terms, term_starts.to_numpy().astype(np.int64), places.to_numpy(), off)
        hits = pd.DataFrame({"phrase": phrase, "start": start, "end": start + phrases.sizes[phrase]})
        hits = hits.merge(phrases.owners, on="phrase").sort_values(["item", "start"])
        doc = np.searchsorted(starts, hits.start + off, side="right") - 1
        hits["doc"], reach = doc, hits.groupby(["item"]).end.cummax()
        new = (hits.item.diff() != 0) | (hits.doc.diff() != 0) | (hits.start > reach.shift(fill_value=-1))
        run = hits.groupby(new.cumsum().to_numpy()).agg(doc=("doc", "first"), item=("item", "first"),
                                                      start=("start", "min"), end=("end", "max"))
        tables.append(run.assign(exact=exact))
    run = pd.concat(tables)
    at = run.doc.to_numpy().astype(np.int64)
    return pa.RecordBatch.from_arrays([
        doc_keys.take(pa.array(at)), phrases.ids.take(pa.array(run.item.to_numpy().astype(np.int64))), pa.array(run.exact, pa.bool_()),
        pa.array(np.maximum(run.start.to_numpy() - starts[at], 0).astype(np.int32)),
        pa.array(np.minimum(run.end.to_numpy() - starts[at], counts[at]).astype(np.int32))],
        ["doc_key", "item_id", "exact", "start", "end"])


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words, hit words and items of every text.

    ``n_items`` and ``item_ids`` come from exact matches; ``n_near`` counts the items
    found word for word or in proximity.  Every row is told by itself, also those
    that repeat an id or have none.
    """
    index = index_texts(docs)
    found = search(index, items)
    exact = found.where("exact")
    runs = exact.groupBy("doc_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("runs"),
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    covered = F.aggregate("runs", F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")), lambda t, r: F.struct(
        (t["words"] + F.greatest(F.lit(0), r["end"] - F.greatest(r["start"], t["reach"]))).alias("words"),
        F.greatest(t["reach"], r["end"]).alias("reach")), lambda t: t["words"])
    hits = runs.select("doc_key", covered.cast("long").alias("n_hit"), "item_ids")
    near = found.groupBy("doc_key").agg(F.count_distinct("item_id").alias("n_near"))
    texts = index.select(F.inline(F.arrays_zip("doc_ids", "doc_keys", "doc_words"))).toDF("doc_id", "doc_key", "n_words")
    none = F.array().cast("array<string>")
    return texts.join(near.join(hits, "doc_key", "left"), "doc_key", "left").select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"), F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    told = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return told.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")
