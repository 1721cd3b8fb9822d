"""How the words of sources differ, within each language.

Every source is a column of counts over the vocabulary of its language.  The
vocabulary is reordered so that equal counts stand together, each column is kept
as runs of equal counts, and two columns are compared run by run: where the runs
of both overlap, their difference counts once for every term of the overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sevora.llm.stages import Words, python_ready, read_table, written

#: All bytes but ASCII letters and the bytes of other characters.
NO_LETTERS = bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Documents that a term needs in its language, what is added to each count, and the scale of shares.
LEAST_DOCS, ADDED, SCALE = 30, 5, 10**9
#: Counts that a task compares, and sources that it compares with all others.
ENTRIES, SOURCES = 100_000, 256
#: Sources whose counts order the vocabulary, largest first.
LEADING = 8


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: partial counts, several rows for a term."""
    python_ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column(2), NO_LETTERS, fold_case=True)
            groups = pa.table({"lang": batch.column(0), "source": batch.column(1), "row": np.arange(batch.num_rows)}) \
                .group_by(["lang", "source"]).aggregate([("row", "list")])
            own = np.empty(batch.num_rows, np.int64)
            rows = groups["row_list"].combine_chunks()
            own[rows.flatten().to_numpy()] = np.repeat(np.arange(len(groups)), rows.value_lengths().to_numpy())
            coded = words.flat.dictionary_encode()
            size, codes = max(1, len(coded.dictionary)), coded.indices.to_numpy().astype(np.int64)
            once, count = np.unique(np.repeat(np.arange(batch.num_rows), words.counts) * size + codes, return_counts=True)
            key, back = np.unique(own[once // size] * size + once % size, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                groups["lang"].combine_chunks().take(pa.array(key // size)), groups["source"].combine_chunks().take(pa.array(key // size)),
                coded.dictionary.take(pa.array(key % size)).cast(pa.string()),
                pa.array(np.bincount(back, count, len(key)).astype(np.int64)), pa.array(np.bincount(back, minlength=len(key)))],
                ["lang", "source", "term", "n", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def shares(counts: np.ndarray, mass: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + ADDED) / mass)``, by long division so that no product passes 64 bits."""
    rest, out = counts + ADDED, np.zeros(len(counts), np.int64)
    for _ in range(3):
        out, rest = out * 1000 + rest * 1000 // mass, rest * 1000 % mass
    return out + 1


def share(count: str, mass: str) -> Column:
    """The same as a column."""
    return F.expr(f"1 + ({SCALE} * cast({count} + {ADDED} as decimal(18,0))) div cast({mass} as decimal(18,0))")


def run_columns(term: np.ndarray, source: np.ndarray, count: np.ndarray, terms: int, sources: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Every source's counts as ends and values of runs, over one common order of the terms."""
    keys = np.zeros((LEADING, terms), np.int64)
    for k, leading in enumerate(np.argsort(-np.bincount(source, minlength=sources), kind="stable")[:LEADING]):
        own = source == leading
        keys[k, term[own]] = count[own]
    place = np.empty(terms, np.int64)
    place[np.lexsort(keys[::-1])] = np.arange(terms)
    order = np.lexsort((place[term], source))
    cuts = np.searchsorted(source[order], np.arange(sources + 1))
    columns = []
    for a, b in zip(cuts, cuts[1:]):
        column = np.zeros(terms, np.int64)
        column[place[term[order[a:b]]]] = count[order[a:b]]
        ends = np.flatnonzero(np.append(column[1:] != column[:-1], True)) if terms else np.zeros(0, np.int64)
        columns.append((ends + 1, column[ends]))
    return columns


def difference(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> int:
    """Sum over all terms of the absolute difference of two run-length columns."""
    ends = np.union1d(a[0], b[0])
    gap = np.abs(a[1][np.searchsorted(a[0], ends)] - b[1][np.searchsorted(b[0], ends)])
    return int((gap * np.diff(ends, prepend=0)).sum())


def compare_sources(table: pa.Table) -> pa.Table:
    """Differences of all pairs whose first source lies in the table's block, over its terms."""
    heads = table.filter(pc.is_null(table["term"])).sort_by("source")
    names, mass = heads["source"].combine_chunks(), heads["mass"].to_numpy()
    rows = table.filter(pc.is_valid(table["term"]))
    coded = rows["term"].combine_chunks().dictionary_encode()
    source = pc.index_in(rows["source"].combine_chunks(), names).to_numpy(zero_copy_only=False).astype(np.int64)
    columns = run_columns(coded.indices.to_numpy(), source, rows["n"].to_numpy(), len(coded.dictionary), len(names))
    columns = [(ends, shares(values, int(m))) for (ends, values), m in zip(columns, mass)]
    first = np.flatnonzero(heads["own"].to_numpy())
    pairs = [(i, j, difference(columns[i], columns[j])) for i in first.tolist() for j in range(i + 1, len(columns))]
    i, j, value = np.array(pairs, np.int64).reshape(-1, 3).T
    lang = table["lang"][0].as_py()
    return pa.table({"lang": pa.array([lang] * 2 * len(i), pa.string()), "source": names.take(pa.array(np.append(i, j))),
                     "item": names.take(pa.array(np.append(j, i))), "value": np.append(value, value)})


def source_divergence(docs: DataFrame, top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets every source apart.

    Part ``pair`` ranks the other sources of the language by the summed difference of
    shares; part ``term`` ranks the terms that the source has more of than its whole
    language, the first ``top_terms``.  Shares are in billionths.  Only terms in at least
    ``LEAST_DOCS`` documents of the language count.  Nulls are read as empty text.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    term = Window.partitionBy("lang", "term")
    # partial counts meet by term, so one shuffle serves the sums of sources and of languages
    counted = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")) \
        .withColumns({"docs": F.sum("docs").over(term), "whole": F.sum("n").over(term), "first": F.min("source").over(term) == F.col("source")})
    kept = written(counted.where(F.col("docs") >= LEAST_DOCS).drop("docs"), "source-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"), F.count("*").alias("entries"), F.count_if("first").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    langs = groups.groupBy("lang").agg(F.sum("words").alias("all_words"), F.sum("terms").alias("terms"), F.sum("entries").alias("entries"),
                                       F.count("*").alias("sources"))
    parts = langs.select("lang", (F.col("all_words") + ADDED * F.col("terms")).alias("all_mass"), "terms",
                         F.ceil((F.col("entries") + 1) / ENTRIES).cast("int").alias("chunks"),
                         F.ceil(F.col("sources") / SOURCES).cast("int").alias("blocks"))
    groups = written(groups.select("lang", "source", "words").join(parts, "lang").withColumn("mass", F.col("words") + ADDED * F.col("terms")), "sources")

    sized = kept.join(groups, ["lang", "source"])
    block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    chunk = F.pmod(F.xxhash64("term"), F.col("chunks")).cast("int").alias("chunk")
    entries = sized.select("lang", "source", "term", "n", F.lit(0).cast("long").alias("mass"), F.lit(False).alias("own"), chunk, block)
    heads = groups.select("lang", "source", "mass", "blocks", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")) \
        .select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"), "mass", "blocks", "chunk", block) \
        .select("lang", "source", "term", "n", "mass", (F.pmod(F.xxhash64("source"), F.col("blocks")) == F.col("block")).alias("own"), "chunk", "block")
    pairs = entries.union(heads).groupBy("lang", "chunk", "block") \
        .applyInArrow(compare_sources, "lang string, source string, item string, value long") \
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    more = sized.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                        (share("n", "mass") - share("whole", "all_mass")).alias("value")).where("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(more.withColumn("rank", rank).where(F.col("rank") <= top_terms))


def divergence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
