"""Quality rules: measures of every text, and failure rates of whole hosts.

All steps are SQL functions, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.stages import read_table, written

#: A text fails below this many words ...
MIN_WORDS = 50
#: ... or above these shares, in percent: words in repeated windows, repeated lines, symbols.
MAX_REPEATED_WORDS, MAX_REPEATED_LINES, MAX_SYMBOLS = 50, 60, 30
#: All texts of a host go when its shrunk failure rate is above this.
MAX_HOST_FAILURES = 0.5
#: Parts into which the texts of a host are dealt when its verdict is joined back.
SALTS = 64

#: A window's sort key holds 40 bits of its hash above its position in the text.
POSITION_BITS = 24


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def words_of(text: Column) -> Column:
    """Words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows that occur twice or more.

    Windows are sorted by hash within the text, equal neighbours are confirmed on
    their words, and the words they cover are counted once.
    """
    low = F.lit((1 << POSITION_BITS) - 1).cast("long")

    def windows(w: Column) -> Column:
        key = lambda x, i: F.shiftleft(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), POSITION_BITS) \
            .bitwiseOR(i.cast("long"))
        return F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))), key))

    def same(w: Column, a: Column, b: Column) -> Column:
        p, q = a.bitwiseAND(low).cast("int"), b.bitwiseAND(low).cast("int")
        return F.coalesce(a.bitwiseXOR(b).between(0, (1 << POSITION_BITS) - 1), F.lit(False)) & (
            F.get(w, p) == F.get(w, q)) & (F.get(w, p + 1) == F.get(w, q + 1)) & (F.get(w, p + 2) == F.get(w, q + 2))

    def repeated(w: Column, keys: Column) -> Column:
        twice = F.filter(keys, lambda k, i: same(w, k, F.get(keys, i + 1)) | same(w, k, F.get(keys, i - 1)))
        return F.sort_array(F.transform(twice, lambda k: k.bitwiseAND(low)))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda s, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(starts, i + 1) - s, F.lit(3).cast("long"))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    return let(words, lambda w: let(let(windows(w), lambda keys: repeated(w, keys)), covered))


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and the measures of every text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    base = docs.select("doc_id", "source", text.alias("text"), words_of(text).alias("words"))
    count = lambda value: value.cast("long")
    out = base.select(
        "doc_id", "source", count(F.size("words")).alias("n_words"),
        count(F.char_length(F.array_join("words", ""))).alias("word_chars"),
        count(F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
        count(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        count(F.size(lines)).alias("n_lines"), repeated_words(F.col("words")).alias("n_repeat_words"))
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words")))


def host_rates(texts: DataFrame) -> DataFrame:
    """Shrunk failure rate of every host, from rows of ``source`` and ``failed``.

    The hosts' own rates give a beta prior by their mean and variance, less the
    variance that chance alone gives hosts of their sizes.  So a host with few texts
    stays near the mean, and hosts that differ by chance only all get the mean.
    Texts without a source belong to no host.
    """
    hosts = written(texts.where("source is not null").groupBy("source").agg(
        F.count("*").alias("texts"), F.sum(F.col("failed").cast("long")).alias("failures")), "hosts")
    rate = F.col("failures") / F.col("texts")
    mean, seen, chance = (x or 0.0 for x in hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("texts"))).first())
    # a rate over n texts varies by spread + (mean * (1 - mean) - spread) / n
    spread = seen - mean * (1 - mean) * chance
    weight = max(mean * (1 - mean) * (1 - chance) / spread - 1, 0.0) if spread > 1e-12 else 1e12
    return hosts.select("source", "texts", ((F.col("failures") + mean * weight) / (F.col("texts") + weight)).alias("rate"))


def judged(docs: DataFrame) -> DataFrame:
    """Measures of every text with ``host_rate`` and ``kept``.

    A text is kept when it passes the base rules and its host isn't rejected.  The
    verdict is joined by host and salt, so a host with a third of all texts is dealt
    over many tasks.
    """
    texts = written(measured(docs), "text-measures")
    failed = F.col("base_failed") | (100 * F.col("n_dup_lines") > MAX_REPEATED_LINES * F.col("n_lines")) | (
        100 * F.col("n_symbols") > MAX_SYMBOLS * F.col("word_chars"))
    hosts = host_rates(texts.select("source", failed.alias("failed"))).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    joined = salted.join(hosts.drop("texts"), ["source", "salt"], "left")
    return joined.withColumnRenamed("rate", "host_rate").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= MAX_HOST_FAILURES))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judged(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate")
