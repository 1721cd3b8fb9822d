from collections import Counter, defaultdict
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sevora.llm import contamination, near_duplicates, quality, repeats
from tests.llm.brute import SPACE_WORDS, fold, made_up_texts

ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """The made-up texts, with an extra column whose name operators use inside."""
    rows = [(i, t, f"host{i % 3}" if i % 5 else None, "extra") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, hash string").repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_measures_match_a_plain_count(docs):
    got = by_id(quality.measured(docs))
    for i, text in ROWS:
        text = text or ""
        words = SPACE_WORDS.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if SPACE_WORDS.search(line)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_hosts_that_fail_are_rejected_and_small_ones_shrink(spark):
    rows = [("bad", i % 10 > 0) for i in range(200)] + [("good", i % 10 == 0) for i in range(200)]
    rows += [(f"g{k}", False) for k in range(8) for _ in range(30)] + [("tiny", True), (None, True)]
    rates = {r.source: r.rate for r in quality.host_rates(spark.createDataFrame(rows, "source string, failed boolean")).collect()}
    assert rates["bad"] > 0.8 > 0.2 > rates["good"]
    assert rates["tiny"] < 1 and None not in rates


def test_hosts_of_one_text_get_the_overall_rate(spark):
    rows = [(f"h{i}", i % 5 == 0) for i in range(200)]
    rates = [r.rate for r in quality.host_rates(spark.createDataFrame(rows, "source string, failed boolean")).collect()]
    assert len(rates) == 200 and all(abs(rate - 0.2) < 1e-6 for rate in rates)


def test_clean_texts_of_a_bad_host_go_with_it(spark):
    clean = " ".join(f"w{i}" for i in range(60))
    rows = [(i, "short", "bad") for i in range(40)] + [(100, clean, "bad"), (101, clean, "fine"), (102, clean, None)]
    rows += [(200 + i, clean, "fine") for i in range(40)]
    got = by_id(quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert [got[i].kept for i in (0, 100, 101, 102)] == [False, False, True, True]


def test_benchmark_passages_are_found_word_for_word(spark, docs):
    items = [(1, ROWS[3][1]), (2, "a b c"), (3, None), (4, "..."), (5, (ROWS[5][1] or "").upper())]
    got = by_id(contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
    split = lambda t: [w for w in "".join(
        c if c > "\x7f" or c.isalnum() else " " for c in fold(t)).split(" ") if w]
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])].add(item)
    for i, text in ROWS:
        words, hit, found = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= owners
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), len(hit), sorted(map(str, found)))


def test_texts_without_an_id_are_searched_each_by_itself(spark):
    item = " ".join(f"t{i}" for i in range(10))
    rows = [(None, item), (None, "clean"), (7, item + " end"), (7, "clean too"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = contamination.contamination(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.n_near) for r in got) == [
        ("7", 2, 0, 0), ("7", 11, 10, 1), ("8", 0, 0, 0), ("None", 1, 0, 0), ("None", 10, 10, 1)]


def test_a_doubled_opening_word_and_items_without_an_id(spark):
    item = "a a b c d e f g h i"
    rows = [(1, "a b"), (2, item), (3, "b a a"), (4, "no id here x y z")]
    items = [(9, item), (None, "here x y"), (None, None)]
    for first in range(4):  # whichever text opens the index
        docs = spark.createDataFrame(rows[first:] + rows[:first], "doc_id long, text string").coalesce(1)
        got = by_id(contamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string")))
        assert {i: (r.n_hit, r.item_ids) for i, r in got.items()} == {1: (0, []), 2: (10, ["9"]), 3: (0, []), 4: (3, [])}


def test_proximity_allows_one_place(spark):
    item = " ".join(f"t{i}" for i in range(10))
    near = item.replace("t4 t5", "t5 t4")
    far = item.replace("t2", "t9").replace("t9", "t2", 1)
    rows = [(1, item), (2, near), (3, " ".join(reversed(item.split()))), (4, far)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = by_id(contamination.contamination(docs, spark.createDataFrame([(9, item)], "item_id long, text string")))
    assert [(got[i].n_hit, got[i].n_near) for i in (1, 2, 3)] == [(10, 1), (0, 1), (0, 0)]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 2])
def test_near_duplicates_match_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = {}
    for i, text in ROWS:
        words = SPACE_WORDS.findall(fold(text))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # smallest id spreads over links until nothing changes
        before = dict(root)
        for a in sets:
            for b in sets:
                if root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    got = by_id(near_duplicates.near_duplicates(docs, width=4))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_large_groups_are_dealt_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"w{i}" for i in range(80)]
    rows = [(k, " ".join(base[:k] + ["new"] + base[k + 1:])) for k in range(30)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_each_text_of_a_large_group_is_sent_a_bounded_number_of_times(spark, monkeypatch):
    sent = []
    keep = near_duplicates.candidate_texts
    monkeypatch.setattr(near_duplicates, "candidate_texts", lambda docs, members: sent.append(members.count()) or keep(docs, members))
    base = [f"w{i}" for i in range(100)]
    n = 20_000
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.concat(
        F.lit(" ".join(base) + " "), F.when(F.col("id") > 0, F.concat(F.lit("x"), "id")).otherwise("end")).alias("text"))
    other = [(n + i, " ".join(base[:50 + i] + [f"y{k}" for k in range(30)] + base[50 + i:])) for i in range(3)]
    got = near_duplicates.near_duplicates(rows.union(spark.createDataFrame(other, "doc_id long, text string")))
    assert got.where("component_id = 0").count() == n and sum(sent) < 4 * n


def test_the_filter_on_ids_is_as_large_as_its_ids_need(spark, monkeypatch):
    made = []
    keep = near_duplicates.hash_filter
    monkeypatch.setattr(near_duplicates, "hash_filter", lambda *args: made.append(keep(*args)) or made[-1])
    texts = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
    members = texts.where("doc_id % 5 = 0").select("doc_id")
    assert near_duplicates.candidate_texts(texts, members).count() == 1000
    hashes = near_duplicates.mixed(np.arange(5000, dtype=np.uint64))
    passed = near_duplicates.passes(made[0], hashes)
    assert passed[::5].all() and passed.sum() < 1300 and made[0].nbytes <= 8192


def test_repeated_passages_match_a_plain_search(docs):
    first = {}
    for i, text in sorted(ROWS):
        words = SPACE_WORDS.findall(text or "")
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    got = by_id(repeats.without_repeats(docs))
    for i, text in ROWS:
        words = SPACE_WORDS.findall(text or "")
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i for j in range(50)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), kept)


def test_an_index_of_long_texts_is_written_in_small_row_groups(spark):
    words = F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda k: F.hex(F.xxhash64(k, "id")))
    texts = spark.range(0, 12, 1, 1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", words).alias("text"))
    files = contamination.index_texts(texts).inputFiles()
    footers = [pq.ParquetFile(unquote(urlparse(f).path)).metadata for f in files]
    sizes = [m.row_group(k).total_byte_size for m in footers for k in range(m.num_row_groups)]
    assert sum(sizes) > 40 << 20 and max(sizes) < 24 << 20


@pytest.mark.parametrize("operator", [
    quality.judged, near_duplicates.near_duplicates, repeats.without_repeats,
    lambda d: contamination.contamination(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
