"""Toxic spans and document scores from a linear-chain conditional random field.

Labels mark whole documents.  Words, and word beginnings, that stand almost only
in toxic documents label the tokens of a bounded training sample; the chain
learns from those tokens, and its forward-backward marginals score every token
of every text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.stages import PUNCTUATION, Words, python_ready, read_table, window_hashes

#: Labelled documents of each class that the chain learns from, chosen by a hash of their id.
SAMPLE = 1000
#: Documents are read in parts of this many words; messages pass from part to part.
CHAIN = 64
#: A document is toxic from this score on.
THRESHOLD = 0.7
PREFIXES = (4, 5, 6)
#: The words of ``PUNCTUATION`` in a text that still has its capitals.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Chance at which a feature may stand in toxic documents only.
CHANCE = 1e-5
STEPS, RATE, DECAY = 40, 0.5, 1e-4
#: Texts that are scored at once.
TEXTS = 1000


def features(word: str) -> list[str]:
    """A word's features: itself and its beginnings."""
    word = word.lower()
    return ["=" + word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def telling_features(codes: np.ndarray, toxic: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Features that stand in toxic texts at least twenty times as often as in others, and not by chance.

    ``codes`` and ``toxic`` describe tokens, ``rows`` and ``columns`` pair words with
    their features.  A word counts once for each pair of neighbours, so the words of
    a text that was copied many times gain nothing from the copies.
    """
    around = window_hashes(np.concatenate([codes[-1:], codes, codes[:1]]).astype(np.uint64), 3)
    _, first = np.unique(around ^ toxic, return_index=True)
    word, label = codes[first], toxic[first]
    size = int(columns.max()) + 1
    seen = [np.bincount(columns, np.bincount(word[label == k], minlength=rows.max() + 1)[rows], size)
            for k in (0, 1)]
    n_clean, n_toxic = (max(1, int((label == k).sum())) for k in (0, 1))
    least = math.log(CHANCE) / math.log(n_toxic / (n_toxic + n_clean))
    return (seen[1] >= least) & (seen[1] / n_toxic >= 20 * (seen[0] + 0.1) / n_clean)


def parts_of(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word index of every place of every part, which places are filled, and each part's number in its text."""
    begins = [np.arange(a, b, CHAIN) for a, b in zip(starts, starts[1:])]
    begins = np.concatenate(begins) if begins else np.zeros(0, np.int64)
    ends = starts[np.searchsorted(starts, begins, side="right")]
    index = begins[:, None] + np.arange(CHAIN)
    first = starts[np.searchsorted(starts, begins, side="right") - 1]
    return index, index < ends[:, None], (begins - first) // CHAIN


@dataclass
class Chain:
    """Two labels, clean and toxic: log-odds of every feature, of a start, and of the steps between labels."""

    weights: dict[str, float]
    bias: float
    steps: np.ndarray  # odds factors: [from, to]

    def messages(self, odds: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the rest of its text says about the first and the last place of every part, as odds.

        A part's places make one 2x2 matrix, so a text takes one step for each of its parts.
        """
        (cc, ct), (tc, tt) = self.steps
        before, after = np.ones(len(odds)), np.ones(len(odds))
        follows = np.flatnonzero(number)
        if not len(follows):
            return before, after
        linked = np.union1d(follows, follows - 1)
        # rows: toxic and clean at the last place; columns: at the first
        whole = np.zeros((2, 2, len(linked)))
        whole[0, 0], whole[1, 1] = odds[linked, 0], 1.0
        for t in range(1, odds.shape[1]):
            whole = np.stack([(tt * whole[0] + ct * whole[1]) * odds[linked, t], tc * whole[0] + cc * whole[1]])
            if t % 8 == 0:
                whole /= whole.max(axis=(0, 1))
        order = follows[np.argsort(number[follows], kind="stable")]
        rounds = np.split(order, np.flatnonzero(np.diff(number[order])) + 1)
        for part in rounds:
            (a, b), (c, d) = whole[:, :, np.searchsorted(linked, part - 1)]
            last = (a * before[part - 1] + b) / (c * before[part - 1] + d)
            before[part] = (ct + last * tt) / (cc + last * tc)
        for part in reversed(rounds):
            (a, b), (c, d) = whole[:, :, np.searchsorted(linked, part)]
            first = (a * after[part] + c) / (b * after[part] + d)
            after[part - 1] = (tc + tt * first) / (cc + ct * first)
        return before, after

    def directions(self, odds: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Odds of every token by the text up to it, itself included, and by the text after it.

        ``odds`` has a row per part, 1 where a place is empty; ``number`` counts the parts of a text from 0.
        """
        (cc, ct), (tc, tt) = self.steps
        before, after = self.messages(odds, number)
        forward, backward = np.empty_like(odds), np.empty_like(odds)
        backward[:, -1] = after
        for t in range(odds.shape[1]):
            last = forward[:, t - 1] if t else None
            forward[:, t] = odds[:, t] * ((ct + last * tt) / (cc + last * tc) if t else before)
        for t in range(odds.shape[1] - 2, -1, -1):
            ahead = odds[:, t + 1] * backward[:, t + 1]
            backward[:, t] = (tc + tt * ahead) / (cc + ct * ahead)
        return forward, backward

    def marginals(self, odds: np.ndarray, number: np.ndarray) -> np.ndarray:
        """Probability that each token is toxic, given its whole text."""
        forward, backward = self.directions(odds, number)
        both = forward * backward
        return both / (1 + both)

    def expected_steps(self, odds: np.ndarray, filled: np.ndarray, number: np.ndarray) -> np.ndarray:
        """How often each step between labels, [from, to], is expected inside the texts."""
        forward, backward = self.directions(odds, number)
        ahead, follows = odds * backward, np.flatnonzero(number)
        inside = filled[:, 1:]
        before = np.concatenate([forward[:, :-1][inside], forward[follows - 1, -1]])
        after = np.concatenate([ahead[:, 1:][inside], ahead[follows, 0]])
        (cc, ct), (tc, tt) = self.steps
        each = np.stack([np.full(len(before), cc), ct * after, tc * before, tt * before * after])
        return (each / each.sum(axis=0)).sum(axis=1).reshape(2, 2)

    def token_odds(self, words: list[str]) -> np.ndarray:
        get = self.weights.get
        total = np.array([sum(get(f, 0.0) for f in features(w)) for w in words], np.float64)
        return np.exp(np.clip(total + self.bias, -30, 30))


def step_factors(to_toxic: np.ndarray) -> np.ndarray:
    """Factors of the steps from each label, which add up to 1, so places after a text's end say nothing."""
    toxic = 1 / (1 + np.exp(-to_toxic))
    return np.stack([1 - toxic, toxic], axis=1)


#: Scores every text near zero.
NO_CHAIN = Chain({}, -12.0, np.ones((2, 2)))


def fit(texts: list[str], labels: list[int]) -> Chain:
    """Fit the chain on labelled texts; without texts of both classes every score is near zero.

    Feature weights and steps between labels follow the gradient of the likelihood:
    labels less forward-backward marginals, and steps seen less steps expected.  Steps
    start from their counts inside texts; those from one label always add up to 1.
    """
    words = Words(pa.array(texts, pa.large_string()), PUNCTUATION, fold_case=True)
    coded = words.flat.dictionary_encode()
    vocabulary, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
    toxic = np.array(labels, bool)
    if toxic.all() or not toxic.any() or not len(codes):
        return NO_CHAIN
    names = {f: i for i, f in enumerate(sorted({f for w in vocabulary for f in features(w)}))}
    rows = np.repeat(np.arange(len(vocabulary)), [len(features(w)) for w in vocabulary])
    columns = np.array([names[f] for w in vocabulary for f in features(w)], np.int64)
    in_toxic = np.repeat(toxic, words.counts)
    telling = telling_features(codes, in_toxic, rows, columns)
    truth = (np.bincount(rows, telling[columns]) > 0)[codes] & in_toxic
    if not truth.any():
        return NO_CHAIN
    inner = np.diff(np.repeat(np.arange(len(texts)), words.counts)) == 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[:-1][inner].astype(int), truth[1:][inner].astype(int)), 1)

    weight, bias = np.zeros(len(names)), -4.0
    to_toxic = np.log((seen[:, 1] + 1) / (seen[:, 0] + 1))  # log-odds of a step to toxic, from either label
    chain = Chain({}, bias, step_factors(to_toxic))
    index, filled, number = parts_of(words.starts)
    pulled, bias_pulled, steps_pulled = np.full(len(names), 1e-8), 1e-8, np.full(2, 1e-8)
    for _ in range(STEPS):
        by_word = np.exp(np.clip(np.bincount(rows, weight[columns], len(vocabulary)) + bias, -30, 30))
        odds = np.where(filled, by_word[codes[np.minimum(index, len(codes) - 1)]], 1.0)
        missed = truth.astype(float)
        missed[index[filled]] -= chain.marginals(odds, number)[filled]
        unseen = seen - chain.expected_steps(odds, filled, number)
        word_pull = np.bincount(codes, missed, len(vocabulary))
        pull = np.bincount(columns, word_pull[rows], len(names)) - DECAY * len(texts) * weight
        pulled += pull ** 2
        bias_pulled += missed.sum() ** 2
        weight += RATE * pull / np.sqrt(pulled)
        bias += RATE * missed.sum() / np.sqrt(bias_pulled)
        step_pull = unseen[:, 1] - chain.steps[:, 1] * unseen.sum(axis=1) - DECAY * len(texts) * to_toxic
        steps_pulled += step_pull ** 2
        to_toxic += RATE * step_pull / np.sqrt(steps_pulled)
        chain.steps = step_factors(to_toxic)
    return Chain({f: float(weight[i]) for f, i in names.items() if abs(weight[i]) > 0.05}, bias, chain.steps)


def training_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> pd.DataFrame:
    """At most ``size`` labelled texts of each class, by a hash of the id; texts without a label are left out."""
    marks = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = None
    for value in (0, 1):
        part = marks.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        chosen = part if chosen is None else chosen.union(part)
    return docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id") \
        .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"])


def train(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Chain:
    rows = training_sample(docs, labels, size)
    return fit(rows.text.tolist(), rows.toxic.astype(int).tolist())


def word_marginals(chain: Chain, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's score, the marginals of all words, and where each text's words start."""
    words = Words(texts, PUNCTUATION, fold_case=True)
    scores, tokens = np.zeros(len(texts)), np.zeros(len(words.flat))
    if len(tokens):
        coded = words.flat.dictionary_encode()
        odds = chain.token_odds(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        index, filled, number = parts_of(words.starts)
        placed = np.where(filled, odds[np.minimum(index, len(odds) - 1)], 1.0)
        tokens[index[filled]] = chain.marginals(placed, number)[filled]
        some = words.counts > 0
        scores[some] = np.maximum.reduceat(tokens, words.starts[:-1][some])
    return scores, tokens, words.starts


def toxic_spans(docs: DataFrame, chain: Chain) -> DataFrame:
    """``doc_id``, ``score`` and toxic ``spans`` of every text.

    A document's score is the marginal of its likeliest toxic word, so it doesn't
    grow with length; a null or empty text scores 0.  Spans join neighbouring toxic
    words and hold code points, end exclusive.
    """
    python_ready(docs.sparkSession)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def spans_of(text: str, toxic: np.ndarray) -> list[dict]:
        found: list[dict] = []
        for i, m in enumerate(WORD.finditer(text)):
            if toxic[i]:
                if i and toxic[i - 1]:
                    found[-1]["end"] = m.end()
                else:
                    found.append({"start": m.start(), "end": m.end()})
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS):
                batch = whole.slice(at, TEXTS)
                scores, tokens, starts = word_marginals(chain, batch.column(1))
                spans = [spans_of(batch.column(1)[i].as_py(), tokens[starts[i]:starts[i + 1]] >= 0.5) if score >= 0.5 else []
                         for i, score in enumerate(scores)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(spans, span)],
                                                 ["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, spans array<struct<start: int, end: int>>")


def without_toxic(docs: DataFrame, chain: Chain) -> DataFrame:
    """The rows of ``docs`` that score below ``THRESHOLD``; only texts leave the JVM."""
    python_ready(docs.sparkSession)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([word_marginals(chain, texts.slice(at, TEXTS))[0] for at in range(0, len(texts), TEXTS)] or [[]]), pa.float64())

    return docs.where(F.arrow_udf(score, "double")(F.col("text").cast("string")) < THRESHOLD)


def held_out() -> F.Column:
    """Every third document, by checksum of its id, is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a chain learnt from the labelled ones that aren't held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    chain = train(docs, labels.where(~held_out()))
    return toxic_spans(docs, chain).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")
