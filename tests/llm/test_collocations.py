import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from sevora.llm import collocations
from tests.llm.brute import fold


def brute_force(rows, top, least=10, longest=3):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", fold(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {p[i:i + k] for p, a in some.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 50 * f[p[i:i + k]]}
        rows = []
        for p, a in some.items():
            if p not in hidden:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def made_up_rows():
    """Made-up texts in which some words often stand together."""
    rnd = random.Random(11)
    pairs = ["new york", "New York City", "vis à vis", "a a", "in spite of", "ß x"]
    rows = []
    for _ in range(700):
        words = [rnd.choice(pairs) if rnd.random() < 0.2 else f"w{int(rnd.paretovariate(0.7)) % 300}" for _ in range(rnd.randint(0, 60))]
        rows.append((rnd.choice(["en", "en", "de", None]), "".join(w + rnd.choice([" ", " ", " ", "\t", ". ", ",", "\n", " "]) for w in words)))
    return rows + [("en", None), ("en", ""), ("fr", " .. "), ("de", "a " * 5000), ("en", "x" * 100_000)] + rows[:40]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    want = brute_force(rows, 150)
    assert len({r[0] for r in want}) == 3 and len(want) > 100
    assert sorted(map(tuple, collocations.collocations(table, 150).collect())) == want


def test_phrases_are_whole_across_packs_and_partitions(monkeypatch):
    texts = [random.Random(i).choices("a b c d".split(), k=50) for i in range(8)]
    plain = Counter(" ".join(t[i:i + k]) for t in texts for k in (1, 2, 3) for i in range(len(t) - k + 1))
    for places in (7, 1000):
        monkeypatch.setattr(collocations, "PLACES", places)
        total = Counter()
        for batch in collocations.packed_phrases(pa.array(map(" ".join, texts), pa.large_string()), "en", 5, 3):
            for row in batch.to_pylist():
                phrases, counts = collocations.unpack(row["phrases"], row["counts"])
                total.update(dict(zip(phrases.to_pylist(), counts.tolist())))
        assert total == plain


def test_a_summary_keeps_whatever_reaches_the_threshold():
    rng = np.random.default_rng(1)
    stream = np.concatenate([rng.integers(1000, 50_000, 20_000), np.repeat(np.arange(30), 10)]).astype(np.uint64)
    rng.shuffle(stream)
    summary = collocations.Summary(len(stream) // 10 + 1)
    for part in np.array_split(stream, 13):
        summary.add(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    summary.settle()
    assert set(range(30)) <= set(summary.keys.tolist())


def test_no_documents_give_no_collocations(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
