import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from sevora.llm import divergence
from tests.llm.brute import fold

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(rows, least=30, top=50):
    docs, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", fold(text))
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, d in docs[lang].items() if d >= least]

        def share(count):
            mass = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // mass for t in kept}
        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        p = {s: share(counts[lang, s]) for s in sources}
        found = [(a, "pair", b, sum(abs(p[a][t] - p[b][t]) for t in kept)) for a, b in permutations(sources, 2)]
        found += [(s, "term", t, p[s][t] - whole[t]) for s in sources for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
        ranks = Counter()
        for s, part, item, value in sorted(found, key=lambda r: (-r[3], r[2].encode())):
            ranks[s, part] += 1
            if part == "pair" or ranks[s, part] <= top:
                out.append((lang, s, part, item, value, ranks[s, part]))
    return sorted(out)


def made_up_rows():
    """Made-up texts whose sources prefer different words; some have no text, language or source."""
    rnd = random.Random(2)
    words = [f"{a}{b}" for a in "abcdefghijkl" for b in ("x", "Y", "é", "ß", "zz", "日")]
    rows = []
    for i in range(900):
        source = rnd.choice(["s1", "s1", "s1", "s2", "s3", None, "rare" if i % 90 == 0 else "s2"])
        start = 7 * len(source or "") + ord((source or "s0")[-1]) % 5
        text = rnd.choice([" ", "-", "1", "\n"]).join(rnd.choice(words[start:] if rnd.random() < 0.5 else words) for _ in range(rnd.randint(0, 40)))
        rows.append((i, text, rnd.choice(["en", "en", "de", None]), source))
    return rows + [(1000, None, "en", "silent"), (1001, "", "en", "silent"), (1002, "lone words", "fr", "a"), (1003, None, "fr", "b"), (1004, "ax " * 9000, "de", "s1")]


def test_divergence_equals_a_plain_count(spark, monkeypatch):
    rows = made_up_rows()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = brute_force(rows)
    assert {r[2] for r in want} == {"pair", "term"} and any(r[4] == 0 for r in want)
    assert sorted(map(tuple, divergence.source_divergence(table).collect())) == want
    monkeypatch.setattr(divergence, "ENTRIES", 60)  # many chunks of the vocabulary and blocks of sources
    monkeypatch.setattr(divergence, "SOURCES", 2)
    assert sorted(map(tuple, divergence.source_divergence(table).collect())) == want


def test_runs_stand_for_the_whole_columns():
    rng = np.random.default_rng(4)
    dense = rng.integers(0, 3, (12, 500)) * (rng.random((12, 500)) < 0.3)
    source, term = np.nonzero(dense)
    columns = divergence.run_columns(term, source, dense[source, term], 500, 12)
    for i in range(12):
        for j in range(12):
            assert divergence.difference(columns[i], columns[j]) == np.abs(dense[i] - dense[j]).sum()
    assert len(columns[0][0]) < 250


def test_shares_stay_exact_beyond_64_bit_products():
    counts, mass = np.array([0, 7, 10**14, 4 * 10**15]), 9 * 10**15
    assert divergence.shares(counts, mass).tolist() == [1 + 10**9 * (int(c) + 5) // mass for c in counts]


def test_no_documents_give_no_divergence(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
