"""Features known at an incident's start, and combinations of its codes."""

from itertools import combinations

import pytest

from sevora.operators.combinations import severe_combinations
from sevora.plans import live, oracles, reports
from sevora.sources.tables import TABLE_NAMES
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_features_at_start_match_reference_sql(spark, dataset):
    folder = data_dir(dataset)
    expected = duck(oracles.reference_sql("extract_features_at_start"), folder, (*TABLE_NAMES, "log_time"))
    assert len(expected) > 100
    assert_same(live.extract_features_at_start(spark, folder).toPandas(), expected)


def counted(rows, least):
    """Incidents and severe ones of every combination of two or more items, by brute force."""
    found = {}
    for items, severity in rows:
        for size in range(2, len(items) + 1):
            for some in combinations(sorted(items), size):
                n, bad = found.get(some, (0, 0))
                found[some] = n + 1, bad + (severity == 2)
    return {" ".join(k): v for k, v in found.items() if v[0] * 100 >= least * len(rows)}


@pytest.mark.parametrize("severities", [(0, 1, 2), (0, 1)])
def test_combinations_equal_brute_force(spark, severities):
    rows = [([f"c{k}" for k in range(2, 9) if i % k == 0], severities[i * i % 7 % len(severities)]) for i in range(200)]
    got = severe_combinations(spark.createDataFrame(rows, "items array<string>, fault_severity int"), 4).collect()
    want = counted(rows, 4)
    assert {r["items"]: (r.incidents, r.severe) for r in got} == want and len(got) == len(want) > 5
    share = sum(s == 2 for _, s in rows) / len(rows)
    for r in got:
        assert r["size"] == len(r["items"].split()) and r.severe_share == r.severe / r.incidents
        assert r.lift == (pytest.approx(r.severe_share / share) if share else None)


def test_every_smaller_combination_is_listed(spark):
    found = {tuple(r["items"].split()): r.incidents for r in reports.severe_code_combinations(spark, data_dir("sf0.01")).collect()}
    assert found
    for items, n in found.items():
        if len(items) > 2:
            assert all(found[some] >= n for some in combinations(items, len(items) - 1))
