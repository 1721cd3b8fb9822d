"""A ten-incident case with expected features worked out by hand (threshold 2).

The rows are made up for the test: ids 10-14 are labelled, 20-24 unlabelled, and
id 99 appears only in the log.  Every log row has volume 1.
"""

import pytest

from sevora.plans.features import IncidentFeatures

ENTITIES = {  # id: (location, label, severity, events, resources)
    10: (2, 1, [1], [11, 2, 30], list(range(1, 11))),
    11: (10, 0, [2], [11], [8]),
    12: (2, 2, [3], [5], [2, 8]),
    13: (7, 0, [1], [], []),
    14: (10, 1, [4], [2], [2]),
    20: (2, None, [5], [11], [8]),
    21: (7, None, [2], [5], [10]),
    22: (10, None, [1], [9], []),
    23: (7, None, [], [30], [8]),
    24: (2, None, [2], [2], []),
}
LOG = "20:68 12:172 12:56 99:5 10:1 10:2 10:10 20:71 14:80 11:80 11:80 13:3 22:200 23:7 21:9"

# id: label, events, resources, log count, max, median, mean, min, location count,
#     log_order, ascend, descend, relative
EXPECTED = {
    10: (1, 3, 10, 3, 10, 2.0, 13 / 3, 1, 3, 0.3, 3.0, 1.0, 1.0),
    11: (0, 1, 1, 2, 80, 80.0, 80.0, 80, 3, 0.5, 2.0, 2.0, 0.67),
    12: (2, 1, 2, 2, 172, 114.0, 114.0, 56, 3, 0.1, 2.0, 2.0, 0.67),
    14: (1, 1, 1, 1, 80, 80.0, 80.0, 80, 3, 0.4, 1.0, 3.0, 0.33),
    20: (-1, 1, 1, 2, 71, 69.5, 69.5, 68, 3, 0.0, 1.0, 3.0, 0.33),
    21: (-1, 1, 1, 1, 9, 9.0, 9.0, 9, 2, 0.9, 2.0, 1.0, 1.0),
    22: (-1, 1, 0, 1, 200, 200.0, 200.0, 200, 3, 0.7, 3.0, 1.0, 1.0),
    23: (-1, 1, 1, 1, 7, 7.0, 7.0, 7, 2, 0.8, 1.0, 2.0, 0.5),
}


@pytest.fixture(scope="module")
def fixture_features(spark):
    train = [(i, f"location {loc}", lab) for i, (loc, lab, *_) in ENTITIES.items() if lab is not None]
    test = [(i, f"location {loc}") for i, (loc, lab, *_) in ENTITIES.items() if lab is None]
    sev = [(i, f"severity_type {k}") for i, e in ENTITIES.items() for k in e[2]]
    ev = [(i, f"event_type {k}") for i, e in ENTITIES.items() for k in e[3]]
    res = [(i, f"resource_type {k}") for i, e in ENTITIES.items() for k in e[4]]
    log = [(int(a), f"feature {b}", 1, n) for n, (a, b) in
           enumerate(tok.split(":") for tok in LOG.split())]
    tables = {
        "train": spark.createDataFrame(train, "id bigint, location string, fault_severity int"),
        "test": spark.createDataFrame(test, "id bigint, location string"),
        "severity_type": spark.createDataFrame(sev, "id bigint, severity_type string"),
        "event_type": spark.createDataFrame(ev, "id bigint, event_type string"),
        "resource_type": spark.createDataFrame(res, "id bigint, resource_type string"),
        "log_feature": spark.createDataFrame(log, "id bigint, log_feature string, volume int, "
                                                  "seq bigint"),
    }
    return IncidentFeatures(tables, threshold=2)


def test_numeric_features(fixture_features):
    rows = {r["id"]: r for r in fixture_features.core.collect()}
    assert sorted(rows) == sorted(EXPECTED)
    cols = ["fault_severity", "event_type_count", "resource_type_count", "count_log_feature",
            "max_log_feature", "median_log_feature", "mean_log_feature", "min_log_feature",
            "location_count", "log_order", "loc_rank_ascend", "loc_rank_descend",
            "loc_rank_relative"]
    for ident, want in EXPECTED.items():
        got = tuple(rows[ident][c] for c in cols)
        assert got == pytest.approx(want, abs=1e-12), (ident, got)


def test_wide_table_shape_and_indicator_order(fixture_features):
    wide = fixture_features.wide()
    assert len(wide.columns) == 34
    assert wide.columns[:4] == ["id", "fault_severity", "location_id", "log_order"]
    names = [c for c in wide.columns if c.startswith(("event_type_", "location_"))
             and c not in ("event_type_count", "location_count", "location_id")]
    assert names == ["event_type_11", "event_type_2", "location_2", "location_10"]
    rows = {r["id"]: r for r in wide.collect()}
    ones = {n: sorted(i for i, r in rows.items() if r[n] == 1) for n in names}
    assert ones == {"event_type_11": [10, 11, 20], "event_type_2": [10, 14],
                    "location_2": [10, 12, 20], "location_10": [11, 14, 22]}
    assert rows[22]["resource_type_count"] == 0 and rows[23]["severity_type_1"] == 0
