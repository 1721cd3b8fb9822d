"""Profiling, data-quality and report queries against their reference SQL."""

import pytest

from sevora.plans import oracles, pipeline, profiling, reports
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

PROFILING = ["profile_tables", "describe_numeric", "null_cells", "empty_cells", "head_rows",
             "distinct_ids_per_location", "orphan_child_rows", "repeated_child_rows",
             "entity_key_conflicts", "parse_category_codes", "quarantine_bad_rows"]
REPORTS = ["dropped_entities", "category_severity_rates", "location_severity_mix",
           "busiest_locations", "busiest_incidents", "log_code_frequency",
           "cold_start_locations", "indicator_width_by_threshold", "class_prior_log_loss",
           "fold_assignment", "fold_sizes", "fold_prior_log_loss", "prune_features",
           "log_volume_profile", "site_history_gaps", "last_known_severity",
           "site_severity_encoding"]


def _query(name):
    for module in (profiling, reports, pipeline):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", PROFILING + REPORTS + ["ingest_incident_tables"])
def test_matches_reference_sql(spark, name, dataset):
    folder = data_dir(dataset)
    actual = _query(name)(spark, folder).toPandas()
    expected = duck(oracles.reference_sql(name), folder)
    assert_same(actual, expected)
