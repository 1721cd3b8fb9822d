"""Approximate summaries checked against exact values computed in DuckDB."""

import numpy as np

from sevora.plans import sizing
from tests.conftest import data_dir
from tests.oracle import duck

CLEAN_LOG = """
WITH parsed AS (
  SELECT id, volume, seq, TRY_CAST(regexp_extract(log_feature,
         '^[\\s\\p{Z}]*feature [\\s\\p{Z}]*(-?[0-9]+)[\\s\\p{Z}]*$', 1) AS INTEGER) AS code
  FROM log_feature)
SELECT * FROM parsed WHERE code IS NOT NULL
"""


def test_distinct_ids_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = sizing.approx_distinct_ids(spark, folder).toPandas().set_index("table_name")
    for table in got.index:
        exact = duck(f"SELECT count(*) n, count(DISTINCT id) d FROM {table}", folder).iloc[0]
        assert got.loc[table, "rows"] == exact["n"]
        assert abs(got.loc[table, "approx_ids"] - exact["d"]) <= 0.05 * exact["d"]
        assert got.loc[table, "approx_ids"] <= got.loc[table, "rows"]


def test_log_quartiles_rank_error(spark):
    folder = data_dir("odd")
    got = sizing.approx_log_quartiles(spark, folder).toPandas().set_index("column_name")
    log = duck(CLEAN_LOG, folder)
    for name, col in (("code", "code"), ("volume", "volume")):
        values = np.sort(log[col].dropna().to_numpy())
        n = len(values)
        row = got.loc[name]
        assert row["count"] == n and row["min"] == values[0] and row["max"] == values[-1]
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            below, upto = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            assert q in values
            assert below <= p * n + 0.01 * n and upto >= p * n - 0.01 * n


def test_top_codes_bounds(spark):
    folder = data_dir("odd")
    got = sizing.approx_top_log_codes(spark, folder).toPandas()
    exact = duck(CLEAN_LOG.replace("SELECT * FROM parsed", "SELECT code, count(*) c FROM parsed")
                 + " GROUP BY code", folder).set_index("code")["c"]
    n = exact.sum()
    assert list(got["rank"]) == list(range(1, len(got) + 1))
    for _, row in got.iterrows():
        assert abs(row["est_rows"] - exact[row["code"]]) <= 0.001 * n
    twentieth = exact.sort_values(ascending=False).iloc[min(19, len(exact) - 1)]
    must = set(exact[exact > twentieth + 0.002 * n].index)
    assert must <= set(got["code"])


def test_group_median_rank_error(spark):
    folder = data_dir("odd")
    got = sizing.approx_median_log_code(spark, folder).toPandas().set_index("id")
    log = duck(CLEAN_LOG, folder)
    for ident, codes in log.groupby("id")["code"]:
        values = np.sort(codes.to_numpy())
        n = len(values)
        row = got.loc[ident]
        assert row["rows"] == n
        m = row["approx_median"]
        if n <= 100:
            assert m in (values[(n - 1) // 2], values[n // 2])
        else:
            below, upto = np.searchsorted(values, m, "left"), np.searchsorted(values, m, "right")
            assert below <= n / 2 + max(1, 0.01 * n) and upto >= n / 2 - max(1, 0.01 * n)
