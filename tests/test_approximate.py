"""Approximate profiles stay within their error bounds of exact values computed in DuckDB."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from layerflow.plans.messages import DAILY_ENTITY_ACTIVITY_SQL, approx_distinct_entities_daily
from layerflow.plans.profiling import (
    COLUMN_PROFILE_SQL,
    approx_column_cardinality,
    approx_field_length_quantiles,
    approx_heavy_hitter_values,
)
from layerflow.plans.sql_parts import RAW_COLUMNS_CTE, STRUCTURED_CTES
from tests.compare import duck
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cardinality_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = {(r[0], r[1]): r[6] for r in duck(d).sql(COLUMN_PROFILE_SQL).fetchall()}
    got = {(r.object_name, r.column_name): r.distinct_est for r in approx_column_cardinality(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_length_quantile_ranks(spark, folder):
    d = os.path.join(data_root(), folder)
    lengths = defaultdict(list)
    for o, c, n in duck(d).sql(f"WITH {STRUCTURED_CTES}, {RAW_COLUMNS_CTE} SELECT object_name, column_name, length(value) FROM raw_cols").fetchall():
        lengths[(o, c)].append(n)
    for r in approx_field_length_quantiles(spark, d).collect():
        values = sorted(lengths[(r.object_name, r.column_name)])
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank held by the returned length lies within 0.01*N of q*N.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r.object_name, r.column_name, q, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    d = os.path.join(data_root(), folder)
    rows = duck(d).sql(
        f"WITH {STRUCTURED_CTES}, {RAW_COLUMNS_CTE} "
        "SELECT object_name, column_name, value, count(*) AS n, sum(count(*)) OVER (PARTITION BY object_name, column_name) AS total "
        "FROM raw_cols GROUP BY object_name, column_name, value"
    ).fetchall()
    exact = {(o, c, v): (n, t) for o, c, v, n, t in rows}
    got = {(r.object_name, r.column_name, r.value): r.count_est for r in approx_heavy_hitter_values(spark, d).collect()}
    assert {k for k, (n, t) in exact.items() if n >= 0.01 * t} <= set(got)
    for k, est in got.items():
        n, t = exact[k]
        assert n >= 0.005 * t and abs(est - n) <= 0.005 * t


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_entities_within_five_percent(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = {r[0]: r[1] for r in duck(d).sql(DAILY_ENTITY_ACTIVITY_SQL).fetchall()}
    got = {r.day: r.entities_est for r in approx_distinct_entities_daily(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in got)
