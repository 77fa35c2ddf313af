"""Near-duplicate file pairs against exact Jaccard similarity over all pairs of each feed."""

from __future__ import annotations

import itertools
import os

import duckdb
import pytest

from layerflow.plans.files import near_duplicate_files
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicate_bounds(spark, folder):
    d = os.path.join(data_root(), folder)
    rows = duckdb.sql(f"SELECT DISTINCT object_name, file_path, value FROM read_parquet('{d}/landing_lines.parquet')").fetchall()
    sets: dict[tuple[str, str], set] = {}
    for obj, path, value in rows:
        sets.setdefault((obj, path), set()).add(value)
    exact = {}
    for (oa, fa), (ob, fb) in itertools.combinations(sorted(sets), 2):
        if oa == ob:
            a, b = sets[(oa, fa)], sets[(ob, fb)]
            exact[(fa, fb)] = len(a & b) / len(a | b)
    got = {(r.file_a, r.file_b): r.similarity_est for r in near_duplicate_files(spark, d).collect()}
    assert {p for p, j in exact.items() if j >= 0.9} <= set(got)
    assert all(exact[p] >= 0.7 and abs(est - exact[p]) <= 0.1 for p, est in got.items())
