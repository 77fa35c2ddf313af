"""The refined layer and the flagship report against the plain-Python statement in bruteforce.py."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from layerflow.plans.refined import AMOUNT_COLUMNS, clean_amount_by_year
from tests import bruteforce
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    d = os.path.join(data_root(), request.param)
    return d, bruteforce.refined(d)


def test_clean_amount_by_year(spark, case):
    d, expected = case
    want = defaultdict(lambda: [0, 0, 0])
    for (path, no), (obj, clean, _, _, values) in expected.items():
        if not clean or obj not in AMOUNT_COLUMNS:
            continue
        amount_col, date_col = AMOUNT_COLUMNS[obj]
        ts = values.get(date_col)
        year = int(ts[:4]) if ts else None
        a = bruteforce.amount(values.get(amount_col))
        row = want[(obj, year)]
        row[0] += 1
        row[1] += a or 0
        row[2] += a is None
    got = {(r.object_name, r.year): [r.records, r.total, r.null_amounts] for r in clean_amount_by_year(spark, d).collect()}
    assert got == {k: v for k, v in want.items()}
