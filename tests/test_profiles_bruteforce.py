"""Check-based reports over raw records against the plain-Python statement in bruteforce.py."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter, defaultdict

import pytest
from layerflow.plans.profiling import date_pattern_conformance, dq_error_rate_daily, dq_error_summary
from layerflow.plans.refined import top_merchants_monthly
from tests import bruteforce
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(request):
    d = os.path.join(data_root(), request.param)
    return (d, *bruteforce.raw_records(d))


def test_dq_error_summary(spark, raw):
    d, recs, feeds = raw
    failures, records = Counter(), Counter()
    for o, _, _, rec in recs:
        rules = feeds[o][2]
        if rules is None:
            continue
        records[o] += 1
        for col, checks in rules.items():
            if col not in rec:
                continue
            for name, arg in checks:
                if bruteforce.fails(name, arg, rec[col]):
                    failures[(o, col, f"{col} {bruteforce.MESSAGES[name]}")] += 1
    want = {k: (v, records[k[0]]) for k, v in failures.items()}
    got = {(r.object_name, r.column_name, r.message): (r.failures, r.records) for r in dq_error_summary(spark, d).collect()}
    assert got == want


def test_date_pattern_conformance(spark, raw):
    d, recs, feeds = raw
    want = Counter()
    for o, _, _, rec in recs:
        rules = feeds[o][2] or {}
        for col, checks in rules.items():
            dates = [arg for name, arg in checks if name == "DATE"]
            if not dates or col not in rec:
                continue
            v, pattern = rec[col], dates[-1]
            t = bruteforce.jtrim(v)
            if v == "00000000":
                outcome = "zero"
            elif t == "" or t.lower() == "null":
                outcome = "missing"
            elif bruteforce.whole(v, pattern) is not None:
                outcome = "parsed"
            else:
                outcome = "unparsed"
            want[(o, col, pattern, outcome)] += 1
    got = {(r.object_name, r.column_name, r.pattern, r.outcome): r.values for r in date_pattern_conformance(spark, d).collect()}
    assert got == dict(want)


def test_top_merchants_monthly(spark):
    d = os.path.join(data_root(), "sf0.01")
    totals = defaultdict(lambda: [decimal.Decimal(0), 0])
    for (_, _), (obj, clean, _, _, values) in bruteforce.refined(d).items():
        if obj != "card_txn" or not clean:
            continue
        a = bruteforce.amount(values.get("amount"))
        ts = values.get("txn_ts")
        if a is None or ts is None:
            continue
        month = dt.date(int(ts[:4]), int(ts[5:7]), 1)
        row = totals[(month, bruteforce.jtrim(values["merchant"]))]
        row[0] += a
        row[1] += 1
    want = {}
    for (month, merchant), (total, n) in totals.items():
        rank = 1 + sum(1 for (m2, _), (t2, _) in totals.items() if m2 == month and t2 > total)
        if rank <= 5:
            want[(month, merchant)] = (total, n, rank)
    got = {(r.month, r.merchant): (r.total, r.txns, r.rank) for r in top_merchants_monthly(spark, d).collect()}
    assert got == want


def test_dq_error_rate_daily(spark, raw):
    import duckdb

    d, recs, feeds = raw
    days = dict(duckdb.sql(f"SELECT file_path, CAST(modification_time AS DATE) FROM read_parquet('{d}/landing_files.parquet')").fetchall())
    want = defaultdict(lambda: [0, 0])
    for o, path, _, rec in recs:
        rules = feeds[o][2]
        if rules is None or path not in days:
            continue
        failed = any(
            bruteforce.fails(name, arg, rec[col]) for col, checks in rules.items() if col in rec for name, arg in checks
        )
        row = want[(o, days[path])]
        row[0] += 1
        row[1] += failed
    got = {(r.object_name, r.day): [r.records, r.error_records] for r in dq_error_rate_daily(spark, d).collect()}
    assert got == dict(want)


def test_infer_column_types(spark, raw):
    import re

    from layerflow.plans.profiling import infer_column_types

    d, recs, feeds = raw
    values = defaultdict(list)
    for o, _, _, rec in recs:
        for col, v in rec.items():
            t = bruteforce.jtrim(v)
            if t != "" and t.lower() not in ("null", "nul", "n/a"):
                values[(o, col)].append(t)
    want = {}
    for o, (_, cols, rules) in feeds.items():
        if not any(r[0] == o for r in recs):
            continue
        dates = {c: [a for n, a in checks if n == "DATE"][-1] for c, checks in (rules or {}).items()
                 if any(n == "DATE" for n, _ in checks)}
        for col in cols:
            vs = values.get((o, col), [])
            is_big = [bool(re.fullmatch(r"-?[0-9]+", v)) and -(2**63) <= int(v) < 2**63 for v in vs]
            is_dec = [bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v)) for v in vs]
            is_ts = [col in dates and bruteforce.whole(v, dates[col]) is not None for v in vs]
            if not vs:
                kind, bad = "string", 0
            elif all(is_big):
                kind, bad = "bigint", 0
            elif all(is_dec):
                kind, bad = "decimal", is_big.count(False)
            elif col in dates and all(is_ts):
                kind, bad = "timestamp", is_dec.count(False)
            else:
                kind, bad = "string", (is_ts.count(False) if col in dates else is_dec.count(False))
            want[(o, col)] = (kind, len(vs), bad)
    got = {(r.object_name, r.column_name): (r.inferred, r.values, r.nonconforming) for r in infer_column_types(spark, d).collect()}
    assert got == want
