"""Spend in US dollars and uncorrected master errors, against plain loops over the checked records."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re
from collections import Counter

import duckdb
import pytest

from layerflow.plans.cards import card_spend_in_usd
from layerflow.plans.masters import uncorrected_master_errors
from tests.bruteforce import amount, jtrim, raw_records, refined
from tests.compare import diff, spark_rows
from tests.conftest import data_root

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def file_times(d: str) -> dict:
    return dict(duckdb.sql(f"SELECT file_path, modification_time FROM '{d}/landing_files.parquet'").fetchall())


def moment(text: str | None) -> dt.datetime | None:
    """A timestamp or a date alone, with one or two digits a part."""
    parts = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)(?:[ T](?:(\d\d?):(\d\d?):(\d\d?))?)?", jtrim(text or ""), re.ASCII)
    try:
        return dt.datetime(*(int(part or 0) for part in parts.groups())) if parts else None
    except ValueError:
        return None


def whole(text: str) -> int | None:
    return int(jtrim(text)) if jtrim(text).lstrip("+-").isdigit() else None


@FOLDERS
def test_spend_in_usd(spark, folder):
    d = os.path.join(data_root(), folder)
    times, rates, want = file_times(d), {}, {}
    checked = refined(d)
    for (path, no), (feed, clean, _, _, v) in checked.items():
        if feed == "fx_rates" and clean:
            pair, at = jtrim(v["ccy_pair"]).upper(), moment(v["rate_dt"])
            try:
                rate = float(decimal.Decimal(jtrim(v["rate"])))
            except decimal.InvalidOperation:
                continue
            if at and rate > 0 and len(pair) == 6 and (pair[:3] == "USD") != (pair[3:] == "USD"):
                rates.setdefault(pair.replace("USD", ""), []).append((at, times[path], path, no, rate, pair.startswith("USD")))
    for feed, clean, _, _, v in checked.values():
        if feed != "card_txn" or not clean:
            continue
        acct, at, paid, code = whole(v["acct_id"]), moment(v["txn_ts"]), amount(v["amount"]), jtrim(v["currency"]).upper()
        if acct is None or at is None:
            continue
        known = max((r for r in rates.get(code, []) if r[0] <= at), default=None)
        usd = None if paid is None else float(paid) if code == "USD" else None if known is None else float(paid) / known[4] if known[5] else float(paid) * known[4]
        row = want.setdefault((acct, at.date().replace(day=1)), [0, 0, 0.0])
        row[0] += 1
        row[1] += usd is None
        row[2] += usd or 0.0
    got = {(r.acct_id, r.month): (r.txns, r.unconverted, r.total_usd) for r in card_spend_in_usd(spark, d).collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: tuple(v[:2]) for k, v in want.items()}
    assert {k: v[2] for k, v in got.items()} == pytest.approx({k: v[2] for k, v in want.items()})
    assert sum(n - u for n, u, _ in got.values()) > 0


@FOLDERS
def test_uncorrected_master_errors(spark, folder):
    d = os.path.join(data_root(), folder)
    times, masters = file_times(d), ("acct_master", "members", "hr_roster")
    first = {(path, no): jtrim(next(iter(fields.values()))) for feed, path, no, fields in raw_records(d)[0] if feed in masters}
    key = lambda place: first[place] if first[place].isdigit() and first[place].isascii() else None
    clean, want = {}, Counter()
    records = {place: r for place, r in refined(d).items() if r[0] in masters}
    for (path, no), r in records.items():
        if r[1] and key((path, no)):
            clean.setdefault((r[0], key((path, no))), []).append((times[path], path, no))
    for (path, no), r in records.items():
        if not r[1] and max(clean.get((r[0], key((path, no))), []), default=(dt.datetime.min,)) < (times[path], path, no):
            want[r[0], path, no, key((path, no)), r[2], r[3]] += 1
    got = spark_rows(uncorrected_master_errors(spark, d))
    assert got == want, diff(got, want)
