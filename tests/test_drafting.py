"""Drafted rules hold on the records they were learned from."""

from __future__ import annotations

import os

from layerflow.plans.drafting import draft_quality_rules
from layerflow.sources.catalog import parse_checks, parse_date_formats
from tests.bruteforce import fails, raw_records
from tests.conftest import data_root


def test_drafts_without_any_rules(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.01")
    for table in ("feed_config", "source_mappings", "derivation_rules", "landing_lines"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    spark.read.parquet(f"{source}/quality_rules.parquet").limit(0).write.parquet(f"{tmp_path}/quality_rules.parquet")
    drafts = {r.object_name: r for r in draft_quality_rules(spark, str(tmp_path)).collect()}
    values: dict[str, list[dict]] = {}
    for feed, _, _, fields in raw_records(source)[0]:
        values.setdefault(feed, []).append(fields)
    assert set(drafts) == set(values)
    for feed, draft in drafts.items():
        rules, problems = parse_checks(draft.dq_checks)
        assert draft.reason == "no_rules" and draft.records == len(values[feed]) and not problems
        for rule in rules:
            for check in rule.checks:
                bad = sum(fails(check.name, check.arg, fields[rule.column]) for fields in values[feed])
                assert bad <= 0.1 * len(values[feed]), (feed, rule.column, check)
    kinds = {(feed, rule.column): {c.name for c in rule.checks} for feed, d in drafts.items() for rule in parse_checks(d.dq_checks)[0]}
    assert kinds["card_txn", "txn_id"] == {"NULL", "INT"} and kinds["card_txn", "amount"] >= {"DECIMAL"}
    assert dict(parse_date_formats(drafts["card_txn"].date_fmt_columns))["txn_ts"] == "yyyy-MM-dd HH:mm:ss"
    assert dict(parse_date_formats(drafts["members"].date_fmt_columns))["joined"] == "dd/MM/yyyy"
    assert dict(parse_date_formats(drafts["vendor_invoices"].date_fmt_columns))["due_dt"] == "MM/dd/yyyy"


def test_only_feeds_in_need_get_a_draft(spark):
    reasons = lambda **limit: {r.object_name: r.reason for r in draft_quality_rules(spark, os.path.join(data_root(), "odd"), **limit).collect()}
    assert reasons() == {"fx_rates": "no_rules"}
    strict = reasons(max_failing=0.0)
    assert strict["card_txn"] == "rules_do_not_fit" and strict["fx_rates"] == "no_rules"
