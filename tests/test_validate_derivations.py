"""Derivation checks: entries split at the first '=', analysed against the refined schema."""

from __future__ import annotations

import os

from layerflow.plans.monitoring import validate_derivations
from tests.conftest import data_root


def test_derivations_of_the_catalog(spark):
    rows = validate_derivations(spark, os.path.join(data_root(), "sf0.01")).collect()
    by_name = {(r.object_name, r.name): r for r in rows}
    big = by_name[("payments", "big_payment")]
    assert big.expression == "amount>=1000" and big.valid and big.result_type == "boolean"
    assert by_name[("card_txn", "load_year")].result_type == "int"
    assert all(r.valid == (r.problem is None) for r in rows)


def test_unknown_column_is_flagged(spark, tmp_path):
    src = os.path.join(data_root(), "sf0.01")
    d = str(tmp_path)
    spark.read.parquet(f"{src}/feed_config.parquet").write.parquet(f"{d}/feed_config.parquet")
    # Made-up rule rows for the test: one derivation names a column the refined schema lacks.
    spark.createDataFrame([("members", "yr=year(joined)#bad=upper(no_such_col)")], "obj_nm string, dt_list string") \
        .write.parquet(f"{d}/derivation_rules.parquet")
    got = {r.name: (r.valid, (r.problem or "").split(":")[0]) for r in validate_derivations(spark, d).collect()}
    assert got == {"yr": (True, ""), "bad": (False, "analysis_error")}
