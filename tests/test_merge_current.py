"""Merging latest master records into the current table: later records win, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os

from layerflow.operators.messages import latest_entities
from layerflow.plans.masters import merge_current, upsert_latest_records
from layerflow.sinks.current_tables import MESSAGE_SCHEMA, merge_messages, merged_messages
from tests.compare import spark_rows
from tests.conftest import data_root

SCHEMA = "object_name string, business_key string, modification_time timestamp_ntz, file_path string, line_no bigint, fields array<string>"
T1, T2 = dt.datetime(2026, 1, 1, 6), dt.datetime(2026, 1, 2, 6)


def rows(df):
    return sorted((r.object_name, r.business_key, r.file_path, r.line_no, tuple(r.fields)) for r in df.collect())


def test_merge_current_is_idempotent_and_keeps_latest(spark):
    # Made-up account records for the test.
    current = spark.createDataFrame(
        [("acct_master", "1", T1, "/l/a_1.csv", 3, ["1", "Ana", "B001"]), ("acct_master", "2", T1, "/l/a_1.csv", 4, ["2", "Bo", "B002"])],
        SCHEMA,
    )
    incoming = spark.createDataFrame(
        [("acct_master", "1", T2, "/l/a_2.csv", 1, ["1", "Ana", "B009"]), ("acct_master", "3", T2, "/l/a_2.csv", 2, ["3", "Cy", "B003"]),
         ("acct_master", "2", T1, "/l/a_0.csv", 9, ["2", "Old", "B000"])],
        SCHEMA,
    )
    merged = merge_current(current, incoming)
    assert rows(merged) == [
        ("acct_master", "1", "/l/a_2.csv", 1, ("1", "Ana", "B009")),
        ("acct_master", "2", "/l/a_1.csv", 4, ("2", "Bo", "B002")),
        ("acct_master", "3", "/l/a_2.csv", 2, ("3", "Cy", "B003")),
    ]
    assert rows(merge_current(merged, incoming)) == rows(merged)


def test_entity_table_is_the_same_for_any_split_of_the_deliveries(spark, tmp_path):
    # Made-up deliveries: two messages tie on version and time, and the first is delivered again after the second.
    at = lambda hour: dt.datetime(2026, 1, 1, hour)
    body = '{"name": "x"}'
    rows = [(1, at(1), "CRM", "UPDATE", "c-1", at(0), 5, "1", "EUR", None, body), (2, at(2), "CRM", "UPDATE", "C-1 ", at(0), 5, "2", "EUR", None, body),
            (3, at(3), "CRM", "UPDATE", "c-1", at(0), 5, "1", "EUR", None, body), (4, at(4), "WEB", "CREATE", "C-1", at(0), 4, "9", "EUR", None, body),
            (5, at(1), "CRM", "DELETE", "C-2", at(0), 2, None, None, None, body), (6, at(2), "CRM", "UPDATE", "C-2", at(0), 1, "3", "EUR", None, body),
            (7, at(2), "CRM", "UPDATE", "C-3", None, 1, "3", "EUR", None, body)]
    whole = spark.createDataFrame(rows, MESSAGE_SCHEMA)

    def entities(root, *loads):
        for number, chosen in enumerate(loads):
            merge_messages(whole.where(chosen), root, number)
        return [(r.entity_id, r.seq_no, str(r.amount)) for r in latest_entities(merged_messages(spark, root)).collect()]

    assert entities(f"{tmp_path}/a", "true") == [("C-1", 5, "2.00")]
    assert entities(f"{tmp_path}/b", "intgtn_fbrc_msg_id in (2, 5)", "intgtn_fbrc_msg_id in (1, 6, 7)", "intgtn_fbrc_msg_id in (3, 4)") == [("C-1", 5, "2.00")]
    assert entities(f"{tmp_path}/c", "intgtn_fbrc_msg_id < 3", "intgtn_fbrc_msg_id >= 3", "true") == [("C-1", 5, "2.00")]
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/a/quarantine").collect()] == ["missing_event_ts"]


def test_master_table_is_unchanged_by_a_second_merge(spark, tmp_path):
    d = os.path.join(data_root(), "odd")
    first = spark_rows(upsert_latest_records(spark, d, str(tmp_path), 0))
    assert spark_rows(upsert_latest_records(spark, d, str(tmp_path), 1)) == first
