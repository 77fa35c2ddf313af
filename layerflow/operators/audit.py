"""The audit ledger: typed audit rows, latest state per batch and layer, and layer hand-over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
LOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
OPEN_LOAD_TIME = "9999-12-31 00:00:00"

# Stored status texts and the normalised names the ledger uses for them.
STATUS_NAMES = {
    "LOADED": "LOADED",
    "Running": "RUNNING",
    "failed-Threshold No Met": "FAILED_THRESHOLD",
    "NOT LOADED-ERROR WRITING TO HIVE TABLE": "FAILED_WRITE",
    "failed-Error Ocuured while processing": "FAILED",
}
LAYER_ORDER = ("raw_load", "ref_load", "enr_load")


def normalise_status(c: Column) -> Column:
    expr = None
    for stored, name in STATUS_NAMES.items():
        expr = F.when(c == stored, F.lit(name)) if expr is None else expr.when(c == stored, F.lit(name))
    return expr.otherwise(F.lit("UNKNOWN"))


def parse_audit_time(c: Column) -> Column:
    return F.try_to_timestamp(c, F.lit(AUDIT_TIME_FORMAT))


def millis_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MILLISECOND", start, end)


def ledger(audit_log: DataFrame) -> DataFrame:
    """One typed row per stored audit row (repeats kept)."""
    status = normalise_status(F.col("audJobStatusCode"))
    start = parse_audit_time(F.col("audJobStartTimeStamp"))
    end = F.when(status != "RUNNING", parse_audit_time(F.col("audJobEndTimestamp")))
    return audit_log.select(
        F.when(F.col("audBatchId") != "", F.col("audBatchId")).alias("batch_id"),
        F.col("audObjectName").alias("object_name"),
        F.col("audDataLayerName").alias("layer"),
        status.alias("status"),
        start.alias("start_ts"),
        end.alias("end_ts"),
        millis_between(start, end).alias("duration_ms"),
        F.col("audSrcRowCount").alias("src_count"),
        F.col("audTgtRowCount").alias("tgt_count"),
        F.col("audErrorRecords").alias("err_count"),
        F.col("audCreatedBy").alias("created_by"),
    )


STATE_COLUMNS = ("object_name", "status", "start_ts", "end_ts", "src_count", "tgt_count", "err_count")


def current_state(ledger_rows: DataFrame) -> DataFrame:
    """Latest row per (batch_id, layer): greatest start, then a closed status over RUNNING, then greater end.

    A grouped ``max`` over an ordering struct picks it; it pre-aggregates before the shuffle, so a
    batch id shared by many runs costs one row per task.
    """
    rows = ledger_rows.where(F.col("batch_id").isNotNull())
    order = F.struct(
        F.col("start_ts"), (F.col("status") != "RUNNING").alias("closed"), F.col("end_ts"),
        *[F.col(c) for c in STATE_COLUMNS if c not in ("start_ts", "end_ts")],
    )
    latest = rows.groupBy("batch_id", "layer").agg(F.max(F.struct(order.alias("o"), *[F.col(c) for c in STATE_COLUMNS])).alias("r"))
    return latest.select(
        "batch_id", "layer", *[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS],
        (F.col("r.status") == "RUNNING").alias("open"),
    )


def latest_per_layer(ledger_rows: DataFrame) -> DataFrame:
    """Per (batch_id, layer) the row with the greatest start_ts (batch ids not NULL)."""
    rows = ledger_rows.where(F.col("batch_id").isNotNull())
    cols = [c for c in rows.columns if c not in ("batch_id", "layer")]
    latest = rows.groupBy("batch_id", "layer").agg(F.max(F.struct(F.col("start_ts").alias("_s"), *[F.col(c) for c in cols])).alias("r"))
    return latest.select("batch_id", "layer", *[F.col(f"r.{c}").alias(c) for c in cols])
