"""Current state of each batch and layer, maintained from audit rows read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.audit import STATE_COLUMNS, ledger
from layerflow.session import new_work_dir
from layerflow.streaming.common import latest_per_key, read_batches, run_to_end, table_stream, write_batch

STATE_SCHEMA = (
    "batch_id string, layer string, object_name string, status string, start_ts timestamp, end_ts timestamp, "
    "src_count bigint, tgt_count bigint, err_count bigint, open boolean"
)


def stream_audit_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state per (batch, layer) from streamed audit rows, independent of their arrival order.

    The state is a running maximum over an ordering struct, which is order-independent; update mode
    emits changed keys each micro-batch and the latest emission per key is the current state.
    """
    out = new_work_dir(spark, "stream_audit_state")
    rows = ledger(table_stream(spark, data_dir, "audit_log")).where(F.col("batch_id").isNotNull())
    order = F.struct(
        F.col("start_ts"), (F.col("status") != "RUNNING").alias("closed"), F.col("end_ts"),
        *[F.col(c) for c in STATE_COLUMNS if c not in ("start_ts", "end_ts")],
    )
    state = rows.groupBy("batch_id", "layer").agg(F.max(F.struct(order.alias("o"), *[F.col(c) for c in STATE_COLUMNS])).alias("r")).select(
        "batch_id", "layer", *[F.col(f"r.{c}").alias(c) for c in STATE_COLUMNS], (F.col("r.status") == "RUNNING").alias("open")
    )
    writer = state.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, f"{out}/state", bid))
    run_to_end(writer, f"{out}/_checkpoint")
    emitted = read_batches(spark, f"{out}/state", STATE_SCHEMA)
    values = [c for c in STATE_COLUMNS] + ["open"]
    return latest_per_key(emitted, ["batch_id", "layer"], values)
