"""Reports over the framework's audit table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.audit import current_state, latest_per_layer, ledger, millis_between, parse_audit_time
from layerflow.sources.tables import audit_log, read_table


def audit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed audit rows: parsed times, true durations, normalised status names."""
    return ledger(audit_log(spark, data_dir))


def audit_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of each batch and layer, with ``open`` for runs still RUNNING."""
    return current_state(ledger(audit_log(spark, data_dir)))


def audit_batch_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(batch id, layer) pairs held by several audit rows, which corrupt updates keyed on them."""
    a = audit_log(spark, data_dir)
    return (
        a.groupBy(F.col("audBatchId").alias("batch_id"), F.col("audDataLayerName").alias("layer"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("audObjectName").alias("objects"),
            F.sort_array(F.collect_set("audJobStatusCode")).alias("statuses"),
        )
        .where(F.col("rows") > 1)
    )


def audit_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For loaded consecutive layers of a batch, rows handed over against rows received."""
    latest = latest_per_layer(ledger(audit_log(spark, data_dir))).where(F.col("status") == "LOADED")
    pairs = spark.createDataFrame([("raw_load", "ref_load"), ("ref_load", "enr_load")], "from_layer string, to_layer string")
    src = latest.select("batch_id", "object_name", F.col("layer").alias("from_layer"), F.col("tgt_count").alias("handed"))
    dst = latest.select("batch_id", F.col("layer").alias("to_layer"), F.col("src_count").alias("received"))
    return (
        src.join(F.broadcast(pairs), "from_layer")
        .join(dst, ["batch_id", "to_layer"])
        .select("batch_id", "object_name", "from_layer", "to_layer", "handed", "received",
                (F.col("handed") == F.col("received")).alias("balanced"))
    )


def batch_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per batch: layers in start order, how far it got, final status and elapsed time."""
    latest = latest_per_layer(ledger(audit_log(spark, data_dir)))
    # At most one row per layer of a batch, so each collected list is bounded by the layer count.
    per_batch = latest.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(F.struct("start_ts", "layer", "status", "object_name", "end_ts"))).alias("rows"),
        F.min("start_ts").alias("started"),
        F.max("end_ts").alias("max_end"),
    )
    last = F.element_at("rows", -1)
    return per_batch.select(
        "batch_id",
        F.element_at("rows", 1)["object_name"].alias("object_name"),
        F.transform("rows", lambda r: r["layer"]).alias("layers"),
        last["layer"].alias("last_layer"),
        last["status"].alias("final_status"),
        "started",
        F.when(last["status"] != "RUNNING", F.col("max_end")).alias("ended"),
    ).withColumn("elapsed_ms", millis_between(F.col("started"), F.col("ended")))


def layer_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration percentiles (linear interpolation) per feed and layer over finished runs."""
    rows = ledger(audit_log(spark, data_dir)).where((F.col("status") != "RUNNING") & (F.col("duration_ms") >= 0))
    return rows.groupBy("object_name", "layer").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile(F.col("duration_ms"), F.lit(0.5)).alias("p50_ms"),
        F.percentile(F.col("duration_ms"), F.lit(0.95)).alias("p95_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def object_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer runs per feed and ISO week (Monday), loaded and failed by cause."""
    rows = ledger(audit_log(spark, data_dir)).where(F.col("start_ts").isNotNull())
    return (
        rows.groupBy("object_name", F.to_date(F.date_trunc("week", "start_ts")).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("status") == "LOADED").alias("loaded"),
            F.count_if(F.col("status") == "FAILED_THRESHOLD").alias("failed_threshold"),
            F.count_if(F.col("status") == "FAILED_WRITE").alias("failed_write"),
            F.count_if(F.col("status") == "FAILED").alias("failed_other"),
            F.count_if(F.col("status") == "RUNNING").alias("running"),
        )
        .withColumn("success_rate", F.col("loaded") / F.col("runs"))
    )


DEFAULT_AS_OF = dt.datetime(2026, 7, 1)


def stuck_runs(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, limit_hours: float = 6.0) -> DataFrame:
    """Runs still RUNNING more than ``limit_hours`` before ``as_of``; repeats stay repeated."""
    rows = ledger(audit_log(spark, data_dir))
    as_of_ts = F.lit(as_of).cast("timestamp_ntz").cast("timestamp")
    cutoff = F.lit(as_of - dt.timedelta(hours=limit_hours)).cast("timestamp_ntz").cast("timestamp")
    hours = millis_between(F.col("start_ts"), as_of_ts) / F.lit(3_600_000.0)
    return rows.where((F.col("status") == "RUNNING") & (F.col("start_ts") < cutoff)).select(
        "batch_id", "object_name", "layer", "start_ts", hours.alias("hours_open")
    )


# Load type that runs from a layer to the last planned layer, keyed by (first, last).
_LOAD_TYPE_SPAN = {
    ("raw_load", "raw_load"): "RAW",
    ("raw_load", "ref_load"): "RAW_REF",
    ("raw_load", "enr_load"): "RAW_REF_ENR",
    ("ref_load", "ref_load"): "REF",
    ("ref_load", "enr_load"): "REF_ENR",
    ("enr_load", "enr_load"): "ENR",
}
_PLANNED = {
    "RAW": ["raw_load"],
    "RAW_REF": ["raw_load", "ref_load"],
    "RAW_REF_ENR": ["raw_load", "ref_load", "enr_load"],
    "REF": ["ref_load"],
    "REF_ENR": ["ref_load", "enr_load"],
    "ENR": ["enr_load"],
}


def resume_pending_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feed's latest batch, the first planned layer not LOADED and the load type to rerun."""
    a = audit_log(spark, data_dir).where(F.col("audBatchId") != "")
    start = parse_audit_time(F.col("audJobStartTimeStamp"))
    batches = a.groupBy("audObjectName", "audBatchId").agg(F.min(start).alias("start"))
    latest = batches.groupBy("audObjectName").agg(F.max(F.struct("start", "audBatchId")).alias("b")).select(
        F.col("audObjectName").alias("object_name"), F.col("b.audBatchId").alias("batch_id")
    )
    layer_rows = a.select(
        F.col("audObjectName").alias("object_name"), F.col("audBatchId").alias("batch_id"),
        F.col("audDataLayerName").alias("layer"), start.alias("start"), F.col("audJobStatusCode").alias("status"),
    )
    status_of = (
        layer_rows.join(latest, ["object_name", "batch_id"], "left_semi")
        .groupBy("object_name", "batch_id", "layer")
        .agg(F.max(F.struct("start", "status")).alias("s"))
        .groupBy("object_name", "batch_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("layer", F.col("s.status")))).alias("statuses"))
    )
    cfg = read_table(spark, data_dir, "feed_config").select("object_name", F.upper(F.trim("load_type")).alias("lt"))
    planned = None
    for name, layers in _PLANNED.items():
        arr = F.array(*[F.lit(x) for x in layers])
        planned = F.when(F.col("lt") == name, arr) if planned is None else planned.when(F.col("lt") == name, arr)
    cfg = cfg.select("object_name", planned.alias("planned"))
    joined = status_of.join(cfg, "object_name")
    pending = F.filter("planned", lambda l: F.coalesce(F.col("statuses")[l], F.lit("")) != "LOADED")
    resume = F.try_element_at(pending, F.lit(1))
    last = F.element_at("planned", -1)
    span = None
    for (first, end), name in _LOAD_TYPE_SPAN.items():
        cond = (resume == first) & (last == end)
        span = F.when(cond, F.lit(name)) if span is None else span.when(cond, F.lit(name))
    return joined.select(
        "object_name", "batch_id", resume.alias("resume_layer"), span.alias("resume_load_type"),
        F.col("statuses")[resume].alias("last_status"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the audit queries return, used by the tests.
# ---------------------------------------------------------------------------------------------

LEDGER_CTE = """
ledger AS (
  SELECT
    NULLIF(audBatchId, '') AS batch_id,
    audObjectName AS object_name,
    audDataLayerName AS layer,
    CASE audJobStatusCode
      WHEN 'LOADED' THEN 'LOADED' WHEN 'Running' THEN 'RUNNING'
      WHEN 'failed-Threshold No Met' THEN 'FAILED_THRESHOLD'
      WHEN 'NOT LOADED-ERROR WRITING TO HIVE TABLE' THEN 'FAILED_WRITE'
      WHEN 'failed-Error Ocuured while processing' THEN 'FAILED'
      ELSE 'UNKNOWN' END AS status,
    try_strptime(audJobStartTimeStamp, '%Y-%m-%d %H:%M:%S.%g') AS start_ts,
    CASE WHEN audJobStatusCode = 'Running' THEN NULL
         ELSE try_strptime(audJobEndTimestamp, '%Y-%m-%d %H:%M:%S.%g') END AS end_ts,
    audSrcRowCount AS src_count, audTgtRowCount AS tgt_count, audErrorRecords AS err_count,
    audCreatedBy AS created_by
  FROM audit_log
)"""

AUDIT_LEDGER_SQL = f"""
WITH {LEDGER_CTE}
SELECT batch_id, object_name, layer, status, start_ts, end_ts,
       CAST(epoch_ms(end_ts) - epoch_ms(start_ts) AS BIGINT) AS duration_ms,
       src_count, tgt_count, err_count, created_by
FROM ledger
"""

AUDIT_CURRENT_STATE_SQL = f"""
WITH {LEDGER_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY batch_id, layer
    ORDER BY start_ts DESC NULLS LAST, (status <> 'RUNNING') DESC, end_ts DESC NULLS LAST) AS rn
  FROM ledger WHERE batch_id IS NOT NULL
)
SELECT batch_id, layer, object_name, status, start_ts, end_ts, src_count, tgt_count, err_count,
       status = 'RUNNING' AS open
FROM ranked WHERE rn = 1
"""

AUDIT_BATCH_ID_COLLISIONS_SQL = """
SELECT audBatchId AS batch_id, audDataLayerName AS layer, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT audObjectName) AS BIGINT) AS objects,
       list_sort(list_distinct(list(audJobStatusCode))) AS statuses
FROM audit_log GROUP BY 1, 2 HAVING count(*) > 1
"""

LATEST_PER_LAYER_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, layer ORDER BY start_ts DESC NULLS LAST) AS rn
    FROM ledger WHERE batch_id IS NOT NULL) WHERE rn = 1
)"""

AUDIT_COUNT_RECONCILIATION_SQL = f"""
WITH {LEDGER_CTE}, {LATEST_PER_LAYER_CTE},
pairs(from_layer, to_layer) AS (VALUES ('raw_load', 'ref_load'), ('ref_load', 'enr_load'))
SELECT f.batch_id, f.object_name, p.from_layer, p.to_layer, f.tgt_count AS handed, t.src_count AS received,
       f.tgt_count = t.src_count AS balanced
FROM pairs p
JOIN latest f ON f.layer = p.from_layer AND f.status = 'LOADED'
JOIN latest t ON t.layer = p.to_layer AND t.status = 'LOADED' AND t.batch_id = f.batch_id
"""

BATCH_TIMELINE_SQL = f"""
WITH {LEDGER_CTE}, {LATEST_PER_LAYER_CTE},
agg AS (
  SELECT batch_id,
         arg_min(object_name, start_ts) AS object_name,
         list(layer ORDER BY start_ts, layer) AS layers,
         arg_max(layer, start_ts) AS last_layer,
         arg_max(status, start_ts) AS final_status,
         min(start_ts) AS started,
         max(end_ts) AS max_end
  FROM latest GROUP BY batch_id
)
SELECT batch_id, object_name, layers, last_layer, final_status, started,
       CASE WHEN final_status = 'RUNNING' THEN NULL ELSE max_end END AS ended,
       CAST(epoch_ms(CASE WHEN final_status = 'RUNNING' THEN NULL ELSE max_end END) - epoch_ms(started) AS BIGINT) AS elapsed_ms
FROM agg
"""

LAYER_DURATION_STATS_SQL = f"""
WITH {LEDGER_CTE},
d AS (SELECT object_name, layer, CAST(epoch_ms(end_ts) - epoch_ms(start_ts) AS BIGINT) AS ms, status FROM ledger)
SELECT object_name, layer, CAST(count(*) AS BIGINT) AS runs,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM d WHERE status <> 'RUNNING' AND ms >= 0 GROUP BY 1, 2
"""

OBJECT_SUCCESS_RATE_SQL = f"""
WITH {LEDGER_CTE}
SELECT object_name, CAST(date_trunc('week', start_ts) AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'LOADED') AS BIGINT) AS loaded,
       CAST(count(*) FILTER (WHERE status = 'FAILED_THRESHOLD') AS BIGINT) AS failed_threshold,
       CAST(count(*) FILTER (WHERE status = 'FAILED_WRITE') AS BIGINT) AS failed_write,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed_other,
       CAST(count(*) FILTER (WHERE status = 'RUNNING') AS BIGINT) AS running,
       count(*) FILTER (WHERE status = 'LOADED') / count(*) AS success_rate
FROM ledger WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""

STUCK_RUNS_SQL = f"""
WITH {LEDGER_CTE}
SELECT batch_id, object_name, layer, start_ts,
       (epoch_ms(TIMESTAMP '2026-07-01 00:00:00') - epoch_ms(start_ts)) / 3600000.0 AS hours_open
FROM ledger
WHERE status = 'RUNNING' AND start_ts < TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 6 HOUR
"""
