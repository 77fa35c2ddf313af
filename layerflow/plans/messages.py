"""Queries over integration-fabric deliveries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.json import payload_problem
from layerflow.functions.keys import hash_key, packed_key
from layerflow.functions.numbers import PLAIN_DECIMAL, label_by_limit as label_expr
from layerflow.functions.text import java_trim
from layerflow.operators.messages import (
    DELIVERY_ID,
    drop_redeliveries,
    entity_key,
    latest_entities,
    payload_fields,
    with_payload,
)
from layerflow.plans.sql_parts import jtrim
from layerflow.session import new_work_dir
from layerflow.sinks.current_tables import merge_messages, merged_messages
from layerflow.sources.tables import fabric_messages


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of re-deliveries: the earliest delivery, all columns unchanged."""
    return drop_redeliveries(fabric_messages(spark, data_dir))


def flatten_message_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's payload as typed columns; ``ok`` is false (and fields NULL) for non-objects."""
    m = with_payload(fabric_messages(spark, data_dir))
    cols = payload_fields(F.col("_json"))
    return m.select(DELIVERY_ID, "ok", *[F.when(F.col("ok"), c).alias(n) for n, c in cols.items()])


def malformed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages whose payload is not a JSON object: missing, json_null, not_object or invalid."""
    m = fabric_messages(spark, data_dir)
    return m.select(DELIVERY_ID, "src_sys_cd", payload_problem(F.col("payload")).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def ingest_fabric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries into an entity table, set bad ones aside, and return the entities that exist.

    Merging the same deliveries again changes nothing.
    """
    root = new_work_dir(spark, "entities")
    merge_messages(fabric_messages(spark, data_dir), root, 0)
    return latest_entities(merged_messages(spark, root))


DEFAULT_SNAPSHOT = dt.datetime(2026, 4, 1)


def entity_snapshot_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """The entity table as it stood at ``as_of``: only deliveries inserted by then are known."""
    m = fabric_messages(spark, data_dir).where(F.col("ins_gmt_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    return latest_entities(m)


def entity_version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities whose versions 1..max have holes, with the count and the first missing version.

    Versions are de-duplicated per entity, then the first hole is found with an anti join of each
    version's successor, so no entity's versions are gathered into one task.
    """
    m = fabric_messages(spark, data_dir).where(F.col("seq_no").isNotNull())
    versions = m.select(entity_key(F.col("entity_id")).alias("entity_id"), "seq_no").distinct()
    stats = versions.groupBy("entity_id").agg(
        F.max("seq_no").alias("max_seq"), F.count_if(F.col("seq_no") >= 1).alias("present"),
        F.max(F.col("seq_no") == 1).alias("has_one"),
    )
    positive = versions.where(F.col("seq_no") >= 1)
    successors = positive.select("entity_id", (F.col("seq_no") + 1).alias("seq_no"))
    holes = successors.join(positive, ["entity_id", "seq_no"], "left_anti")
    first_hole = holes.groupBy("entity_id").agg(F.min("seq_no").alias("succ_hole"))
    return (
        stats.join(first_hole, "entity_id", "left")
        .withColumn("missing", F.col("max_seq") - F.col("present"))
        .where(F.col("missing") > 0)
        .select(
            "entity_id",
            "max_seq",
            "present",
            "missing",
            F.when(~F.coalesce(F.col("has_one"), F.lit(False)), F.lit(1).cast("bigint")).otherwise(F.col("succ_hole")).alias("first_missing"),
        )
    )


def daily_entity_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: distinct entities and message counts by type, re-deliveries counted once."""
    m = drop_redeliveries(fabric_messages(spark, data_dir)).where(F.col("event_ts").isNotNull())
    return m.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count_distinct(entity_key(F.col("entity_id"))).alias("entities"),
        F.count_if(F.col("msg_type") == "CREATE").alias("creates"),
        F.count_if(F.col("msg_type") == "UPDATE").alias("updates"),
        F.count_if(F.col("msg_type") == "DELETE").alias("deletes"),
        F.count_if(F.col("msg_type") == "MERGE").alias("merges"),
    )


def approx_distinct_entities_daily(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct entities per event day from a mergeable HLL sketch (about 0.8% standard error).

    Small days stay in the sketch's exact coupon list; sketches merge during partial aggregation,
    so the work per task is bounded by the sketch size.
    """
    m = fabric_messages(spark, data_dir).where(F.col("event_ts").isNotNull())
    return m.groupBy(F.to_date("event_ts").alias("day")).agg(
        # The sketch skips empty strings; a fixed prefix keeps an empty key countable.
        F.hll_sketch_estimate(
            F.hll_sketch_agg(F.concat(F.lit("k"), entity_key(F.col("entity_id"))), lg_config_k)
        ).alias("entities_est")
    )


def amount_by_segment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of plain-decimal amounts per payload segment, currency and event day (re-deliveries once)."""
    m = with_payload(drop_redeliveries(fabric_messages(spark, data_dir))).where(F.col("event_ts").isNotNull())
    t = java_trim(F.col("amount"))
    counted = m.where(t.rlike(PLAIN_DECIMAL))
    segment = F.when(F.col("ok"), payload_fields(F.col("_json"))["segment"])
    return counted.groupBy(segment.alias("segment"), "currency", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(t.try_cast("decimal(38,2)")).cast("decimal(38,2)").alias("total"),
    )


def label_by_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each amount 'correct' above 100, 'incorrect' otherwise, NULL when not a Java number."""
    return fabric_messages(spark, data_dir).select(DELIVERY_ID, label_expr(F.col("amount")).alias("label"))


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed and hashed 64-bit keys for every distinct entity id as stored."""
    ids = fabric_messages(spark, data_dir).select("entity_id").distinct()
    return ids.select("entity_id", packed_key(F.col("entity_id")).alias("packed_key"), hash_key(F.col("entity_id")).alias("hash_key"))


def message_lateness_stats(spark: SparkSession, data_dir: str, window_seconds: int = 7200) -> DataFrame:
    """Delivery lag per source system and event day; late beyond the streaming window, skewed below 0."""
    m = fabric_messages(spark, data_dir).where(F.col("event_ts").isNotNull())
    lag = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ins_gmt_ts")) / F.lit(1_000_000.0)
    return m.withColumn("lag", lag).groupBy("src_sys_cd", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_if(F.col("lag") > window_seconds).alias("late"),
        F.count_if(F.col("lag") < 0).alias("skewed"),
        F.max("lag").alias("max_lag_seconds"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the message queries return, used by the tests.
# ---------------------------------------------------------------------------------------------

_CONTENT = "src_sys_cd, msg_type, entity_id, event_ts, seq_no, amount, currency, merged_into, payload"
_KEY = "upper(" + jtrim("entity_id") + ")"

DEDUP_ROWS_SQL = f"""
SELECT intgtn_fbrc_msg_id, ins_gmt_ts, {_CONTENT} FROM (
  SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY ins_gmt_ts, intgtn_fbrc_msg_id) AS rn
  FROM fabric_messages) WHERE rn = 1
"""

DAILY_ENTITY_ACTIVITY_SQL = f"""
WITH d AS (SELECT DISTINCT {_CONTENT} FROM fabric_messages)
SELECT CAST(event_ts AS DATE) AS day, CAST(count(DISTINCT {_KEY}) AS BIGINT) AS entities,
       CAST(count(*) FILTER (WHERE msg_type = 'CREATE') AS BIGINT) AS creates,
       CAST(count(*) FILTER (WHERE msg_type = 'UPDATE') AS BIGINT) AS updates,
       CAST(count(*) FILTER (WHERE msg_type = 'DELETE') AS BIGINT) AS deletes,
       CAST(count(*) FILTER (WHERE msg_type = 'MERGE') AS BIGINT) AS merges
FROM d WHERE event_ts IS NOT NULL GROUP BY 1
"""

ENTITY_VERSION_GAPS_SQL = f"""
WITH v AS (SELECT DISTINCT {_KEY} AS e, seq_no FROM fabric_messages WHERE seq_no IS NOT NULL),
s AS (SELECT e, max(seq_no) AS max_seq, CAST(count(*) FILTER (WHERE seq_no >= 1) AS BIGINT) AS present FROM v GROUP BY e),
g AS (SELECT e, unnest(generate_series(1, max_seq)) AS seq_no FROM s WHERE max_seq >= 1),
m AS (SELECT e, min(seq_no) AS first_missing FROM (SELECT * FROM g EXCEPT SELECT e, seq_no FROM v) GROUP BY e)
SELECT s.e AS entity_id, max_seq, present, max_seq - present AS missing, first_missing
FROM s JOIN m USING (e) WHERE max_seq - present > 0
"""

MESSAGE_LATENESS_STATS_SQL = """
WITH m AS (
  SELECT src_sys_cd, CAST(event_ts AS DATE) AS day, (epoch_us(ins_gmt_ts) - epoch_us(event_ts)) / 1000000.0 AS lag
  FROM fabric_messages WHERE event_ts IS NOT NULL
)
SELECT src_sys_cd, day, CAST(count(*) AS BIGINT) AS deliveries, CAST(count(*) FILTER (WHERE lag > 7200) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS skewed, max(lag) AS max_lag_seconds
FROM m GROUP BY 1, 2
"""

LABEL_BY_LIMIT_SQL = f"""
WITH t AS (SELECT intgtn_fbrc_msg_id, {jtrim('amount')} AS t FROM fabric_messages)
SELECT intgtn_fbrc_msg_id,
  CASE
    WHEN regexp_full_match(t, '[+-]?NaN') THEN 'incorrect'
    WHEN regexp_full_match(t, '[+-]?Infinity') THEN CASE WHEN starts_with(t, '-') THEN 'incorrect' ELSE 'correct' END
    WHEN regexp_full_match(t, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?') THEN
      CASE WHEN CAST(regexp_replace(t, '[fFdD]$', '') AS DOUBLE) > 100 THEN 'correct' ELSE 'incorrect' END
  END AS label
FROM t
"""


def _merge_links(spark: SparkSession, data_dir: str, deduplicate: bool) -> DataFrame:
    m = fabric_messages(spark, data_dir)
    if deduplicate:
        m = drop_redeliveries(m)
    return m.where((F.col("msg_type") == "MERGE") & F.col("merged_into").isNotNull()).select(
        entity_key(F.col("entity_id")).alias("src"), entity_key(F.col("merged_into")).alias("dst"),
        "seq_no", "event_ts", "ins_gmt_ts",
    )


def merge_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of entities linked by any merge in either direction; cluster id is the smallest key."""
    from layerflow.operators.graph import connected_components

    links = _merge_links(spark, data_dir, deduplicate=False).select("src", "dst").distinct()
    comps = connected_components(links)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("entity_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def resolve_entity_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final surviving entity of each merged entity, following its latest merge link until none is left.

    An entity's latest MERGE (by version, event time, insert time; NULLs lowest) defines its one
    outgoing link; a walk that enters a cycle ends at the cycle's smallest key.
    """
    from layerflow.operators.graph import resolve_functional

    links = _merge_links(spark, data_dir, deduplicate=True)
    latest = links.groupBy("src").agg(F.max(F.struct("seq_no", "event_ts", "ins_gmt_ts", "dst")).alias("w")).select(
        "src", F.col("w.dst").alias("dst")
    )
    resolved = resolve_functional(latest)
    return resolved.select(F.col("node").alias("entity_id"), "survivor", "hops")


def sink_partitioned_table(spark: SparkSession, data_dir: str, split_at: dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Write messages partitioned by event date in two loads; the second replaces only its partitions.

    Load 1 (inserted before ``split_at``) creates the table; load 2 overwrites dynamically. The
    table is returned as read back.
    """
    from layerflow.sinks.writers import write_table

    path = new_work_dir(spark, "sink_partitioned_table")
    m = fabric_messages(spark, data_dir).select(DELIVERY_ID, "ins_gmt_ts", F.to_date("event_ts").alias("event_date"))
    cut = F.lit(split_at).cast("timestamp_ntz")
    write_table(m.where(F.col("ins_gmt_ts") < cut).drop("ins_gmt_ts"), path, overwrite=True, partition_by=["event_date"])
    write_table(m.where(F.col("ins_gmt_ts") >= cut).drop("ins_gmt_ts"), path, overwrite=True, partition_by=["event_date"])
    return spark.read.schema(f"{DELIVERY_ID} bigint, event_date date").parquet(path)


MERGE_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT DISTINCT upper({jtrim('entity_id')}) AS a, upper({jtrim('merged_into')}) AS b
  FROM fabric_messages WHERE msg_type = 'MERGE' AND merged_into IS NOT NULL
),
und AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(v, r) AS (
  SELECT a, a FROM und
  UNION SELECT reach.v, und.b FROM reach JOIN und ON reach.r = und.a
),
comp AS (SELECT v, min(r) AS cid FROM reach GROUP BY v)
SELECT v AS entity_id, cid AS cluster_id, CAST(count(*) OVER (PARTITION BY cid) AS BIGINT) AS cluster_size FROM comp
"""

SINK_PARTITIONED_TABLE_SQL = """
WITH m AS (SELECT intgtn_fbrc_msg_id, ins_gmt_ts, CAST(event_ts AS DATE) AS event_date FROM fabric_messages),
l1 AS (SELECT * FROM m WHERE ins_gmt_ts < TIMESTAMP '2026-04-01 00:00:00'),
l2 AS (SELECT * FROM m WHERE ins_gmt_ts >= TIMESTAMP '2026-04-01 00:00:00')
SELECT intgtn_fbrc_msg_id, event_date FROM l2
UNION ALL
SELECT intgtn_fbrc_msg_id, event_date FROM l1
WHERE NOT EXISTS (SELECT 1 FROM l2 WHERE l2.event_date IS NOT DISTINCT FROM l1.event_date)
"""


PAYLOAD_FIELDS_SQL = (
    ("name", "$.name", "string"),
    ("segment", "$.segment", "string"),
    ("country", "$.country", "string"),
    ("score", "$.score", "number"),
    ("tags", "$.tags", "array<string>"),
    ("address_line1", "$.address.line1", "string"),
    ("postcode", "$.address.postcode", "string"),
)

_JSON_CTE = """
j AS (
  SELECT *,
         CASE WHEN payload IS NULL OR regexp_matches(payload, '[:\\[,]\\s*-?(NaN|Infinity)') THEN NULL
              ELSE TRY_CAST(payload AS JSON) END AS js
  FROM {source}
)"""


def _typed_sql(path: str, kind: str) -> str:
    if kind == "string":
        return f"CASE WHEN json_type(js, '{path}') = 'VARCHAR' THEN json_extract_string(js, '{path}') END"
    if kind == "number":
        return (f"CASE WHEN json_type(js, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
                f"THEN CAST(json_extract(js, '{path}') AS DOUBLE) END")
    return f"CASE WHEN json_type(js, '{path}') = 'ARRAY' THEN json_extract_string(js, '{path}[*]') END"


FLATTEN_MESSAGE_PAYLOAD_SQL = f"""
WITH {_JSON_CTE.format(source='fabric_messages')}
SELECT intgtn_fbrc_msg_id, coalesce(json_type(js) = 'OBJECT', false) AS ok,
       {', '.join(f"CASE WHEN json_type(js) = 'OBJECT' THEN {_typed_sql(p, k)} END AS {n}" for n, p, k in PAYLOAD_FIELDS_SQL)}
FROM j
"""

MALFORMED_PAYLOADS_SQL = f"""
WITH {_JSON_CTE.format(source='fabric_messages')},
r AS (
  SELECT intgtn_fbrc_msg_id, src_sys_cd,
         CASE WHEN payload IS NULL OR {jtrim('payload')} = '' THEN 'missing'
              WHEN js IS NULL THEN 'invalid'
              WHEN json_type(js) = 'NULL' THEN 'json_null'
              WHEN json_type(js) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM j
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def _ingest_sql(where: str) -> str:
    return f"""
WITH src AS (SELECT * FROM fabric_messages WHERE {where}),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {_CONTENT} ORDER BY ins_gmt_ts, intgtn_fbrc_msg_id) AS rn FROM src)
  WHERE rn = 1
),
{_JSON_CTE.format(source='d')},
good AS (
  SELECT *, upper({jtrim('entity_id')}) AS e FROM j
  WHERE event_ts IS NOT NULL AND seq_no IS NOT NULL AND json_type(js) = 'OBJECT'
),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY e ORDER BY seq_no DESC, event_ts DESC, ins_gmt_ts DESC,
                                 intgtn_fbrc_msg_id DESC) AS rn2 FROM good)
  WHERE rn2 = 1
)
SELECT e AS entity_id, seq_no, event_ts, msg_type,
       {_typed_sql('$.name', 'string')} AS name, {_typed_sql('$.segment', 'string')} AS segment,
       {_typed_sql('$.country', 'string')} AS country,
       CASE WHEN regexp_full_match({jtrim('amount')}, '-?[0-9]+([.][0-9]+)?')
            THEN CAST({jtrim('amount')} AS DECIMAL(18, 2)) END AS amount,
       merged_into
FROM w WHERE msg_type <> 'DELETE'
"""


INGEST_FABRIC_MESSAGES_SQL = _ingest_sql("true")
ENTITY_SNAPSHOT_AS_OF_SQL = _ingest_sql("ins_gmt_ts <= TIMESTAMP '2026-04-01 00:00:00'")


AMOUNT_BY_SEGMENT_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT {_CONTENT} FROM fabric_messages),
{_JSON_CTE.format(source='d')}
SELECT CASE WHEN json_type(js) = 'OBJECT' THEN {_typed_sql('$.segment', 'string')} END AS segment,
       currency, CAST(event_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS messages,
       CAST(sum(CAST({jtrim('amount')} AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS total
FROM j
WHERE event_ts IS NOT NULL AND regexp_full_match({jtrim('amount')}, '-?[0-9]+([.][0-9]+)?')
GROUP BY 1, 2, 3
"""
