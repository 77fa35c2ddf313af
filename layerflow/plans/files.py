"""Reports over the landing area's file listing and the files' lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.operators.audit import ledger, parse_audit_time
from layerflow.plans.audit import LEDGER_CTE
from layerflow.plans.sql_parts import business_date as business_date_sql
from layerflow.operators.files import base_name, business_date, hours_between, line_stats
from layerflow.sources.tables import audit_log, landing_files, landing_lines

OBJECT = "object_name"


def daily_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and bytes landed per feed and modification day (lines counted per file first)."""
    files = landing_files(spark, data_dir)
    per_file = landing_lines(spark, data_dir).groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    return (
        files.join(per_file, "file_path", "left")
        .groupBy(OBJECT, F.to_date("modification_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.sum("size_bytes").alias("bytes"),
        )
    )


def missing_feed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business dates with no non-empty file for a feed, between its first and last delivered date."""
    files = landing_files(spark, data_dir).where(F.col("size_bytes") > 0)
    dated = files.select(OBJECT, business_date(F.col("file_path"), F.col(OBJECT)).alias("d")).where(F.col("d").isNotNull())
    present = dated.distinct()
    spans = dated.groupBy(OBJECT).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    # One row per calendar day of each feed's span: bounded by the span length, not by the data.
    days = spans.select(OBJECT, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.join(present, [OBJECT, "d"], "left_anti").select(OBJECT, F.col("d").alias("missing_date"))


def late_files(spark: SparkSession, data_dir: str, late_hours: float = 48.0) -> DataFrame:
    """Hours between each file's business date and its landing, flagged beyond ``late_hours``."""
    files = landing_files(spark, data_dir).withColumn("business_date", business_date(F.col("file_path"), F.col(OBJECT)))
    lag = hours_between(F.col("business_date").cast("timestamp_ntz"), F.col("modification_time"))
    return files.where(F.col("business_date").isNotNull()).select(
        "file_path", OBJECT, "business_date", lag.alias("lag_hours"), (lag > late_hours).alias("late")
    )


def empty_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed files without lines; ``marker`` for completion markers (base name starting with '_')."""
    files = landing_files(spark, data_dir)
    with_lines = landing_lines(spark, data_dir).select("file_path")
    return files.join(with_lines, "file_path", "left_anti").select(
        "file_path", OBJECT, "size_bytes", base_name(F.col("file_path")).startswith("_").alias("marker")
    )


def file_size_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed size of each file with lines against the bytes its lines account for."""
    stats = line_stats(landing_lines(spark, data_dir))
    return landing_files(spark, data_dir).join(stats, "file_path").select(
        "file_path", "size_bytes", "line_bytes", (F.col("size_bytes") == F.col("line_bytes")).alias("matches")
    )


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file an order-sensitive 192-bit content fingerprint plus line count and byte count.

    Two independent 64-bit hashes of (line_no, text) are summed per file, so the fingerprint is
    computed with partial aggregation and no file's lines are gathered in one task.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("value"))
    h2 = F.xxhash64(F.lit("content"), F.col("value"), F.col("line_no"))
    return lines.groupBy(OBJECT, "file_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("value").cast("bigint")).alias("bytes"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"),
        F.sum(h2.cast("decimal(38,0)")).alias("h2"),
    )


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose whole content repeats an earlier file of the same feed, with the delay after it."""
    prints = content_fingerprints(landing_lines(spark, data_dir))
    files = landing_files(spark, data_dir).select("file_path", "modification_time")
    f = prints.join(files, "file_path")
    key = [OBJECT, "n", "bytes", "h1", "h2"]
    originals = f.groupBy(*key).agg(F.min(F.struct("modification_time", "file_path")).alias("orig"))
    return (
        f.join(originals, key)
        .where(F.col("file_path") != F.col("orig.file_path"))
        .select(
            "file_path",
            OBJECT,
            F.col("orig.file_path").alias("original_path"),
            F.floor(F.timestamp_diff("MICROSECOND", F.col("orig.modification_time"), F.col("modification_time")) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def near_duplicate_files(
    spark: SparkSession, data_dir: str, bands: int = 16, rows_per_band: int = 4, min_similarity: float = 0.8
) -> DataFrame:
    """Pairs of files of one feed whose distinct-line sets overlap (Jaccard), found without all-pairs.

    MinHash signatures (bands x rows) are grouped by band to propose candidate pairs; each
    candidate's Jaccard similarity is then computed exactly from the line sets, and pairs at or above
    ``min_similarity`` are kept. Files sharing a band bucket are near-identical by construction.
    """
    k = bands * rows_per_band
    lines = landing_lines(spark, data_dir).select(OBJECT, "file_path", F.xxhash64("value").alias("h")).distinct()
    sizes = lines.groupBy(OBJECT, "file_path").agg(F.count(F.lit(1)).alias("size"))
    seeds = F.sequence(F.lit(1), F.lit(k))
    hashed = lines.select(
        OBJECT, "file_path", F.posexplode(F.transform(seeds, lambda i: F.xxhash64(i, F.col("h")))).alias("i", "mh")
    )
    sig = hashed.groupBy(OBJECT, "file_path", "i").agg(F.min("mh").alias("mh"))
    band_sig = sig.groupBy(OBJECT, "file_path", F.floor(F.col("i") / rows_per_band).alias("band")).agg(
        F.xxhash64(F.sort_array(F.collect_list(F.struct("i", "mh")))).alias("bucket")
    )
    a = band_sig.alias("a")
    b = band_sig.alias("b")
    candidates = (
        a.join(b, [F.col("a.object_name") == F.col("b.object_name"), F.col("a.band") == F.col("b.band"),
                   F.col("a.bucket") == F.col("b.bucket"), F.col("a.file_path") < F.col("b.file_path")])
        .select(F.col("a.object_name").alias(OBJECT), F.col("a.file_path").alias("file_a"), F.col("b.file_path").alias("file_b"))
        .distinct()
    )
    la = lines.select(F.col("file_path").alias("file_a"), "h")
    lb = lines.select(F.col("file_path").alias("file_b"), "h")
    inter = (
        candidates.join(la, "file_a").join(lb, ["file_b", "h"])
        .groupBy(OBJECT, "file_a", "file_b").agg(F.count(F.lit(1)).alias("inter"))
    )
    sa = sizes.select(F.col("file_path").alias("file_a"), F.col("size").alias("size_a"))
    sb = sizes.select(F.col("file_path").alias("file_b"), F.col("size").alias("size_b"))
    scored = candidates.join(inter, [OBJECT, "file_a", "file_b"], "left").join(sa, "file_a").join(sb, "file_b")
    inter_n = F.coalesce(F.col("inter"), F.lit(0))
    sim = inter_n / (F.col("size_a") + F.col("size_b") - inter_n)
    return scored.select(OBJECT, "file_a", "file_b", sim.alias("similarity_est")).where(F.col("similarity_est") >= min_similarity)


def sla_breaches(spark: SparkSession, data_dir: str, limit_hours: float = 6.0) -> DataFrame:
    """Non-empty files not served by a successful raw load of their feed within ``limit_hours``.

    A file is served by the earliest LOADED raw_load that started at or after its landing. Files and
    loads are merged into one time line per feed and the next load is found with a running
    window from the latest event backwards over that (metadata-sized) time line, instead of pairing every file with every load.
    """
    files = landing_files(spark, data_dir).where(F.col("size_bytes") > 0).select(
        "file_path", OBJECT, "modification_time", F.col("modification_time").cast("timestamp").alias("t"),
        F.lit(0).alias("kind"), F.lit(None).cast("timestamp").alias("load_start"), F.lit(None).cast("timestamp").alias("load_end"),
    )
    loads = ledger(audit_log(spark, data_dir)).where((F.col("layer") == "raw_load") & (F.col("status") == "LOADED") & F.col("start_ts").isNotNull()).select(
        F.lit(None).cast("string").alias("file_path"), OBJECT, F.lit(None).cast("timestamp_ntz").alias("modification_time"),
        F.col("start_ts").alias("t"), F.lit(1).alias("kind"), F.col("start_ts").alias("load_start"), F.col("end_ts").alias("load_end"),
    )
    timeline = files.unionByName(loads)
    w = Window.partitionBy(OBJECT).orderBy(F.desc("t"), F.desc("kind"), F.desc("load_end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nxt = F.last(F.when(F.col("kind") == 1, F.struct("load_start", "load_end")), ignorenulls=True).over(w)
    served = timeline.withColumn("next_load", nxt).where(F.col("kind") == 0)
    served_at = F.col("next_load.load_end")
    wait = hours_between(F.col("modification_time").cast("timestamp"), served_at)
    return served.select(
        "file_path", OBJECT, "modification_time", served_at.alias("served_at"), wait.alias("wait_hours")
    ).where(F.col("wait_hours").isNull() | (F.col("wait_hours") > limit_hours))


def incremental_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files newer than their feed's watermark (end of the last successful raw load).

    The watermark is derived from the audit table, so it only moves when a load has closed; a rerun
    after a stop therefore picks the same files again. Zero-byte files and '_' markers are skipped.
    """
    a = audit_log(spark, data_dir).where((F.col("audDataLayerName") == "raw_load") & (F.col("audJobStatusCode") == "LOADED"))
    marks = a.groupBy(F.col("audObjectName").alias(OBJECT)).agg(F.max(parse_audit_time(F.col("audJobEndTimestamp"))).alias("wm"))
    files = landing_files(spark, data_dir).where((F.col("size_bytes") > 0) & ~base_name(F.col("file_path")).startswith("_"))
    joined = files.join(marks, OBJECT, "left")
    new = joined.where(F.col("wm").isNull() | (F.col("modification_time").cast("timestamp") > F.col("wm")))
    bd = business_date(F.col("file_path"), F.col(OBJECT))
    late = F.when(bd.isNotNull(), F.date_diff(F.to_date("wm"), bd) > 1)
    return new.select("file_path", OBJECT, "modification_time", late.alias("late"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the file-listing queries return, used by the tests.
# ---------------------------------------------------------------------------------------------

_BD = business_date_sql()

DAILY_FEED_VOLUME_SQL = """
WITH per_file AS (SELECT file_path, count(*) AS lines FROM landing_lines GROUP BY 1)
SELECT f.object_name, CAST(f.modification_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS files,
       CAST(coalesce(sum(p.lines), 0) AS BIGINT) AS lines, CAST(sum(f.size_bytes) AS BIGINT) AS bytes
FROM landing_files f LEFT JOIN per_file p USING (file_path) GROUP BY 1, 2
"""

MISSING_FEED_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT object_name, {_BD} AS d FROM landing_files WHERE size_bytes > 0),
present AS (SELECT * FROM d WHERE d IS NOT NULL),
spans AS (SELECT object_name, min(d) AS lo, max(d) AS hi FROM present GROUP BY 1),
days AS (SELECT object_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM spans)
SELECT object_name, d AS missing_date FROM days
EXCEPT SELECT object_name, d FROM present
"""

LATE_FILES_SQL = f"""
WITH f AS (SELECT *, {_BD} AS business_date FROM landing_files)
SELECT file_path, object_name, business_date,
       (epoch_us(modification_time) - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600000000.0 AS lag_hours,
       (epoch_us(modification_time) - epoch_us(CAST(business_date AS TIMESTAMP))) / 3600000000.0 > 48 AS late
FROM f WHERE business_date IS NOT NULL
"""

EMPTY_FILES_SQL = """
SELECT file_path, object_name, size_bytes, starts_with(regexp_extract(file_path, '[^/]*$'), '_') AS marker
FROM landing_files WHERE file_path NOT IN (SELECT file_path FROM landing_lines)
"""

FILE_SIZE_CHECK_SQL = """
WITH s AS (SELECT file_path, CAST(sum(strlen(value) + 1) AS BIGINT) AS line_bytes FROM landing_lines GROUP BY 1)
SELECT file_path, size_bytes, line_bytes, size_bytes = line_bytes AS matches FROM landing_files JOIN s USING (file_path)
"""

REDELIVERED_FILES_SQL = """
WITH c AS (SELECT object_name, file_path, list(value ORDER BY line_no) AS content FROM landing_lines GROUP BY 1, 2),
f AS (SELECT c.*, lf.modification_time FROM c JOIN landing_files lf USING (file_path)),
o AS (
  SELECT *, first_value(file_path) OVER w AS original_path, first_value(modification_time) OVER w AS orig_time
  FROM f WINDOW w AS (PARTITION BY object_name, content ORDER BY modification_time, file_path)
)
SELECT file_path, object_name, original_path,
       CAST(floor((epoch_us(modification_time) - epoch_us(orig_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM o WHERE file_path <> original_path
"""

INCREMENTAL_FILE_INTAKE_SQL = f"""
WITH wm AS (
  SELECT audObjectName AS object_name, max(try_strptime(audJobEndTimestamp, '%Y-%m-%d %H:%M:%S.%g')) AS wm
  FROM audit_log WHERE audDataLayerName = 'raw_load' AND audJobStatusCode = 'LOADED' GROUP BY 1
),
f AS (SELECT lf.*, wm.wm, {business_date_sql('lf.file_path', 'lf.object_name')} AS bd FROM landing_files lf LEFT JOIN wm USING (object_name))
SELECT file_path, object_name, modification_time,
       CASE WHEN bd IS NULL THEN NULL ELSE date_diff('day', bd, CAST(wm AS DATE)) > 1 END AS late
FROM f
WHERE size_bytes > 0 AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), '_')
  AND (wm IS NULL OR modification_time > wm)
"""

SLA_BREACHES_SQL = f"""
WITH {LEDGER_CTE},
loads AS (SELECT object_name, start_ts, end_ts FROM ledger WHERE layer = 'raw_load' AND status = 'LOADED' AND start_ts IS NOT NULL),
s AS (
  SELECT f.file_path, f.object_name, f.modification_time,
         (SELECT l.end_ts FROM loads l WHERE l.object_name = f.object_name AND l.start_ts >= f.modification_time
          ORDER BY l.start_ts, l.end_ts NULLS FIRST LIMIT 1) AS served_at
  FROM landing_files f WHERE f.size_bytes > 0
)
SELECT file_path, object_name, modification_time, served_at,
       (epoch_us(served_at) - epoch_us(modification_time)) / 3600000000.0 AS wait_hours
FROM s WHERE served_at IS NULL OR (epoch_us(served_at) - epoch_us(modification_time)) / 3600000000.0 > 6
"""
