"""Master-data queries over raw records of the master feeds: conflicts, latest state, history, as-of join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.text import java_trim
from layerflow.operators.quality import annotate
from layerflow.operators.records import OBJECT, passing_records, raw_records, structure
from layerflow.plans.sql_parts import MASTER_RECORDS_CTE, STRUCTURED_CTES, jtrim
from layerflow.session import new_work_dir
from layerflow.sinks.current_tables import current_version, write_version
from layerflow.sources.catalog import load_catalog
from layerflow.sources.tables import landing_files, landing_lines

# Feeds that carry master records keyed by their first mapped field.
MASTER_FEEDS = ("acct_master", "members", "hr_roster")


def master_records(spark: SparkSession, data_dir: str, feeds_wanted: tuple[str, ...] = MASTER_FEEDS) -> DataFrame:
    """Raw records of master feeds with ``business_key`` (first field, trimmed, digits only) and ``attributes``."""
    catalog = load_catalog(spark, data_dir)
    feeds = [f for f in catalog.mapped() if f.name in feeds_wanted]
    records = raw_records(landing_lines(spark, data_dir), feeds)
    key = java_trim(F.get(F.col("fields"), 0))
    return (
        records.withColumn("business_key", key)
        .where(F.col("business_key").rlike("\\A[0-9]+\\z"))
        .withColumn("attributes", F.slice("fields", 2, F.size("fields") - 1))
    )


def _with_file_time(records: DataFrame, files: DataFrame) -> DataFrame:
    return records.join(files.select("file_path", "modification_time"), "file_path")


def keyed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys sent more than once in one file with differing attributes."""
    m = master_records(spark, data_dir)
    return (
        m.groupBy(OBJECT, "file_path", "business_key")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("attributes").alias("variants"))
        .where(F.col("variants") >= 2)
    )


CURRENT_SCHEMA = "object_name string, business_key string, modification_time timestamp_ntz, file_path string, line_no bigint, fields array<string>"


def latest_records(masters: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed and key the last record by file time, file path and line number, with its file's time.

    Records are first reduced to the last one per (key, file) before the file times are joined, so
    the join carries at most one row per key and file.
    """
    per_file = masters.groupBy(OBJECT, "business_key", "file_path").agg(F.max(F.struct("line_no", "fields")).alias("r"))
    place = F.struct("modification_time", "file_path", F.col("r.line_no").alias("line_no"), F.col("r.fields").alias("fields"))
    return _with_file_time(per_file, files).groupBy(OBJECT, "business_key").agg(F.max(place).alias("w")).select(OBJECT, "business_key", "w.*")


def upsert_latest_records(spark: SparkSession, data_dir: str, root: str | None = None, load: int = 0) -> DataFrame:
    """Merge the master records of ``data_dir`` into the current table under ``root`` and return that table.

    ``load`` numbers the loads of one table; by default the table is a new one. Merging the same records
    again changes nothing.
    """
    root = root or new_work_dir(spark, "current-masters")
    incoming = latest_records(master_records(spark, data_dir), landing_files(spark, data_dir))
    write_version(merge_current(current_version(spark, root, CURRENT_SCHEMA, load), incoming), root, load)
    return current_version(spark, root, CURRENT_SCHEMA).drop("modification_time")


def merge_current(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new latest-record rows into a current table keyed by (object_name, business_key).

    Both inputs carry ``modification_time``; the later record wins, so re-running with the same input
    leaves the table unchanged.
    """
    both = current.unionByName(incoming)
    cols = [c for c in both.columns if c not in (OBJECT, "business_key")]
    w = F.max(F.struct("modification_time", "file_path", "line_no", *[c for c in cols if c not in ("modification_time", "file_path", "line_no")])).alias("w")
    return both.groupBy(OBJECT, "business_key").agg(w).select(OBJECT, "business_key", *[F.col(f"w.{c}").alias(c) for c in cols])


def uncorrected_master_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master records that failed a quality check and that no later clean record of the same key replaces.

    Records without a usable key are never corrected. Every record is checked once and staged; a key's
    last clean record, one row per key, then tells which failures came after it.
    """
    feeds = [f for f in load_catalog(spark, data_dir).checked() if f.name in MASTER_FEEDS]
    if not feeds:
        return spark.createDataFrame([], "object_name string, file_path string, line_no bigint, business_key string, error_col string, error_description string")
    key = java_trim(F.get(F.col("fields"), 0))
    checked = annotate(passing_records(structure(landing_lines(spark, data_dir), feeds), feeds), feeds).select(
        OBJECT, "file_path", "line_no", F.when(key.rlike("\\A[0-9]+\\z"), key).alias("business_key"), "error_col", "error_description", "is_clean")
    stage = new_work_dir(spark, "checked-masters")
    checked.write.partitionBy("is_clean").parquet(stage)
    staged = spark.read.schema(checked.schema).parquet(stage)
    place = F.struct("modification_time", "file_path", "line_no")
    files = landing_files(spark, data_dir)
    in_file = staged.where(F.col("is_clean") & F.col("business_key").isNotNull()).groupBy(OBJECT, "business_key", "file_path").agg(F.max("line_no").alias("line_no"))
    corrected = _with_file_time(in_file, files).groupBy(OBJECT, "business_key").agg(F.max(place).alias("corrected"))
    failures = _with_file_time(staged.where(~F.col("is_clean")), files)
    left = failures.join(corrected, [OBJECT, "business_key"], "left").where(F.col("corrected").isNull() | (F.col("corrected") < place))
    return left.select(OBJECT, "file_path", "line_no", "business_key", "error_col", "error_description")


def scd2_record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history: a new version whenever a key's attributes differ from its previous record.

    Record-level ordering runs per (feed, key, file), so a key spread over many files is spread
    over many tasks; only per-file summaries (one row per key and file: first and last attributes,
    number of version starts) are ordered per key to stitch files together, number versions and
    find each version's end.
    """
    k = [OBJECT, "business_key"]
    m = _with_file_time(master_records(spark, data_dir), landing_files(spark, data_dir))
    in_file = Window.partitionBy(*k, "file_path").orderBy("line_no")
    m = m.withColumn("prev_in_file", F.lag("attributes").over(in_file)).withColumn("pos", F.row_number().over(in_file))
    files = m.groupBy(*k, "file_path", "modification_time").agg(F.max_by("attributes", "line_no").alias("last_attrs"))
    by_file = Window.partitionBy(*k).orderBy("modification_time", "file_path")
    files = files.withColumn("prev_file_last", F.lag("last_attrs").over(by_file))
    m = m.join(files.select(*k, "file_path", "prev_file_last"), [*k, "file_path"])
    previous = F.when(F.col("pos") == 1, F.col("prev_file_last")).otherwise(F.col("prev_in_file"))
    starts = m.where(previous.isNull() | ~previous.eqNullSafe(F.col("attributes")))
    starts = starts.withColumn("i", F.row_number().over(in_file)).withColumn("next_in_file", F.lead("line_no").over(in_file))
    counts = starts.groupBy(*k, "file_path", "modification_time").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn(
        "offset", F.coalesce(F.sum("n").over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("next_file_time", F.lead("modification_time").over(by_file))
    out = starts.join(counts.select(*k, "file_path", "offset", "next_file_time"), [*k, "file_path"])
    valid_to = F.when(F.col("next_in_file").isNotNull(), F.col("modification_time")).otherwise(F.col("next_file_time"))
    return out.select(
        *k,
        (F.col("offset") + F.col("i")).cast("int").alias("version"),
        F.col("modification_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        "attributes",
    )


def enrich_with_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card transactions with the account version valid when their file landed (as-of join).

    The join is an equi-join on the account key with a validity-interval condition; skewed keys are
    split by adaptive execution.
    """
    catalog = load_catalog(spark, data_dir)
    card = [f for f in catalog.mapped() if f.name == "card_txn"]
    files = landing_files(spark, data_dir)
    txns = _with_file_time(raw_records(landing_lines(spark, data_dir), card), files)
    acct_pos = card[0].position("acct_id") if card else 1
    txns = txns.select("file_path", "line_no", java_trim(F.get(F.col("fields"), acct_pos)).alias("acct_id"), F.col("modification_time").alias("t"))
    hist = scd2_record_history(spark, data_dir).where(F.col(OBJECT) == "acct_master")
    acct = catalog["acct_master"] if "acct_master" in catalog.feeds else None
    attrs = list(acct.columns[1:]) if acct and acct.columns else []

    def attr(name: str):
        return F.get(F.col("attributes"), attrs.index(name)) if name in attrs else F.lit(None).cast("string")

    versions = hist.select(
        F.col("business_key").alias("acct_id"), "valid_from", "valid_to",
        attr("holder_name").alias("holder_name"), attr("branch_cd").alias("branch_cd"), attr("status").alias("status"),
    )
    cond = (
        (txns["acct_id"] == versions["acct_id"])
        & (versions["valid_from"] <= txns["t"])
        & (versions["valid_to"].isNull() | (versions["valid_to"] > txns["t"]))
    )
    joined = txns.join(versions, cond, "left")
    return joined.select(
        "file_path", "line_no", txns["acct_id"], "holder_name", "branch_cd", "status",
        versions["valid_from"].isNotNull().alias("matched"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the master-data queries return, used by the tests.
# ---------------------------------------------------------------------------------------------

KEYED_CONFLICTS_SQL = f"""
WITH {STRUCTURED_CTES}, {MASTER_RECORDS_CTE}
SELECT object_name, file_path, business_key, CAST(count(*) AS BIGINT) AS records,
       CAST(count(DISTINCT attributes) AS BIGINT) AS variants
FROM master_recs GROUP BY 1, 2, 3 HAVING count(DISTINCT attributes) >= 2
"""

UPSERT_LATEST_RECORDS_SQL = f"""
WITH {STRUCTURED_CTES}, {MASTER_RECORDS_CTE},
r AS (
  SELECT m.*, row_number() OVER (PARTITION BY m.object_name, m.business_key
                                 ORDER BY f.modification_time DESC, m.file_path DESC, m.line_no DESC) AS rn
  FROM master_recs m JOIN landing_files f USING (file_path)
)
SELECT object_name, business_key, file_path, line_no, fields FROM r WHERE rn = 1
"""

SCD2_CTES = f"""{STRUCTURED_CTES}, {MASTER_RECORDS_CTE},
o AS (
  SELECT m.*, f.modification_time,
         lag(attributes) OVER (PARTITION BY m.object_name, m.business_key ORDER BY f.modification_time, m.file_path, m.line_no) AS prev
  FROM master_recs m JOIN landing_files f USING (file_path)
),
starts AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM attributes),
hist AS (
  SELECT object_name, business_key,
         CAST(row_number() OVER w AS INTEGER) AS version,
         modification_time AS valid_from,
         lead(modification_time) OVER w AS valid_to,
         attributes
  FROM starts WINDOW w AS (PARTITION BY object_name, business_key ORDER BY modification_time, file_path, line_no)
)"""

SCD2_RECORD_HISTORY_SQL = f"""
WITH {SCD2_CTES}
SELECT object_name, business_key, version, valid_from, valid_to, valid_to IS NULL AS is_current, attributes FROM hist
"""

ENRICH_WITH_MASTER_SQL = f"""
WITH {SCD2_CTES},
txn AS (
  SELECT s.file_path, s.line_no, f.modification_time AS t,
         {jtrim("s.fields[(SELECT list_position(columns, 'acct_id') FROM feeds WHERE object_name = 'card_txn')]")} AS acct_id
  FROM structured s JOIN landing_files f USING (file_path)
  WHERE s.valid AND s.object_name = 'card_txn'
),
pos AS (
  SELECT list_position(columns, 'holder_name') - 1 AS holder_pos, list_position(columns, 'branch_cd') - 1 AS branch_pos,
         list_position(columns, 'status') - 1 AS status_pos
  FROM feeds WHERE object_name = 'acct_master'
)
SELECT txn.file_path, txn.line_no, txn.acct_id,
       h.attributes[(SELECT holder_pos FROM pos)] AS holder_name,
       h.attributes[(SELECT branch_pos FROM pos)] AS branch_cd,
       h.attributes[(SELECT status_pos FROM pos)] AS status,
       h.business_key IS NOT NULL AS matched
FROM txn
LEFT JOIN hist h ON h.object_name = 'acct_master' AND h.business_key = txn.acct_id
  AND h.valid_from <= txn.t AND (h.valid_to IS NULL OR h.valid_to > txn.t)
"""
