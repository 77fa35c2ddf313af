"""Checks of the rule catalog and table row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.catalog import KNOWN_CHECKS, parse_checks, parse_date_formats, parse_mapping, parse_schema
from layerflow.sources.tables import read_table

OBJECT = "object_name"


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured feed: rule rows of each kind, mapping width, checked and date columns, derivations."""
    cfg = read_table(spark, data_dir, "feed_config").select(OBJECT)
    maps = read_table(spark, data_dir, "source_mappings")
    quality = read_table(spark, data_dir, "quality_rules")
    derivs = read_table(spark, data_dir, "derivation_rules")
    m = maps.groupBy(OBJECT).agg(
        F.count(F.lit(1)).alias("mapping_rows"),
        F.count_distinct("tag_mapping").alias("_maps"),
        F.first("tag_mapping").alias("_map"),
    )
    checked = quality.select(F.col("obj_nm").alias(OBJECT), F.explode(F.split("dq_checks", ",")).alias("entry")).where(
        F.col("entry") != ""
    ).select(OBJECT, F.split("entry", "\\|")[0].alias("col"))
    q = quality.groupBy(F.col("obj_nm").alias(OBJECT)).agg(
        F.count(F.lit(1)).alias("quality_rows"),
        F.sum(F.when(F.col("date_fmt_columns").isNull() | (F.col("date_fmt_columns") == ""), 0).otherwise(F.size(F.split("date_fmt_columns", ",")))).alias("date_columns"),
    )
    cc = checked.groupBy(OBJECT).agg(F.count_distinct("col").alias("checked_columns"))
    d = derivs.groupBy(F.col("obj_nm").alias(OBJECT)).agg(
        F.count(F.lit(1)).alias("derivation_rows"),
        F.sum(F.size(F.filter(F.split("dt_list", "#"), lambda e: F.trim(e) != ""))).alias("derivations"),
    )
    out = cfg.join(m, OBJECT, "left").join(q, OBJECT, "left").join(cc, OBJECT, "left").join(d, OBJECT, "left")
    return out.select(
        OBJECT,
        F.coalesce("mapping_rows", F.lit(0)).cast("bigint").alias("mapping_rows"),
        F.coalesce("quality_rows", F.lit(0)).cast("bigint").alias("quality_rows"),
        F.coalesce("derivation_rows", F.lit(0)).cast("bigint").alias("derivation_rows"),
        F.when(F.col("_maps") == 1, F.size(F.split("_map", ","))).cast("int").alias("width"),
        F.coalesce("checked_columns", F.lit(0)).cast("bigint").alias("checked_columns"),
        F.coalesce("date_columns", F.lit(0)).cast("bigint").alias("date_columns"),
        F.coalesce("derivations", F.lit(0)).cast("bigint").alias("derivations"),
    )


def _rows(df: DataFrame) -> list:
    # The catalog tables are configuration; the bound keeps an oversized one from reaching the driver.
    rows = df.limit(100_001).collect()
    if len(rows) > 100_000:
        raise ValueError("rule catalog table too large")
    return rows


def validate_rule_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule defects per feed that would make a load wrong or fail, one row per (feed, problem, token)."""
    cfg = {r[OBJECT]: r for r in _rows(read_table(spark, data_dir, "feed_config"))}
    maps, quality, derivs = {}, {}, {}
    for r in _rows(read_table(spark, data_dir, "source_mappings")):
        maps.setdefault(r[OBJECT], set()).add(r["tag_mapping"])
    for r in _rows(read_table(spark, data_dir, "quality_rules")):
        quality.setdefault(r["obj_nm"], set()).add((r["dq_checks"], r["date_fmt_columns"]))
    for r in _rows(read_table(spark, data_dir, "derivation_rules")):
        derivs.setdefault(r["obj_nm"], set()).add(r["dt_list"])
    problems: set[tuple[str, str, str]] = set()
    for name, row in cfg.items():
        refined = {c for c, _ in parse_schema(row["refined_schema"])}
        m = maps.get(name, set())
        if not m:
            problems.add((name, "no_mapping", ""))
        elif len(m) > 1:
            problems.add((name, "conflicting_mapping", ""))
        if len(quality.get(name, set())) > 1:
            problems.add((name, "conflicting_quality", ""))
        if len(derivs.get(name, set())) > 1:
            problems.add((name, "conflicting_derivation", ""))
        for dq, dates in quality.get(name, set()):
            _, found = parse_checks(dq)
            for kind, detail in found:
                problems.add((name, kind, detail))
            rule_cols = [e.split("|")[0] for e in dq.split(",") if e]
            date_cols = [c for c, _ in parse_date_formats(dates)]
            if refined:
                for c in rule_cols + date_cols:
                    if c not in refined:
                        problems.add((name, "rule_column_not_refined", c))
        if len(m) == 1 and refined:
            _, mapped_cols = parse_mapping(next(iter(m)))
            for c in refined:
                if c not in mapped_cols:
                    problems.add((name, "mapping_misses_refined", c))
    for kind, table in (("mapping", maps), ("quality", quality), ("derivation", derivs)):
        for name in table:
            if name not in cfg:
                problems.add((name, "rule_for_unknown_object", ""))
    return spark.createDataFrame(sorted(problems), "object_name string, problem string, detail string")


TABLES_COUNTED = (
    "landing_lines", "landing_files", "fabric_messages", "audit_log",
    "feed_config", "source_mappings", "quality_rules", "derivation_rules",
)


def table_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each landing and catalog table, repeated and all-NULL rows included (one scan each)."""
    counts = [
        read_table(spark, data_dir, t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in TABLES_COUNTED
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the catalog queries return, used by the tests.
# ---------------------------------------------------------------------------------------------

TABLE_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}" for t in TABLES_COUNTED
)

RULE_COVERAGE_SQL = """
WITH m AS (
  SELECT object_name, count(*) AS mapping_rows, count(DISTINCT tag_mapping) AS maps, any_value(tag_mapping) AS mp
  FROM source_mappings GROUP BY 1
),
q AS (
  SELECT obj_nm AS object_name, count(*) AS quality_rows,
         sum(CASE WHEN date_fmt_columns IS NULL OR date_fmt_columns = '' THEN 0 ELSE len(string_split(date_fmt_columns, ',')) END) AS date_columns
  FROM quality_rules GROUP BY 1
),
entries AS (SELECT obj_nm AS object_name, unnest(string_split(dq_checks, ',')) AS entry FROM quality_rules),
cc AS (SELECT object_name, count(DISTINCT split_part(entry, '|', 1)) AS checked_columns FROM entries WHERE entry <> '' GROUP BY 1),
d AS (
  SELECT obj_nm AS object_name, count(*) AS derivation_rows,
         sum(len(list_filter(string_split(dt_list, '#'), lambda e: trim(e) <> ''))) AS derivations
  FROM derivation_rules GROUP BY 1
)
SELECT c.object_name,
       CAST(coalesce(m.mapping_rows, 0) AS BIGINT) AS mapping_rows,
       CAST(coalesce(q.quality_rows, 0) AS BIGINT) AS quality_rows,
       CAST(coalesce(d.derivation_rows, 0) AS BIGINT) AS derivation_rows,
       CAST(CASE WHEN m.maps = 1 THEN len(string_split(m.mp, ',')) END AS INTEGER) AS width,
       CAST(coalesce(cc.checked_columns, 0) AS BIGINT) AS checked_columns,
       CAST(coalesce(q.date_columns, 0) AS BIGINT) AS date_columns,
       CAST(coalesce(d.derivations, 0) AS BIGINT) AS derivations
FROM feed_config c LEFT JOIN m USING (object_name) LEFT JOIN q USING (object_name)
LEFT JOIN cc USING (object_name) LEFT JOIN d USING (object_name)
"""
