"""Raw-layer reports and loads over the landing lines: structure, gate, rejects, headers, trailers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.text import by_key, count_char, drop_one_trailing_cr, java_trim, quote_literal
from layerflow.operators.records import (
    OBJECT,
    UNIT,
    fields_expr,
    gate_units,
    structure,
    width_expr,
)
from layerflow.plans.sql_parts import STRUCTURED_CTES, jtrim, split_ctes
from layerflow.sources.catalog import load_catalog
from layerflow.sources.tables import landing_files, landing_lines


def field_count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-aware field counts per feed; every line of a configured feed counts, valid or not."""
    feeds = list(load_catalog(spark, data_dir).feeds.values())
    lines = landing_lines(spark, data_dir).where(F.col(OBJECT).isin([f.name for f in feeds]))
    return (
        lines.select(OBJECT, F.size(fields_expr(feeds)).cast("int").alias("field_count"))
        .groupBy(OBJECT, "field_count")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def gate_report_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, valid lines, rejects, valid share and the verdict of its feed's gate."""
    feeds = load_catalog(spark, data_dir).mapped()
    units = gate_units(structure(landing_lines(spark, data_dir), feeds), feeds, mode="SEQ")
    return units.select(
        OBJECT,
        F.col(UNIT).alias("file_path"),
        "lines",
        "valid",
        (F.col("lines") - F.col("valid")).alias("rejects"),
        F.floor(F.col("valid") * 100 / F.col("lines")).cast("int").alias("valid_pct"),
        F.col("threshold").cast("int").alias("threshold"),
        "passed",
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural rejects per feed by first matching reason: blank, too many / too few fields, no digit."""
    feeds = load_catalog(spark, data_dir).mapped()
    s = structure(landing_lines(spark, data_dir), feeds).where(~F.col("valid"))
    width = width_expr(feeds)
    reason = (
        F.when(java_trim(F.col("value")) == "", F.lit("blank"))
        .when(F.col("field_count") > width, F.lit("too_many_fields"))
        .when(F.col("field_count") < width, F.lit("too_few_fields"))
        .otherwise(F.lit("no_digit"))
    )
    return s.groupBy(OBJECT, reason.alias("reason")).agg(F.count(F.lit(1)).alias("lines"))


def header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines equal (ignoring case and one trailing CR) to the feed's labels joined by its delimiter."""
    feeds = load_catalog(spark, data_dir).mapped()
    header = by_key(F.col(OBJECT), {f.name: F.lit(f.delimiter.join(f.labels).lower()) for f in feeds})
    s = structure(landing_lines(spark, data_dir), feeds)
    return s.where(F.lower(drop_one_trailing_cr(F.col("value"))) == header).select(
        OBJECT, "file_path", "line_no", (F.col("line_no") == 1).alias("first"), F.col("valid").alias("counted_as_data")
    )


def trailer_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record count declared by a file's last trailer line against its valid lines."""
    feeds = load_catalog(spark, data_dir).mapped()
    text = drop_one_trailing_cr(F.col("value"))
    patterns = {f.name: "\\ATRAILER" + quote_literal(f.delimiter) + "([0-9]+)\\z" for f in feeds}
    is_trailer = by_key(F.col(OBJECT), {n: text.rlike(p) for n, p in patterns.items()}, F.lit(False))
    declared = by_key(F.col(OBJECT), {n: F.regexp_extract(text, p, 1) for n, p in patterns.items()}).try_cast("bigint")
    s = structure(landing_lines(spark, data_dir), feeds)
    per_file = s.groupBy(OBJECT, "file_path").agg(
        F.max(F.when(is_trailer, F.struct(F.col("line_no"), declared.alias("declared")))).alias("trailer"),
        F.count_if("valid").alias("valid_lines"),
    )
    return per_file.where(F.col("trailer").isNotNull()).select(
        OBJECT,
        "file_path",
        F.col("trailer.declared").alias("declared"),
        "valid_lines",
        (F.col("trailer.declared") == F.col("valid_lines")).alias("matches"),
    )


def duplicate_lines_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid line texts that occur more than once in a feed, with occurrences and distinct files."""
    feeds = load_catalog(spark, data_dir).mapped()
    s = structure(landing_lines(spark, data_dir), feeds).where("valid")
    return (
        s.groupBy(OBJECT, "value")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("file_path").alias("files"))
        .where(F.col("occurrences") > 1)
    )


def layout_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-blank lines per feed and file day whose field count differs from the mapping width.

    Lines are first reduced to one row per file, then joined to the file listing for the day.
    """
    feeds = load_catalog(spark, data_dir).mapped()
    s = structure(landing_lines(spark, data_dir), feeds).where(java_trim(F.col("value")) != "")
    per_file = s.groupBy(OBJECT, "file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("field_count") != width_expr(feeds)).alias("off_width")
    )
    files = landing_files(spark, data_dir).select("file_path", F.to_date("modification_time").alias("day"))
    return (
        per_file.join(files, "file_path")
        .groupBy(OBJECT, "day")
        .agg(F.sum("lines").alias("lines"), F.sum("off_width").alias("off_width"))
        .withColumn("drift_rate", F.col("off_width") / F.col("lines"))
    )


def unbalanced_quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding an odd number of double quotes, whose quote-aware split goes wrong."""
    lines = landing_lines(spark, data_dir)
    quotes = count_char(F.col("value"), '"')
    return lines.select(OBJECT, "file_path", "line_no", quotes.cast("int").alias("quotes")).where(F.col("quotes") % 2 == 1)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the landing queries return, used by the tests.
# ---------------------------------------------------------------------------------------------

FIELD_COUNT_HISTOGRAM_SQL = (
    "WITH cfg AS (SELECT l.object_name, l.value, c.delimiter FROM landing_lines l JOIN feed_config c USING (object_name)),"
    + split_ctes("cfg")
    + """
SELECT object_name, CAST(len(fields) AS INTEGER) AS field_count, CAST(count(*) AS BIGINT) AS lines
FROM s_fields GROUP BY 1, 2
"""
)

GATE_REPORT_PER_FILE_SQL = f"""
WITH {STRUCTURED_CTES}
SELECT object_name, file_path, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid,
       CAST(count(*) - count(*) FILTER (WHERE valid) AS BIGINT) AS rejects,
       CAST(floor(100.0 * count(*) FILTER (WHERE valid) / count(*)) AS INTEGER) AS valid_pct,
       CAST(any_value(threshold_limit) AS INTEGER) AS threshold,
       100 * count(*) FILTER (WHERE valid) >= any_value(threshold_limit) * count(*) AS passed
FROM structured GROUP BY 1, 2
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH {STRUCTURED_CTES}
SELECT object_name,
       CASE WHEN {jtrim('value')} = '' THEN 'blank'
            WHEN field_count > width THEN 'too_many_fields'
            WHEN field_count < width THEN 'too_few_fields'
            ELSE 'no_digit' END AS reason,
       CAST(count(*) AS BIGINT) AS lines
FROM structured WHERE NOT valid GROUP BY 1, 2
"""

HEADER_LINES_SQL = f"""
WITH {STRUCTURED_CTES}
SELECT object_name, file_path, line_no, line_no = 1 AS first, valid AS counted_as_data
FROM structured
WHERE lower(regexp_replace(value, '\\r$', '')) = lower(list_reduce(labels, lambda a, b: a || delimiter || b))
"""

TRAILER_COUNT_CHECK_SQL = f"""
WITH {STRUCTURED_CTES},
t AS (
  SELECT object_name, file_path, line_no,
         regexp_replace(value, '\\r$', '') AS text, 'TRAILER' || delimiter AS prefix, valid
  FROM structured
),
tr AS (
  SELECT object_name, file_path, line_no, TRY_CAST(substr(text, length(prefix) + 1) AS BIGINT) AS declared
  FROM t WHERE starts_with(text, prefix) AND regexp_full_match(substr(text, length(prefix) + 1), '[0-9]+')
),
last_tr AS (SELECT object_name, file_path, arg_max(declared, line_no) AS declared FROM tr GROUP BY 1, 2),
v AS (SELECT file_path, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_lines FROM t GROUP BY 1)
SELECT object_name, file_path, declared, valid_lines, declared = valid_lines AS matches
FROM last_tr JOIN v USING (file_path)
"""

DUPLICATE_LINES_ACROSS_FILES_SQL = f"""
WITH {STRUCTURED_CTES}
SELECT object_name, value, CAST(count(*) AS BIGINT) AS occurrences, CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM structured WHERE valid GROUP BY 1, 2 HAVING count(*) > 1
"""

LAYOUT_DRIFT_DAILY_SQL = f"""
WITH {STRUCTURED_CTES}
SELECT s.object_name, CAST(f.modification_time AS DATE) AS day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE field_count <> width) AS BIGINT) AS off_width,
       count(*) FILTER (WHERE field_count <> width) / count(*) AS drift_rate
FROM structured s JOIN landing_files f USING (file_path)
WHERE {jtrim('s.value')} <> ''
GROUP BY 1, 2
"""

UNBALANCED_QUOTE_LINES_SQL = """
SELECT object_name, file_path, line_no, CAST(length(value) - length(replace(value, '"', '')) AS INTEGER) AS quotes
FROM landing_lines WHERE (length(value) - length(replace(value, '"', ''))) % 2 = 1
"""
