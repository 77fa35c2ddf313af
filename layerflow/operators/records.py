"""Raw-layer record operators: structural check, routing, splitting, lineage and the load gate.

All operators work on many feeds at once. Per-feed parameters (delimiter, width, threshold) come
from the small rule catalog and are compiled into one ``CASE object_name ...`` expression, so one
scan of the landing lines serves every feed and no per-row Python or shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layerflow.functions.text import by_key, has_digit, java_trim, split_fields
from layerflow.sources.catalog import FeedSpec

OBJECT = "object_name"


def _names(feeds: Iterable[FeedSpec]) -> list[str]:
    return [f.name for f in feeds]


def fields_expr(feeds: Iterable[FeedSpec], value: Column | None = None) -> Column:
    """Quote-aware split of each line with its own feed's delimiter."""
    value = F.col("value") if value is None else value
    return by_key(F.col(OBJECT), {f.name: split_fields(value, f.delimiter) for f in feeds})


def width_expr(feeds: Iterable[FeedSpec]) -> Column:
    return by_key(F.col(OBJECT), {f.name: F.lit(f.width) for f in feeds})


def threshold_expr(feeds: Iterable[FeedSpec]) -> Column:
    return by_key(F.col(OBJECT), {f.name: F.lit(f.threshold) for f in feeds})


def structure(lines: DataFrame, feeds: list[FeedSpec]) -> DataFrame:
    """Add ``fields`` (array<string>), ``field_count`` and ``valid`` to the lines of mapped feeds.

    A line is valid when its quote-aware field count equals the mapping width and it holds a digit;
    headers, blanks and junk are rejects. Lines of other feeds are dropped by a filter that reaches
    the Parquet scan.
    """
    feeds = [f for f in feeds if f.mapped]
    fields = fields_expr(feeds)
    return (
        lines.where(F.col(OBJECT).isin(_names(feeds)))
        .withColumn("fields", fields)
        .withColumn("field_count", F.size("fields"))
        .withColumn("valid", (F.col("field_count") == width_expr(feeds)) & has_digit(F.col("value")))
    )


def raw_records(lines: DataFrame, feeds: list[FeedSpec]) -> DataFrame:
    """Valid lines of every mapped feed, no gate: object_name, file_path, line_no, value, fields."""
    return structure(lines, feeds).where("valid").select(OBJECT, "file_path", "line_no", "value", "fields")


# ---------------------------------------------------------------------------------------------
# The gate
# ---------------------------------------------------------------------------------------------

UNIT = "unit_file"


def unit_expr(feeds: Iterable[FeedSpec], mode: str | None = None) -> Column:
    """Gate unit of a line: its file for sequential feeds, the whole feed ('') otherwise.

    ``mode`` forces one unit kind for every feed ("SEQ" or "ALL").
    """
    branches = {}
    for f in feeds:
        seq = (mode or f.file_mode).upper() == "SEQ"
        branches[f.name] = F.col("file_path") if seq else F.lit("")
    return by_key(F.col(OBJECT), branches)


def passes_gate(lines: Column, valid: Column, threshold: Column) -> Column:
    """A unit passes when it has lines and ``100*valid >= threshold*lines`` (integer arithmetic)."""
    return (lines > 0) & (valid * 100 >= threshold.cast("bigint") * lines)


def gate_units(structured: DataFrame, feeds: list[FeedSpec], mode: str | None = None) -> DataFrame:
    """One row per gate unit: object_name, unit_file, lines, valid, threshold, passed.

    Partial aggregation runs before the shuffle, so a feed or file holding most lines still sends
    only one pre-aggregated row per task.
    """
    return (
        structured.withColumn(UNIT, unit_expr(feeds, mode))
        .groupBy(OBJECT, UNIT)
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid"))
        .withColumn("threshold", threshold_expr(feeds))
        .withColumn("passed", passes_gate(F.col("lines"), F.col("valid"), F.col("threshold")))
    )


def passing_records(structured: DataFrame, feeds: list[FeedSpec], mode: str | None = None) -> DataFrame:
    """Valid lines of units that pass the gate (a semi join against the passing units)."""
    units = gate_units(structured, feeds, mode).where("passed").select(OBJECT, UNIT)
    return (
        structured.where("valid")
        .withColumn(UNIT, unit_expr(feeds, mode))
        .join(units, [OBJECT, UNIT], "left_semi")
    )


# ---------------------------------------------------------------------------------------------
# Column views of raw records
# ---------------------------------------------------------------------------------------------


def column_names_expr(feeds: Iterable[FeedSpec]) -> Column:
    """Array of mapped column names of each line's feed."""
    return by_key(F.col(OBJECT), {f.name: F.array(*[F.lit(c) for c in f.columns]) for f in feeds})


def long_form(records: DataFrame, feeds: list[FeedSpec], keep: Iterable[str] = ()) -> DataFrame:
    """One row per record and mapped column: object_name, column_name, position (1-based), value."""
    feeds = [f for f in feeds if f.mapped]
    pairs = F.arrays_zip(column_names_expr(feeds).alias("column_name"), F.col("fields").alias("value"))
    return records.select(OBJECT, *keep, F.posexplode(pairs).alias("pos", "cv")).select(
        OBJECT,
        *keep,
        F.col("cv.column_name").alias("column_name"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("cv.value").alias("value"),
    )


def field_of(feeds: Iterable[FeedSpec], column: str) -> Column:
    """The field named ``column`` in each feed's mapping (NULL for feeds without it)."""
    branches = {}
    for f in feeds:
        pos = f.position(column)
        if pos is not None:
            branches[f.name] = F.get(F.col("fields"), pos)
    return by_key(F.col(OBJECT), branches)


def business_key(feeds: Iterable[FeedSpec]) -> Column:
    """First mapped field, Java-trimmed: the business key of master feeds."""
    return java_trim(F.get(F.col("fields"), 0))


def file_ranks(files: DataFrame) -> DataFrame:
    """1-based position of each listed file among its feed's files, by modification time then path.

    This runs on the file listing (one row per file), not on lines.
    """
    w = Window.partitionBy(OBJECT).orderBy("modification_time", "file_path")
    return files.select(OBJECT, "file_path", "modification_time", F.row_number().over(w).cast("int").alias("file_rank"))
