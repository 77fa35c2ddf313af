"""Operators over the file listing: business dates in names, per-file line statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, "[^/]*$", 0)


def business_date(path: Column, object_name: Column) -> Column:
    """The date in the 8 digits ``yyyyMMdd`` after '<object_name>_' in the file's base name, if real."""
    name = base_name(path)
    marker = F.concat(object_name, F.lit("_"))
    at = F.instr(name, marker)
    digits = F.substring(name, at + F.length(marker), 8)
    ok = (at > 0) & digits.rlike("\\A[0-9]{8}\\z")
    return F.when(ok, F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def line_stats(lines: DataFrame) -> DataFrame:
    """One row per file path holding lines: line count and bytes (UTF-8 plus one newline per line)."""
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("value") + 1).alias("line_bytes"),
    )


def hours_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(3_600_000_000.0)
