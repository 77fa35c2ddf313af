"""Text helpers shared by every layer: Java-style trimming and quote-aware field splitting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set Java's String.trim strips from both ends.
JAVA_WS = "".join(chr(code) for code in range(0x21))

# Regex metacharacters that stop Java's String.split from taking its single-character fast path.
_REGEX_META = set(".$|()[{^?*+\\")


def java_trim(col: Column) -> Column:
    """Strip U+0000..U+0020 from both ends, as java.lang.String.trim does (Spark's trim keeps tabs)."""
    return F.btrim(col, F.lit(JAVA_WS))


def quote_literal(delimiter: str) -> str:
    """Regex that matches ``delimiter`` literally, using Java's cheapest form for the pattern."""
    if not delimiter:
        raise ValueError("delimiter must not be empty")
    if len(delimiter) == 1:
        return "\\" + delimiter if delimiter in _REGEX_META else delimiter
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def quote_aware_pattern(delimiter: str) -> str:
    """Regex matching the delimiter only where an even number of double quotes follows it on the line.

    Possessive quantifiers keep the look-ahead linear for one position; the caller uses it only on
    lines that actually hold a quote.
    """
    return quote_literal(delimiter) + '(?=(?:[^"]*+"[^"]*+")*+[^"]*+\\z)'


def split_fields(value: Column, delimiter: str, delimiter_is_regex: bool = False) -> Column:
    """Split a line into fields, keeping quotes, blanks, ``\\r`` and trailing empty fields.

    A delimiter separates fields only when an even number of double quotes follows it, so a quoted
    field keeps its delimiters. Lines without any quote take a plain split, which avoids rescanning
    the rest of the line at every delimiter.
    """
    if delimiter_is_regex:
        re.compile(delimiter)
        plain = delimiter
        aware = "(?:" + delimiter + ')(?=(?:[^"]*+"[^"]*+")*+[^"]*+\\z)'
    else:
        plain = quote_literal(delimiter)
        aware = quote_aware_pattern(delimiter)
    return F.when(value.contains('"'), F.split(value, F.lit(aware), -1)).otherwise(
        F.split(value, F.lit(plain), -1)
    )


def has_digit(value: Column) -> Column:
    """True when the line holds an ASCII digit."""
    return value.rlike("[0-9]")


def count_char(value: Column, char: str) -> Column:
    """Occurrences of one character in a string (NULL stays NULL)."""
    return F.length(value) - F.length(F.replace(value, F.lit(char), F.lit("")))


def drop_one_trailing_cr(value: Column) -> Column:
    """Remove a single trailing carriage return left by CRLF files."""
    return F.regexp_replace(value, "\r\\z", "")


def by_key(key: Column, branches: dict[str, Column], otherwise: Column | None = None) -> Column:
    """``CASE key WHEN k1 THEN e1 ... END`` built from a small dict of per-feed expressions."""
    result = None
    for name, expr in branches.items():
        result = F.when(key == F.lit(name), expr) if result is None else result.when(key == F.lit(name), expr)
    if result is None:
        return otherwise if otherwise is not None else F.lit(None)
    return result.otherwise(otherwise) if otherwise is not None else result
