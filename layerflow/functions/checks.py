"""Column quality predicates. Each returns a boolean Column that is true when the value FAILS.

The predicates never return NULL, so they can be combined and counted directly. ``t`` below is the
value with U+0000..U+0020 stripped from both ends (Java trimming).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions.dates import parse_prefix
from layerflow.functions.text import java_trim

# Check names understood by the quality layer (compared without regard to case).
CHECK_NAMES = ("NULL", "LENGTH", "DATE", "INT", "BIGINT", "DECIMAL")

# Failure messages, written after the column name, as the error table reports them.
MESSAGES = {
    "NULL": "column is null",
    "LENGTH": "column length is not matching",
    "DATE": "column has Date format mismatch",
    "INT": "column is Not an Integer",
    "BIGINT": "column is Not an Integer",
    "DECIMAL": "column is Not a Double",
}


def message(column: str, check: str) -> str:
    return f"{column} {MESSAGES[check.upper()]}"


def fails_not_null(c: Column) -> Column:
    """NULL, blank, or the words ``null`` / ``nul`` in any case (untrimmed)."""
    t = java_trim(c)
    return F.coalesce(c.isNull() | (t == "") | F.lower(c).isin("null", "nul"), F.lit(True))


def fails_length(c: Column, n: int) -> Column:
    """The trimmed value must have exactly ``n`` characters; NULL and blank fail."""
    t = java_trim(c)
    return F.coalesce(c.isNull() | (t == "") | (F.length(t) != F.lit(n)), F.lit(True))


def fails_integer(c: Column) -> Column:
    """Unsigned digits of any length. NULL, ``''`` and ``null`` (any case) pass; negatives fail."""
    t = java_trim(c)
    missing = c.isNull() | (c == "") | (F.lower(c) == "null")
    return F.coalesce(~missing & ~t.rlike("\\A[0-9]+\\z"), F.lit(False))


def java_double(c: Column) -> Column:
    """The value read as java.lang.Double.parseDouble would read it, else NULL.

    Spark's cast also takes ``inf`` and ``nan`` in any case, which Java refuses: a value must hold a
    digit or be exactly ``NaN`` / ``Infinity`` with an optional sign.
    """
    t = java_trim(c)
    java_like = t.rlike("[0-9]") | t.rlike("\\A[+-]?(NaN|Infinity)\\z")
    return F.when(java_like, t.try_cast("double"))


def fails_decimal(c: Column) -> Column:
    """Must parse as a Java double; NULL and ``''`` fail."""
    return F.coalesce(java_double(c).isNull(), F.lit(True))


def fails_date(c: Column, pattern: str) -> Column:
    """Must start with a real calendar date in ``pattern``; ``00000000`` passes; NULL and blank fail."""
    return F.coalesce((c != "00000000") & parse_prefix(c, pattern).isNull(), F.lit(True))


def failure(c: Column, check: str, arg: str | None) -> Column:
    """Failure predicate for one parsed check."""
    name = check.upper()
    if name == "NULL":
        return fails_not_null(c)
    if name == "LENGTH":
        return fails_length(c, int(arg))
    if name == "DATE":
        return fails_date(c, arg or "")
    if name in ("INT", "BIGINT"):
        return fails_integer(c)
    if name == "DECIMAL":
        return fails_decimal(c)
    raise ValueError(f"unknown check {check!r}")
