"""Date handling for rule patterns written in the legacy Java date-pattern language.

Two readings of a pattern are needed:

* the quality check accepts what a non-lenient ``SimpleDateFormat`` accepts: blanks before a
  number, unpadded numbers and any trailing text after a complete date;
* normalisation accepts only a whole-string match with unpadded numbers allowed.

Both are turned into a regular expression that isolates the digits plus a Spark datetime pattern,
so the calendar validation itself is Spark's strict parser and everything stays JVM-side.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern letters that SimpleDateFormat reads as numbers (month only when written with 1-2 letters).
_NUMERIC_LETTERS = set("yYuMdDHhkKmsSwWF")
# Largest number of digits the normalising parser reads for each field letter (year: up to 9).
_MAX_DIGITS = {"y": 9, "Y": 9, "u": 9}

# An English month name, short or full; the group holds its first three letters.
_MONTH_NAME = (
    "((?i:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec))"
    "(?i:(?<=jan)uary|(?<=feb)ruary|(?<=mar)ch|(?<=apr)il|(?<=jun)e|(?<=jul)y|(?<=aug)ust"
    "|(?<=sep)tember|(?<=oct)ober|(?<=nov)ember|(?<=dec)ember)?"
)

NORMAL_FORM = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class _Token:
    kind: str  # "field" or "literal"
    text: str


def _tokenize(pattern: str) -> list[_Token]:
    tokens: list[_Token] = []
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "'":
            j = i + 1
            lit = []
            while j < n:
                if pattern[j] == "'":
                    if j + 1 < n and pattern[j + 1] == "'":
                        lit.append("'")
                        j += 2
                        continue
                    break
                lit.append(pattern[j])
                j += 1
            tokens.append(_Token("literal", "".join(lit) if lit or j == i + 1 else "'"))
            i = j + 1
        elif ch.isalpha():
            j = i
            while j < n and pattern[j] == ch:
                j += 1
            tokens.append(_Token("field", pattern[i:j]))
            i = j
        else:
            tokens.append(_Token("literal", ch))
            i += 1
    return tokens


def _is_numeric(tok: _Token) -> bool:
    return tok.kind == "field" and tok.text[0] in _NUMERIC_LETTERS and not _is_month_name(tok)


def _is_month_name(tok: _Token) -> bool:
    return tok.kind == "field" and tok.text[0] == "M" and len(tok.text) > 2


def _spark_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'" if text else ""


# Separator placed between fields that abut in the pattern, so Spark can read each variable-width.
_JOIN = "#"


@dataclass(frozen=True)
class DateRule:
    """A rule pattern compiled for one reading: a capturing regex, how to rebuild, Spark's pattern."""

    pattern: str
    supported: bool
    regex: str
    replacement: str
    spark_pattern: str


def _java_replacement_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def compile_pattern(pattern: str, whole: bool) -> DateRule:
    """Compile a legacy Java date pattern for the check (``whole=False``) or normalisation.

    The check reads like a non-lenient SimpleDateFormat: blanks may precede each number, a field
    followed directly by another field takes exactly its letter count of digits, any other field
    takes every digit present, and text after the date is ignored. Normalisation needs the whole
    string; abutting fields are fixed width except the last, others take 1-2 digits (years 1-9).
    Month names are English, short or full, in any case. Patterns with other text fields (eras, zones)
    fall back to Spark's own reading.
    """
    tokens = _tokenize(pattern)
    if not tokens or any(t.kind == "field" and not (_is_numeric(t) or _is_month_name(t)) for t in tokens):
        return DateRule(pattern, False, "", "", pattern)
    regex, repl, spark, group = ["^"], [], [], 0
    for i, tok in enumerate(tokens):
        if tok.kind == "literal":
            regex.append(re.escape(tok.text))
            repl.append(_java_replacement_literal(tok.text))
            spark.append(_spark_literal(tok.text))
            continue
        letter, count = tok.text[0], len(tok.text)
        nxt = tokens[i + 1] if i + 1 < len(tokens) else None
        abutting_next = nxt is not None and nxt.kind == "field"
        if not whole:
            regex.append("[ \\t]*")
        if _is_month_name(tok):
            regex.append(_MONTH_NAME)
        elif abutting_next:
            regex.append("(\\d{%d})" % count)
        elif whole:
            regex.append("(\\d{1,%d})" % _MAX_DIGITS.get(letter, max(count, 2)))
        else:
            regex.append("(\\d+)")
        group += 1
        repl.append("$%d" % group)
        spark.append("MMM" if _is_month_name(tok) else letter)
        if abutting_next:
            repl.append(_JOIN)
            spark.append(_spark_literal(_JOIN))
    regex.append("\\z" if whole else "")
    return DateRule(pattern, True, "".join(regex), "".join(repl), "".join(spark))


def _parse(value: Column, pattern: str, whole: bool) -> Column:
    rule = compile_pattern(pattern, whole)
    if not rule.supported:
        return F.try_to_timestamp(value, F.lit(rule.spark_pattern))
    tail = "" if whole else "[\\s\\S]*"
    rebuilt = F.regexp_replace(value, F.lit(rule.regex + tail), F.lit(rule.replacement))
    parsed = F.when(value.rlike(rule.regex), F.try_to_timestamp(rebuilt, F.lit(rule.spark_pattern)))
    return _with_century(parsed) if any(t.kind == "field" and t.text == "yy" for t in _tokenize(pattern)) else parsed


def _with_century(parsed: Column) -> Column:
    """Two-digit years lie between 80 years before and 20 years after today, as legacy Java dates have it."""
    recent = parsed + F.expr("INTERVAL 2000 YEARS")
    beyond = recent > F.current_timestamp() + F.expr("INTERVAL 20 YEARS")
    return F.when(F.year(parsed) >= 100, parsed).when(beyond, parsed + F.expr("INTERVAL 1900 YEARS")).otherwise(recent)


def parse_whole(value: Column, pattern: str) -> Column:
    """Timestamp when the whole value is a real date-time in ``pattern`` (unpadded numbers allowed)."""
    return _parse(value, pattern, whole=True)


def parse_prefix(value: Column, pattern: str) -> Column:
    """Timestamp of the date at the start of ``value`` read the legacy way; NULL when there is none.

    Blanks before numbers and trailing text are tolerated; calendar validation is Spark's strict one.
    """
    return _parse(value, pattern, whole=False)


def normalize(value: Column, pattern: str) -> Column:
    """Rewrite a date string to ``yyyy-MM-dd HH:mm:ss``; NULL when it does not parse whole."""
    return F.date_format(parse_whole(value, pattern), NORMAL_FORM)
