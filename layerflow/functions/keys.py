"""Surrogate keys derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PACKED_WIDTH = 18


def packed_key(c: Column) -> Column:
    """Zero-pad the UTF-8 bytes to 18, read bytes 11-18 as a signed big-endian long.

    Keys of up to 10 bytes give 0; keys longer than 18 bytes give NULL instead of failing.
    """
    raw = F.encode(c, "UTF-8")
    padded = F.rpad(raw, PACKED_WIDTH, F.unhex(F.lit("00")))
    tail = F.substring(padded, 11, 8)
    value = F.conv(F.hex(tail), 16, -10).cast("bigint")
    return F.when(F.octet_length(c) <= PACKED_WIDTH, value)


def hash_key(*cols: Column) -> Column:
    """Repeatable 64-bit key for one or more columns (xxHash64, seed 42)."""
    return F.xxhash64(*cols)
