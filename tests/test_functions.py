"""Truth tables for the column functions: checks, splitting, dates, keys, gate and labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layerflow.functions.checks import fails_date, fails_decimal, fails_integer, fails_length, fails_not_null
from layerflow.functions.dates import normalize, parse_prefix
from layerflow.functions.keys import hash_key, packed_key
from layerflow.functions.numbers import label_by_limit, to_decimal
from layerflow.functions.text import java_trim, split_fields
from layerflow.operators.records import passes_gate

# value -> (NULL, LENGTH=3, INT, DECIMAL, DATE=dd/MM/yyyy); True means the check fails.
CHECK_TABLE = {
    None: (True, True, False, True, True),
    "": (True, True, False, True, True),
    " ": (True, True, True, True, True),
    "null": (True, True, False, True, True),
    "NUL": (True, False, True, True, True),
    " null ": (False, True, True, True, True),
    "123": (False, False, False, False, True),
    " 123 ": (False, False, False, False, True),
    "-12": (False, False, True, False, True),
    "1.5": (False, False, True, False, True),
    "1e3": (False, False, True, False, True),
    "1d": (False, True, True, False, True),
    "NaN": (False, False, True, False, True),
    "nan": (False, False, True, True, True),
    "inf": (False, False, True, True, True),
    "1,000": (False, True, True, True, True),
    "99999999999999999999": (False, True, False, False, True),
    "00000000": (False, True, False, False, False),
    "29/02/2020": (False, True, True, True, False),
    "29/02/2021": (False, True, True, True, True),
}


def test_check_truth_table(spark):
    df = spark.createDataFrame([(v,) for v in CHECK_TABLE], "c string")
    c = F.col("c")
    rows = df.select(
        "c", fails_not_null(c).alias("n"), fails_length(c, 3).alias("l"), fails_integer(c).alias("i"),
        fails_decimal(c).alias("d"), fails_date(c, "dd/MM/yyyy").alias("t"),
    ).collect()
    for r in rows:
        assert (r.n, r.l, r.i, r.d, r.t) == CHECK_TABLE[r.c], r.c


SPLIT_TABLE = [
    ("1,a,b", ["1", "a", "b"]),
    ('1,"a,b",c', ["1", '"a,b"', "c"]),
    ('1,"a""b",c', ["1", '"a""b"', "c"]),
    ("1,,", ["1", "", ""]),
    ('1,"a,b', ['1,"a', "b"]),
    ("", [""]),
]


def test_quote_aware_split(spark):
    df = spark.createDataFrame([(v,) for v, _ in SPLIT_TABLE], "value string")
    got = {r.value: r.f for r in df.select("value", split_fields(F.col("value"), ",").alias("f")).collect()}
    for line, fields in SPLIT_TABLE:
        assert got[line] == fields


@pytest.mark.parametrize("delimiter", ["|", "~|", "\t", ";", "."])
def test_split_keeps_delimiter_literal(spark, delimiter):
    line = delimiter.join(["1", '"x' + delimiter + 'y"', "", "z\r"])
    row = spark.range(1).select(split_fields(F.lit(line), delimiter).alias("f")).first()
    assert row.f == ["1", '"x' + delimiter + 'y"', "", "z\r"]


def test_java_trim_strips_control_characters(spark):
    row = spark.range(1).select(java_trim(F.lit("\x00\t a b \r\n\x1f")).alias("t")).first()
    assert row.t == "a b"


DATE_CASES = [
    ("15/01/2020", "dd/MM/yyyy", True, "2020-01-15 00:00:00"),
    ("1/2/2020", "dd/MM/yyyy", True, "2020-02-01 00:00:00"),
    (" 15/01/2020", "dd/MM/yyyy", True, None),
    ("15/01/2020xyz", "dd/MM/yyyy", True, None),
    ("31/02/2020", "dd/MM/yyyy", False, None),
    ("00000000", "dd/MM/yyyy", False, None),
    ("20200101", "yyyyMMdd", True, "2020-01-01 00:00:00"),
    ("2026-05-05 22:42:52", "yyyy-MM-dd HH:mm:ss", True, "2026-05-05 22:42:52"),
    ("2026-05-05 24:42:52", "yyyy-MM-dd HH:mm:ss", False, None),
    ("03/15/2026 10:11", "MM/dd/yyyy HH:mm", True, "2026-03-15 10:11:00"),
]


@pytest.mark.parametrize("value,pattern,checks,normal", DATE_CASES)
def test_date_readings(spark, value, pattern, checks, normal):
    row = spark.range(1).select(
        parse_prefix(F.lit(value), pattern).isNotNull().alias("ok"), normalize(F.lit(value), pattern).alias("n")
    ).first()
    assert row.ok == checks
    assert row.n == normal


def test_packed_key(spark):
    cases = {"abc": 0, "0123456789": 0, "0123456789A": 4683743612465315840, "Customer#000000001": 3472328296227680305,
             "x" * 19: None}
    df = spark.createDataFrame([(k,) for k in cases], "k string")
    got = {r.k: r.p for r in df.select("k", packed_key(F.col("k")).alias("p")).collect()}
    assert got == cases


def test_hash_key_is_repeatable(spark):
    df = spark.createDataFrame([("CUST-1",), ("CUST-1",), ("CUST-2",)], "k string")
    keys = [r.h for r in df.select(hash_key(F.col("k")).alias("h")).collect()]
    assert keys[0] == keys[1] != keys[2]


def test_gate(spark):
    df = spark.createDataFrame([(1000, 900), (1000, 899), (0, 0)], "lines long, valid long")
    got = [r.p for r in df.select(passes_gate(F.col("lines"), F.col("valid"), F.lit(90)).alias("p")).collect()]
    assert got == [True, False, False]


def test_label_by_limit(spark):
    cases = {"100": "incorrect", "100.01": "correct", "abc": None, "1e3": "correct", "NaN": "incorrect",
             "1,250.00": None, "null": None, "": None, None: None, " 150 ": "correct", "-Infinity": "incorrect"}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.l for r in df.select("v", label_by_limit(F.col("v")).alias("l")).collect()}
    assert got == cases


def test_decimal_reading(spark):
    cases = {"12.345": "12.35", "1e3": "1000.00", "NaN": None, "Infinity": None, " 7 ": "7.00", "1d": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: (str(r.d) if r.d is not None else None) for r in df.select("v", to_decimal(F.col("v")).alias("d")).collect()}
    assert got == cases


def test_trailing_bracket_is_not_json(spark):
    from layerflow.functions.json import payload_problem

    rows = [('{"a":1}', None), ('{"a":1}]', "invalid"), ('{"a":1}}', "invalid"), ('{"a":1}] x', "invalid"), ("1]", "invalid"), ("[1]", "not_object")]
    df = spark.createDataFrame(rows, "payload string, expected string")
    assert all(r.found == r.expected for r in df.select("expected", payload_problem(F.col("payload")).alias("found")).collect())


def test_payloads_are_judged_with_two_parses_each(spark):
    from layerflow.functions.json import payload_problem

    # Made-up payloads: blank, of other types, cut off, or with text behind the first value.
    cases = {None: "missing", "": "missing", " \t\r\n": "missing", "\x00": "missing", "null": "json_null", " null ": "json_null", "[]": "not_object",
             '"{}"': "not_object", "-1.5e3": "not_object", "true": "not_object", "{}": None, ' {"a":[1,{"b":null}]} ': None, '{"v":1}': None,
             "1,2": "invalid", '1,"a"': "invalid", '1,"a":2': "invalid", "1}": "invalid", "{},": "invalid", "{},{}": "invalid", '{},"a":{}': "invalid",
             "{} {}": "invalid", "{": "invalid", ",": "invalid", "]": "invalid", '{"a":1,"a":2}': "invalid", "{'a':1}": "invalid", '{"a":NaN}': "invalid", "nul": "invalid"}
    df = spark.createDataFrame([(text,) for text in cases], "payload string").select("payload", payload_problem(F.col("payload")).alias("found"))
    assert {r.payload: r.found for r in df.collect()} == cases
    # Good payloads, by far the most, are settled by the first branch; the next one trims the text.
    first_branch = df._jdf.queryExecution().analyzed().toString().partition("btrim(")[0]
    assert first_branch.count("parse_json(") == 2


def test_two_digit_years_get_a_century(spark):
    from layerflow.functions.dates import parse_whole

    df = spark.createDataFrame([("15/01/20", "2020-01-15"), ("15/01/99", "1999-01-15")], "value string, expected string")
    rows = df.select("expected", F.date_format(parse_whole(F.col("value"), "dd/MM/yy"), "yyyy-MM-dd").alias("found")).collect()
    assert all(r.found == r.expected for r in rows)


def test_month_names_read_short_or_full_with_unpadded_days(spark):
    rows = [("5-Jan-2020", "2020-01-05"), ("05-JANUARY-2020x", "2020-01-05"), ("31-sept-2020", None), ("30-Sep-2020", "2020-09-30"),
            ("31-Feb-2020", None), ("05-01-2020", None)]
    df = spark.createDataFrame(rows, "value string, expected string")
    found = df.select("value", "expected", F.date_format(parse_prefix(F.col("value"), "dd-MMM-yyyy"), "yyyy-MM-dd").alias("found"))
    assert [r for r in found.collect() if r.found != r.expected] == []


def test_a_catalog_can_be_read_for_some_feeds(spark):
    from layerflow.sources.catalog import catalog_from_frames

    config = spark.createDataFrame([("a", ",", 50), ("b", ",", 50)], "object_name string, delimiter string, threshold_limit int")
    for name in ("file_mode", "load_type", "refined_table", "error_table", "enriched_table", "refined_schema", "enriched_schema", "partition_cols"):
        config = config.withColumn(name, F.lit(None).cast("string"))
    mappings = spark.createDataFrame([("a", "x|x"), ("b", "y|y")], "object_name string, tag_mapping string")
    assert list(catalog_from_frames(config, mappings, objects=["b"]).feeds) == ["b"]
    assert sorted(catalog_from_frames(config, mappings).feeds) == ["a", "b"]
