"""Draft quality rules for feeds from the records they delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.checks import failure
from layerflow.functions.text import by_key, java_trim
from layerflow.operators.quality import failure_rows, scope_columns
from layerflow.operators.records import OBJECT, long_form, raw_records
from layerflow.sources.catalog import load_catalog
from layerflow.sources.tables import landing_lines

# Date patterns to try. A pattern accepts text behind the date, so longer ones go first.
DATE_PATTERNS = ("yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm", "yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy", "dd-MM-yyyy", "yyyyMMdd")
MIGHT_BE_DATE = "\\A[\\x00-\\x20]*[0-9]{1,4}[-/]?[0-9]{1,2}[-/]?[0-9]{2}"
DRAFT_SCHEMA = "object_name string, reason string, records bigint, dq_checks string, date_fmt_columns string"


def column_evidence(values: DataFrame) -> DataFrame:
    """Per feed and column: records, and how many of them pass each candidate check.

    All candidates are tried on a value at once. Counting by text length first gives the most
    frequent length from the same pass; both steps add up partial counts before they shuffle.
    """
    value = F.col("value")
    passes = {
        "filled": ~failure(value, "NULL", None), "int": ~failure(value, "INT", None), "decimal": ~failure(value, "DECIMAL", None),
        **{f"date_{i}": F.when(value.rlike(MIGHT_BE_DATE), ~failure(value, "DATE", p)).otherwise(F.lit(False)) for i, p in enumerate(DATE_PATTERNS)},
    }
    by_length = values.groupBy(OBJECT, "column_name", "position", F.length(java_trim(value)).alias("length")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(passed).alias(name) for name, passed in passes.items()])
    return by_length.groupBy(OBJECT, "column_name", "position").agg(
        F.sum("n").alias("records"), *[F.sum(name).alias(name) for name in passes],
        F.max(F.when(F.col("length") > 0, F.struct("n", "length"))).alias("usual"))


def drafted_checks(max_failing: float) -> tuple[Column, Column]:
    """The checks of one column that at most a share ``max_failing`` of its records fails, and its date pattern.

    A column gets at most one check of its kind: date, whole number, decimal or fixed length.
    """
    fits = lambda passed: F.coalesce(passed >= F.col("records") * (1 - max_failing), F.lit(False))
    best = F.array_max(F.array(*[
        F.when(fits(F.col(f"date_{i}")), F.struct(F.lit(len(p)).alias("size"), F.col(f"date_{i}").alias("n"), F.lit(-i).alias("place"), F.lit(p).alias("pattern")))
        for i, p in enumerate(DATE_PATTERNS)]))
    # Blanks pass as whole numbers, so most values must really hold something.
    number = F.col("filled") * 2 > F.col("records")
    kind = F.when(best.isNotNull(), F.concat(F.lit("DATE="), best["pattern"])).when(fits(F.col("int")) & number, "INT").when(
        fits(F.col("decimal")), "DECIMAL").when(fits(F.col("usual.n")), F.concat(F.lit("LENGTH="), F.col("usual.length").cast("string")))
    return F.concat_ws(";", F.when(fits(F.col("filled")), "NULL"), kind), best["pattern"]


def draft_quality_rules(spark: SparkSession, data_dir: str, max_failing: float = 0.1) -> DataFrame:
    """Rules in the catalog's syntax for feeds without rules, with differing ones, or whose rules no longer fit.

    Rules fit while each check fails at most a share ``max_failing`` of the feed's valid lines. The draft
    keeps the checks for which that holds, over all of these lines. One row per feed: why it was drafted,
    the lines learned from, and both rule strings (NULL where no check holds).
    """
    feeds = load_catalog(spark, data_dir).mapped()
    if not feeds:
        return spark.createDataFrame([], DRAFT_SCHEMA)
    records = raw_records(landing_lines(spark, data_dir), feeds)
    refined = by_key(F.col(OBJECT), {f.name: F.col("column_name").isin(list(scope_columns(f, refined_only=True))) for f in feeds})
    evidence = column_evidence(long_form(records, feeds).where(refined))
    checks, pattern = drafted_checks(max_failing)
    rule = F.when(checks != "", F.concat("column_name", F.lit("|"), checks))
    dates = F.when(pattern.isNotNull(), F.concat("column_name", F.lit("|"), pattern))
    in_order = lambda text: F.nullif(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", text.alias("text")))), lambda c: c["text"]), ","), F.lit(""))
    drafts = evidence.groupBy(OBJECT).agg(F.max("records").alias("records"), in_order(rule).alias("dq_checks"), in_order(dates).alias("date_fmt_columns"))

    failing = failure_rows(records, feeds, refined_only=True).groupBy(OBJECT, "column_name", "message").agg(F.count(F.lit(1)).alias("n"))
    worst = failing.groupBy(OBJECT).agg(F.max("n").alias("worst"))
    state = by_key(F.col(OBJECT), {f.name: F.lit("conflicting_rules" if f.quality_problem else "no_rules") for f in feeds if f.quality_problem or not f.rules})
    reason = F.coalesce(state, F.when(F.col("worst") > F.col("records") * max_failing, "rules_do_not_fit"))
    return drafts.join(worst, OBJECT, "left").withColumn("reason", reason).where("reason is not null").select(
        OBJECT, "reason", "records", "dq_checks", "date_fmt_columns")
