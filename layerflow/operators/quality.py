"""Refined-layer quality operators: column checks, error annotation, routing and date normalisation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.checks import failure, message
from layerflow.functions.dates import normalize
from layerflow.functions.text import by_key
from layerflow.sources.catalog import FeedSpec

OBJECT = "object_name"
FAILURE_TYPE = "array<struct<col:string,msg:string>>"


def scope_columns(feed: FeedSpec, refined_only: bool) -> tuple[str, ...]:
    """Columns a record carries: the mapping, optionally cut to the refined schema."""
    cols = feed.columns or ()
    if refined_only and feed.refined_schema:
        keep = set(feed.refined_columns)
        cols = tuple(c for c in cols if c in keep)
    return cols


def _failures_for(feed: FeedSpec, refined_only: bool) -> Column:
    """Array of (column, message) for every check the record fails, in rule then check order.

    Rules naming a column the record does not carry are skipped.
    """
    scope = set(scope_columns(feed, refined_only))
    items = []
    for rule in feed.rules:
        if rule.column not in scope:
            continue
        value = F.get(F.col("fields"), feed.position(rule.column))
        for check in rule.checks:
            items.append(
                F.when(
                    failure(value, check.name, check.arg),
                    F.struct(F.lit(rule.column).alias("col"), F.lit(message(rule.column, check.name)).alias("msg")),
                )
            )
    if not items:
        return F.array().cast(FAILURE_TYPE)
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def failures_expr(feeds: Iterable[FeedSpec], refined_only: bool = True) -> Column:
    return by_key(F.col(OBJECT), {f.name: _failures_for(f, refined_only) for f in feeds}, F.array().cast(FAILURE_TYPE))


def annotate(records: DataFrame, feeds: list[FeedSpec], refined_only: bool = True) -> DataFrame:
    """Append ``error_col``, ``error_description`` and ``is_clean`` in one projection.

    Every check runs on every ruled column without short-circuit. A clean row has ``error_col = ''``
    and ``error_description = 'VALID'``; failures are joined with '|'.
    """
    failures = failures_expr(feeds, refined_only)
    return (
        records.withColumn("_failures", failures)
        .withColumn("error_col", F.array_join(F.transform("_failures", lambda x: x["col"]), "|"))
        .withColumn(
            "error_description",
            F.when(F.size("_failures") == 0, F.lit("VALID")).otherwise(
                F.array_join(F.transform("_failures", lambda x: x["msg"]), "|")
            ),
        )
        .withColumn("is_clean", F.size("_failures") == 0)
        .drop("_failures")
    )


def failure_rows(records: DataFrame, feeds: list[FeedSpec], refined_only: bool = False, keep: Iterable[str] = ()) -> DataFrame:
    """One row per failed check of each record: object_name, column_name, message (plus ``keep``)."""
    return records.select(OBJECT, *keep, F.explode(failures_expr(feeds, refined_only)).alias("f")).select(
        OBJECT, *keep, F.col("f.col").alias("column_name"), F.col("f.msg").alias("message")
    )


def normalized_fields(feeds: Iterable[FeedSpec], refined_only: bool = True) -> Column:
    """Fields with each listed date column of clean rows rewritten to ``yyyy-MM-dd HH:mm:ss``.

    Values that do not parse whole become NULL; error rows keep their text.
    """
    branches = {}
    for f in feeds:
        scope = scope_columns(f, refined_only)
        dates = dict(f.date_formats)
        items = []
        for c in scope:
            v = F.get(F.col("fields"), f.position(c))
            if c in dates:
                v = F.when(F.col("is_clean"), normalize(v, dates[c])).otherwise(v)
            items.append(v)
        branches[f.name] = F.array(*items) if items else F.array().cast("array<string>")
    return by_key(F.col(OBJECT), branches)


def names_expr(feeds: Iterable[FeedSpec], refined_only: bool = True) -> Column:
    return by_key(
        F.col(OBJECT),
        {f.name: F.array(*[F.lit(c) for c in scope_columns(f, refined_only)]) if scope_columns(f, refined_only)
         else F.array().cast("array<string>") for f in feeds},
    )
