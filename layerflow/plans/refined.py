"""Refined-layer queries: checked and normalised records, and the reports built on clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.dates import NORMAL_FORM
from layerflow.functions.numbers import to_decimal
from layerflow.functions.text import by_key, java_trim
from layerflow.operators.quality import annotate, names_expr, normalized_fields
from layerflow.operators.records import OBJECT, passing_records, structure
from layerflow.sources.catalog import Catalog, FeedSpec, load_catalog
from layerflow.sources.tables import landing_lines


def refined_frame(lines: DataFrame, feeds: list[FeedSpec]) -> DataFrame:
    """Checked records of passing units, before they are split into refined and error tables.

    Columns: object_name, file_path, line_no, is_clean, error_col, error_description, names (refined
    column names) and values (text, dates of clean rows normalised), both in mapping order.
    """
    structured = structure(lines, feeds)
    records = passing_records(structured, feeds)
    annotated = annotate(records, feeds, refined_only=True)
    return annotated.select(
        OBJECT,
        "file_path",
        "line_no",
        "is_clean",
        "error_col",
        "error_description",
        names_expr(feeds).alias("names"),
        normalized_fields(feeds).alias("values"),
    )


# Feeds and the columns holding their amount and business date, for the revenue report.
AMOUNT_COLUMNS = {
    "card_txn": ("amount", "txn_ts"),
    "payments": ("amount", "value_dt"),
    "vendor_invoices": ("amount", "due_dt"),
    "returns": ("amount", "ret_dt"),
}


def _clean_values(
    spark: SparkSession, data_dir: str, wanted: dict[str, tuple[str, str]], catalog: Catalog | None = None
) -> DataFrame:
    """Clean refined rows of the wanted feeds with their amount and normalised date texts."""
    catalog = catalog or load_catalog(spark, data_dir)
    feeds = [f for f in catalog.checked() if f.name in wanted]
    frame = refined_frame(landing_lines(spark, data_dir), feeds).where("is_clean")
    amount_branches, date_branches = {}, {}
    for f in feeds:
        cols = [c for c in f.columns if c in set(f.refined_columns or f.columns)]
        amount_col, date_col = wanted[f.name]
        amount_branches[f.name] = F.get(F.col("values"), cols.index(amount_col)) if amount_col in cols else F.lit(None)
        date_branches[f.name] = F.get(F.col("values"), cols.index(date_col)) if date_col in cols else F.lit(None)
    return frame.select(
        OBJECT,
        "file_path",
        "line_no",
        "values",
        by_key(F.col(OBJECT), amount_branches).alias("amount_text"),
        F.try_to_timestamp(by_key(F.col(OBJECT), date_branches), F.lit(NORMAL_FORM)).alias("record_ts"),
    )


def clean_amount_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean amount per feed and year of its record date.

    Amount text is cast to decimal(18,2) half up (exponents accepted; NaN and Infinity give NULL);
    rows without a usable date form the NULL year. ``total`` is 0 when every amount is NULL.
    """
    rows = _clean_values(spark, data_dir, AMOUNT_COLUMNS).select(
        OBJECT, F.year("record_ts").alias("year"), to_decimal(F.col("amount_text")).alias("amount")
    )
    return rows.groupBy(OBJECT, "year").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total"),
        F.count_if(F.col("amount").isNull()).alias("null_amounts"),
    )


def top_merchants_monthly(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Top merchants by clean card spend per month; ties share a rank, so a month may list more."""
    wanted = {"card_txn": ("amount", "txn_ts")}
    catalog = load_catalog(spark, data_dir)
    feed = catalog["card_txn"]
    cols = [c for c in feed.columns if c in set(feed.refined_columns or feed.columns)]
    rows = _clean_values(spark, data_dir, wanted, catalog).select(
        F.trunc(F.col("record_ts"), "month").alias("month"),
        java_trim(F.get(F.col("values"), cols.index("merchant"))).alias("merchant"),
        to_decimal(F.col("amount_text")).alias("amount"),
    ).where(F.col("month").isNotNull() & F.col("amount").isNotNull())
    totals = rows.groupBy("month", "merchant").agg(
        F.sum("amount").cast("decimal(38,2)").alias("total"), F.count(F.lit(1)).alias("txns")
    )
    # One row per (month, merchant) after aggregation, so the window holds merchants, not records.
    w = Window.partitionBy("month").orderBy(F.col("total").desc())
    return totals.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)
