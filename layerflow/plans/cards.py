"""Reports on card transactions: spend in US dollars, and refunds against what was paid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions.numbers import signed_decimal
from layerflow.functions.text import java_trim
from layerflow.operators.records import OBJECT, field_of, raw_records
from layerflow.plans.layers import ORIGIN, typed_refined
from layerflow.plans.refined import refined_frame
from layerflow.plans.sql_parts import STRUCTURED_CTES, jtrim
from layerflow.sources.catalog import load_catalog
from layerflow.sources.tables import landing_files, landing_lines

HOME = "USD"


def currency(code: Column) -> Column:
    """Currency codes in capitals, without blanks."""
    return F.upper(F.regexp_replace(code, "[\\x00-\\x20]", ""))


def daily_rates(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rates (ccy, rate_dt, rate, inverse) as validity intervals cut at midnight, and each currency's last rate.

    A rate holds until the next one of its currency. Every day between a currency's first and last rate
    has intervals of its own, so a join on currency and day spreads one currency over many tasks.
    """
    quote = F.struct("rate", "inverse").alias("quote")
    timed = rates.select("ccy", F.to_date("rate_dt").alias("day"), "rate_dt", quote)
    within = timed.select("ccy", "day", F.col("rate_dt").alias("since"), F.lead("rate_dt").over(Window.partitionBy("ccy", "day").orderBy("rate_dt")).alias("until"), "quote")
    days = timed.groupBy("ccy", "day").agg(F.min("rate_dt").alias("first"), F.max_by("quote", "rate_dt").alias("quote"))
    by_day = Window.partitionBy("ccy").orderBy("day")
    days = days.withColumn("next_day", F.lead("day").over(by_day)).withColumn("next_first", F.lead("first").over(by_day))
    carried = days.where("next_day is not null").select("ccy", F.explode(F.sequence(F.date_add("day", 1), "next_day")).alias("day"), "next_day", "next_first", "quote").select(
        "ccy", "day", F.lit(None).cast("timestamp").alias("since"), F.when(F.col("day") == F.col("next_day"), F.col("next_first")).alias("until"), "quote")
    return within.union(carried), days.where("next_day is null").select("ccy", F.col("day").alias("last_day"), F.col("quote").alias("last_quote"))


def card_spend_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean card spend per account and month in US dollars, each transaction at the rate valid at its time.

    ``unconverted`` counts transactions without an amount or a rate; they add nothing to ``total_usd``.
    """
    feeds = {f.name: f for f in load_catalog(spark, data_dir).checked() if f.name in ("card_txn", "fx_rates")}
    if "card_txn" not in feeds:
        return spark.createDataFrame([], "acct_id bigint, month date, txns bigint, unconverted bigint, total_usd double")

    def clean(name: str) -> DataFrame:
        return typed_refined(refined_frame(landing_lines(spark, data_dir), [feeds[name]]).where("is_clean"), feeds[name], ORIGIN)

    spend = clean("card_txn").where("acct_id is not null and txn_ts is not null").select(
        "acct_id", F.trunc("txn_ts", "month").alias("month"), "txn_ts", F.to_date("txn_ts").alias("day"), "amount", currency(F.col("currency")).alias("ccy"))
    if "fx_rates" in feeds:
        pair = currency(F.col("ccy_pair"))
        base, quoted = F.substr(pair, F.lit(1), F.lit(3)), F.substr(pair, F.lit(4))
        rates = clean("fx_rates").where(F.col("rate_dt").isNotNull() & (F.col("rate") > 0) & (F.length(pair) == 6) & ((base == HOME) != (quoted == HOME)))
        rates = rates.select(F.when(base == HOME, quoted).otherwise(base).alias("ccy"), "rate_dt", F.col("rate").cast("double").alias("rate"), (base == HOME).alias("inverse"), *ORIGIN)
        latest = F.max_by(F.struct("rate", "inverse"), F.struct("modification_time", *ORIGIN)).alias("quote")
        rates = rates.join(landing_files(spark, data_dir).select("file_path", "modification_time"), "file_path").groupBy("ccy", "rate_dt").agg(latest).select("ccy", "rate_dt", "quote.*")
        intervals, last = daily_rates(rates)
        t, r = spend.alias("t"), intervals.alias("r")
        valid = (F.col("t.ccy") == F.col("r.ccy")) & (F.col("t.day") == F.col("r.day")) & (F.coalesce(F.col("since") <= F.col("txn_ts"), F.lit(True))) & F.coalesce(F.col("txn_ts") < F.col("until"), F.lit(True))
        spend = t.join(r, valid, "left").select("t.*", "quote").join(last, "ccy", "left").withColumn(
            "quote", F.coalesce("quote", F.when(F.col("day") > F.col("last_day"), F.col("last_quote"))))
    else:
        spend = spend.withColumn("quote", F.lit(None).cast("struct<rate:double,inverse:boolean>"))
    amount, rate = F.col("amount").cast("double"), F.col("quote.rate")
    usd = F.when(F.col("ccy") == HOME, amount).when(F.col("quote.inverse"), amount / rate).otherwise(amount * rate)
    return spend.groupBy("acct_id", "month").agg(
        F.count(F.lit(1)).alias("txns"), F.count_if(usd.isNull()).alias("unconverted"), F.coalesce(F.sum(usd), F.lit(0.0)).alias("total_usd"))


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds per card transaction they name, against what was paid.

    Records sent repeatedly count once, as last sent. Card transactions are first reduced to those that
    refunds name; the join and the search for their last version share one shuffle.
    """
    feeds = {f.name: f for f in load_catalog(spark, data_dir).mapped() if f.name in ("returns", "card_txn")}
    files = landing_files(spark, data_dir).select("file_path", "modification_time")

    def records(name: str, key: str, *columns: str) -> DataFrame:
        """Records whose own key is a number, as (key, columns, file_path, line_no)."""
        mine = [feeds[name]] if name in feeds else []
        field = lambda column: java_trim(field_of(mine, column)) if mine else F.lit(None).cast("string")
        read = raw_records(landing_lines(spark, data_dir), mine)
        return read.select(field(key).alias("key"), *[field(c).alias(c) if c != "amount" else signed_decimal(field(c)).alias(c) for c in columns], *ORIGIN).where(
            F.col("key").rlike("\\A[0-9]+\\z"))

    def last_sent(rows: DataFrame, *columns: str) -> DataFrame:
        in_file = rows.groupBy("key", "file_path").agg(F.max_by(F.struct(*columns), "line_no").alias("sent"), F.max("line_no").alias("line_no"))
        return in_file.join(files, "file_path").groupBy("key").agg(F.max_by("sent", F.struct("modification_time", *ORIGIN)).alias("sent")).select("key", "sent.*")

    refunds = last_sent(records("returns", "ret_id", "txn_id", "amount"), "txn_id", "amount").where("txn_id <> ''").groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("refunds"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("refunded"))
    named = records("card_txn", "txn_id", "amount").join(refunds.select(F.col("txn_id").alias("key")), "key", "left_semi")
    paid = last_sent(named, "amount").select(F.col("key").alias("txn_id"), F.col("amount").alias("paid"), F.lit(True).alias("known"))
    outcome = F.when(F.col("known").isNull(), "no_transaction").when(F.col("paid").isNull(), "unknown_amount").when(
        F.col("refunded") > F.col("paid"), "over_refunded").otherwise("covered")
    return refunds.join(paid, "txn_id", "left").select("txn_id", "refunds", "refunded", "paid", outcome.alias("outcome"))


def _decimal_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({text} AS DECIMAL(18,2)) END"


REFUND_RECONCILIATION_SQL = f"""
WITH {STRUCTURED_CTES},
sent AS (
  SELECT s.object_name, {jtrim("fields[list_position(columns, CASE s.object_name WHEN 'returns' THEN 'ret_id' ELSE 'txn_id' END)]")} AS key,
         {jtrim("fields[list_position(columns, 'txn_id')]")} AS txn_id, {jtrim("fields[list_position(columns, 'amount')]")} AS amount,
         (modification_time, s.file_path, line_no) AS place
  FROM structured s JOIN landing_files f USING (file_path) WHERE valid AND s.object_name IN ('returns', 'card_txn')
),
latest AS (
  SELECT object_name, txn_id, {_decimal_sql("amount")} AS amount FROM sent WHERE regexp_full_match(key, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY object_name, key ORDER BY place DESC) = 1
),
refunds AS (
  SELECT txn_id, count(*) AS refunds, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS refunded
  FROM latest WHERE object_name = 'returns' AND txn_id <> '' GROUP BY 1
)
SELECT r.txn_id, refunds, refunded, c.amount AS paid,
       CASE WHEN c.txn_id IS NULL THEN 'no_transaction' WHEN c.amount IS NULL THEN 'unknown_amount' WHEN refunded > c.amount THEN 'over_refunded' ELSE 'covered' END AS outcome
FROM refunds r LEFT JOIN latest c ON c.object_name = 'card_txn' AND c.txn_id = r.txn_id
"""
