"""Feed-health monitors without a fixed answer: anomalous files, layout clusters, volume forecasts,
and derivation checks before a load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.text import by_key, count_char, java_trim, split_fields
from layerflow.operators.files import business_date, hours_between
from layerflow.operators.records import OBJECT, structure, width_expr
from layerflow.sources.catalog import load_catalog, parse_derivations, parse_schema
from layerflow.sources.tables import landing_files, landing_lines, read_table

# Delimiters tried when guessing the layout of a line, in order of preference on ties.
CANDIDATE_DELIMITERS = ("~|", "|", "\t", ";", ",")


def anomalous_files(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Files whose size, reject share, off-width share or lateness is unusual for their feed.

    Each metric is scored against the feed's own history with a robust z-score (distance from the
    median in units of 1.4826 x median absolute deviation, or of the metric's smallest spread worth
    noticing); a file is flagged when any score exceeds ``threshold``. Every listed file gets a row: files
    without lines, and feeds without one clear mapping, are judged by the metrics they have. Lines are
    reduced to one row per file before anything is joined.
    """
    feeds = load_catalog(spark, data_dir).mapped()
    s = structure(landing_lines(spark, data_dir), feeds)
    per_file = s.groupBy(OBJECT, "file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count_if(~F.col("valid")) / F.count(F.lit(1))).alias("reject_share"),
        (F.count_if(F.col("field_count") != width_expr(feeds)) / F.count(F.lit(1))).alias("off_width_share"),
    )
    files = landing_files(spark, data_dir).withColumn(
        "lag_hours", hours_between(business_date(F.col("file_path"), F.col(OBJECT)).cast("timestamp_ntz"), F.col("modification_time"))
    )
    prof = files.join(per_file.drop(OBJECT), "file_path", "left").select(
        OBJECT, "file_path", F.col("size_bytes").cast("double").alias("size_bytes"), "reject_share", "off_width_share", "lag_hours"
    )
    # Feeds whose files hardly differ would otherwise make any difference look huge.
    least_spread = {"size_bytes": F.greatest(F.col("size_bytes_med") * 0.05, F.lit(100.0)), "reject_share": F.lit(0.01),
                    "off_width_share": F.lit(0.01), "lag_hours": F.lit(1.0)}
    metrics = list(least_spread)
    med = prof.groupBy(OBJECT).agg(*[F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_med") for m in metrics])
    dev = prof.join(med, OBJECT)
    mad = dev.groupBy(OBJECT).agg(
        *[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_med")), 0.5, 10_000).alias(f"{m}_mad") for m in metrics]
    )
    scored = dev.join(mad, OBJECT)
    for m in metrics:
        spread = F.greatest(F.col(f"{m}_mad") * F.lit(1.4826), least_spread[m])
        scored = scored.withColumn(f"{m}_z", F.abs(F.col(m) - F.col(f"{m}_med")) / spread)
    reasons = F.filter(
        F.array(*[F.when(F.col(f"{m}_z") > threshold, F.lit(m)) for m in metrics]), lambda x: x.isNotNull()
    )
    return scored.select(
        OBJECT, "file_path", *metrics,
        F.greatest(*[F.coalesce(F.col(f"{m}_z"), F.lit(0.0)) for m in metrics]).alias("score"),
        reasons.alias("reasons"),
        (F.size(reasons) > 0).alias("anomalous"),
    )


def cluster_line_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout clusters of every landing line: guessed delimiter, quote-aware field count and kinds of values.

    The delimiter is the candidate occurring most often in the line. ``shape`` names the kind of each
    field, so lines of one layout share it whatever they say. One row per feed and cluster with its line
    and file counts and one example line.
    """
    lines = landing_lines(spark, data_dir)
    counts = [count_char(F.col("value"), d) if len(d) == 1 else
              (F.length("value") - F.length(F.replace(F.col("value"), F.lit(d), F.lit("")))) / F.lit(len(d))
              for d in CANDIDATE_DELIMITERS]
    best = F.lit(None).cast("string")
    best_n = F.lit(0)
    for d, n in zip(CANDIDATE_DELIMITERS, counts):
        take = n > best_n
        best = F.when(take, F.lit(d)).otherwise(best)
        best_n = F.when(take, n).otherwise(best_n)
    with_delim = lines.withColumn("delimiter", best)
    fields = by_key(F.col("delimiter"), {d: split_fields(F.col("value"), d) for d in CANDIDATE_DELIMITERS}, F.array(F.col("value")))

    def kind(field: Column) -> Column:
        text = java_trim(field)
        return F.when(text == "", "blank").when(text.rlike("\\A[+-]?[0-9][0-9,]*(\\.[0-9]+)?\\z"), "number").when(
            text.rlike("\\A[0-9]{1,4}[-/.][0-9]{1,2}[-/.][0-9]{1,4}"), "date").otherwise("text")

    shape = F.array_join(F.transform(fields, kind), ",")
    keyed = with_delim.select(
        OBJECT, "file_path", "value", F.coalesce("delimiter", F.lit("")).alias("delimiter"),
        F.size(fields).cast("int").alias("field_count"), shape.alias("shape"),
    )
    return keyed.groupBy(OBJECT, "delimiter", "field_count", "shape").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files"), F.min("value").alias("example")
    )


def forecast_feed_volume(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily line volume forecast per feed: linear trend times a weekday factor, with a 95% band.

    Trend and weekday factors are per-feed aggregates (``regr_slope`` / ``regr_intercept``), so the
    work is a few grouped aggregations over the daily volume series.
    """
    per_file = landing_lines(spark, data_dir).groupBy("file_path").agg(F.count(F.lit(1)).alias("lines"))
    daily = (
        landing_files(spark, data_dir).join(per_file, "file_path", "left")
        .groupBy(OBJECT, F.to_date("modification_time").alias("day"))
        .agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("double").alias("lines"))
    )
    origin = F.lit("2000-01-01").cast("date")
    daily = daily.withColumn("t", F.date_diff("day", origin).cast("double")).withColumn("dow", F.dayofweek("day"))
    fit = daily.groupBy(OBJECT).agg(
        F.regr_slope("lines", "t").alias("slope"), F.regr_intercept("lines", "t").alias("intercept"),
        F.avg("lines").alias("mean"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("days"),
    )
    factors = daily.join(fit, OBJECT).groupBy(OBJECT, "dow").agg(
        F.try_divide(F.avg("lines"), F.first("mean")).alias("factor")
    )
    resid = daily.join(fit, OBJECT).groupBy(OBJECT).agg(
        F.stddev(F.col("lines") - (F.coalesce("intercept", "mean") + F.coalesce("slope", F.lit(0.0)) * F.col("t"))).alias("sd")
    )
    future = fit.select(
        OBJECT, "slope", "intercept", "mean",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon_days))).alias("day"),
    ).withColumn("t", F.date_diff("day", origin).cast("double")).withColumn("dow", F.dayofweek("day"))
    base = F.coalesce(F.col("intercept"), F.col("mean")) + F.coalesce(F.col("slope"), F.lit(0.0)) * F.col("t")
    out = future.join(factors, [OBJECT, "dow"], "left").join(resid, OBJECT, "left")
    point = F.greatest(base * F.coalesce("factor", F.lit(1.0)), F.lit(0.0))
    band = F.coalesce(F.col("sd"), F.lit(0.0)) * F.lit(1.96)
    return out.select(
        OBJECT, "day", point.alias("forecast_lines"),
        F.greatest(point - band, F.lit(0.0)).alias("lower"), (point + band).alias("upper"),
    )


def validate_derivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each derivation before a load: it must parse and name only refined or earlier-derived columns.

    Every entry of every derivation row is analysed by Spark against an empty frame with the feed's
    refined schema plus the columns derived before it. One row per entry with its verdict.
    """
    from pyspark.errors import AnalysisException, ParseException

    cfg = {r[OBJECT]: r for r in read_table(spark, data_dir, "feed_config").collect()}
    rules = read_table(spark, data_dir, "derivation_rules").collect()
    out = []
    for row_no, r in enumerate(sorted(rules, key=lambda x: (x["obj_nm"], x["dt_list"])), start=1):
        obj = r["obj_nm"]
        conf = cfg.get(obj)
        schema = parse_schema(conf["refined_schema"]) if conf else ()
        frame = spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t in schema)) if schema else None
        for pos, (name, expr) in enumerate(parse_derivations(r["dt_list"]), start=1):
            problem, result_type = None, None
            if conf is None:
                problem = "unknown_object"
            elif frame is None:
                problem = "no_refined_schema"
            elif not name:
                problem = "missing_name"
            else:
                try:
                    frame = frame.withColumn(name, F.expr(expr))
                    result_type = frame.schema[name].dataType.simpleString()
                except ParseException as exc:
                    problem = "parse_error: " + str(exc).splitlines()[0][:200]
                except AnalysisException as exc:
                    problem = "analysis_error: " + str(exc).splitlines()[0][:200]
            out.append((obj, row_no, pos, name, expr, problem is None, problem, result_type))
    return spark.createDataFrame(
        out, "object_name string, rule_row int, position int, name string, expression string, valid boolean, "
             "problem string, result_type string"
    )
