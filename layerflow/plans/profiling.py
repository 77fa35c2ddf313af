"""Column profiles and quality reports over raw records (valid lines of every mapped feed, no gate)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions.checks import java_double
from layerflow.functions.dates import parse_whole
from layerflow.functions.text import by_key, java_trim
from layerflow.operators.quality import failures_expr
from layerflow.operators.records import OBJECT, field_of, long_form, raw_records
from layerflow.plans.sql_parts import RAW_COLUMNS_CTE, STRUCTURED_CTES, jtrim
from layerflow.sources.catalog import Catalog, load_catalog
from layerflow.sources.tables import landing_files, landing_lines

NULL_WORDS = ("null", "nul", "n/a")


def _columns(spark: SparkSession, data_dir: str, catalog: Catalog | None = None) -> DataFrame:
    catalog = catalog or load_catalog(spark, data_dir)
    feeds = catalog.mapped()
    return long_form(raw_records(landing_lines(spark, data_dir), feeds), feeds)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed column: records, blanks, null words, exact distinct values and length range.

    Equal values are counted first, so each different one is looked at once and goes through the shuffle with one count.
    """
    column = (OBJECT, "column_name", "position")
    values = _columns(spark, data_dir).groupBy(*column, "value").agg(F.count(F.lit(1)).alias("records"))
    t, records = java_trim(F.col("value")), F.col("records")
    return values.groupBy(*column).agg(
        F.sum(records).alias("records"),
        F.sum(F.when(t == "", records).otherwise(0)).alias("blanks"),
        F.sum(F.when(F.lower(t).isin(*NULL_WORDS), records).otherwise(0)).alias("null_words"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).cast("int").alias("min_len"),
        F.max(F.length("value")).cast("int").alias("max_len"),
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Distinct-value estimate per feed column from a mergeable HLL sketch (about 0.8% standard error)."""
    cols = _columns(spark, data_dir)
    # The sketch skips empty strings; a fixed prefix keeps '' countable and values distinct.
    tagged = F.concat(F.lit("v"), F.col("value"))
    return cols.groupBy(OBJECT, "column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_config_k)).alias("distinct_est")
    )


def approx_field_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of field length (code points) per feed column.

    ``percentile_approx`` keeps a bounded quantile summary per group, with rank error 1/accuracy.
    """
    cols = _columns(spark, data_dir)
    q = F.percentile_approx(F.length("value"), [0.5, 0.9, 0.99], accuracy)
    return cols.groupBy(OBJECT, "column_name").agg(q.alias("q")).select(
        OBJECT, "column_name", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


def approx_heavy_hitter_values(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Values making up at least ``support`` of a column's records, with their counts.

    Counts per value aggregate partially before the shuffle; the per-column record totals are a
    small table (one row per feed column) joined back by broadcast.
    """
    cols = _columns(spark, data_dir)
    counts = cols.groupBy(OBJECT, "column_name", "value").agg(F.count(F.lit(1)).alias("count_est"))
    totals = cols.groupBy(OBJECT, "column_name").agg(F.count(F.lit(1)).alias("records"))
    return (
        counts.join(totals, [OBJECT, "column_name"])
        .where(F.col("count_est") >= F.col("records") * F.lit(support))
        .select(OBJECT, "column_name", "value", "count_est")
    )


def null_token_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty, blank and null-word tokens per feed column."""
    cols = _columns(spark, data_dir)
    t = java_trim(F.col("value"))
    token = (
        F.when(F.col("value") == "", F.lit("empty"))
        .when(t == "", F.lit("blank"))
        .when(F.lower(t).isin(*NULL_WORDS), F.lower(t))
    )
    return cols.select(OBJECT, "column_name", token.alias("token")).where(F.col("token").isNotNull()).groupBy(
        OBJECT, "column_name", "token"
    ).agg(F.count(F.lit(1)).alias("fields"))


def _date_patterns(catalog: Catalog) -> dict[tuple[str, str], str]:
    """(feed, column) -> pattern of its DATE check (the last one when listed twice)."""
    out = {}
    for f in catalog.mapped():
        if f.quality_problem:
            continue
        for rule in f.rules:
            for check in rule.checks:
                if check.name == "DATE":
                    out[(f.name, rule.column)] = check.arg or ""
    return out


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type (bigint, decimal, timestamp, string) fitting every real value of each column."""
    catalog = load_catalog(spark, data_dir)
    patterns = _date_patterns(catalog)
    cols = _columns(spark, data_dir, catalog)
    t = java_trim(F.col("value"))
    real = cols.where((t != "") & ~F.lower(t).isin(*NULL_WORDS)).withColumn("t", t)
    is_bigint = F.col("t").rlike("\\A-?[0-9]+\\z") & F.col("t").try_cast("bigint").isNotNull()
    is_decimal = F.col("t").rlike("\\A[+-]?[0-9]+(\\.[0-9]+)?\\z")
    parse_branches = {}
    for (obj, col), pattern in patterns.items():
        parse_branches.setdefault(obj, {})[col] = parse_whole(F.col("t"), pattern).isNotNull()
    is_ts = by_key(
        F.col(OBJECT),
        {obj: by_key(F.col("column_name"), cols_) for obj, cols_ in parse_branches.items()},
    )
    has_date = by_key(
        F.col(OBJECT),
        {obj: F.col("column_name").isin(list(cols_)) for obj, cols_ in parse_branches.items()},
        F.lit(False),
    )
    stats = real.groupBy(OBJECT, "column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(~is_bigint).alias("not_bigint"),
        F.count_if(~is_decimal).alias("not_decimal"),
        F.count_if(~F.coalesce(is_ts, F.lit(False))).alias("not_ts"),
        F.max(has_date).alias("has_date"),
    )
    # Every (feed, column) appears, also when no real value is left.
    all_cols = cols.select(OBJECT, "column_name").distinct()
    s = all_cols.join(stats, [OBJECT, "column_name"], "left").fillna(0, ["values", "not_bigint", "not_decimal", "not_ts"])
    has_date_col = by_key(F.col(OBJECT), {obj: F.col("column_name").isin(list(c)) for obj, c in parse_branches.items()}, F.lit(False))
    inferred = (
        F.when(F.col("values") == 0, F.lit("string"))
        .when(F.col("not_bigint") == 0, F.lit("bigint"))
        .when(F.col("not_decimal") == 0, F.lit("decimal"))
        .when(has_date_col & (F.col("not_ts") == 0), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    nonconforming = (
        F.when(F.col("values") == 0, F.lit(0))
        .when(F.col("inferred") == "bigint", F.lit(0))
        .when(F.col("inferred") == "decimal", F.col("not_bigint"))
        .when(F.col("inferred") == "timestamp", F.col("not_decimal"))
        .when(has_date_col, F.col("not_ts"))
        .otherwise(F.col("not_decimal"))
    )
    return s.withColumn("inferred", inferred).select(
        OBJECT, "column_name", "inferred", F.col("values").cast("bigint").alias("values"), nonconforming.cast("bigint").alias("nonconforming")
    )


def date_pattern_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every DATE-checked column: values parsed whole, '00000000' placeholders, missing, unparsed."""
    catalog = load_catalog(spark, data_dir)
    patterns = _date_patterns(catalog)
    cols = _columns(spark, data_dir, catalog)
    branches, pat_branches = {}, {}
    for (obj, col), pattern in patterns.items():
        branches.setdefault(obj, {})[col] = parse_whole(F.col("value"), pattern).isNotNull()
        pat_branches.setdefault(obj, {})[col] = F.lit(pattern)
    parsed = by_key(F.col(OBJECT), {o: by_key(F.col("column_name"), c) for o, c in branches.items()})
    pattern = by_key(F.col(OBJECT), {o: by_key(F.col("column_name"), c) for o, c in pat_branches.items()})
    t = java_trim(F.col("value"))
    outcome = (
        F.when(F.col("value") == "00000000", F.lit("zero"))
        .when(F.col("value").isNull() | (t == "") | (F.lower(t) == "null"), F.lit("missing"))
        .when(F.coalesce(parsed, F.lit(False)), F.lit("parsed"))
        .otherwise(F.lit("unparsed"))
    )
    return (
        cols.withColumn("pattern", pattern)
        .where(F.col("pattern").isNotNull())
        .groupBy(OBJECT, "column_name", "pattern", outcome.alias("outcome"))
        .agg(F.count(F.lit(1)).alias("values"))
    )


def dq_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-rule failures per feed, column and message over all raw records (repeats counted)."""
    catalog = load_catalog(spark, data_dir)
    feeds = catalog.checked()
    records = raw_records(landing_lines(spark, data_dir), feeds)
    fails = records.select(OBJECT, F.explode(failures_expr(feeds, refined_only=False)).alias("f"))
    counts = fails.groupBy(OBJECT, F.col("f.col").alias("column_name"), F.col("f.msg").alias("message")).agg(
        F.count(F.lit(1)).alias("failures")
    )
    totals = records.groupBy(OBJECT).agg(F.count(F.lit(1)).alias("records"))
    return counts.join(totals, OBJECT)


def dq_error_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of raw records failing any check, per feed and file modification date."""
    catalog = load_catalog(spark, data_dir)
    feeds = catalog.checked()
    records = raw_records(landing_lines(spark, data_dir), feeds)
    per_file = records.groupBy(OBJECT, "file_path").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.size(failures_expr(feeds, refined_only=False)) > 0).alias("error_records")
    )
    files = landing_files(spark, data_dir).select("file_path", F.to_date("modification_time").alias("day"))
    return (
        per_file.join(files, "file_path")
        .groupBy(OBJECT, "day")
        .agg(F.sum("records").alias("records"), F.sum("error_records").alias("error_records"))
        .withColumn("error_rate", F.col("error_records") / F.col("records"))
    )


# Reference pairs: (referring feed, column) -> (master feed, column).
REFERENCES = (
    (("card_txn", "acct_id"), ("acct_master", "acct_id")),
    (("payments", "acct_id"), ("acct_master", "acct_id")),
    (("claims", "member_id"), ("members", "member_id")),
    (("returns", "txn_id"), ("card_txn", "txn_id")),
)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referring key values that no master record holds, with the number of referring records.

    Both sides are reduced to distinct keys (with counts) before the anti join.
    """
    catalog = load_catalog(spark, data_dir)
    feeds = catalog.mapped()
    records = raw_records(landing_lines(spark, data_dir), feeds)
    pairs = spark.createDataFrame(
        [(r[0], r[1], m[0], m[1]) for r, m in REFERENCES], "object_name string, column_name string, master_object string, master_column string"
    )
    cols = long_form(records, feeds).withColumn("key_value", java_trim(F.col("value"))).where(F.col("key_value") != "")
    referring = (
        cols.join(F.broadcast(pairs), [OBJECT, "column_name"], "left_semi")
        .groupBy(OBJECT, "column_name", "key_value").agg(F.count(F.lit(1)).alias("records"))
        .join(F.broadcast(pairs), [OBJECT, "column_name"])
    )
    masters = pairs.select(F.col("master_object").alias(OBJECT), F.col("master_column").alias("column_name")).distinct()
    master_keys = (
        cols.join(F.broadcast(masters), [OBJECT, "column_name"], "left_semi")
        .select(F.col(OBJECT).alias("master_object"), F.col("column_name").alias("master_column"), "key_value")
        .distinct()
    )
    return referring.join(master_keys, ["master_object", "master_column", "key_value"], "left_anti").select(
        OBJECT, "column_name", "key_value", "records"
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the profiling queries return, used by the tests.
# ---------------------------------------------------------------------------------------------

COLUMN_PROFILE_SQL = f"""
WITH {STRUCTURED_CTES}, {RAW_COLUMNS_CTE}
SELECT object_name, column_name, position, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE {jtrim('value')} = '') AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE lower({jtrim('value')}) IN ('null', 'nul', 'n/a')) AS BIGINT) AS null_words,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       CAST(min(length(value)) AS INTEGER) AS min_len, CAST(max(length(value)) AS INTEGER) AS max_len
FROM raw_cols GROUP BY 1, 2, 3
"""

NULL_TOKEN_CENSUS_SQL = f"""
WITH {STRUCTURED_CTES}, {RAW_COLUMNS_CTE},
t AS (
  SELECT object_name, column_name,
         CASE WHEN value = '' THEN 'empty' WHEN {jtrim('value')} = '' THEN 'blank'
              WHEN lower({jtrim('value')}) IN ('null', 'nul', 'n/a') THEN lower({jtrim('value')}) END AS token
  FROM raw_cols
)
SELECT object_name, column_name, token, CAST(count(*) AS BIGINT) AS fields FROM t WHERE token IS NOT NULL GROUP BY 1, 2, 3
"""

ORPHAN_REFERENCES_SQL = f"""
WITH {STRUCTURED_CTES}, {RAW_COLUMNS_CTE},
pairs(object_name, column_name, master_object, master_column) AS (
  VALUES ('card_txn', 'acct_id', 'acct_master', 'acct_id'), ('payments', 'acct_id', 'acct_master', 'acct_id'),
         ('claims', 'member_id', 'members', 'member_id'), ('returns', 'txn_id', 'card_txn', 'txn_id')
),
vals AS (SELECT object_name, column_name, {jtrim('value')} AS key_value FROM raw_cols WHERE {jtrim('value')} <> ''),
referring AS (
  SELECT p.object_name, p.column_name, p.master_object, p.master_column, v.key_value, count(*) AS records
  FROM vals v JOIN pairs p USING (object_name, column_name) GROUP BY ALL
)
SELECT r.object_name, r.column_name, r.key_value, CAST(r.records AS BIGINT) AS records
FROM referring r
WHERE NOT EXISTS (
  SELECT 1 FROM vals m WHERE m.object_name = r.master_object AND m.column_name = r.master_column AND m.key_value = r.key_value)
"""
