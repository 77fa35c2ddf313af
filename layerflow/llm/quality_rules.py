"""Quality rules as a short-circuit cascade.

Each rule's running time and rejection share are measured on a sample. Rules then run in the order of
rejections per second, and a document that one rule rejects is not looked at by later ones. The order
changes the cost only: a document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Documents on which costs and rejections are measured; it bears on the order of rules alone.
SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class Rule:
    """A named test on documents; ``rejects`` is true for documents to drop, null counts as false."""

    name: str
    rejects: Column


def text_rules(text: str = "text") -> list[Rule]:
    """Rules against symbol soup, tables of numbers, code dumps and run-on strings, for any language."""
    t = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_count(t, F.lit(WORD))
    visible = F.length(t) - F.regexp_count(t, F.lit(r"[\x20\x09-\x0D]"))
    return [
        Rule("symbols", F.regexp_count(t, F.lit(r"[#*$%&|<>]")) > 0.25 * words),
        Rule("few_letters", F.regexp_count(t, F.lit(r"\p{L}")) < 0.5 * visible),
        Rule("long_words", visible > 40 * words),
        Rule("braces", F.regexp_count(t, F.lit(r"[{}]")) > 0.1 * words),
        Rule("repeated_character", t.rlike(r"([^\x20\x09-\x0D])\1{49}")),
    ]


def order_rules(documents: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on a sample, highest first; ties keep the given order."""
    sample = documents.limit(sample_rows).persist()
    try:
        rows = sample.count()

        def measured(rejects: Column) -> tuple[float, int]:
            started = time.perf_counter()
            rejected = sample.agg(F.sum(F.coalesce(rejects, F.lit(False)).cast("long"))).first()[0] or 0
            return time.perf_counter() - started, rejected

        if not rows:
            return list(rules)
        idle = measured(F.lit(False))[0]
        found = []
        for rule in rules:
            seconds, rejected = measured(rule.rejects)
            found.append((rejected / max(seconds - idle, 1e-3), rule))
        return [rule for _, rule in sorted(found, key=lambda x: -x[0])]
    finally:
        sample.unpersist()


def rejected_by(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects a document, null if none does; later rules are not evaluated."""
    chain = F
    for rule in rules:
        chain = chain.when(rule.rejects, F.lit(rule.name))
    return chain.otherwise(F.lit(None).cast("string")) if rules else F.lit(None).cast("string")


def filter_documents(documents: DataFrame, rules: list[Rule] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Documents that pass all rules, with all their columns.

    Null texts are judged like empty ones, which no text rule rejects. Equal rows get equal verdicts.
    """
    ordered = order_rules(documents, rules if rules is not None else text_rules(), sample_rows)
    return documents.where(rejected_by(ordered).isNull())


def repeated_words(documents: DataFrame, words: str, into: str) -> DataFrame:
    """Add how many words lie in a 3-word window that occurs twice or more in the same text.

    Windows are compared by 64-bit hash within one row: sorted with their positions, equal windows
    become neighbours. Each sort key holds the hash's upper 40 bits and the position; neighbours are
    then compared by their whole hashes.
    """
    step = documents.withColumn("_windows", F.expr(
        f"if(size({words}) < 4, array(), transform(sequence(0, size({words}) - 3), i -> xxhash64(get({words}, i), get({words}, i + 1), get({words}, i + 2))))"))
    # Most texts hold no window twice; only the others go on.
    step = step.withColumn("_windows", F.expr("if(size(array_distinct(_windows)) = size(_windows), cast(array() as array<bigint>), _windows)"))
    step = step.withColumn("_sorted", F.expr("array_sort(transform(_windows, (h, i) -> ((h >> 24) << 24) | i))".replace("array_sort", "sort_array")))
    whole = "get(_windows, cast({} & 16777215 as int))"
    same = f"{whole.format('x')} = {whole.format('get(_sorted, k + {})')}"
    step = step.withColumn("_at", F.expr(
        f"sort_array(transform(filter(_sorted, (x, k) -> coalesce({same.format(1)}, false) or (k > 0 and {same.format(-1)})), x -> cast(x & 16777215 as int)))"))
    return step.withColumn(into, F.expr(
        "cast(if(size(_at) = 0, 0, 3 + aggregate(sequence(1, greatest(size(_at) - 1, 1)), 0, (n, k) -> n + coalesce(least(3, get(_at, k) - get(_at, k - 1)), 0))) as bigint)"
    )).drop("_windows", "_sorted", "_at")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated word windows per document, and the verdict.

    Texts under 50 words or mostly made of repeated word windows fail at once; the rule cascade
    judges the others.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = order_rules(documents, text_rules())
    counted = repeated_words(documents.withColumn("_words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))), "_words", "n_repeat_words")
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    counted = counted.withColumn("_lines", lines).withColumn("n_words", F.size("_words").cast("long"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(
        "doc_id",
        "n_words",
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        failed.alias("base_failed"),
        F.when(failed, False).otherwise(rejected_by(ordered).isNull()).alias("kept"),
    )
