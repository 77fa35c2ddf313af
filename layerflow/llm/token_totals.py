"""Token totals by source, language and tokenizer version, kept up to date by signed deltas.

A batch of changes adds one small table of differences. Totals are the sum of all committed batches,
so inserts, deletes and revised counts cost as much as the batch, not as the corpus. A batch id counts
once, however often it is committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from layerflow.llm import byte_bpe

KEYS = ("source", "lang", "tokenizer")
COUNTS_TYPE = ArrayType(StructType().add("tokenizer", StringType()).add("new_tokens", LongType()))
DELTA_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def deltas(changes: DataFrame) -> DataFrame:
    """Differences that a batch of changes makes to the totals.

    ``changes`` holds source, lang, tokenizer, old_tokens and new_tokens. An insert has no old count,
    a delete no new one, a revised count has both; rows with neither change nothing. A document that
    moves to another source is a delete there and an insert here. Null keys form groups of their own,
    repeated rows count each time, other columns are ignored.
    """
    old, new = F.col("old_tokens"), F.col("new_tokens")
    return changes.groupBy(*KEYS).agg(
        F.sum(new.isNotNull().cast("long") - old.isNotNull().cast("long")).alias("documents"),
        F.sum(F.coalesce(new, F.lit(0)).cast("long") - F.coalesce(old, F.lit(0)).cast("long")).alias("tokens"),
    )


class TokenTotals:
    """Committed deltas under one folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _committed(self) -> dict[str, str]:
        """Folder of each batch's first finished write."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/*/_SUCCESS")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        paths = sorted(status.getPath().getParent().toString() for status in found)
        return {path.split("/")[-2]: path for path in reversed(paths)}

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch; False if that batch id is in already.

        Spark marks a write as finished in one step, so a batch counts wholly or not at all. Two
        writers of one batch id leave two finished writes, of which readers take the first.
        """
        name = batch_id.encode().hex()
        if name in self._committed():
            return False
        deltas(changes).write.parquet(f"{self.folder}/{name}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens per source, language and tokenizer; groups emptied by deletes go."""
        paths = list(self._committed().values())
        rows = self.spark.read.schema(DELTA_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], DELTA_SCHEMA)
        return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")


@lru_cache(maxsize=4)
def _encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(path, pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load_vocabulary(path).ranks, special_tokens={})


def counts_column(text: Column, rank_files: dict[str, str]) -> Column:
    """Number of tokens of a whole text by each rank file: an array of (tokenizer, new_tokens). Null counts as empty."""

    @arrow_udf(COUNTS_TYPE)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        caches = {name: byte_bpe.WordCache(_encoding(path).encode_ordinary) for name, path in rank_files.items()}
        kind = pa.list_(pa.struct([("tokenizer", pa.string()), ("new_tokens", pa.int64())]))
        for batch in batches:
            rows = []
            for one in batch:
                text = one.as_py() or ""
                rows.append([{"tokenizer": name, "new_tokens": len(cache.text_ids(text)) // 4} for name, cache in caches.items()])
            yield pa.array(rows, kind)

    return count(text)


def inserts(documents: DataFrame, rank_files: dict[str, str]) -> DataFrame:
    """Insert changes for every document and tokenizer version; ``rank_files`` maps versions to files.

    Other columns of ``documents`` stay, but for its text.
    """
    counted = documents.withColumn("_counts", counts_column(F.col("text"), rank_files)).drop("text", "tokenizer", "new_tokens", "old_tokens")
    # An outer generator: the plain one makes Spark count every text a second time to drop empty arrays.
    return counted.select("*", F.inline_outer("_counts")).drop("_counts").withColumn("old_tokens", F.lit(None).cast("long"))


def vocabularies(tokenizer_dir: str | None = None) -> dict[str, str]:
    """The English and the multilingual byte-level vocabulary by name."""
    english = byte_bpe.rank_file(tokenizer_dir)
    return {"byte_bpe_50k": english, "byte_bpe_multi_50k": english.replace("byte_bpe_50k", "byte_bpe_multi_50k")}
