"""Shared pieces of the streaming jobs: sources over table folders and idempotent batch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet files read as a stream (each file arrives whole in one micro-batch).

    A table kept as a folder streams its files as they appear; a single-file table streams once.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        # The stream source lists folders; a glob matching exactly this one file makes it a listing.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` (local, HDFS or object store) and the path object."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output to its own folder; a replayed batch overwrites it (exactly once)."""
    df.write.mode("overwrite").parquet(f"{root}/microbatch={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All micro-batch outputs with their ``microbatch`` number; empty when nothing was written yet."""
    full = schema + ", microbatch bigint"
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def run_to_end(writer, checkpoint: str):
    """Start a query that processes all data available now, wait for it, and return it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_per_key(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """For update-mode outputs: each key's row from the latest micro-batch that emitted it."""
    w = F.max(F.struct("microbatch", *value_cols)).alias("w")
    return df.groupBy(*keys).agg(w).select(*keys, *[F.col(f"w.{c}").alias(c) for c in value_cols])
