"""Session settings the library relies on, and the shared work folder for staged tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall-clock semantics, adaptive execution (runtime broadcast of
# small measured sides, skew-join splitting, partition coalescing) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "layerflow", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the library's defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for staged tables: the cluster's checkpoint folder, else its warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of one job (never reused, never removed)."""
    return f"{work_root(spark)}/layerflow/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def temporary_work_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh folder under the work root that goes when the block ends; nothing read later may lie in it."""
    path = new_work_dir(spark, purpose)
    try:
        yield path
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def cut_lineage(df):
    """Materialise ``df`` reliably and return a frame reading it back, for iterative jobs.

    Uses the session's checkpoint folder when one is set; otherwise writes Parquet to a fresh
    folder under the shared work root. Never a machine-local checkpoint, so lost executors only
    cost a re-read.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = new_work_dir(spark, "iterations")
    df.write.parquet(path)
    return spark.read.parquet(path)
