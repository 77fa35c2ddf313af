"""Written intermediate tables for multi-step operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from layerflow.session import new_work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared work folder and read it back.

    Later steps then start from files every executor can read: lineage is cut, nothing is computed
    twice, and a lost executor costs one task's re-read.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
