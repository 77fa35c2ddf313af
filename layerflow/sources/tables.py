"""Readers for the landing, fabric, audit and catalog tables kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("landing_lines", "landing_files", "fabric_messages", "audit_log")
CATALOG_TABLES = ("feed_config", "source_mappings", "quality_rules", "derivation_rules")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; Parquet keeps pushdown and column pruning available."""
    return spark.read.parquet(table_path(data_dir, name))


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def fabric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fabric_messages")


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_log")
