"""Continuous raw ingestion: landing lines arrive as a stream and each file is gated once it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.records import OBJECT, file_ranks, passes_gate, structure, threshold_expr
from layerflow.session import new_work_dir
from layerflow.sources.catalog import FeedSpec, load_catalog
from layerflow.sources.tables import landing_files
from layerflow.streaming.common import run_to_end, table_stream, write_batch

BATCH = "microbatch bigint"
LINES_SCHEMA = f"object_name string, file_path string, line_no bigint, value string, fields array<string>, valid boolean, {BATCH}"
ARRIVED_SCHEMA = f"object_name string, file_path string, lines bigint, valid bigint, bytes bigint, {BATCH}"
GATED_SCHEMA = f"{LINES_SCHEMA.removesuffix(BATCH)} passed boolean, {BATCH}"


class FileIngest:
    """Gates files whose lines may be spread over any micro-batches, in folders under ``root``.

    Every micro-batch stores its split lines and, per file, how many lines and bytes arrived. A file is
    complete when its lines add up to the size that ``files`` lists; then its lines are gathered from the
    micro-batches that brought them. The state is one row per file and micro-batch, never the lines
    themselves. Each micro-batch writes folders of its own, so one that is repeated changes nothing.
    """

    def __init__(self, spark: SparkSession, feeds: list[FeedSpec], files: DataFrame, root: str):
        self.spark, self.feeds, self.files, self.root = spark, feeds, files, root

    def read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch and gate the files that it completes."""
        write_batch(structure(batch, self.feeds).select(OBJECT, "file_path", "line_no", "value", "fields", "valid"), f"{self.root}/lines", batch_id)
        arrived = self.read("lines", LINES_SCHEMA).where(F.col("microbatch") == batch_id).groupBy(OBJECT, "file_path").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if("valid").alias("valid"), F.sum(F.octet_length("value") + 1).alias("bytes"))
        write_batch(arrived, f"{self.root}/arrived", batch_id)
        write_batch(self.gated(self.totals(batch_id).where(F.col("complete") & (F.col("last") == batch_id)), batch_id), f"{self.root}/gated", batch_id)

    def totals(self, up_to: int | None = None) -> DataFrame:
        """Per file what has arrived: lines, bytes, first and last micro-batch, whether it is complete and passes."""
        arrived = self.read("arrived", ARRIVED_SCHEMA)
        arrived = arrived if up_to is None else arrived.where(F.col("microbatch") <= up_to)
        totals = arrived.groupBy(OBJECT, "file_path").agg(
            *[F.sum(c).alias(c) for c in ("lines", "valid", "bytes")], F.min("microbatch").alias("first"), F.max("microbatch").alias("last"))
        return totals.join(self.files.select("file_path", "size_bytes"), "file_path", "left").withColumn(
            "complete", F.coalesce(F.col("bytes") == F.col("size_bytes"), F.lit(False))).withColumn(
            "passed", passes_gate(F.col("lines"), F.col("valid"), threshold_expr(self.feeds)))

    def gated(self, chosen: DataFrame, up_to: int | None = None) -> DataFrame:
        """All lines of ``chosen`` files with their gate's verdict."""
        since = chosen.agg(F.min("first")).first()[0]
        lines = self.read("lines", LINES_SCHEMA)
        lines = lines.where(F.col("microbatch") >= F.lit(since).cast("bigint"))
        lines = lines if up_to is None else lines.where(F.col("microbatch") <= up_to)
        return lines.drop("microbatch").join(chosen.select("file_path", "passed"), "file_path").select(
            OBJECT, "file_path", "line_no", "value", "fields", "valid", "passed")

    def result(self) -> DataFrame:
        """Lines of every file with its verdict: complete files as gated on completion, others by what has arrived.

        A listing may give a wrong size. Such files count as incomplete, also if more arrived than it says.
        """
        totals = self.totals()
        complete = totals.where("complete").select("file_path", F.col("last").alias("microbatch"))
        done = self.read("gated", GATED_SCHEMA).join(complete, ["file_path", "microbatch"], "left_semi").drop("microbatch")
        return done.unionByName(self.gated(totals.where("not complete")))


def stream_raw_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, work_dir: str | None = None) -> DataFrame:
    """Ingest the landing lines as a stream; the result equals the per-file raw load, however files are split.

    Given the ``work_dir`` of an earlier call, the stream goes on where that one stopped.
    """
    files, root = landing_files(spark, data_dir), work_dir or new_work_dir(spark, "stream_raw_ingest")
    ingest = FileIngest(spark, load_catalog(spark, data_dir).mapped(), files, root)
    lines = table_stream(spark, data_dir, "landing_lines", max_files_per_trigger)
    run_to_end(lines.writeStream.foreachBatch(ingest.take), f"{root}/_checkpoint")
    ranks = file_ranks(files).select("file_path", "file_rank")
    return ingest.result().where("valid and passed").join(ranks, "file_path", "left").select(OBJECT, "file_path", "line_no", "fields", "file_rank")
