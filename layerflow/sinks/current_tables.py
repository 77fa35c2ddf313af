"""Tables that hold the current state of keyed records, merged load by load.

Every load writes a complete new version of its table in a folder named after the load. Readers take the
latest finished version, and a load that is repeated writes the same version again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.messages import MESSAGE_COLUMNS, bad_reason, drop_redeliveries, entity_key, with_payload
from layerflow.streaming.common import child_dirs, path_exists, write_batch

CONTENT_SCHEMA = (
    "src_sys_cd string, msg_type string, entity_id string, event_ts timestamp_ntz, seq_no bigint, amount string, "
    "currency string, merged_into string, payload string"
)
MESSAGE_SCHEMA = f"intgtn_fbrc_msg_id bigint, ins_gmt_ts timestamp_ntz, {CONTENT_SCHEMA}"


def current_version(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest finished version of a table, or the newest one ``before`` a load; empty if there is none."""
    versions = [int(name.split("=", 1)[1]) for name in child_dirs(spark, root)
                if name.startswith("version=") and path_exists(spark, f"{root}/{name}/_SUCCESS")]
    versions = [v for v in versions if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/version={max(versions)}")


def write_version(table: DataFrame, root: str, load: int) -> None:
    table.write.mode("overwrite").parquet(f"{root}/version={load}")


def merge_messages(batch: DataFrame, root: str, load: int) -> None:
    """Merge deliveries into the entity table and set the bad ones aside with a reason.

    The table keeps each entity's deliveries of its greatest version and event time: usually one, more
    where different messages tie. Deletes stay, so that older versions arriving late can't bring an
    entity back. A message counts from its first delivery, whichever loads brought the others, so any
    split of the deliveries over loads gives the same table. ``latest_entities`` shows it to users.
    """
    spark = batch.sparkSession
    messages = with_payload(drop_redeliveries(batch.select(*MESSAGE_COLUMNS))).withColumn("reason", bad_reason(F.col("ok"))).drop("_json", "ok")
    write_batch(messages.where("reason is not null"), f"{root}/quarantine", load)
    good = messages.where("reason is null").drop("reason")
    known = drop_redeliveries(good.unionByName(current_version(spark, f"{root}/entities", MESSAGE_SCHEMA, load))).withColumn("_key", entity_key(F.col("entity_id")))
    top = known.groupBy("_key").agg(F.max(F.struct("seq_no", "event_ts")).alias("_top"))
    kept = known.join(top, "_key").where(F.struct("seq_no", "event_ts") == F.col("_top"))
    write_version(kept.select(*MESSAGE_COLUMNS), f"{root}/entities", load)


def merged_messages(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that stand for the current state of the entities under ``root``."""
    return current_version(spark, f"{root}/entities", MESSAGE_SCHEMA)
