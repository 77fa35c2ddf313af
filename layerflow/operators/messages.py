"""Operators for integration-fabric deliveries: re-delivery removal, entity keys, latest state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions.json import is_object, strict_json, typed_field
from layerflow.functions.numbers import plain_decimal
from layerflow.functions.text import java_trim

DELIVERY_ID = "intgtn_fbrc_msg_id"
INSERTED = "ins_gmt_ts"
MESSAGE_COLUMNS = (
    "intgtn_fbrc_msg_id", "ins_gmt_ts", "src_sys_cd", "msg_type", "entity_id", "event_ts",
    "seq_no", "amount", "currency", "merged_into", "payload",
)
CONTENT_COLUMNS = tuple(c for c in MESSAGE_COLUMNS if c not in (DELIVERY_ID, INSERTED))


def entity_key(c: Column) -> Column:
    """Normalised entity key: Java-trimmed and upper-cased."""
    return F.upper(java_trim(c))


def drop_redeliveries(messages: DataFrame, ignore: tuple[str, ...] = (INSERTED, DELIVERY_ID)) -> DataFrame:
    """Collapse rows equal in every column but ``ignore`` to their earliest delivery.

    NULL equals NULL and text compares exactly. The survivor is the smallest ``ignore`` tuple, in
    the given order: by default the earliest insert time, ties broken by the smallest delivery id.
    A grouped ``min`` of a struct aggregates partially before the shuffle, so a hot group costs one
    row per task, and the survivor is repeatable.
    """
    cols = [c for c in messages.columns if c not in ignore]
    if not ignore:
        return messages.dropDuplicates()
    first = F.min(F.struct(*[F.col(c) for c in ignore])).alias("_first")
    return messages.groupBy(*cols).agg(first).select(
        *[F.col(f"_first.{c}").alias(c) if c in ignore else F.col(c) for c in messages.columns]
    )


def with_payload(messages: DataFrame) -> DataFrame:
    """Add ``_json`` (the payload as a variant when it is strict JSON) and ``ok`` (a JSON object)."""
    return messages.withColumn("_json", strict_json(F.col("payload"))).withColumn("ok", is_object(F.col("_json")))


PAYLOAD_FIELDS = (
    ("name", "$.name", "string"),
    ("segment", "$.segment", "string"),
    ("country", "$.country", "string"),
    ("score", "$.score", "number"),
    ("tags", "$.tags", "array<string>"),
    ("address_line1", "$.address.line1", "string"),
    ("postcode", "$.address.postcode", "string"),
)


def payload_fields(v: Column) -> dict[str, Column]:
    """The flattened payload attributes, NULL when missing or of another JSON type."""
    return {name: typed_field(v, path, kind) for name, path, kind in PAYLOAD_FIELDS}


def bad_reason(ok: Column) -> Column:
    """Why a message cannot update the entity table (NULL when it can)."""
    return (
        F.when(F.col("event_ts").isNull(), F.lit("missing_event_ts"))
        .when(F.col("seq_no").isNull(), F.lit("missing_seq_no"))
        .when(~ok, F.lit("payload_not_object"))
    )


ENTITY_COLUMNS = ("entity_id", "seq_no", "event_ts", "msg_type", "name", "segment", "country", "amount", "merged_into")


def latest_entities(messages: DataFrame, keep_deletes: bool = False) -> DataFrame:
    """Latest state per entity from good messages: greatest seq_no, then event_ts, then insert time.

    Re-deliveries count once; messages without event time, version or a JSON-object payload are
    left out; entities whose winner is a DELETE are dropped (kept with ``keep_deletes``). The
    winner is a grouped ``max`` of a struct, which pre-aggregates a hot entity before the shuffle.
    """
    good = with_payload(drop_redeliveries(messages)).where(bad_reason(F.col("ok")).isNull())
    winner = F.max(
        F.struct(
            "seq_no", "event_ts", INSERTED, DELIVERY_ID, "msg_type", "payload", "amount", "merged_into"
        )
    ).alias("w")
    latest = good.groupBy(entity_key(F.col("entity_id")).alias("entity_id")).agg(winner)
    v = strict_json(F.col("w.payload"))
    out = latest.select(
        "entity_id",
        F.col("w.seq_no").alias("seq_no"),
        F.col("w.event_ts").alias("event_ts"),
        F.col("w.msg_type").alias("msg_type"),
        typed_field(v, "$.name", "string").alias("name"),
        typed_field(v, "$.segment", "string").alias("segment"),
        typed_field(v, "$.country", "string").alias("country"),
        plain_decimal(F.col("w.amount")).alias("amount"),
        F.col("w.merged_into").alias("merged_into"),
    )
    return out if keep_deletes else out.where(F.col("msg_type") != "DELETE")
