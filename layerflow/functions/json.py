"""Strict JSON reading of message payloads with Spark's variant type (JVM-side, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions.text import java_trim


def strict_json(payload: Column) -> Column:
    """The payload as a VARIANT when it is exactly one RFC 8259 JSON value, else NULL.

    Spark's parser is strict about quotes, numbers and control characters but stops after the first
    value. The text is therefore read as the one item of an array and of an object. Text behind the value
    would have to go on, or end, an array and an object alike, which no text does.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), payload, F.lit("}")))
    return F.when(named.isNotNull(), F.try_variant_get(wrapped, "$[0]", "variant"))


def json_kind(v: Column) -> Column:
    """Top-level JSON type of a variant: OBJECT, ARRAY, STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def typed_field(v: Column, path: str, kind: str) -> Column:
    """A field of a JSON object, NULL when missing or of another JSON type.

    ``kind`` is 'string', 'number' (read as double), 'array<string>' or 'object'.
    """
    value = F.try_variant_get(v, path, "variant")
    schema = F.schema_of_variant(value)
    if kind == "string":
        return F.when(schema == "STRING", F.try_variant_get(v, path, "string"))
    if kind == "number":
        is_number = (schema == "BIGINT") | (schema == "DOUBLE") | (schema == "FLOAT") | schema.startswith("DECIMAL")
        return F.when(is_number, F.try_variant_get(v, path, "double"))
    if kind == "array<string>":
        ok = (schema == "ARRAY<STRING>") | (schema == "ARRAY<VOID>") | (schema == "ARRAY<VARIANT>")
        return F.when(ok, F.try_variant_get(v, path, "array<string>"))
    raise ValueError(f"unsupported kind {kind!r}")


def payload_problem(payload: Column) -> Column:
    """Why a payload is not a JSON object: missing, json_null, not_object or invalid; NULL when fine.

    Each test of the parsed value parses the text again, so the one that settles most payloads comes first.
    """
    v = strict_json(payload)
    return (
        F.when(is_object(v), F.lit(None))
        .when(payload.isNull() | (java_trim(payload) == ""), F.lit("missing"))
        .when(v.isNull(), F.lit("invalid"))
        .when(json_kind(v) == "VOID", F.lit("json_null"))
        .otherwise(F.lit("not_object"))
    )
