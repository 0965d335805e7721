"""Message streams: envelopes, payloads, user hooks and redeliveries.

A message is JSON text.  It is an *envelope* when it is an object whose
``data`` and ``attributes`` are both truthy in the JavaScript sense; its
payload is then ``data`` (a string ``data`` is not parsed again).  Otherwise
the whole document is the payload.  These functions are plain column
transformations, so the same code serves batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkingest.functions.json_values import (
    as_object_map,
    get_field,
    integral_check,
    evaluate_once,
    js_truthy,
    json_kind,
    parse_json,
    variant_string,
)

MALFORMED = "malformed"
NULL_DOCUMENT = "null_document"

PayloadHook = Callable[[Column], Column]


def unwrap(df: DataFrame, message_col: str = "message") -> DataFrame:
    """Add ``doc``, ``is_envelope``, ``payload``, ``payload_kind`` and ``error``.

    ``error`` is ``'malformed'`` for text that is not standard JSON and
    ``'null_document'`` for the JSON literal null; those rows have NULL
    ``is_envelope``, ``payload`` and ``payload_kind``.  The text is parsed
    once, and each step is materialized before the next uses it, so every
    expression stays small enough for code generation, and every generated
    method small enough to be compiled to machine code.
    """
    parsed = evaluate_once(df, parse_json(F.col(message_col)), "doc")
    d = F.col("doc")
    kind = json_kind(d)
    error = F.when(d.isNull(), F.lit(MALFORMED)).when(kind == "null", F.lit(NULL_DOCUMENT))
    members = [get_field(d, name).alias(name) for name in ("data", "attributes")]
    parts = evaluate_once(parsed, F.struct(error.alias("error"), (kind == "object").alias("is_object"), *members), "__e")
    with_data = evaluate_once(parts, js_truthy(F.col("__e.data")), "__has_data")
    with_both = evaluate_once(with_data, F.col("__has_data") & js_truthy(F.col("__e.attributes")), "__has_both")
    envelope = F.when(F.col("__e.error").isNull(), F.col("__e.is_object") & F.col("__has_both"))
    flagged = with_both.select("*", F.col("__e.error").alias("error"), envelope.alias("is_envelope"))
    payload = F.when(F.col("is_envelope"), F.col("__e.data")).when(F.col("error").isNull(), d)
    with_payload = evaluate_once(flagged, payload, "payload").drop("__e", "__has_data", "__has_both")
    return with_payload.withColumn("payload_kind", json_kind(F.col("payload")))


def payload_id(payload: Column) -> Column:
    """The payload's ``id`` when the payload is an object and ``id`` an integral number in 64 bits."""
    return F.when(json_kind(payload) == "object", integral_check(get_field(payload, "id"))[1])


def event_type(doc: Column, is_envelope: Column, payload: Column) -> Column:
    """String ``attributes.type`` of an envelope, else string ``event`` of an object payload."""
    attr_type = variant_string(F.try_variant_get(doc, "$.attributes.type", "variant"))
    payload_event = F.when(json_kind(payload) == "object", variant_string(get_field(payload, "event")))
    return F.when(is_envelope & attr_type.isNotNull(), attr_type).otherwise(payload_event)


def identity_hook(payload: Column) -> Column:
    return payload


def increment_k_hook(payload: Column) -> Column:
    """Example hook: an object payload with an integral ``k`` gets ``k + 1``."""
    k = integral_check(get_field(payload, "k"))[1]
    fields = as_object_map(payload)
    bumped = F.parse_json((k.cast("decimal(20,0)") + F.lit(1)).cast("string"))
    new_map = F.transform_values(fields, lambda key, val: F.when(key == "k", bumped).otherwise(val))
    return F.when(k.isNotNull(), F.to_variant_object(new_map)).otherwise(payload)


def pandas_text_hook(fn) -> PayloadHook:
    """Turn a function over a pandas Series of JSON texts into a payload hook.

    The payload goes to ``fn`` as JSON text in Arrow batches (a pandas UDF)
    and its result is parsed back; for logic that built-in expressions cannot
    state.  ``fn`` must return one JSON text per input (or None to keep the
    payload unchanged).
    """
    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return fn(texts)

    def hook(payload: Column) -> Column:
        out = run(F.to_json(payload))
        return F.when(out.isNull(), payload).otherwise(F.parse_json(out))

    return hook


def apply_hook(df: DataFrame, hook: PayloadHook = identity_hook) -> DataFrame:
    """Replace each parsed message's payload by ``hook(payload)`` and re-serialise it.

    Adds ``new_payload`` and ``message_out`` (the whole message as JSON, key
    order free).  Envelope attributes and other top-level keys stay untouched.
    Needs the columns added by ``unwrap``; rows with an ``error`` get NULLs.
    """
    new_payload = hook(F.col("payload"))
    df = df.withColumn("new_payload", F.when(F.col("error").isNull(), new_payload))
    rebuilt_envelope = F.to_variant_object(
        F.transform_values(
            as_object_map(F.col("doc")),
            lambda key, val: F.when(key == "data", F.col("new_payload")).otherwise(val),
        )
    )
    out_doc = F.when(F.col("is_envelope"), rebuilt_envelope).otherwise(F.col("new_payload"))
    return df.withColumn("out_doc", out_doc).withColumn("message_out", F.to_json(F.col("out_doc")))


def earliest_delivery(df: DataFrame, key: str = "message_id") -> DataFrame:
    """One row per message id: its earliest delivery by ``received_at``, ties to the smallest text.

    A hash aggregation of ``min(struct(received_at, message, row))``: partial
    aggregation runs before the shuffle, so repeated deliveries collapse on
    the map side.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(
        F.col("received_at").alias("__t"), F.col("message").alias("__m"), F.struct(*others).alias("row")
    )
    return df.groupBy(key).agg(F.min(packed).alias("__w")).select(key, "__w.row.*")
