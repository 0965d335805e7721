"""REST response bodies -> records -> typed rows under a declared schema.

A response is *usable* when its status is 200 and its body is standard JSON:
an object whose ``data`` is an array.  Each element of ``data`` is a record.
A record is *accepted* when it is an object holding every declared key in
exactly that letter case, none of them JSON null, each of the declared kind
(integral JSON numbers within signed 64 bits for integer columns, JSON
strings for string columns); undeclared keys are dropped and values are kept
unchanged.  Everything else is marked, never silently dropped, so loads can
quarantine or fail on it.

All steps are narrow transformations (parse, explode, project), so a load
over many responses is one pipelined stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkingest.functions.json_elements import elements_apart
from sparkingest.functions.json_values import (
    as_array,
    evaluate_once,
    get_field,
    integral_check,
    json_kind,
    parse_json,
)
from sparkingest.functions.schema_docs import TableSchema

BAD_BODY = "bad_body"
NOT_OBJECT = "not_object"


def with_data(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``data``, the body's data array as ``array<variant>``; NULL when the body isn't a JSON object with such an array.

    The parser refuses a whole body for one object with a repeated key, or for its size.  Such a body is
    taken apart first, and its elements are parsed one by one without the keys that they repeat.
    """
    parsed = evaluate_once(responses, parse_json(F.col(body_col)), "__doc")
    doc = F.col("__doc")
    apart = parsed.withColumn("__apart", elements_apart()(F.when(doc.isNull(), F.col(body_col))))
    data = F.when(doc.isNull(), F.transform("__apart", lambda text: F.try_parse_json(text))).when(
        json_kind(doc) == "object", as_array(get_field(doc, "data"))
    )
    return evaluate_once(apart, data, "data").drop("__doc", "__apart")


def parse_envelopes(responses: DataFrame, status_col: str = "status", body_col: str = "body") -> DataFrame:
    """Add ``data`` (see ``with_data``) and ``usable``, which says whether it isn't NULL, to the status-200 rows.

    The status column is renamed ``http_status`` so it cannot clash with a record field named ``status``.
    """
    ok = responses.where(F.col(status_col) == 200).withColumnRenamed(status_col, "http_status")
    return with_data(ok, body_col).withColumn("usable", F.col("data").isNotNull()).drop(body_col)


def explode_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of ``data`` of a parsed response, plus one error row per bad body.

    Adds ``pos`` (0-based), ``elem`` (VARIANT), ``elem_kind`` and ``error``
    (``'bad_body'`` on the single row of an unusable body, else NULL).  An
    empty array gives no rows.
    """
    items = F.when(F.col("usable"), F.col("data")).otherwise(F.array(F.lit(None).cast("variant")))
    return (
        parsed.select("*", F.posexplode(items).alias("__pos", "elem"))
        .drop("data")
        .withColumn("pos", F.when(F.col("usable"), F.col("__pos")).cast("int"))
        .withColumn("error", F.when(~F.col("usable"), F.lit(BAD_BODY)))
        .drop("__pos")
        .withColumn("elem_kind", json_kind(F.col("elem")))
    )


def _field_check(x: Column, spark_type: str, nullable: bool = False) -> Column:
    """struct(reason, value) for one declared field's VARIANT ``x`` (SQL NULL when missing).

    A nullable field may be missing or JSON null; its value is then NULL.
    """
    type_name = F.schema_of_variant(x)  # most fields are plain values, of which this is a single word
    kind = json_kind(x)
    if spark_type == "bigint":
        kind_problem, value = integral_check(x)
    elif spark_type == "string":
        kind_problem = F.when(type_name != "STRING", F.lit("wrong_kind"))
        value = F.try_variant_get(x, "$", "string")
    elif spark_type == "double":
        kind_problem = F.when(kind != "number", F.lit("wrong_kind"))
        value = F.try_variant_get(x, "$", "double")
    elif spark_type.startswith("decimal"):
        dec = F.try_variant_get(x, "$", spark_type)
        kind_problem = F.when(kind != "number", F.lit("wrong_kind")).when(dec.isNull(), F.lit("out_of_range"))
        value = dec
    elif spark_type == "boolean":
        kind_problem = F.when(kind != "boolean", F.lit("wrong_kind"))
        value = F.try_variant_get(x, "$", "boolean")
    else:
        text = F.try_variant_get(x, "$", "string")
        converted = F.try_to_binary(text, F.lit("base64")) if spark_type == "binary" else text.try_cast(spark_type)
        kind_problem = F.when((kind != "string") | converted.isNull(), F.lit("wrong_kind"))
        value = converted
    if nullable:
        reason = F.when(x.isNotNull() & (type_name != "VOID"), kind_problem)
    else:
        reason = (
            F.when(x.isNull(), F.lit("missing_field"))
            .when(type_name == "VOID", F.lit("null_field"))
            .otherwise(kind_problem)
        )
    return F.struct(reason.alias("reason"), F.when(reason.isNull(), value).cast(spark_type).alias("value"))


def _check_field(elem: Column, name: str, spark_type: str, nullable: bool = False) -> tuple[Column, Column]:
    """(reason, typed value) for one declared field of an object element."""
    checked = _field_check(get_field(elem, name), spark_type, nullable)
    return checked["reason"], checked["value"]


def first_violation(elem: Column, schema: TableSchema) -> Column:
    """``'field:reason'`` for the first failing field, ``'not_object'``, or NULL when accepted."""
    firsts = []
    for name, _, t in schema.fields:
        reason = _check_field(elem, name, t, name in schema.nullable)[0]
        firsts.append(F.when(reason.isNotNull(), F.concat(F.lit(name + ":"), reason)))
    return F.when(json_kind(elem) != "object", F.lit(NOT_OBJECT)).otherwise(F.coalesce(*firsts))


CHECKS = "__checks"


def check_elements(df: DataFrame, elem_col: str, schema: TableSchema) -> DataFrame:
    """Add ``__checks``: per declared field, ``struct(reason, value)`` for the VARIANT in ``elem_col``.

    Each field's value is extracted once and each check computed once (both
    materialized with ``evaluate_once``), so wide schemas keep small
    expressions and pushed-down filters do not repeat the work.
    """
    elem = F.col(elem_col)
    out = evaluate_once(df, F.struct(*[get_field(elem, n).alias(n) for n in schema.names]), "__values")
    # One small materialized step per field keeps each generated method small.
    for i, (n, _, t) in enumerate(schema.fields):
        out = evaluate_once(out, _field_check(F.col("__values").getField(n), t, n in schema.nullable), f"__check{i}")
    checks = F.struct(*[F.col(f"__check{i}").alias(n) for i, n in enumerate(schema.names)])
    return out.withColumn(CHECKS, checks).drop("__values", *[f"__check{i}" for i in range(len(schema.names))])


def _reason(name: str) -> Column:
    return F.col(CHECKS).getField(name).getField("reason")


def checked_violations(schema: TableSchema) -> Column:
    """Every failing field of ``__checks`` as ``array<struct<field, reason>>``, in schema order."""
    return F.array_compact(
        F.array(
            *[
                F.when(_reason(n).isNotNull(), F.struct(F.lit(n).alias("field"), _reason(n).alias("reason")))
                for n in schema.names
            ]
        )
    )


def checked_first_violation(schema: TableSchema) -> Column:
    """``'field:reason'`` for the first failing field of ``__checks``, NULL when all pass."""
    return F.coalesce(
        *[F.when(_reason(n).isNotNull(), F.concat(F.lit(n + ":"), _reason(n))) for n in schema.names]
    )


def checked_values(schema: TableSchema) -> list[Column]:
    """Typed columns from ``__checks``; NULL where a field failed."""
    return [F.col(CHECKS).getField(n).getField("value").alias(n) for n in schema.names]


def checked_records(responses: DataFrame, schema: TableSchema) -> DataFrame:
    """Every element of every status-200 response, typed and checked.

    Columns: the response's own columns (body dropped), ``usable``, ``pos``,
    ``elem``, ``elem_kind``, ``error``, the typed schema columns and
    ``violation`` (``'bad_body'``, ``'not_object'``, ``'field:reason'`` or
    NULL for an accepted record).
    """
    elems = check_elements(explode_elements(parse_envelopes(responses)), "elem", schema)
    violation = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.coalesce("elem_kind", F.lit("")) != "object", F.lit(NOT_OBJECT))
        .otherwise(checked_first_violation(schema))
    )
    return elems.select("*", *checked_values(schema), violation.alias("violation")).drop(CHECKS)


def accepted_records(responses: DataFrame, schema: TableSchema) -> DataFrame:
    """Accepted records only, with their response columns and ``pos``."""
    return checked_records(responses, schema).where(F.col("violation").isNull())
