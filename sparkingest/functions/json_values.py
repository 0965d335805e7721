"""Column functions over JSON text held in Spark's VARIANT type.

Every function returns a Column built from built-in expressions, so JSON work
stays in the JVM and inside whole-stage code generation.  Text is parsed once
with ``try_parse_json``; invalid JSON (single quotes, unquoted names,
truncation, duplicate keys) becomes SQL NULL instead of failing the job.

The helpers inspect their argument several times; a projection evaluates
repeated subexpressions once per row, a generator doesn't.  Pass them cheap columns -- a column
reference or a field of one -- and materialize expensive values (a parsed
document) first with ``evaluate_once``, so expression trees stay small and a
filter pushed down by the optimizer cannot repeat the parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON kinds reported by the library, in sorted order.
JSON_KINDS = ("array", "boolean", "null", "number", "object", "string")

_INT_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


# Follows the document when it is parsed, so that text after it shows.
_END = "#end of document#"


def parse_json(text: Column | str) -> Column:
    """Parse standard JSON text into a VARIANT; NULL for text that is not one JSON document.

    The parser stops after the first document of a text.  So the text is parsed as
    the first of two array elements, and counts only if the second one follows it.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    whole = (F.try_variant_get(both, "$[1]", "string") == _END) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def evaluate_once(df, value: Column, name: str):
    """Add ``value`` as column ``name``, computed exactly once per row.

    The optimizer pushes filters below projections by substituting column
    definitions, so a filter on a field of an expensive struct (a parsed
    document, say) would recompute it.  Producing the value through a
    one-element ``explode`` (a generator) stops that: filters on its output
    stay above it.  The value is computed in a projection below the generator,
    where Spark shares the repeated parts of an expression.
    """
    computed = df.withColumn("__value", value)
    return computed.select("*", F.explode(F.array("__value")).alias(name)).drop("__value")


# First three letters of schema_of_variant's type names -> JSON kind.  The
# names are OBJECT, ARRAY, STRING, BOOLEAN, VOID, BIGINT, INT, SMALLINT,
# TINYINT, DECIMAL, DOUBLE and FLOAT; their three-letter prefixes differ.
_KIND_BY_TYPE = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
    "BIG": "number",
    "INT": "number",
    "SMA": "number",
    "TIN": "number",
    "DEC": "number",
    "DOU": "number",
    "FLO": "number",
}


def _kind_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in _KIND_BY_TYPE.items() for x in kv])


def is_object(v: Column) -> Column:
    """Whether a VARIANT is a JSON object, told without looking at its values; false for SQL NULL."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def json_kind(v: Column) -> Column:
    """Kind of a VARIANT value: object, array, string, number, boolean or null.

    SQL NULL (a missing key or unparseable text) gives SQL NULL; the JSON
    literal ``null`` gives ``'null'``.  Objects are told apart first, since the type of one
    describes everything in it.
    """
    return F.when(is_object(v), F.lit("object")).otherwise(F.try_element_at(_kind_map(), F.substring(F.schema_of_variant(v), 1, 3)))


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


def get_field(v: Column, key: str) -> Column:
    """The VARIANT stored under an exact (case-sensitive) object key; NULL if absent."""
    return F.try_variant_get(v, _path(key), "variant")


def as_array(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; NULL for anything else."""
    return F.when(json_kind(v) == "array", F.try_variant_get(v, "$", "array<variant>"))


def as_object_map(v: Column) -> Column:
    """A JSON object as ``map<string,variant>`` (keys exact); NULL for anything else."""
    return F.when(json_kind(v) == "object", F.try_variant_get(v, "$", "map<string,variant>"))


def _integral(x: Column) -> Column:
    k = F.schema_of_variant(x)
    as_long = F.try_variant_get(x, "$", "bigint")
    as_double = F.try_variant_get(x, "$", "double")
    is_int = k.isin(*_INT_KINDS)
    is_number = is_int | (json_kind(x) == "number")
    # Exact decimals are judged by their digits; doubles can't tell large ones from their neighbours.
    fraction = F.try_variant_get(x, "$", "string").rlike(r"\.[0-9]*[1-9]")
    integral = is_int | F.when(k.startswith("DECIMAL("), ~fraction).otherwise(is_number & (as_double == F.rint(as_double)))
    problem = (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(~is_number | ~integral, F.lit("wrong_kind"))
        .when(as_long.isNull(), F.lit("out_of_range"))
    )
    return F.struct(problem.alias("problem"), F.when(problem.isNull(), as_long).alias("value"))


def integral_check(v: Column) -> tuple[Column, Column]:
    """Check that a VARIANT is an integral JSON number within signed 64 bits.

    A number with a zero fraction (``5.0``, ``1e3``) counts as integral.
    Returns ``(problem, value)``: problem is NULL when the value is fine,
    ``'wrong_kind'`` for anything that is not an integral number and
    ``'out_of_range'`` for integral numbers outside signed 64 bits.
    """
    checked = _integral(v)
    return checked["problem"], checked["value"]


def integral_value(v: Column) -> Column:
    """The value of an integral JSON number within signed 64 bits, else NULL."""
    return integral_check(v)[1]


def _truthy(x: Column) -> Column:
    kind = json_kind(x)
    return F.coalesce(
        F.when(is_object(x), F.lit(True))
        .when(kind.isNull() | (kind == "null"), F.lit(False))
        .when(kind == "boolean", F.try_variant_get(x, "$", "boolean"))
        .when(kind == "string", F.length(F.try_variant_get(x, "$", "string")) > 0)
        .when(kind.isin("object", "array"), F.lit(True))
        .otherwise(F.try_variant_get(x, "$", "double") != 0),
        F.lit(False),
    )


def js_truthy(v: Column) -> Column:
    """JavaScript truthiness of a VARIANT; a missing value (SQL NULL) is false.

    ``null``, ``false``, ``0`` and ``""`` are false; any object or array,
    empty ones included, is true.
    """
    return _truthy(v)


def variant_string(v: Column) -> Column:
    """The text of a JSON string value, NULL for other kinds."""
    return F.when(json_kind(v) == "string", F.try_variant_get(v, "$", "string"))


def variant_number(v: Column) -> Column:
    """A JSON number read as double, NULL for other kinds."""
    return F.when(json_kind(v) == "number", F.try_variant_get(v, "$", "double"))
