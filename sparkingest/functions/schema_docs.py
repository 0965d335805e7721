"""Schema documents: ``{"fields": [{"name": ..., "type": ...}, ...]}``.

A schema document declares a table's columns in order with warehouse type
names.  ``parse_schema_docs`` turns a DataFrame of documents into one row per
field with the Spark type each declared type maps to; ``load_schema`` builds
the ``StructType`` for one table from that result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkingest.functions.json_values import as_array, get_field, json_kind, parse_json

# Declared warehouse type -> Spark SQL type, matched case-sensitively.
# Any other declared name maps to string.
DECLARED_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "INT64": "bigint",
    "FLOAT": "double",
    "FLOAT64": "double",
    "NUMERIC": "decimal(38,9)",
    "BOOLEAN": "boolean",
    "BOOL": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "DATETIME": "timestamp_ntz",
    "BYTES": "binary",
}


_TYPE_OBJECTS = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "decimal(38,9)": T.DecimalType(38, 9),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "binary": T.BinaryType(),
}


class SchemaError(ValueError):
    """A schema document is missing, empty or invalid."""


def spark_type_of(declared: Column) -> Column:
    expr = F.lit("string")
    for name, spark_type in reversed(list(DECLARED_TYPES.items())):
        expr = F.when(declared == name, F.lit(spark_type)).otherwise(expr)
    return F.when(declared.isNotNull(), expr)


def _field_ok(f: Column) -> Column:
    return (
        (json_kind(f) == "object")
        & F.coalesce(json_kind(get_field(f, "name")) == "string", F.lit(False))
        & F.coalesce(json_kind(get_field(f, "type")) == "string", F.lit(False))
    )


def parse_schema_docs(docs: DataFrame, id_col: str = "table_id", doc_col: str = "doc") -> DataFrame:
    """One row per declared field: table_id, position, field_name, declared_type, spark_type, error."""
    return parse_schema_fields(docs, id_col, doc_col).drop("nullable")


def parse_schema_fields(docs: DataFrame, id_col: str = "table_id", doc_col: str = "doc") -> DataFrame:
    """Declared fields as in ``parse_schema_docs`` plus ``nullable``.

    A valid document is a JSON object whose ``fields`` is a non-empty array of
    objects with string ``name`` and ``type``.  Anything else gives a single
    row with error ``'invalid_schema'`` and NULL field columns.  A field with
    ``"mode": "NULLABLE"`` may be absent or JSON null in records; any other
    field is required.
    """
    doc = parse_json(F.col(doc_col))
    fields = F.when(json_kind(doc) == "object", as_array(get_field(doc, "fields")))
    valid = F.coalesce((F.size(fields) > 0) & F.forall(fields, _field_ok), F.lit(False))
    items = F.when(
        valid,
        F.transform(
            fields,
            lambda f, i: F.struct(
                (i + 1).alias("position"),
                F.variant_get(get_field(f, "name"), "$", "string").alias("field_name"),
                F.variant_get(get_field(f, "type"), "$", "string").alias("declared_type"),
                F.lit(None).cast("string").alias("error"),
                F.coalesce(F.try_variant_get(get_field(f, "mode"), "$", "string") == "NULLABLE", F.lit(False)).alias("nullable"),
            ),
        ),
    ).otherwise(
        F.array(
            F.struct(
                F.lit(None).cast("int").alias("position"),
                F.lit(None).cast("string").alias("field_name"),
                F.lit(None).cast("string").alias("declared_type"),
                F.lit("invalid_schema").alias("error"),
                F.lit(False).alias("nullable"),
            )
        )
    )
    return (
        docs.select(F.col(id_col).alias("table_id"), F.explode(items).alias("f"))
        .select(
            "table_id",
            F.col("f.position").cast("int").alias("position"),
            "f.field_name",
            "f.declared_type",
            spark_type_of(F.col("f.declared_type")).alias("spark_type"),
            "f.error",
            "f.nullable",
        )
    )


@dataclass(frozen=True)
class TableSchema:
    """Ordered columns of one table: (name, declared type, Spark type)."""

    table_id: str
    fields: tuple[tuple[str, str, str], ...]
    nullable: frozenset[str] = frozenset()

    @property
    def names(self) -> list[str]:
        return [f[0] for f in self.fields]

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(n, _TYPE_OBJECTS[s], True, {"declared_type": d})
                for n, d, s in self.fields
            ]
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{n}` {s}" for n, _, s in self.fields)


def load_schema(docs: DataFrame, table_id: str) -> TableSchema:
    """Build the schema of one table from a DataFrame of schema documents.

    Only the parsed fields of that one document reach the driver.  Raises
    ``SchemaError`` when the document is missing or invalid.
    """
    rows = parse_schema_fields(docs.where(F.col("table_id") == table_id)).collect()
    if not rows:
        raise SchemaError(f"no schema document for table {table_id!r}")
    if any(r.error for r in rows):
        raise SchemaError(f"schema document of table {table_id!r} is invalid")
    rows.sort(key=lambda r: r.position)
    return TableSchema(
        table_id,
        tuple((r.field_name, r.declared_type, r.spark_type) for r in rows),
        frozenset(r.field_name for r in rows if r.nullable),
    )
