"""Loading landed survey CSV files into tables, and reports on the files themselves.

Lines arrive as rows (``file_name``, ``line_no``, ``line``), one per text
line of a landed file.  A load picks the files whose name matches its
entry's ``sourcefilepath`` glob, splits each line with the quote rule,
binds fields to the schema's columns by position and appends the bound rows;
short lines go to a quarantine table with file name, line number and reason.
The whole load is a narrow scan-project-write stage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkingest.functions.csv_fields import SURVEY_HEADER, split_raw, strip_cr
from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.conform import cast_columns
from sparkingest.operators.csv_lines import bind_raw, bind_standard, clean_line, matching_files
from sparkingest.operators.sinks import IncrementalTable, ParquetTable
from sparkingest.plans.api_loads import LoadRejected, LoadResult
from sparkingest.plans.inputs import load_entry, read_spread, table_schema
from sparkingest.workspace import new_run_dir

LINE_QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_spread(spark, tables_dir, "survey_lines")


def prepared_lines(lines: DataFrame) -> DataFrame:
    """Lines with the trailing carriage return and a line-1 byte-order mark removed."""
    return lines.withColumn("line", clean_line(F.col("line"), F.col("line_no")))


def load_csv_lines(
    spark: SparkSession,
    lines: DataFrame,
    schema: TableSchema,
    table: ParquetTable,
    dialect: str = "raw",
    strict: bool = False,
) -> LoadResult:
    """Bind landed lines to ``schema`` and append them to ``table``.

    ``dialect='raw'`` keeps quotes and loads header lines as data;
    ``'standard'`` unquotes fields and skips header and blank lines.  With
    ``strict=True`` nothing is written if any line is rejected, and the error
    names the first such file and line.
    """
    bind = bind_raw if dialect == "raw" else bind_standard
    text_schema = TableSchema(schema.table_id, tuple((n, d, "string") for n, d, _ in schema.fields))
    bound = bind(prepared_lines(lines), text_schema, keep=["file_name", "line_no", "line"])
    if any(t != "string" for _, _, t in schema.fields):
        # Typed targets: text that does not convert rejects the line.
        cast = cast_columns(bound.withColumnRenamed("violation", "__bind"), schema)
        bound = cast.withColumn(
            "violation",
            F.coalesce(
                F.col("__bind"),
                F.when(F.col("violation").isNotNull(), F.concat(F.lit("not_convertible:"), F.col("violation"))),
            ),
        ).drop("__bind")
    bound = bound.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _write_bound(spark, bound, schema, table, strict)
    finally:
        bound.unpersist()


def _write_bound(spark: SparkSession, bound: DataFrame, schema: TableSchema, table: ParquetTable, strict: bool) -> LoadResult:
    if strict:
        first = (
            bound.where(F.col("violation").isNotNull())
            .orderBy("file_name", "line_no")
            .select("file_name", "line_no", "violation")
            .limit(1)
            .collect()
        )
        if first:
            r = first[0]
            raise LoadRejected(f"{r.file_name} line {r.line_no}: {r.violation}")
    short = bound.where(F.col("violation").isNotNull()).select("file_name", "line_no", F.col("violation").alias("reason"), "line")
    quarantine = ParquetTable(spark, table.path + "__rejects", LINE_QUARANTINE_SCHEMA)
    return LoadResult(table, table.load(bound.where(F.col("violation").isNull()).select(*schema.names)), quarantine.load(short))


def csv_entry(spark: SparkSession, tables_dir: str, entry_name: str, run_dir: str) -> tuple[TableSchema, str, str]:
    entry = load_entry(spark, tables_dir, entry_name)
    pattern = entry.get("sourcefilepath")
    table_id = entry.get("tableid")
    if not pattern or not table_id:
        raise LoadRejected(f"load entry {entry_name!r} is not a CSV load")
    schema = table_schema(spark, tables_dir, table_id)
    return schema, pattern, f"{run_dir}/{entry.get('datasetid')}/{table_id}"


def load_csv_survey(spark: SparkSession, tables_dir: str, entry_name: str = "survey_annual") -> DataFrame:
    """Load the entry's survey files as text columns bound by position; returns the table."""
    schema, pattern, path = csv_entry(spark, tables_dir, entry_name, new_run_dir(spark, "load_csv_survey"))
    table = ParquetTable(spark, path, schema.struct)
    load_csv_lines(spark, matching_files(_lines(spark, tables_dir), pattern), schema, table)
    return table.read()


def load_csv_survey_strict(spark: SparkSession, tables_dir: str, entry_name: str = "survey_annual") -> DataFrame:
    """All-or-nothing CSV load; returns the table after the attempt (empty when refused)."""
    schema, pattern, path = csv_entry(spark, tables_dir, entry_name, new_run_dir(spark, "load_csv_survey_strict"))
    table = ParquetTable(spark, path, schema.struct)
    table.create_if_needed()
    try:
        load_csv_lines(spark, matching_files(_lines(spark, tables_dir), pattern), schema, table, strict=True)
    except LoadRejected:
        pass
    return table.read()


def load_csv_survey_standard(spark: SparkSession, tables_dir: str, entry_name: str = "survey_annual") -> DataFrame:
    """Load the entry's survey files as standard CSV: headers skipped, fields unquoted."""
    schema, pattern, path = csv_entry(spark, tables_dir, entry_name, new_run_dir(spark, "load_csv_survey_standard"))
    table = ParquetTable(spark, path, schema.struct)
    load_csv_lines(spark, matching_files(_lines(spark, tables_dir), pattern), schema, table, dialect="standard")
    return table.read()


def incremental_csv_step(
    spark: SparkSession, lines: DataFrame, schema: TableSchema, table: IncrementalTable, record: bool = True
) -> int:
    """Load the files not loaded before; returns the load id used, 0 if there was nothing new."""
    fresh = table.new_items(lines, "file_name")
    files = fresh.select("file_name").distinct()
    if not files.take(1):
        return 0
    load_id = table.next_load_id()
    bound = bind_raw(prepared_lines(fresh), schema, keep=["file_name", "line_no"])
    table.write_rows(load_id, bound.where(F.col("violation").isNull()))
    if record:
        table.record_items(load_id, files)
    return load_id


def incremental_csv_load(spark: SparkSession, tables_dir: str, entry_name: str = "survey_annual") -> DataFrame:
    """Restartable file loads: files landed before 2026-04-01, a stopped run, its restart and a rerun."""
    schema, pattern, path = csv_entry(spark, tables_dir, entry_name, new_run_dir(spark, "incremental_csv_load"))
    table = IncrementalTable(spark, path, schema.struct, item_type="string")
    lines = matching_files(_lines(spark, tables_dir), pattern)
    early = lines.where(F.col("landed_at") < F.lit("2026-04-01 00:00:00").cast("timestamp"))
    incremental_csv_step(spark, early, schema, table)
    incremental_csv_step(spark, lines, schema, table, record=False)
    incremental_csv_step(spark, lines, schema, table)
    incremental_csv_step(spark, lines, schema, table)
    return table.read()


def csv_split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split by the quote rule (only a trailing carriage return is removed first)."""
    fields = split_raw(strip_cr(F.col("line")))
    return _lines(spark, tables_dir).select(
        "line_id", F.size(fields).cast("int").alias("n_fields"), fields.alias("fields")
    )


def csv_bind_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line's fields bound to the seven ENTERPRISE_SURVEY columns, short lines flagged."""
    schema = table_schema(spark, tables_dir, "ENTERPRISE_SURVEY")
    lines = _lines(spark, tables_dir).withColumn("line", strip_cr(F.col("line")))
    return bind_raw(lines, schema, keep=["line_id"]).drop("n_fields")


def cast_to_table_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bound survey lines converted to ENTERPRISE_SURVEY_TYPED, flagging values that do not convert."""
    text_schema = table_schema(spark, tables_dir, "ENTERPRISE_SURVEY")
    typed_schema = table_schema(spark, tables_dir, "ENTERPRISE_SURVEY_TYPED")
    lines = _lines(spark, tables_dir).withColumn("line", strip_cr(F.col("line")))
    bound = bind_raw(lines, text_schema, keep=["line_id"]).where(F.col("violation").isNull()).drop("violation", "n_fields")
    return cast_columns(bound, typed_schema)


def survey_line_rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: lines read, loaded, too short, too long and blank under the raw CSV load."""
    schema = table_schema(spark, tables_dir, "ENTERPRISE_SURVEY")
    n = len(schema.names)
    lines = _lines(spark, tables_dir).withColumn("line", strip_cr(F.col("line")))
    bound = bind_raw(lines, schema, keep=["file_name", "line", "landed_at"])
    return bound.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("n_fields") >= n, 1)).alias("n_loaded"),
        F.count(F.when(F.col("n_fields") < n, 1)).alias("n_too_few_fields"),
        F.count(F.when(F.col("n_fields") > n, 1)).alias("n_extra_fields"),
        F.count(F.when(F.col("line") == "", 1)).alias("n_blank"),
        F.max("landed_at").alias("landed_at"),
    )


def survey_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: byte-order mark, header, CRLF endings, field count range and repeated lines.

    Repeats compare each line with the one numbered just before it, found by
    an equi-join on (file_name, line_no - 1) rather than a per-file window, so
    a very large file is still spread over many tasks.
    """
    lines = _lines(spark, tables_dir)
    text = strip_cr(F.col("line"))
    nonblank = text != ""
    first = F.col("line_no") == 1
    per_line = lines.select(
        "file_name",
        "line_no",
        text.alias("text"),
        (first & F.col("line").startswith("﻿")).alias("bom"),
        (first & (F.regexp_replace(text, "^﻿", "") == SURVEY_HEADER)).alias("header"),
        F.when(F.col("line") != "", F.col("line").endswith("\r")).alias("cr"),
        F.when(nonblank, F.size(split_raw(text))).alias("n_fields"),
    )
    prev = per_line.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("text").alias("prev_text")
    )
    repeats = (
        per_line.where(F.col("text") != "")
        .join(prev, ["file_name", "line_no"])
        .where(F.col("text") == F.col("prev_text"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_repeats"))
    )
    profile = per_line.groupBy("file_name").agg(
        F.coalesce(F.max(F.col("bom").cast("int")) == 1, F.lit(False)).alias("has_bom"),
        F.coalesce(F.max(F.col("header").cast("int")) == 1, F.lit(False)).alias("has_header"),
        F.coalesce(F.min(F.col("cr").cast("int")) == 1, F.lit(False)).alias("crlf"),
        F.min("n_fields").cast("int").alias("min_fields"),
        F.max("n_fields").cast("int").alias("max_fields"),
    )
    return profile.join(repeats, "file_name", "left").select(
        "file_name",
        "has_bom",
        "has_header",
        "crlf",
        "min_fields",
        "max_fields",
        F.coalesce(F.col("n_repeats"), F.lit(0)).cast("bigint").alias("n_repeats"),
    )


def survey_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines occurring at least twice in the same file, with their first line number."""
    lines = _lines(spark, tables_dir).select("file_name", "line_no", strip_cr(F.col("line")).alias("line"))
    return (
        lines.where(F.col("line") != "")
        .groupBy("file_name", "line")
        .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n") >= 2)
    )
