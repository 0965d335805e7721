"""Landed CSV text lines -> fields -> columns bound by position.

Input rows carry one text line each with its ``file_name`` and ``line_no``
(as produced by the text source).  Lines are independent, so every step is
a narrow, codegen-friendly projection; a CSV load has no shuffle at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkingest.functions.csv_fields import (
    SURVEY_HEADER,
    split_raw,
    split_standard,
    standard_is_wellformed,
    strip_bom,
    strip_cr,
)
from sparkingest.functions.schema_docs import TableSchema

TOO_FEW_FIELDS = "too_few_fields"
MALFORMED = "malformed"


def glob_regex(pattern: str) -> str:
    """A regular expression for a file glob: ``*`` and ``?`` never cross ``/``."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + r"\z"


def matching_files(lines: DataFrame, pattern: str, file_col: str = "file_name") -> DataFrame:
    """Lines of the files that match a glob; its fixed beginning also filters the scan."""
    fixed = re.split(r"[*?]", pattern)[0]
    return lines.where(F.col(file_col).startswith(fixed) & F.col(file_col).rlike(glob_regex(pattern)))


def clean_line(line: Column, line_no: Column) -> Column:
    """The line without a trailing carriage return and, on line 1, without a byte-order mark."""
    return strip_bom(strip_cr(line), line_no)


def bind_fields(fields: Column, schema: TableSchema) -> tuple[list[Column], Column]:
    """Columns from split fields by position, and the violation for lines with too few fields.

    With at least as many fields as columns, field j becomes column j and
    later fields are ignored; otherwise every column is NULL.
    """
    n = len(schema.names)
    enough = F.size(fields) >= n
    cols = [F.when(enough, F.try_element_at(fields, F.lit(j + 1))).alias(name) for j, name in enumerate(schema.names)]
    return cols, F.when(~enough, F.lit(TOO_FEW_FIELDS))


def bind_raw(lines: DataFrame, schema: TableSchema, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Split each line by the quote rule and bind the fields; adds ``n_fields`` and ``violation``."""
    keep = keep or []
    fields = split_raw(F.col(line_col))
    with_fields = lines.select(*keep, fields.alias("__fields"))
    cols, violation = bind_fields(F.col("__fields"), schema)
    return with_fields.select(*keep, F.size("__fields").alias("n_fields"), *cols, violation.alias("violation"))


def bind_standard(lines: DataFrame, schema: TableSchema, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse lines as standard CSV, skipping blank and header lines.

    A line is malformed when a quote is not terminated, text follows a
    closing quote, or the field count differs from the schema's.  Quoted
    fields lose their quotes, doubled quotes collapse and empty fields are NULL.
    """
    keep = keep or []
    line = F.col(line_col)
    n = len(schema.names)
    kept = lines.where((line != "") & (line != SURVEY_HEADER))
    ok = standard_is_wellformed(line)
    fields = F.when(ok, split_standard(line))
    parsed = kept.select(*keep, fields.alias("__fields"))
    good = F.coalesce(F.size("__fields") == n, F.lit(False))
    cols = [F.when(good, F.try_element_at("__fields", F.lit(j + 1))).alias(name) for j, name in enumerate(schema.names)]
    return parsed.select(*keep, *cols, F.when(~good, F.lit(MALFORMED)).alias("violation"))
