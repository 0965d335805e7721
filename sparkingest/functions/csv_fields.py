"""Column functions that split CSV text lines into fields.

Two dialects are supported, both as single-pass regular expressions that run
inside the JVM:

* ``raw`` -- split at every comma with an even number (zero included) of
  double quotes after it in the line.  Quotes, doubled quotes and spaces stay
  in the fields, an empty field is an empty string (a trailing one too) and a
  blank line is one empty field.  Joining the fields with commas gives back
  the line.
* ``standard`` -- RFC 4180 style: a field that starts with a quote runs to
  the next lone quote; its quotes are removed and doubled quotes collapse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"

# Header line of the enterprise survey files.
SURVEY_HEADER = "year,industry_code_ANZSIC,industry_name_ANZSIC,rme_size_grp,variable,value,unit"

# One raw field followed by its comma: runs of plain characters and balanced
# quoted spans, matched possessively so the scan stays linear.
_RAW_FIELD = r'\G((?:[^,"]++|"[^"]*+")*+),'

# One standard field: a quoted field or an unquoted field that does not start
# with a quote (a quote later inside it is plain text), or nothing.
_STD_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_STD_LINE = "^" + _STD_FIELD + "(?:," + _STD_FIELD + r")*+\z"
_STD_EXTRACT = r"\G(" + _STD_FIELD + "),"


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column, line_no: Column | None = None) -> Column:
    """Drop a leading byte-order mark, only on line 1 when a line number is given."""
    stripped = F.regexp_replace(line, "^" + BOM, "")
    if line_no is None:
        return stripped
    return F.when(line_no == 1, stripped).otherwise(line)


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def split_raw(line: Column) -> Column:
    """Split a line at every comma that has an even number of quotes after it.

    With an even number of quotes in the whole line, a comma has an even count
    after it exactly when it has an even count before it, which the left to
    right scan of ``_RAW_FIELD`` checks.  With an odd total, one quote is
    prepended so the parity flips, and removed from the first field again.
    """
    odd = quote_count(line) % 2 == 1
    padded = F.concat(F.when(odd, F.lit('"')).otherwise(F.lit("")), line, F.lit(","))
    fields = F.regexp_extract_all(padded, F.lit(_RAW_FIELD), F.lit(1))
    return F.when(
        odd,
        F.concat(
            F.array(F.substring(F.try_element_at(fields, F.lit(1)), 2, 1 << 30)),
            F.slice(fields, 2, 1 << 30),
        ),
    ).otherwise(fields)


def standard_is_wellformed(line: Column) -> Column:
    """True when a line is a sequence of well-formed standard CSV fields."""
    return line.rlike(_STD_LINE)


def split_standard(line: Column) -> Column:
    """Fields of a well-formed standard CSV line: unquoted, empty ones NULL.

    Callers check ``standard_is_wellformed`` first; other lines give
    unspecified fields.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_STD_EXTRACT), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(f == "", F.lit(None).cast("string"))
        .when(f.startswith('"'), F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')))
        .otherwise(f),
    )
