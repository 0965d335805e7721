"""The quote-aware split and the standard CSV dialect, on lines built here."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkingest.functions.csv_fields import split_raw, split_standard, standard_is_wellformed


def python_split(line: str) -> list[str]:
    """The split rule stated directly: cut at commas with an even number of quotes after them."""
    fields, start = [], 0
    for i, ch in enumerate(line):
        if ch == "," and line[i + 1 :].count('"') % 2 == 0:
            fields.append(line[start:i])
            start = i + 1
    fields.append(line[start:])
    return fields


EDGE_LINES = [
    ("a,b,c", ["a", "b", "c"]),
    ('a,"b,x",c', ["a", '"b,x"', "c"]),
    ('a,"b ""q""",c', ["a", '"b ""q"""', "c"]),
    ("a,,c", ["a", "", "c"]),
    ("a, b ,c", ["a", " b ", "c"]),
    ("a,b,c,d", ["a", "b", "c", "d"]),
    ('a,b"x,c,d', ['a,b"x', "c", "d"]),
    ("a,b,", ["a", "b", ""]),
    ("a,b", ["a", "b"]),
    ("", [""]),
    ('"', ['"']),
    ("a\\,b", ["a\\", "b"]),
]


def test_edge_lines(spark):
    df = spark.createDataFrame([(line,) for line, _ in EDGE_LINES], "line string")
    got = [r.f for r in df.select(split_raw(F.col("line")).alias("f")).collect()]
    assert got == [want for _, want in EDGE_LINES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab," \\', max_size=12), min_size=1, max_size=40))
def test_split_agrees_with_rule_and_round_trips(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = [r.f for r in df.select(split_raw(F.col("line")).alias("f")).collect()]
    for line, fields in zip(lines, got):
        assert fields == python_split(line)
        assert ",".join(fields) == line


def python_standard(line: str):
    field = r'(?:"(?:[^"]|"")*"|[^,"][^,]*|)'
    if not re.fullmatch(field + "(?:," + field + ")*", line):
        return None
    out = []
    for f in re.findall(r'(?:^|,)("(?:[^"]|"")*"|[^,"][^,]*|)', line):
        out.append(None if f == "" else f[1:-1].replace('""', '"') if f.startswith('"') else f)
    return out


STANDARD_LINES = [
    'a,"b,x",c',
    'a,"b ""q""",c',
    "a,,c",
    'a,"unterminated,c',
    'a,"b"x,c',
    'a,b"x,c',
    " a , b ",
    "",
]


def test_standard_dialect(spark):
    df = spark.createDataFrame([(line,) for line in STANDARD_LINES], "line string")
    rows = df.select(
        standard_is_wellformed(F.col("line")).alias("ok"), split_standard(F.col("line")).alias("f")
    ).collect()
    for line, r in zip(STANDARD_LINES, rows):
        want = python_standard(line)
        assert r.ok == (want is not None), line
        if want is not None:
            assert r.f == want, line
