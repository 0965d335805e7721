"""CSV loads and file reports against plain-Python statements of the same rules, at scale 0.01."""

from __future__ import annotations

import fnmatch
import os
from collections import Counter

import duckdb
import pytest

from sparkingest.plans import csv_loads, survey_reports
from tests.conftest import data_dir
from tests.test_csv_fields import python_split, python_standard

HEADER = "year,industry_code_ANZSIC,industry_name_ANZSIC,rme_size_grp,variable,value,unit"


def lines_of(scale: str):
    path = os.path.join(data_dir(scale), "survey_lines.parquet")
    return duckdb.sql(f"SELECT file_name, line_no, line FROM read_parquet('{path}')").fetchall()


def clean(line: str, line_no: int) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("﻿"):
        line = line[1:]
    return line


def in_glob(name: str, pattern: str) -> bool:
    return fnmatch.fnmatchcase(name, pattern) and name.count("/") == pattern.count("/")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_raw_load_matches_rule(spark, scale):
    want = Counter()
    for name, no, line in lines_of(scale):
        if in_glob(name, "landing/survey/annual/*.csv"):
            fields = python_split(clean(line, no))
            if len(fields) >= 7:
                want[tuple(fields[:7])] += 1
    got = Counter(tuple(r) for r in csv_loads.load_csv_survey(spark, data_dir(scale)).collect())
    assert got == want
    incremental = Counter(tuple(r) for r in csv_loads.incremental_csv_load(spark, data_dir(scale)).collect())
    assert incremental == want


def test_standard_load_matches_rule(spark):
    want = Counter()
    for name, no, line in lines_of("sf0.01"):
        if in_glob(name, "landing/survey/annual/*.csv"):
            text = clean(line, no)
            if text == "" or text == HEADER:
                continue
            fields = python_standard(text)
            if fields is not None and len(fields) == 7:
                want[tuple(fields)] += 1
    got = Counter(tuple(r) for r in csv_loads.load_csv_survey_standard(spark, data_dir("sf0.01")).collect())
    assert got == want


def test_rejects_by_file_match_rule(spark):
    want = {}
    for name, no, line in lines_of("sf0.01"):
        text = line[:-1] if line.endswith("\r") else line
        n = len(python_split(text))
        w = want.setdefault(name, [0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += n >= 7
        w[2] += n < 7
        w[3] += n > 7
        w[4] += text == ""
    got = {
        r.file_name: [r.n_lines, r.n_loaded, r.n_too_few_fields, r.n_extra_fields, r.n_blank]
        for r in csv_loads.survey_line_rejects_by_file(spark, data_dir("sf0.01")).collect()
    }
    assert got == want


def test_survey_totals_match_rule(spark):
    import decimal
    import re

    want = {}
    for name, no, line in lines_of("sf0.01"):
        text = clean(line, no)
        if text == "" or text == HEADER:
            continue
        f = python_standard(text)
        if f is None or len(f) != 7:
            continue
        key = (f[0], f[1], f[4], f[6])
        w = want.setdefault(key, [0, 0, 0, None])
        w[0] += 1
        value = f[5]
        stripped = value.strip() if value is not None else None
        if stripped is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{0,9})?", stripped):
            w[1] += 1
            w[3] = (w[3] or decimal.Decimal(0)) + decimal.Decimal(stripped)
        if value == "C":
            w[2] += 1
    got = {
        (r.year, r.industry_code, r.variable, r.unit): [r.n_rows, r.n_numeric, r.n_suppressed, r.total]
        for r in survey_reports.survey_totals_by_year_industry(spark, data_dir("sf0.01")).collect()
    }
    assert got == want


def test_file_profile_matches_rule(spark):
    by_file = {}
    for name, no, line in lines_of("sf0.01"):
        by_file.setdefault(name, {})[no] = line
    want = {}
    for name, lines in by_file.items():
        first = lines.get(1, "")
        text = {no: (l[:-1] if l.endswith("\r") else l) for no, l in lines.items()}
        nonempty = [l for l in lines.values() if l != ""]
        counts = [len(python_split(t)) for t in text.values() if t != ""]
        repeats = sum(1 for no, t in text.items() if t != "" and text.get(no - 1) == t)
        header_line = text.get(1, "")
        if header_line.startswith("﻿"):
            header_line = header_line[1:]
        want[name] = (
            first.startswith("﻿"),
            header_line == HEADER,
            bool(nonempty) and all(l.endswith("\r") for l in nonempty),
            min(counts) if counts else None,
            max(counts) if counts else None,
            repeats,
        )
    got = {
        r.file_name: (r.has_bom, r.has_header, r.crlf, r.min_fields, r.max_fields, r.n_repeats)
        for r in csv_loads.survey_file_profile(spark, data_dir("sf0.01")).collect()
    }
    assert got == want


def test_bind_and_cast_match_rule(spark):
    import decimal
    import re

    path = os.path.join(data_dir("sf0.01"), "survey_lines.parquet")
    rows = duckdb.sql(f"SELECT line_id, line FROM read_parquet('{path}')").fetchall()
    want_bind, want_cast = {}, {}
    for line_id, line in rows:
        f = python_split(line[:-1] if line.endswith("\r") else line)
        if len(f) < 7:
            want_bind[line_id] = (None,) * 7 + ("too_few_fields",)
            continue
        want_bind[line_id] = tuple(f[:7]) + (None,)
        y, v = f[0].strip(), f[5].strip()
        year = int(y) if re.fullmatch(r"[+-]?[0-9]+", y) and -(2**63) <= int(y) < 2**63 else None
        value = decimal.Decimal(v) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{0,9})?", v) else None
        bad = ",".join(n for n, x in (("year", year), ("value", value)) if x is None) or None
        want_cast[line_id] = (year, f[1], f[2], f[3], f[4], value, f[6], bad)
    got_bind = {r.line_id: tuple(r)[1:] for r in csv_loads.csv_bind_columns(spark, data_dir("sf0.01")).collect()}
    assert got_bind == want_bind
    got_cast = {r.line_id: tuple(r)[1:] for r in csv_loads.cast_to_table_types(spark, data_dir("sf0.01")).collect()}
    assert got_cast == want_cast
