"""Survey reports against plain-Python statements over the standard-CSV survey rows, at scale 0.01."""

from __future__ import annotations

import decimal
import re
from collections import defaultdict

from sparkingest.plans import survey_reports
from tests.conftest import data_dir
from tests.test_csv_fields import python_standard
from tests.test_csv_loads import HEADER, clean, lines_of

NUMERIC = re.compile(r"[+-]?[0-9]+(\.[0-9]{0,9})?")


def survey_rows():
    for name, no, line in lines_of("sf0.01"):
        text = clean(line, no)
        if text in ("", HEADER):
            continue
        f = python_standard(text)
        if f is None or len(f) != 7:
            continue
        v = f[5].strip() if f[5] is not None else None
        num = decimal.Decimal(v) if v is not None and NUMERIC.fullmatch(v) else None
        yield {"year": f[0], "ind": f[1], "size": f[3], "var": f[4], "value": f[5], "unit": f[6], "num": num}


def test_suppression_yoy_top_rollup_pivot(spark):
    rows = list(survey_rows())
    d = data_dir("sf0.01")

    supp = defaultdict(lambda: [0, 0])
    for r in rows:
        s = supp[(r["ind"], r["size"])]
        s[0] += 1
        s[1] += r["value"] == "C"
    got = {(r.industry_code, r.rme_size_grp): (r.n_rows, r.n_suppressed) for r in survey_reports.survey_suppression_rate(spark, d).collect()}
    assert got == {k: tuple(v) for k, v in supp.items()}

    totals = defaultdict(decimal.Decimal)
    for r in rows:
        if r["num"] is not None and r["year"] is not None and re.fullmatch(r"[0-9]{4}", r["year"]):
            totals[(r["ind"], r["size"], r["var"], r["unit"], int(r["year"]))] += r["num"]
    want = {}
    for (i, s, v, u, y), t in totals.items():
        prev = totals.get((i, s, v, u, y - 1))
        want[(i, s, v, u, y)] = (t, prev, None if prev is None else t - prev)
    got = {tuple(r[:5]): (r.total, r.prev_total, r.change) for r in survey_reports.survey_yoy_change(spark, d).collect()}
    assert got == want

    income = [r for r in rows if r["var"] == "Total income" and r["num"] is not None]
    per = defaultdict(decimal.Decimal)
    for r in income:
        per[(r["year"], r["ind"])] += r["num"]
    top = defaultdict(list)
    for (y, i), v in per.items():
        top[y].append((-v, i))
    want_top = {(y, k + 1): (i, -nv) for y, lst in top.items() for k, (nv, i) in enumerate(sorted(lst)[:5])}
    got_top = {(r.year, r.rank): (r.industry_code, r.income) for r in survey_reports.survey_top_industries_by_income(spark, d).collect()}
    assert got_top == want_top

    roll = {("detail", y, i): (v, sum(1 for r in income if (r["year"], r["ind"]) == (y, i))) for (y, i), v in per.items()}
    for y in {y for y, _ in per}:
        sel = [r for r in income if r["year"] == y]
        roll[("year", y, None)] = (sum(r["num"] for r in sel), len(sel))
    roll[("all", None, None)] = (sum(r["num"] for r in income), len(income))
    got_roll = {(r.level, r.year, r.industry_code): (r.income, r.n_rows) for r in survey_reports.survey_rollup_by_year_industry(spark, d).collect()}
    assert got_roll == roll

    named = {"0": "sg_0", "1-5": "sg_1_5", "6-9": "sg_6_9", "10-19": "sg_10_19", "20-49": "sg_20_49", "50+": "sg_50_plus"}
    cells = defaultdict(dict)
    for r in income:
        col = named.get(r["size"], "sg_other")
        cells[(r["year"], r["ind"])][col] = cells[(r["year"], r["ind"])].get(col, decimal.Decimal(0)) + r["num"]
    cols = list(named.values()) + ["sg_other"]
    want_pivot = {k: tuple(v.get(c) for c in cols) for k, v in cells.items()}
    got_pivot = {(r.year, r.industry_code): tuple(r[c] for c in cols) for r in survey_reports.survey_size_group_pivot(spark, d).collect()}
    assert got_pivot == want_pivot
