"""Imputation of survey values, judged on published values held out from it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from sparkingest.plans.survey_reports import impute_values, survey_rows
from tests.conftest import data_dir


def test_held_out_values_beat_a_naive_median(spark):
    rows = survey_rows(spark, data_dir("sf0.01")).where(F.col("num").isNotNull())
    held = rows.where(F.xxhash64("file_name", "line_no") % 5 == 0)
    train = rows.join(held.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    est = (
        impute_values(held, train)
        .join(held.select("file_name", "line_no", "num"), ["file_name", "line_no"])
        .select("num", "estimate", "variable", "unit")
        .collect()
    )
    # A group with no published value at any level has nothing to learn from.
    assert sum(r.estimate is not None for r in est) >= 0.9 * len(est)
    est = [r for r in est if r.estimate is not None]
    naive = float(train.agg(F.median("num")).collect()[0][0])
    model_err = sorted(abs(float(r.num) - float(r.estimate)) for r in est)
    naive_err = sorted(abs(float(r.num) - naive) for r in est)
    assert sum(model_err) < sum(naive_err)


def test_small_groups_draw_the_estimate_little(spark):
    columns = "file_name string, line_no long, year string, industry_code string, rme_size_grp string, variable string, unit string, value string, suppressed boolean, num decimal(38,9)"
    known = [("f", i, "2020", "A", "0", "v", "u", "10", False, Decimal(10)) for i in range(60)]
    known += [("f", 100 + i, "2020", "B", None, "v", "u", "50", False, Decimal(50)) for i in range(20)]
    asked = [("f", 200, "2020", "B", None), ("f", 201, "2020", "B", "0"), ("f", 202, "2020", "C", "0")]
    asked = [(*a, "v", "u", "C", True, None) for a in asked] + [("f", 203, "2020", "A", "0", "other", "u", "C", True, None)]
    found = impute_values(spark.createDataFrame(asked, columns), spark.createDataFrame(known, columns), weight=20).collect()
    got = {r.line_no: (None if r.estimate is None else float(r.estimate), r.basis, r.n_basis) for r in found}
    assert got == {200: (40.0, "industry_size", 20), 201: (30.0, "industry", 20), 202: (10.0, "variable", 80), 203: (None, None, None)}
