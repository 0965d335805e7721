"""Physical plans: loads stay narrow, JVM-side, and push filters and column selection to the scan."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from sparkingest.operators.csv_lines import bind_raw, matching_files
from sparkingest.plans.csv_loads import prepared_lines
from sparkingest.plans.inputs import read_table, table_schema
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_csv_load_plan_is_one_narrow_jvm_stage(spark):
    d = data_dir("sf0.01")
    lines = matching_files(read_table(spark, d, "survey_lines"), "landing/survey/annual/*.csv")
    bound = bind_raw(prepared_lines(lines), table_schema(spark, d, "ENTERPRISE_SURVEY"), keep=["file_name", "line_no"])
    plan = plan_of(bound.where(F.col("violation").isNull()))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan
