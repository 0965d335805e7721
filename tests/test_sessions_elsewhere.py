"""Calendar dates are UTC dates, whatever the session's time zone; decimals keep all nine digits."""

from __future__ import annotations

from decimal import Decimal

import pytest
from conftest import data_dir

from sparkingest.operators.quantiles import group_median, spare_digit
from sparkingest.plans import user_reports


@pytest.mark.parametrize("name", ["api_user_churn_by_month", "user_retention_cohorts", "message_payload_schema_drift"])
def test_reports_in_another_time_zone(spark, name):
    report = getattr(user_reports, name)
    want = sorted(map(str, report(spark, data_dir("sf0.01")).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(map(str, report(spark, data_dir("sf0.01")).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_median_of_the_smallest_decimals(spark):
    values = [("a", Decimal("0.000000001")), ("a", Decimal("0.000000003"))]
    rows = spark.createDataFrame(values, "k string, v decimal(38,9)")
    median = group_median(rows, ["k"], "v")
    assert median.collect()[0].median == Decimal("0.000000002")
    assert rows.select(spare_digit(rows, "v") - Decimal("0.000000001")).collect()[1][0] == Decimal("0.000000002")
