"""Edge cases of JSON, CSV and survey rules, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkingest.functions.csv_fields import strip_cr
from sparkingest.functions.json_values import parse_json
from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.messages import unwrap
from sparkingest.operators.quantiles import group_median
from sparkingest.operators.records import checked_records
from sparkingest.operators.sinks import ParquetTable
from sparkingest.plans import survey_reports
from sparkingest.workspace import new_run_dir

USERS = TableSchema("T", (("id", "INTEGER", "bigint"), ("name", "STRING", "string")))


def test_one_document_is_json_and_more_is_not(spark):
    good = ['{"a":1}', " [1] ", "null", '"x"', "0", '{"a":"]"}']
    bad = ['{"data":[]} xyz', '{"a":1}{"b":2}', "1 2", "1,2", "", "{", "{'a':1}", '{"a":1}]', None]
    rows = spark.createDataFrame([(t, t in good) for t in good + bad], "text string, good boolean")
    got = rows.select("text", "good", parse_json(F.col("text")).isNotNull().alias("parsed")).collect()
    assert [r for r in got if r.good != r.parsed] == []


def test_messages_with_trailing_text_are_malformed(spark):
    when = dt.datetime(2026, 1, 1)
    rows = [("1", when, when, "s", None, '{"data":{"k":1}} x', 1), ("2", when, when, "s", None, '{"data":{"k":1}}', 1)]
    schema = "message_id string, publish_time timestamp, received_at timestamp, subscription string, ordering_key string, message string, delivery_attempt int"
    assert {r.message_id: r.error for r in unwrap(spark.createDataFrame(rows, schema)).collect()} == {"1": "malformed", "2": None}


def test_only_faulty_records_are_rejected(spark):
    bodies = {
        1: '{"data":[{"id":1,"name":"a"},{"id":2,"id":3,"name":"b"},{"id":4,"name":"c, \\"d\\""}]}',
        2: '{"data":[{"id":9007199254740993.5,"name":"a"},{"id":5.0,"name":"b"},{"id":9007199254740993,"name":"c"}]}',
        3: '{"data":[{"id":1,"name":"a"}]} tail',
        4: '{"data":[{"id":1,"id":2,"name":"a"}]} tail',
        5: '{"data":[{"id":1,"id":2,"name":"a"}',
    }
    rows = spark.createDataFrame([(i, 200, b) for i, b in bodies.items()], "response_id int, status int, body string")
    got = sorted((r.response_id, -1 if r.pos is None else r.pos, r.violation, r.id) for r in checked_records(rows, USERS).collect())
    assert got == [
        (1, 0, None, 1), (1, 1, "id:missing_field", None), (1, 2, None, 4),
        (2, 0, "id:wrong_kind", None), (2, 1, None, 5), (2, 2, None, 9007199254740993),
        (3, -1, "bad_body", None), (4, -1, "bad_body", None), (5, -1, "bad_body", None),
    ]


def test_one_carriage_return_goes(spark):
    rows = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",), ("",)], "line string")
    assert [r[0] for r in rows.select(strip_cr(F.col("line"))).collect()] == ["a\r", "a", "a\r\n", ""]


def test_medians_of_groups_with_null_keys(spark):
    rows = spark.createDataFrame([("a", None, 1), ("a", None, 3), (None, None, 5), ("a", "u", 7)], "k string, unit string, v int")
    assert {tuple(r) for r in group_median(rows, ["k", "unit"], "v").collect()} == {("a", None, 2.0), (None, None, 5.0), ("a", "u", 7.0)}


def test_yearly_change_without_unit_keeps_all_decimals(spark, monkeypatch):
    rows = spark.createDataFrame(
        [("G", "s", "v", None, "2020", Decimal("0")), ("G", "s", "v", None, "2021", Decimal("1.000000001"))],
        "industry_code string, rme_size_grp string, variable string, unit string, year string, num decimal(38,9)",
    )
    monkeypatch.setattr(survey_reports, "survey_rows", lambda *_: rows)
    changes = {r.year: r.change for r in survey_reports.survey_yoy_change(spark, "").collect()}
    assert changes == {2020: None, 2021: Decimal("1.000000001")}


def test_failure_in_the_last_step_of_a_replace_keeps_the_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(1,)], "id long")
    table = ParquetTable(spark, new_run_dir(spark, "replace") + "/T", rows.schema)
    table.append(rows)

    def stop(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(ParquetTable, "_record", stop)
        table.replace(spark.createDataFrame([(2,)], "id long"))
    assert [r.id for r in table.read().collect()] == [1]
    table.replace(spark.createDataFrame([(3,)], "id long"))
    table.append(spark.createDataFrame([(4,)], "id long"))
    assert sorted(r.id for r in table.read().collect()) == [3, 4]
