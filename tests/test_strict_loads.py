"""All-or-nothing loads on input built here: the error names the problem and the table keeps its rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.sinks import ParquetTable
from sparkingest.plans.api_loads import LoadRejected, load_api_records
from sparkingest.plans.csv_loads import load_csv_lines
from sparkingest.workspace import new_run_dir

USERS2 = TableSchema("T", (("id", "INTEGER", "bigint"), ("name", "STRING", "string")))
THREE = TableSchema("C", (("a", "STRING", "string"), ("b", "STRING", "string"), ("c", "STRING", "string")))
RESPONSES = "response_id bigint, url string, fetched_at timestamp, status int, body string"


def test_strict_rest_load_names_status_and_keeps_rows(spark):
    table = ParquetTable(spark, new_run_dir(spark, "strict") + "/T", USERS2.struct)
    table.append(spark.createDataFrame([(0, "kept")], USERS2.struct))
    good = '{"data":[{"id":1,"name":"a"}]}'
    responses = spark.createDataFrame(
        [(1, "u1", None, 200, good), (2, "u2", None, 503, None)], RESPONSES
    ).withColumn("fetched_at", F.current_timestamp())
    with pytest.raises(LoadRejected, match="u2 returned status 503"):
        load_api_records(spark, responses, USERS2, table, mode="strict")
    assert [tuple(r) for r in table.read().collect()] == [(0, "kept")]


def test_strict_rest_load_names_the_record(spark):
    table = ParquetTable(spark, new_run_dir(spark, "strict") + "/T", USERS2.struct)
    table.create_if_needed()
    body = '{"data":[{"id":1,"name":"a"},{"id":"2","name":"b"}]}'
    responses = spark.createDataFrame([(1, "u1", None, 200, body)], RESPONSES)
    with pytest.raises(LoadRejected, match="record 1 rejected: id:wrong_kind"):
        load_api_records(spark, responses, USERS2, table, mode="strict")
    assert table.read().count() == 0
    result = load_api_records(spark, responses, USERS2, table)
    assert (result.rows_loaded, result.rows_rejected) == (1, 1)


def test_strict_csv_load_names_file_and_line(spark):
    table = ParquetTable(spark, new_run_dir(spark, "strict") + "/C", THREE.struct)
    table.create_if_needed()
    lines = spark.createDataFrame(
        [("f.csv", 1, "a,b,c"), ("f.csv", 2, "a,b,"), ("f.csv", 3, "a,b"), ("f.csv", 4, "")],
        "file_name string, line_no bigint, line string",
    )
    with pytest.raises(LoadRejected, match="f.csv line 3: too_few_fields"):
        load_csv_lines(spark, lines, THREE, table, strict=True)
    assert table.read().count() == 0
    result = load_csv_lines(spark, lines, THREE, table)
    assert (result.rows_loaded, result.rows_rejected) == (2, 2)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", "b", ""), ("a", "b", "c")]
