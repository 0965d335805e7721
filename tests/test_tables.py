"""Table state: create twice, append twice, replace with a failure, restartable and keyed loads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkingest.operators.sinks import IncrementalTable, ParquetTable, latest_per_key
from sparkingest.workspace import new_run_dir

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_create_append_replace(spark):
    run = new_run_dir(spark, "t")
    table = ParquetTable(spark, f"{run}/T", SCHEMA)
    assert table.create_if_needed() is True
    assert table.create_if_needed() is False
    assert table.read().count() == 0
    batch = spark.createDataFrame([(1, "a"), (2, None)], SCHEMA)
    table.append(batch)
    table.append(batch)
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted([(1, "a"), (2, None)] * 2, key=str)
    table.replace(spark.createDataFrame([(3, "c")], SCHEMA))
    assert [tuple(r) for r in table.read().collect()] == [(3, "c")]
    failing = spark.createDataFrame([(4, "d"), (5, "e")], SCHEMA).select(
        F.when(F.col("id") == 5, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"), "name"
    )
    with pytest.raises(Exception):
        table.replace(failing)
    assert [tuple(r) for r in table.read().collect()] == [(3, "c")]


def test_existing_table_keeps_its_columns(spark):
    run = new_run_dir(spark, "t")
    other = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    ParquetTable(spark, f"{run}/T", other).append(spark.createDataFrame([(1, "x")], other))
    again = ParquetTable(spark, f"{run}/T", SCHEMA)
    assert again.create_if_needed() is False
    assert again.names == ["id", "note"]
    assert again.read().count() == 1


def test_incremental_restart_never_duplicates(spark):
    run = new_run_dir(spark, "t")
    table = IncrementalTable(spark, f"{run}/T", SCHEMA)
    source = spark.createDataFrame([(i, f"n{i}") for i in range(10)], SCHEMA)

    def step(items, record=True):
        fresh = table.new_items(items, "id")
        if not fresh.take(1):
            return
        load_id = table.next_load_id()
        table.write_rows(load_id, fresh)
        if record:
            table.record_items(load_id, fresh.select("id"))

    step(source.where("id < 4"))
    step(source, record=False)  # stopped after writing, before recording
    step(source)
    step(source)
    assert sorted(r.id for r in table.read().collect()) == list(range(10))


def test_keyed_merge_is_idempotent(spark):
    run = new_run_dir(spark, "t")
    schema = T.StructType(SCHEMA.fields + [T.StructField("v", T.LongType())])
    table = ParquetTable(spark, f"{run}/K", schema)
    combine = latest_per_key(["id"], ["v"])
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], schema)
    second = spark.createDataFrame([(2, "b2", 2), (3, "c", 1), (1, "old", 0)], schema)
    table.merge(first, combine)
    table.merge(second, combine)
    once = sorted(map(tuple, table.read().collect()))
    table.merge(second, combine)
    assert sorted(map(tuple, table.read().collect())) == once == [(1, "a", 1), (2, "b2", 2), (3, "c", 1)]
