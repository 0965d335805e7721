"""Bodies that the JSON parser refuses as a whole keep the kinds of their elements."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkingest.functions.json_elements import data_elements, without_repeated_keys
from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.records import checked_records, explode_elements, parse_envelopes
from sparkingest.plans import api_reports

USER = '{"id":9,"name":"a"}'
# The second record repeats a key; the text after it looks like a record, the next one like a number.
MIXED = f'{{"data" : [{USER}, {{"id":1,"id":2,"name":"b"}}, {json.dumps(USER)}, "5", 5.0, null, [1,{{"a":1,"a":2}}], {{"id":7,"name":"c","x":1,"x":2}}]}}'
SCHEMA = "response_id long, url string, status int, body string"


def test_elements_keep_their_kinds(spark):
    responses = spark.createDataFrame([(1, "u", 200, MIXED)], SCHEMA)
    kinds = [r.elem_kind for r in explode_elements(parse_envelopes(responses)).orderBy("pos").collect()]
    assert kinds == ["object", "object", "string", "string", "number", "null", "array", "object"]
    users = TableSchema("T", (("id", "INTEGER", "bigint"), ("name", "STRING", "string")))
    checked = checked_records(responses, users).orderBy("pos").collect()
    assert [r.violation for r in checked] == [None, "id:missing_field", *["not_object"] * 5, None]
    assert [r.id for r in checked if r.violation is None] == [9, 7]


@pytest.mark.parametrize(
    "body",
    ["", "{", "[]", '{"data":{}}', '{"data":[1,]}', '{"data":[1]} x', '{"data":[NaN]}', "{'data':[]}", '{"data":[1] "a":2}', '{"data":[],"data":[1]}', '{"data":[1 2]}', "[" * 100_000, None],
)
def test_bodies_without_one_data_array(body):
    assert data_elements(body) is None


@settings(max_examples=100, deadline=None)
@given(st.recursive(st.one_of(st.none(), st.booleans(), st.integers(), st.text()), lambda x: st.one_of(st.lists(x), st.dictionaries(st.text(), x))))
def test_other_values_stay_as_they_are(value):
    assert json.loads(without_repeated_keys(json.dumps(value))) == value
    assert [json.loads(e) for e in data_elements(json.dumps({"a": 1, "data": [value, 2.50]}, indent=1))] == [value, 2.5]


def test_health_counts_the_same_bodies_as_usable(spark, tmp_path):
    from conftest import data_dir

    source = spark.read.parquet(data_dir("sf0.001") + "/api_responses.parquet").limit(1)
    body = MIXED.replace('"name"', '"name":"x","email":"e","gender":"g","status"')
    bodies = F.explode(F.array(F.lit(body), F.lit('{"data":[]}'), F.lit("{bad"))).alias("body")
    source.select(*[c for c in source.columns if c not in ("body", "status")], F.lit(200).alias("status"), bodies).write.parquet(str(tmp_path / "api_responses.parquet"))
    spark.read.parquet(data_dir("sf0.001") + "/schema_docs.parquet").write.parquet(str(tmp_path / "schema_docs.parquet"))
    day = api_reports.api_fetch_health(spark, str(tmp_path)).collect()[0]
    assert (day.n_fetches, day.n_bad_body, day.n_empty, day.n_records, day.n_rejected) == (3, 1, 1, 8, 6)
