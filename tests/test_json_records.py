"""Record checks, envelope explode and message handling on JSON built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from sparkingest.functions.json_values import is_object, json_kind
from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.messages import apply_hook, increment_k_hook, unwrap
from sparkingest.operators.records import checked_records

USERS2 = TableSchema("T", (("id", "INTEGER", "bigint"), ("name", "STRING", "string")))

RECORD_CASES = [
    ('{"id":1,"name":"a","extra":true}', None, 1),
    ('{"id":32767,"name":""}', None, 32767),
    ('{"id":32768,"name":"a"}', None, 32768),
    ('{"id":5.0,"name":"a"}', None, 5),
    ('{"id":9223372036854775807,"name":"a"}', None, 9223372036854775807),
    ('{"id":9223372036854775808,"name":"a"}', "id:out_of_range", None),
    ('{"id":"1","name":"a"}', "id:wrong_kind", None),
    ('{"id":1.5,"name":"a"}', "id:wrong_kind", None),
    ('{"id":1,"name":5}', "name:wrong_kind", 1),
    ('{"id":1}', "name:missing_field", 1),
    ('{"ID":1,"name":"a"}', "id:missing_field", None),
    ('{"id":1,"name":null}', "name:null_field", 1),
    ("[1]", "not_object", None),
]


def test_record_checks(spark):
    body = '{"meta":{},"data":[' + ",".join(c for c, _, _ in RECORD_CASES) + "]}"
    responses = spark.createDataFrame([(1, "u", 200, body)], "response_id bigint, url string, status int, body string")
    rows = checked_records(responses, USERS2).orderBy("pos").collect()
    assert [r.violation for r in rows] == [v for _, v, _ in RECORD_CASES]
    assert [r.id for r in rows] == [i for _, _, i in RECORD_CASES]


def test_bodies(spark):
    bodies = [
        (1, 200, '{"data":[]}'),
        (2, 200, "{}"),
        (3, 200, '{"data":{}}'),
        (4, 200, "[]"),
        (5, 200, "{bad"),
        (6, 200, "{'data':[]}"),
        (7, 500, '{"data":[{"id":1,"name":"a"}]}'),
        (8, 200, None),
    ]
    responses = spark.createDataFrame([(i, "u", s, b) for i, s, b in bodies], "response_id bigint, url string, status int, body string")
    rows = {r.response_id: r.violation for r in checked_records(responses, USERS2).collect()}
    assert rows == {2: "bad_body", 3: "bad_body", 4: "bad_body", 5: "bad_body", 6: "bad_body", 8: "bad_body"}


# Messages made up for the test.
MESSAGES = [
    ('{"k":1}', False, "object", None),
    ('{"data":{"k":1},"attributes":{}}', True, "object", None),
    ('{"data":"text","attributes":{"a":"b"}}', True, "string", None),
    ('{"data":{"k":1}}', False, "object", None),
    ('{"data":{"k":1},"attributes":null}', False, "object", None),
    ('{"data":0,"attributes":{}}', False, "object", None),
    ('{"data":"","attributes":{}}', False, "object", None),
    ('{"data":[],"attributes":[]}', True, "array", None),
    ("null", None, None, "null_document"),
    ("{bad", None, None, "malformed"),
    ("[1,2]", False, "array", None),
    ('{"data":{"k":1},"attributes":0}', False, "object", None),
    ('{"data":false,"attributes":{}}', False, "object", None),
    ('{"data":"0","attributes":0.5}', True, "string", None),
    ('{"Data":1,"attributes":{}}', False, "object", None),
    ('"data"', False, "string", None),
    (None, None, None, "malformed"),
]


def test_unwrap(spark):
    df = spark.createDataFrame([(m,) for m, _, _, _ in MESSAGES], "message string")
    rows = unwrap(df).select("is_envelope", "payload_kind", "error").collect()
    assert [tuple(r) for r in rows] == [(e, k, err) for _, e, k, err in MESSAGES]


def test_transform_hook(spark):
    import json

    msgs = ['{"data":{"k":1,"x":[1,2]},"attributes":{"type":"t"},"z":"keep"}', '{"k":41}', '{"k":"no"}']
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    out = [json.loads(r.message_out) for r in apply_hook(unwrap(df), increment_k_hook).collect()]
    assert out[0] == {"data": {"k": 2, "x": [1, 2]}, "attributes": {"type": "t"}, "z": "keep"}
    assert out[1] == {"k": 42}
    assert out[2] == {"k": "no"}
    identity = [json.loads(r.message_out) for r in apply_hook(unwrap(df)).collect()]
    assert identity == [json.loads(m) for m in msgs]


def test_pandas_text_hook(spark):
    import json

    import pandas as pd

    from sparkingest.operators.messages import pandas_text_hook

    def tag(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            doc = json.loads(t) if t is not None else None
            out.append(json.dumps({**doc, "seen": True}) if isinstance(doc, dict) else None)
        return pd.Series(out)

    msgs = ['{"data":{"k":1},"attributes":{"type":"t"}}', '{"k":2}', '"text"']
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    out = [json.loads(r.message_out) for r in apply_hook(unwrap(df), pandas_text_hook(tag)).collect()]
    assert out == [{"data": {"k": 1, "seen": True}, "attributes": {"type": "t"}}, {"k": 2, "seen": True}, "text"]


def test_nullable_fields(spark):
    from sparkingest.functions.schema_docs import load_schema

    # A schema document made up for the test: name may be absent or null.
    doc = '{"fields":[{"name":"id","type":"INTEGER"},{"name":"name","type":"STRING","mode":"NULLABLE"}]}'
    docs = spark.createDataFrame([("T", doc)], "table_id string, doc string")
    schema = load_schema(docs, "T")
    assert schema.nullable == frozenset({"name"})
    body = '{"data":[{"id":1,"name":null},{"id":2},{"id":3,"name":"c"},{"id":4,"name":5},{"name":"e"}]}'
    responses = spark.createDataFrame([(1, "u", 200, body)], "response_id bigint, url string, status int, body string")
    rows = checked_records(responses, schema).orderBy("pos").collect()
    assert [(r.id, r.name, r.violation) for r in rows] == [
        (1, None, None),
        (2, None, None),
        (3, "c", None),
        (4, None, "name:wrong_kind"),
        (None, "e", "id:missing_field"),
    ]


def test_objects_are_told_apart_without_describing_them(spark):
    kinds = {'{"a":{"b":[1]}}': "object", "{}": "object", "[{}]": "array", '"{}"': "string", "1": "number", "true": "boolean", "null": "null", "{": None}
    parsed = spark.createDataFrame([(k,) for k in kinds], "text string").select("text", F.try_parse_json("text").alias("v"))
    got = parsed.select("text", json_kind(F.col("v")).alias("kind"), is_object(F.col("v")).alias("is_object")).collect()
    assert {r.text: (r.kind, r.is_object) for r in got} == {k: (v, v == "object") for k, v in kinds.items()}
