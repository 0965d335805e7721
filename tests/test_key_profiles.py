"""Key profiles and inferred types of fetched records against plain Python, at scale 0.01."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import duckdb

from sparkingest.plans import api_reports
from tests.conftest import data_dir

KIND = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def objects():
    path = os.path.join(data_dir("sf0.01"), "api_responses.parquet")
    for status, body in duckdb.sql(f"SELECT status, body FROM read_parquet('{path}')").fetchall():
        if status != 200 or body is None:
            continue
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("data"), list):
            for e in doc["data"]:
                if isinstance(e, dict):
                    yield e


def test_key_profile_and_inferred_types(spark):
    stats = defaultdict(lambda: {"n": 0, "null": 0, "kinds": set(), "ints": 0, "values": 0})
    total = 0
    for obj in objects():
        total += 1
        for k, v in obj.items():
            s = stats[k]
            s["n"] += 1
            if v is None:
                s["null"] += 1
                continue
            s["values"] += 1
            s["kinds"].add(KIND[type(v)])
            if not isinstance(v, bool) and isinstance(v, (int, float)) and float(v).is_integer() and -(2**63) <= v < 2**63:
                s["ints"] += 1
    declared = {"id", "name", "email", "gender", "status"}
    got = {r.key_name: (r.n_records, r.n_null, list(r.kinds), r.declared) for r in api_reports.json_key_profile(spark, data_dir("sf0.01")).collect()}
    assert got == {k: (s["n"], s["null"], sorted(s["kinds"]), k in declared) for k, s in stats.items()}

    def inferred(s):
        if s["values"] == 0:
            return "null"
        kinds = s["kinds"]
        if kinds == {"number"}:
            return "bigint" if s["ints"] == s["values"] else "double"
        if len(kinds) == 1:
            return {"boolean": "boolean", "object": "struct", "array": "array", "string": "string"}[next(iter(kinds))]
        return "string"

    got_types = {r.key_name: (r.inferred_type, r.nullable) for r in api_reports.infer_record_schema(spark, data_dir("sf0.01")).collect()}
    assert got_types == {k: (inferred(s), s["values"] < total) for k, s in stats.items()}
