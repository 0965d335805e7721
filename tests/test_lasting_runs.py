"""Loads that are stopped and repeated, replays of rejected messages, versions of users, and imports of databases."""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timedelta

import pytest

from sparkingest.functions.schema_docs import TableSchema
from sparkingest.plans.user_versions import user_versions
from sparkingest.workspace import new_run_dir

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
EVENT = TableSchema("EVENTS", (("id", "INTEGER", "bigint"), ("status", "STRING", "string")))


@pytest.fixture
def database(spark):
    name = f"lasting_{uuid.uuid4().hex[:12]}"
    folder = new_run_dir(spark, "lasting")
    spark.sql(f"CREATE DATABASE {name} LOCATION '{folder}/{name}'")
    return name, folder


def test_versions_equal_a_walk_through_each_user(spark):
    start = datetime(2026, 1, 1, 23)
    facts = [(i % 3, "ab"[(i * i // 5) % 2], start + timedelta(hours=7 * (i // 2)), i, i % 2) for i in range(60)]
    rows = [(u, n, "e", "g", "s", r, t, p) for u, n, t, r, p in facts + facts[:20]]
    rows.append((9, "a", "e", "g", "s", 1, None, 0))
    columns = "id bigint, name string, email string, gender string, status string, last_response_id bigint, last_fetched_at timestamp, pos int"
    expected = []
    for user in range(3):
        at_time = {t: n for _, n, t, _, _ in sorted((f for f in facts if f[0] == user), key=lambda f: f[2:])}
        begun = []
        for t, n in at_time.items():
            if not begun or begun[-1][1] != n:
                begun.append((t, n))
        expected += [(user, t, after, n) for (t, n), after in zip(begun, [t for t, _ in begun[1:]] + [None])]
    got = user_versions(spark.createDataFrame(rows, columns)).select("id", "valid_from", "valid_to", "name").collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected
    assert user_versions(spark.createDataFrame([], columns)).count() == 0
