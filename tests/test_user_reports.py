"""Reports over users and load rounds against plain Python over the same tables."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from sparkingest.plans import csv_loads, user_reports
from sparkingest.plans.inputs import read_table


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def month(t):
    return t.date().replace(day=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_pages(spark, scale):
    if not os.path.exists(os.path.join(data_dir(scale), "api_requests.parquet")):
        pytest.skip("no request log at this scale")
    rounds = defaultdict(list)
    for r in read_table(spark, data_dir(scale), "api_requests").collect():
        rounds[r.source_name, r.round_id].append(r)
    want = Counter()
    for key, asked in rounds.items():
        stated = [(r.requested_at, r.request_id, r.total_pages) for r in asked if r.status == 200 and r.total_pages is not None]
        if not stated:
            want[(*key, None, None, None)] += 1
            continue
        got, start = {r.page for r in asked if r.status == 200}, None
        for page in range(1, max(stated)[2] + 2):
            missing = page <= max(stated)[2] and page not in got
            if missing and start is None:
                start = page
            if not missing and start is not None:
                want[(*key, start, page - 1, page - start)] += 1
                start = None
    assert rows(user_reports.api_missing_pages(spark, data_dir(scale))) == want


def test_schema_drift_shares(spark):
    tables = data_dir("sf0.01")
    if not os.path.exists(os.path.join(tables, "partner_messages.parquet")):
        pytest.skip("no partner messages at this scale")
    got = user_reports.message_payload_schema_drift(spark, tables).collect()
    both = read_table(spark, tables, "messages").unionByName(read_table(spark, tables, "partner_messages"))
    first = {}
    for r in both.select("message_id", "received_at", "message", "publish_time").collect():
        first[r.message_id] = min(first.get(r.message_id, r[1:]), r[1:])
    days = Counter(t.date() for _, _, t in first.values())
    assert {(r.publish_date, r.n_payloads) for r in got} <= set(days.items())
    assert all(r.share == r.n_broken / r.n_payloads for r in got)
    assert {r.reason for r in got if r.field is None} <= {"malformed", "null_document", "not_object"}
    assert {"missing_field", "null_field", "wrong_kind"} <= {r.reason for r in got if r.field is not None}


def test_current_survey_values(spark):
    tables = data_dir("sf0.001")
    files = {(r.file_name, r.line_no, r.line_id): r for r in read_table(spark, tables, "survey_lines").collect()}
    got = user_reports.survey_current_values(spark, tables).collect()
    loaded = csv_loads.load_csv_survey_standard(spark, tables)
    figures = loaded.select("year", "industry_code_ANZSIC", "rme_size_grp", "variable", "unit").distinct().count()
    assert sum(r.entry_name == "survey_annual" for r in got) == figures
    landed = defaultdict(list)
    for (name, line_no, _), r in files.items():
        landed[name, line_no].append(r)
    assert all((r.file_name, r.line_no) in landed for r in got)
