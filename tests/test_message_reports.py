"""Message analyses against plain-Python statements of the same rules, at scale 0.01."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import duckdb
import pytest

from sparkingest.plans import message_reports
from tests.conftest import data_dir

INT64 = (-(2**63), 2**63 - 1)


def rows_of(scale: str):
    path = os.path.join(data_dir(scale), "messages.parquet")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    out = con.execute(
        f"SELECT message_id, publish_time, received_at, message, delivery_attempt FROM read_parquet('{path}')"
    ).fetchall()
    return [(m, p.astimezone(dt.timezone.utc).replace(tzinfo=None), r.astimezone(dt.timezone.utc).replace(tzinfo=None), t, a) for m, p, r, t, a in out]


def parse(text):
    try:
        return True, json.loads(text)
    except ValueError:
        return False, None


def truthy(v):
    return not (v is None or v is False or v == 0 or v == "") if not isinstance(v, (dict, list)) else True


def unwrap(text):
    ok, doc = parse(text)
    if not ok or doc is None:
        return None
    env = isinstance(doc, dict) and truthy(doc.get("data")) and truthy(doc.get("attributes"))
    return doc, env, (doc["data"] if env else doc)


def integral(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if isinstance(v, float):
        if v != v or v in (float("inf"), float("-inf")) or not v.is_integer():
            return None
        v = int(v)
    return v if INT64[0] <= v <= INT64[1] else None


def earliest(rows):
    first = {}
    for r in rows:
        m = r[0]
        if m not in first or (r[2], r[3]) < (first[m][2], first[m][3]):
            first[m] = r
    return first


def test_top_users(spark):
    counts = Counter()
    for m, p, r, text, a in earliest(rows_of("sf0.01")).values():
        u = unwrap(text)
        if u and isinstance(u[2], dict):
            uid = integral(u[2].get("id"))
            if uid is not None:
                counts[uid] += 1
    total = sum(counts.values())
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = [(i + 1, uid, n, n / total) for i, (uid, n) in enumerate(ranked)]
    got = sorted(tuple(r) for r in message_reports.top_users_by_messages(spark, data_dir("sf0.01")).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))


def test_amount_stats(spark):
    groups = defaultdict(list)
    for m, p, r, text, a in earliest(rows_of("sf0.01")).values():
        u = unwrap(text)
        if u and isinstance(u[2], dict):
            ev, amt = u[2].get("event"), u[2].get("amount")
            if isinstance(ev, str) and isinstance(amt, (int, float)) and not isinstance(amt, bool):
                groups[(p.date(), ev)].append(float(amt))
    got = {(r.publish_date, r.event): r for r in message_reports.message_amount_stats(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        r = got[key]
        assert r.n == len(vals) and r.min_amount == min(vals) and r.max_amount == max(vals)
        assert r.sum_amount == pytest.approx(sum(vals)) and r.avg_amount == pytest.approx(sum(vals) / len(vals))


def _user_messages(scale):
    out = []
    for m, p, r, text, a in earliest(rows_of(scale)).values():
        u = unwrap(text)
        if u and isinstance(u[2], dict):
            uid = integral(u[2].get("id"))
            if uid is not None:
                out.append((m, uid, p))
    return out


def test_user_sessions(spark):
    by_user = defaultdict(list)
    for _, uid, p in _user_messages("sf0.01"):
        by_user[uid].append(p)
    want = set()
    for uid, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > 1800:
                want.add((uid, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((uid, start, prev, n))
    got = {tuple(r) for r in message_reports.user_sessions(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_status_asof(spark):
    from sparkingest.plans import reference_sql

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW api_responses AS SELECT * FROM read_parquet('{os.path.join(data_dir('sf0.01'), 'api_responses.parquet')}')")
    versions = defaultdict(list)
    for uid, fetched, rid, pos, status in con.execute(
        reference_sql._API_RECORDS + " SELECT id, fetched_at, response_id, pos, status FROM accepted"
    ).fetchall():
        versions[uid].append((fetched.astimezone(dt.timezone.utc).replace(tzinfo=None), rid, pos, status))
    want = set()
    for m, uid, p in _user_messages("sf0.01"):
        cands = [v for v in versions.get(uid, []) if v[0] <= p]
        best = max(cands) if cands else None
        want.add((m, uid, p, best[3] if best else None, best[0] if best else None))
    got = {tuple(r) for r in message_reports.status_asof_message(spark, data_dir("sf0.01")).collect()}
    assert got == want


def test_sliding_counts(spark):
    want = Counter()
    for m, p, r, text, a in earliest(rows_of("sf0.01")).values():
        u = unwrap(text)
        if u is None:
            continue
        doc, env, payload = u
        attrs = doc.get("attributes") if isinstance(doc, dict) else None
        kind = None
        if env and isinstance(attrs, dict) and isinstance(attrs.get("type"), str):
            kind = attrs["type"]
        elif isinstance(payload, dict) and isinstance(payload.get("event"), str):
            kind = payload["event"]
        quarter = p.replace(minute=p.minute - p.minute % 15, second=0, microsecond=0)
        for k in range(4):
            want[(quarter - dt.timedelta(minutes=15 * k), kind)] += 1
    got = Counter({(r.window_start, r.event_type): r.n_messages for r in message_reports.message_sliding_counts(spark, data_dir("sf0.01")).collect()})
    assert got == want


def test_distinct_users_and_heavy_hitters(spark):
    per_day = defaultdict(set)
    for m, p, r, text, a in rows_of("sf0.01"):
        u = unwrap(text)
        if u and isinstance(u[2], dict) and integral(u[2].get("id")) is not None:
            per_day[p.date()].add(integral(u[2]["id"]))
    got = {r.publish_date: r.n_users for r in message_reports.approx_distinct_users_per_day(spark, data_dir("sf0.01")).collect()}
    assert got == {d: len(s) for d, s in per_day.items()}
    counts = Counter(uid for _, uid, _ in _user_messages("sf0.01"))
    total = sum(counts.values())
    hh = {r.id: r.est_messages for r in message_reports.heavy_hitter_users_approx(spark, data_dir("sf0.01")).collect()}
    assert all(uid in hh for uid, n in counts.items() if n >= 0.01 * total)
    assert all(counts[uid] >= 0.009 * total and abs(n - counts[uid]) <= 0.001 * total for uid, n in hh.items())


def test_latency_percentiles_within_rank_bounds(spark):
    delays = defaultdict(list)
    path = os.path.join(data_dir("sf0.01"), "messages.parquet")
    for sub, d in duckdb.sql(
        f"SELECT subscription, (epoch_us(received_at) - epoch_us(publish_time)) / 1e6 FROM read_parquet('{path}')"
    ).fetchall():
        delays[sub].append(d)
    for r in message_reports.delivery_latency_percentiles_approx(spark, data_dir("sf0.01")).collect():
        vals = sorted(delays[r.subscription])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and any(abs(k - q * n) <= 0.01 * n for k in ranks)


def test_status_asof_message_parses_texts_once(spark):
    """The lookup reads the messages and versions twice, but from rows that are parsed already."""
    asof = message_reports.status_asof_message(spark, data_dir("sf0.001"))
    assert "parse_json" not in asof._jdf.queryExecution().toString()
