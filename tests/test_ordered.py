"""Skew-safe ordered jobs against brute force on rows built here, a hot user and ties included."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sparkingest.functions.time_buckets import MICROS_PER_HOUR, floor_to
from sparkingest.operators.ordered import prefix_max, sessions


def brute_sessions(events, gap_s=1800):
    out = {}
    for uid in {u for u, _ in events}:
        times = sorted(t for u, t in events if u == uid)
        start = prev = times[0]
        n = 0
        for t in times:
            if (t - prev).total_seconds() > gap_s:
                out[(uid, start)] = (prev, n)
                start, n = t, 0
            prev = t
            n += 1
        out[(uid, start)] = (prev, n)
    return out


def test_sessions_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    events = []
    for i in range(600):
        uid = 1 if i % 3 == 0 else rng.randint(2, 12)  # user 1 holds a third of all rows
        events.append((uid, base + dt.timedelta(seconds=rng.randint(0, 3 * 86400))))
    events.append((5, base + dt.timedelta(hours=30)))
    events.append((5, base + dt.timedelta(hours=30)))  # equal times join one session
    events.append((5, base + dt.timedelta(hours=30, minutes=30)))  # exactly 30 minutes later joins too
    df = spark.createDataFrame([(u, t, str(k)) for k, (u, t) in enumerate(events)], "id bigint, t timestamp, mid string")
    hour = floor_to(F.col("t"), MICROS_PER_HOUR)
    order = [F.col("t"), F.col("mid")]
    prev = prefix_max(df, ["id"], hour, order, F.col("t"), "prev_t", include_current=False)
    gap = F.unix_micros("t") - F.unix_micros("prev_t")
    starts = prev.withColumn("start_t", F.when(F.col("prev_t").isNull() | (gap > 1800 * 10**6), F.col("t")))
    marked = prefix_max(starts, ["id"], hour, order, F.col("start_t"), "s")
    got = {
        (r.id, r.s): (r.e, r.n)
        for r in marked.groupBy("id", "s").agg(F.max("t").alias("e"), F.count(F.lit(1)).alias("n")).collect()
    }
    assert got == brute_sessions(events)
    direct = sessions(df, "id", "t", 1800 * 10**6).collect()
    assert {(r.id, r.session_start): (r.session_end, r.n_events) for r in direct} == brute_sessions(events)
    assert len(direct) == len(got)


def test_asof_matches_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 1, 1)
    versions = [(rng.randint(1, 4), base + dt.timedelta(minutes=rng.randint(0, 5000)), k) for k in range(200)]
    probes = [(rng.randint(1, 4), base + dt.timedelta(minutes=rng.randint(0, 5000))) for _ in range(300)]
    rows = [(u, t, 0, k, None) for u, t, k in versions] + [(u, t, 1, None, j) for j, (u, t) in enumerate(probes)]
    df = spark.createDataFrame(rows, "id bigint, t timestamp, side int, vid int, pid int")
    value = F.when(F.col("side") == 0, F.struct("t", "vid"))
    day = floor_to(F.col("t"), 86_400_000_000)
    out = prefix_max(df, ["id"], day, [F.col("t"), F.col("side"), F.col("vid")], value, "asof")
    got = {r.pid: (r.asof.vid if r.asof else None) for r in out.where("side = 1").collect()}
    for j, (u, t) in enumerate(probes):
        cands = [(vt, k) for vu, vt, k in versions if vu == u and vt <= t]
        assert got[j] == (max(cands)[1] if cands else None)
