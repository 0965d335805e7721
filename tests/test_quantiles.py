"""Exact group medians against brute force, on groups built here (one very large, ties, odd and even sizes)."""

from __future__ import annotations

import decimal
import random
import statistics

from pyspark.sql import functions as F

from sparkingest.operators.quantiles import group_median


def test_group_median_matches_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for g in range(6):
        n = 40_000 if g == 0 else rng.choice([1, 2, 3, 10, 11])
        for _ in range(n):
            rows.append((g, decimal.Decimal(rng.choice([rng.randint(0, 50), rng.randint(-10**6, 10**6)])) / 4))
    rows.append((6, None))
    df = spark.createDataFrame(rows, "g int, v decimal(38,9)")
    got = {r.g: r.median for r in group_median(df, ["g"], "v").collect()}
    want = {}
    for g in range(6):
        vals = [v for k, v in rows if k == g and v is not None]
        want[g] = statistics.median(sorted(vals))
    assert set(got) == set(want)
    for g, m in want.items():
        assert decimal.Decimal(str(got[g])) == m
