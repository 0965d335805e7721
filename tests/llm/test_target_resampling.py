"""Importance resampling against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import sys
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from conftest import data_dir
from rows import SCHEMA, documents

from sparkingest.llm import target_resampling
from sparkingest.llm.target_resampling import benchmark_like_documents, resample


def features(text: str | None) -> tuple[int, list[int]]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def expected(rows: list[tuple], target: list[str | None]) -> Counter:
    """Rows of (doc_id, n_words, n_features, weight, score, rank)."""
    found = [(doc_id, *features(text)) for doc_id, text in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    scored = []
    for doc_id, n_words, buckets in found:
        weight, score = sum(gain[b] for b in buckets), None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((doc_id, n_words, len(buckets), weight, score))
    eligible = sorted((r for r in scored if r[1] >= 20 and r[0] is not None), key=lambda r: (-r[4], r[0]))
    out = Counter((*r, rank if rank <= 5 * len(eligible) // 100 else None) for rank, r in enumerate(eligible, 1))
    return out + Counter((*r, None) for r in scored if r[1] < 20 or r[0] is None)


def test_odd_rows(spark, monkeypatch):
    rows = documents(400)
    long = " ".join("Word" * 20 + str(i) for i in range(3000)) + "x" * 5000
    rows += [(1000, long, None, None, None, None), (1001, "A-b_c;É`ü" * 30, None, None, None, None)]
    target = [rows[8][1], None, "", rows[9][1], "one two three"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert Counter(map(tuple, got.collect())) == expected([r[:2] for r in rows], target)


def test_runs_that_cross_blocks_are_counted_once(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(target_resampling, "BLOCK_WORDS", 7)
    texts = pa.array([r[1] for r in documents(40)], pa.string())
    got: list[Counter] = [Counter() for _ in texts]
    for block in target_resampling.word_runs(texts):
        for text, bucket in zip(block.text, block.table.to_ranges(block.bucket), strict=True):
            got[text][bucket] += 1
    assert got == [Counter(features(t.as_py())[1]) for t in texts]


def test_all_documents(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    got = benchmark_like_documents(spark, folder).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert Counter(map(tuple, got.collect())) == expected(rows, target)


@pytest.mark.parametrize("empty", ["docs", "target"])
def test_empty_tables(spark, empty):
    docs = spark.createDataFrame(documents(60), SCHEMA)
    docs, target = docs.where(F.lit(empty != "docs")), docs.where(F.lit(empty != "target"))
    got = resample(docs, target)
    assert got.count() == docs.count()
    assert got.where("rank = 1").count() == (empty == "target")
