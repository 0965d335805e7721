"""REST fetch on executors over file addresses and recorded responses built here."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from sparkingest.sources.rest import fetch_responses, followed_pages, http_transport, recorded_transport


def record(folder: str, name: str, status: int, body: str | None) -> str:
    base = os.path.join(folder, name)
    with open(base + ".meta", "w", encoding="utf-8") as f:
        json.dump({"status": status, "content_type": "application/json"}, f)
    if body is not None:
        with open(base + ".body", "wb") as f:
            f.write(body.encode("utf-8"))
    return "file://" + base


def test_recorded_responses_tolerant_and_strict(spark):
    folder = tempfile.mkdtemp(prefix="rest-")
    # Made-up response bodies for the test, one with non-ASCII text.
    addresses = [
        (1, record(folder, "a", 200, '{"data":[{"id":1,"name":"Zoë"}]}')),
        (2, record(folder, "b", 503, "<html>busy</html>")),
        (3, record(folder, "c", 500, None)),
    ]
    df = spark.createDataFrame(addresses, "rid bigint, url string")
    got = {r.rid: r for r in fetch_responses(df, strict=False, transport=recorded_transport(), keep=["rid"]).collect()}
    assert got[1].status == 200 and got[1].body == '{"data":[{"id":1,"name":"Zoë"}]}'
    assert got[1].n_bytes == len('{"data":[{"id":1,"name":"Zoë"}]}'.encode("utf-8"))
    assert (got[2].status, got[2].body) == (503, "<html>busy</html>")
    assert (got[3].status, got[3].body, got[3].n_bytes) == (500, None, None)
    with pytest.raises(Exception, match="returned status 50"):
        fetch_responses(df, strict=True, transport=recorded_transport(), keep=["rid"]).collect()


def test_file_addresses_with_default_transport(spark):
    folder = tempfile.mkdtemp(prefix="rest-")
    paths = []
    for i in range(5):
        p = os.path.join(folder, f"page{i}.json")
        with open(p, "w", encoding="utf-8") as f:
            f.write(json.dumps({"data": [{"id": i}]}))
        paths.append((i, "file://" + p))
    df = spark.createDataFrame(paths, "page int, url string").repartition(3)
    rows = fetch_responses(df, transport=http_transport(), keep=["page"]).collect()
    assert sorted((r.page, json.loads(r.body)["data"][0]["id"], r.status) for r in rows) == [(i, i, 200) for i in range(5)]


def test_retry_turns_temporary_failure_into_success(spark, monkeypatch):
    import urllib.request

    from sparkingest.sources import rest

    calls = {"n": 0}

    class Answer:
        status = 200
        headers = {"content-type": "application/json"}

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

        def read(self):
            return b'{"data":[]}'

    def flaky(request, timeout):
        calls["n"] += 1
        if calls["n"] < 3:
            raise OSError("connection reset")
        return Answer()

    monkeypatch.setattr(urllib.request, "urlopen", flaky)
    get = rest.http_transport(retries=3, backoff=0)
    assert get("http://example.invalid/users") == (200, "application/json", b'{"data":[]}')
    assert calls["n"] == 3
    calls["n"] = -10
    with pytest.raises(OSError):
        rest.http_transport(retries=1, backoff=0)("http://example.invalid/users")


def test_rest_pages_data_source(spark):
    from sparkingest.sources.rest import register

    folder = tempfile.mkdtemp(prefix="pages-")
    for page in range(1, 20):
        with open(os.path.join(folder, f"page{page}.json"), "w", encoding="utf-8") as f:
            f.write(json.dumps({"data": [{"id": page}]}))
    register(spark)
    df = (
        spark.read.format("rest_pages")
        .option("url", f"file://{folder}/page{{page}}.json")
        .option("last_page", 19)
        .option("pages_per_partition", 4)
        .load()
    )
    assert df.rdd.getNumPartitions() == 5
    rows = df.collect()
    assert sorted(json.loads(r.body)["data"][0]["id"] for r in rows) == list(range(1, 20))
    assert all(r.status == 200 and r.n_bytes == len(r.body.encode("utf-8")) for r in rows)


def test_many_followed_pages_are_dealt_to_few_tasks():
    reader = followed_pages()({"url": "file:///none"}).streamReader(None)
    ranges = reader.partitions({"page": 3}, {"page": 100_000})
    assert len(ranges) < 1000
    assert [p for r in ranges for p in range(r.first, r.last + 1)] == list(range(4, 100_001))
    assert [(r.first, r.last) for r in reader.partitions({"page": 0}, {"page": 10})] == [(1, 8), (9, 10)]
