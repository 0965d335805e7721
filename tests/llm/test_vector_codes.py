"""Vector codes against Lloyd's rounds over one numpy array."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from conftest import data_dir

from sparkingest.llm import vector_codes
from sparkingest.llm.vector_codes import compress_vectors, embedding_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, owner string"


def by_hand(rows: list[tuple], n_entries: int = 16, rounds: int = 6) -> tuple[dict, np.ndarray]:
    kept = [(i, v) for i, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    vectors = np.array([[math.floor(4096 * np.float64(np.float32(x))) for x in v] for _, v in kept]).reshape(len(kept), 8, -1)
    ids = [i for i, _ in kept]
    first = [ids.index(i) for i in sorted(set(ids) - {None})[:n_entries]]
    books = vectors[first].transpose(1, 0, 2).copy()

    def assigned():
        distance = ((vectors[:, :, None, :] - books[None]) ** 2).sum(-1)
        return distance.argmin(-1), distance.min(-1).sum(-1)

    for _ in range(rounds):
        entry, _ = assigned()
        for p in range(8):
            for e in range(len(first)):
                members = vectors[entry[:, p] == e, p]
                if len(members):
                    books[p, e] = members.sum(0) // len(members)
    entry, error = assigned()
    return Counter((i, bytes(e.tolist()).hex(), int(x)) for i, e, x in zip(ids, entry, error, strict=True)), books


def test_hot_entries_and_odd_rows(spark, monkeypatch):
    """A third of all vectors are equal, so one owner's members are split."""
    monkeypatch.setattr(vector_codes, "OWNER_ROWS", 50)
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(16)], i % 3, "x", "y") for i in range(20, 220)]
    rows += [(i, rows[0][1], None, None, None) for i in range(300, 400)]
    rows += [(400, None, 1, "", ""), (401, [None] * 16, 1, "", ""), (402, [float("nan")] * 16, 1, "", ""), (403, [], 1, "", "")]
    rows += [(404, [float("-inf")] + [0.0] * 15, 1, "", ""), rows[5], rows[5], (None, rows[7][1], 1, "", "")]
    vectors = spark.createDataFrame(rows, SCHEMA).drop("code").repartition(3)
    coded, books = compress_vectors(vectors)
    want, want_books = by_hand(rows)
    assert (books == want_books).all()
    assert coded.columns == ["vec_id", "embedding", "label", "owner", "code", "error"]
    assert Counter((r.vec_id, r.code, r.error) for r in coded.collect()) == want


def test_fewer_vectors_than_entries(spark):
    rows = [(i, [i / 10] * 8, None, "", "") for i in range(5)]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).drop("code"))
    assert books.shape == (8, 5, 1)
    assert {r.error for r in coded.collect()} == {0}


def test_empty_table(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA).drop("code"))[0].collect() == []


def test_unlike_lengths_are_refused(spark):
    rows = [(1, [0.5] * 8, 0, "", ""), (2, [0.5] * 16, 0, "", "")]
    with pytest.raises(Exception, match="must have 8 components"):
        compress_vectors(spark.createDataFrame(rows, SCHEMA).drop("code"))


def test_all_embeddings(spark):
    folder = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want, books = by_hand(rows)
    got = embedding_codes(spark, folder).collect()
    assert Counter((r.vec_id, r.code, r.error) for r in got) == want
    assert {r.codebooks_sha256 for r in got} == {sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()}
    label, total = {i: x for i, _, x in rows}, Counter()
    for r in got:
        total[label[r.vec_id]] += r.error
    assert all(r.label_error == total[label[r.vec_id]] for r in got)
