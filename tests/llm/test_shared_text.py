"""Near-duplicate groups, repeated passages and the language model against plain Python."""

from __future__ import annotations

import math
import random
import re
import sys
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from rows import SCHEMA, documents

from sparkingest.llm.interpolated_model import score_texts
from sparkingest.llm.ngram_join import near_duplicate_groups, one_of_each_group
from sparkingest.llm.repeated_passages import without_repeated_passages


def words(text: str | None, lower: bool = True) -> list[str]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return [w.translate({c: c + 32 for c in range(65, 91)}) for w in found] if lower else found


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(documents(), SCHEMA).repartition(3).cache()


def groups_by_hand(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        w = words(text)
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    label = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in label}


def test_near_duplicate_groups(docs):
    got = near_duplicate_groups(docs).collect()
    assert len(got) == docs.count()
    want = groups_by_hand(documents())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    assert all(r.component_id is None for r in got if r.doc_id is None)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted({c for _, c in want.values()})


def test_large_group_is_joined_in_blocks(spark, monkeypatch):
    """A chain of near copies: neighbours link, the ends don't."""
    monkeypatch.setattr("sparkingest.llm.ngram_join.BLOCK_ROWS", 8)
    base = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(40):
        base[(7 * i) % 100] = f"new{i}"
        rows.append((i, " ".join(base)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups_by_hand(rows)
    assert len({r.component_id for r in got}) == 1


def test_repeated_passages(docs):
    rows, first = documents(), {}
    for doc_id, text, *_ in rows:
        w = words(text, lower=False)
        for i in range(len(w) - 12):
            if doc_id is not None:
                first[tuple(w[i : i + 13])] = min(doc_id, first.get(tuple(w[i : i + 13]), doc_id))
    want = Counter()
    for doc_id, text, *_ in rows:
        w = words(text, lower=False)
        gone = set()
        for i in range(len(w) - 12):
            if doc_id is not None and first[tuple(w[i : i + 13])] < doc_id:
                gone.update(range(i, i + 13))
        want[doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)] += 1
    got = without_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(words(r.kept_text, lower=False))) for r in got) == want
    assert sum(r.n_removed for r in got) > 100


def test_language_model(docs):
    rows = documents()
    got = score_texts(docs, F.col("doc_id") % 4 == 1, F.col("doc_id") % 4 == 2).collect()
    held_out = {i: i is not None and i % 4 == 1 for i, *_ in rows}
    counts = Counter(w for i, t, *_ in rows if not held_out[i] for w in [*words(t), None])
    total = sum(counts.values())
    want = defaultdict(list)
    for i, t, *_ in rows:
        tokens = [*words(t), None]
        want[i].append((held_out[i], len(tokens), sum(w in counts for w in tokens), total, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)))
    for r in got:
        assert any(r[1:5] == w[:4] and r.base_score == pytest.approx(w[4]) for w in want[r.doc_id])
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_language_model_knows_the_two_words_before(spark):
    """After "m" alone, both endings are as likely; the word before it tells which one comes."""
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choice(["a m x", "b m y"]) for _ in range(50))) for i in range(80)]
    rows += [(100, "a m x b m y " * 20), (101, "a m y b m x " * 20)]
    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 100, F.col("doc_id") % 4 == 2).collect()}
    assert got[100] > got[101] + 20


def test_language_model_with_one_id_for_all(spark):
    """Ids don't tell documents apart: with the same id everywhere, each still gets its own score."""
    docs = spark.createDataFrame([(i, r[1]) for i, r in enumerate(documents())], "n long, text string")
    own, shared = (score_texts(docs.withColumn("doc_id", c), F.col("n") % 4 == 1, F.col("n") % 4 == 2).collect() for c in (F.col("n"), F.lit(1)))
    own, shared = (sorted((r.held_out, r.n_tokens, r.n_known, r.score) for r in rows) for rows in (own, shared))
    assert [r[:3] for r in own] == [r[:3] for r in shared]
    assert [r[3] for r in own] == pytest.approx([r[3] for r in shared])


def test_language_model_asks_for_few_keys_at_once(spark, docs, monkeypatch):
    """Words, pairs and triples of a chunk together wouldn't fit the memory and disks of a large corpus."""
    import pyarrow as pa

    from sparkingest.llm import interpolated_model

    asks, lookup = [], interpolated_model.with_corpus_values
    monkeypatch.setattr(interpolated_model, "with_corpus_values", lambda docs, ask, *rest: asks.append(ask) or lookup(docs, ask, *rest))
    settings = spark.conf.getAll
    score_texts(docs, F.lit(False), F.col("doc_id") % 4 == 2)
    assert spark.conf.getAll == settings
    rows = pa.table({"doc_id": [1], "text": [" ".join(f"w{i}" for i in range(999))], "row": [1], "train": [True], "tune": [False]})
    n_keys = [len(ask(rows)[1]) for ask in asks]
    assert sum(n_keys) == 3 * 1000 + 1 and max(n_keys) <= 2 * 1000 + 1


@pytest.mark.parametrize("job", [near_duplicate_groups, without_repeated_passages, lambda d: score_texts(d, F.lit(False), F.lit(True))])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_counts_beyond_32_bits(spark):
    """Every chunk claims three billion of one key, as a frequent word of a very large corpus would have."""
    import numpy as np
    import pyarrow as pa

    from sparkingest.llm.corpus_lookup import with_corpus_values

    def ask(rows):
        return None, np.array([7], dtype=np.uint64), [np.array([3_000_000_000])]

    def answer(rows, asked, keys, values, first):
        return pa.table({"n": pa.array(values[0].astype(np.int64))})

    found = with_corpus_values(spark.createDataFrame(documents(), SCHEMA), ask, [np.add], answer, "n long").collect()
    assert {r.n for r in found} == {3_000_000_000 * len(found)} and len(found) > 1
