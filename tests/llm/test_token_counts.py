"""Token counts against the tokenizer that they are compiled from."""

from __future__ import annotations

import json
import os
import random
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

sys.path.insert(0, str(Path(__file__).parent))
from rows import SCHEMA, documents

from sparkingest.llm import token_counts
from sparkingest.llm.token_counts import count_each, count_tokens, document_token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
VOCABULARY = Path(FILE).read_text()
TOKENIZER = Tokenizer.from_str(VOCABULARY)


def counted(texts: list[str | None]) -> list[int]:
    machines = token_counts._merger(VOCABULARY), token_counts.character_classes(VOCABULARY)
    return count_each(pa.array(texts, pa.string()), *machines, token_counts._check(json.loads(VOCABULARY))).tolist()


def tokenised(texts: list[str | None]) -> list[int]:
    return [len(TOKENIZER.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_contractions_spaces_and_special_strings():
    texts = ["don't you'll 're 'r 'v we've 'x' ''s 's's", "a  b", "a \n b", "  ", " \n", "　x", "x　　 y", "", None, "'", "'re've", "I'LL"]
    texts += ["he's<|endoftext|>it's<|endoftext|><|endoftext|>", "<|endoftext|", "\0a", "'r", "!'s", "  's", "\t's", "9's", "'sé", "\U0001f600́"]
    assert counted(texts) == tokenised(texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=60), st.text("ab '\n\tsrtvelmd0!.éö中", max_size=60)), min_size=1, max_size=8))
def test_any_text(texts):
    assert counted(texts) == tokenised(texts)


def test_long_runs():
    texts = [c * n for c in "a =-_0\n\t*#'é中" for n in (2, 3, 7, 31, 64, 65, 1000)] + [" " * 1_000_000, "ab" * 200_000]
    assert counted(texts) == tokenised(texts)


def test_machines_with_little_memory(monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_STATES", 50)
    monkeypatch.setattr(token_counts, "CHUNK", 3)
    rng = random.Random(1)
    texts = ["".join(rng.choice("etaoin shrdlu'\n") for _ in range(rng.randint(0, 90))) for _ in range(300)]
    assert counted(texts) == tokenised(texts)


def test_chunk_maps_agree_with_reading_one_by_one():
    kinds = np.random.default_rng(4).integers(0, 12, 5000)
    state, want = token_counts.FRESH, np.zeros(len(kinds) + 1, dtype=bool)
    for i, kind in enumerate(kinds):
        state, emitted = token_counts._transition(state, kind)
        want[i] |= bool(emitted & token_counts.HERE)
        want[i - 1] |= bool(emitted & token_counts.BEFORE)
    assert (token_counts.piece_starts(kinds) == want[:-1]).all()


def test_odd_rows(spark):
    rows = documents()
    got = count_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3), FILE).collect()
    want = [(r[0], len((r[1] or "").encode()), n) for r, n in zip(rows, tokenised([r[1] for r in rows]), strict=True)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert count_tokens(spark.createDataFrame([], SCHEMA), FILE).collect() == []


def test_other_kinds_of_tokenizers_are_refused(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(spark.createDataFrame([], SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_all_documents(spark):
    folder = data_dir("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: r for r in document_token_counts(spark, folder).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == dict(zip(texts, tokenised(list(texts.values())), strict=True))
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got.values())
