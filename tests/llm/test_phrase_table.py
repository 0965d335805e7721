"""The table of byte strings against dictionaries."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from sparkingest.llm import phrase_table
from sparkingest.llm.phrase_table import PADDING, SHORT, PhraseTable


def table_of(strings: list[bytes]) -> PhraseTable:
    ends = np.cumsum([len(s) for s in strings], dtype=np.int64)
    data = np.frombuffer(b"".join(strings) + bytes(PADDING), dtype=np.uint8)
    return PhraseTable(data, ends - np.array([len(s) for s in strings], dtype=np.int64), ends)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=2 * SHORT), min_size=1, max_size=60))
def test_equal_strings_share_a_slot(strings):
    strings = strings + strings[::2]
    table = table_of(strings)
    held = table.values(lambda s: strings.index(s))
    assert dict(zip((strings[i] for i in held), table.counts().tolist(), strict=True)) == Counter(strings)
    assert [strings[i] for i in table.to_ranges(held)] == strings


def test_keys_are_xxhash64():
    data = np.frombuffer(random.Random(2).randbytes(200), dtype=np.uint8)
    eight = phrase_table.eight_bytes_at(data)
    for length in range(1, SHORT):
        got = phrase_table._hash_short(eight, np.arange(100), length)
        assert got.tolist() == [xxhash.xxh64_intdigest(data[i : i + length].tobytes()) for i in range(100)]


def test_colliding_keys_are_told_apart_by_their_bytes(monkeypatch):
    monkeypatch.setattr(phrase_table, "_hash_short", lambda eight, starts, length: np.full(len(starts), 7, np.uint64))
    strings = [b"ab", b"cd", b"ab", b"abc", b"cd", b"x" * 20, b"x" * 19 + b"y"]
    table = table_of(strings)
    assert len(table.used) == 5
    assert len(set(zip(table.slots.tolist(), strings, strict=True))) == 5
