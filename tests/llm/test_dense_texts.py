"""Texts with very many matches or very deep nesting, and secrets compared with a plain search of all pairs."""

from __future__ import annotations

import random
import re

from sparkingest.llm.main_text import main_text
from sparkingest.llm.secret_links import ROLE, STRONG, WEAK, find_secrets

# Credentials made up for this test.
PIECES = [
    "token=Ab12345678 ", "user=bob ", "https://x.example/p?user=bob ", "AKIA1234567890ABCD ", "deadbeef" * 5 + " ",
    "Ab3dEfGh1jKlMnOpQrStUv ", "word " * 60, "é\U0001f600 text ", 'password: "hunter2hunter2" ', "secret=short ",
]


def every_pair(text: str, reach: int = 200) -> tuple[list, list]:
    """Strong and completed weak spans of a text, by comparing each part with every other."""
    kinds = [kind for kind, *_ in STRONG + WEAK]
    spans = [
        (m.start(), kinds.index(kind), m.end())
        for kind, pattern, group, least in STRONG + WEAK
        for m in re.finditer(pattern, text, re.ASCII)
        if len(m[group]) >= least
    ]

    def overlap(a, b):
        return a[0] < b[2] and b[0] < a[2]

    strong = [s for s in spans if s[1] < len(STRONG)]
    weak = [w for w in spans if w[1] >= len(STRONG) and not any(overlap(w, s) for s in strong)]
    linked = [
        w
        for w in weak
        if any(
            ROLE[kinds[w[1]]] != ROLE[kinds[p[1]]] and p[0] <= w[2] + reach and p[2] >= w[0] - reach and not overlap(w, p) for p in strong + weak
        )
    ]
    return sorted(strong), sorted(linked)


def test_secrets_equal_a_search_of_all_pairs(spark):
    pick = random.Random(5)
    texts = ["".join(pick.choice(PIECES) for _ in range(n)) for n in [1, 2, 3, 5, 8] * 20 + [700, 1500]] + ["", None]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        strong, linked = every_pair(texts[row.doc_id] or "")
        assert [tuple(s) for s in row.strong] == strong
        assert sorted(tuple(s) for s in row.linked) == linked


def test_deep_nesting_keeps_the_text():
    depth = 30_000
    text = main_text("<nav>Home, about. " + "<div>" * depth + "<p>A sentence, with a comma.</section>" * 3 + "<p>It goes on; and ends.")
    assert text.split("\n\n")[-1] == "It goes on; and ends."
    assert main_text("<div>One, two. " * depth).count("One, two.") == depth
