"""Small made-up documents for the corpus tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, score string, chunk string, links string"


def documents(n: int = 120, seed: int = 5) -> list[tuple]:
    """Random texts with exact and near copies, shared passages, and rows with odd values; the last columns' names clash with internal ones."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioustrnlm") for _ in range(rng.randint(1, 8))) for _ in range(400)]
    passage = " ".join(rng.choice(words) for _ in range(30))
    texts: list[str | None] = []
    for i in range(n):
        text = " ".join(rng.choice(words) for _ in range(rng.randint(3, 120)))
        if i % 7 == 3:
            text = texts[rng.randrange(i)] or ""
        elif i % 5 == 2 and texts[i - 1]:
            parts = str(texts[i - 1]).split(" ")
            parts[rng.randrange(len(parts))] = "Changed"
            text = " ".join(parts)
        elif i % 6 == 1:
            text = text.title() + "\n" + passage + "\t" + text[:40]
        texts.append(text)
    texts += [None, "", " \n\t ", "one", "É two words", "same " * 40, " ".join(rng.choice(words) for _ in range(6000))]
    rows = [(i, t, f"host{i % 3}", "x", "y", None) for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, texts[4], None, None, None, None), (None, None, None, None, None, None)]
