"""Toxicity, decontamination, packing and page extraction: held-out accuracy, brute force and round trips."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from rows import SCHEMA, documents

from sparkingest.llm.decontamination import leaked_items
from sparkingest.llm.main_text import main_text, with_main_text
from sparkingest.llm.packing import pack_documents, plan_sequences
from sparkingest.llm.toxicity import fit_toxicity, with_toxicity


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    plain, marked = [f"w{i}" for i in range(300)], ["grubble", "snarkle"]  # made-up insults
    rows = []
    for i in range(900):
        text = [rng.choice(plain) for _ in range(rng.randint(5, 60))]
        if i % 3 == 0:
            text[rng.randrange(len(text))] = rng.choice(marked) + "!"
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").where("doc_id < 600").union(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    scored = with_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id >= 600").collect()
    assert all((r.toxicity >= 0.7) == bool(r.toxic) for r in scored)


def test_toxicity_without_labels_or_text(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    scored = with_toxicity(docs, fit_toxicity(docs, none))
    assert scored.columns == [*docs.columns, "toxicity"]
    assert {r.toxicity for r in scored.collect()} == {0.5}


def test_leaks(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.randint(12, 90))).capitalize() + ". The answer is " + rng.choice(words) + ".") for i in range(60)]
    texts, want = [], set()
    for i in range(150):
        text = [rng.choice(words) for _ in range(rng.randint(0, 400))]
        if i % 3 == 0:
            item = items[rng.randrange(60)]
            text.insert(rng.randint(0, len(text)), item[1].upper() if i % 2 else item[1])
            want.add((i, item[0]))
        texts.append((i, " ".join(text)))
    benchmark = spark.createDataFrame(items + [items[0], (None, "x y z"), (99, None), (98, " . ")], "item_id long, text string")
    docs = spark.createDataFrame(texts + [(1000, None), (1001, "")], "doc_id long, text string")
    got = docs.select("doc_id", F.explode(leaked_items(F.col("text"), benchmark)).alias("leak")).select("doc_id", "leak.item_id").collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert docs.where(F.size(leaked_items(F.col("text"), benchmark.limit(0))) > 0).count() == 0


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = [r[:2] for r in documents() if r[0] != 5] + [(700, "a<|endoftext|>b")]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), folder, size=256).collect()
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in rows}
    for r in got:
        if r.doc_id is not None:
            assert crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
            assert r.length == 256 or r.piece == 0
    assert sum(r.length for r in got if r.doc_id is not None) == sum(len(v) for i, v in ids.items() if i is not None)
    places = sorted((r.sequence_id, r.offset, r.length) for r in got)
    for (a, x, n), (b, y, m) in zip(places, places[1:]):
        assert y == (x + n if a == b else 0) and y + m <= 256
    assert pack_documents(spark.createDataFrame([], SCHEMA), folder).collect() == []


def test_packing_of_long_white_space(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"]
    got = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), folder).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = [r for r in got if r.doc_id == i]
        assert sum(r.length for r in pieces) == len(ids)
        assert all(crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)


@pytest.mark.parametrize("low, high, slack", [(1, 2048, 1.01), (300, 1100, 1.02), (1500, 2048, None), (1, 8, 1.5)])
def test_plans_place_each_piece_once(low, high, slack):
    lengths = np.random.default_rng(1).integers(low, high + 1, 20_000)
    counts = np.bincount(lengths, minlength=2049)
    plan = plan_sequences(counts, 2048)
    assert (np.bincount(plan[:, 0], plan[:, 2], 2049) == counts).all()
    n = int((plan[:, 3] + plan[:, 2]).max())
    used = np.zeros(n)
    for length, _, number, first, _ in plan:
        used[first : first + number] += length
    assert used.max() <= 2048
    assert n <= (slack * lengths.sum() / 2048 + 1 if slack else len(lengths))


PAGE = """<html><head><title>No</title><style>p{}</style></head><body><header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav>
<div id="cookie-notice"><p>We use cookies, as everyone does. Accept, please.</p></div><div class="post"><h2>A title</h2>
<p>First   paragraph, of some length &amp; with marks. It goes on, for a while.<ul><li>one<li>two</ul><script>if (a < b) "</p>"</script>
<p>Second one,<br>also long enough to count. Yes.</div><section class="comments"><p>I disagree with all of this, strongly, and at length.</p></section>
<form>Search</form><footer>&copy; all rights</footer></body></html>"""


def test_main_text(spark):
    want = "A title\n\nFirst paragraph, of some length & with marks. It goes on, for a while.\n\none\n\ntwo\n\nSecond one, also long enough to count. Yes."
    assert main_text(PAGE) == want
    assert [main_text(x) for x in (None, "", "<nav>a</nav>", "<p>short", "x < y", "<p>cut <b")] == ["", "", "", "short", "x < y", "cut"]
    pages = spark.createDataFrame([(1, PAGE, "old"), (1, PAGE, None), (None, None, None)], "page_id long, html string, text string")
    assert sorted(r.text for r in with_main_text(pages).collect()) == ["", want, want]


def test_headings_and_sections_in_an_article_stay_whatever_their_ids():
    parts = ["Of some length, with marks. It goes on, for a while.", "Related work", "Others did this, too, and at length.", "Social impact", "Search", "How to look for it, in short."]
    page = (
        f"<nav id=menu><a href=/>Home</a></nav><article><p>{parts[0]}</p><h2 id='related-work'>{parts[1]}</h2><p>{parts[2]}</p><h2 id='social-impact' class=share>{parts[3]}</h2>"
        f"<section id=search><h2>{parts[4]}</h2><p>{parts[5]}</p></section><div id=comments><p>I disagree, strongly.</p></div></article>"
    )
    assert main_text(page) == "\n\n".join(parts)


@pytest.mark.parametrize("wrapper", ["form", "div class='site has-sidebar'", "div class=no-sidebar", "div class='elementor-widget-theme-post-content'", "div class=comments-open"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_article_in_an_element_named_like_its_surroundings(wrapper, inner):
    """Made-up pages whose outer elements have the names of sidebars and widgets."""
    article = "<p>First one, of some length, with marks. It goes on, for a while.</p><p>Second one, also long enough to count. Yes.</p>"
    around = "<div class=sidebar><p>Older things, in short.</p></div><ol class=comments><li><article class=comment><p>I disagree.</p></article></ol>"
    page = f"<body><nav><a href=/>Home</a></nav><{wrapper}><{inner}>{article}</{inner}>{around}</{wrapper.split()[0]}></body>"
    assert main_text(page) == "First one, of some length, with marks. It goes on, for a while.\n\nSecond one, also long enough to count. Yes."
