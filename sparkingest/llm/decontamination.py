"""Find benchmark items inside training texts.

The items form an inverted index with BM25 weights.  Every passage of every training text
is a query, and all items above their threshold are retrieved, in the manner of
block-max WAND: a passage first has to reach the lowest threshold with the largest
weights its words have anywhere, then each block of items with the largest weights
within the block, and only then are items scored.  An item counts as leaked if both its
question and its answer (the last sentence) stand in the text around the passage.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.llm.words import text_slices, text_words

#: A passage is two neighbouring cells of so many words, so that any run of one cell's length lies within a passage.
CELL = 64
#: Items in a block, and items in an index that goes to every task.
BLOCK_ITEMS, INDEX_ITEMS = 16, 20_000
K1, B = 1.2, 0.75
GRAM = 5

LEAKS = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text before its last sentence, and that sentence; halves if there is only one sentence."""
    parts = re.split(r"(?<=[.!?])\s+", text.strip())
    if len(parts) > 1:
        return text.strip()[: -len(parts[-1])], parts[-1]
    words = text.split()
    return " ".join(words[: len(words) // 2]), " ".join(words[len(words) // 2 :])


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """A number for each run of ``n`` words."""
    factors = np.cumprod(np.full(GRAM, 0x9E3779B97F4A7C15, dtype=np.uint64))
    return sum((words[k : len(words) - n + 1 + k] * factors[k] for k in range(n)), np.zeros(1, np.uint64))


@dataclass
class ItemIndex:
    """Postings by term and block; items are numbered in order of ``ids``."""

    ids: np.ndarray
    terms: np.ndarray  # sorted hashes
    term_blocks: np.ndarray  # term t has the entries from term_blocks[t] to term_blocks[t + 1]
    block: np.ndarray  # per entry: the block, its largest weight, and where its postings start
    block_weight: np.ndarray
    block_postings: np.ndarray
    item: np.ndarray  # per posting
    weight: np.ndarray
    rare_weight: np.ndarray  # per term: the largest weight, or 0 for frequent terms
    thresholds: np.ndarray  # per item
    least_rare: float  # what rare terms must add to reach any threshold
    parts: list[tuple[np.ndarray, np.ndarray]]  # per item: the words of question and answer


def build_index(items: list[tuple[int, str]], share: float = 0.6) -> ItemIndex:
    """Index ``(item_id, text)``; an item's threshold is a share of what its own first words score."""
    words = text_words(pa.array([t for _, t in items], pa.large_string()), bare=True)
    bounds = words.bounds
    n, lengths = len(items), np.diff(bounds)
    owner = np.repeat(np.arange(n), lengths)
    terms, term = np.unique(words.hashes, return_inverse=True)
    pairs, counts = np.unique(term * n + owner, return_counts=True)
    term_of, item = pairs // n, pairs % n
    held = np.bincount(term_of, minlength=len(terms))
    rarity = np.log1p((n - held + 0.5) / (held + 0.5))
    weight = rarity[term_of] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[item] / max(1.0, lengths.mean())))
    early = np.unique((term * n + owner)[np.arange(len(owner)) - bounds[owner] < CELL])
    thresholds = share * np.bincount(item, np.where(np.isin(pairs, early), weight, 0), n)
    common = held > n / 10
    rest = thresholds - np.bincount(item, np.where(common[term_of], weight, 0), n)
    common[term_of[rest[item] <= 0]] = False  # these items would be within reach of frequent words alone
    rest = thresholds - np.bincount(item, np.where(common[term_of], weight, 0), n)
    heads = np.flatnonzero(np.diff(term_of * n + item // BLOCK_ITEMS, prepend=-1))
    entry_term = term_of[heads]
    largest = np.maximum.reduceat(weight, heads)
    top = np.zeros(len(terms))
    np.maximum.at(top, entry_term, largest)
    texts = [tuple(text_words(pa.array([p], pa.large_string()), bare=True).hashes for p in question_and_answer(t)) for _, t in items]
    return ItemIndex(
        np.array([i for i, _ in items]), terms, np.searchsorted(entry_term, np.arange(len(terms) + 1)), item[heads] // BLOCK_ITEMS, largest,
        np.append(heads, len(item)), item, weight, np.where(common, 0, top), thresholds, float(rest[lengths > 0].min()), texts,
    )


def _expand(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges, end to end, and the range that each comes from."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[source], source


def find_leaks(texts: pa.Array, index: ItemIndex, overlap: float) -> dict[int, list[dict]]:
    """Leaked items by text number: each once, with its best passage's score."""
    words = text_words(texts, bare=True)
    bounds, n_items, n_blocks = words.bounds, len(index.ids), len(index.ids) // BLOCK_ITEMS + 1
    near = np.zeros(1 << 16, dtype=bool)
    near[index.terms >> np.uint64(48)] = True
    place = np.flatnonzero(near[words.hashes >> np.uint64(48)])
    term = np.minimum(np.searchsorted(index.terms, words.hashes[place]), len(index.terms) - 1)
    known = index.terms[term] == words.hashes[place]
    place, term = place[known], term[known]

    # Passages are numbered by their first cell; each text has cells of its own.
    cells = -(-np.diff(bounds) // CELL)
    first_cell = np.concatenate([[0], np.cumsum(cells)])
    text = np.searchsorted(bounds, place, side="right") - 1
    cell = first_cell[text] + (place - bounds[text]) // CELL
    reach = np.bincount(cell, index.rare_weight[term], first_cell[-1] + 1)
    open_passages = reach[:-1] + reach[1:] >= index.least_rare - 1e-6
    earlier = np.maximum(cell - 1, first_cell[text])
    passage, term = np.concatenate([cell, earlier]), np.concatenate([term, term])
    picked = open_passages[passage]
    query = np.unique(passage[picked] * len(index.terms) + term[picked])
    passage, term = query // len(index.terms), query % len(index.terms)

    entry, source = _expand(index.term_blocks[term], index.term_blocks[term + 1])
    keys, where = np.unique(passage[source] * n_blocks + index.block[entry], return_inverse=True)
    lowest = np.full(n_blocks, np.inf)
    np.minimum.at(lowest, np.arange(n_items) // BLOCK_ITEMS, np.where(index.thresholds > 0, index.thresholds, np.inf))
    good = np.bincount(where, index.block_weight[entry], len(keys)) >= lowest[keys % n_blocks] - 1e-6
    entry, source = entry[good[where]], source[good[where]]

    posting, again = _expand(index.block_postings[entry], index.block_postings[entry + 1])
    keys, where = np.unique(passage[source[again]] * n_items + index.item[posting], return_inverse=True)
    scores = np.bincount(where, index.weight[posting], len(keys))
    found: dict[int, dict[int, dict]] = {}
    hits = np.flatnonzero((scores >= index.thresholds[keys % n_items] - 1e-6) & (index.thresholds[keys % n_items] > 0))
    for key, score in zip(keys[hits], scores[hits], strict=True):
        passage_number, number = int(key // n_items), int(key % n_items)
        document = int(np.searchsorted(first_cell, passage_number, side="right")) - 1
        question, answer = index.parts[number]
        margin = len(question) + len(answer)
        start = bounds[document] + (passage_number - first_cell[document]) * CELL
        around = words.hashes[max(bounds[document], start - margin) : min(bounds[document + 1], start + 2 * CELL + margin)]
        shares = []
        for part in (question, answer):
            n = min(GRAM, len(part))
            shares.append(float(np.isin(_runs(part, n), _runs(around, n)).mean()) if 0 < n <= len(around) else float(n == 0))
        known = found.setdefault(document, {})
        if min(shares) >= overlap and score > known.get(number, {"score": -1.0})["score"]:
            known[number] = {"item_id": int(index.ids[number]), "score": float(score), "question_overlap": shares[0], "answer_overlap": shares[1]}
    return {d: list(v.values()) for d, v in found.items() if v}


def leaked_items(texts: Column, benchmark: DataFrame, overlap: float = 0.6) -> Column:
    """An array column of the items of ``benchmark(item_id, text)`` that stand in each text.

    ``overlap`` is the share of five-word runs of question and of answer that the text must hold;
    case and punctuation don't count.  The benchmark is read in parts of bounded size, one index
    each.  Items with a null id or without words are left out; repeated items are
    found once.  Null and empty texts, and an empty benchmark, give empty arrays.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    items = items.where(F.col("text").rlike("[^\\x00-\\x2F]")).dropDuplicates(["item_id", "text"])
    n_parts = -(-items.count() // INDEX_ITEMS)
    found = [F.array().cast(LEAKS)]
    for part in range(n_parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part).collect()
        rows = sorted((r.item_id, r.text) for r in rows)
        if rows:
            found.append(_leaks_of(build_index(rows), overlap)(texts))
    return F.concat(*found)


def _leaks_of(index: ItemIndex, overlap: float):
    kind = pa.list_(pa.struct({"item_id": pa.int64(), "score": pa.float64(), "question_overlap": pa.float64(), "answer_overlap": pa.float64()}))

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for start, stop in text_slices(texts, 1 << 19):
            found = find_leaks(texts.slice(start, stop - start), index, overlap)
            out += [found.get(i, []) for i in range(stop - start)]
        return pa.array(out, kind)

    return leaks


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the evidence."""
    docs, benchmark = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    pairs = docs.select("doc_id", F.explode(leaked_items(F.col("text"), benchmark)).alias("leak"))
    return pairs.select("doc_id", "leak.*")
