"""Remove personal data, and words that give it away.

Addresses and numbers are found by their form.  Masking them isn't enough if a word beside them always
comes with the same person.  So the corpus tells how much each neighbouring word reveals: the
pointwise mutual information of word and entity, as a share of the entity's own information.  At 1
the word occurs with that entity alone.  Words above a first threshold are replaced by a general
term, and above a second one removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.llm.words import text_slices, text_words
from sparkingest.workspace import new_run_dir

KINDS = ("email", "ip", "card", "phone", "term")
#: Characters on either side of an entity in which words may reveal it.
REACH = 80
#: Bits of the filter that spares most words the count over the corpus; of fixed size for any corpus.
FILTER_BITS = 24

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [v * 2 - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def entity_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, rank in KINDS, end)`` of addresses and numbers, leftmost and non-overlapping within a kind."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def _entity(found: str) -> int:
    """A hash of an address or number, whatever its case and spaces."""
    return int.from_bytes(sha256("".join(found.lower().split()).encode()).digest()[:8], "little", signed=True)


def _term_hashes(terms: set[str]) -> dict[str, int]:
    ordered = sorted(terms)
    hashes = text_words(pa.array(ordered, pa.large_string()), bare=True).hashes.view(np.int64)
    return dict(zip(ordered, hashes.tolist(), strict=True))


def _neighbours(text: str, spans: list[tuple[int, int, int]]) -> set[tuple[int, int]]:
    """``(entity, word)`` for the whole words near each span that are no part of a span; hashes for both."""
    found = set()
    for start, _, end in spans:
        entity = _entity(text[start:end])
        low, high = max(0, start - REACH), min(len(text), end + REACH)
        for m in _TERM.finditer(text, low, high):
            cut = (m.start() == low > 0) or (m.end() == high < len(text))
            if not cut and len(m[0]) > 2 and not any(a < m.end() and m.start() < b for a, _, b in spans):
                found.add((entity, m[0]))
    hashes = _term_hashes({word for _, word in found})
    return {(entity, hashes[word]) for entity, word in found}


def _mentions(docs: DataFrame) -> DataFrame:
    """``entity, term, place`` once per distinct text of ``docs(text, ...)``: words near an entity, and a null term for the entity itself."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out: list[tuple[int, int | None, int]] = []
            for value, place in zip(rows["text"], rows["place"].to_pylist(), strict=True):
                text = value.as_py() or ""
                spans = entity_spans(text)
                out += [(entity, None, place) for entity in {_entity(text[a:b]) for a, _, b in spans}]
                out += {(entity, term, place) for entity, term in _neighbours(text, spans)}
            columns = zip(*out, strict=True) if out else [[]] * 3
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["entity", "term", "place"])

    path = new_run_dir(docs.sparkSession, "personal-data")
    places = docs.select("text", F.xxhash64("text").alias("place"))
    places.mapInArrow(near, "entity long, term long, place long").distinct().write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def revealing_pairs(docs: DataFrame, seen: DataFrame, generalise: float = 0.9, remove: float = 0.97, support: int = 3) -> DataFrame:
    """``entity, term, removed`` for words that reveal an entity of ``docs(text, ...)``, whose mentions are ``seen``.

    All counts are of distinct texts of the whole corpus, so copies count once.  A word needs ``support``
    different texts with the entity.  Equal to the entity's information content, mutual information is a
    share of 1.
    """
    session = docs.sparkSession
    total = F.lit(float(max(2, docs.select(F.xxhash64("text")).distinct().count())))

    def share(texts: Column) -> Column:
        return F.log2(F.col("both") * total / (F.col("places") * F.greatest(texts, "both"))) / F.log2(total / F.col("places"))

    words = seen.where("term is not null")
    pairs = words.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= support)
    places = seen.where("term is null").groupBy("entity").agg(F.count(F.lit(1)).alias("places")).where(F.col("places") < total)
    # A word is in at least as many texts as it is near any entity, which already rules out the common ones.
    least = words.select("term", "place").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("least"))
    path = new_run_dir(session, "revealing-words")
    pairs.join(places, "entity").join(least, "term").where(share(F.col("least")) >= generalise).write.parquet(f"{path}/pairs")
    pairs = session.read.parquet(f"{path}/pairs")
    slot = F.shiftrightunsigned("term", 64 - FILTER_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    filled = pairs.groupBy(F.shiftrightunsigned(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).collect()  # at most 2 ** (FILTER_BITS - 6)
    wanted = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    wanted[[r["at"] for r in filled]] = [r["bits"] for r in filled]

    def holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.unpackbits(wanted.view(np.uint8), bitorder="little").view(bool)
        for batch in batches:
            places = batch["place"].to_numpy()
            for start, stop in text_slices(batch["text"]):
                words = text_words(batch["text"].slice(start, stop - start), bare=True)
                there = np.flatnonzero(passes[words.hashes >> np.uint64(64 - FILTER_BITS)])
                document = start + np.searchsorted(words.bounds, there, side="right") - 1
                marks = np.unique(np.stack([words.hashes[there].view(np.int64), places[document]]), axis=1)
                yield pa.record_batch([pa.array(marks[0]), pa.array(marks[1])], ["term", "place"])

    held = docs.select("text", F.xxhash64("text").alias("place")).mapInArrow(holding, "term long, place long")
    texts = held.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("texts"))
    known = pairs.join(texts, "term").withColumn("share", share(F.col("texts")))
    return known.where(F.col("share") >= generalise).select("entity", "term", (F.col("share") >= remove).alias("removed"))


SPANS = "array<struct<start:int,rank:int,end:int,removed:boolean>>"


def _spans(text: str, revealing: list[dict]) -> list[dict]:
    """Sorted spans of personal data, and of the ``revealing`` words wherever they stand in the text."""
    entities = entity_spans(text)
    found = {(a, k, b): True for a, k, b in entities}
    if revealing:
        removed: dict[int, bool] = {}
        for r in revealing:
            removed[r["term"]] = removed.get(r["term"], False) or r["removed"]
        hashes = _term_hashes({m[0] for m in _TERM.finditer(text)})
        taken = np.zeros(len(text) + 1, dtype=bool)
        for start, _, end in entities:
            taken[start:end] = True
        for m in _TERM.finditer(text):
            if hashes[m[0]] in removed and not taken[m.start() : m.end()].any():
                found[m.start(), len(KINDS) - 1, m.end()] = removed[hashes[m[0]]]
    return [{"start": a, "rank": k, "end": b, "removed": r} for (a, k, b), r in sorted(found.items())]


def personal_spans(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as ``row``, with the sorted spans of personal data and revealing words in its text as ``found``.

    ``removed`` is false for words to generalise.  A word that reveals an entity counts in the whole of each
    text that holds the entity.
    """
    kind = pa.list_(pa.struct({"start": pa.int32(), "rank": pa.int32(), "end": pa.int32(), "removed": pa.bool_()}))

    @F.arrow_udf(SPANS)
    def all_spans(texts: pa.Array, revealing: pa.Array) -> pa.Array:
        return pa.array((_spans(t.as_py() or "", r.as_py() or []) for t, r in zip(texts, revealing, strict=True)), kind)

    seen = _mentions(docs)
    terms = revealing_pairs(docs, seen).groupBy("entity").agg(F.collect_list(F.struct("term", "removed")).alias("terms"))
    path = new_run_dir(docs.sparkSession, "revealing-by-text")
    by_text = seen.where("term is null").join(terms, "entity").groupBy("place").agg(F.flatten(F.collect_list("terms")).alias("terms"))
    by_text.write.parquet(path)
    by_text = docs.sparkSession.read.parquet(path)
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("place")).join(by_text, "place", "left")
    return rows.select("row", all_spans(F.col("row")["text"], F.col("terms")).alias("found"))


def _masked(text: str | None, spans: list[dict]) -> str | None:
    """The text with each span replaced by its kind, generalised words by ``[word]``, and removed words left out."""
    if text is None or not spans:
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            kind = KINDS[s["rank"]]
            out += [text[at : s["start"]], f"[{kind}]" if kind != "term" else "" if s["removed"] else "[word]"]
        at = max(at, s["end"])
    return "".join(out) + text[at:]


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and revealing words masked in ``text``; all other columns stay.

    Null texts stay null; texts without personal data stay as they are, to the letter.  Repeated rows are
    treated alike.
    """

    @F.arrow_udf("string")
    def masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array((_masked(t.as_py(), s.as_py()) for t, s in zip(texts, spans, strict=True)), pa.string())

    row = F.col("row")
    kept = [masked(row["text"], F.col("found")).alias(c) if c == "text" else row[c].alias(c) for c in docs.columns]
    return personal_spans(docs).select(*kept)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document, with a digest of what its form alone shows."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = personal_spans(docs).select("row.doc_id", "found")
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")

    ranks = F.transform("found", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:-1])]
    base = F.filter("found", lambda s: s["rank"] < len(KINDS) - 1)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
