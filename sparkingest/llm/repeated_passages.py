"""Remove passages that an earlier document already holds, word for word.

Every document is cut into fixed blocks of ``(window + 1) // 2`` words, which form the index.
Any run of ``window`` words covers one whole block wherever the cuts fall, so a document
finds all its repeats by probing the index with each of its rolling block-length
runs.  Hits are then extended: the windows around them are looked up with the
smallest ``doc_id`` that holds them, and adjoining repeated windows join to maximal
repeats, whose words go.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.llm.corpus_lookup import with_corpus_values
from sparkingest.llm.words import Words, distinct, text_words
from sparkingest.workspace import new_run_dir

_NOBODY = np.iinfo(np.int64).max


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n places lie in any run of ``length`` places from ``starts``."""
    edges = np.zeros(n + length + 1, dtype=np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges)[:n] > 0


def _probe_index(docs: DataFrame, window: int) -> DataFrame:
    """Each document with the start places of windows that hold a block of another one, or null if it has none."""
    block = (window + 1) // 2

    def ask(rows: pa.Table):
        words = text_words(rows["text"], lower=False)
        starts, runs = words.windows(block)
        keys, where = distinct(runs)
        document = np.repeat(np.arange(rows.num_rows), np.diff(words.bounds))[starts]
        aligned = np.flatnonzero((starts - words.bounds[document]) % block == 0)
        own = np.unique(np.stack([document[aligned], where[aligned]]), axis=1)
        counts = np.bincount(own[1], minlength=len(keys))
        return (words, starts, document, where, own), keys, [counts]

    def answer(rows: pa.Table, asked, keys, values, first) -> pa.Table:
        words, starts, document, where, own = asked
        width = np.int64(max(1, len(keys)))
        indexed = np.isin(document * width + where, own[0] * width + own[1])
        hits = starts[values[0][where].astype(np.int64) - indexed > 0] if len(starts) else starts
        near = _covered(np.maximum(hits - (window - block), 0), window - block + 1, len(words.hashes))
        places, lengths = [], np.diff(words.bounds)
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            own_places = near[a : max(a, b - window + 1)]
            places.append(np.packbits(own_places).tobytes() if own_places.any() else None)
        return pa.table(
            {"doc_id": rows["doc_id"].cast(pa.int64()), "text": rows["text"].cast(pa.string()), "n_words": pa.array(lengths, pa.int64()), "places": pa.array(places, pa.binary())}
        )

    schema = "doc_id long, text string, n_words long, places binary"
    # Four low bytes suffice: a false hit costs a lookup and changes no result.
    return with_corpus_values(docs, ask, [np.add], answer, schema, key_bytes=4)


def _extend_hits(docs: DataFrame, window: int) -> DataFrame:
    """Texts without the words of windows that a smaller ``doc_id`` holds as well."""

    def chosen(rows: pa.Table, words: Words) -> tuple[np.ndarray, np.ndarray]:
        starts, runs = words.windows(window)
        picked = np.zeros(len(words.hashes), dtype=bool)
        for a, b, places in zip(words.bounds[:-1], words.bounds[1:], rows["places"].to_pylist(), strict=True):
            picked[a : b - window + 1] = np.unpackbits(np.frombuffer(places, np.uint8), count=b - window + 1 - a)
        kept = picked[starts]
        return starts[kept], runs[kept]

    def ask(rows: pa.Table):
        words = text_words(rows["text"], lower=False)
        starts, runs = chosen(rows, words)
        ids = rows["doc_id"].cast(pa.int64()).fill_null(_NOBODY).to_numpy()
        owner = ids[np.searchsorted(words.bounds, starts, side="right") - 1]
        keys, where = distinct(runs)
        smallest = np.full(len(keys), _NOBODY)
        np.minimum.at(smallest, where, owner)
        return (words, starts, owner, where), keys, [smallest]

    def answer(rows: pa.Table, asked, keys, values, first) -> pa.Table:
        words, starts, owner, where = asked
        repeats = starts[(values[0][where] < owner) & (owner != _NOBODY)] if len(starts) else starts
        gone = _covered(repeats, window, len(words.hashes))
        removed, texts = [], []
        for text, a, b in zip(rows["text"].to_pylist(), words.bounds[:-1], words.bounds[1:], strict=True):
            removed.append(int(gone[a:b].sum()))
            texts.append(b" ".join(compress(text.encode().split(), ~gone[a:b])).decode())
        return pa.table(
            {"doc_id": rows["doc_id"], "n_words": rows["n_words"], "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(texts, pa.string())}
        )

    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return with_corpus_values(docs, ask, [np.minimum], answer, schema)


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Texts of ``docs(doc_id, text, ...)`` without passages that start in a document of smaller ``doc_id``.

    A word goes if any run of ``window`` words that covers it also stands in a document with a
    smaller ``doc_id``; runs are judged on the texts as given.  Returns ``doc_id, n_words,
    n_removed, kept_text``: the kept words joined by single spaces, where anything was
    looked up, else the text as it came.  Texts under ``window`` words, null texts (no words) and rows without a
    ``doc_id`` lose nothing; repeated rows with one ``doc_id`` don't remove each other's words.
    """
    session = docs.sparkSession
    path = new_run_dir(session, "repeated-passages")
    _probe_index(docs.select("doc_id", "text"), window).write.option("compression", "zstd").parquet(path)
    probed = session.read.parquet(path)
    extended = _extend_hits(probed.where("places is not null"), window)
    whole = probed.where("places is null").select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), F.col("text").alias("kept_text"))
    return whole.union(extended)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word count, words removed as repeats of 13 words or more, and SHA-256 of what is kept."""
    kept = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
