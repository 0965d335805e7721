"""A three-word language model with deleted interpolation, fitted to and applied on a whole corpus.

The probability of a word after another mixes three estimates: how often the pair
occurs after the first word, how often the word occurs at all, and a uniform share for
unseen words.  This in turn is mixed with how often the word follows the two before it.
The mixture weights depend on how frequent the first word, or the two words before, are.  They are
learned by expectation-maximisation on held-out documents, whose own counts are
deleted from the estimates.

Words and pairs are counted first, triples after them, so that the memory and the disks
hold the questions and answers of one count at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.llm.corpus_lookup import from_planes, planes, with_corpus_values
from sparkingest.llm.words import distinct, mix, text_words
from sparkingest.workspace import new_run_dir

#: Stand-ins for the start and the end of a text.
START, END = np.uint64(1), np.uint64(2)
#: Stands for the triple that the first word of a text doesn't have.
NO_TRIPLE = np.uint64(3)
#: One bucket per power of two of the context's count; cells per power of two of an estimate.
BUCKETS, FINENESS, SPAN = 24, 4, 128
#: Spark's setting that removes a query's shuffle files when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(context.astype(np.float64) + 1)), BUCKETS - 1).astype(np.int64)


def _cells(pair: np.ndarray, word: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Numbers of (context bucket, pair estimate, word count) cells; 0 in either of the last two means unseen."""
    with np.errstate(divide="ignore", invalid="ignore"):
        share = np.where(pair > 0, 1 + np.minimum(np.round(-FINENESS * np.log2(pair / context)), SPAN - 2), 0)
        count = np.where(word > 0, 1 + np.minimum(np.round(FINENESS * np.log2(word)), SPAN - 2), 0)
    return (_bucket(context) * SPAN + share.astype(np.int64)) * SPAN + count.astype(np.int64)


def _mixture(bucket: np.ndarray, estimates: np.ndarray, events: np.ndarray, rounds: int) -> np.ndarray:
    """Weights of the columns of ``estimates`` per context bucket; contexts never seen give the first one no weight."""
    n = estimates.shape[1]
    weights = np.full((BUCKETS, n), 1 / n)
    for _ in range(rounds):
        parts = weights[bucket] * estimates
        parts *= (events / parts.sum(axis=1))[:, None]
        summed = np.stack([np.bincount(bucket, parts[:, k], BUCKETS) for k in range(n)], axis=1) + 1e-3
        weights = summed / summed.sum(axis=1, keepdims=True)
    weights[0, 1:] /= weights[0, 1:].sum()
    weights[0, 0] = 0
    return weights


def fit_weights(cells: np.ndarray, events: np.ndarray, n_tokens: int, n_words: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per context bucket, by expectation-maximisation.

    Buckets without held-out events keep the even start.
    """
    bucket, share, count = cells // SPAN**2, cells // SPAN % SPAN, cells % SPAN
    estimates = [
        np.where(share > 0, 2.0 ** (-(share - 1) / FINENESS), 0),
        np.where(count > 0, 2.0 ** ((count - 1) / FINENESS) / max(1, n_tokens), 0),
        np.full(len(cells), 1 / (n_words + 1)),
    ]
    return _mixture(bucket, np.stack(estimates, axis=1), events, rounds)


def _triple_cells(triple: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Numbers of (context bucket, triple estimate, estimate from the shorter context) cells; 0 in the second means unseen."""
    with np.errstate(divide="ignore", invalid="ignore"):
        share = np.where(triple > 0, 1 + np.minimum(np.round(-FINENESS * np.log2(triple / context)), SPAN - 2), 0)
    rest = np.minimum(np.round(-FINENESS * np.log2(shorter)), SPAN - 1)
    return (_bucket(context) * SPAN + share.astype(np.int64)) * SPAN + rest.astype(np.int64)


def fit_triple_weights(cells: np.ndarray, events: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights (triple, shorter context) per bucket of the two words before, like ``fit_weights``."""
    bucket, share, rest = cells // SPAN**2, cells // SPAN % SPAN, cells % SPAN
    estimates = [np.where(share > 0, 2.0 ** (-(share - 1) / FINENESS), 0), 2.0 ** (-rest / FINENESS)]
    return _mixture(bucket, np.stack(estimates, axis=1), events, rounds)


@dataclass
class _Tokens:
    """Hashes of all words and ends of a chunk's texts, and of the pairs they form with the word before.

    ``document`` numbers the text that each token is in; text d has the tokens from ``begins[d]`` to ``ends[d]``.
    """

    words: np.ndarray
    pairs: np.ndarray
    document: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def _follow(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Hashes of the tokens, each with what comes before it."""
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + mix(tokens))


def _tokens(rows: pa.Table) -> _Tokens:
    words = text_words(rows["text"])
    ends = words.bounds[1:] + np.arange(1, rows.num_rows + 1)
    begins = np.concatenate([[0], ends[:-1]])
    tokens = np.insert(words.hashes, words.bounds[1:], END)
    before = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    before[begins] = START
    return _Tokens(tokens, _follow(before, tokens), np.repeat(np.arange(rows.num_rows), ends - begins), begins, ends)


def _without_own(total: np.ndarray, items: np.ndarray, document: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Corpus counts of the items at ``at``, without those of the document itself."""
    marks = document[at] * np.int64(len(total)) + items[at]
    _, back, own = np.unique(marks, return_inverse=True, return_counts=True)
    return np.maximum(total[items[at]] - own[back], 0)


def _count_pairs(docs: DataFrame) -> DataFrame:
    """Corpus counts of each document's words and pairs; per chunk, a summary row for fitting.

    ``docs`` has ``doc_id, text, row, train, tune``: whether a text counts, and whether it is held out for the weights.
    """

    def ask(rows: pa.Table):
        tokens = _tokens(rows)
        keys, where = distinct(np.concatenate([np.array([START]), tokens.words, tokens.pairs]))
        word, pair = np.split(where[1:], 2)
        counted = rows["train"].to_numpy()[tokens.document]
        counts = sum(np.bincount(items[counted], minlength=len(keys)) for items in (word, pair))
        counts[where[0]] = rows["train"].to_numpy().sum()
        return (tokens.begins, tokens.ends, tokens.document, word, pair, where[0]), keys, [counts]

    def answer(rows: pa.Table, asked, keys, values, first) -> pa.Table:
        begins, ends, document, word, pair, start = asked
        packed, total = values[0], values[0].astype(np.int64)
        context = np.concatenate([[start], word[:-1]])
        context[begins] = start
        n = rows.num_rows
        out = {
            "summary": [False] * n + [True],
            "doc_id": rows["doc_id"].to_pylist() + [None],
            "row": rows["row"].to_pylist() + [None],
            "held_out": [not x for x in rows["train"].to_pylist()] + [None],
            "n_tokens": np.append(ends - begins, 0),
            "n_known": np.append(np.bincount(document, total[word] > 0, n), 0).astype(np.int64),
            "log_counts": np.append(np.bincount(document, np.log10(total[word] + 1.0), n), 0),
            "n_starts": np.full(n + 1, total[start]),
            "word_counts": [planes(packed[word[a:b]]) for a, b in zip(begins, ends, strict=True)] + [None],
            "pair_counts": [planes(packed[pair[a:b]]) for a, b in zip(begins, ends, strict=True)] + [None],
        }
        at = np.flatnonzero(rows["tune"].to_numpy()[document])
        words, pairs, contexts = (_without_own(total, items, document, at) for items in (word, pair, context))
        cells, events = np.unique(_cells(pairs, words, contexts), return_counts=True)
        edges = zip(np.searchsorted(at, begins), np.searchsorted(at, ends), strict=True)
        out["tuning_counts"] = [planes(np.concatenate([words[a:b], pairs[a:b]]).astype(np.uint64)) if b > a else None for a, b in edges] + [None]
        is_word = np.zeros(len(keys), dtype=bool)
        is_word[word] = True
        out["n_distinct"] = [0] * n + [int((is_word & first).sum())]
        out["cells"] = [None] * n + [cells.tolist()]
        out["events"] = [None] * n + [events.tolist()]
        kinds = {"summary": pa.bool_(), "held_out": pa.bool_(), "log_counts": pa.float64(), "word_counts": pa.binary(), "pair_counts": pa.binary(), "tuning_counts": pa.binary(), "cells": pa.list_(pa.int64()), "events": pa.list_(pa.int64())}
        return pa.table({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in out.items()})

    schema = (
        "summary boolean, doc_id long, row long, held_out boolean, n_tokens long, n_known long, log_counts double, n_starts long, "
        "word_counts binary, pair_counts binary, tuning_counts binary, n_distinct long, cells array<long>, events array<long>"
    )
    return with_corpus_values(docs, ask, [np.add], answer, schema)


def _count_triples(docs: DataFrame) -> DataFrame:
    """``doc_id, row, triple_counts, tuning_triples`` of ``docs`` as in ``_count_pairs``; equal rows once."""

    def ask(rows: pa.Table):
        tokens = _tokens(rows)
        triples = _follow(np.concatenate([[START], tokens.pairs[:-1]]).astype(np.uint64), tokens.words)
        triples[tokens.begins] = NO_TRIPLE
        keys, triple = distinct(triples)
        counts = np.bincount(triple[rows["train"].to_numpy()[tokens.document]], minlength=len(keys))
        return (tokens.begins, tokens.ends, tokens.document, triple), keys, [counts]

    def answer(rows: pa.Table, asked, keys, values, first) -> pa.Table:
        begins, ends, document, triple = asked
        at = np.flatnonzero(rows["tune"].to_numpy()[document])
        others = _without_own(values[0].astype(np.int64), triple, document, at).astype(np.uint64)
        edges = zip(np.searchsorted(at, begins), np.searchsorted(at, ends), strict=True)
        out = pa.table(
            {
                "doc_id": rows["doc_id"],
                "row": rows["row"],
                "triple_counts": pa.array([planes(values[0][triple[a:b]]) for a, b in zip(begins, ends, strict=True)], pa.binary()),
                "tuning_triples": pa.array([planes(others[a:b]) if b > a else None for a, b in edges], pa.binary()),
            }
        )
        # Equal rows are always in one chunk.
        once = {key: i for i, key in enumerate(zip(rows["doc_id"].to_pylist(), rows["row"].to_pylist(), strict=True))}
        return out.take(pa.array(list(once.values()), pa.int64()))

    return with_corpus_values(docs, ask, [np.add], answer, "doc_id long, row long, triple_counts binary, tuning_triples binary")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    """``rows``, written to ``path`` and read from there.

    Their shuffle files are removed at once.  Otherwise Spark keeps them until its driver happens to collect garbage,
    and the files of both counts would lie on the disks together.
    """
    conf = rows.sparkSession.conf
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        rows.write.option("compression", "zstd").parquet(path)
    finally:
        conf.unset(CLEANUP) if before is None else conf.set(CLEANUP, before)
    return rows.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, held_out: F.Column, tuning: F.Column) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text, ...)`` under a model of the corpus.

    Words are lower-cased (A-Z); each text closes with an end token.  Rows for which ``held_out``
    is true are scored but never counted; of the rest, those with ``tuning`` true fit the mixture
    weights.  Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training),
    ``train_tokens, base_score`` (add-one unigram model) and ``score``.  Null texts count as empty:
    one end token.  Null flags count as false, repeated rows as documents of their own; an empty table gives an
    empty result, and without training rows every token has the uniform share.
    """
    session = docs.sparkSession
    held = F.coalesce(held_out, F.lit(False))
    path = new_run_dir(session, "interpolated-model")
    marked = docs.select(F.col("doc_id").cast("long"), "text", (~held).alias("train"), (~held & F.coalesce(tuning, F.lit(False))).alias("tune"))
    # Ids may repeat; rows that are alike in all of this have the same counts.
    marked = marked.withColumn("row", F.xxhash64("doc_id", "text", "train", "tune"))
    gathered = _stored(_count_pairs(marked), f"{path}/pairs")
    triples = _stored(_count_triples(marked), f"{path}/triples")

    def with_triples(counts: DataFrame, column: str) -> DataFrame:
        """``counts`` with this column of the same row's triples."""
        other = triples.select(F.col("doc_id").alias("id"), F.col("row").alias("same"), column)
        return counts.join(other, (F.col("row") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("id"))).drop("id", "same", "row")

    sizes = gathered.agg(F.sum(F.when(~F.col("held_out"), F.col("n_tokens"))), F.sum("n_distinct")).first()
    n_tokens, n_words = sizes[0] or 0, sizes[1] or 0
    grid = gathered.where("summary").select(F.explode(F.arrays_zip("cells", "events")).alias("c"))
    # At most one row per cell of a fixed grid, whatever the corpus.
    grid = grid.groupBy("c.cells").agg(F.sum("c.events").alias("events")).toPandas()
    weights = fit_weights(grid["cells"].to_numpy(np.int64), grid["events"].to_numpy(np.float64), n_tokens, n_words)

    def after_one(word: np.ndarray, pair: np.ndarray, starts: int) -> np.ndarray:
        """Probability of each word of a text after the one before it."""
        context = np.concatenate([[starts], word[:-1]])
        share = weights[_bucket(context)]
        return share[:, 0] * pair / np.maximum(context, 1) + share[:, 1] * word / max(1, n_tokens) + share[:, 2] / (n_words + 1)

    def triple_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [np.empty(0, np.int64)]
            for starts, counts, triple in zip(*(rows[c].to_pylist() for c in ("n_starts", "tuning_counts", "tuning_triples")), strict=True):
                word, pair = np.split(from_planes(counts, np.uint64).astype(np.float64), 2)
                triple = from_planes(triple, np.uint64).astype(np.float64)
                found.append(_triple_cells(triple, np.concatenate([[0], pair[:-1]]), after_one(word, pair, starts - 1))[1:])
            cells, events = np.unique(np.concatenate(found), return_counts=True)
            yield pa.record_batch([pa.array(cells, pa.int64()), pa.array(events, pa.int64())], ["cells", "events"])

    tuned = gathered.where("tuning_counts is not null").select("doc_id", "row", "n_starts", "tuning_counts")
    grid = with_triples(tuned, "tuning_triples").mapInArrow(triple_cells, "cells long, events long").groupBy("cells").agg(F.sum("events").alias("events")).toPandas()
    triple_weights = fit_triple_weights(grid["cells"].to_numpy(np.int64), grid["events"].to_numpy(np.float64))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = []
            for starts, *counts in zip(*(rows[c].to_pylist() for c in ("n_starts", "word_counts", "pair_counts", "triple_counts")), strict=True):
                word, pair, triple = (from_planes(x, np.uint64).astype(np.float64) for x in counts)
                context = np.concatenate([[0], pair[:-1]])
                share = triple_weights[_bucket(context)]
                mixed = share[:, 0] * triple / np.maximum(context, 1) + share[:, 1] * after_one(word, pair, starts)
                found.append(float(np.log10(mixed).sum()))
            kept = rows.select(["doc_id", "held_out", "n_tokens", "n_known", "log_counts"])
            yield kept.append_column("score", pa.array(found, pa.float64()))

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"
    scored = gathered.where("not summary").select("doc_id", "held_out", "n_tokens", "n_known", "log_counts", "n_starts", "word_counts", "pair_counts", "row")
    return with_triples(scored, "triple_counts").mapInArrow(scores, schema).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(n_tokens + n_words + 1)))).alias("base_score"),
        "score",
    )


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; one in seven is held out, and of the rest one in eight fits the weights."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    code = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return score_texts(docs, code % 7 == 2, F.floor(code / 7) % 8 == 0)
