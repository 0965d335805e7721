"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-pairs.

Logistic regression is fitted by FTRL-proximal updates: every coordinate has its own
learning rate, and L1 regularisation keeps weights at exactly zero until there is enough
evidence.  What remains is small enough to go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.llm.words import mix, text_slices, text_words

BITS = 20
#: A text counts as toxic from this score on.
TOXIC_FROM = 0.7


def _held_out() -> Column:
    """One document in three is never learned from, whatever its label, so that accuracy can be measured."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def training_labels(labels: DataFrame) -> DataFrame:
    """The rows of ``labels(doc_id, ...)`` that a model may learn from."""
    return labels.where(~_held_out())


def text_features(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and feature number of every word, pair of neighbours and pair with one word between."""
    words = text_words(texts, bare=True)
    document = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    owners, features = [document], [words.hashes]
    for gap in (1, 2):
        near = np.flatnonzero(document[:-gap] == document[gap:])
        owners.append(document[near])
        features.append(mix(words.hashes[near] * np.uint64(2 * gap + 1) + mix(words.hashes[near + gap])))
    return np.concatenate(owners), (np.concatenate(features) >> np.uint64(64 - BITS)).astype(np.int64)


def fit_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 10.0, l2: float = 0.0, epochs: int = 8
) -> tuple[np.ndarray, float]:
    """Weights of all features and the bias, from each text's distinct features and its 0/1 label."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
    bias = bias_n = 0.0

    def weight(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for features, label in zip(rows, labels, strict=True):
            w = weight(features)
            error = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - label
            grown = n[features] + error * error
            z[features] += error - (np.sqrt(grown) - np.sqrt(n[features])) / alpha * w
            n[features] = grown
            bias_n += error * error
            bias -= alpha * error / (beta + np.sqrt(bias_n))
    return weight(slice(None)), bias


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 12_000) -> tuple[np.ndarray, np.ndarray, float]:
    """Features with a weight, their weights and the bias, learned from ``labels(doc_id, toxic)``.

    ``max_rows`` bounds the labelled documents that are used; they are taken in the order of a
    hash of ``doc_id``.  Rows with a null id or label are left out.  Without usable rows there
    are no weights.
    """
    sample = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_slices(batch["text"]):
                rows = batch.slice(start, stop - start)
                owner, found = text_features(rows["text"])
                marks = np.unique(owner << BITS | found)
                cuts = np.searchsorted(marks >> BITS, np.arange(1, rows.num_rows))
                packed = [x.astype("<u4").tobytes() for x in np.split(marks & ((1 << BITS) - 1), cuts)]
                yield pa.record_batch({"doc_id": rows["doc_id"], "toxic": rows["toxic"], "features": pa.array(packed, pa.binary())})

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("order", "ascending"), ("doc_id", "ascending")])
        weights, bias = fit_ftrl([np.frombuffer(x, "<u4") for x in rows["features"].to_pylist()], rows["toxic"].to_numpy())
        used = np.flatnonzero(weights)
        return pa.table({"features": [used.tolist()], "weights": [weights[used].tolist()], "bias": [float(bias)]})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    known = texts.select("doc_id", "toxic", "text").mapInArrow(features, "doc_id long, toxic double, features binary")
    known = known.dropDuplicates(["doc_id"]).withColumns({"order": F.xxhash64("doc_id", F.lit(7)), "model": F.lit("one")})
    model = known.groupBy("model").applyInArrow(fit, "features array<long>, weights array<double>, bias double").first()
    if model is None:
        return np.empty(0, np.int64), np.empty(0), 0.0
    return np.array(model.features, np.int64), np.array(model.weights), model.bias


def with_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of each whole ``text``.

    Each feature counts once per text.  Null and empty texts get the score of the bias alone.  A
    column that is already named ``toxicity`` is replaced; all others stay as they are.
    """
    used, weights, bias = model

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        table = np.zeros(1 << BITS, dtype=np.float32)
        table[used] = weights
        out = [np.empty(0)]
        for start, stop in text_slices(texts):
            owner, found = text_features(texts.slice(start, stop - start))
            there = np.flatnonzero(table[found])
            marks = np.unique(owner[there] << BITS | found[there])
            total = np.bincount(marks >> BITS, table[marks & ((1 << BITS) - 1)], stop - start) + bias
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        return pa.array(np.concatenate(out))

    return docs.withColumn("toxicity", toxicity("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; one in three is held out from the labels that the model learns from."""
    docs, labels = (spark.read.parquet(f"{tables_dir}/{t}.parquet") for t in ("documents", "labels"))
    scored = with_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, training_labels(labels)))
    score = F.col("toxicity")
    return scored.select("doc_id", _held_out().alias("held_out"), score.alias("score"), (score >= TOXIC_FROM).cast("int").alias("predicted"))
