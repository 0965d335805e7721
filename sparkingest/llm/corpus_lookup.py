"""Look up corpus-wide values (counts, smallest ids) for the n-grams of every document.

Rows per n-gram would make the shuffle many times larger than the corpus, so
documents are dealt into chunks, and each chunk asks once for each of its distinct
keys.  Questions travel as packed arrays, are merged by key range, and the answers
go back to the chunks that asked.  A key costs at most one entry per chunk, however
many documents hold it, so frequent n-grams make no task larger than others.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkingest.llm.words import release_memory

#: Text of one chunk, and text whose keys meet in one merge task.
CHUNK_BYTES, BUCKET_BYTES = 7 << 20, 10 << 20

Ask = Callable[[pa.Table], tuple[object, np.ndarray, list[np.ndarray]]]
Answer = Callable[[pa.Table, object, np.ndarray, list[np.ndarray], np.ndarray], pa.Table]


def planes(values: np.ndarray) -> bytes:
    """Integers as all their lowest bytes, then all the next ones; alike bytes side by side compress well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(raw: bytes, kind: np.dtype | str) -> np.ndarray:
    """The integers that ``planes`` packed."""
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def _pack(keys: np.ndarray, width: int) -> bytes:
    """Ascending keys: whole ones by their gaps, shortened ones by their low bytes."""
    if width == 8:
        return planes(np.diff(keys, prepend=np.uint64(0)))
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpack(raw: bytes, width: int) -> np.ndarray:
    if width == 8:
        return np.cumsum(from_planes(raw, np.uint64), dtype=np.uint64)
    keys = np.zeros((len(raw) // width, 8), dtype=np.uint8)
    keys[:, :width] = np.frombuffer(raw, dtype=np.uint8).reshape(-1, width)
    return keys.view(np.uint64).ravel()


def with_corpus_values(
    docs: DataFrame, ask: Ask, reducers: list[np.ufunc], answer: Answer, schema: str, key_bytes: int = 8
) -> DataFrame:
    """Apply ``answer`` to each chunk of ``docs(doc_id, text, ...)`` with its keys' corpus-wide values.

    ``ask(rows)`` returns anything ``answer`` can use again, the chunk's sorted distinct
    64-bit keys, and arrays of one non-negative integer per key, which ``reducers`` merge
    over all chunks.  ``answer(rows, asked, keys, merged, first)`` gets the merged arrays
    in the order of ``keys``; ``first`` is true for one chunk per key, among those whose first
    value isn't zero, so that distinct keys can be counted.  ``key_bytes`` under 8 keeps that many low bytes besides the key's range, for
    keys that may be mistaken for one another now and then.
    """
    session = docs.sparkSession
    least = int(session.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks, n_buckets = max(least, ceil(size / CHUNK_BYTES)), max(least, ceil(size / BUCKET_BYTES))
    # A chunk's own counts fit 32 bits; those of the whole corpus may not.
    kinds = [np.dtype(np.int64 if f in (np.minimum, np.maximum) else np.uint32) for f in reducers]
    totals = [np.dtype(np.int64 if f in (np.minimum, np.maximum) else np.uint64) for f in reducers]
    names = [f"v{i}" for i in range(len(reducers))]

    def questions(rows: pa.Table) -> pa.Table:
        _, keys, values = ask(rows)
        edges = np.array([-(-(b << 64) // n_buckets) for b in range(1, n_buckets)], dtype=np.uint64)
        cuts = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        full = np.flatnonzero(np.diff(cuts))
        data = {"bucket": pa.array(full, pa.int32()), "chunk": pa.array([rows["chunk"][0].as_py()] * len(full), pa.int32())}
        data["keys"] = pa.array([_pack(keys[cuts[b] : cuts[b + 1]], key_bytes) for b in full], pa.binary())
        for name, kind, value in zip(names, kinds, values, strict=True):
            value = value.astype(kind)
            data[name] = pa.array([planes(value[cuts[b] : cuts[b + 1]]) for b in full], pa.binary())
        release_memory()
        return pa.table(data)

    def merged(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("chunk")
        blocks = rows["keys"].to_pylist()
        ends = np.cumsum([len(b) // key_bytes for b in blocks])
        keys = np.concatenate([_unpack(b, key_bytes) for b in blocks])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff(np.append(heads, len(keys)))
        data = {"chunk": rows["chunk"], "bucket": rows["bucket"]}
        first = np.zeros(len(keys), dtype=bool)
        for i, (name, kind, whole, reducer) in enumerate(zip(names, kinds, totals, reducers, strict=True)):
            value = np.concatenate([from_planes(x, kind) for x in rows[name].to_pylist()])[order]
            if i == 0:
                there = np.flatnonzero(value)
                group = np.repeat(np.arange(len(heads)), lengths)[there]
                first[order[there[np.flatnonzero(np.diff(group, prepend=-1))]]] = True
            total = np.empty(len(keys), dtype=whole)
            total[order] = np.repeat(reducer.reduceat(value, heads, dtype=whole), lengths)
            data[name] = pa.array([planes(x) for x in np.split(total, ends[:-1])], pa.binary())
        data["first"] = pa.array([np.packbits(x).tobytes() for x in np.split(first, ends[:-1])], pa.binary())
        release_memory()
        return pa.table(data)

    def answers(rows: pa.Table, replies: pa.Table) -> pa.Table:
        asked, keys, _ = ask(rows)
        replies = replies.sort_by("bucket")
        values = [
            np.concatenate([np.empty(0, k), *(from_planes(x, k) for x in replies[n].to_pylist())])
            for n, k in zip(names, totals, strict=True)
        ]
        sizes = [len(x) // totals[0].itemsize for x in replies[names[0]].to_pylist()]
        bits = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(replies["first"].to_pylist(), sizes, strict=True)]
        result = answer(rows, asked, keys, values, np.concatenate([np.empty(0, np.uint8), *bits]).astype(bool))
        release_memory()
        return result

    chunk = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(n_chunks)).cast("int")
    chunks = docs.withColumn("chunk", chunk).repartition(n_chunks, "chunk")
    packed = ", ".join(f"{n} binary" for n in names)
    asked = chunks.groupBy("chunk").applyInArrow(questions, f"bucket int, chunk int, keys binary, {packed}")
    replies = asked.groupBy("bucket").applyInArrow(merged, f"chunk int, bucket int, {packed}, first binary")
    return chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(answers, schema)
