"""Draw the documents that look most like a target collection, by importance resampling.

Runs of one to three words fall into hashed buckets.  A bucket's gain is the logarithm of how much
more often the target's texts use it than the corpus does, a document's weight is the sum of the gains of all
its runs, and random noise of Gumbel form turns the highest scores into a sample without replacement.

A task interns its texts' runs in a table, so each distinct run is hashed into its bucket once per batch.
Only the counts of the buckets, of which there is a fixed number, meet on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkingest.llm.phrase_table import PADDING, SHORT, PhraseTable, at, by_length
from sparkingest.llm.words import release_memory, text_slices
from sparkingest.workspace import new_run_dir

BUCKETS = 10_000
LONGEST_RUN = 3
#: Words whose runs share one table.
BLOCK_WORDS = 1 << 15
#: Documents that one task puts in order.
ROWS_PER_TASK = 2_000_000

# What each byte becomes: letters small, everything that parts words a space.
_SPACE = 32
_FOLD = np.full(256, _SPACE, dtype=np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _FOLD[_first : _last + 1] = np.arange(_first, _last + 1)
_FOLD[65:91] = np.arange(97, 123)

# CRC-32: the step for one byte, registers after up to SHORT zero bytes for each value of each of their bytes, and whole strings of zeros.
_CRC_STEP = np.array([crc32(bytes([b])) ^ crc32(b"\0") for b in range(256)], dtype=np.uint32)
_registers = [np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])]
for _ in range(SHORT):
    _registers.append((_registers[-1] >> np.uint32(8)) ^ _CRC_STEP[_registers[-1] & np.uint32(255)])
_AFTER_ZEROS = np.concatenate(_registers)
_CRC_OF_ZEROS = np.array([crc32(bytes(n)) for n in range(SHORT + 1)], dtype=np.uint32)


@dataclass
class RunBlock:
    """Runs of words: run i belongs to text ``text[i]``; ``bucket`` is that of each distinct run in ``table``.

    The first ``n_words`` runs are the single words.
    """

    n_words: int
    text: np.ndarray
    table: PhraseTable
    bucket: np.ndarray


def _folded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words, each followed by one space; where those spaces are; and each text's first word, then the number of all."""
    joined = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), *(pa.scalar(s, pa.large_string()) for s in ("", " ")))
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = _FOLD[np.frombuffer(joined.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]]
    inside = data != _SPACE
    behind = np.flatnonzero(~inside[1:] & inside[:-1]) + 1
    bounds = np.searchsorted(behind, offsets - offsets[0])
    inside[behind] = True
    words = np.concatenate([data[inside], np.zeros(PADDING, np.uint8)])
    return words, np.flatnonzero(words == _SPACE), bounds


def _after(register: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """CRC-32 registers after as many zero bytes."""
    place = n_bytes * 1024
    out = at(_AFTER_ZEROS, place + (register & 255))
    for i in (1, 2, 3):
        out ^= at(_AFTER_ZEROS, place + 256 * i + ((register >> np.uint32(8 * i)) & 255))
    return out


def run_crc32(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, first: np.ndarray, number: np.ndarray) -> np.ndarray:
    """The CRC-32 of runs of ``number`` words from word ``first``, put together from those of the words.

    CRCs are linear: a run's register is the last word's, plus what the words before leave after its zero bytes.
    """
    alone = np.zeros(len(starts), dtype=np.uint32)
    for length, which in by_length(lengths):
        where, register = starts[which], np.zeros(len(which), dtype=np.uint32)
        for k in range(length if length < SHORT else 0):
            register = (register >> np.uint32(8)) ^ at(_CRC_STEP, ((register ^ at(data, where + k)) & 255).astype(np.int64))
        alone[which] = register
    short = np.minimum(lengths, SHORT - 1)
    spaced = alone ^ _after(np.full(len(short), _CRC_STEP[_SPACE]), short)
    out = alone[first]
    for n in range(1, LONGEST_RUN):
        longer = np.flatnonzero(number > n)
        word = first[longer] + n
        out[longer] = _after(out[longer], short[word] + 1) ^ spaced[word]
    last = first + number - 1
    size = starts[last] + lengths[last] - starts[first]
    out ^= _CRC_OF_ZEROS[np.minimum(size, SHORT)]
    for i in np.flatnonzero(size >= SHORT):
        out[i] = crc32(data[starts[first[i]] : starts[first[i]] + size[i]])
    return out


def word_runs(texts: pa.Array) -> Iterator[RunBlock]:
    """All runs of one to three consecutive words of every text, in blocks of bounded size."""
    data, ends, bounds = _folded_words(texts)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    for a in range(0, len(ends), BLOCK_WORDS):
        b = min(a + BLOCK_WORDS, len(ends))
        room = bounds[text[a:b] + 1] - np.arange(a, b)
        runs = [np.flatnonzero(room >= n) for n in range(1, LONGEST_RUN + 1)]
        first, number = np.concatenate(runs), np.repeat(np.arange(1, LONGEST_RUN + 1), list(map(len, runs)))
        word_starts, word_ends = (x[a : b + LONGEST_RUN] - starts[a] for x in (starts, ends))
        part = np.concatenate([data[starts[a] : starts[a] + word_ends[-1]], np.zeros(PADDING, np.uint8)])
        table = PhraseTable(part, word_starts[first], word_ends[first + number - 1])
        crc = run_crc32(part, word_starts, word_ends - word_starts, first[table.first], number[table.first])
        yield RunBlock(b - a, text[a + first], table, crc.astype(np.int64) % BUCKETS)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``text`` values fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for rows in batches:
            for a, b in text_slices(rows["text"]):
                for block in word_runs(rows["text"].slice(a, b - a)):
                    total += np.bincount(block.bucket, block.table.counts(), minlength=BUCKETS).astype(np.int64)
        release_memory()
        full = np.flatnonzero(total)
        yield pa.record_batch([pa.array(full, pa.int32()), pa.array(total[full])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    by_task = texts.select("text").mapInArrow(count, "bucket int, n long")
    for row in by_task.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most BUCKETS rows
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = ((t + 1.0) * s_all / ((s + 1.0) * t_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs(doc_id, text, ...)``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            n_words, n_runs, weight = (np.zeros(rows.num_rows, dtype=np.int64) for _ in range(3))
            for a, b in text_slices(rows["text"]):
                for block in word_runs(rows["text"].slice(a, b - a)):
                    n_words[a:b] += np.bincount(block.text[: block.n_words], minlength=b - a)
                    n_runs[a:b] += np.bincount(block.text, minlength=b - a)
                    gain = block.table.to_ranges(gains[block.bucket])
                    weight[a:b] += np.bincount(block.text, gain, minlength=b - a).astype(np.int64)
            yield pa.record_batch([rows["doc_id"], *map(pa.array, (n_words, n_runs, weight))], ["doc_id", "n_words", "n_features", "weight"])
        release_memory()

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: int) -> F.Column:
    """Gumbel noise in thousandths, rounded down, from a document's id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents that have ``least_words`` words, likelier the more they look like ``target``.

    Both tables have a ``text``.  Returns ``doc_id, n_words, n_features, weight, score, rank`` of every row of
    ``docs``; ``rank`` counts the drawn ones from 1, highest score first and ties by smaller ``doc_id``, and is null for
    all others.  Null and empty texts have no features and weight 0.  Rows without a ``doc_id`` have no score and aren't
    drawn; repeated rows are drawn one by one.  An empty table gives an empty result.
    """
    session = docs.sparkSession
    folder = new_run_dir(session, "resampling")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = importance_weights(docs, gains).withColumn("score", F.col("weight") + _noise(seed))
    scored.write.parquet(f"{folder}/scored")
    scored = session.read.parquet(f"{folder}/scored")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    total = scored.where(eligible).count()

    # Ranges of the order are numbered separately, after the sizes of all ranges before them.
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), ceil(total / ROWS_PER_TASK))
    order = [F.desc("score"), F.asc("doc_id")]
    ordered = scored.where(eligible).repartitionByRange(tasks, *order).withColumn("part", F.spark_partition_id())
    ordered.write.parquet(f"{folder}/ordered")
    ordered = session.read.parquet(f"{folder}/ordered")
    sizes = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    before = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = ordered.join(F.broadcast(before), "part").withColumn("place", place)
    rank = F.when(F.col("place") <= percent * total // 100, F.col("place"))
    return ranked.select(*scored.columns, rank.alias("rank")).unionByName(
        scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))
    )


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's resemblance to the ``benchmark`` texts, and its rank among the twentieth that is drawn."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank", "n_words")
