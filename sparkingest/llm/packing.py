"""Pack tokenised documents into as few fixed-length training sequences as possible.

The plan is made on counts of pieces per length, of which there are never more than the
sequence length, so it costs the same for any corpus:

1. Lengths that fill a good part of a sequence are put into groups of equal numbers of pieces, and
   each group is rounded up to its largest length.
2. With so few sizes, full configurations (which sizes share a sequence) are found one
   after another by dynamic programming, each used as often as pieces allow.
3. The groups' actual lengths take the places, which frees what rounding had added.
4. Short pieces fill the gaps, longest first, each where it leaves the least room.

Pieces then find their places by their number among those of equal length.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkingest.llm.words import release_memory
from sparkingest.workspace import new_run_dir

#: The split pattern that belongs to the rank file.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of white space in a row that the faster encoder is trusted with.
LONG_BLANK = 100_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def _encoder(vocabulary: str, ranks: bytes):
    """Text to token ids.

    The slower tokenizer gets texts with a special token's string, which it knows, and with white space so long that the faster one
    gives up on it.
    """
    import json
    from base64 import b64decode

    import tiktoken
    from tokenizers import Tokenizer

    fast = tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks={b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}, special_tokens={}
    )
    special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
    slow: list[Tokenizer] = []

    def encode(text: str) -> np.ndarray:
        blank = len(text) > LONG_BLANK and any(m.end() - m.start() > LONG_BLANK for m in re.finditer(r"\s+", text))
        if blank or any(s in text for s in special):
            if not slow:
                slow.append(Tokenizer.from_str(vocabulary))
            return np.array(slow[0].encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(fast.encode_ordinary(text), dtype="<u4")

    return encode


def tokenised_pieces(docs: DataFrame, tokenizer_dir: str, size: int, end_id: int = 0) -> DataFrame:
    """Each text's ids and a closing ``end_id``, cut into pieces of ``size`` ids of which the first may be shorter.

    ``part`` and ``nth`` number the pieces of equal length within each task.
    """
    folder = Path(tokenizer_dir)
    vocabulary, ranks = (folder / "byte_bpe_50k.json").read_text(), (folder / "byte_bpe_50k.tiktoken").read_bytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = _encoder(vocabulary, ranks), TaskContext.get().partitionId(), np.zeros(size + 1, dtype=np.int64)
        for rows in batches:
            out: list[tuple] = []
            for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), np.array([end_id], "<u4"))
                cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    out.append((doc_id, k, a, b - a, crc32(ids[a:b].tobytes()), part, int(seen[b - a])))
                    seen[b - a] += 1
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"]
            columns = zip(*out, strict=True) if out else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        release_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, PIECES)


def _configuration(sizes: np.ndarray, left: np.ndarray, size: int) -> list[int]:
    """Groups whose rounded sizes share a sequence: the largest that is left, and what fills the rest best."""
    first = int(np.flatnonzero(left)[0])
    room = size - int(sizes[first])
    reach = np.full(room + 1, -1)  # the last group used on the way to each total
    reach[0] = len(sizes)
    came = np.zeros(room + 1, dtype=np.int64)
    for g in np.flatnonzero(left):
        s = int(sizes[g])
        for _ in range(min(int(left[g]) - (g == first), room // s)):
            new = np.flatnonzero((reach[: room + 1 - s] >= 0) & (reach[s:] < 0)) + s
            if not len(new):
                break
            reach[new], came[new] = g, new - s
        if reach[room] >= 0:
            break
    total, chosen = int(np.flatnonzero(reach >= 0)[-1]), [first]
    while total:
        chosen.append(int(reach[total]))
        total = int(came[total])
    return chosen


def plan_sequences(counts: np.ndarray, size: int, groups: int = 1024) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length up to ``size``.

    Returns rows of (length, first piece, number of pieces, first sequence, offset): consecutive
    pieces of one length go to the same offset of consecutive sequences.
    """
    counts = counts.copy()
    taken = np.zeros(size + 1, dtype=np.int64)
    places: list[tuple[int, int, int, int, int]] = []
    runs: list[list[tuple[int, int, int]]] = [[] for _ in range(size + 1)]  # by room: (first sequence, number, used)
    n_sequences = 0

    def put(length: int, number: int, sequence: int, offset: int) -> None:
        places.append((length, int(taken[length]), number, sequence, offset))
        taken[length] += number
        counts[length] -= number

    large = np.arange(size, size // 8, -1)
    large = large[counts[large] > 0]
    ranks = np.cumsum(counts[large])
    of = (ranks - 1) * groups // max(1, int(ranks[-1])) if len(large) else ranks
    members = [large[of == g] for g in np.unique(of)]
    sizes = np.array([m[0] for m in members], dtype=np.int64)
    left = np.array([counts[m].sum() for m in members], dtype=np.int64)
    while left.any():
        chosen = _configuration(sizes, left, size)
        used = np.bincount(chosen, minlength=len(sizes))
        times = int((left[used > 0] // used[used > 0]).min())
        left -= used * times
        while times:
            lengths, need = [], np.zeros(size + 1, dtype=np.int64)
            for g in chosen:
                length = next(int(x) for x in members[g] if counts[x] > need[x])
                need[length] += 1
                lengths.append(length)
            number = int(min(times, min(counts[x] // need[x] for x in lengths)))
            offset = 0
            for length in lengths:
                put(length, number, n_sequences, offset)
                offset += length
            runs[size - offset].append((n_sequences, number, offset))
            n_sequences += number
            times -= number
    for length in range(size // 8, 0, -1):
        while counts[length]:
            room = next((r for r in range(length, size + 1) if runs[r]), None)
            if room is None:
                number = -(-int(counts[length]) // (size // length))
                runs[size].append((n_sequences, number, 0))
                n_sequences += number
                continue
            first, number, offset = runs[room].pop()
            filled = min(number, int(counts[length]))
            put(length, filled, first, offset)
            runs[room - length].append((first, filled, offset + length))
            if number > filled:
                runs[room].append((first + filled, number - filled, offset))
    return np.array(sorted(places), dtype=np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_dir: str, size: int = 2048) -> DataFrame:
    """Place every token of ``docs(doc_id, text, ...)`` in training sequences of at most ``size`` tokens.

    ``tokenizer_dir`` holds a byte-level BPE vocabulary as ``byte_bpe_50k.json`` and as ranks.  Returns one
    row per piece: ``doc_id, piece, start`` (ids before it in its document), ``length, ids_crc32,
    sequence_id, offset``.  Null and empty texts are one closing token; repeated rows are packed as
    often as they occur; rows without a ``doc_id`` keep a null one; an empty table gives an empty result.
    """
    session = docs.sparkSession
    path = new_run_dir(session, "packing")
    tokenised_pieces(docs, tokenizer_dir, size).write.parquet(path)
    pieces = session.read.parquet(path)
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most ``size`` rows
        counts[row.length] = row.n
    plan = plan_sequences(counts, size)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.int64(1) << 50
        keys = plan[:, 0] * top + plan[:, 1]
        for rows in batches:
            rank = rows["nth"].to_numpy()
            row = plan[np.searchsorted(keys, rows["length"].to_numpy() * top + rank, side="right") - 1]
            rows = rows.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            rows = rows.append_column("sequence_id", pa.array(row[:, 3] + rank - row[:, 1]))
            yield rows.append_column("offset", pa.array(row[:, 4]))

    numbered = pieces.join(before, ["length", "part"]).withColumn("nth", F.col("nth") + F.col("before"))
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "nth").mapInArrow(placed, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, by the tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])
