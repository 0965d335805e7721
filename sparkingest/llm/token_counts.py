"""Count the tokens of texts with finite-state machines compiled from a byte-level BPE tokenizer.

Two deterministic transducers do the work, and both only add up what their transitions emit:

* The *splitter* reads characters by class and marks where the pieces begin that are tokenised on their own.  It
  has ten states, so a chunk of text is a map from the state before it to the state behind it.  The maps of all
  chunks are made side by side and composed by a parallel prefix scan, which tells every chunk its true first state.
* The *merger* reads a piece's bytes.  Each transition states how many tokens the encoding of what was read gains
  (a merge makes that negative).  Its states are the ways in which the last bytes can still become part of a longer
  token; they are made when a text first needs them, since there are far too many to list.

Texts with a special token's string are parted there, and the special token counts as one.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.llm.phrase_table import PADDING, SHORT, PhraseTable
from sparkingest.llm.words import release_memory, text_slices

CHUNK = 256
#: The merger starts afresh beyond this many states or pieces that it remembers, to bound its memory.
MOST_STATES, MOST_PIECES = 200_000, 1_000_000
#: The rank of a merge that doesn't happen.
NEVER = 1 << 62

# Character classes. Letters that can end a contraction ('s, 't, 'm, 'd, 're, 've, 'll) have their own.
LETTER, DIGIT, MARK, SPACE, BLANK, QUOTE, S, R, V, L, E, END = range(12)
CONTRACTION_LETTERS = {"s": S, "t": S, "m": S, "d": S, "r": R, "v": V, "l": L, "e": E}
# States: what the current piece is so far. FRESH: no piece is open. QUOTE_R, _V, _L: a contraction may be under way.
FRESH, LETTERS, DIGITS, MARKS, AFTER_SPACE, AFTER_BLANK, AFTER_QUOTE, QUOTE_R, QUOTE_V, QUOTE_L = range(10)
HERE, BEFORE = 1, 2  # emitted: a piece begins at this character, at the one before it


def _transition(state: int, kind: int) -> tuple[int, int]:
    """The next state and what is emitted when the splitter reads a character of class ``kind``."""
    if state in (QUOTE_R, QUOTE_V, QUOTE_L):
        if kind == (L if state == QUOTE_L else E):
            return FRESH, 0
        after, emitted = _transition(LETTERS, kind)
        return after, emitted | BEFORE
    if kind == END:
        return FRESH, 0
    if kind in (SPACE, BLANK):
        return (AFTER_SPACE if kind == SPACE else AFTER_BLANK), (0 if state in (AFTER_SPACE, AFTER_BLANK) else HERE)
    if state == AFTER_QUOTE and kind in (S, R, V, L):
        return {S: FRESH, R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind], 0
    run = {DIGIT: DIGITS, MARK: MARKS, QUOTE: MARKS}.get(kind, LETTERS)
    if state == AFTER_SPACE:  # the last space belongs to what follows
        return run, BEFORE
    if state == run or (state == AFTER_QUOTE and run == MARKS):
        return run, 0
    return (AFTER_QUOTE if kind == QUOTE else run), (HERE | BEFORE if state == AFTER_BLANK else HERE)


_TABLE = [[_transition(state, kind) for kind in range(12)] for state in range(10)]
_NEXT = np.array([[after for after, _ in row] for row in _TABLE], dtype=np.int64).ravel()
_EMITTED = np.array([[emitted for _, emitted in row] for row in _TABLE], dtype=np.uint8).ravel()


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each of the characters, given their classes."""
    n = len(kinds)
    columns = np.full(-(-n // CHUNK) * CHUNK, END, dtype=np.int64)
    columns[:n] = kinds
    columns = np.ascontiguousarray(columns.reshape(-1, CHUNK).T)
    maps = np.tile(np.arange(10), (columns.shape[1], 1))  # row: chunk, column: state before it, value: state behind it
    for kind in columns:
        maps = _NEXT.take(maps * 12 + kind[:, None])
    reach = 1
    while reach < len(maps):  # afterwards each map covers all chunks up to its own
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]])
    emitted = np.empty(columns.shape, dtype=np.uint8)
    for i, kind in enumerate(columns):
        step = state * 12 + kind
        emitted[i], state = _EMITTED.take(step), _NEXT.take(step)
    emitted = emitted.T.ravel()[:n]
    starts = (emitted & HERE) != 0
    starts[:-1] |= (emitted[1:] & BEFORE) != 0
    return starts


class Merger:
    """A transducer over bytes whose emissions add up to the number of tokens of a piece.

    Two neighbouring tokens are right unless some merge joins symbols across their border.  That happens if one symbol at the
    end of the left token and one at the start of the right token have a merge that comes before both are merged within
    their tokens.  An encoding is right if all its neighbours are.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in merges}
        self.joins: dict[bytes, list[int]] = {}
        self.soonest: dict[tuple[bytes, bytes], int] = {}  # the first merge of a with anything that starts like this
        for rank, (a, b) in enumerate(merges):
            self.joins.setdefault(a, []).append(rank)
            for i in range(len(b)):
                self.soonest.setdefault((a, b[: i + 1]), rank)
        self.heads, self.tails = {b"": ()}, {b"": ()}
        for byte in range(256):
            self._add(bytes([byte]))
        for a, b in merges:
            # a token whose halves are torn apart by an earlier merge never comes up, but may be part of the edges of others
            self._add(a + b)
        whole = {a + b for a, b in merges if self._first_across(self._tail(a), self.heads[b]) == self.rank[a, b]}
        self.tokens = whole | {bytes([byte]) for byte in range(256)}
        self.beginnings = {t[:i] for t in self.tokens for i in range(len(t))}
        self._start()

    def _add(self, token: bytes) -> None:
        """List the symbols at the start of ``token`` while it is merged, each with the rank of the merge that ends it."""
        inner = self.halves.get(token)
        ends = NEVER if inner is None else self.rank[inner]
        first = () if inner is None else (*self.heads[inner[0]][:-1], (inner[0], ends))
        self.heads[token] = (*first, (token, NEVER))

    def _tail(self, token: bytes) -> tuple[tuple[bytes, int], ...]:
        """The symbols at the end of ``token`` that can be joined to something behind, each with the last such merge in time."""
        if token not in self.tails:
            symbols, ends, part = [], NEVER, token
            while part:
                joins = self.joins.get(part, [])
                in_time = bisect_left(joins, ends)
                if in_time:
                    symbols.append((part, joins[in_time - 1]))
                halves = self.halves.get(part, (b"", b""))
                ends, part = self.rank.get(halves, NEVER), halves[1]
            self.tails[token] = tuple(symbols)
        return self.tails[token]

    def _first_across(self, tail: tuple[tuple[bytes, int], ...], head: tuple[tuple[bytes, int], ...]) -> int:
        """The rank of the first merge across the border; ``NEVER`` if there is none."""
        ranks = ((self.rank.get((a, b), NEVER), a_last, b_ends) for a, a_last in tail for b, b_ends in head)
        # equal merges happen from left to right, so the border's comes before the one that ends b
        return min((r for r, a_last, b_ends in ranks if r <= a_last and r <= b_ends), default=NEVER)

    def _open(self, tail: tuple[tuple[bytes, int], ...], begun: bytes) -> tuple[tuple[bytes, int], ...]:
        """What of ``tail`` can still be joined to a token that starts with ``begun``; mostly nothing, so that few states differ."""
        return tuple(
            (a, last)
            for a, last in tail
            if self.soonest.get((a, begun), NEVER) <= last or any(self.rank.get((a, begun[:i]), NEVER) <= last for i in range(1, len(begun)))
        )

    def _start(self) -> None:
        self.known: dict[tuple, int] = {}
        self.ways: list[tuple] = []
        self.steps: list[dict[int, tuple[int, int]]] = []
        self.apart: dict[tuple, bool] = {}
        self.counts: dict[bytes, int] = {}
        self._state(((b"", (), 0),))

    def _state(self, ways: tuple) -> int:
        if ways not in self.known:
            self.known[ways] = len(self.ways)
            self.ways.append(ways)
            self.steps.append({})
        return self.known[ways]

    def _stay_apart(self, tail: tuple, token: bytes) -> bool:
        if not tail:
            return True
        if (tail, token) not in self.apart:
            self.apart[tail, token] = self._first_across(tail, self.heads[token]) == NEVER
        return self.apart[tail, token]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Make the transition for ``byte``.

        A way (begun, tail, n) is: after n tokens, counted from the encoding of all that was read, the last of which ends in ``tail``,
        the bytes ``begun`` start another token.  Exactly one way completes what was read to the encoding that BPE gives.
        """
        last = bytes([byte])
        grown = [(begun + last, tail, n) for begun, tail, n in self.ways[state]]
        token, total = next((t, n + 1) for t, tail, n in grown if t in self.tokens and self._stay_apart(tail, t))
        ways = [(t, tail and self._open(tail, t), n - total) for t, tail, n in grown if t in self.beginnings]
        self.steps[state][byte] = self._state((*ways, (b"", self._tail(token), 0))), total
        return self.steps[state][byte]

    def count(self, piece: bytes) -> int:
        """The number of tokens of ``piece``."""
        if piece in self.counts:
            return self.counts[piece]
        if len(self.ways) > MOST_STATES or len(self.counts) > MOST_PIECES:
            self._start()
        state = total = 0
        for byte in piece:
            known = self.steps[state].get(byte)
            state, emitted = known or self._step(state, byte)
            total += emitted
        if len(piece) < SHORT:
            self.counts[piece] = total
        return total


def _byte_of_char() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def _merger(vocabulary: str) -> Merger:
    """The merger of a tokenizer file's text; a Python worker keeps it for later tasks."""
    of = _byte_of_char()
    merges = json.loads(vocabulary)["model"]["merges"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in merges)
    return Merger([(bytes(of[c] for c in a), bytes(of[c] for c in b)) for a, b in pairs])


@lru_cache(maxsize=4)
def character_classes(vocabulary: str) -> np.ndarray:
    """The class of every code point, asked of the tokenizer itself, whose Unicode version may differ from Python's."""
    from tokenizers import Tokenizer

    split = Tokenizer.from_str(vocabulary).pre_tokenizer.pre_tokenize_str

    def joins(neighbour: str, codes: np.ndarray) -> np.ndarray:
        """Which of the characters stay in one piece with ``neighbour`` before them."""
        starts = [start for _, (start, _) in split(neighbour + neighbour.join(map(chr, codes.tolist())))]
        joined = np.ones(2 * len(codes), dtype=bool)
        joined[starts] = False
        return joined[1::2]

    kinds = np.full(0x110000, BLANK, dtype=np.uint8)
    rest = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    for neighbour, kind in (("!", MARK), ("a", LETTER), ("1", DIGIT)):
        joined = joins(neighbour, rest)
        kinds[rest[joined]] = kind
        rest = rest[~joined]
    kinds[ord(" ")], kinds[ord("'")] = SPACE, QUOTE
    for letter, kind in CONTRACTION_LETTERS.items():
        kinds[ord(letter)] = kind
    return kinds


def _code_points(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The code points of the UTF-8 characters at ``starts``."""
    codes = data[starts].astype(np.int64)
    long = np.flatnonzero(codes >= 0xC0)
    lead, where = codes[long], starts[long]
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    value = lead & (0x7F >> size)
    for k in (1, 2, 3):
        value = np.where(size > k, value << 6 | data[where + k] & 0x3F, value)
    codes[long] = value
    return codes


def count_each(texts: pa.Array, merger: Merger, kinds: np.ndarray, special: list[str]) -> np.ndarray:
    """The number of tokens of each text; a null has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    strings = "|".join(re.escape(s) for s in sorted(special, key=len, reverse=True))
    parts = pc.split_pattern_regex(texts, strings) if special else pc.split_pattern_regex(texts, "$^a")
    n_parts = pc.list_value_length(parts).to_numpy()
    closed = pc.binary_join_element_wise(parts.flatten(), *(pa.scalar(s, pa.large_string()) for s in ("", "\n")))
    offsets = np.frombuffer(closed.buffers()[1], dtype=np.int64)[: len(closed) + 1]
    data = np.frombuffer(closed.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]]
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    data = np.concatenate([data, np.zeros(PADDING, np.uint8)])
    kind = kinds[_code_points(data, chars)]
    kind[np.searchsorted(chars, offsets[1:] - 1)] = END
    cuts = np.flatnonzero(piece_starts(kind) | (kind == END))
    pieces = np.flatnonzero(kind[cuts] != END)
    starts, ends = chars[cuts[pieces]], chars[cuts[pieces + 1]]
    table = PhraseTable(data, starts, ends)
    tokens = table.to_ranges(table.values(merger.count))
    text = np.repeat(np.arange(len(texts)), n_parts)[np.searchsorted(offsets, starts, side="right") - 1]
    return np.bincount(text, tokens, minlength=len(texts)).astype(np.int64) + n_parts - 1


def _check(vocabulary: dict) -> list[str]:
    """The strings of the added tokens; an error if the file describes a tokenizer that isn't compiled rightly here."""
    model, split = vocabulary["model"], vocabulary["pre_tokenizer"]
    plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    by_bytes = split["type"] == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
    added = vocabulary["added_tokens"]
    whole = not any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))
    if not (model["type"] == "BPE" and plain and by_bytes and whole and vocabulary["normalizer"] is None):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    return [t["content"] for t in added]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs(doc_id, text, ...)``, as the tokenizer in ``tokenizer_file`` has them.

    The file describes a byte-level BPE tokenizer.  Texts are counted without tokens added around them; a null or empty
    text has none.  Repeated rows are counted each, rows without a ``doc_id`` keep a null one, and an empty table gives
    an empty result.
    """
    vocabulary = Path(tokenizer_file).read_text()
    special, kinds = _check(json.loads(vocabulary)), character_classes(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = _merger(vocabulary)
        for rows in batches:
            texts = rows["text"]
            counts = [count_each(texts.slice(a, b - a), merger, kinds, special) for a, b in text_slices(texts)]
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = pa.array(np.concatenate([np.empty(0, np.int64), *counts]))
            yield pa.record_batch([rows["doc_id"], n_bytes, n_tokens], ["doc_id", "n_bytes", "n_tokens"])
        release_memory()

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of all ``documents``, and which exceed 1024 tokens, by the tokenizer in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)
