"""Records of large CSV files whose quoted fields may hold line breaks.

Whether a line break ends a record depends on all quotes before it.  So the first pass counts the quotes of each
block of a file, which tells every block whether it begins inside a quoted field.  The second pass puts the lines
of each block together where they lie.  Only records that a border between blocks tears apart are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkingest.functions.csv_fields import quote_count, split_standard, standard_is_wellformed, strip_cr
from sparkingest.functions.json_values import evaluate_once
from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.conform import cast_columns
from sparkingest.operators.sinks import ParquetTable
from sparkingest.sources.files import block_rows, read_lines

REJECTS = T.StructType([T.StructField(n, T.StringType()) for n in ("file_name", "record", "reason")])


class _BlockRecords:
    """Puts lines together to records, block after block.

    ``whole`` are records that lie in one block, ``torn`` the pieces of others: (block's first row, opens here, closes here, text).
    """

    def __init__(self) -> None:
        self.block, self.inside, self.opened, self.lines = -1, 0, True, []
        self.whole: list[tuple[int, pa.Array | list[str]]] = []
        self.torn: list[tuple[int, bool, bool, str]] = []

    def end_block(self) -> None:
        if self.lines:
            self.torn.append((self.block, self.opened, False, "\n".join(self.lines)))
        self.lines = []

    def add(self, block: int, inside: int, lines: pa.Array) -> None:
        """Add lines of the block with the first row ``block``, which begins inside a quoted field if ``inside``."""
        if block != self.block:
            self.end_block()
            self.block, self.inside, self.opened = block, inside, not inside
        quotes = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False).astype(np.int64)
        after = (self.inside + np.cumsum(quotes)) % 2
        ends = np.flatnonzero(after == 0)
        self.inside = int(after[-1])
        if not len(ends):
            self.lines += lines.to_pylist()
            return
        first = "\n".join(self.lines + lines[: ends[0] + 1].to_pylist())
        if self.opened:
            self.whole.append((block, [first]))
        else:
            self.torn.append((block, False, True, first))
        starts, ends = ends[:-1] + 1, ends[1:]
        single = starts == ends
        self.whole.append((block, lines.take(pa.array(ends[single]))))
        self.whole.append((block, ["\n".join(lines[a : b + 1].to_pylist()) for a, b in zip(starts[~single], ends[~single], strict=True)]))
        last = int(ends[-1]) if len(ends) else len(after) - 1 - int(np.argmax(after[::-1] == 0))
        self.lines, self.opened = lines[last + 1 :].to_pylist(), True


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, record, closed`` of every CSV record of the files at ``path``.

    ``closed`` is false for a last record whose quote never ends.  The rows don't depend on how the files are divided.
    """
    rows = block_rows(read_lines(spark, path))
    blocks = rows.groupBy("file_path", "block").agg(F.min("row").alias("first"), F.sum(quote_count(F.col("line"))).alias("quotes"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    inside = (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).cast("int").alias("inside")
    blocks = blocks.select("file_path", "block", "first", inside)
    # One small row per block of a file; broadcasting it keeps the lines in their order.
    lines = rows.join(F.broadcast(blocks), ["file_path", "block"]).select("file_path", "block", "first", "inside", "line")

    def assemble(torn: bool):
        def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks, places = _BlockRecords(), {}

            def found() -> pa.RecordBatch:
                if torn:
                    rows = [(*places[b], o, c, text) for b, o, c, text in blocks.torn]
                else:
                    rows = [(*places[b], True, True, text) for b, texts in blocks.whole for text in (texts.to_pylist() if isinstance(texts, pa.Array) else texts)]
                blocks.whole, blocks.torn = [], []
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                kinds = [pa.string(), pa.int64(), pa.bool_(), pa.bool_(), pa.string()]
                return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["file_path", "block", "opens", "closes", "record"])

            for batch in batches:
                first = batch["first"].to_numpy()
                cuts = [0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), len(first)]
                for a, b in zip(cuts, cuts[1:], strict=False):
                    if b > a:
                        places[int(first[a])] = batch["file_path"][a].as_py(), batch["block"][a].as_py()
                        blocks.add(int(first[a]), batch["inside"][a].as_py(), batch["line"].slice(a, b - a))
                yield found()
            blocks.end_block()
            yield found()

        return lines.mapInArrow(records, "file_path string, block long, opens boolean, closes boolean, record string")

    order = Window.partitionBy("file_path").orderBy("block", F.desc("closes"))  # at most two pieces per block
    pieces = assemble(torn=True).withColumn("number", F.sum(F.col("opens").cast("int")).over(order))
    parts = F.array_sort(F.collect_list(F.struct("block", F.col("opens").alias("last"), "record")))
    joined = pieces.groupBy("file_path", "number").agg(parts.alias("parts"), F.max("closes").alias("closed"))
    joined = joined.select("file_path", F.array_join(F.col("parts.record"), "\n").alias("record"), "closed")
    whole = assemble(torn=False).select("file_path", "record", F.col("closes").alias("closed"))
    return whole.unionByName(joined).withColumnRenamed("file_path", "file_name")


def load_csv_records(spark: SparkSession, path: str, schema: TableSchema, table: ParquetTable, rejects: ParquetTable) -> None:
    """Append the records of CSV files without header to ``table``; quoted fields may hold anything.

    Nothing between two commas is a null, ``""`` an empty text.  Records that aren't well-formed, have another number of fields
    than ``schema``, or a value that doesn't fit its type go to ``rejects`` with their text and the reason.
    """
    records = evaluate_once(csv_records(spark, path), strip_cr(F.col("record")), "line")
    formed = F.col("closed") & standard_is_wellformed(F.col("line"))
    fields = evaluate_once(records, F.when(formed, split_standard(F.col("line"))), "fields")
    right = F.size("fields") == len(schema.names)
    reason = F.when(F.col("fields").isNull(), F.lit("malformed")).when(~right, F.lit("fields"))
    texts = [F.when(right, F.try_element_at("fields", F.lit(i + 1))).alias(n) for i, n in enumerate(schema.names)]
    named = fields.select(F.struct("file_name", "record", reason.alias("reason")).alias("__from"), *texts)
    bound = cast_columns(named, schema)
    reason = F.coalesce(F.col("__from.reason"), F.concat(F.lit("type:"), "violation"))
    rejected = F.when(reason.isNotNull(), F.struct("__from.file_name", "__from.record", reason.alias("reason")))
    # Both tables are written from one pass over the files.  The checked records wait on disk, so they take no memory.
    checked = bound.withColumn("__rejected", rejected).drop("__from", "violation").persist(StorageLevel.DISK_ONLY)
    try:
        table.append(checked.where(F.col("__rejected").isNull()))
        rejects.append(checked.where(F.col("__rejected").isNotNull()).select("__rejected.*"))
    finally:
        checked.unpersist()
