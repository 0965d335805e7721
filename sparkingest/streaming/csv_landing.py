"""Loading survey CSV files as they land in a folder, with Structured Streaming.

The file stream source lists the landing folder on every trigger and hands
each new file to exactly one micro-batch; its checkpoint remembers which
files were processed, so a restarted stream resumes with the files that
landed since.  A micro-batch holds whole files, in blocks, so lines get their
numbers there, which the load needs for the first line's byte-order mark and for
quarantine reports.  Batches are written with ``foreachBatch`` into
``batch_id=N`` folders, so a replayed batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.csv_lines import bind_raw, glob_regex
from sparkingest.operators.sinks import BatchAppendTable
from sparkingest.plans.csv_loads import LINE_QUARANTINE_SCHEMA, prepared_lines
from sparkingest.plans.inputs import spread
from sparkingest.sources.files import numbered_lines
from sparkingest.streaming.message_streams import run_to_end


def landing_stream(spark: SparkSession, root: str, pattern: str, max_files: int = 16) -> DataFrame:
    """The lines of new files under ``root`` whose relative path matches ``pattern``, as a stream."""
    return (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("maxFilesPerTrigger", max_files)
        .load(f"{root.rstrip('/')}/{pattern}")
        .select("value", "_metadata")
    )


def stream_csv_landing(
    spark: SparkSession,
    root: str,
    pattern: str,
    schema: TableSchema,
    table_path: str,
    checkpoint: str,
) -> BatchAppendTable:
    """Process the files that landed since the last run; bound lines go to the table, short ones to quarantine."""
    table = BatchAppendTable(spark, table_path, schema.struct)
    quarantine = BatchAppendTable(spark, table_path + "__rejects", LINE_QUARANTINE_SCHEMA)
    table.create_if_needed()
    regex = glob_regex(pattern)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = spread(numbered_lines(batch, root).where(F.col("file_name").rlike(regex)))
        bound = bind_raw(prepared_lines(lines), schema, keep=["file_name", "line_no", "line"]).persist()
        try:
            table.write_batch(batch_id, bound.where(F.col("violation").isNull()))
            quarantine.write_batch(batch_id, bound.where(F.col("violation").isNotNull()).withColumn("reason", F.col("violation")))
        finally:
            bound.unpersist()

    run_to_end(landing_stream(spark, root, pattern).writeStream.foreachBatch(write), checkpoint)
    return table
