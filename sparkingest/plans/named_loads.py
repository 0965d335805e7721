"""Loads from addresses and files into the lasting table that a load entry names."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkingest.operators.csv_lines import matching_files
from sparkingest.operators.named_tables import NamedBatchTable, NamedTable
from sparkingest.operators.records import checked_records, with_data
from sparkingest.operators.sinks import BatchAppendTable
from sparkingest.plans.api_loads import QUARANTINE_SCHEMA, LoadRejected, LoadResult, load_api_records, quarantine_rows
from sparkingest.plans.csv_loads import load_csv_lines
from sparkingest.plans.inputs import load_entry, table_schema
from sparkingest.sources.files import numbered_lines, read_lines
from sparkingest.sources.rest import Transport, fetch_responses, followed_pages, page_address
from sparkingest.streaming.message_streams import run_to_end
from sparkingest.workspace import new_run_dir

PAGE_SCHEMA = T.StructType(
    [T.StructField("page", T.LongType()), T.StructField("url", T.StringType()), T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType())]
)


def named_target(spark: SparkSession, tables_dir: str, entry_name: str):
    """The entry, its table's schema and the table; fails early on an unknown entry, a missing setting or schema."""
    entry = load_entry(spark, tables_dir, entry_name)
    missing = [k for k in ("datasetid", "tableid", "tempLocationPath") if not entry.get(k)]
    if missing:
        raise LoadRejected(f"load entry {entry_name!r} lacks {', '.join(missing)}")
    schema = table_schema(spark, tables_dir, entry.get("tableid"))
    return entry, schema, NamedTable(spark, entry.get("datasetid"), entry.get("tableid"), schema.struct, entry.get("tempLocationPath"))


def fetch_users_to_table(
    spark: SparkSession, tables_dir: str, addresses: DataFrame, entry_name: str = "users_main", transport: Transport | None = None
) -> LoadResult:
    """Fetch every address of ``addresses(url)`` once and append the accepted records to the entry's table.

    Failed fetches, unusable bodies and rejected records are quarantined and don't stop the run.
    """
    _, schema, table = named_target(spark, tables_dir, entry_name)
    landed = new_run_dir(spark, "fetched")
    # Landed first, so that no address is fetched twice however often the responses are read.
    fetch_responses(addresses, strict=False, transport=transport).write.parquet(landed)
    responses = spark.read.parquet(landed).withColumn("response_id", F.xxhash64("url")).withColumn("fetched_at", F.current_timestamp())
    return load_api_records(spark, responses, schema, table)


def source_address(spark: SparkSession, tables_dir: str) -> str:
    """The address of the users API, from the entry ``sourceApi``."""
    url = load_entry(spark, tables_dir, "sourceApi").get("URL")
    if not url:
        raise LoadRejected("load entry 'sourceApi' names no URL")
    return url


def _fetched_listing(spark: SparkSession, url: str, transport: Transport | None) -> DataFrame:
    """All pages of a listing, from 1 to the one before the first without records; an error if one of them can't be had.

    Pages are fetched in parallel, in waves that double, and land in the shared folder.
    """
    folder, first, size = new_run_dir(spark, "listing"), 1, 8
    while True:
        pages = spark.range(first, first + size).select(F.col("id").alias("page"))
        address = F.udf(lambda page: page_address(url, page))("page").alias("url")
        fetch_responses(pages.select("page", address), strict=False, transport=transport, keep=["page"]).write.mode("append").parquet(folder)
        landed = spark.read.parquet(folder)
        wave = with_data(landed.where(F.col("page") >= first))
        end = wave.where(F.coalesce(F.size("data"), F.lit(-1)) <= 0).orderBy("page").select("page", "url", "status", "data").limit(1).collect()
        if end and (end[0].status != 200 or end[0].data is None):
            raise LoadRejected(f"fetch of {end[0].url} returned status {end[0].status} and no list of records")
        if end:
            return landed.where(F.col("page") < end[0].page)
        first, size = first + size, 2 * size


def refresh_users(spark: SparkSession, tables_dir: str, entry_name: str = "users_main", transport: Transport | None = None) -> LoadResult:
    """Fetch the whole users API and replace the entry's table with its accepted records.

    If any page can't be fetched, the run fails, naming its address and status, and the table stays as it was.
    """
    _, schema, table = named_target(spark, tables_dir, entry_name)
    pages = _fetched_listing(spark, source_address(spark, tables_dir), transport)
    responses = pages.withColumn("response_id", F.col("page")).withColumn("fetched_at", F.current_timestamp())
    return load_api_records(spark, responses, schema, table, mode="replace")


def follow_users(spark: SparkSession, tables_dir: str, entry_name: str = "users_main", transport: Transport | None = None) -> NamedBatchTable:
    """Append the records of all pages of the users API that the entry's table doesn't hold yet.

    A stream's checkpoint under the entry's staging path remembers the last page.  A run that was stopped is completed by
    the next one, which replaces what the unfinished batch had written.  The fetched pages stay in the staging path.
    """
    entry, schema, plain = named_target(spark, tables_dir, entry_name)
    table = NamedBatchTable(spark, entry.get("datasetid"), entry.get("tableid"), schema.struct, entry.get("tempLocationPath"))
    table.create_if_needed()
    pages = BatchAppendTable(spark, f"{plain.path}__pages", PAGE_SCHEMA)
    rejects = BatchAppendTable(spark, f"{plain.path}__rejects", QUARANTINE_SCHEMA)
    pages.create_if_needed()
    last = pages.read().agg(F.max("page")).first()[0] or 0

    def write(batch: DataFrame, batch_id: int) -> None:
        pages.write_batch(batch_id, batch)  # fetched once, read several times
        landed = spark.read.schema(PAGE_SCHEMA).parquet(f"{pages.path}/batch_id={batch_id}").withColumn("response_id", F.col("page"))
        checked = checked_records(landed, schema).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            table.write_batch(batch_id, checked.where("violation is null"))
            rejects.write_batch(batch_id, quarantine_rows(landed, checked))
        finally:
            checked.unpersist()

    spark.dataSource.register(followed_pages(transport))
    stream = spark.readStream.format("followed_pages").option("url", source_address(spark, tables_dir)).option("after_page", last).load()
    run_to_end(stream.writeStream.foreachBatch(write), f"{plain.path}__checkpoint")
    return table


def load_survey_files(spark: SparkSession, tables_dir: str, landing: str, entry_name: str = "survey_typed") -> LoadResult:
    """Load the files under ``landing`` that match the entry's glob into its table, quarantining lines that don't fit."""
    entry, schema, table = named_target(spark, tables_dir, entry_name)
    pattern = entry.get("sourcefilepath")
    if not pattern:
        raise LoadRejected(f"load entry {entry_name!r} names no files")
    lines = numbered_lines(read_lines(spark, f"{landing.rstrip('/')}/{pattern}"), landing)
    return load_csv_lines(spark, matching_files(lines, pattern), schema, table)
