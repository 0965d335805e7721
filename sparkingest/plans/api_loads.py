"""Loading REST user records into tables.

The load reads fetched API responses, explodes each usable body's ``data``
array, checks every record against the table's schema document and writes
accepted records to the entry's table.  Unusable responses and rejected
records go to a quarantine table beside it (``<table>__rejects``) with the
reason, so nothing is lost silently.  Four write policies are offered:

* append (``load_api_users``) -- the default load;
* strict (``load_api_users_strict``) -- all or nothing, raising on the first problem;
* replace (``load_api_users_replace``) -- full refresh from the latest fetch of each page;
* incremental (``incremental_api_load``) -- append only responses not loaded before.

``upsert_users`` keeps one current row per user id instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkingest.functions.json_values import get_field
from sparkingest.functions.schema_docs import TableSchema
from sparkingest.operators.conform import project_columns
from sparkingest.operators.records import accepted_records, checked_records, parse_envelopes
from sparkingest.operators.sinks import IncrementalTable, ParquetTable, latest_per_key
from sparkingest.plans.inputs import load_entry, read_spread, table_schema
from sparkingest.workspace import new_run_dir


class LoadRejected(RuntimeError):
    """An all-or-nothing load found bad input and wrote nothing."""


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)


@dataclass
class LoadResult:
    table: ParquetTable
    rows_loaded: int
    rows_rejected: int


def quarantine_rows(responses: DataFrame, checked: DataFrame) -> DataFrame:
    failed = responses.where(F.col("status") != 200).select(
        "response_id",
        "url",
        "status",
        F.lit(None).cast("int").alias("pos"),
        F.concat(F.lit("status:"), F.col("status").cast("string")).alias("reason"),
        F.lit(None).cast("string").alias("raw"),
    )
    rejected = checked.where(F.col("violation").isNotNull()).select(
        "response_id",
        "url",
        F.col("http_status").alias("status"),
        "pos",
        F.col("violation").alias("reason"),
        F.to_json("elem").alias("raw"),
    )
    return failed.unionByName(rejected)


def quarantine_table(spark: SparkSession, table: ParquetTable) -> ParquetTable:
    return ParquetTable(spark, table.path + "__rejects", QUARANTINE_SCHEMA)


def load_api_records(
    spark: SparkSession,
    responses: DataFrame,
    schema: TableSchema,
    table: ParquetTable,
    mode: str = "append",
) -> LoadResult:
    """Load the accepted records of ``responses`` into ``table``.

    ``responses`` has ``response_id, url, fetched_at, status, body``.
    ``mode`` is ``append``, ``strict`` (raise ``LoadRejected`` naming the
    first failed fetch or rejected record and write nothing) or ``replace``.  The table is created from
    the schema when missing.
    """
    # Checked once, then written to the table and to quarantine.
    checked = checked_records(responses, schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _write_checked(spark, responses, checked, schema, table, mode)
    finally:
        checked.unpersist()


def _write_checked(spark, responses, checked, schema, table, mode) -> LoadResult:
    if mode == "strict":
        first_failed = (
            responses.where(F.col("status") != 200).orderBy("response_id").select("url", "status").limit(1).collect()
        )
        if first_failed:
            r = first_failed[0]
            raise LoadRejected(f"fetch of {r.url} returned status {r.status}")
        first_bad = (
            checked.where(F.col("violation").isNotNull())
            .orderBy("response_id", "pos")
            .select("response_id", "url", "pos", "violation", F.to_json("elem").alias("raw"))
            .limit(1)
            .collect()
        )
        if first_bad:
            r = first_bad[0]
            raise LoadRejected(
                f"response {r.response_id} ({r.url}) record {r.pos} rejected: {r.violation}; record: {r.raw}"
            )
    accepted = checked.where(F.col("violation").isNull()).select(*schema.names)
    loaded = table.load(accepted, replace=mode == "replace")
    rejected = quarantine_table(spark, table).load(quarantine_rows(responses, checked))
    return LoadResult(table, loaded, rejected)


def entry_target(spark: SparkSession, tables_dir: str, entry_name: str, run_dir: str) -> tuple[TableSchema, str]:
    """Schema and table folder of a load entry; fails early on an unknown entry or schema."""
    entry = load_entry(spark, tables_dir, entry_name)
    table_id = entry.get("tableid")
    if not table_id:
        raise LoadRejected(f"load entry {entry_name!r} names no tableid")
    schema = table_schema(spark, tables_dir, table_id)
    return schema, f"{run_dir}/{entry.get('datasetid')}/{table_id}"


def entry_responses(spark: SparkSession, tables_dir: str, entry_name: str) -> DataFrame:
    return read_spread(spark, tables_dir, "api_responses").where(F.col("source_name") == entry_name)


def load_api_users(spark: SparkSession, tables_dir: str, entry_name: str = "users_main") -> DataFrame:
    """Append the entry's accepted user records to its freshly created table and return the table."""
    schema, path = entry_target(spark, tables_dir, entry_name, new_run_dir(spark, "load_api_users"))
    table = ParquetTable(spark, path, schema.struct)
    load_api_records(spark, entry_responses(spark, tables_dir, entry_name), schema, table)
    return table.read()


def load_api_users_strict(spark: SparkSession, tables_dir: str, entry_name: str = "users_main") -> DataFrame:
    """All-or-nothing load; returns the table after the attempt (empty when the load was refused)."""
    schema, path = entry_target(spark, tables_dir, entry_name, new_run_dir(spark, "load_api_users_strict"))
    table = ParquetTable(spark, path, schema.struct)
    table.create_if_needed()
    try:
        load_api_records(spark, entry_responses(spark, tables_dir, entry_name), schema, table, mode="strict")
    except LoadRejected:
        pass
    return table.read()


def latest_usable_fetches(responses: DataFrame) -> DataFrame:
    """Per url, the usable response with the latest ``fetched_at`` (ties: larger response_id)."""
    parsed = parse_envelopes(responses).where("usable")
    chosen = parsed.groupBy("url").agg(F.max(F.struct("fetched_at", "response_id")).alias("w")).select(
        F.col("w.response_id").alias("response_id")
    )
    return responses.join(chosen, "response_id", "left_semi")


def load_api_users_replace(
    spark: SparkSession, tables_dir: str, entry_name: str = "users_main", folder: str | None = None
) -> DataFrame:
    """Full refresh: replace the entry's table with the latest usable fetch of every page url.

    ``folder`` holds the tables of all entries; without it, the table is a new one.
    """
    schema, path = entry_target(spark, tables_dir, entry_name, folder or new_run_dir(spark, "load_api_users_replace"))
    table = ParquetTable(spark, path, schema.struct)
    chosen = latest_usable_fetches(entry_responses(spark, tables_dir, entry_name))
    load_api_records(spark, chosen, schema, table, mode="replace")
    return table.read()


def incremental_load_step(
    spark: SparkSession,
    responses: DataFrame,
    schema: TableSchema,
    table: IncrementalTable,
    record: bool = True,
) -> int:
    """Load usable responses not loaded before into ``table``; returns the load id used, 0 if none.

    With ``record=False`` the rows are written but the responses are not yet
    recorded, which is the state a stopped run leaves behind.
    """
    fresh = table.new_items(responses, "response_id")
    usable = parse_envelopes(fresh).where("usable").select("response_id")
    if not usable.take(1):
        return 0
    load_id = table.next_load_id()
    candidates = fresh.join(usable, "response_id", "left_semi")
    checked = checked_records(candidates, schema)
    table.write_rows(load_id, checked.where(F.col("violation").isNull()).select(*schema.names))
    if record:
        table.record_items(load_id, usable)
    return load_id


def incremental_api_load(spark: SparkSession, tables_dir: str, entry_name: str = "users_main") -> DataFrame:
    """Restartable loads: rows before 2026-04-01, then a run stopped before recording, its restart, and a rerun."""
    schema, path = entry_target(spark, tables_dir, entry_name, new_run_dir(spark, "incremental_api_load"))
    table = IncrementalTable(spark, path, schema.struct)
    responses = entry_responses(spark, tables_dir, entry_name)
    early = responses.where(F.col("fetched_at") < F.lit("2026-04-01 00:00:00").cast("timestamp"))
    incremental_load_step(spark, early, schema, table)
    incremental_load_step(spark, responses, schema, table, record=False)
    incremental_load_step(spark, responses, schema, table)
    incremental_load_step(spark, responses, schema, table)
    return table.read()


UPSERT_COLUMNS = ["id", "name", "email", "gender", "status", "last_response_id", "last_fetched_at"]


def upsert_schema(schema: TableSchema) -> T.StructType:
    return T.StructType(
        schema.struct.fields
        + [T.StructField("last_response_id", T.LongType()), T.StructField("last_fetched_at", T.TimestampType())]
    )


def versioned_records(responses: DataFrame, schema: TableSchema) -> DataFrame:
    """Accepted records with ``last_response_id``, ``last_fetched_at`` and ``pos``."""
    return (
        checked_records(responses, schema)
        .where(F.col("violation").isNull())
        .select(
            *schema.names,
            F.col("response_id").alias("last_response_id"),
            F.col("fetched_at").alias("last_fetched_at"),
            "pos",
        )
    )


def current_users(responses: DataFrame, schema: TableSchema) -> DataFrame:
    """One row per id: the version from the latest fetch (ties: larger response_id, later position)."""
    versions = versioned_records(responses, schema)
    return latest_per_key(["id"], ["last_fetched_at", "last_response_id", "pos"])(versions).drop("pos")


def upsert_users(table: ParquetTable, responses: DataFrame, schema: TableSchema) -> None:
    """Merge a batch of responses into a table keyed by id, keeping the latest version per id."""
    table.merge(current_users(responses, schema), latest_per_key(["id"], ["last_fetched_at", "last_response_id"]))


def upsert_users_from_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge both entries' records in two batches (before and from 2026-04-01), then the second again."""
    run = new_run_dir(spark, "upsert_users_from_api")
    schema = table_schema(spark, tables_dir, "USERS")
    table = ParquetTable(spark, f"{run}/USERS_CURRENT", upsert_schema(schema))
    responses = read_spread(spark, tables_dir, "api_responses")
    cut = F.lit("2026-04-01 00:00:00").cast("timestamp")
    later = responses.where(F.col("fetched_at") >= cut)
    for batch in (responses.where(F.col("fetched_at") < cut), later, later):
        upsert_users(table, batch, schema)
    return table.read()


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append batch users_main, then users_alt, then users_main again, to an empty USERS table."""
    run = new_run_dir(spark, "table_append")
    schema = table_schema(spark, tables_dir, "USERS")
    table = ParquetTable(spark, f"{run}/USERS", schema.struct)
    responses = read_spread(spark, tables_dir, "api_responses")
    for source in ("users_main", "users_alt", "users_main"):
        batch = checked_records(responses.where(F.col("source_name") == source), schema)
        table.append(batch.where(F.col("violation").isNull()).select(*schema.names))
    return table.read()


def table_truncate_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Load all accepted users into the table USERS in ``folder``, then replace them with the active ones."""
    schema = table_schema(spark, tables_dir, "USERS")
    table = ParquetTable(spark, f"{folder or new_run_dir(spark, 'table_truncate_load')}/USERS", schema.struct)
    users = accepted_records(read_spread(spark, tables_dir, "api_responses"), schema).select(*schema.names)
    table.append(users)
    table.replace(users.where(F.col("status") == "active"))
    return table.read()


def project_by_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records carrying extra keys in another column order, projected to USERS by name."""
    schema = table_schema(spark, tables_dir, "USERS")
    checked = checked_records(read_spread(spark, tables_dir, "api_responses"), schema).where(
        F.col("violation").isNull()
    )
    wide = checked.select(
        F.to_json(get_field(F.col("elem"), "profile")).alias("profile"),
        F.to_json(get_field(F.col("elem"), "created_at")).alias("created_at"),
        *reversed(schema.names),
    )
    return project_columns(wide, schema)
