"""Every version of each user with the time in which it held, for reports about past dates.

Batches of fetched responses are appended to a table of observations and nothing is rewritten.  The versions follow from
all observations together, so the order of batches doesn't matter, and neither does loading one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkingest.functions.schema_docs import TableSchema
from sparkingest.functions.time_buckets import MICROS_PER_DAY, floor_to
from sparkingest.operators.ordered import prefix_max
from sparkingest.operators.sinks import ParquetTable, latest_per_key
from sparkingest.plans.api_loads import upsert_schema, versioned_records
from sparkingest.plans.inputs import read_spread, table_schema
from sparkingest.workspace import new_run_dir

VALUES = ("name", "email", "gender", "status")


def observed_users(spark: SparkSession, path: str, schema: TableSchema) -> ParquetTable:
    """The table of observations: accepted records with the response, its time and the position they came from."""
    return ParquetTable(spark, path, T.StructType([*upsert_schema(schema).fields, T.StructField("pos", T.IntegerType())]))


def user_versions(observed: DataFrame) -> DataFrame:
    """Versions of every user: ``id, valid_from, valid_to`` and the values that held from the first time to before the second.

    Of records fetched at the same time, that of the larger response and then the later position counts.  A record like the one
    before it continues its version.  Both neighbours in time are found per user and day, so a user whom
    every page holds doesn't end up in one task.  Records without a time are left out.
    """
    at = F.col("last_fetched_at")
    single = latest_per_key(["id", "last_fetched_at"], ["last_response_id", "pos"])(observed.where(at.isNotNull()))
    values = F.struct(*VALUES)
    known = prefix_max(single, ["id"], floor_to(at, MICROS_PER_DAY), [at], F.struct(at.alias("at"), values.alias("values")), "before", include_current=False)
    begun = known.where(F.col("before").isNull() | (F.col("before.values") != values)).select("id", at.alias("valid_from"), *VALUES)
    back = -F.unix_micros("valid_from")  # the next version is the one before, seen backwards
    ended = prefix_max(begun, ["id"], F.floor(back / MICROS_PER_DAY), [back], back, "after", include_current=False)
    return ended.select("id", "valid_from", F.timestamp_micros(-F.col("after")).alias("valid_to"), *VALUES)


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions of all users after three batches: the responses since April 2026, all earlier ones, and the first batch again."""
    schema = table_schema(spark, tables_dir, "USERS")
    table = observed_users(spark, new_run_dir(spark, "user_history") + "/USERS_OBSERVED", schema)
    responses = read_spread(spark, tables_dir, "api_responses")
    late = F.coalesce(F.col("fetched_at") >= F.lit("2026-04-01 00:00:00").cast("timestamp"), F.lit(False))
    for batch in (responses.where(late), responses.where(~late), responses.where(late)):
        table.append(versioned_records(batch, schema))
    return user_versions(table.read())
