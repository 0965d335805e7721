"""Batch analyses of the delivered message stream.

Messages arrive at least once: a message id can be delivered again later,
and some rows are exact copies.  Analyses that count *messages* first reduce
deliveries to the earliest one per message id (a hash aggregation with
map-side pre-aggregation); analyses of *deliveries* use every row.

User 4242 holds about a tenth of all messages, so nothing here partitions by
user id alone: counts are partial aggregations, sessions order half-hourly counts,
and as-of lookups go through ``prefix_max`` over (user, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkingest.functions.json_values import get_field, integral_check, json_kind, variant_number, variant_string
from sparkingest.functions.time_buckets import MICROS_PER_DAY, MICROS_PER_HOUR, floor_to, seconds_between, utc_date
from sparkingest.operators.messages import (
    apply_hook,
    earliest_delivery,
    event_type,
    increment_k_hook,
    payload_id,
    unwrap,
)
from sparkingest.operators.ordered import prefix_max, sessions
from sparkingest.plans.api_loads import versioned_records
from sparkingest.plans.inputs import read_spread, table_schema
from sparkingest.workspace import new_run_dir

SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_spread(spark, tables_dir, "messages")


def message_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery classified as envelope or bare payload, with the payload's JSON kind."""
    return unwrap(_messages(spark, tables_dir)).select(
        "message_id", "received_at", "delivery_attempt", "is_envelope", "payload_kind", "error"
    )


def message_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parseable message with its payload passed through the add-one-to-k hook."""
    out = apply_hook(unwrap(_messages(spark, tables_dir)).where(F.col("error").isNull()), increment_k_hook)
    new_payload = F.col("new_payload")
    k_out = F.when(json_kind(new_payload) == "object", integral_check(get_field(new_payload, "k"))[1])
    attr_type = F.when(
        json_kind(F.col("out_doc")) == "object",
        variant_string(F.try_variant_get(F.col("out_doc"), "$.attributes.type", "variant")),
    )
    return out.select("message_id", "received_at", k_out.alias("k_out"), attr_type.alias("attr_type"), "message_out")


def message_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries received more than one hour after publish, one row per (message_id, received_at)."""
    delay = seconds_between(F.col("received_at"), F.col("publish_time"))
    late = _messages(spark, tables_dir).where(
        (F.unix_micros("received_at") - F.unix_micros("publish_time")) > F.lit(MICROS_PER_HOUR)
    )
    return (
        late.groupBy("message_id", "received_at")
        .agg(
            F.min(F.struct("delivery_attempt", "subscription", "publish_time")).alias("r"),
        )
        .select(
            "message_id",
            "received_at",
            "r.delivery_attempt",
            "r.subscription",
            "r.publish_time",
            seconds_between(F.col("received_at"), F.col("r.publish_time")).alias("delay_seconds"),
        )
    )


def first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest delivery of each message id, unwrapped."""
    first = earliest_delivery(_messages(spark, tables_dir).drop("ordering_key"))
    return unwrap(first)


def user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest delivery of each message whose payload is an object with an integral id."""
    msgs = first_deliveries(spark, tables_dir)
    return msgs.withColumn("id", payload_id(F.col("payload"))).where(F.col("id").isNotNull())


def message_amount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publish day and event: count, sum, mean, min and max of numeric amounts."""
    msgs = first_deliveries(spark, tables_dir)
    obj = json_kind(F.col("payload")) == "object"
    ev = F.when(obj, variant_string(get_field(F.col("payload"), "event")))
    amount = F.when(obj, variant_number(get_field(F.col("payload"), "amount")))
    return (
        msgs.select(utc_date(F.col("publish_time")).alias("publish_date"), ev.alias("event"), amount.alias("amount"))
        .where(F.col("event").isNotNull() & F.col("amount").isNotNull())
        .groupBy("publish_date", "event")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("sum_amount"),
            F.avg("amount").alias("avg_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def delivery_latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile of delivery delay per subscription."""
    delay = seconds_between(F.col("received_at"), F.col("publish_time"))
    return (
        _messages(spark, tables_dir)
        .groupBy("subscription")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(delay, [0.5, 0.95, 0.99], 1000).alias("q"))
        .select("subscription", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payload user ids per publish day.

    The count is exact: a two-level aggregation (distinct (day, id) pairs,
    then a count per day) pre-aggregates on the map side like a sketch would,
    and stays exact for small days where a sketch would not.
    """
    msgs = unwrap(_messages(spark, tables_dir).select("publish_time", "message"))
    pairs = msgs.select(utc_date(F.col("publish_time")).alias("publish_date"), payload_id(F.col("payload")).alias("id"))
    return (
        pairs.where(F.col("id").isNotNull())
        .groupBy("publish_date", "id")
        .agg(F.count(F.lit(1)).alias("_"))
        .groupBy("publish_date")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def _messages_per_user(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    per_user = user_messages(spark, tables_dir).groupBy("id").agg(F.count(F.lit(1)).alias("n_messages"))
    total = per_user.agg(F.sum("n_messages").alias("n_total")).withColumn("__one", F.lit(1))
    return per_user, total


def heavy_hitter_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least 1% of all distinct messages, with their message counts.

    Counts are exact per-user aggregates (pre-aggregated on the map side), so
    they meet any approximation bound; the total is a one-row aggregate.
    """
    per_user, total = _messages_per_user(spark, tables_dir)
    return (
        per_user.withColumn("__one", F.lit(1))
        .join(F.broadcast(total), "__one")
        .where(F.col("n_messages") >= F.lit(0.01) * F.col("n_total"))
        .select("id", F.col("n_messages").alias("est_messages"))
    )


def top_users_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users with the most distinct messages (ties: smaller id), with their share."""
    per_user, total = _messages_per_user(spark, tables_dir)
    top = per_user.orderBy(F.col("n_messages").desc(), F.col("id").asc()).limit(10)
    # The window ranks only the ten rows kept by the top-k step.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("n_messages").desc(), F.col("id").asc())))
    return (
        ranked.withColumn("__one", F.lit(1))
        .join(F.broadcast(total), "__one")
        .select(F.col("rank").cast("int"), "id", "n_messages", (F.col("n_messages") / F.col("n_total")).alias("share"))
    )


def message_sliding_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per event type in one-hour windows sliding every fifteen minutes."""
    msgs = first_deliveries(spark, tables_dir).where(F.col("error").isNull())
    typed = msgs.select(
        "message_id", "publish_time", event_type(F.col("doc"), F.col("is_envelope"), F.col("payload")).alias("event_type")
    )
    return (
        typed.groupBy(F.window("publish_time", "60 minutes", "15 minutes").alias("w"), "event_type")
        .agg(F.count(F.lit(1)).alias("n_messages"))
        .select(F.col("w.start").alias("window_start"), "event_type", "n_messages")
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, runs of messages no more than thirty minutes apart by publish time."""
    found = sessions(user_messages(spark, tables_dir), "id", "publish_time", SESSION_GAP_MICROS)
    return found.withColumnRenamed("n_events", "n_messages")


def status_asof_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each user message, the user's status in the latest API fetch at or before publish time.

    Messages and API record versions are merged into one ordered stream per
    user; the as-of record is the running maximum of version structs, which
    ``prefix_max`` computes per (user, day) with a carry across days.
    """
    schema = table_schema(spark, tables_dir, "USERS")
    versions = versioned_records(read_spread(spark, tables_dir, "api_responses"), schema).select(
        "id",
        F.col("last_fetched_at").alias("t"),
        F.lit(0).alias("side"),
        F.lit(None).cast("string").alias("message_id"),
        F.struct(
            F.col("last_fetched_at").alias("fetched_at"),
            F.col("last_response_id").alias("response_id"),
            F.col("pos"),
            F.col("status"),
        ).alias("version"),
    )
    msgs = user_messages(spark, tables_dir).select(
        "id",
        F.col("publish_time").alias("t"),
        F.lit(1).alias("side"),
        "message_id",
        F.lit(None).cast(versions.schema["version"].dataType).alias("version"),
    )
    # Landed, so that the JSON texts are parsed once, though both sides of the join below read the rows.
    landed = new_run_dir(spark, "status_asof_message")
    versions.unionByName(msgs).write.parquet(landed)
    merged = spark.read.parquet(landed)
    day = floor_to(F.col("t"), MICROS_PER_DAY)
    order = [F.col("t"), F.col("side"), F.col("version")]
    asof = prefix_max(merged, ["id"], day, order, F.col("version"), "asof")
    return asof.where(F.col("side") == 1).select(
        "message_id",
        "id",
        F.col("t").alias("publish_time"),
        F.col("asof.status").alias("api_status"),
        F.col("asof.fetched_at").alias("asof_fetched_at"),
    )


def archive_messages_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all messages into one folder per publish day, rerun March 2026, and count per day."""
    path = new_run_dir(spark, "archive_messages_by_day")
    messages = _messages(spark, tables_dir)
    archive_messages(messages, path)
    march = messages.where(
        (F.col("publish_time") >= F.lit("2026-03-01 00:00:00").cast("timestamp"))
        & (F.col("publish_time") < F.lit("2026-04-01 00:00:00").cast("timestamp"))
    )
    archive_messages(march, path)
    back = spark.read.parquet(path)
    return back.groupBy("publish_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("message_id").alias("n_messages")
    )


def archive_messages(messages: DataFrame, path: str) -> None:
    """Write messages unchanged under ``publish_date=YYYY-MM-DD`` folders.

    Dynamic partition overwrite replaces exactly the days present in this
    batch and leaves every other day untouched, so reruns never duplicate.
    Rows are range-partitioned by (day, message id), so each task writes few
    day folders and a very busy day is still split over several tasks.
    """
    dated = messages.withColumn("publish_date", utc_date(F.col("publish_time")))
    (
        dated.repartitionByRange("publish_date", "message_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("publish_date")
        .parquet(path)
    )
