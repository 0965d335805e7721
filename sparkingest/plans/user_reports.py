"""Reports that follow users and load rounds over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkingest.functions.time_buckets import utc_date, utc_month
from sparkingest.operators.csv_lines import bind_standard, matching_files
from sparkingest.operators.joins import join_groups
from sparkingest.operators.messages import unwrap
from sparkingest.operators.records import check_elements, checked_violations
from sparkingest.plans.api_loads import versioned_records
from sparkingest.plans.api_reports import user_status_history
from sparkingest.plans.csv_loads import prepared_lines
from sparkingest.plans.inputs import load_entry, read_spread, read_table, table_schema
from sparkingest.streaming.message_streams import delivery_summary, user_event_rows


def api_missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of pages that a fetch round of the users API should have got but didn't.

    A round expects the pages up to the total that its latest good answer states.  Each gap lies between two
    neighbouring fetched pages, so only those are compared; a round that never states a total gives one row of nulls.
    """
    keys = ["source_name", "round_id"]
    requests = read_table(spark, tables_dir, "api_requests")
    good = F.col("status") == 200
    stated = F.when(good & F.col("total_pages").isNotNull(), F.struct("requested_at", "request_id", "total_pages"))
    rounds = requests.groupBy(*keys).agg(F.max(stated)["total_pages"].alias("total"))
    edges = rounds.where("total is not null").select(*keys, "total", F.explode(F.array(F.lit(0).cast("long"), F.col("total") + 1)).alias("page"))
    fetched = join_groups(requests.where(good).select(*keys, "page"), rounds, keys).where("page between 1 and total")
    places = fetched.select(*keys, "total", "page").union(edges).distinct()
    # A window holds one round: as many rows as the listing has pages.
    before = F.lag("page").over(Window.partitionBy(*keys).orderBy("page"))
    gaps = places.withColumn("before", before).where(F.col("page") - F.col("before") > 1)
    runs = gaps.select(*keys, (F.col("before") + 1).alias("first_page"), (F.col("page") - 1).alias("last_page"), (F.col("page") - F.col("before") - 1).alias("n_pages"))
    nothing = [F.lit(None).cast("long").alias(c) for c in ("first_page", "last_page", "n_pages")]
    return runs.union(rounds.where("total is null").select(*keys, *nothing))


def api_user_churn_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose status turned inactive, per month of the fetch that shows it."""
    turned = user_status_history(spark, tables_dir).where("new_status = 'inactive'")
    month = utc_month(F.col("changed_at")).alias("month")
    return turned.select(month, "id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("n_users"))


def user_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users by the month of their first event, and how many of them are active in each later month."""
    events = user_event_rows(read_spread(spark, tables_dir, "messages"), table_schema(spark, tables_dir, "USER_EVENTS"))
    active = events.where("reason is null").select("id", utc_month(F.col("publish_time")).alias("active_month")).distinct()
    # A user has as many rows here as months.
    first = F.min("active_month").over(Window.partitionBy("id")).alias("cohort_month")
    counts = active.select("id", "active_month", first).groupBy("cohort_month", "active_month").agg(F.count(F.lit(1)).alias("n_users"))
    sizes = counts.where("cohort_month = active_month").select("cohort_month", F.col("n_users").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "active_month", "n_users", "cohort_size", (F.col("n_users") / F.col("cohort_size")).alias("retention")
    )


def message_payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the share of user-event payloads that break the declared schema, by field and reason."""
    schema = table_schema(spark, tables_dir, "USER_EVENTS")
    deliveries = read_spread(spark, tables_dir, "messages").unionByName(read_spread(spark, tables_dir, "partner_messages"))
    first = delivery_summary(deliveries)
    unwrapped = unwrap(first).select(utc_date(F.col("publish_time")).alias("publish_date"), "payload", "payload_kind", "error")
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(F.coalesce("payload_kind", F.lit("")) != "object", F.lit("not_object"))
    checked = check_elements(unwrapped.withColumn("whole", reason), "payload", schema)
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.col("whole").alias("reason")))
    broken = checked.select("publish_date", F.when(F.col("whole").isNotNull(), whole).otherwise(checked_violations(schema)).alias("broken"))
    # Counted per day, field and reason in one pass; the row without a reason counts the day's messages.
    every = F.concat(F.array(F.lit(None).cast("struct<field:string,reason:string>")), "broken")
    counts = broken.select("publish_date", F.explode(every).alias("b")).groupBy("publish_date", "b.field", "b.reason").agg(F.count(F.lit(1)).alias("n_broken"))
    counts = counts.checkpoint()
    days = counts.where("reason is null").select("publish_date", F.col("n_broken").alias("n_payloads"))
    return join_groups(counts.where("reason is not null"), days, ["publish_date"]).select(
        "publish_date", "field", "reason", "n_broken", "n_payloads", (F.col("n_broken") / F.col("n_payloads")).alias("share")
    )


def survey_current_values(spark: SparkSession, tables_dir: str, entry_names: tuple[str, ...] = ("survey_annual", "survey_quarterly")) -> DataFrame:
    """The current value of every survey figure: files that land later correct earlier ones."""
    parts = []
    for name in entry_names:
        entry = load_entry(spark, tables_dir, name)
        schema = table_schema(spark, tables_dir, entry.get("tableid"))
        lines = prepared_lines(matching_files(read_spread(spark, tables_dir, "survey_lines"), entry.get("sourcefilepath")))
        rows = bind_standard(lines, schema, keep=["landed_at", "file_name", "line_no", "line_id"]).where("violation is null")
        parts.append(rows.withColumn("entry_name", F.lit(name)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    figure = ["entry_name", "year", "industry_code_ANZSIC", "rme_size_grp", "variable", "unit"]
    latest = F.max(F.struct("landed_at", "file_name", "line_no", "line_id", "value")).alias("w")
    return rows.groupBy(*figure).agg(latest).select(*figure, "w.value", "w.file_name", "w.line_no")


def user_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per user from the API, the event stream and the CRM: each value is the latest one known."""
    api = versioned_records(read_spread(spark, tables_dir, "api_responses"), table_schema(spark, tables_dir, "USERS"))
    events = user_event_rows(read_spread(spark, tables_dir, "messages"), table_schema(spark, tables_dir, "USER_EVENTS"))
    fields = ["name", "email", "gender", "status"]
    parts = [
        api.select("id", *fields, F.col("last_fetched_at").alias("seen_at"), F.lit("api").alias("origin")),
        events.where("reason is null").select("id", *fields, F.col("publish_time").alias("seen_at"), F.lit("events").alias("origin")),
        read_table(spark, tables_dir, "crm_users").select(
            F.col("user_id").alias("id"), F.col("full_name").alias("name"), "email", "gender", "status",
            F.coalesce("updated_at", "created_at").alias("seen_at"), F.lit("crm").alias("origin"),
        ),
    ]
    versions = parts[0].union(parts[1]).union(parts[2]).withColumns(
        {
            "email": F.lower(F.regexp_replace("email", r"\A\s+|\s+\z", "")),
            "status": F.lower("status"),
            "gender": F.upper(F.substring("gender", 1, 1)),
        }
    )
    latest = [F.max(F.when(F.col(f).isNotNull(), F.struct("seen_at", f)))[f].alias(f) for f in fields]
    known = [F.max(F.col("origin") == o).alias(f"in_{o}") for o in ("api", "events", "crm")]
    return versions.groupBy("id").agg(*latest, F.max("seen_at").alias("last_seen_at"), *known)
