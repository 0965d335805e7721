"""Reports over fetched API responses and the user records inside them.

Every report starts from the same narrow pipeline -- parse each body once,
explode ``data``, check records -- and ends in ordinary aggregations,
windows or joins.  Aggregations use partial (map-side) aggregation, so user
id 4242, which appears in re-fetched pages everywhere, never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.functions.json_values import (
    as_object_map,
    get_field,
    integral_check,
    json_kind,
)
from sparkingest.operators.conform import ContractViolation
from sparkingest.operators.records import (
    BAD_BODY,
    NOT_OBJECT,
    check_elements,
    checked_first_violation,
    checked_records,
    checked_values,
    checked_violations,
    explode_elements,
    first_violation,
    parse_envelopes,
    with_data,
)
from sparkingest.plans.api_loads import current_users, versioned_records
from sparkingest.plans.inputs import read_spread, read_table, table_schema
from sparkingest.functions.time_buckets import MICROS_PER_DAY, floor_to, utc_date
from sparkingest.operators.ordered import prefix_max


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_spread(spark, tables_dir, "api_responses")


def json_envelope_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each status-200 body's data array; one 'bad_body' row per unusable body."""
    elems = explode_elements(parse_envelopes(_responses(spark, tables_dir)))
    elem = F.col("elem")
    elem_id = F.when(F.col("elem_kind") == "object", integral_check(get_field(elem, "id"))[1])
    return elems.select("response_id", "pos", "elem_kind", elem_id.alias("id"), "error")


def json_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object elements typed under the USERS schema, with the first violation as 'field:reason'."""
    schema = table_schema(spark, tables_dir, "USERS")
    elems = explode_elements(parse_envelopes(_responses(spark, tables_dir))).where(F.col("elem_kind") == "object")
    checked = check_elements(elems, "elem", schema)
    return checked.select(
        "response_id", "pos", *checked_values(schema), checked_first_violation(schema).alias("violation")
    )


def contract_violations(responses: DataFrame, schema) -> DataFrame:
    """Every violation of the schema: bad bodies, non-object elements and each failing field."""
    elems = check_elements(explode_elements(parse_envelopes(responses)), "elem", schema)
    none = F.lit(None).cast("string")
    problems = (
        F.when(F.col("error").isNotNull(), F.array(F.struct(none.alias("field"), F.lit(BAD_BODY).alias("reason"))))
        .when(F.col("elem_kind") != "object", F.array(F.struct(none.alias("field"), F.lit(NOT_OBJECT).alias("reason"))))
        .otherwise(checked_violations(schema))
    )
    return elems.select("response_id", "pos", F.explode(problems).alias("p")).select(
        "response_id", "pos", "p.field", "p.reason"
    )


def enforce_row_contract(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """List every violation of the USERS schema; in strict mode raise on the first one instead."""
    schema = table_schema(spark, tables_dir, "USERS")
    found = contract_violations(_responses(spark, tables_dir), schema)
    if strict:
        first = found.orderBy("response_id", "pos", "field").limit(1).collect()
        if first:
            r = first[0]
            raise ContractViolation(f"response {r.response_id} element {r.pos} field {r.field}: {r.reason}")
    return found


def page_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of elements in the data array of every usable response."""
    parsed = parse_envelopes(_responses(spark, tables_dir)).where("usable")
    return parsed.select("response_id", "url", F.size("data").cast("int").alias("n_records"))


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_users(_responses(spark, tables_dir), table_schema(spark, tables_dir, "USERS"))


def users_by_gender_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users (latest fetched version per id) counted by gender and status as stored."""
    return _current(spark, tables_dir).groupBy("gender", "status").agg(
        F.count(F.lit(1)).alias("n_users"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )


def email_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users per email domain: trimmed, lower-cased, text after the last '@'."""
    email = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    domain = F.regexp_extract(email, r"@([^@]*)$", 1)
    domain = F.when(email.contains("@") & (domain != ""), domain)
    return _current(spark, tables_dir).groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("n_users"))


def user_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a user's status between consecutive fetched versions.

    The previous version of each record is the largest earlier version of the
    same id by (fetched_at, response_id, pos), found with ``prefix_max`` over
    (id, fetch day) so a user present in every page never lands whole in one
    task.
    """
    schema = table_schema(spark, tables_dir, "USERS")
    versions = versioned_records(_responses(spark, tables_dir), schema)
    order = [F.col("last_fetched_at"), F.col("last_response_id"), F.col("pos")]
    version = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], F.col("status").alias("status"))
    day = floor_to(F.col("last_fetched_at"), MICROS_PER_DAY)
    with_prev = prefix_max(versions, ["id"], day, order, version, "prev", include_current=False)
    return with_prev.where(F.col("prev").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev.status"))).select(
        "id",
        F.col("last_response_id").alias("response_id"),
        F.col("last_fetched_at").alias("changed_at"),
        F.col("prev.status").alias("old_status"),
        F.col("status").alias("new_status"),
    )


def api_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entry and UTC fetch day: fetches, failures, bad bodies, empty pages, records, rejects.

    Records are checked inside the data array with a higher-order filter, so
    each response is handled in one narrow pass before the daily aggregation.
    """
    schema = table_schema(spark, tables_dir, "USERS")
    responses = _responses(spark, tables_dir)
    body = F.when(F.col("status") == 200, F.col("body")).alias("body")
    per_response = with_data(responses.select("source_name", "fetched_at", "status", body)).select(
        "source_name",
        "fetched_at",
        "status",
        F.col("data").isNotNull().alias("usable"),
        F.size("data").alias("n_records"),
        F.size(F.filter("data", lambda x: first_violation(x, schema).isNotNull())).alias("n_rejected"),
    )
    ok = F.col("status") == 200
    usable = F.col("usable")
    return per_response.groupBy("source_name", utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count(F.when(~ok, 1)).alias("n_failed"),
        F.count(F.when(ok & ~usable, 1)).alias("n_bad_body"),
        F.count(F.when(usable & (F.col("n_records") == 0), 1)).alias("n_empty"),
        F.coalesce(F.sum(F.when(usable, F.col("n_records"))), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum(F.when(usable, F.col("n_rejected"))), F.lit(0)).cast("bigint").alias("n_rejected"),
    )


def duplicate_ids_across_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids returned on at least two page urls, with url and record counts."""
    schema = table_schema(spark, tables_dir, "USERS")
    accepted = checked_records(_responses(spark, tables_dir), schema).where(F.col("violation").isNull())
    per_url = accepted.groupBy("id", "url").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_url.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_urls"), F.sum("n").cast("bigint").alias("n_records"))
        .where(F.col("n_urls") >= 2)
    )


def _object_keys(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    objects = explode_elements(parse_envelopes(_responses(spark, tables_dir))).where(F.col("elem_kind") == "object")
    pairs = objects.select(F.explode(as_object_map(F.col("elem"))).alias("key_name", "v")).select(
        "key_name", json_kind(F.col("v")).alias("kind"), integral_check(F.col("v"))[0].alias("int_problem")
    )
    return objects, pairs


def json_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level key of the fetched records: how often it occurs, is null, and its JSON kinds."""
    declared = table_schema(spark, tables_dir, "USERS").names
    _, pairs = _object_keys(spark, tables_dir)
    return pairs.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("kind") == "null", 1)).alias("n_null"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("kinds"),
    ).select("key_name", "n_records", "n_null", "kinds", F.col("key_name").isin(*declared).alias("declared"))


def infer_record_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A column type per top-level key of the fetched records, and whether it can be null or absent."""
    objects, pairs = _object_keys(spark, tables_dir)
    n_objects = objects.agg(F.count(F.lit(1)).alias("n_objects")).withColumn("__one", F.lit(1))
    stats = pairs.groupBy("key_name").agg(
        F.count(F.when(F.col("kind") != "null", 1)).alias("n_values"),
        F.count(F.lit(1)).alias("n_present"),
        F.count(F.when(F.col("kind") == "number", 1)).alias("n_number"),
        F.count(F.when((F.col("kind") == "number") & F.col("int_problem").isNull(), 1)).alias("n_int"),
        F.count(F.when(F.col("kind") == "boolean", 1)).alias("n_bool"),
        F.count(F.when(F.col("kind") == "string", 1)).alias("n_string"),
        F.count(F.when(F.col("kind") == "object", 1)).alias("n_object"),
        F.count(F.when(F.col("kind") == "array", 1)).alias("n_array"),
    )
    c = F.col
    inferred = (
        F.when(c("n_values") == 0, F.lit("null"))
        .when(c("n_int") == c("n_values"), F.lit("bigint"))
        .when(c("n_number") == c("n_values"), F.lit("double"))
        .when(c("n_bool") == c("n_values"), F.lit("boolean"))
        .when(c("n_object") == c("n_values"), F.lit("struct"))
        .when(c("n_array") == c("n_values"), F.lit("array"))
        .otherwise(F.lit("string"))
    )
    # A one-row total joined on a constant key: a broadcast of exactly one row.
    return (
        stats.withColumn("__one", F.lit(1))
        .join(F.broadcast(n_objects), "__one")
        .select("key_name", inferred.alias("inferred_type"), (c("n_values") < c("n_objects")).alias("nullable"))
    )


def _norm_email(col):
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def reconcile_api_crm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each user id as api_only, crm_only, match or differs, naming differing fields."""
    api = _current(spark, tables_dir).select(
        "id",
        _norm_email(F.col("email")).alias("a_email"),
        F.upper(F.substring("gender", 1, 1)).alias("a_gender"),
        F.col("name").alias("a_name"),
        F.lower("status").alias("a_status"),
    )
    crm = read_table(spark, tables_dir, "crm_users").select(
        F.col("user_id").alias("id"),
        _norm_email(F.col("email")).alias("c_email"),
        F.col("gender").alias("c_gender"),
        F.col("full_name").alias("c_name"),
        F.lower("status").alias("c_status"),
    )
    both = api.withColumn("__a", F.lit(True)).join(crm.withColumn("__c", F.lit(True)), "id", "full_outer")
    diffs = F.concat_ws(
        ",",
        *[
            F.when(~F.col(f"a_{f}").eqNullSafe(F.col(f"c_{f}")), F.lit(f))
            for f in ("email", "gender", "name", "status")
        ],
    )
    category = (
        F.when(F.col("__c").isNull(), F.lit("api_only"))
        .when(F.col("__a").isNull(), F.lit("crm_only"))
        .when(diffs == "", F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return both.select("id", category.alias("category"), F.when(category == "differs", diffs).alias("diff_fields"))
