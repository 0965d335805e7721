"""Analyses of the loaded enterprise survey.

Survey rows are the standard-CSV rows of every landed file, annual and
quarterly (header, blank and malformed lines excluded, repeated lines kept).
A value is *numeric* when its trimmed text is a plain decimal with at most
nine decimals, and *suppressed* when it is exactly ``C``.  Sums are exact
``decimal(38,9)`` sums.

Aggregations are hash aggregations with map-side partial aggregation, so the
large industry ``G`` (about a fifth of all lines) is pre-reduced before any
shuffle.  Per-group medians are exact but never hold a group in one buffer
(``operators.quantiles.group_median``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkingest.functions.numbers import is_suppressed, to_decimal
from sparkingest.operators.csv_lines import bind_standard
from sparkingest.operators.joins import join_groups
from sparkingest.operators.quantiles import group_median, spare_digit
from sparkingest.plans.csv_loads import prepared_lines
from sparkingest.plans.inputs import read_spread, table_schema

# Business size groups that get their own pivot column, with the column names.
SIZE_GROUP_COLUMNS = [
    ("0", "sg_0"),
    ("1-5", "sg_1_5"),
    ("6-9", "sg_6_9"),
    ("10-19", "sg_10_19"),
    ("20-49", "sg_20_49"),
    ("50+", "sg_50_plus"),
]

INCOME_VARIABLE = "Total income"


def survey_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard-CSV survey rows of all files, with ``file_name``, ``line_no``, ``num`` and ``suppressed``."""
    schema = table_schema(spark, tables_dir, "ENTERPRISE_SURVEY")
    lines = prepared_lines(read_spread(spark, tables_dir, "survey_lines"))
    rows = bind_standard(lines, schema, keep=["file_name", "line_no"]).where(F.col("violation").isNull())
    return rows.select(
        "file_name",
        "line_no",
        "year",
        F.col("industry_code_ANZSIC").alias("industry_code"),
        "rme_size_grp",
        "variable",
        "value",
        "unit",
        to_decimal(F.col("value")).alias("num"),
        is_suppressed(F.col("value")).alias("suppressed"),
    )


def survey_totals_by_year_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year, industry, variable and unit: rows, numeric and suppressed values, exact total."""
    return survey_rows(spark, tables_dir).groupBy("year", "industry_code", "variable", "unit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("num").alias("n_numeric"),
        F.count(F.when(F.col("suppressed"), 1)).alias("n_suppressed"),
        F.sum("num").cast("decimal(38,9)").alias("total"),
    )


def survey_suppression_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of suppressed values per industry and size group."""
    return (
        survey_rows(spark, tables_dir)
        .groupBy("industry_code", "rme_size_grp")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("suppressed"), 1)).alias("n_suppressed"))
        .withColumn("rate", F.col("n_suppressed") / F.col("n_rows"))
    )


def survey_yoy_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's yearly total next to the previous year's total, joined on (group, year - 1)."""
    keys = ["industry_code", "rme_size_grp", "variable", "unit"]
    totals = (
        survey_rows(spark, tables_dir)
        .where(F.col("year").rlike(r"^[0-9]{4}\z") & F.col("num").isNotNull())
        .groupBy(*keys, F.col("year").cast("int").alias("year"))
        .agg(F.sum("num").cast("decimal(38,9)").alias("total"))
    )
    prev = totals.select(*keys, (F.col("year") + 1).alias("year"), F.col("total").alias("prev_total"))
    # One digit less in front leaves room for all nine decimals of the difference.
    total, before = (F.col(c).cast("decimal(37,9)") for c in ("total", "prev_total"))
    return join_groups(totals, prev, keys + ["year"], "left").select(
        *keys, "year", "total", "prev_total", (total - before).cast("decimal(38,9)").alias("change")
    )


def _income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survey_rows(spark, tables_dir).where((F.col("variable") == INCOME_VARIABLE) & F.col("num").isNotNull())


def survey_top_industries_by_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five industries with the highest total income per year (ties: smaller code)."""
    per = _income(spark, tables_dir).groupBy("year", "industry_code").agg(
        F.sum("num").cast("decimal(38,9)").alias("income")
    )
    # The window runs over (year, industry) totals, a handful of rows per year.
    w = Window.partitionBy("year").orderBy(F.col("income").desc(), F.col("industry_code").asc())
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 5).select(
        "year", F.col("rank").cast("int"), "industry_code", "income"
    )


def survey_rollup_by_year_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income per (year, industry), per year and overall, from one ROLLUP aggregation."""
    rolled = _income(spark, tables_dir).rollup("year", "industry_code").agg(
        F.sum("num").cast("decimal(38,9)").alias("income"),
        F.count(F.lit(1)).alias("n_rows"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), "year", "industry_code", "income", "n_rows")


def survey_size_group_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income per (year, industry) with one column per size group and one for all others."""
    named = [g for g, _ in SIZE_GROUP_COLUMNS]
    group = F.when(F.col("rme_size_grp").isin(*named), F.col("rme_size_grp")).otherwise(F.lit("__other"))
    pivoted = (
        _income(spark, tables_dir)
        .withColumn("grp", group)
        .groupBy("year", "industry_code")
        .pivot("grp", named + ["__other"])
        .agg(F.sum("num").cast("decimal(38,9)"))
    )
    return pivoted.select(
        "year",
        "industry_code",
        *[F.col(f"`{g}`").alias(c) for g, c in SIZE_GROUP_COLUMNS],
        F.col("__other").alias("sg_other"),
    )


def survey_value_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles per variable and unit (rank error under 0.1%)."""
    q = F.percentile_approx(F.col("num").cast("double"), [0.5, 0.9, 0.99], 1000)
    return (
        survey_rows(spark, tables_dir)
        .where(F.col("num").isNotNull())
        .groupBy("variable", "unit")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("variable", "unit", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def survey_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values whose robust score 0.6745 * (value - median) / MAD exceeds 3.5 in their group."""
    keys = ["industry_code", "variable", "unit"]
    # Parsed once and checkpointed: the rows feed two medians and the final scores.
    rows = survey_rows(spark, tables_dir).where(F.col("num").isNotNull()).checkpoint()
    med = group_median(rows, keys, "num", "m")
    near = join_groups(rows, med, keys)
    dev = near.withColumn("off", spare_digit(near, "num") - spare_digit(near, "m")).withColumn("dev", F.abs("off"))
    mad = group_median(dev, keys, "dev", "mad")
    score = F.lit(0.6745) * F.col("off").cast("double") / F.col("mad").cast("double")
    return (
        join_groups(dev, mad.where(F.col("mad") > 0), keys)
        .withColumn("score", score)
        .where(F.abs(F.col("score")) > 3.5)
        .select("file_name", "line_no", *keys, F.col("num").alias("value"), "score")
    )


def survey_value_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates for suppressed or missing values, learned from published values.

    See ``impute_values`` for the method and the columns.
    """
    rows = survey_rows(spark, tables_dir).checkpoint()
    return impute_values(rows.where(F.col("num").isNull()), rows.where(F.col("num").isNotNull()))


# Groups of published values, from the broadest to the most specific.
IMPUTATION_LEVELS = [
    ("variable", ["variable", "unit"]),
    ("industry", ["industry_code", "variable", "unit"]),
    ("industry_size", ["industry_code", "rme_size_grp", "variable", "unit"]),
]


def impute_values(targets: DataFrame, published: DataFrame, weight: float = 100.0) -> DataFrame:
    """Estimate the values of ``targets`` from medians of ``published`` values of alike rows.

    The estimate starts with the median of the same variable and unit.  The medians of the same
    industry, and then of the same size group too, draw it towards them, each by its number of values against
    ``weight``: values are heavy-tailed, so a median of few changes little.  ``basis`` names the most specific group
    that has published values and ``n_basis`` counts them; without any, all three are null.
    """
    out = targets
    estimate, basis, n_basis = F.lit(None).cast("double"), F.lit(None).cast("string"), F.lit(None).cast("long")
    for name, keys in IMPUTATION_LEVELS:
        sizes = published.groupBy(*keys).agg(F.count("num").alias(f"n_{name}"))
        stats = join_groups(group_median(published, keys, "num", f"m_{name}"), sizes, keys)
        out = join_groups(out, stats, keys, "left")
        n, median = F.col(f"n_{name}"), F.col(f"m_{name}").cast("double")
        blended = F.coalesce((n * median + weight * estimate) / (n + weight), median)
        estimate = F.when(median.isNull(), estimate).otherwise(blended)
        basis, n_basis = F.when(median.isNull(), basis).otherwise(F.lit(name)), F.when(median.isNull(), n_basis).otherwise(n)
    return out.select(
        "file_name",
        "line_no",
        "year",
        "industry_code",
        "rme_size_grp",
        "variable",
        "unit",
        "value",
        "suppressed",
        estimate.cast("decimal(38,9)").alias("estimate"),
        basis.alias("basis"),
        n_basis.alias("n_basis"),
    )
