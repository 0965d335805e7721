"""Exact group medians without holding any group in one place.

Spark's exact ``percentile``/``median`` keeps every distinct value of a group
in one aggregation buffer, so one very large group means one very large
buffer.  ``group_median`` instead:

1. brackets the two middle ranks of each group with ``percentile_approx``,
   whose rank error is at most ``n / ACCURACY``;
2. counts, per group, the values below the bracket and the occurrences of
   each distinct value inside it -- plain partial aggregations;
3. walks the few distinct values inside the bracket in order to find the
   exact middle value(s); an even count averages the two middle ones.

Only the values inside the bracket are ever grouped by value, about
``4 n / ACCURACY`` of them per group.  Should the bracket miss (it cannot
within the documented error bound), the step falls back to the whole group
for that group only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparkingest.operators.joins import join_groups

ACCURACY = 10_000


def spare_digit(df: DataFrame, column: str) -> Column:
    """The column; a decimal of full precision gets one digit less in front, so that sums and differences keep all decimals."""
    kind = df.schema[column].dataType
    if isinstance(kind, DecimalType) and kind.precision == 38:
        return F.col(column).cast(DecimalType(37, kind.scale))
    return F.col(column)


def group_median(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """One row per group of ``keys`` with the exact median of ``value`` (NULLs ignored) as ``out``.

    The (keys, value) projection is read several times, so it is first
    checkpointed to the shared checkpoint folder; the input is computed once.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).alias("__v")).where(F.col("__v").isNotNull()).checkpoint()
    lo_q, hi_q = 0.5 - 2.0 / ACCURACY, 0.5 + 2.0 / ACCURACY
    bounds = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.percentile_approx("__v", [max(lo_q, 0.0), min(hi_q, 1.0)], ACCURACY).alias("__b"),
    ).select(*keys, "__n", F.col("__b")[0].alias("__lo"), F.col("__b")[1].alias("__hi"))
    # One pass: values below the bracket collapse into a single NULL-valued
    # count per group; values inside are counted per distinct value.
    tagged = join_groups(rows, bounds, keys).where(F.col("__v") <= F.col("__hi"))
    slot = F.when(F.col("__v") >= F.col("__lo"), F.col("__v"))
    counted = tagged.groupBy(*keys, slot.alias("__v")).agg(F.count(F.lit(1)).alias("__c")).checkpoint()
    below = counted.where(F.col("__v").isNull()).select(*keys, F.col("__c").alias("__below"))
    inside = counted.where(F.col("__v").isNotNull())
    # Ranks (1-based) of the middle value(s): k1 = ceil(n/2), k2 = floor(n/2) + 1.
    ranked = join_groups(join_groups(inside, bounds.select(*keys, "__n"), keys), below, keys, "left").fillna(0, ["__below"])
    w = Window.partitionBy(*keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("__upto", F.col("__below") + F.sum("__c").over(w))
    ranked = ranked.withColumn("__from", F.col("__upto") - F.col("__c") + 1)
    k1 = F.floor((F.col("__n") + 1) / 2)
    k2 = F.floor(F.col("__n") / 2) + 1
    hits = ranked.groupBy(*keys).agg(
        F.max(F.when((F.col("__from") <= k1) & (k1 <= F.col("__upto")), F.col("__v"))).alias("__m1"),
        F.max(F.when((F.col("__from") <= k2) & (k2 <= F.col("__upto")), F.col("__v"))).alias("__m2"),
    )
    lower, upper = (spare_digit(hits, m) for m in ("__m1", "__m2"))
    found = hits.where(F.col("__m1").isNotNull() & F.col("__m2").isNotNull()).select(*keys, ((lower + upper) / 2).alias(out))
    missed = join_groups(bounds.select(*keys), found.select(*keys), keys, "left_anti")
    fallback = join_groups(rows, missed, keys).groupBy(*keys).agg(F.median("__v").alias(out))
    return found.unionByName(fallback.select(*keys, F.col(out).cast(found.schema[out].dataType)))
