"""Ordered computations per key that stay parallel when one key is huge.

A window partitioned only by a key sends all rows of that key to one task;
when one user holds a third of all rows, that task does a third of the job.
``prefix_max`` instead partitions by (key, time bucket):

1. a window inside each (key, bucket) gives the running maximum there;
2. a hash aggregation (with map-side pre-aggregation) gives each bucket's maximum;
3. a window over those per-bucket rows -- a few per key and bucket, not per
   row -- carries the maximum of all earlier buckets forward;
4. the carry joins back on (key, bucket) and the larger of the two wins.

Running maxima of ordered structs express "previous row" (lag) and "latest
record at or before" (as-of join).

``sessions`` counts events per (key, time slot) first and orders only those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkingest.functions.time_buckets import floor_to


def prefix_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    value: Column,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over rows of the same key up to this row.

    Rows are ordered by ``bucket`` then ``order``; ``bucket`` must not
    decrease along that order (a time bucket of the ordering time does this).
    With ``include_current=False`` only strictly earlier rows count.  NULL
    values are ignored; ``value`` must be orderable (a struct works).
    """
    keys = list(keys)
    df = df.withColumn("__bucket", bucket).withColumn("__value", value)
    end = Window.currentRow if include_current else -1
    inner = Window.partitionBy(*keys, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    df = df.withColumn("__within", F.max("__value").over(inner))
    per_bucket = df.groupBy(*keys, "__bucket").agg(F.max("__value").alias("__bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "__bucket", F.max("__bucket_max").over(earlier).alias("__carry"))
    joined = df.join(carry, keys + ["__bucket"], "left")
    return joined.withColumn(out, F.greatest("__within", "__carry")).drop("__bucket", "__value", "__within", "__carry")


def sessions(events: DataFrame, key: str, time: str, gap_micros: int) -> DataFrame:
    """Per ``key``, runs of events of which each follows the one before by at most ``gap_micros``.

    Returns ``key, session_start, session_end, n_events``.  Events in one slot of that length always share a
    session, so the slots' first and last times are all that needs ordering: their number depends on the time
    covered, not on how many events a key has.  Events without a time are left out.
    """
    slot = floor_to(F.col(time), gap_micros).alias("slot")
    slots = events.where(F.col(time).isNotNull()).groupBy(key, slot).agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy(key).orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = slots.withColumn("begins", F.when(silence <= gap_micros, 0).otherwise(1))
    numbered = begins.withColumn("session", F.sum("begins").over(in_order))
    return numbered.groupBy(key, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("n_events")
    ).drop("session")
