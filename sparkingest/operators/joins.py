"""Joins on keys that may be null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_groups(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` as grouping sees them: a null matches a null. The keys are the left ones."""
    names = {k: f"__right_{k}" for k in keys}
    other = right.withColumnsRenamed(names)
    same = [left[k].eqNullSafe(other[n]) for k, n in names.items()]
    return left.join(other, same, how).drop(*names.values())
