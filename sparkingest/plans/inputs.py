"""Reading source tables and load entries.

``tables_dir`` is a folder holding one Parquet dataset per source table,
named ``<table>.parquet``.  Load entries (``config_entries``) name a target
table and where its input comes from; their settings are small JSON objects
read on the driver, never data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.functions.schema_docs import TableSchema, load_schema


class UnknownEntry(KeyError):
    """A load entry name that the configuration does not hold."""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_spread(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table whose rows need CPU-heavy work (parsing JSON or CSV text).

    When the scan yields fewer partitions than the cluster has cores -- a
    small table in few files or row groups -- the rows are spread round-robin
    over as many partitions as cores.  A large table already scans in many
    splits and is returned unchanged, so no shuffle is added at scale.
    """
    return spread(read_table(spark, tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a batch DataFrame round-robin over all cores when it has fewer partitions than that."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


@dataclass(frozen=True)
class LoadEntry:
    name: str
    settings: dict | None

    def get(self, key: str) -> str | None:
        if not isinstance(self.settings, dict):
            return None
        value = self.settings.get(key)
        return None if value is None else str(value)

    @property
    def kind(self) -> str:
        if self.get("sourcefilepath") is not None:
            return "csv"
        if self.get("subscription") is not None:
            return "stream"
        return "rest"

    @property
    def target(self) -> str | None:
        database, table = self.get("datasetid"), self.get("tableid")
        return None if database is None or table is None else f"{database}.{table}"


def entry_names(spark: SparkSession, tables_dir: str) -> list[str]:
    return sorted(r.entry_name for r in read_table(spark, tables_dir, "config_entries").select("entry_name").collect())


def load_entry(spark: SparkSession, tables_dir: str, name: str) -> LoadEntry:
    """The settings of one entry, matched exactly; fails listing valid names otherwise."""
    rows = read_table(spark, tables_dir, "config_entries").where(F.col("entry_name") == name).collect()
    if not rows:
        raise UnknownEntry(f"unknown load entry {name!r}; valid entries: {', '.join(entry_names(spark, tables_dir))}")
    try:
        settings = json.loads(rows[0].settings)
    except (TypeError, ValueError):
        settings = None
    return LoadEntry(name, settings if isinstance(settings, dict) else None)


def table_schema(spark: SparkSession, tables_dir: str, table_id: str) -> TableSchema:
    return load_schema(read_table(spark, tables_dir, "schema_docs"), table_id)
