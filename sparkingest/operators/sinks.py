"""Table sinks: create from a schema, append, staged replace, idempotent batches, keyed merge.

A table is a Parquet folder on shared storage.  A hidden ``_schema`` marker
inside it records the declared columns, so "create if needed" is a real
check and a table with no rows still has its columns.  Readers always apply
the declared schema, and hidden folders (``_schema``, ``_loaded``) are
skipped by Spark's file listing.

* ``append`` adds rows and never touches existing files.
* ``replace`` writes the new rows as a new version beside the old one and then
  records its number; readers take the highest recorded version, so a failure at
  any point leaves the former rows in place.
* ``IncrementalTable`` writes each load into its own ``load_id=N`` folder and
  records what it loaded afterwards; a run stopped between the two steps is
  simply redone under the same ``load_id``, overwriting its own folder, so no
  row is ever written twice.
* ``merge`` combines a batch with the current rows, one row per key, and replaces
  the table with the outcome.  It is one shuffle on the keys, spread over as many
  tasks as Spark chooses, and as safe as any other replace.

Former versions stay on storage until somebody deletes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_MARKER = "_schema"
#: Marks the batch's rows in a merge.
NEW_ROW = "__new_row"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether storage holds a file or folder; asks the file system, since a failed query would be logged as an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def _write_marker(spark: SparkSession, path: str, schema: T.StructType) -> None:
    (
        spark.range(1, numPartitions=1)
        .select(F.lit(schema.json()).alias("value"))
        .write.mode("overwrite")
        .text(f"{path}/{SCHEMA_MARKER}")
    )


def read_marker(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema recorded in a table folder, or None if there is no table."""
    marker = f"{path}/{SCHEMA_MARKER}"
    rows = spark.read.text(marker).collect() if path_exists(spark, marker) else []
    return T.StructType.fromJson(json.loads(rows[0].value)) if rows else None


class ParquetTable:
    """A Parquet table at ``path`` with declared columns ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._known = False

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def exists(self) -> bool:
        return read_marker(self.spark, self.path) is not None

    def create_if_needed(self) -> bool:
        """Create the table from its schema when missing; returns True if it was created.

        An existing table keeps its columns and rows, whatever schema it has.
        """
        if self._known:
            return False
        existing = read_marker(self.spark, self.path)
        self._known = True
        if existing is not None:
            self.schema = existing
            return False
        _write_marker(self.spark, self.path, self.schema)
        return True

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns by name, in table order, cast to the table types."""
        return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def version(self) -> int:
        """The number of completed replaces."""
        versions = f"{self.path}/_versions"
        if not path_exists(self.spark, versions):
            return 0
        return self.spark.read.schema("version int").json(versions).agg(F.max("version")).first()[0] or 0

    def _rows_path(self, version: int) -> str:
        return f"{self.path}/_version-{version}" if version else self.path

    def read(self) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(self._rows_path(self.version()))
        return rows.select(*[F.col(f"`{n}`") for n in self.names])

    def append(self, df: DataFrame) -> None:
        """Add rows, keeping every existing row; the same batch twice is added twice."""
        self.create_if_needed()
        self.conform(df).write.mode("append").parquet(self._rows_path(self.version()))

    def load(self, df: DataFrame, replace: bool = False) -> int:
        """Append ``df``, or replace all rows with it, and return the number of rows written."""
        written = Observation()
        observed = df.observe(written, F.count(F.lit(1)).alias("n"))
        (self.replace if replace else self.append)(observed)
        return int(written.get["n"])

    def replace(self, df: DataFrame) -> None:
        """Replace all rows with ``df``; if anything fails on the way, the old rows stay.

        Recording the new version is one small write, and the only step that readers notice.
        """
        self.create_if_needed()
        version = self.version() + 1
        self.conform(df).write.mode("overwrite").parquet(self._rows_path(version))
        self._record(version)

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the rows with what ``combine`` makes of current and new rows together.

        ``combine`` tells them apart by the column ``__new_row``, 1 for rows of ``batch``, and returns one
        row per key; if it picks the winner by an ordering, merging a batch again changes nothing.
        """
        self.create_if_needed()
        new = self.conform(batch).withColumn(NEW_ROW, F.lit(1))
        self.replace(combine(self.read().withColumn(NEW_ROW, F.lit(0)).unionByName(new)))

    def _record(self, version: int) -> None:
        self.spark.range(1, numPartitions=1).select(F.lit(version).alias("version")).write.mode("append").json(f"{self.path}/_versions")


class IncrementalTable(ParquetTable):
    """An append-only table that remembers which source items it has loaded.

    Each load gets the next ``load_id``.  Its rows go to ``load_id=N`` and the
    loaded item keys to ``_loaded/load_id=N``.  Writing rows first and the
    record second makes a stop between them harmless: the next run sees the
    items as not loaded, reuses ``N`` and overwrites that folder.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, item_type: str = "bigint"):
        super().__init__(spark, path, schema)
        self.item_type = item_type

    def read(self) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("load_id", T.LongType())])
        return self.spark.read.schema(full).parquet(self.path).select(*[F.col(f"`{n}`") for n in self.names])

    def loaded_items(self) -> DataFrame:
        schema, loaded = f"item {self.item_type}, load_id bigint", f"{self.path}/_loaded"
        if not path_exists(self.spark, loaded):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(loaded)

    def next_load_id(self) -> int:
        row = self.loaded_items().agg(F.max("load_id").alias("m")).collect()[0]
        return 1 if row.m is None else int(row.m) + 1

    def write_rows(self, load_id: int, rows: DataFrame) -> None:
        self.create_if_needed()
        self.conform(rows).write.mode("overwrite").parquet(f"{self.path}/load_id={load_id}")

    def record_items(self, load_id: int, items: DataFrame) -> None:
        items.select(F.col(items.columns[0]).cast(self.item_type).alias("item")).distinct().write.mode(
            "overwrite"
        ).parquet(f"{self.path}/_loaded/load_id={load_id}")

    def new_items(self, candidates: DataFrame, item_col: str) -> DataFrame:
        """Rows of ``candidates`` whose item key no earlier load recorded."""
        done = self.loaded_items().select(F.col("item").alias("__item"))
        return candidates.join(done, candidates[item_col] == done["__item"], "left_anti")


def latest_per_key(keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A combine function keeping, per key, the row that is largest by ``order``.

    An aggregation of ``max(struct(order..., row))``: Spark sorts rows that hold text instead of
    hashing them, but it aggregates before the shuffle too, so a hot key never lands whole in one task.
    """

    def combine(df: DataFrame) -> DataFrame:
        others = [c for c in df.columns if c not in keys]
        packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], F.struct(*others).alias("row"))
        return df.groupBy(*keys).agg(F.max(packed).alias("__w")).select(*keys, "__w.row.*")

    return combine


def replace_per_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """A combine function where a batch row replaces the current row with the same key."""
    return latest_per_key(keys, [NEW_ROW])


class BatchAppendTable(ParquetTable):
    """An append-only table written by numbered batches, each into ``batch_id=N``.

    Writing a batch overwrites its own folder, so a batch that is replayed
    after a failure (as streaming does) replaces its earlier partial output
    instead of adding rows twice.
    """

    def read(self) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(full).parquet(self.path).select(*[F.col(f"`{n}`") for n in self.names])

    def write_batch(self, batch_id: int, rows: DataFrame) -> None:
        self.create_if_needed()
        self.conform(rows).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
