"""Compress vectors to short codes: product quantisation with codebooks learned by Lloyd's rounds on all vectors.

Every vector is cut into parts.  The parts of one position that share a codebook entry live together with
the entry's owner, in one bucket of a table; a popular entry has several owners, told apart by a salt.
Owners sum their members, which moves the entries.  Then each part is compared with the moved entries where it
lies, and only parts that now belong to another entry travel to its owner.

Components are counted in whole steps of 1/4096, so all sums are exact and results don't depend on
how Spark deals the rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.workspace import new_run_dir

STEPS = 4096
#: Members of one owner.
OWNER_ROWS = 500_000
#: Components beyond this many steps could make sums of squares too large for 64 bits.
LARGEST = 1 << 26


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has components, all of them finite, with these as integers in ``steps``."""
    x = F.col("embedding")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.where(usable).withColumn("steps", F.transform(x, lambda v: F.floor(v.cast("double") * STEPS)))


def _checked(width: int) -> F.Column:
    """``steps``, or an error for a vector of another length or with components too large to sum up."""
    steps = F.col("steps")
    fits = (F.size(steps) == width) & F.forall(steps, lambda v: F.abs(v) <= LARGEST)
    problem = f"vectors must have {width} components, all within {LARGEST // STEPS} of zero"
    return F.when(fits, steps).otherwise(F.raise_error(F.lit(problem)))


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the index of the nearest of ``entries``, ties to the lower one, and its squared distance."""
    best, least = np.zeros(len(parts), dtype=np.int32), np.full(len(parts), np.iinfo(np.int64).max)
    for i, entry in enumerate(entries):
        distance = np.square(parts - entry).sum(axis=1)
        closer = distance < least
        best[closer], least[closer] = i, distance[closer]
    return best, least


def first_codebooks(whole: DataFrame, n_parts: int, n_entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as an array over part, entry and component."""
    ids = [r.vec_id for r in whole.select("vec_id").distinct().orderBy(F.asc_nulls_last("vec_id")).limit(n_entries).collect()]
    chosen = F.col("vec_id").isin([i for i in ids if i is not None]) | (F.col("vec_id").isNull() & F.lit(None in ids))
    first = whole.where(chosen).groupBy("vec_id").agg(F.min("steps").alias("steps")).orderBy(F.asc_nulls_last("vec_id"))
    vectors = [r.steps for r in first.collect()]
    if not vectors:
        return np.zeros((n_parts, 0, 0), dtype=np.int64)
    width = len(vectors[0])
    if any(len(v) != width for v in vectors):
        raise ValueError(f"vectors must have {width} components each")
    if width % n_parts:
        raise ValueError(f"vectors of {width} components can't be cut into {n_parts} equal parts")
    return np.array(vectors, dtype=np.int64).reshape(len(vectors), n_parts, -1).transpose(1, 0, 2)


class Members:
    """All parts, each in the bucket of the owner of its codebook entry."""

    def __init__(self, spark: SparkSession, codebooks: np.ndarray, n_vectors: int):
        self.spark = spark
        self.n_parts, self.n_entries, self.width = codebooks.shape
        self.salts = ceil(n_vectors / OWNER_ROWS)
        least = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = max(least, ceil(n_vectors * self.n_parts / OWNER_ROWS))
        self.database = f"vector_codes_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {self.database} LOCATION '{new_run_dir(spark, 'vector-codes')}'")
        self.rounds = 0
        self.names = [f"c{i}" for i in range(self.width)]

    def __enter__(self) -> Members:
        return self

    def __exit__(self, *error: object) -> None:
        self.spark.sql(f"DROP DATABASE {self.database} CASCADE")

    def _table(self) -> str:
        return f"{self.database}.round_{self.rounds}"

    def _assigned(self, parts: DataFrame, codebooks: np.ndarray) -> DataFrame:
        """``parts(position, entry, salt, c0, ...)`` with the nearest entry as ``entry`` and whether it changed as ``moved``."""
        names = self.names

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                position, entry = rows["position"].to_numpy(), rows["entry"].to_numpy()
                parts = np.column_stack([rows[n].to_numpy() for n in names])
                now = np.empty_like(entry)
                for p in np.unique(position):
                    here = position == p
                    now[here] = nearest(parts[here], codebooks[p])[0]
                kept = [rows[n] for n in ("position", "salt", *names)]
                yield pa.record_batch([*kept, pa.array(now), pa.array(now != entry)], ["position", "salt", *names, "entry", "moved"])

        components = ", ".join(f"{n} long" for n in names)
        return parts.select("position", "entry", "salt", *names).mapInArrow(
            assign, f"position int, salt int, {components}, entry int, moved boolean"
        )

    def _write(self, parts: DataFrame) -> None:
        parts.write.bucketBy(self.buckets, "owner").saveAsTable(self._table())

    def _owner(self) -> F.Column:
        return ((F.col("position") * self.n_entries + F.col("entry")) * self.salts + F.col("salt")).alias("owner")

    def settle(self, whole: DataFrame, codebooks: np.ndarray) -> None:
        """Cut all vectors and send every part to the owner of its first entry."""
        pieces = F.transform(F.sequence(F.lit(0), F.lit(self.n_parts - 1)), lambda i: F.slice("steps", i * self.width + 1, self.width))
        salt = F.pmod(F.hash("vec_id", "steps"), F.lit(self.salts)).cast("int").alias("salt")
        checked = whole.withColumn("steps", _checked(self.n_parts * self.width))
        parts = checked.select(salt, F.posexplode(pieces).alias("position", "part"))
        components = [F.col("part")[i].alias(n) for i, n in enumerate(self.names)]
        placed = self._assigned(parts.select("position", F.lit(-1).alias("entry"), "salt", *components), codebooks)
        self._write(placed.select(self._owner(), "position", "entry", "salt", *self.names).repartition(self.buckets, "owner"))

    def move(self, codebooks: np.ndarray) -> None:
        """Compare all parts with moved entries; those that change entry travel, the others stay in their bucket."""
        parts = self._assigned(self.spark.table(self._table()), codebooks)
        columns = [self._owner(), "position", "entry", "salt", *self.names]
        staying = parts.where(~F.col("moved")).select(*columns)
        moving = parts.where("moved").select(*columns).repartition(self.buckets, "owner")
        self.rounds += 1
        self._write(staying.unionByName(moving))
        self.spark.sql(f"DROP TABLE {self.database}.round_{self.rounds - 1}")

    def centres(self, codebooks: np.ndarray) -> np.ndarray:
        """Each entry as the mean of its members, rounded down; an entry without members stays."""
        sums = [F.sum(n).alias(n) for n in self.names]
        by_owner = self.spark.table(self._table()).groupBy("owner", "position", "entry").agg(F.count(F.lit(1)).alias("n"), *sums)
        moved = codebooks.copy()
        for r in by_owner.groupBy("position", "entry").agg(F.sum("n").alias("n"), *sums).collect():  # one row per entry
            moved[r.position, r.entry] = [r[name] // r.n for name in self.names]
        return moved


def learn_codebooks(whole: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks for the ``steps`` of ``whole_vectors``, as an array over part, entry and component."""
    codebooks = first_codebooks(whole, n_parts, n_entries)
    if not codebooks.size:
        return codebooks
    with Members(whole.sparkSession, codebooks, whole.count()) as members:
        members.settle(whole, codebooks)
        for n in range(rounds):
            if n:
                members.move(codebooks)
            codebooks = members.centres(codebooks)
    return codebooks


def encode(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add each vector's ``code``, the two-digit hexadecimal index of each part's nearest entry, and its ``error``.

    ``error`` is the squared distance between the vector and what its code stands for, in squared steps.
    """
    n_parts, _, width = codebooks.shape
    schema = whole.drop("steps").schema.add("code", "string").add("error", "long")

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            parts = rows["steps"].flatten().to_numpy(zero_copy_only=False).reshape(-1, n_parts, width)
            found = [nearest(parts[:, p], codebooks[p]) for p in range(n_parts)]
            codes = np.column_stack([best for best, _ in found]).astype(np.uint8)
            error = np.sum([distance for _, distance in found], axis=0, dtype=np.int64)
            kept = rows.drop_columns(["steps"])
            kept = kept.append_column("code", pa.array([row.tobytes().hex() for row in codes], pa.string()))
            yield kept.append_column("error", pa.array(error, pa.int64()))

    return whole.withColumn("steps", _checked(n_parts * width)).mapInArrow(coded, schema)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal integers, by part, entry and place, joined by commas."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks from all of ``vectors(vec_id, embedding, ...)`` and encode them.

    Returns the rows with their other columns, ``code`` and ``error``, and the codebooks.  Rows whose vector is null, empty or
    holds null or non-finite components are left out; repeated rows are encoded each; rows without a ``vec_id`` are kept.
    An empty table gives an empty result.  All vectors must have one length, a multiple of ``n_parts``.
    """
    whole = whole_vectors(vectors)
    codebooks = learn_codebooks(whole, n_parts, n_entries, rounds)
    return encode(whole, codebooks), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all ``embeddings``, with the error of each vector and of all vectors with its label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    coded, codebooks = compress_vectors(vectors)
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    return coded.join(by_label, coded["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
