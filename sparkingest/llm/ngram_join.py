"""Near-duplicate groups by an exact Jaccard join over word n-grams.

1. Each document becomes a set of hashed n-grams, with the number of documents that
   hold each n-gram.  Two sets of similarity s must share one of the few rarest n-grams
   of either, so most documents, whose rare n-grams nobody shares, leave at once.
2. Equal sets collapse to one representative.  Representatives that share one of their
   rarest n-grams, directly or over others, form a candidate group.
3. Within each candidate group the product of the document by n-gram incidence matrix
   with its transpose gives overlap counts, block by block.  Pairs below the overlap
   that their sizes demand are dropped.  Each block returns links that keep its
   documents connected, not all pairs.
4. Connected components of these links are the near-duplicate groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.llm.corpus_lookup import with_corpus_values
from sparkingest.llm.words import distinct, mix, range_hashes, text_words
from sparkingest.operators.components import connected_components
from sparkingest.workspace import new_run_dir

#: Documents of one side of a block, and columns of the incidence matrix held at once.
BLOCK_ROWS, SLAB_COLUMNS = 512, 4096
#: Document ids that may go to every task.
BROADCAST_IDS = 1_000_000


def shingle_sets(texts: pa.ChunkedArray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, end to end, and each text's count.

    A text of fewer than ``n`` words has one n-gram, all its words; one without words has none.
    """
    words = text_words(texts)
    starts, grams = words.windows(n)
    cuts = np.searchsorted(starts, words.bounds)
    lengths = np.diff(words.bounds)
    sets = []
    for d, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            found = np.sort(grams[a:b])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif lengths[d]:
            sets.append(range_hashes(words.hashes, words.bounds[d : d + 1], words.bounds[d + 1 : d + 2]))
        else:
            sets.append(np.empty(0, np.uint64))
    return np.concatenate([np.empty(0, np.uint64), *sets]), np.array([len(s) for s in sets], dtype=np.int64)


def _document_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: set size, set fingerprint, its shared n-grams (rarest first) and how many of them to join on."""

    def ask(rows: pa.Table):
        grams, sizes = shingle_sets(rows["text"], n)
        keys, where = distinct(grams)
        return (grams, sizes, where), keys, [np.bincount(where, minlength=len(keys))]

    def answer(rows: pa.Table, asked, keys, values, first) -> pa.Table:
        grams, sizes, where = asked
        held_by = values[0][where] if len(where) else np.empty(0, np.uint32)
        ends = np.cumsum(sizes)
        out = {"n_shingles": sizes, "key_a": [], "key_b": [], "shared": [], "n_join": []}
        for size, end in zip(sizes, ends, strict=True):
            own, count = grams[end - size : end], held_by[end - size : end]
            out["key_a"].append(int(mix(own).sum(dtype=np.uint64).astype(np.int64)) if size else 0)
            out["key_b"].append(int(mix(own ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64).astype(np.int64)) if size else 0)
            shared = np.flatnonzero(count > 1)
            alone = size - len(shared)
            joins = int(size - -(-percent * size // 100) + 1 - alone) if size else 0
            if joins > 0 and len(shared):
                shared = shared[np.lexsort((own[shared], count[shared]))]
                out["shared"].append(own[shared].tobytes())
                out["n_join"].append(min(joins, len(shared)))
            else:
                out["shared"].append(None)
                out["n_join"].append(0)
        kinds = {"n_shingles": pa.int64(), "key_a": pa.int64(), "key_b": pa.int64(), "shared": pa.binary(), "n_join": pa.int32()}
        return pa.table({"doc_id": rows["doc_id"].cast(pa.int64())} | {k: pa.array(v, kinds[k]) for k, v in out.items()})

    schema = "doc_id long, n_shingles long, key_a long, key_b long, shared binary, n_join int"
    # Four low bytes suffice: n-grams taken for one another only look a little more common.
    return with_corpus_values(docs.select("doc_id", "text"), ask, [np.add], answer, schema, key_bytes=4)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Counts of common elements of all pairs: the incidence matrix times its transpose, in slabs of columns."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[column]
    row, number = row[number >= 0], number[number >= 0]
    order = np.argsort(number, kind="stable")
    row, number = row[order], number[order]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(number[-1]) + 1 if len(number) else 0, SLAB_COLUMNS):
        a, b = np.searchsorted(number, [low, low + SLAB_COLUMNS])
        slab = np.zeros((len(sets), min(SLAB_COLUMNS, int(number[-1]) + 1 - low)), dtype=np.float32)
        slab[row[a:b], number[a:b] - low] = 1
        total += slab @ slab.T
    return total


def _labels(linked: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric link matrix is connected with."""
    label = np.arange(len(linked))
    while True:
        lowest = np.minimum(np.where(linked, label, len(linked)).min(axis=1), label)
        lowest = lowest[lowest]
        if (lowest == label).all():
            return label
        label = lowest


def _block_links(percent: int):
    def links(rows: pa.Table) -> pa.Table:
        group, side = rows["group"].to_numpy(), rows["side"].to_numpy()
        ids, size, copies = (rows[c].to_numpy() for c in ("rep", "n_shingles", "copies"))
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shared"].to_pylist()]
        order = np.lexsort((ids, group))
        out: tuple[list, list, list] = ([], [], [])
        for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            overlap = _overlaps([sets[i] for i in part])
            both = size[part][:, None] + size[part][None, :]
            linked = (100 + percent) * overlap >= percent * both
            np.fill_diagonal(linked, False)
            if rows["side"].null_count == 0 and len(set(side[part])) > 1:
                linked &= side[part][:, None] != side[part][None, :]
            label = _labels(linked)
            there = np.flatnonzero(linked.any(axis=1))
            out[0].append(ids[part][there])
            out[1].append(ids[part][label[there]])
            out[2].append((linked * copies[part][None, :]).sum(axis=1)[there])
        return pa.table({k: pa.array(np.concatenate(v), pa.int64()) for k, v in zip(("u", "v", "links"), out, strict=True)})

    return links


def near_duplicate_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document of ``docs(doc_id, text, ...)`` with its near-duplicate group.

    Documents link when ``100 * |A & B| >= percent * |A | B|`` over their sets of distinct
    ``n``-word shingles (ASCII letters lower-cased).  Returns ``doc_id, n_shingles,
    component_id, n_links``: the smallest ``doc_id`` reachable by links, itself included, and the
    number of rows linked directly.  Null and empty texts link with nothing.  Repeated
    rows are equal documents.  Rows without a ``doc_id`` get a null ``component_id`` and
    link with nothing.  Other columns are ignored; an empty table gives an empty result.
    """
    session = docs.sparkSession
    folder = new_run_dir(session, "ngram-join")
    _document_sets(docs, n, percent).write.option("compression", "zstd").parquet(f"{folder}/sets")
    sets = session.read.parquet(f"{folder}/sets")
    same = ["n_shingles", "key_a", "key_b"]
    named = sets.where("doc_id is not null and n_shingles > 0")
    copies = named.groupBy(*same).agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    joining = named.where("n_join > 0").dropDuplicates(["doc_id"]).join(copies, same).where("doc_id = rep")

    rarest = F.transform(
        F.sequence(F.lit(0), F.col("n_join") - 1), lambda i: F.substring(F.col("shared"), i * F.lit(8) + 1, F.lit(8))
    )
    postings = joining.select("rep", F.explode(rarest).alias("gram"))
    first = postings.groupBy("gram").agg(F.min("rep").alias("v"), F.count(F.lit(1)).alias("held")).where("held > 1")
    met = postings.join(first, "gram").select(F.col("rep").alias("u"), "v").where("u <> v").distinct()
    groups = connected_components(met).select(F.col("node").alias("rep"), F.col("component").alias("group"))

    members = joining.select("rep", "n_shingles", "copies", "shared").join(groups, "rep")
    large = groups.groupBy("group").count().where(F.col("count") > BLOCK_ROWS)
    members = members.join(large, "group", "left")
    n_tasks = int(session.conf.get("spark.sql.shuffle.partitions")) * 4
    small = members.where("count is null").select(
        "*", F.lit(-1).alias("i"), F.pmod(F.xxhash64("group"), F.lit(n_tasks)).alias("j"), F.lit(0).alias("side")
    )
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    split = members.where("count is not null").withColumn("side", F.pmod(F.xxhash64("rep"), blocks).cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    split = split.withColumn("i", F.least("side", "other")).withColumn("j", F.greatest("side", "other").cast("long")).drop("other")
    tasks = small.unionByName(split).withColumn("owner", F.when(F.col("i") >= 0, F.col("group")).otherwise(-1))
    found = tasks.groupBy("owner", "i", "j").applyInArrow(_block_links(percent), "u long, v long, links long")
    found.write.parquet(f"{folder}/links")
    found = session.read.parquet(f"{folder}/links")

    classes = connected_components(found).withColumnRenamed("node", "rep")
    degrees = found.groupBy(F.col("u").alias("rep")).agg(F.sum("links").alias("links"))
    known = copies.join(classes, "rep", "left").join(degrees, "rep", "left")
    linked = sets.select("doc_id", *same).join(known, same, "left")
    alone = F.col("doc_id").isNull()
    return linked.select(
        "doc_id",
        "n_shingles",
        F.when(~alone, F.coalesce("component", "rep", "doc_id")).alias("component_id"),
        F.when(alone, 0).otherwise(F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their near-duplicate group; all columns stay.

    Of rows that repeat a ``doc_id``, one stays.  Rows without a ``doc_id`` all stay.
    """
    groups = near_duplicate_groups(docs, n, percent)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(_small(gone), "doc_id", "left_anti")
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = _small(repeated)
    return kept.join(repeated, "doc_id", "left_anti").union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def _small(ids: DataFrame) -> DataFrame:
    """``ids`` marked for broadcast if there are few; otherwise Spark chooses how to join."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of at least 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
