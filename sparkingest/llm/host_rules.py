"""Quality rules for documents, and a verdict on the hosts they come from.

Rules count words, symbols and repeats in each text.  Hosts are judged by how many of their
documents fail, where few documents say little: rates are shrunk towards the
corpus with a beta prior whose strength is estimated from the hosts themselves.  All
work on texts is done by SQL functions within one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.workspace import new_run_dir

BLANK = r"[\x20\x09-\x0D]+"
#: Hosts whose verdicts may go to every task; with more, the join is left to Spark.
FEW_HOSTS = 100_000


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _repeated_window_words(words: Column, n: int) -> Column:
    """Words within runs of ``n`` words that occur at least twice in the array.

    Most texts have no such run, which their distinct run hashes show.  For the others, runs are sorted by
    hash, those beside an equal one are kept, and each adds what the next one doesn't cover.
    """
    starts = F.sequence(F.lit(1), F.size(words) - (n - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(n)]))

    def covered(runs: Column) -> Column:
        pairs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            twice = F.filter(
                s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
            )
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        reach = _let(_let(pairs, places), lambda p: F.transform(p, lambda x, k: F.least(F.lit(n), F.coalesce(F.get(p, k + 1) - x, F.lit(n)))))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    counted = _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) > n, counted).otherwise(0)


def text_rules(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the counts and base verdict of each text of ``docs``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = docs.select("doc_id", "source", text.alias("text")).select(
        "*", F.filter(F.split("text", BLANK), lambda w: w != "").alias("words")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = parts.select(
        "doc_id",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words"), 5).cast("long").alias("n_repeat_words"),
    )
    return counted.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def host_verdicts(checked: DataFrame, highest: float = 0.5) -> DataFrame:
    """``source, rate, rejected`` from ``checked(source, base_failed)``.

    The prior's mean and strength come from the mean and spread of the hosts' failure rates (method
    of moments); a host is rejected if its shrunk rate exceeds ``highest``.
    """
    hosts = checked.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("base_failed"), 1)).alias("failed"))
    rate = F.col("failed") / F.col("n")
    m = hosts.agg(F.sum("failed") / F.sum("n"), F.coalesce(F.var_samp(rate), F.lit(0.0)), F.avg(1 / F.col("n"))).first()
    mean = float(m[0] or 0)
    spread = mean * (1 - mean)
    between = max(m[1] - spread * float(m[2] or 0), 1e-6)  # what sampling doesn't explain
    strength = min(max(spread / between - 1, 1.0), 10_000.0)
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("source", shrunk.alias("rate"), (shrunk > highest).alias("rejected"))


def judge_documents(docs: DataFrame, highest: float = 0.5) -> DataFrame:
    """Rule counts and the final verdict for every row of ``docs(doc_id, source, text, ...)``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    host_rate, kept``.  A document is kept if it passes the rules and its host isn't rejected.  A null
    text has no words and fails; rows without a ``source`` form a host of their own; repeated rows each count; an
    empty table gives an empty result.
    """
    session = docs.sparkSession
    path = new_run_dir(session, "host-rules")
    text_rules(docs).write.parquet(path)
    checked = session.read.parquet(path)
    verdicts = host_verdicts(checked, highest).withColumnRenamed("source", "host")
    if verdicts.count() <= FEW_HOSTS:
        verdicts = F.broadcast(verdicts)
    judged = checked.join(verdicts, F.col("source").eqNullSafe(F.col("host")))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select("doc_id", *counts, F.col("rate").alias("host_rate"), (~F.col("base_failed") & ~F.col("rejected")).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules and host verdicts over all documents."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
