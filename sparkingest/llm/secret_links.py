"""Find secrets in texts, and weaker parts of credentials where they complete each other.

Assigned secrets, access keys and long hexadecimal strings are reported wherever they occur.  A
user name, an address or a random-looking string alone says little; it is reported only
if a part of another kind lies beside it, within reach in the same text.  What an address itself contains doesn't
complete it, or every link with a video's number would look like a credential.  This is an interval join: each
weak part spans its surroundings, cut into cells, and meets other parts in all cells that they touch.  Only
SQL functions touch the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkingest.workspace import new_run_dir

#: Kind, pattern, the group that holds the value, and the value's least length.
STRONG = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
WEAK = (
    ("user", r"""(?i:\b(user(?:name)?|login|account|client_?id))["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""", 2, 3),
    ("endpoint", r"""\b[a-z][a-z0-9+]{1,12}://[^\x00-\x20"'<>]+""", 0, 8),
    ("random", r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*+[A-Z0-9])(?=[A-Z0-9+/_-]*+[a-z])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+", 0, 20),
)
ORDER = [kind for kind, *_ in STRONG + WEAK]
#: The part that a kind plays in a credential; only different roles complete each other.
ROLE = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "user": "identifier", "endpoint": "endpoint"}
#: Matches that are walked together.
GROUP = 256
NO_SPANS = "array<struct<start:int,rank:int,end:int>>"


def _spans(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Code-point spans of the leftmost non-overlapping matches whose value is long enough.

    The text splits at the matches, so a match starts after all earlier pieces and matches.  Matches are walked in groups whose
    spans then move to their place, since each step copies the spans before it.
    """
    rule = F.lit(pattern)
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, rule, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, rule, F.lit(group)).alias("value"),
    )

    def walk(matches: Column) -> Column:
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.char_length(x["gap"])
            end = start + F.coalesce(F.char_length(x["match"]), F.lit(0))
            span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
            long_enough = F.coalesce(F.char_length(x["value"]) >= least, F.lit(False))
            return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

        return F.aggregate(matches, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step)

    def in_groups(matches: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(GROUP)), lambda first: walk(F.slice(matches, first, GROUP)))

    def moved(groups: Column) -> Column:
        starts = F.aggregate(groups, F.array(F.lit(0)), lambda all_, g: F.concat(all_, F.array(F.element_at(all_, -1) + g["at"])))
        return F.flatten(F.zip_with(groups, starts, lambda g, by: F.transform(
            F.coalesce(g["spans"], empty), lambda s: F.struct((s["start"] + by).alias("start"), s["rank"].alias("rank"), (s["end"] + by).alias("end"))
        )))

    empty = F.array().cast(NO_SPANS)
    # Arrays of one element give a value a name, so that it isn't worked out again for every group.
    spans = F.transform(F.transform(F.array(found), in_groups), moved)[0]
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _written(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in ORDER])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def _cells(first: Column, last: Column, reach: int) -> Column:
    """The stretches of ``reach`` characters from one position to another."""
    return F.explode(F.sequence(F.floor(F.greatest(first, F.lit(0)) / reach), F.floor(last / reach)))


def _linked(found: DataFrame, reach: int) -> DataFrame:
    """Per ``row``, the weak spans that overlap no strong one and lie within ``reach`` characters of a part with another role."""
    several = found.where((F.size("weak") > 0) & (F.size("strong") + F.size("weak") > 1))
    strong = several.select("row", F.inline("strong"))
    covers = strong.select(
        F.col("row").alias("other_row"), F.col("start").alias("other_start"), F.col("end").alias("other_end"),
        _cells(F.col("start"), F.col("end"), reach).alias("other_cell"),
    )
    same_cell = (F.col("row") == F.col("other_row")) & (F.col("cell") == F.col("other_cell"))
    overlap = (F.col("other_start") < F.col("end")) & (F.col("start") < F.col("other_end"))
    every_weak = several.select("row", F.inline("weak"))
    covered = every_weak.withColumn("cell", _cells(F.col("start"), F.col("end"), reach)).join(covers, same_cell & overlap, "left_semi")
    parts = every_weak.join(covered.select("row", "start", "rank").distinct(), ["row", "start", "rank"], "left_anti")
    role = F.get(F.array(*[F.lit(ROLE[k]) for k in ORDER]), F.col("rank"))
    weak = parts.select("row", "start", "rank", "end", role.alias("role"), _cells(F.col("start") - reach, F.col("end") + reach, reach).alias("cell"))
    others = strong.unionByName(parts).select(
        F.col("row").alias("other_row"), F.col("start").alias("other_start"), F.col("end").alias("other_end"), role.alias("other_role"),
        _cells(F.col("start"), F.col("end"), reach).alias("other_cell"),
    )
    near = (
        same_cell
        & (F.col("role") != F.col("other_role"))
        & (F.col("other_start") <= F.col("end") + reach)
        & (F.col("other_end") >= F.col("start") - reach)
        & ~overlap
    )
    met = weak.join(others, near, "left_semi").select("row", "start", "rank", "end").distinct()
    return met.groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end")).alias("linked"))


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Secrets of every row of ``docs(doc_id, text, ...)``.

    Returns ``doc_id``, the strong spans ``strong`` and the completed weak ones ``linked``, each an array of
    (start, rank in ``ORDER``, end) in code points.  Weak spans that overlap strong ones are left out.  Null
    and empty texts have none; repeated rows and rows without a ``doc_id`` each have their own.
    """
    session = docs.sparkSession
    path = new_run_dir(session, "secrets")
    text = F.coalesce(F.col("text"), F.lit(""))
    strong = F.concat(*[_spans(text, i, *rule[1:]) for i, rule in enumerate(STRONG)])
    weak = F.concat(*[_spans(text, len(STRONG) + i, *rule[1:]) for i, rule in enumerate(WEAK)])
    found = docs.select("doc_id", F.array_sort(strong).alias("strong"), weak.alias("weak"))
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    found = session.read.parquet(path)  # from here on, row numbers are fixed
    linked = found.join(_linked(found, reach), "row", "left")
    return linked.select("doc_id", "strong", F.coalesce("linked", F.array().cast(NO_SPANS)).alias("linked"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of secrets in every document, with a digest of the strong ones."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    ranks = F.transform("strong", lambda s: s["rank"])
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}") for i, (kind, *_) in enumerate(STRONG)
    ]
    every = F.array_sort(F.concat("strong", "linked"))
    return found.select("doc_id", *counts, F.sha2(_written(F.col("strong")), 256).alias("base_sha256"), _written(every).alias("spans"))
