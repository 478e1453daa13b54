"""Document fingerprints from spots: chains of content words that follow common words.

Boilerplate such as menus and link lists holds few common words, so the spots of a text stand
for its prose. A fingerprint is the set of its spots' hashes. Fingerprints are compared by
Jaccard similarity; as sets whose sizes differ too much cannot be similar, they are partitioned
by size and only equal or neighbouring partitions ever meet.
"""

from __future__ import annotations

import math
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.shared import keep, text_or_empty

# Common words that start a spot: articles and forms of "to be" in English, German, French, Spanish.
ANCHORS = ["the", "a", "an", "is", "was", "that", "der", "die", "das", "ist", "le", "la", "les", "est", "un", "une", "el", "los", "es", "una"]
CHAIN_WORDS = 2  # a piece has at least one content word, so it and the next one always hold two
SIMILAR = 0.8
IDS_PER_BUCKET, MOST_BUCKETS = 2000, 10000


def with_spots(texts: DataFrame, text: str, spots: str) -> DataFrame:
    """Adds ``spots``, the sorted distinct spot hashes of column ``text``.

    A spot is a common word and the next content words, further common words skipped. A text
    without any spot has one hash of all its words instead, so the set is never empty; texts
    without words (NULL, empty, punctuation only) share the same one.
    """
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    # Each piece starts with a common word; those without a content word of their own are left out.
    pieces = F.split(F.concat(F.lit(" "), words), " (?=(?:" + "|".join(ANCHORS) + ")(?: |$))")
    texts = texts.withColumn("_words", words).withColumn("_pieces", F.filter(F.slice(pieces, 2, 1 << 30), lambda p: p.contains(" ")))
    texts = texts.withColumn("_contents", F.transform("_pieces", lambda p: F.substring(p, F.instr(p, " ") + 1, F.length(p))))

    # zip_with evaluates both arrays once; reading one of them inside a lambda would do so per element.
    chains = F.zip_with("_pieces", F.slice("_contents", 2, 1 << 30), lambda p, c: F.xxhash64(F.substring_index(F.concat_ws(" ", p, c), " ", 1 + CHAIN_WORDS)))
    chains = F.array_sort(F.array_distinct(chains))
    whole = F.array(F.xxhash64("_words"))
    return texts.withColumn(spots, F.when(F.size("_pieces") > 0, chains).otherwise(whole)).drop("_words", "_pieces", "_contents")


def fingerprint_text(spots: Column) -> Column:
    """A fingerprint as text: its sorted hashes joined by spaces."""
    return F.array_join(spots.cast("array<string>"), " ")


def size_partition(n: Column, similarity: float = SIMILAR) -> Column:
    """Sets in partitions more than one apart have sizes too different to be similar."""
    return F.floor(F.log(n.cast("double")) / F.lit(-math.log(similarity)) + 1e-9).cast("int")


def likeness(left: Column, right: Column, floor: float = 0.0) -> Column:
    """Jaccard similarity of two spot sets; 0 without comparing them if it cannot reach ``floor``."""
    a, b = F.size(left), F.size(right)
    common = F.size(F.array_intersect(left, right))
    exact = F.when(left == right, 1.0).otherwise(common / (a + b - common))
    return F.when(F.least(a, b) < F.greatest(a, b) * F.lit(floor), 0.0).otherwise(exact) if floor else exact


def _range_of(c: Column, edges: list, group: int = 100) -> Column:
    """How many of the sorted ``edges`` lie below ``c``, found by groups of edges, then inside one."""
    if not edges:
        return F.lit(0)
    groups = [edges[i : i + group] for i in range(0, len(edges), group)]
    below = F.size(F.filter(F.array(*[F.lit(g[-1]) for g in groups]), lambda e: e < c))
    inner = F.get(F.array(*[F.array(*[F.lit(e) for e in g]) for g in groups]), below)
    return below * group + F.coalesce(F.size(F.filter(inner, lambda e: e < c)), F.lit(0))


def with_next(docs: DataFrame, columns: list[str], derive: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Adds ``next_<column>``: the values of the next row by ``doc_id``, and for the last row the first's.

    Rows are cut into id ranges of about equal size, each ordered by itself. The first row of every
    range is also sent to the range before it, so one shuffle of the texts is enough. Rows with
    the same id are ordered by their text's hash; a NULL id comes first. ``derive`` may add columns to
    the rows; it works on each row once, before the rows are shuffled.
    """
    buckets = min(MOST_BUCKETS, 1 + docs.count() // IDS_PER_BUCKET)
    quantiles = [i / buckets for i in range(1, buckets)]
    edges = docs.agg(F.percentile_approx("doc_id", quantiles, 10 * buckets)).first()[0] if quantiles else None
    ranged = docs.withColumns({"_range": _range_of(F.col("doc_id"), sorted(set(edges or []))), "_hash": F.xxhash64("text")})
    firsts = ranged.groupBy("_range").agg(F.min(F.struct("doc_id", "_hash")).alias("_first"))
    ranges = Window.orderBy("_range")
    last = F.max("_range").over(Window.partitionBy())
    firsts = keep(firsts.select("_range", "_first", F.coalesce(F.lag("_range").over(ranges), last).alias("_before")), "id-ranges")
    met = F.col("doc_id").eqNullSafe(F.col("_first.doc_id")) & (F.col("_hash") == F.col("_first._hash"))
    followers = ranged.join(F.broadcast(firsts), "_range").where(met).drop("_range", "_first").withColumnRenamed("_before", "_range")
    both = derive(ranged.withColumn("_follows", F.lit(False)).unionByName(followers.withColumn("_follows", F.lit(True))))
    order = Window.partitionBy("_range").orderBy("_follows", "doc_id", "_hash")
    ahead = both.withColumn("_next", F.lead(F.struct(*columns)).over(order)).where("NOT _follows")
    own = [c for c in both.columns if c not in ("_range", "_hash", "_follows")]
    return ahead.select(*own, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in columns])


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and how they change when half of a text is replaced.

    For each row of ``docs`` (``doc_id, text``) the edited text has its last half replaced by the
    start of the next document. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next, size_partition``. Equal texts have equal
    fingerprints; a NULL text counts as empty; an empty table gives no rows. Other columns are
    ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    ahead = with_next(texts, ["text", "spots"], lambda rows: with_spots(rows, "text", "spots"))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    ahead = with_spots(ahead.withColumn("edited", edited), "edited", "edited_spots")
    return ahead.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint_text(F.col("spots")).alias("fingerprint"),
        fingerprint_text(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
        size_partition(F.size("spots")).alias("size_partition"),
    )


def similar_fingerprints(prints: DataFrame, similarity: float = SIMILAR) -> DataFrame:
    """Pairs of different fingerprints with at least this Jaccard similarity.

    ``prints`` has ``doc_id`` and ``spots``. Documents with equal spots form a class named by its
    smallest id. Two similar sets share one of the first hashes of their sorted spots, so only
    sets that do, in equal or neighbouring size partitions, are compared. Returns ``left, right``
    (class ids, left < right) and ``likeness``.
    """
    classes = keep(prints.groupBy("spots").agg(F.min("doc_id").alias("id")).withColumn("part", size_partition(F.size("spots"), similarity)), "spot-classes")
    first = F.size("spots") - F.ceil(F.size("spots") * F.lit(similarity) - 1e-9).cast("int") + 1
    keys = classes.select("id", "part", F.size("spots").alias("n"), F.explode(F.slice("spots", F.lit(1), first)).alias("spot"))
    other = keys.select(F.col("id").alias("id2"), F.col("n").alias("n2"), "spot", F.explode(F.array("part", F.col("part") - 1)).alias("part"))
    fits = "(n < n2 OR (n = n2 AND id < id2)) AND n >= n2 * " + repr(similarity - 1e-9)
    met = keys.join(other, ["part", "spot"]).where(fits).select("id", "id2").distinct()
    sets = classes.select("id", "spots")
    both = met.join(sets, "id").join(sets.select(F.col("id").alias("id2"), F.col("spots").alias("spots2")), "id2")
    found = both.withColumn("likeness", likeness(F.col("spots"), F.col("spots2"), similarity)).where(F.col("likeness") >= similarity)
    return found.select(F.least("id", "id2").alias("left"), F.greatest("id", "id2").alias("right"), "likeness")
