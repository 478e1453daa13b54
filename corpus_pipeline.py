"""From raw documents to balanced training shards.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, tables_dir)`` and returns the
documents for the next one; ``run`` applies them, storing every stage's result as Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm.decontamination import without_leaks
from faultscope.llm.language import fit, identify
from faultscope.llm.mixing import mix_sources
from faultscope.llm.ngram_join import one_of_each_group
from faultscope.llm.shared import keep
from faultscope.llm.sharding import shard_documents
from faultscope.plans.storage import read_table

READ_COLUMNS = ("doc_id", "text", "lang", "source")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that are in none of the labelled languages, and texts without letters."""
    return _with_own_columns(docs, lambda rows: identify(rows, fit(rows)).where("NOT rejected"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group that shares at least 80 % of its five-word shingles."""
    return one_of_each_group(docs, words=5, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold at least half of a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def balanced_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents of small sources, at most twice, so that no source dominates."""
    return _with_own_columns(docs, lambda rows: mix_sources(rows, max_repeats=2.0))


def balanced_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals the documents into 16 shards of the same mixture, with their ``shard`` and ``slot``."""
    return shard_documents(docs, shards=16)


def _with_own_columns(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``operator`` returns, with just the columns of ``docs``.

    Operators replace columns that have the names of those they add. Here, all columns that no
    operator reads are set aside under other names meanwhile, so none is lost.
    """
    aside = {c: f"own_{i}_{c}" for i, c in enumerate(docs.columns) if c not in READ_COLUMNS}
    found = operator(docs.withColumnsRenamed(aside))
    return found.select(*[F.col(f"`{aside.get(c, c)}`").alias(c) for c in docs.columns])


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", balanced_sources),
    ("sharding", balanced_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
