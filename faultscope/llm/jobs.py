"""The text jobs over a folder of tables, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.llm import decontamination, fingerprints, language, licenses, line_dedup, mixing, ngram_join, repeats, sharding
from faultscope.plans.storage import read_table

# The notices that are counted; further ones only add labels.
COUNTED_NOTICES = ["cc by", "general public license", "all rights reserved"]


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spot fingerprints of all documents, compared with an edited copy and with the next document."""
    return fingerprints.edited_fingerprints(read_table(spark, tables_dir, "documents"))


def temperature_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order in which a balanced mixture of all sources uses every document."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return mixed.drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts that all hold the same mixture of sources."""
    docs = read_table(spark, tables_dir, "documents")
    rows = sharding.assign_shards(docs, shards=16)
    return rows.selectExpr("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot", "CAST(NULL AS int) AS grown_shard", "source")


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word shingles."""
    return ngram_join.ngram_components(read_table(spark, tables_dir, "documents"), words=3, percent=90)


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents after lines found in five or more of them were dropped."""
    docs = read_table(spark, tables_dir, "documents")
    index = line_dedup.build_index(docs, min_chars=40, min_docs=5)
    return line_dedup.drop_common_lines(docs, index).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.where(~held_out).select("text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents after passages of 35 words that occur twice or more were removed."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of all documents: places of three common ones, labels of all, and their restriction."""
    found = licenses.scan_licenses(read_table(spark, tables_dir, "documents"))
    counted = F.filter("found", lambda place: place["notice"].isin(COUNTED_NOTICES))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.withColumn("counted", counted).select(
        "doc_id",
        "n_words",
        F.size("counted").cast("long").alias("n_base"),
        F.array_min("counted.word").alias("first_word"),
        F.array_max("counted.word").alias("last_word"),
        joined(F.col("counted.label")).alias("base_labels"),
        joined(F.col("labels")).alias("labels"),
        F.col("restriction").alias("score"),
    )
