"""Sharding by proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. Sorting all rows by their
fractional rank, (rank - 1/2) / rows of the source, interleaves the sources in proportion, so
equal cuts of that order all hold the same mixture. Ranks come from hash buckets with counted
offsets: no task ever holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.shared import keep, ordered_hash, stratum, text_or_empty, unit_interval

ROWS_PER_BUCKET, MOST_BUCKETS = 2000, 65536


def _ranked(rows: DataFrame, group: list[str], bucket: Column, order: list[str], name: str) -> DataFrame:
    """Adds ``name``, the 0-based position of each row within ``group``, and ``group_rows``.

    ``bucket`` must not decrease along ``order``. Rows are numbered within their bucket, and each
    bucket starts where the counts of the earlier ones end.
    """
    rows = rows.withColumn("bucket", bucket)
    counts = rows.groupBy(*group, "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy(*group).orderBy("bucket")
    starts = counts.select(
        *group,
        "bucket",
        (F.sum("n").over(before) - F.col("n")).alias("start"),
        F.sum("n").over(Window.partitionBy(*group)).alias("group_rows"),
    )
    inside = F.row_number().over(Window.partitionBy(*group, "bucket").orderBy(*order))
    numbered = rows.withColumn("inside", inside)
    return numbered.join(starts, [*group, "bucket"]).withColumn(name, F.col("start") + F.col("inside") - 1).drop("bucket", "start", "inside")


def assign_shards(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """Put every row of ``docs`` (``doc_id, source, text``) into one of ``shards`` shards.

    Returns ``doc_id, source, size, text_crc32, shard, slot``: row counts of shards differ by at
    most one, and slots count from 0 within each shard. ``size`` is the text's UTF-8 bytes plus
    one; a NULL text counts as empty. A NULL source is a source of its own. Repeated rows each
    get a slot. An empty table gives no rows, and other columns are ignored.
    """
    text = text_or_empty()
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumns({"stratum": stratum(), "h": F.xxhash64(F.lit(seed), "doc_id", "text_crc32")})
    rows = keep(rows.withColumns({"u": unit_interval(F.col("h")), "h": ordered_hash(F.col("h"))}), "shard-rows")
    total = rows.count()
    buckets = min(MOST_BUCKETS, 1 + total // ROWS_PER_BUCKET)
    ties = ["h", "doc_id", "text_crc32", "size"]
    in_source = _ranked(rows, ["stratum"], F.floor(F.col("u") * buckets), ties, "rank")
    placed = in_source.withColumn("fraction", (F.col("rank") + 0.5) / F.col("group_rows")).drop("group_rows").withColumn("all", F.lit(0))
    ordered = _ranked(placed, ["all"], F.floor(F.col("fraction") * buckets), ["fraction", "stratum", *ties], "place")
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    slot = F.expr(f"place - (shard * {total} + {shards - 1}) div {shards}")
    return ordered.withColumn("shard", shard).select("doc_id", "source", "size", "text_crc32", F.col("shard").cast("int"), slot.alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 16, seed: int = 7) -> DataFrame:
    """The documents themselves with their ``shard`` and ``slot``.

    Rows with the same id and text are interchangeable: the k-th of them takes the k-th slot.
    """
    key = F.concat_ws(":", F.col("text_crc32"), F.col("doc_id"))
    slots = assign_shards(docs, shards, seed).groupBy(key.alias("_key")).agg(F.array_sort(F.collect_list(F.struct("shard", "slot"))).alias("_slots"))
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    own = docs.withColumn("text_crc32", F.crc32(text_or_empty().cast("binary"))).select(*kept, key.alias("_key"))
    copy = F.row_number().over(Window.partitionBy("_key").orderBy(F.lit(0)))
    placed = own.join(slots, "_key").withColumn("_slot", F.element_at("_slots", copy))
    return placed.select(*kept, "_slot.shard", "_slot.slot")
