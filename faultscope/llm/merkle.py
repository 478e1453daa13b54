"""Fixity audit of web archive replicas with Merkle trees.

Every record is hashed. The records of a file are grouped by ranges of byte offsets, the hash of a
range covers its records in order, and ranges are combined upwards until one root per file is left.
Two replicas whose roots agree are equal. Where roots differ, only the mismatching branches are
followed down to the records that were changed, lost or added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.shared import keep, text_or_empty

LEAF_BYTES, FAN_OUT = 1 << 16, 16
RECORDS_PER_FILE = 1000


def warc_records(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id, url, html``) as WARC response records, dealt into files.

    Returns ``file, offset, length, page_id, record``. Records follow each other by page id; NULL
    URLs and bodies are empty; repeated rows are records of their own.
    """
    body = text_or_empty("html")
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), text_or_empty("url"), F.lit("\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"),
    )
    files = 1 + pages.count() // RECORDS_PER_FILE
    records = pages.select(F.pmod(F.xxhash64("page_id"), F.lit(files)).alias("file"), "page_id", F.concat(head, body, F.lit("\r\n\r\n")).alias("record"))
    records = records.withColumn("length", F.octet_length("record").cast("long"))
    before = Window.partitionBy("file").orderBy("page_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0).cast("long"))).select("file", "offset", "length", "page_id", "record")


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The tree of each file, from the records (``file, place, hash``) up to the roots.

    ``place`` is the offset at the lowest level and the number of the range above it.
    """
    leaves = records.select("file", F.col("offset").alias("place"), F.sha2("record", 256).alias("hash"))
    levels = [keep(leaves, "record-hashes")]
    last = levels[0].agg(F.max("place")).first()[0] or 0
    width = LEAF_BYTES
    while True:
        below = levels[-1].withColumn("range", F.floor(F.col("place") / width))
        parts = F.array_sort(F.collect_list(F.struct("place", "hash")))
        joined = F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p["place"], p["hash"])), "\n")
        levels.append(keep(below.groupBy("file", F.col("range").alias("place")).agg(F.sha2(joined, 256).alias("hash")), "range-hashes"))
        last, width = last // width, FAN_OUT
        if last == 0:
            return levels


def audit_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """Where two replicas of the same files differ.

    Both have ``file, offset, record``. Returns ``file, offset, status``: ``changed``,
    ``missing`` (from the second replica) or ``extra`` (only there). A file that one side lacks is
    reported record by record. Equal replicas, also two empty ones, give no rows.
    """
    left, right = merkle_levels(one), merkle_levels(other)
    top = max(len(left), len(right))
    while len(left) < top:
        left.append(_lifted(left[-1]))
    while len(right) < top:
        right.append(_lifted(right[-1]))
    suspects = None
    for depth in range(top - 1, -1, -1):
        a, b = left[depth], right[depth]
        if suspects is not None:
            width = LEAF_BYTES if depth == 0 else FAN_OUT
            above = F.floor(F.col("place") / width).alias("above")
            a, b = (x.select("*", above).join(suspects, ["file", "above"], "left_semi") for x in (a, b))
        both = a.groupBy("file", "place", "hash").agg(F.count(F.lit(1)).alias("n")).join(b.groupBy("file", "place", "hash").agg(F.count(F.lit(1)).alias("m")), ["file", "place", "hash"], "full")
        differing = both.where("NOT n <=> m")
        if depth:
            suspects = keep(differing.select("file", F.col("place").alias("above")).distinct(), "differing-ranges")
        else:
            sides = differing.groupBy("file", F.col("place").alias("offset")).agg(F.max("n").alias("n"), F.max("m").alias("m"))
            status = F.when(F.col("m").isNull(), "missing").when(F.col("n").isNull(), "extra").otherwise("changed")
            return sides.select("file", "offset", status.alias("status"))
    raise AssertionError("a tree has at least one level")


def _lifted(level: DataFrame) -> DataFrame:
    """One more level above a root, for the replica with the shorter files."""
    return level.select("file", "place", F.sha2(F.concat_ws(":", "place", "hash"), 256).alias("hash"))
