"""Reversible line deduplication: exact reference counts behind sharded cuckoo filters.

An index keeps which documents hold which long line (``references``), the resulting count and
last holder of each line (``counts``), and per shard a cuckoo filter of the lines that are common
enough to be dropped. Documents can be added and removed: only the counts of the lines they hold
are made anew, and lines that become or cease to be common enter or leave their shard's filter.

When documents are cleaned, the filters pass only lines that may be common; these are then looked
up in the exact counts, so a filter's false positives never change a result.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.cuckoo import CuckooFilter
from faultscope.llm.shared import BROADCAST_BYTES, keep, lower_ascii, text_or_empty

WHITE = " \t\n\x0b\x0c\r"
LINES_PER_SHARD = 20_000


@dataclass
class LineIndex:
    """``references`` (h, g, doc_id), ``counts`` (h, g, n_docs, last_doc) and ``filters`` (shard, cells)."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_chars: int
    min_docs: int


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


def _key_hash(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("h"), F.xxhash64(F.lit("line"), key).alias("g"))


def _lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Each document's distinct long lines as 128-bit hashes."""
    long = F.filter(F.transform(_lines(), line_key), lambda k: F.length(k) >= min_chars)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.array_distinct(F.transform(long, _key_hash)).alias("keys"))


def _counted(references: DataFrame) -> DataFrame:
    return references.groupBy("h", "g").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def _shard(shards: int) -> Column:
    return F.pmod(F.col("g"), F.lit(shards)).cast("int").alias("shard")


def _filters(common: DataFrame) -> DataFrame:
    """A cuckoo filter of each shard's common lines (``shard, h``)."""

    def fill(table: pa.Table) -> pa.Table:
        cells = CuckooFilter.holding(table["h"].to_numpy().view(np.uint64).tolist()).to_bytes()
        return pa.table({"shard": table["shard"][:1], "cells": pa.array([cells], pa.binary())})

    return common.groupBy("shard").applyInArrow(fill, "shard int, cells binary")


def build_index(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> LineIndex:
    """An index of all lines of ``docs`` (``doc_id, text``) with at least ``min_chars`` characters."""
    references = keep(_long_lines(docs, min_chars).select("doc_id", F.explode("keys").alias("k")).select("k.h", "k.g", "doc_id"), "line-references")
    counts = keep(_counted(references), "line-counts")
    common = counts.where(F.col("n_docs") >= min_docs)
    shards = 1 + common.count() // LINES_PER_SHARD
    return LineIndex(references, counts, keep(_filters(common.select("h", _shard(shards))), "line-filters"), shards, min_chars, min_docs)


def update_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None) -> LineIndex:
    """The index after adding documents (``doc_id, text``) or removing some by ``doc_id``.

    Removing what was added restores the same counts and the same decisions.
    """
    references, touched = index.references, []
    if removed is not None:
        gone = removed.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
        touched.append(references.join(gone, "doc_id", "left_semi").select("h", "g"))
        references = references.join(gone, "doc_id", "left_anti")
    if added is not None:
        new = _long_lines(added, index.min_chars).select("doc_id", F.explode("keys").alias("k")).select("k.h", "k.g", "doc_id")
        touched.append(new.select("h", "g"))
        references = references.unionByName(new)
    if not touched:
        return index
    references = keep(references, "line-references")
    changed = keep((touched[0] if len(touched) == 1 else touched[0].union(touched[1])).distinct(), "touched-lines")
    recounted = _counted(references.join(changed, ["h", "g"], "left_semi"))
    counts = keep(index.counts.join(changed, ["h", "g"], "left_anti").unionByName(recounted), "line-counts")

    def common(c: DataFrame, name: str) -> DataFrame:
        return c.join(changed, ["h", "g"], "left_semi").where(F.col("n_docs") >= index.min_docs).select("h", "g", F.lit(True).alias(name))

    moved = common(counts, "now").join(common(index.counts, "before"), ["h", "g"], "full").where("now IS NULL OR before IS NULL")
    moved = moved.select("h", _shard(index.shards), F.col("now").isNotNull().alias("enters"))

    def change(held: pa.Table, moves: pa.Table) -> pa.Table:
        cuckoo = CuckooFilter.from_bytes(held["cells"][0].as_py()) if held.num_rows else CuckooFilter.holding([])
        hashes, enters = moves["h"].to_numpy().view(np.uint64), moves["enters"].to_numpy()
        for h in hashes[~enters].tolist():
            cuckoo.remove(h)
        full = not all([cuckoo.add(h) for h in hashes[enters].tolist()])
        shard = (held if held.num_rows else moves)["shard"][:1]
        return pa.table({"shard": shard, "cells": pa.array([None if full else cuckoo.to_bytes()], pa.binary())})

    filters = keep(index.filters.groupBy("shard").cogroup(moved.groupBy("shard")).applyInArrow(change, "shard int, cells binary"), "line-filters")
    # Filters that ran full are made anew, larger, from the exact counts.
    full = counts.where(F.col("n_docs") >= index.min_docs).select("h", _shard(index.shards)).join(filters.where("cells IS NULL").select("shard"), "shard", "left_semi")
    filters = filters.where("cells IS NOT NULL").unionByName(_filters(full))
    return LineIndex(references, counts, keep(filters, "line-filters"), index.shards, index.min_chars, index.min_docs)


def _possible(keys: DataFrame, index: LineIndex) -> DataFrame:
    """Leaves in each document's keys only those that its shard's filter may hold.

    The filters are sent to every task if they fit ``BROADCAST_BYTES``; otherwise all keys stay,
    and the exact counts decide alone.
    """
    if (index.filters.agg(F.sum(F.octet_length("cells"))).first()[0] or 0) > BROADCAST_BYTES:
        return keys
    cells = {r["shard"]: bytes(r["cells"]) for r in index.filters.collect()}
    sent, shards = keys.sparkSession.sparkContext.broadcast(cells), index.shards

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = {s: CuckooFilter.from_bytes(c) for s, c in sent.value.items()}
        for batch in batches:
            lists = batch["keys"]
            flat = lists.flatten()
            h, g = (flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            doc = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            shard, hit = np.mod(g, shards), np.zeros(len(h), dtype=bool)
            for s in np.unique(shard).tolist():
                if s in filters:
                    at = np.flatnonzero(shard == s)
                    hit[at] = filters[s].may_hold(h[at].view(np.uint64))
            yield pa.record_batch([batch["doc_id"].take(pa.array(doc[hit])), pa.array(h[hit]), pa.array(g[hit])], names=["doc_id", "h", "g"])

    return keys.mapInArrow(probe, "doc_id long, h long, g long")


def drop_common_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` (``doc_id, text``) without their common lines.

    A line found in at least ``min_docs`` documents of the index stays only in the holder with the
    largest ``doc_id``. Returns ``doc_id, text, n_lines, n_dropped``, one row per input row. A NULL
    or empty text is one empty line. Repeated rows count as documents of their own; rows with a
    NULL ``doc_id`` count, but lose no line. An empty table gives no rows.
    """
    keys = _long_lines(docs, index.min_chars).where("doc_id IS NOT NULL")
    possible = _possible(keys, index)
    if "keys" in possible.columns:
        possible = possible.select("doc_id", F.explode("keys").alias("k")).select("doc_id", "k.h", "k.g")
    common = index.counts.where(F.col("n_docs") >= index.min_docs)
    drops = possible.join(common, ["h", "g"]).where("doc_id < last_doc").groupBy("doc_id").agg(F.collect_set(F.struct("h", "g")).alias("drops"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _lines().alias("lines")).join(drops, "doc_id", "left")

    def stays(line: Column) -> Column:
        key = line_key(line)
        return ~((F.length(key) >= index.min_chars) & F.array_contains(F.col("drops"), _key_hash(key)))

    kept = texts.withColumn("kept", F.when(F.col("drops").isNull(), F.col("lines")).otherwise(F.filter("lines", stays)))
    return kept.select("doc_id", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))
