"""Removing passages that occur more than once in a collection.

A passage of ``window`` words is repeated if its word sequence starts anywhere else. Comparing all
passages would shuffle every word position, so the search narrows first:

1. The smallest hash among the short runs inside a passage is its anchor. Equal passages have equal
   anchors, and only about one position in twelve is one. Anchors seen once rule their passages out.
2. The remaining passages are counted by hash, exactly, and those found twice or more are traced
   back to their documents, where every word they cover is removed.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.words import window_rows, windows, words_of

# Repeated anchors are marked in a bit map of fixed size (8 MB). The fuller it is, the more
# passages are counted in vain; none is ever missed.
MAP_BITS = 26


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The ``best`` (minimum or maximum) of every ``size`` consecutive values."""
    step, out = 1, values
    while step * 2 <= size:
        out = best(out[:-step], out[step:])
        step *= 2
    return best(out[: len(values) - size + 1], out[size - step :]) if size > step else out


def _anchors(hashes: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run hashes, the anchor of each passage start, and whether the passage stays in its row."""
    run = max(1, window // 3)
    runs = windows(hashes, run)
    if len(hashes) < window:
        return runs, np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=bool)
    return runs, _sliding(runs, window - run + 1, np.minimum), window_rows(bounds, window) >= 0


def _anchor_map(docs: DataFrame, window: int) -> np.ndarray:
    """A bit for each anchor hash that occurs at two or more positions."""

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for w in words_of(batch["text"]):
                runs, anchor, inside = _anchors(w.hashes, w.bounds, window)
                if len(anchor):
                    # A run is an anchor if it is the minimum of a passage around it.
                    span = len(runs) - len(anchor)
                    edge = np.zeros(span, dtype=np.uint64)
                    highest = _sliding(np.concatenate([edge, np.where(inside, anchor, np.uint64(0)), edge]), span + 1, np.maximum)
                    yield pa.record_batch([pa.array(runs[(runs == highest) & (highest > 0)].view(np.int64))], names=["anchor"])

    found = docs.select("text").mapInArrow(positions, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    slot = F.shiftrightunsigned("anchor", 64 - MAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    cells = found.groupBy(F.shiftright(slot, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    marks[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return np.unpackbits(marks.view(np.uint8), bitorder="little")


def _repeated_starts(docs: DataFrame, window: int) -> DataFrame:
    """The word positions at which repeated passages start, per row: ``row_key, starts``."""
    marks = docs.sparkSession.sparkContext.broadcast(np.packbits(_anchor_map(docs, window)))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = np.unpackbits(marks.value)
        for batch in batches:
            for w in words_of(batch["text"]):
                _, anchor, inside = _anchors(w.hashes, w.bounds, window)
                at = np.flatnonzero(inside & (repeated[anchor >> np.uint64(64 - MAP_BITS)] > 0))
                row = np.searchsorted(w.bounds, at, side="right") - 1
                passage = windows(w.hashes, window)[at]
                keys = batch["row_key"].take(pa.array(w.first + row))
                yield pa.record_batch([pa.array(passage.view(np.int64)), keys, pa.array((at - w.bounds[row]).astype(np.int32))], names=["passage", "row_key", "start"])

    found = docs.select("row_key", "text").mapInArrow(passages, "passage long, row_key long, start int")
    twice = found.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("passage")
    return found.join(twice, "passage").groupBy("row_key").agg(F.collect_set("start").alias("starts"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """``docs`` (``doc_id, text``) without the words of repeated passages of ``window`` words.

    All copies of a passage go, also within one text; passages are judged on the input. Words are
    separated by white space and compared unchanged. Returns ``doc_id, text`` (the words left,
    joined by one space), ``n_words`` and ``n_removed``, one row per input row. A repeated row is a
    repetition of its text. NULL and blank texts give an empty text; texts shorter than a passage
    lose nothing; an empty table gives no rows.
    """
    # The space at the end lets every word be followed by a separator.
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["starts"]
            ends = np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
            starts = lists.flatten().to_numpy()
            for w in words_of(batch["text"]):
                a, b = ends[w.first], ends[w.last]
                at = starts[a:b] + np.repeat(w.bounds[:-1], np.diff(ends[w.first : w.last + 1]))
                cover = np.zeros(len(w.hashes) + 1, dtype=np.int64)
                cover[at] += 1
                np.subtract.at(cover, at + window, 1)
                gone = np.append(np.cumsum(cover[:-1]) > 0, False)[: len(w.hashes)]
                edges = np.zeros(len(w.data) + 2, dtype=np.int8)
                edges[w.starts[~gone]] = 1
                edges[w.ends[~gone] + 1] -= 1
                held = np.cumsum(edges[: len(w.data)], dtype=np.int8) > 0
                data = w.data.copy()
                data[w.ends] = 0x20
                counts = np.append(0, np.cumsum(gone))[w.bounds]
                offsets = np.append(0, np.cumsum(held))[w.rows].astype(np.int32)
                text = pa.StringArray.from_buffers(w.last - w.first, pa.py_buffer(offsets), pa.py_buffer(data[held]))
                ids = batch["doc_id"].slice(w.first, w.last - w.first)
                yield pa.record_batch([ids, text, pa.array(np.diff(w.bounds)), pa.array(np.diff(counts))], names=["doc_id", "text", "n_words", "n_removed"])

    marked = texts.join(_repeated_starts(texts, window), "row_key", "left").select(F.col("doc_id").cast("long"), "text", "starts")
    return marked.mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long").withColumn("text", F.rtrim("text"))
