"""Benchmark decontamination by greedy string tiling.

Token runs shared by a document and a benchmark item are seeds. Between the two texts, the longest
common run without marked tokens is marked as a tile, again and again, until only runs shorter
than a seed are left. Tiles may lie in any order, so a reordered passage is found like a plain
copy. The share of an item's tokens inside tiles is its coverage. Runs are compared by running
Karp-Rabin hashes.
"""

from __future__ import annotations

from typing import Iterator, Optional

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.llm.words import windows, words_of

SEED_TOKENS = 5
COVERAGE = 0.5
# Benchmarks are compared in blocks of about this many bytes, each sent to all tasks.
BLOCK_BYTES = 16 << 20
_SIEVE_BITS = 22


def _runs(seeds: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` seeds that start at consecutive positions, and where these runs begin."""
    count = max(0, len(at) - size + 1)
    begins = np.flatnonzero(at[size - 1 :] - at[:count] == size - 1)
    return windows(seeds, size)[begins], at[begins]


def _first_common(item: tuple[np.ndarray, np.ndarray], doc: tuple[np.ndarray, np.ndarray], size: int) -> Optional[tuple[int, int]]:
    """The first run of ``size`` seeds in the document that the item has, too: its positions in item and document."""
    (known, item_at), (runs, doc_at) = _runs(*item, size), _runs(*doc, size)
    if not len(known):
        return None
    order = np.argsort(known, kind="stable")
    place = np.minimum(np.searchsorted(known[order], runs), len(known) - 1)
    hits = known[order][place] == runs
    if not hits.any():
        return None
    first = int(np.argmax(hits))
    return int(item_at[order[place[first]]]), int(doc_at[first])


def tile_lengths(item: tuple[np.ndarray, np.ndarray], doc: tuple[np.ndarray, np.ndarray], seed: int) -> list[int]:
    """Lengths of the greedy tiles of two texts, each given by the hashes and positions of its seeds.

    Of equally long runs, the first in the document is marked, at its first place in the item. The
    longest run is found by halving, since each run holds shorter ones; memory stays a small
    multiple of the seeds, however often they repeat.
    """
    tiles, size = [], len(item[0])
    while size:
        found = _first_common(item, doc, size)
        if found is None:
            low, high = 0, size
            while high - low > 1:
                middle = (low + high) // 2
                here = _first_common(item, doc, middle)
                low, high, found = (middle, high, here) if here else (low, middle, found)
            size = low
        if found:
            tiles.append(size + seed - 1)
            item, doc = (_unmarked(*text, start, tiles[-1], seed) for text, start in zip((item, doc), found))
    return tiles


def _unmarked(seeds: np.ndarray, at: np.ndarray, start: int, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    free = (at + seed <= start) | (at >= start + length)
    return seeds[free], at[free]


class Items:
    """The seeds of a block of benchmark items, in the order of the items and by hash."""

    def __init__(self, item_ids: list, texts: pa.Array, seed: int):
        self.ids, self.seed = item_ids, seed
        seeds, self.lengths, counts = [np.zeros(0, dtype=np.uint64)], np.zeros(len(item_ids), dtype=np.int64), np.zeros(len(item_ids), dtype=np.int64)
        for w in words_of(texts, lower=True, plain=True):
            for k, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:])):
                seeds.append(windows(w.hashes[a:b], seed))
                self.lengths[w.first + k], counts[w.first + k] = b - a, len(seeds[-1])
        self.seeds = np.concatenate(seeds)
        self.items, self.starts = np.repeat(np.arange(len(item_ids)), counts), np.append(0, np.cumsum(counts))
        self.order = np.argsort(self.seeds, kind="stable")
        self.hashes = self.seeds[self.order]
        self.sieve = np.zeros(1 << _SIEVE_BITS, dtype=bool)
        self.sieve[self.hashes >> np.uint64(64 - _SIEVE_BITS)] = True

    @classmethod
    def restored(cls, state: dict) -> "Items":
        """The items whose attributes were broadcast, since only plain data can be."""
        items = cls.__new__(cls)
        items.__dict__.update(state)
        return items

    def _candidates(self, seeds: np.ndarray, coverage: float) -> np.ndarray:
        """Items of which the given distinct seeds cover enough tokens, were all of them in tiles."""
        low, high = (np.searchsorted(self.hashes, seeds, side=s) for s in ("left", "right"))
        repeats = high - low
        places = np.sort(self.order[np.repeat(low - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())])
        items = self.items[places]
        last = np.append(items[1:] != items[:-1], True)
        reach = np.where(last, self.seed, np.minimum(np.append(np.diff(places), 0), self.seed))
        first = np.flatnonzero(np.append(True, last[:-1]))
        return items[first][np.add.reduceat(reach, first) >= coverage * self.lengths[items[first]]]

    def leaks(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item, coverage, number of tiles and longest tile where coverage is reached."""
        if not len(self.hashes):
            return
        for w in words_of(texts, lower=True, plain=True):
            found = windows(w.hashes, self.seed)
            at = np.flatnonzero(self.sieve[found >> np.uint64(64 - _SIEVE_BITS)])
            row, seeds = np.searchsorted(w.bounds, at, side="right") - 1, found[at]
            known = self.hashes[np.minimum(np.searchsorted(self.hashes, seeds), len(self.hashes) - 1)] == seeds
            real = known & (at + self.seed <= w.bounds[row + 1])
            at, row, seeds = at[real], row[real], seeds[real]
            edges = np.flatnonzero(np.diff(row, prepend=-1, append=-1)) if len(row) else []
            for a, b in zip(edges[:-1], edges[1:]):
                for item in self._candidates(np.unique(seeds[a:b]), coverage).tolist():
                    own = self.seeds[self.starts[item] : self.starts[item + 1]]
                    shared = np.isin(seeds[a:b], own)
                    tiles = tile_lengths((own, np.arange(len(own))), (seeds[a:b][shared], at[a:b][shared]), self.seed)
                    if sum(tiles) >= coverage * self.lengths[item]:
                        yield w.first + int(row[a]), item, sum(tiles) / float(self.lengths[item]), len(tiles), max(tiles)


def _blocks(benchmark: DataFrame, seed: int) -> Iterator[Items]:
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for b in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text").toArrow()
        yield Items(rows["item_id"].to_pylist(), rows["text"].combine_chunks() if rows.num_rows else pa.array([], pa.string()), seed)


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED_TOKENS) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item, one row per pair.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``. Tokens are runs of letters
    and digits with A-Z lower-cased. Returns ``doc_id, item_id, coverage, n_tiles, longest_tile``.
    NULL and empty texts on either side match nothing, as do items with fewer than ``seed`` tokens.
    Repeated rows are reported as often as they occur.
    """
    found = None
    for items in _blocks(benchmark, seed):
        sent = docs.sparkSession.sparkContext.broadcast(vars(items))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = Items.restored(sent.value)
            for batch in batches:
                hits = list(items.leaks(batch["text"], coverage))
                row, item, share, tiles, longest = zip(*hits) if hits else ([],) * 5
                yield pa.record_batch(
                    [batch["doc_id"].take(pa.array(row, pa.int64())), pa.array([items.ids[i] for i in item], pa.int64()), pa.array(share, pa.float64()), pa.array(tiles, pa.int32()), pa.array(longest, pa.int32())],
                    names=["doc_id", "item_id", "coverage", "n_tiles", "longest_tile"],
                )

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, coverage double, n_tiles int, longest_tile int")
        found = part if found is None else found.unionByName(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, seed: int = SEED_TOKENS) -> DataFrame:
    """The rows of ``docs``, all columns, that ``find_leaks`` would not report.

    Rows with a NULL or empty text stay, and repeated rows stay or go together.
    """
    for items in _blocks(benchmark, seed):
        sent = docs.sparkSession.sparkContext.broadcast(vars(items))

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = Items.restored(sent.value)
            for batch in batches:
                good = np.ones(batch.num_rows, dtype=bool)
                good[[row for row, *_ in items.leaks(batch["text"], coverage)]] = False
                yield batch.filter(pa.array(good))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
