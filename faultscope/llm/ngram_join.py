"""N-gram Jaccard join: which documents share nearly all of their word shingles.

1. Each document becomes a set of shingle hashes. Equal sets form one class at once.
2. Two sets at or above the threshold differ in at most d shingles, a number that follows from
   their sizes. Cutting all shingles into d + 1 parts by hash leaves at least one part without a
   difference, so similar sets share a part signature, while a common passage alone does not. Sets
   that could share only empty parts are also brought together by their rarest shingles.
3. In each group of sets with the same signature, the one with the smallest id is compared with the
   others. When their links are merged, only sets outside the group's largest component are compared
   with the rest of the group. A large group of copies thus costs its size, not its square.
4. Sets to compare meet in blocks of bounded size. A block stores them in a prefix tree in hash
   order and walks it with each query: sets with a common beginning share its overlap count, and
   subtrees whose remaining length cannot reach the threshold are skipped.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.components import connected_components
from faultscope.llm.shared import BROADCAST_BYTES, broadcast_if_small, keep
from faultscope.llm.urls import blocked_bloom_filter, with_possible
from faultscope.llm.words import mix, window_rows, windows, words_of

SETS_PER_BLOCK = 256
SHORT_SET = 64
SHARED_LEVELS = 32
SLOT_BITS, FREQUENT_SHARE = 20, 0.003
BITS_PER_PART = 12


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct shingle hashes of each text, with its row number in the array.

    A text with fewer words than a shingle has its whole sequence as one; without words, none.
    """
    for w in words_of(texts, lower=True):
        rows = window_rows(w.bounds, words)
        hashes = windows(w.hashes, words)
        hashes = hashes[rows >= 0]
        counts = np.maximum(np.diff(w.bounds) - words + 1, 0)
        ends = np.cumsum(counts)
        for i, (n, end) in enumerate(zip(counts.tolist(), ends.tolist())):
            if n:
                found = np.sort(hashes[end - n : end])
                if n > 1:
                    found = found[np.append(True, found[1:] != found[:-1])]
            else:
                own = w.hashes[w.bounds[i] : w.bounds[i + 1]]
                found = mix(windows(own, len(own)) + np.uint64(len(own))) if len(own) else own
            yield w.first + i, found


def size_classes(percent: int, largest: int = 1 << 40) -> tuple[list[int], list[int]]:
    """Class lower bounds, such that similar sets lie in equal or neighbouring classes, and for
    each class the number of parts needed for pairs whose larger set lies in it."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(lows[-1] * 100 // percent + 1)
    parts = [2 * (high - 1) * (100 - percent) // (100 + percent) + 1 for high in lows[1:]]
    return lows[:-1], parts


def _frequent_slots(docs: DataFrame, words: int) -> np.ndarray:
    """Marks the slots (leading hash bits) of shingles that a notable share of all documents holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, rows = np.zeros(1 << SLOT_BITS, dtype=np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for w in words_of(batch["text"], lower=True):
                counts += np.bincount((windows(w.hashes, words) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(counts))
        slots = np.flatnonzero(counts > 2 * counts.mean() + FREQUENT_SHARE * rows + 8)
        yield pa.record_batch([pa.array(slots)], names=["slot"])

    frequent = np.zeros(1 << SLOT_BITS, dtype=bool)
    frequent[docs.select("text").mapInArrow(count, "slot long").distinct().toArrow()["slot"].to_numpy()] = True
    return frequent


def part_signatures(found: np.ndarray, frequent: np.ndarray, lows: list[int], parts: list[int], percent: int) -> tuple[np.ndarray, bool]:
    """A signature for each part of a long set that is not empty, for its own size class and the next,
    and whether they may be too few.

    Of two similar long sets, at least one part is the same. If only empty parts are, the sets have
    no signature in common. Each then has no more filled parts than a similar set can differ in,
    and ``_rarest_shingles`` must find what they share.

    All this also holds if only the rare shingles of sets are cut into parts, which keeps common
    passages from bringing sets together. Sets that consist largely of frequent shingles are cut
    whole as well; the two limits lie so far apart that similar sets always have one of the two in
    common. Short sets have no parts, as too many
    would be empty: ``_rarest_shingles`` finds what they share.
    """
    out, n, too_few = [np.zeros(0, dtype=np.uint64)], len(found), False
    if n > SHORT_SET:
        own = int(np.searchsorted(lows, n, side="right")) - 1
        # How much a similar set can differ that lies in the class below, in the same one and in the next.
        below, same, above = ((n + m) * (100 - percent) // (100 + percent) for m in (lows[own] - 1, lows[own + 1] - 1, n * 100 // percent))
        rare = found[~frequent[found >> np.uint64(64 - SLOT_BITS)]]
        for cut, tag in ((rare, 0), (found, 1 << 62)):
            if len(cut) < n / 4 or tag and len(rare) >= n / 2:
                continue
            scrambled, filled = mix(cut), []
            for c in (own, own + 1):
                at = ((cut >> np.uint64(10)) % np.uint64(parts[c])).astype(np.int64)
                sums = np.zeros(parts[c], dtype=np.uint64)
                np.add.at(sums, at, scrambled)
                used = np.flatnonzero(np.bincount(at, minlength=parts[c]))
                out.append(mix(sums[used] + mix(used.astype(np.uint64) + np.uint64((c << 32) + tag))))
                filled.append(len(used))
            too_few |= filled[0] <= below or max(filled) <= same or filled[1] <= above
    return np.concatenate(out), too_few


class PrefixTree:
    """Sets of ascending numbers below ``vocabulary``, stored by common beginnings.

    A set leaves the shared levels where no other one begins like it, at the latest after
    ``SHARED_LEVELS`` numbers; the rest of it is stored in one piece.
    """

    def __init__(self, sets: list[np.ndarray], vocabulary: int):
        head = np.full((len(sets), SHARED_LEVELS), -1, dtype=np.int64)
        for row, s in zip(head, sets):
            row[: len(s)] = s[:SHARED_LEVELS]
        self.order = np.lexsort(head.T[::-1])
        head, self.sizes = head[self.order], np.array([len(s) for s in sets])[self.order]
        shared = np.logical_and.accumulate(head[1:] == head[:-1], axis=1).sum(axis=1)
        stop = np.minimum(np.maximum(np.append(shared, 0), np.append(0, shared)) + 1, np.minimum(self.sizes, SHARED_LEVELS))
        self.levels, node = [], np.zeros(len(sets), dtype=np.int64)
        for depth in range(stop.max()):
            members = np.flatnonzero(stop > depth)
            token, parent, sizes = head[members, depth], node[members], self.sizes[members]
            new = np.append(True, (token[1:] != token[:-1]) | (parent[1:] != parent[:-1]))
            first = np.flatnonzero(new)
            node[members] = np.cumsum(new) - 1
            leaving = members[stop[members] == depth + 1]
            self.levels.append((token[first], parent[first], np.maximum.reduceat(sizes, first), np.minimum.reduceat(sizes, first), leaving, node[leaving]))
        self.rests = [sets[i][n:] for i, n in zip(self.order, stop)]
        self.held = np.zeros(vocabulary, dtype=bool)

    def similar_to(self, query: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Positions of the stored sets whose Jaccard similarity to a set is at least ``percent``.

        The set has ``size`` members; ``query`` holds those below ``vocabulary``. Walks all branches
        level by level. A branch is left as soon as its overlap so far plus the shorter of the two
        remainders cannot reach what its sets need.
        """
        self.held[query] = True
        overlap, reached = np.zeros(1, dtype=np.int64), np.full(len(self.sizes), -1)
        for depth, (token, parent, longest, shortest, leaving, at) in enumerate(self.levels):
            above = overlap[parent]
            now = above + self.held[token]
            later = len(query) - np.searchsorted(query, token, side="right")
            # Overlap o suffices for sizes m and n if o * (100 + percent) >= percent * (m + n).
            enough = ((now + longest - depth - 1) * (100 + percent) >= percent * (longest + size)) & (
                (now + later) * (100 + percent) >= percent * (shortest + size)
            )
            overlap = np.where(enough & (above >= 0), now, -1)
            if not (overlap >= 0).any():
                break
            reached[leaving] = overlap[at]
        left = np.flatnonzero(reached >= 0)
        if len(left):
            rests = [self.rests[i] for i in left]
            ends = np.cumsum([len(r) for r in rests])
            sums = np.append(0, np.cumsum(self.held[np.concatenate(rests)]))[np.append(0, ends)]
            left = left[(reached[left] + np.diff(sums)) * (100 + percent) >= percent * (self.sizes[left] + size)]
        self.held[query] = False
        return self.order[left]


def _block_links(ids: np.ndarray, sets: list[np.ndarray], asks: np.ndarray, percent: int) -> set[tuple[int, int]]:
    """Links between the asking and the other sets of a block, no more than are needed to join all
    that are linked."""
    stored, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
    if not len(stored):
        return set()
    known, flat = np.unique(np.concatenate([sets[i] for i in stored]), return_inverse=True)
    tree = PrefixTree(np.split(flat, np.cumsum([len(sets[i]) for i in stored])[:-1]), len(known))
    own = np.unique(ids, return_inverse=True)[1].tolist()
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = set()
    for q in asking.tolist():
        at = np.minimum(np.searchsorted(known, sets[q]), len(known) - 1)
        for i in stored[tree.similar_to(at[known[at] == sets[q]], len(sets[q]), percent)].tolist():
            a, b = find(own[q]), find(own[i])
            if a != b:
                root[max(a, b)] = min(a, b)
                links.add((int(ids[q]), int(ids[i])))
    return links


def _compare(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (``a, b``) found inside blocks.

    ``members`` has ``block, place, id, asks``; ``texts`` has ``id, text``. Blocks with the same
    ``place`` are worked on together, so that a text goes there once for all of them.
    """

    def compare(table: pa.Table) -> pa.Table:
        found = dict(shingle_sets(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string()), words))
        calls = table["calls"].to_pylist()
        at = np.repeat(np.arange(len(calls)), [len(c) for c in calls])
        block, asks = np.divmod(np.array([x for c in calls for x in c], dtype=np.int64), 2)
        ids, order = table["id"].to_numpy()[at], np.argsort(block, kind="stable")
        links: set[tuple[int, int]] = set()
        for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
            links |= _block_links(ids[rows], [found[r] for r in at[rows].tolist()], asks[rows] == 1, percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    # The last bit of a call says whether the set asks; the others name the block.
    call = F.shiftleft(F.shiftright("block", 1), 1) + F.col("asks").cast("long")
    members = keep(members.select("id", "place", call.alias("call")), "join-blocks")
    bins = 1 + members.count() // SETS_PER_BLOCK
    wanted = keep(members.select("id").distinct(), "join-members")
    if wanted.count() * 16 <= BROADCAST_BYTES:  # else the join below finds them
        texts = texts.join(F.broadcast(wanted), "id", "left_semi")
    dealt = members.groupBy(F.pmod(F.xxhash64("place"), F.lit(bins)).alias("bin"), "id").agg(F.collect_set("call").alias("calls"))
    return dealt.join(texts, "id").groupBy("bin").applyInArrow(compare, "a long, b long")


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The first shingles of each listed set in a global order from rare to frequent: ``id, part``.

    Of n shingles, n - ceil(t n) + 1 are enough for similar sets to have one in common. Shingles of
    common passages come last, so they rarely bring sets together that are not similar.
    """
    shingles = sets.select(F.col("doc_id").alias("id"), "n_shingles", F.explode("listed").alias("part"))
    frequency = shingles.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    ranked = shingles.join(frequency.where("n > 1"), "part", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("id").orderBy("n", "part"))
    enough = F.expr(f"n_shingles - ({percent} * n_shingles + 99) div 100 + 1")
    return ranked.withColumn("place", place).where(F.col("place") <= enough).where("n > 1").select("id", "part")


def _without_single_parts(keys: DataFrame) -> DataFrame:
    """``keys`` (``part, id``) without most of the parts that occur once, which bring nothing together.

    Parts are counted without their ids, and a Bloom filter of the repeated ones is sent to where the
    ids are. A filter that would be too large is left out; the caller drops single parts exactly.
    """
    repeated = keep(keys.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("part").alias("key")), "repeated-parts")
    blocks = 1 + repeated.count() * BITS_PER_PART // 256
    if blocks * 64 > BROADCAST_BYTES:
        return keys
    bloom = F.broadcast(keep(blocked_bloom_filter(repeated, blocks), "part-filter"))
    return with_possible(keys.withColumnRenamed("part", "key"), bloom, blocks).where("possible").select(F.col("key").alias("part"), "id")


def ngram_components(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100, directly or through others.

    ``docs`` has ``doc_id`` and ``text``. Words are separated by white space and compared with A-Z
    lower-cased. Returns ``doc_id, n_shingles, component_id`` with one row per input row;
    ``component_id`` is the smallest ``doc_id`` reachable. A text with fewer words has its whole
    sequence as one shingle. NULL and blank texts have no shingles and are linked with nothing.
    Rows with a NULL ``doc_id`` keep a NULL ``component_id`` and link nothing. An empty table gives
    no rows; other columns are ignored.
    """

    classes, frequent = size_classes(percent), _frequent_slots(docs, words)

    def lists(arrays: list[np.ndarray]) -> pa.ListArray:
        ends = np.append(0, np.cumsum([len(x) for x in arrays])).astype(np.int32)
        flat = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
        return pa.ListArray.from_arrays(ends, pa.array(flat.view(np.int64)))

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows, sizes, sums, parts, listed = batch["doc_id"], [], [], [], [], []

            def made() -> pa.RecordBatch:
                one, two = np.array(sums, dtype=np.uint64).reshape(-1, 2).T
                return pa.record_batch(
                    [ids.take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lists(parts), lists(listed)],
                    names=["doc_id", "n_shingles", "sum1", "sum2", "parts", "listed"],
                )

            held = 0
            for row, found in shingle_sets(batch["text"], words):
                rows.append(row)
                sizes.append(len(found))
                sums.append((int(mix(found).sum()), int(mix(found ^ np.uint64(0x5BD1E995)).sum())) if len(found) else (0, 0))
                signed, too_few = part_signatures(found, frequent, *classes, percent)
                parts.append(signed)
                listed.append(found if too_few or len(found) * percent <= SHORT_SET * 100 else found[:0])
                held += len(parts[-1]) + len(listed[-1])
                if held > 1 << 18:
                    yield made()
                    rows, sizes, sums, parts, listed, held = [], [], [], [], [], 0
            yield made()

    schema = "doc_id long, n_shingles long, sum1 long, sum2 long, parts array<long>, listed array<long>"
    found = keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(signatures, schema), "shingle-sets")

    same = ["n_shingles", "sum1", "sum2"]
    sets = found.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("id"))
    equal = found.select("doc_id", *same).join(sets, same).select(F.col("doc_id").alias("a"), F.col("id").alias("b")).where("a <> b")
    equal = keep(equal.distinct(), "equal-sets")
    copies = broadcast_if_small(equal.select(F.col("a").alias("doc_id")), 16)
    one_each = found.where("n_shingles > 0 AND doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")
    parts = one_each.select(F.col("doc_id").alias("id"), F.explode("parts").alias("part"))
    keys = _without_single_parts(parts).unionByName(_rarest_shingles(one_each, percent))
    shared = keys.groupBy("part").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("part", "first")
    shared = keep(keys.join(shared, "part"), "shared-parts")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")

    # First everything that shares a part with a smaller document is compared with that one.
    stars = keep(shared.where("id > first").select("first", "id").distinct(), "first-pairs")
    blocks = stars.groupBy("first").agg(F.count(F.lit(1)).alias("n"))
    chunk = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / SETS_PER_BLOCK))
    chunks = stars.join(blocks, "first").select(F.xxhash64("first", chunk).alias("block"), "first", "id")
    asking = chunks.select("block", F.col("first").alias("id"), F.lit(True).alias("asks")).distinct()
    stars = asking.unionByName(chunks.select("block", "id", F.lit(False).alias("asks"))).withColumn("place", F.col("block"))
    links = keep(_compare(stars, texts, words, percent), "links")

    # Sets that share a part but still lie apart: all outside the part's largest component ask the
    # others. Parts with the same members are compared once.
    merged = connected_components(links)
    placed = keep(shared.join(merged, "id", "left").select("part", "first", "id", F.coalesce("component_id", "id").alias("component_id")), "placed-parts")
    members = [F.count(F.lit(1)).alias("n"), F.sum(F.hash("id").cast("long")).alias("h1"), F.sum(F.hash("id", F.lit(1)).cast("long")).alias("h2")]
    sides = placed.groupBy("part", "component_id").agg(*members)
    apart = sides.groupBy("part").agg(
        *[F.sum(c).alias(c) for c in ("n", "h1", "h2")], F.max(F.struct("n", "component_id")).alias("main"), F.min("component_id").alias("low"), F.max("component_id").alias("high")
    )
    apart = apart.where("low < high").groupBy("n", "h1", "h2", "low", "high").agg(F.min(F.struct("part", "main")).alias("one"))
    apart = apart.select(
        "one.part",
        F.col("one.main.component_id").alias("main"),
        F.ceil(F.col("n") / SETS_PER_BLOCK).alias("stored_chunks"),
        F.ceil((F.col("n") - F.col("one.main.n")) / SETS_PER_BLOCK).alias("asking_chunks"),
    )
    dealt = placed.join(apart, "part")
    stored, asking = (F.pmod(F.xxhash64("id"), c) for c in ("stored_chunks", "asking_chunks"))
    same = ["part", "first", "stored_chunks", "asking_chunks", "id"]
    others = dealt.select(*same, stored.alias("s"), F.explode(F.expr("sequence(0L, asking_chunks - 1)")).alias("a"), F.lit(False).alias("asks"))
    asked = dealt.where("component_id <> main").select(
        *same, F.explode(F.expr("sequence(0L, stored_chunks - 1)")).alias("s"), asking.alias("a"), F.lit(True).alias("asks")
    )
    # Parts with the same first member mostly have the same others, too: they go to the same place.
    place = F.xxhash64("first", "stored_chunks", "asking_chunks", "s", "a")
    blocks = others.unionByName(asked).select(F.xxhash64("part", "s", "a").alias("block"), place.alias("place"), "id", "asks")
    more = _compare(blocks, texts, words, percent)

    components = connected_components(links.unionByName(more).unionByName(equal))
    return (
        found.select("doc_id", "n_shingles")
        .join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates: the smallest id of each group stays.

    Of rows that repeat an id, one stays. Rows with a NULL id all stay.
    """
    groups = keep(ngram_components(docs.select("doc_id", "text"), words, percent), "near-duplicates")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti")
    first = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(first).select(*docs.columns)
