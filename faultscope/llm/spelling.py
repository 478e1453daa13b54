"""Spelling variants: words that differ by one letter from a much more frequent word.

Each word is a point whose coordinates count its letters. One edit moves a point very little: an
inserted letter adds one to a coordinate, a deleted letter takes one away, and a replaced letter does
both. K-d trees over the points of each length therefore find all words within one edit: a search
enters a branch only if the moves that the edit still has left reach into its box. What is left is
compared letter by letter.

The upper levels of the trees are fitted on a bounded sample and deal all words into cells, each the
work of one task. A search goes to every cell that it can reach, so the result is exact.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.llm.shared import keep, lower_ascii, text_or_empty

# Words in a cell, about; words in a leaf of the tree that a task builds for its cell; words from
# which the upper levels are fitted.
CELL_WORDS, LEAF_WORDS, SAMPLE_WORDS = 8192, 48, 20_000
COORDINATES = 40
COMPARED_BYTES = 1 << 22
_RUN = "[a-zÀ-ÿ]+"


class Split(NamedTuple):
    """An inner node: points with at most ``value`` in ``coordinate`` are below ``low``."""

    coordinate: int
    value: int
    low: "Split | int"
    high: "Split | int"


class Words(NamedTuple):
    """Words as rows of letters (Latin-1 codes, 0 behind the end) and as points."""

    letters: np.ndarray
    lengths: np.ndarray
    points: np.ndarray


def as_points(words: list[str]) -> Words:
    """``a`` to ``z`` have a coordinate each, all other letters share the rest."""
    coded = [w.encode("latin-1") for w in words]
    lengths = np.array([len(w) for w in coded], dtype=np.int64)
    width = max(1, int(lengths.max(initial=0)))
    letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in coded), dtype=np.uint8).reshape(len(words), width)
    points = np.zeros((len(words), COORDINATES), dtype=np.int32)
    place = np.where((letters >= 97) & (letters <= 122), letters.astype(np.int64) - 97, 26 + letters % (COORDINATES - 26))
    rows, columns = np.nonzero(letters)
    np.add.at(points, (rows, place[rows, columns]), 1)
    return Words(letters, lengths, points)


def grow(points: np.ndarray, leaf_size: int) -> tuple[Split | int, list[np.ndarray]]:
    """A tree whose leaves hold at most ``leaf_size`` points, unless the points can't be told apart."""
    leaves: list[np.ndarray] = []

    def build(members: np.ndarray) -> Split | int:
        if len(members) > leaf_size:
            own = points[members]
            low = np.stack([(own <= value).sum(axis=0) for value in range(4)])
            uneven = np.abs(2 * low - len(members))
            value, coordinate = np.unravel_index(uneven.argmin(), uneven.shape)
            if uneven[value, coordinate] < len(members):
                below = own[:, coordinate] <= value
                return Split(int(coordinate), int(value), build(members[below]), build(members[~below]))
        leaves.append(members)
        return len(leaves) - 1

    return build(np.arange(len(points))), leaves


def reach(tree: Split | int, points: np.ndarray, up: np.ndarray, down: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The leaves that ``points`` can be in after their moves: ``leaf``, rows of points, moves left.

    ``up`` and ``down`` say whether a point may still gain one in some coordinate and lose one in some.
    """
    waiting = [(tree, np.arange(len(points)), up, down)]
    while waiting:
        node, rows, up, down = waiting.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows, up, down
            continue
        above = points[rows, node.coordinate] - node.value
        low = (above <= 0) | (above == 1) & down
        high = (above >= 1) | (above == 0) & up
        waiting.append((node.low, rows[low], up[low], (down & (above <= 0))[low]))
        waiting.append((node.high, rows[high], (up & (above >= 1))[high], down[high]))


def one_edit_apart(one: np.ndarray, other: np.ndarray, change: int) -> np.ndarray:
    """Whether words differ by exactly one edit: a matrix over the rows of ``one`` and ``other``.

    All words of ``one`` have one length, those of ``other`` are ``change`` letters longer (-1, 0 or 1).
    """
    if change < 0:
        return one_edit_apart(other, one, -change).T
    n = one.shape[1]
    if change == 0:
        return (one[:, None, :] != other[None, :, :]).sum(axis=2) == 1
    # The common beginning and the common end together cover the shorter word.
    start = np.logical_and.accumulate(one[:, None, :] == other[None, :, :n], axis=2).sum(axis=2)
    end = np.logical_and.accumulate((one[:, None, :] == other[None, :, 1:])[:, :, ::-1], axis=2).sum(axis=2)
    return start + end >= n


def _near_in_cell(table: pa.Table) -> pa.Table:
    """For each word that searches a cell: how many words there are near, and the most frequent one."""
    # Sorted so that of several near words the first is the one wanted.
    stored = table.filter(pa.compute.is_null(table["change"])).sort_by([("n", "descending"), ("word", "ascending")])
    asking = table.filter(pa.compute.is_valid(table["change"]))
    near, best = np.zeros(asking.num_rows, dtype=np.int64), np.full(asking.num_rows, stored.num_rows, dtype=np.int64)
    if stored.num_rows and asking.num_rows:
        own, asked = as_points(stored["word"].to_pylist()), as_points(asking["word"].to_pylist())
        changes, up, down = (asking[c].to_numpy() for c in ("change", "up", "down"))
        length = int(own.lengths[0])
        tree, leaves = grow(own.points, LEAF_WORDS)
        for change in (-1, 0, 1):
            rows = np.flatnonzero(changes == change)
            for leaf, found, _, _ in reach(tree, asked.points[rows], up[rows], down[rows]):
                members = leaves[leaf]
                step = max(1, COMPARED_BYTES // (len(members) * length))
                for part in (rows[found[i : i + step]] for i in range(0, len(found), step)):
                    who, whom = np.nonzero(one_edit_apart(asked.letters[part, : length - change], own.letters[members, :length], change))
                    np.add.at(near, part[who], 1)
                    np.minimum.at(best, part[who], members[whom])
    hits = np.flatnonzero(near)
    picked = stored.take(pa.array(best[hits]))
    return pa.table({"word": asking["word"].take(pa.array(hits)), "n_near": pa.array(near[hits]), "near_n": picked["n"], "near_word": picked["word"]})


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (stored, distinct ``word, n``) that has words one edit away: their number
    ``n_near``, and the ``near`` one (``n, word``) of largest ``n``, then first in code-point order."""
    total = words.count()
    share = SAMPLE_WORDS / max(total, SAMPLE_WORDS)
    # Hashes decide, so the sample is the same whenever it is drawn; its size varies by a few percent.
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < int(share * (1 << 20))).select("word").toArrow()["word"].to_pylist()
    trees = {}
    fitted = as_points(sample)
    for length in np.unique(fitted.lengths).tolist():
        trees[length] = grow(fitted.points[fitted.lengths == length], max(1, int(CELL_WORDS * share)))[0]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = as_points(batch["word"].to_pylist())
            for length in np.unique(own.lengths).tolist():
                rows = np.flatnonzero(own.lengths == length)
                for change in (None, -1, 0, 1):
                    up = np.full(len(rows), change in (0, 1))
                    down = np.full(len(rows), change in (0, -1))
                    for leaf, found, up, down in reach(trees.get(length + (change or 0), 0), own.points[rows], up, down):
                        at, n = pa.array(rows[found]), len(found)
                        cell = pa.array(np.full(n, ((length + (change or 0)) << 32) + leaf))
                        yield pa.record_batch(
                            [cell, batch["word"].take(at), batch["n"].take(at), pa.array([change] * n, pa.int32()), pa.array(up), pa.array(down)],
                            names=["cell", "word", "n", "change", "up", "down"],
                        )

    dealt = words.select("word", "n").mapInArrow(deal, "cell long, word string, n long, change int, up boolean, down boolean")
    found = dealt.groupBy("cell").applyInArrow(_near_in_cell, "word string, n_near long, near_n long, near_word string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word")))
    merged = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return merged.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("near"))


def letter_runs(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """All words of ``docs`` (``doc_id, text``), one row per place: ``doc_id, word``.

    A word is a maximal run of A-Z, a-z and the characters U+00C0 to U+00FF, of which only A-Z are
    lower-cased. Shorter ones than ``min_chars`` are left out. A NULL text has none.
    """
    runs = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(_RUN.replace("+", f"{{{min_chars},}}")), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def spelling_variants(occurrences: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Group spelling variants among the words in ``occurrences`` (``word``, one row per place).

    Words are those of at least ``min_chars`` letters that occur at least ``min_count`` times. Returns
    ``word, form, root, n, n_near, form_n``: ``n_near`` counts the words one edit away, and ``form`` is
    the most frequent of them (of equal ones the first in code-point order) if it occurs at least
    ``ratio`` times (2 or more) as often as the word itself, else NULL. ``root`` is the last form of forms.
    NULL words are ignored; without words, there are no rows; other columns are ignored.
    """
    counted = occurrences.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = keep(counted.where(F.col("n") >= min_count), "words")
    near = words.join(near_words(words), "word", "left")
    form = F.when(F.col("near.n") >= ratio * F.col("n"), F.col("near"))
    formed = keep(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), form.alias("form")), "word-forms")
    return _with_roots(formed, ratio).select("word", F.col("form.word").alias("form"), "root", "n", "n_near", F.col("form.n").alias("form_n"))


def _with_roots(formed: DataFrame, ratio: int) -> DataFrame:
    """Follow forms to the last one. Counts grow by ``ratio`` with every form, which bounds the steps;
    each round doubles their length."""
    variants = formed.where("form IS NOT NULL")
    most, least = variants.agg(F.max("form.n"), F.min("n")).first()
    links, steps, longest = variants.select("word", F.col("form.word").alias("root")), 1, 0
    while most and least * ratio ** (longest + 1) <= most:
        longest += 1
    while steps < longest:
        onwards = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = keep(links.join(onwards, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps *= 2
    root: Column = F.coalesce("root", "word")
    return formed.join(links, "word", "left").withColumn("root", root)
