"""Greedy tiling against a plain version, and very long texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import resource

import pyarrow as pa
import pytest

from faultscope.llm import decontamination, language

SEED = 3


def plain_tiles(item: list[str], doc: list[str]) -> list[int]:
    """Marks the longest common run again and again: the first in the document, then in the item."""
    marked, used, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] and i + n not in marked and d + n not in used:
                    n += 1
                if n > best[0]:
                    best = (n, i, d)
        n, i, d = best
        if n < SEED:
            return tiles
        tiles.append(n)
        marked |= set(range(i, i + n))
        used |= set(range(d, d + n))


@pytest.mark.parametrize("vocabulary", ["ab", "abcd", "abcdefghijkl"])
def test_leaks_equal_plain_tiling(spark, vocabulary):
    draw = random.Random(len(vocabulary))
    items = [draw.choices(vocabulary, k=draw.randint(0, 25)) for _ in range(12)]
    docs = [draw.choices(vocabulary, k=draw.randint(0, 40)) for _ in range(20)]
    for _ in range(10):  # parts of an item in another order, between other words
        item = draw.choice(items)
        cut = draw.randint(0, len(item))
        docs.append(item[cut:] + draw.choices(vocabulary, k=2) + item[:cut])
    docs.append(docs[-1])
    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            tiles = plain_tiles(item, doc)
            if tiles and sum(tiles) >= 0.5 * len(item):
                expected[d, i] = (round(sum(tiles) / len(item), 6), len(tiles), max(tiles))

    def table(rows, key):
        return spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(rows)], f"{key} long, text string")

    found = decontamination.find_leaks(table(docs, "doc_id"), table(items, "item_id"), coverage=0.5, seed=SEED).collect()
    assert {(r.doc_id, r.item_id): (round(r.coverage, 6), r.n_tiles, r.longest_tile) for r in found} == expected
    assert len(found) == len(expected) > 10
    left = decontamination.without_leaks(table(docs, "doc_id"), table(items, "item_id"), coverage=0.5, seed=SEED)
    assert {r.doc_id for r in left.collect()} == set(range(len(docs))) - {d for d, _ in expected}


def test_one_repeated_word_takes_bounded_memory():
    items = decontamination.Items([7, 8], pa.array(["word " * 200, "word " * 9 + "other " * 200]), seed=5)
    text = pa.array(["word " * 2_000_000])
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert list(items.leaks(text, 0.5)) == [(0, 0, 1.0, 1, 200)]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1 << 20  # KB


def test_languages_of_long_texts_are_added_up_in_pieces(spark, monkeypatch):
    known = [("the cat sat on the mat", "en"), ("le chat est sur la table", "fr")]
    model = language.fit(spark.createDataFrame(known * 5, "text string, lang string"))
    texts = ["the cat", None, "", "a", "sur la table " * 30, "12", "mat on the cat le", "x" * 50, ""]

    def labels():
        return [column.to_pylist() for column in language._labels(texts, language._letters(), model.traits, model.lookup)]

    whole = labels()
    for piece in (1, 2, 5, 64):
        monkeypatch.setattr(language, "_PIECE", piece)
        lang, score, rejected = labels()
        assert (lang, rejected) == (whole[0], whole[2]) and score == pytest.approx(whole[1])
    monkeypatch.undo()
    texts = ["the cat " * 1_300_000]
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert labels()[0] == ["en"]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1 << 20  # KB
