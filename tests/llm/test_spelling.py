"""Spelling variants against a comparison of all pairs. All words are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from faultscope.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict) -> dict:
    rows, forms = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= 5 * n:
            forms[word] = best
        rows[word] = len(near)
    out = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        out[word] = (forms.get(word), root, n, rows[word], counts[forms[word]] if word in forms else None)
    return out


def occurrences(spark, counts: dict):
    return spark.createDataFrame([(w, i) for w, n in counts.items() for i in range(n)], "word string, n int")


@pytest.mark.parametrize("cell", [spelling.CELL_WORDS, 12])
def test_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    draw = random.Random(5)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(5, 8))) for _ in range(300)}
    counts = {w: draw.choice([3, 5, 6, 25, 30, 150]) for w in sorted(words)}
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(occurrences(spark, counts)).collect()}
    assert got == expected({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})


def test_chain_ties_and_long_words(spark):
    counts = {"lantern": 5, "lanterns": 25, "lanternes": 125, "xanternes": 125, "solitary": 9, "a" * 5000: 25, "a" * 4999 + "b": 5}
    got = {r.word: r for r in spelling.spelling_variants(occurrences(spark, counts)).collect()}
    assert (got["lantern"].form, got["lantern"].root) == ("lanterns", "lanternes")
    assert got["lanternes"].form is None and got["lanternes"].n_near == 2
    assert (got["solitary"].form, got["solitary"].root, got["solitary"].n_near) == (None, "solitary", 0)
    assert got["a" * 4999 + "b"].root == "a" * 5000


def test_no_words_and_null(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("seldom",)], "word string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ab-cÉ 7x\nÀΩz", "w"), (2, None, "w"), (3, "", "w")], "doc_id long, text string, word string")
    found = Counter((r.doc_id, r.word) for r in spelling.letter_runs(docs).collect())
    assert found == Counter([(1, "ab"), (1, "cÉ"), (1, "x"), (1, "À"), (1, "z")])
    assert [r.word for r in spelling.letter_runs(docs, min_chars=2).collect()] == ["ab", "cÉ"]


def test_searches_reach_every_neighbour():
    words = ["banana", "bandana", "cabana", "manana", "banane", "ananas"]
    own = spelling.as_points(words)
    tree, leaves = spelling.grow(own.points, 1)
    reached = {i: set() for i in range(len(words))}
    for leaf, rows, _, _ in spelling.reach(tree, own.points, np.ones(len(words), bool), np.ones(len(words), bool)):
        for i in rows.tolist():
            reached[i] |= set(leaves[leaf].tolist())
    assert all(j in reached[i] for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b))
