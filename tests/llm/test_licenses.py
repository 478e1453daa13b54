"""Licence scans: places of notices against a plain search, and licence expressions."""

from __future__ import annotations

import random
import re

import pytest

from faultscope.llm.jobs import COUNTED_NOTICES
from faultscope.llm.licenses import NOTICES, evaluate, scan_licenses


def places(text: str) -> list:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return sorted((i, n) for n in NOTICES for i in range(len(words)) if words[i : i + len(n.split())] == n.split())


def test_places_equal_plain_search(spark):
    draw = random.Random(3)
    parts = ["CC", "BY", "cc by", "-", "NC", "General", "Public License", "lesser", "all rights", "reserved", "é", " ", "\n", "MIT license"]
    texts = [draw.choice(["", " "]).join(draw.choice(parts) + draw.choice([" ", "-", ".", ""]) for _ in range(40)) for _ in range(60)]
    texts += ["", None, "cc by cc by cc by", "CC BY " * 50_000]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert sorted((f.word, f.notice) for f in row.found) == places(texts[row.doc_id] or "")


def test_labels_and_restriction(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "GNU Lesser General Public License",
        "Copyright. All rights reserved.",
        "All rights reserved. Released under the MIT License.",
        "# SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND Apache-2.0 */",
        "nothing here",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    got = {r.doc_id: (r.labels, r.restriction) for r in scan_licenses(docs).collect()}
    assert got == {
        0: (["cc-by", "cc-by-nc"], 0.9),
        1: (["gpl", "lgpl"], 0.4),
        2: (["reserved"], 1.0),
        3: (["mit", "reserved"], 0.1),
        4: (["apache", "gpl", "mit"], 0.1),
        5: ([], 0.0),
    }
    assert set(COUNTED_NOTICES) <= set(NOTICES)


@pytest.mark.parametrize(
    "expression, names, restriction",
    [
        ("mit", {"mit"}, 0.1),
        ("mit or gpl-3.0-or-later and cc-by-nc-4.0", {"mit", "gpl", "cc-by-nc"}, 0.1),
        ("(mit or gpl-3.0-or-later) and cc-by-nc-4.0", {"mit", "gpl", "cc-by-nc"}, 0.9),
        ("gpl-2.0+ with classpath-exception-2.0 and mpl-2.0", {"gpl", "mpl"}, 0.4),
        ("gpl-2.0 or", {"gpl"}, 0.6),
        ("(gpl-2.0 or (mit", {"gpl", "mit"}, 0.1),
        ("mit text that follows and more", {"mit"}, 0.1),
        ("house-rules-1", {"other"}, 0.5),
        (") and", {"other"}, 0.5),
        ("", {"other"}, 0.5),
    ],
)
def test_expressions(expression, names, restriction):
    assert evaluate(expression) == (names, restriction)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id int, text string")).count() == 0
