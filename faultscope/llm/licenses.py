"""Licence scans: notices and licence tags in texts, and how strongly they restrict reuse.

An Aho-Corasick automaton finds all notices and tag names in one pass over the words of a text. A tag
is followed by a licence expression such as ``(MIT OR Apache-2.0) AND GPL-2.0 WITH
Classpath-exception-2.0``; a shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
from typing import Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

# Notices as words in lower case, and the licence that each stands for.
NOTICES = {
    "all rights reserved": "reserved",
    "affero general public license": "agpl",
    "apache license": "apache",
    "boost software license": "boost",
    "bsd license": "bsd",
    "cc by": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0": "cc0",
    "creative commons attribution": "cc-by",
    "eclipse public license": "epl",
    "general public license": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit license": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "public domain": "public-domain",
    "redistribution and use in source and binary forms": "bsd",
}
# How strongly a licence restricts reuse, from 0 (not at all) to 1.
RESTRICTION = {
    "cc0": 0.0, "public-domain": 0.0, "apache": 0.1, "boost": 0.1, "bsd": 0.1, "isc": 0.1, "mit": 0.1, "cc-by": 0.2,
    "epl": 0.4, "lgpl": 0.4, "mpl": 0.4, "cc-by-sa": 0.5, "other": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nd": 0.8, "cc-by-nc": 0.9,
    "reserved": 1.0,
}
TAGS = {"spdx license identifier": "spdx-license-identifier", "license expression": "license-expression"}

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
# Bytes that are no words become spaces; A-Z becomes a-z. Bytes of non-ASCII characters are words.
_WORD_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_FOUND = pa.list_(pa.struct([("notice", pa.string()), ("label", pa.string()), ("word", pa.int64())]))


def licence_of(identifier: str) -> str:
    """The licence that a lower-case identifier such as ``gpl-2.0-only`` names; ``other`` if unknown."""
    parts = identifier.rstrip("+.").split("-")
    return next((name for n in range(len(parts), 0, -1) if (name := "-".join(parts[:n])) in RESTRICTION), "other")


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences named in a lower-case licence expression, and the restriction that it leaves.

    Of licences joined by ``or`` the user takes the least restrictive; joined by ``and``, all hold. An
    exception (``with``) halves the restriction. Reading stops where the expression can't go on, so text
    behind it does no harm. Without any licence the result is ``other``.
    """
    names: set[str] = set()
    values: list[float] = []
    operators: list[str] = []

    def reduce() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append({"or": min(left, right), "and": max(left, right), "with": left / 2}[operator])

    operand_next = True
    for token in _TOKEN.findall(expression):
        if token in PRECEDENCE and not operand_next:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                reduce()
            operators.append(token)
            operand_next = True
        elif token == "(" and operand_next:
            operators.append(token)
        elif token == ")" and not operand_next and "(" in operators:
            while operators[-1] != "(":
                reduce()
            operators.pop()
        elif token not in PRECEDENCE and token not in "()" and operand_next:
            exception = bool(operators) and operators[-1] == "with"
            if not exception:
                names.add(licence_of(token))
            values.append(0.0 if exception else RESTRICTION[licence_of(token)])
            operand_next = False
        else:
            break
    # Open brackets end here, and an operator without a right side is left out.
    operators[:] = [o for o in operators if o != "("][: max(len(values) - 1, 0)]
    while operators:
        reduce()
    return (names, values[0]) if values else ({"other"}, RESTRICTION["other"])


def _automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in [*notices, *TAGS]:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(text: str, automaton: ahocorasick.Automaton, notices: Mapping[str, str]) -> tuple[int, list[dict], list[str], float]:
    """The number of words, all notices with their first word, the licences, and the restriction."""
    spaced = re.sub(b"  +", b" ", b" " + text.encode().translate(_WORD_BYTES) + b" ").decode()
    places, tags, word, upto = [], set(), 0, 1
    for end, phrase in automaton.iter(spaced):
        word += spaced.count(" ", upto, end + 1)
        upto = end + 1
        first = word - phrase.count(" ") - 1
        if phrase in TAGS:
            tags.add(TAGS[phrase])
        else:
            places.append((first, word, phrase))
    labels, granted = {notices[phrase] for _, _, phrase in places}, []
    reach = 0
    for first, last, phrase in sorted(places, key=lambda p: (p[0], -p[1])):
        if last > reach:  # a notice inside a longer one says nothing of its own
            reach = last
            granted.append((notices[phrase], RESTRICTION.get(notices[phrase], RESTRICTION["other"])))
    if tags:
        for tag in re.finditer(rf"(?:{'|'.join(sorted(tags))})[ \t]*:([^\r\n]*)", text.lower()):
            names, restriction = evaluate(tag[1])
            labels |= names
            granted.append(("", restriction))
    # All rights are reserved only as far as no licence is granted.
    licences = [restriction for label, restriction in granted if label != "reserved"] or [restriction for _, restriction in granted]
    found = [{"notice": phrase, "label": notices[phrase], "word": first} for first, _, phrase in sorted(places)]
    return spaced.count(" ") - 1, found, sorted(labels), max(licences, default=0.0)


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Licence notices and tags in each row of ``docs`` (``doc_id, text``).

    Words are runs of ASCII letters and digits and of non-ASCII characters; A-Z is lower-cased. Returns
    ``doc_id, n_words, found, labels, restriction``: ``found`` has every place of every notice with
    its ``notice, label, word`` (counted from 0), overlapping ones included; ``labels`` the licences of
    notices and tags, sorted. All licences found hold together, so the strongest decides on
    ``restriction``, which is 0 where nothing was found. A NULL text is empty; repeated rows each give a
    row; an empty table gives none; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(notices)
        for batch in batches:
            rows = [_scan(text.as_py() or "", automaton, notices) for text in batch["text"]]
            counts, found, labels, restriction = zip(*rows) if rows else ([], [], [], [])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(found, _FOUND), pa.array(labels, pa.list_(pa.string())), pa.array(restriction, pa.float64())],
                names=["doc_id", "n_words", "found", "labels", "restriction"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, found array<struct<notice:string,label:string,word:long>>, labels array<string>, restriction double"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
