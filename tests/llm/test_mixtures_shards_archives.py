"""Mixing, sharding and archive audits against plain versions. All texts and damage are made up for the tests."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from faultscope.llm import merkle, mixing, sharding


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(12)
    out = [(i, " ".join(["wörd"] * draw.randint(1, 40)), source, "own") for i, source in enumerate(["big"] * 300 + ["mid"] * 80 + [None] * 30)]
    return out + [(500, None, "mid", "own"), (501, "", "blank", "own"), (7, out[7][1], "big", "own"), (None, "no id", "mid", "own"), (502, "long " * 400_000, "huge", "own")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns have names that the operators use themselves.
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(4)
    return table.selectExpr("*", "'own' AS shard", "'own' AS weight", "'own' AS rank", "'own' AS n").cache()


def test_sources_are_used_by_the_closed_formula(docs, rows):
    small = [r for r in rows if r[2] != "huge"]
    tokens, longest = Counter(), 40
    for _, text, source, _ in small:
        tokens[source] += len((text or "").split())
    shares = [t for t in tokens.values() if t]
    power = math.log(2.0) / math.log(max(shares) / min(shares))  # one minus the exponent
    mixed = mixing.mix_sources(docs.where("source IS NULL OR source <> 'huge'"), max_repeats=2.0).select("doc_id", "text", "source", "tokens", "epoch", "size", "n").collect()
    used, times = Counter(), Counter()
    for r in mixed:
        assert r.tokens == len((r.text or "").split()) and (r["size"], r.n) == ("own", "own")
        used[r.source] += r.tokens
        times[r.doc_id, r.text, r.source, r.epoch] += 1
    for source, n in tokens.items():
        budget = n * (max(shares) / n) ** power if n else 0
        assert budget - 2 * longest <= used[source] <= budget + 1
    first = Counter({key[:3]: n for key, n in times.items() if key[3] == 1})
    assert first == Counter((i, text, source) for i, text, source, _ in small)


def test_shards_hold_every_row_with_its_size_and_checksum(docs, rows):
    found = sharding.assign_shards(docs, 7).collect()
    expected = Counter((i, source, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, source, _ in rows)
    assert Counter((r.doc_id, r.source, r["size"], r.text_crc32) for r in found) == expected
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    for source, n in Counter(r[2] for r in rows).items():
        held = Counter(r.shard for r in found if r.source == source)
        assert all(abs(held[s] - n / 7) <= 2 for s in range(7))


def test_audit_equals_plain_comparison(spark):
    draw = random.Random(3)
    pages = [(i, None if i % 41 == 0 else f"http://x/{i}", None if i % 17 == 0 else "ä body " * draw.randint(0, 3000)) for i in range(250)]
    pages += [pages[5], pages[5], (None, None, None)]
    records = merkle.warc_records(spark.createDataFrame(pages, "page_id long, url string, html string")).select("file", "offset", "record").collect()
    assert len({r[:2] for r in records}) == len(pages)
    other = [(f, o, record + "!" if draw.random() < 0.03 else record) for f, o, record in records if draw.random() > 0.03]
    other += [(records[0].file, 1 << 33, "added"), (99, 0, "a file of its own")]
    one, two = {r[:2]: r[2] for r in records}, {r[:2]: r[2] for r in other}
    expected = {(*at, "missing" if at not in two else "extra" if at not in one else "changed") for at in one.keys() | two.keys() if one.get(at) != two.get(at)}
    schema = "file long, offset long, record string"
    left, right = spark.createDataFrame(records, schema), spark.createDataFrame(other, schema)
    found = [tuple(r) for r in merkle.audit_replicas(left, right).collect()]
    assert set(found) == expected and len(found) == len(expected) > 10
    assert merkle.audit_replicas(left.limit(0), left.limit(0)).isEmpty()
    assert merkle.audit_replicas(left.limit(0), right).where("status <> 'extra'").isEmpty()
