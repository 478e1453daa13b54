"""Text operators against brute-force versions, on small tables with NULLs, ties and repeats.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from faultscope.llm import decontamination, fingerprints, language, line_dedup, merkle, mixing, ngram_join, repeats, sharding, urls
from faultscope.llm.components import connected_components
from faultscope.llm.cuckoo import CuckooFilter
from faultscope.llm.words import words_of

DOCS = "doc_id long, text string, source string, lang string"


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(400)]
    shared = " ".join(draw.choices(vocabulary, k=40))
    out = [(0, None, None, None), (1, "", "s0", "aa"), (2, " \t\n ", "s0", "aa"), (3, "one two", "s1", "aa"), (4, "One\ttwo", "s1", "bb")]
    base = draw.choices(vocabulary, k=150)
    for i in range(5, 60):
        if i % 3 == 0:  # near copies of one text
            words = list(base)
            for _ in range(i % 4):
                words[draw.randrange(len(words))] = "changed"
        else:
            words = draw.choices(vocabulary, k=draw.randint(1, 200))
        if i % 5 == 0:
            words += ["Tail:", shared]
        out.append((i, "\n".join(" ".join(words[k : k + 12]) for k in range(0, len(words), 12)) + ("\n  " + shared if i % 7 == 0 else ""), f"s{i % 3 % 2}", "aa"))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def test_word_hashes_agree_with_words():
    texts = ["Aa b\tcc", "", None, " cc  aa ", "x" * 70000 + " b", "é ü y"]
    hashes = {}
    for w in words_of(pa.array(texts), group_bytes=10):
        for i in range(w.first, w.last):
            found = w.hashes[w.bounds[i - w.first] : w.bounds[i - w.first + 1]].tolist()
            words = split_words(texts[i])
            assert len(found) == len(words)
            for h, word in zip(found, words):
                assert hashes.setdefault(word, h) == h
    assert len(set(hashes.values())) == len(hashes)


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 1), (7, 7), (8, 9), (20, 9)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(1, 1), (3, 1), (4, 1), (5, 1), (8, 8), (9, 8), (20, 8)}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_ngram_components_equal_brute_force(docs, rows, words, percent):
    sets = {}
    for i, text, *_ in rows:
        w = split_words(lowered(text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs, words, percent).collect()}
    assert found == {i: (len(sets[i]), find(i)) for i in sets}


def test_similar_texts_are_linked_if_all_their_equal_parts_are_empty(spark):
    # Texts 11330 and 13235 are picked so that each of their few rare shingles' parts has a difference.
    passage = " ".join(f"common{i}" for i in range(42))
    texts = [f"{passage} " + " ".join(f"w{seed}x{i}" for i in range(n)) for seed in (11330, 13235) for n in (40, 32)]
    texts += [f"{passage} " + " ".join(f"other{k}x{i}" for i in range(40)) for k in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.component_id for r in ngram_join.ngram_components(docs, 3, 90).collect()}
    assert found == {i: i for i in range(len(texts))} | {1: 0, 3: 2}


@pytest.mark.parametrize("vocabulary,smallest,largest", [(30, 5, 20), (90, 40, 80)])
def test_prefix_tree_equals_set_arithmetic(vocabulary, smallest, largest):
    draw = random.Random(1)
    sets = [np.array(sorted(draw.sample(range(vocabulary), draw.randint(smallest, largest)))) for _ in range(60)]
    sets += [s[: len(s) - n] for s in sets[:10] for n in (1, 2)]  # the same beginning, up to the end
    tree = ngram_join.PrefixTree(sets, vocabulary)
    for q in sets[:20]:
        expected = {i for i, s in enumerate(sets) if 100 * len({*s} & {*q}) >= 60 * len({*s} | {*q})}
        assert set(tree.similar_to(q, len(q), 60).tolist()) == expected


def test_repeated_passages_equal_brute_force(docs, rows):
    counts, size = Counter(), 35
    for _, text, *_ in rows:
        w = split_words(text)
        counts.update(tuple(w[k : k + size]) for k in range(len(w) - size + 1))
    for r in repeats.remove_repeats(docs, size).collect():
        w = split_words(rows[r.doc_id][1])
        gone = {k + j for k in range(len(w) - size + 1) if counts[tuple(w[k : k + size])] > 1 for j in range(size)}
        assert (r.n_words, r.n_removed, r.text) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_repeats_inside_one_periodic_text(spark):
    text = " ".join(["a", "b", "c"] * 20)
    one = repeats.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string"), 35).first()
    assert (one.n_removed, one.text) == (60, "")


def test_common_lines_and_reversible_index(docs, rows):
    index = line_dedup.build_index(docs, 40, 5)
    holders: dict[str, set] = {}
    keys = {i: [lowered(x.strip(" \t\n\x0b\x0c\r")) for x in (t or "").split("\n")] for i, t, *_ in rows}
    for i, ks in keys.items():
        for k in ks:
            holders.setdefault(k, set()).add(i)
    for r in line_dedup.drop_common_lines(docs, index).collect():
        lines = (rows[r.doc_id][1] or "").split("\n")
        kept = [x for x, k in zip(lines, keys[r.doc_id]) if len(k) < 40 or len(holders[k]) < 5 or r.doc_id == max(holders[k])]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    half = line_dedup.build_index(docs.where("doc_id % 2 = 0"), 40, 5)
    whole = line_dedup.update_index(half, added=docs.where("doc_id % 2 = 1"))
    back = line_dedup.update_index(whole, removed=docs.where("doc_id % 2 = 1"))
    assert sorted(map(tuple, whole.counts.collect())) == sorted(map(tuple, index.counts.collect()))
    assert sorted(map(tuple, back.counts.collect())) == sorted(map(tuple, half.counts.collect()))
    assert line_dedup.drop_common_lines(docs, whole).exceptAll(line_dedup.drop_common_lines(docs, index)).isEmpty()


def test_cuckoo_filter_never_misses():
    draw = random.Random(3)
    held = [draw.getrandbits(64) for _ in range(3000)]
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(held).to_bytes())
    assert cuckoo.may_hold(np.array(held, dtype=np.uint64)).all()
    for h in held[:1500]:
        cuckoo.remove(h)
    assert cuckoo.may_hold(np.array(held[1500:], dtype=np.uint64)).all()
    assert cuckoo.may_hold(np.array([draw.getrandbits(64) for _ in range(3000)], dtype=np.uint64)).mean() < 0.01


def test_leaks_are_found_when_reordered(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    swapped = "Well: theta iota kappa lambda mu! x y ALPHA beta, gamma delta epsilon."
    docs = spark.createDataFrame([(1, f"so {item} then"), (2, swapped), (3, "alpha beta gamma delta epsilon"), (4, None), (5, "too short")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.coverage, 3), r.n_tiles, r.longest_tile) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 1): (1.0, 1, 12), (2, 1): (0.833, 2, 5)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, benchmark).collect()} == {3, 4, 5}


def test_languages_by_held_out_accuracy(spark):
    draw = random.Random(9)
    parts = {"xx": ["the", "ing", "and", "wh"], "yy": ["ñe", "os", "ci", "lla"]}
    rows = [(i, " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(30)), lang) for i in range(80) for lang in parts]
    model = language.fit(spark.createDataFrame([r for r in rows if r[0] < 60], "doc_id long, text string, lang string"))
    odd = [(900, None, "xx"), (901, "12 !", "xx"), (902, "жщъ " * 40, "xx")]
    found = language.identify(spark.createDataFrame([r for r in rows if r[0] >= 60] + odd, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0.9 < r.score <= 1 for r in found if r.doc_id < 900)
    assert [(r.lang_pred, r.rejected) for r in found if r.doc_id in (900, 901)] == [("und", True)] * 2
    assert [r.rejected for r in found if r.doc_id == 902] == [True]


def test_languages_with_thousands_of_characters(spark):
    # Made-up text: frequent and rare words of two characters, out of 3,500 characters.
    draw = np.random.default_rng(4)
    words = 0x4E00 + draw.integers(0, 3500, (20000, 2))
    weights = 1 / np.arange(10, 20010)
    codes = words[draw.choice(len(words), 1_000_000, p=weights / weights.sum())].astype(np.uint16)
    texts = [c.tobytes().decode("utf-16-le") for c in np.split(codes, 1000)]
    docs = spark.createDataFrame([(i, t, "zz") for i, t in enumerate(texts)], "doc_id long, text string, lang string").repartition(4).cache()
    model = language.fit(docs)
    seen = Counter(t[k : k + 4] for t in texts for k in range(len(t) - 3))
    assert model.sequences.where("size = 4 AND n > 0").count() >= len(seen) > 300_000
    assert language.identify(docs, model).where("rejected").count() == 0


def test_languages_are_the_same_with_a_joined_model(spark, docs, rows):
    other = spark.createDataFrame([(100 + i, "жщъ ыэ " * i, "s", "ru") for i in range(9)] + [(200, "ωψ", "s", None)], DOCS)
    both = docs.unionByName(other).unionByName(other)
    sent, joined = language.fit(both), language.fit(both, broadcast_bytes=0)
    assert sent.lookup is not None and joined.lookup is None
    one, two = (sorted(map(repr, language.identify(both, m).selectExpr("doc_id", "text", "lang", "lang_pred", "round(score, 5)", "rejected").collect())) for m in (sent, joined))
    assert one == two and len(one) == len(rows) + 20


def test_shards_are_even_and_mixed(docs, rows):
    found = sharding.assign_shards(docs, 4).collect()
    assert len(found) == len(rows)
    for s in range(4):
        own = [r for r in found if r.shard == s]
        assert sorted(r.slot for r in own) == list(range(len(own))) and len(own) in (len(rows) // 4, -(-len(rows) // 4))
        assert abs(sum(r.source == "s0" for r in own) - sum(r[2] == "s0" for r in rows) / 4) <= 2
    placed = sharding.shard_documents(docs.union(docs.limit(1)), 4)
    assert placed.count() == len(rows) + 1 and placed.select("shard", "slot").distinct().count() == len(rows) + 1


def test_mixture_meets_the_repetition_limit(docs, rows):
    tokens = Counter()
    for _, text, source, _ in rows:
        tokens[source] += len(split_words(text))
    mixed = mixing.mix_sources(docs, max_repeats=1.5).collect()
    assert {r.doc_id for r in mixed} == {r[0] for r in rows}
    used = Counter()
    for r in mixed:
        assert r.tokens == len(split_words(r.text)) and r.epoch in (1, 2)
        used[r.source] += r.tokens
    rates = [used[s] / n for s, n in tokens.items() if n]
    assert min(rates) == 1 and max(rates) <= 1.5 + 1e-9
    exponent, weights = mixing.temperature_weights([900, 100], target_entropy=0.6)
    assert 0 < exponent < 1 and abs(-sum(w * np.log(w) for w in weights) - 0.6) < 1e-6


def test_fingerprints_follow_the_text(docs, rows):
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    for (i, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near_edited <= 1
    assert found[0].fingerprint == found[1].fingerprint == found[2].fingerprint


def test_similar_fingerprints_equal_brute_force(spark):
    draw = random.Random(2)
    sets = {i: sorted(draw.sample(range(14), draw.randint(6, 13))) for i in range(40)}
    found = fingerprints.similar_fingerprints(spark.createDataFrame(list(sets.items()), "doc_id long, spots array<long>"))
    first = {}
    for i, s in sets.items():
        first.setdefault(tuple(s), i)
    pairs = {(a, b) for s, a in first.items() for t, b in first.items() if a < b and len({*s} & {*t}) >= 0.8 * len({*s} | {*t})}
    assert {(r.left, r.right) for r in found.collect()} == pairs


def test_url_rules_and_list(spark):
    pages = [(1, "http://A.bad.org/x/?utm_source=f#top"), (2, "https://a.bad.org/x"), (3, "http://a.bad.org/y"), (4, None), (5, "no scheme"), (6, "http://www.shop.com/en/1"), (7, "http://shop.com/en/1")]
    rules = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow")]
    listed = spark.createDataFrame([("https://www.a.bad.org/x",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.filter_urls(spark.createDataFrame(pages, "page_id long, url string"), listed, rules).collect()}
    assert found == {
        1: ("a.bad.org", "/x/", None, "block"),
        2: ("a.bad.org", "/x", None, "block"),
        3: ("a.bad.org", "/y", None, "allow"),
        4: ("", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
        7: ("shop.com", "/en/1", "shop.com/en/", "block"),
    }


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", "body " * (i * 37 % 900)) for i in range(300)], "page_id long, url string, html string")
    records = merkle.warc_records(pages).cache()
    assert merkle.audit_replicas(records, records).isEmpty()
    places = {r.page_id: (r.file, r.offset) for r in records.collect()}
    other = records.where("page_id <> 7").withColumn("record", merkle.F.when(merkle.F.col("page_id") == 200, "damaged").otherwise(merkle.F.col("record")))
    assert {tuple(r) for r in merkle.audit_replicas(records, other).collect()} == {(*places[7], "missing"), (*places[200], "changed")}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert sharding.assign_shards(empty).isEmpty() and mixing.mix_sources(empty).isEmpty()
    assert fingerprints.edited_fingerprints(empty).isEmpty() and repeats.remove_repeats(empty).isEmpty()
    assert ngram_join.ngram_components(empty).isEmpty() and language.identify(empty, language.fit(empty)).isEmpty()
    assert line_dedup.drop_common_lines(empty, line_dedup.build_index(empty)).isEmpty()
    assert decontamination.find_leaks(empty, spark.createDataFrame([], "item_id long, text string")).isEmpty()
