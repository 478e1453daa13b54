"""URL verdicts and spot fingerprints against plain versions. All URLs and texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from faultscope.llm import fingerprints, urls

RULES = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/es/", "block")]


def parts(url):
    if "://" not in (url or ""):
        return "", "", ""
    rest = url.split("://", 1)[1].split("#")[0]
    address, _, query = rest.partition("?")
    host, slash, path = address.partition("/")
    return host.lower(), slash + path, query


def canonical(url):
    host, path, query = parts(url)
    left = "&".join(p for p in query.split("&") if not re.fullmatch("utm_.*|ref|fbclid|gclid", p.split("=")[0])).rstrip("&")
    return host.removeprefix("www.") + path.rstrip("/") + ("?" + left if left else "")


def test_verdicts_equal_plain_rules_and_list(spark):
    draw = random.Random(6)

    def url():
        query = "&".join(draw.choices(["a=1", "b", "utm_source=x", "ref=y", "gclid", "refer=1"], k=draw.randint(0, 3)))
        return draw.choice(["http://", "https://"]) + draw.choice(["", "www.", "WWW.", "m."]) + draw.choice(["shop.com", "Bad.org", "x.net", "notcom"]) + draw.choice(
            ["", "/", "/en/", "/en/a", "/es/b/", "/c//"]) + draw.choice(["", "?" + query]) + draw.choice(["", "#top", "#a?b/c"])

    pages = [(i, url()) for i in range(400)] + [(400, None), (401, ""), (402, "no scheme"), (403, "://"), (0, "http://bad.org/en/a")]
    listed = [url() for _ in range(40)] + [None, "no scheme"]
    known = {canonical(u) for u in listed} - {""}
    expected = []
    for i, u in pages:
        host, path, _ = parts(u)
        fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
        rule = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
        hit = canonical(u) in known
        expected.append((i, host, path, rule and rule[0] + rule[1], rule[2] if rule else "block" if hit else "allow", hit))
    table = spark.createDataFrame(pages, "page_id long, url string").selectExpr("*", "'own' AS verdict", "'own' AS key")
    found = urls.filter_urls(table, spark.createDataFrame([(u,) for u in listed], "url string"), RULES)
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, expected))
    assert len({e[4:] for e in expected}) == 4
    assert urls.filter_urls(table.limit(0), table.select("url"), RULES).isEmpty()
    assert urls.filter_urls(table, table.select("url").limit(0), RULES).where("listed").isEmpty()


def spots(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = [i for i, w in enumerate(words) if w in fingerprints.ANCHORS]
    pieces = [words[a:b] for a, b in zip(starts, starts[1:] + [len(words)]) if b > a + 1]
    following = [p[1:] for p in pieces[1:]] + [[]]
    return {tuple((p + f)[:3]) for p, f in zip(pieces, following)} or {("", *words)}


def test_likeness_equals_plain_spots(spark):
    draw = random.Random(7)
    vocabulary = ["the", "a", "is", "der", "river", "Stone", "été", "7", "green,", "old-town", "theme"]
    texts = [None, "", "...", "the", "river stone"] + [" ".join(draw.choices(vocabulary, k=draw.randint(1, 60))) for _ in range(60)]
    texts += [texts[-1], texts[-1] + " the end of it", "the river is green " * 5000]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, spots string").repartition(3)
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}

    def jaccard(a, b):
        return pytest.approx(len(a & b) / len(a | b))

    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        own = spots(text)
        assert len(found[i].fingerprint.split()) == len(own)
        assert found[i].near_next == jaccard(own, spots(following))
        assert found[i].near_edited == jaccard(own, spots(text[: len(text) - half] + following[:half]))
