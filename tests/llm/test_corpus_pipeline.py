"""Every stage of the corpus pipeline on a small table. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, Tokens string, place int, shard_note string"
WORDS = {"en": "the cat sat on mat with great joy and then went home over hills far away while rain fell".split(),
         "fr": "le chat est sur la table avec une grande joie puis il rentre chez lui sous cette pluie fine".split()}
ITEM = "which river flows through seven valleys before it meets our northern sea near old harbour towns"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)

    def row(i, text, lang, source):
        return (i, text, lang, source, len(text or ""), f"score {i}", f"tokens {i}", i, None)

    out = [row(i, " ".join(draw.choices(WORDS[lang], k=60)), lang, "big" if i % 5 else "small") for i in range(60) for lang in [("en", "fr")[i % 2]]]
    out += [row(100 + i, out[i][1] + " again", "en", "big") for i in range(4)]  # near copies
    out += [row(110, out[7][1], None, None), row(111, None, "en", "big"), row(112, "", "fr", "big"), row(113, "12 + 3", None, "big")]
    out += [row(120, f"{out[2][1]} {ITEM}", "en", "big"), row(121, "ω ψ щ ж " * 40, None, "big")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(stage, spark, docs, tables, rows):
    """The ids that a stage returns; every row must be one of the input, in all of its columns."""
    found = stage(spark, docs, tables)
    assert found.columns == docs.columns
    found = [tuple(r) for r in found.collect()]
    assert set(found) <= set(rows)
    return Counter(r[0] for r in found)


def test_each_filter_drops_its_own_rows_only(spark, docs, tables, rows):
    ids = {r[0] for r in rows}
    assert kept(corpus_pipeline.known_language, spark, docs, tables, rows) == Counter(ids - {111, 112, 113, 121})
    assert kept(corpus_pipeline.without_near_duplicates, spark, docs, tables, rows) == Counter(ids - {100, 101, 102, 103, 110})
    assert kept(corpus_pipeline.without_benchmarks, spark, docs, tables, rows) == Counter(ids - {120})


def test_mixing_repeats_rows_but_loses_none(spark, docs, tables, rows):
    uses = kept(corpus_pipeline.balanced_sources, spark, docs, tables, rows)
    assert set(uses) == {r[0] for r in rows} and max(uses.values()) == 2
    assert all(uses[r[0]] == 1 for r in rows if r[3] == "big")


def test_whole_pipeline(spark, tables, rows):
    found = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows} - {100, 101, 102, 103, 110, 111, 112, 113, 120, 121}
    sizes = Counter(r.shard for r in found)
    assert set(sizes) == set(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(r.score == f"score {r.doc_id}" and r.Tokens == f"tokens {r.doc_id}" for r in found)


def test_stages_on_a_table_without_rows(spark, docs, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), tables).isEmpty()
