"""The Merkle manifest against a plain tree in memory."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from faultscope.llm import manifest
from faultscope.llm.manifest import build_manifest, folded_root, inclusion_proofs, path_digest, row_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes: list, siblings: list) -> str:
    """The root over ``nodes``; ``siblings[i]`` receives the nodes that the path of leaf i passes by."""
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 3):
            for j in range(start, min(start + 3, len(nodes))):
                for i in members[j]:
                    siblings[i] += nodes[start:j] + nodes[j + 1 : start + 3]
        members = [sum(members[i : i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def expected(rows: list) -> tuple:
    """``(root, {leaf: digest of its path})`` of rows ``doc_id, source, text``."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], digest(*map(written, row))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    own, subroots = {}, []
    for g in order:
        leaves = [leaf for _, leaf in sorted(groups[g])]
        own[g] = (leaves, [[] for _ in leaves])
        subroots.append(plain_tree(leaves, own[g][1]))
    above = [[] for _ in order]
    root = plain_tree(subroots, above)
    return root, {leaf: digest(*path, *above[i]) for i, g in enumerate(order) for leaf, path in zip(*own[g])}


@pytest.mark.parametrize("ranges", [manifest.ROWS_PER_RANGE, 50])
def test_proofs_equal_plain_tree(spark, monkeypatch, ranges):
    monkeypatch.setattr(manifest, "ROWS_PER_RANGE", ranges)
    # One source has over 729 rows, so its tree has two layers of segments; others have one row.
    rows = [(i, "hot" if i % 4 else ["é", "Z", None, "", f"s{i % 8}"][i % 5], None if i % 7 == 0 else f"text {i}\n") for i in range(1200)] + [(5000, "single", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("doc_id", "source", row_digest(*map(F.col, docs.columns)).alias("leaf"), F.lit("own").alias("rank"))
    store = build_manifest(leaves)
    root, proofs = expected(rows)
    got = inclusion_proofs(store).select("leaf", "root", path_digest(F.col("path")).alias("proof"), folded_root(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert len(got) == len(rows)
    assert {(r.root, r.folded) for r in got} == {(root, root)}
    assert {r.leaf: r.proof for r in got} == proofs
    some = inclusion_proofs(store, store.leaves.where("doc_id IN (3, 1199, 5000)")).select("doc_id", path_digest(F.col("path")).alias("proof")).collect()
    assert {r.proof for r in some} == {proofs[digest(*map(written, rows[i]))] for i in (3, 1199, 1200)}


def test_changed_row_leads_elsewhere(spark):
    rows = spark.createDataFrame([(i, "s", f"leaf{i}", f"leaf{i}" if i != 4 else "other") for i in range(10)], "doc_id long, source string, leaf string, later string")
    proofs = inclusion_proofs(build_manifest(rows))
    wrong = proofs.where(folded_root(F.col("later"), F.col("path")) != F.col("root")).collect()
    assert [r.doc_id for r in wrong] == [4]


def test_one_row_repeated_rows_and_none(spark):
    schema = "doc_id long, source string, leaf string"
    alone = inclusion_proofs(build_manifest(spark.createDataFrame([(1, None, "x")], schema))).first()
    assert (alone.root, alone.subroot, alone.path) == ("x", "x", [])
    twice = inclusion_proofs(build_manifest(spark.createDataFrame([(1, "s", "x")] * 2, schema))).collect()
    assert sorted((s.before, s.after) for r in twice for s in r.path) == [("", "x"), ("x", "")]
    assert inclusion_proofs(build_manifest(spark.createDataFrame([], schema))).count() == 0


def test_rows_are_written_unambiguously(spark):
    row = spark.createDataFrame([("a", None, "1:b", 12)], "a string, b string, c string, d int").select(row_digest(*map(F.col, "abcd")).alias("h")).first()
    assert row.h == digest("1:a", "-", "3:1:b", "2:12")
