"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

The rows of a group (say, a source) are the leaves of a tree in which every three consecutive
nodes have one parent, the digest of theirs joined together. The roots of the groups are the leaves
of one more tree, whose root stands for the dataset.

What is stored are records from a digest to the digests of its children, in segments: six levels of
a tree, with 729 nodes at the bottom. A request for a leaf starts at the root and follows the digits
of the leaf's rank, in base three, down from digest to digest. The children that it passes by are
what a proof consists of; read upwards, they lead from the leaf back to the root. All requests that
go through a segment are answered by one task, so no task ever holds more than a segment.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultscope.llm.shared import broadcast_if_small, keep, stratum

FAN_OUT, SEGMENT_LEVELS = 3, 6
SEGMENT_NODES = FAN_OUT**SEGMENT_LEVELS
ROWS_PER_RANGE = 500_000

PATH = "array<struct<before:string,after:string>>"
_PATH = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
_SEGMENT = "tree string, segment long, levels int, above int, top string, children map<string,array<string>>"


class Manifest(NamedTuple):
    """``leaves``: the rows with ``tree, rank, height, subroot, root``; ``layers`` and ``top_layers``:
    the segments of the groups' trees and of the tree over their roots, from the leaves upwards;
    ``subroots``: the leaves of the latter."""

    leaves: DataFrame
    layers: list[DataFrame]
    subroots: DataFrame
    top_layers: list[DataFrame]


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row, in lowercase hex. Each value is written as text after its length in bytes,
    and NULL as ``-``, so different rows are never written alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Stored ``rows`` with their ``rank`` within ``tree`` and the ``height`` of that tree.

    Rows are sorted in ranges, so a large group is spread over tasks; counts per range give each its start.
    """
    ranges = 1 + rows.count() // ROWS_PER_RANGE
    ordered = rows.repartitionByRange(ranges, "tree", *order).sortWithinPartitions("tree", *order)
    # The number of the range and, in the lower 33 bits, the place in it.
    ordered = keep(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)), "manifest-order")
    runs = ordered.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    height = F.size(F.filter(F.sequence(F.lit(0), F.lit(40)), lambda i: F.pow(F.lit(float(FAN_OUT)), i) < F.col("total")))
    runs = runs.withColumns({"total": F.sum("n").over(whole), "start": F.sum("n").over(whole.orderBy("range")) - F.col("n")})
    runs = keep(runs.select("tree", "range", "first", "start", height.alias("height")), "manifest-ranges")
    placed = ordered.join(broadcast_if_small(runs, 256), ["tree", "range"])
    return placed.withColumn("rank", F.col("start") + F.col("at") - F.col("first")).drop("at", "range", "first", "start")


def _digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _segment(table: pa.Table) -> pa.Table:
    """One segment from its bottom nodes (``tree, segment, rank, digest, above``)."""
    table = table.sort_by("rank")
    nodes, left = table["digest"].to_pylist(), table["above"][0].as_py()
    levels, children = min(left, SEGMENT_LEVELS), {}
    for _ in range(levels):
        runs = [nodes[i : i + FAN_OUT] for i in range(0, len(nodes), FAN_OUT)]
        nodes = [_digest(run) for run in runs]
        children.update(zip(nodes, runs))
    row = {"tree": table["tree"][0].as_py(), "segment": table["segment"][0].as_py(), "levels": levels, "above": left - levels, "top": nodes[0], "children": list(children.items())}
    kinds = [("tree", pa.string()), ("segment", pa.int64()), ("levels", pa.int32()), ("above", pa.int32()), ("top", pa.string()), ("children", pa.map_(pa.string(), pa.list_(pa.string())))]
    return pa.Table.from_pylist([row], pa.schema(kinds))


def _layers(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The segments above ``leaves`` (``tree, rank, height, digest``), lowest layer first, and the root
    of each tree (``tree, digest``)."""
    nodes = leaves.select("tree", "rank", "digest", F.col("height").alias("above"))
    roots, layers = nodes.where("above = 0").select("tree", "digest"), []
    for _ in range(0, leaves.agg(F.max("height")).first()[0] or 0, SEGMENT_LEVELS):
        bottom = nodes.where("above > 0").withColumn("segment", F.floor(F.col("rank") / SEGMENT_NODES))
        layers.append(keep(bottom.groupBy("tree", "segment").applyInArrow(_segment, _SEGMENT), "manifest-records"))
        nodes = layers[-1].select("tree", F.col("segment").alias("rank"), F.col("top").alias("digest"), "above")
        roots = roots.unionByName(nodes.where("above = 0").select("tree", "digest"))
    return layers, roots


def build_manifest(rows: DataFrame, group: str = "source", order: str = "doc_id", digest: str = "leaf") -> Manifest:
    """Store the manifest of ``rows``, which have their :func:`row_digest` in column ``digest``.

    Groups follow each other in the order of their UTF-8 bytes, NULL first; the rows of a group by
    ``order``, rows that agree in it by their digest. Repeated rows are leaves of their own. All
    other columns stay with the leaves; they should be short, and those named ``tree``, ``rank``,
    ``height``, ``subroot``, ``root`` or ``path`` are replaced. An empty table has no root.
    """
    own = rows.drop("tree", "rank", "height", "subroot", "root", "path").withColumn("tree", stratum(group))
    leaves = keep(_placed(keep(own, "manifest-leaves"), [order, digest]), "manifest-ranks")
    layers, subroots = _layers(leaves.withColumnRenamed(digest, "digest") if digest != "digest" else leaves)
    # The tree on top has the groups as leaves; its only group is named by the empty text.
    subroots = keep(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), "manifest-subroots")
    subroots = keep(_placed(subroots, ["group"]), "manifest-subroot-ranks")
    top_layers, roots = _layers(subroots)
    root = roots.first()
    named = broadcast_if_small(subroots.select(F.col("group").alias("tree"), F.col("digest").alias("subroot")), 256)
    leaves = leaves.join(named, "tree").withColumn("root", F.lit(root["digest"] if root else None).cast("string"))
    return Manifest(leaves, layers, subroots, top_layers)


def _descend(requests: pa.Table, segments: pa.Table) -> pa.Table:
    """The path of each requested node of a segment: up to the segment's top, then on to the root."""
    paths = []
    if requests.num_rows:
        children, levels = dict(segments["children"][0].as_py()), segments["levels"][0].as_py()
        top, onwards = segments["top"][0].as_py(), segments["onwards"][0].as_py()
        for rank in requests["rank"].to_pylist():
            node, path = top, []
            for level in reversed(range(levels)):
                run, digit = children[node], rank // FAN_OUT**level % FAN_OUT
                path.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1 :])})
                node = run[digit]
            paths.append(path[::-1] + onwards)
    return requests.append_column("path", pa.array(paths, _PATH))


def _paths(layers: list[DataFrame], leaves: DataFrame, roots: DataFrame) -> DataFrame:
    """``leaves`` (``tree, rank, height`` and others) with the ``path`` from each to the root above all trees.

    ``roots`` has the path that goes on from the root of each tree: ``tree, onwards``.
    """
    onwards = None
    for depth in reversed(range(len(layers))):
        segments = layers[depth]
        known = segments.where("above = 0").join(roots, "tree")
        if onwards is not None:
            known = known.unionByName(segments.where("above > 0").join(onwards, ["tree", "segment"]).select(*known.columns))
        asked = leaves.where(F.col("height") > SEGMENT_LEVELS * depth)
        if depth:
            asked = asked.select("tree", F.floor(F.col("rank") / SEGMENT_NODES**depth).alias("rank")).distinct()
        asked = asked.withColumn("segment", F.floor(F.col("rank") / SEGMENT_NODES))
        schema = T.StructType([*asked.schema.fields, T.StructField("path", T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())])))])
        found = asked.groupBy("tree", "segment").cogroup(known.groupBy("tree", "segment")).applyInArrow(_descend, schema)
        if depth:
            onwards = keep(found.select("tree", F.col("rank").alias("segment"), F.col("path").alias("onwards")), "manifest-paths")
    alone = leaves.where("height = 0").join(roots, "tree").select(*leaves.columns, F.col("onwards").alias("path"))
    return found.drop("segment").select(*leaves.columns, "path").unionByName(alone) if layers else alone


def inclusion_proofs(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The requested rows of ``manifest.leaves``, all by default, with their ``path`` to the root.

    A step of the path has the joined digests of the nodes left (``before``) and right (``after``) of the own one.
    """
    none = F.array().cast(PATH)
    tops = _paths(manifest.top_layers, manifest.subroots, manifest.subroots.select("tree", none.alias("onwards")).distinct())
    tops = keep(tops.select(F.col("group").alias("tree"), F.col("path").alias("onwards")), "manifest-subroot-paths")
    rows = manifest.leaves if requests is None else requests
    return _paths(manifest.layers, rows, broadcast_if_small(tops, 4096)).drop("tree", "rank", "height")


def path_digest(path: Column) -> Column:
    """One digest for all digests that a path passes by."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along ``path``; it is the manifest's if the row is unchanged."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
