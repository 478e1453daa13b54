"""Interval operators against comparisons of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from faultscope.operators.intervals import merge_overlapping, with_inside
from tests.conftest import hours

SPANS = "series_id string, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz, n long"


def random_spans(seed: int, n: int) -> list:
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        series = draw.choice(["hot"] * 8 + ["a", None])
        start = draw.randrange(1500)
        rows.append((series, start, start + draw.choice([0, 0, 1, 2, 5]), i))
    return rows + [("long", 0, 2000, n), ("long", 5, 6, n + 1), ("long", 2000, 2001, n + 2), ("alone", 3, 3, n + 3)]


def frame(spark, rows):
    return spark.createDataFrame([(k, hours(s), hours(e), i) for k, s, e, i in rows], SPANS)


@pytest.mark.parametrize("chunk_rows", [7, 1_000_000])
def test_merged_intervals_equal_connected_pairs(spark, chunk_rows):
    rows = random_spans(1, 400)
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (k, s, e, _) in enumerate(rows):
        for j, (k2, s2, e2, _) in enumerate(rows[:i]):
            if k == k2 and s <= e2 and s2 <= e:
                parent[find(i)] = find(j)
    want = {}
    for i in range(len(rows)):
        want.setdefault(find(i), set()).add(i)
    got = {}
    for r in merge_overlapping(frame(spark, rows), ["series_id"], chunk_rows=chunk_rows).collect():
        got.setdefault((r.series_id, r.merged), set()).add(r.n)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_inside_equals_all_pairs(spark):
    rows = random_spans(2, 150)
    times = [(k, t) for k in ("hot", "a", None, "long", "alone", "none") for t in range(0, 2010, 3)] + [("hot", None), ("alone", 3), ("alone", 4)]
    points = spark.createDataFrame([(k, None if t is None else hours(t), t) for k, t in times], "series_id string, timestamp timestamp_ntz, t int")
    got = {(r.series_id, r.t): r.inside for r in with_inside(points, frame(spark, rows), ["series_id"]).collect()}
    assert got == {(k, t): t is not None and any(k == k2 and s <= t <= e for k2, s, e, _ in rows) for k, t in times}


def test_a_burst_of_intervals_in_one_bucket(spark):
    # A thousand intervals within a second and one a year later share a bucket.
    second = F.expr("make_dt_interval(0, 0, 0, id / 1000)")
    burst = spark.range(1000).select(F.lit("s").alias("series_id"), (F.lit(hours(0)).cast("timestamp_ntz") + second).alias("timestamp_start"))
    burst = burst.withColumn("timestamp_end", F.col("timestamp_start"))
    spans = burst.unionByName(frame(spark, [("s", 9000, 9000, 0)]).drop("n"))
    points = burst.select("series_id", F.col("timestamp_start").alias("timestamp"))
    later = points.select("series_id", (F.col("timestamp") + F.expr("INTERVAL '0.0005' SECOND")).alias("timestamp"))
    assert with_inside(points, spans, ["series_id"]).where("inside").count() == 1000
    assert with_inside(later, spans, ["series_id"]).where("inside").count() == 0


def test_no_intervals(spark):
    none = spark.createDataFrame([], SPANS)
    points = spark.createDataFrame([("a", hours(1))], "series_id string, timestamp timestamp_ntz")
    assert [r.inside for r in with_inside(points, none, ["series_id"]).collect()] == [False]
    assert merge_overlapping(none, ["series_id"]).count() == 0
