"""Group ordinals and exact quantiles against plain Spark and NumPy."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultscope.operators import ordinal, quantiles
from faultscope.operators.ordinal import time_micros, with_ordinal
from faultscope.operators.quantiles import MEDIAN, exact_quantiles, value_counts
from tests.conftest import READINGS_DDL, hours


def test_ordinal_matches_row_number(spark):
    rng = random.Random(1)
    rows = [(f"s{rng.randint(0, 2)}", hours(rng.randint(0, 500)), "x", float(rng.randint(0, 9))) for _ in range(2000)]
    df = spark.createDataFrame(rows, READINGS_DDL)
    order = [F.col("timestamp").asc(), F.col("value").asc()]
    for bucket in (3, 50, 10_000):
        got = with_ordinal(df, ["series_id"], "timestamp", order, "o", rows_per_bucket=bucket)
        ref = got.withColumn("rn", F.row_number().over(Window.partitionBy("series_id").orderBy(*order)) - 1)
        # Rows tied on every ordering column are interchangeable: compare their multisets.
        pairs = ref.select("series_id", "timestamp", "value", "o").collect()
        want = ref.select("series_id", "timestamp", "value", "rn").collect()
        assert sorted(tuple(r) for r in pairs) == sorted(tuple(r) for r in want)
    glob = with_ordinal(df, [], "timestamp", order + [F.col("series_id").asc()], "o", rows_per_bucket=7)
    assert sorted(r.o for r in glob.collect()) == list(range(2000))


def test_a_stray_time_or_a_burst_leaves_no_crowded_part(spark):
    regular = [("a", hours(i), "x", 0.0) for i in range(3000)]
    burst = [("b", hours(0) + dt.timedelta(microseconds=i), "x", 0.0) for i in range(2000)] + [("b", hours(9000), "x", 0.0)]
    df = spark.createDataFrame(regular + [("a", dt.datetime(1970, 1, 1), "x", 0.0), ("c", None, "x", 0.0)] + burst, READINGS_DDL)
    one_bucket = df.withColumn("_bk", F.lit(0))
    _, sizes = ordinal._with_parts(one_bucket, ["series_id"], time_micros("timestamp"), 100)
    assert sizes.agg(F.sum("_n"), F.max("_n") < 200).first() == (5003, True)

    got = with_ordinal(df, ["series_id"], "timestamp", [F.col("timestamp").asc()], "o", rows_per_bucket=100)
    want = F.row_number().over(Window.partitionBy("series_id").orderBy("timestamp")) - 1
    assert got.where(F.col("o") == 0).count() == 3
    assert got.withColumn("rn", want).where(F.col("o") != F.col("rn")).isEmpty()


def test_time_micros_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00.000001",), ("2024-03-10 01:30:00",)], "t string")
        got = [r.m for r in df.select(time_micros(F.col("t").cast("timestamp_ntz")).alias("m")).collect()]
        assert got[0] - got[1] == 3_600_000_001
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


@pytest.mark.parametrize("seed,split_above", [(0, 1_000_000), (1, 20), (2, 0)])
def test_exact_quantiles_match_numpy(spark, seed, split_above):
    rng = np.random.default_rng(seed)
    rows = []
    for key, most in [("a", 2), ("b", 60), (None, 60), ("d", 3000)]:
        n = int(rng.integers(1, most))
        vals = np.round(rng.normal(0, 3, n), 1)  # rounding makes ties common
        rows += [(key, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "k string, v double")
    got = exact_quantiles(value_counts(df, ["k"], "v"), ["k"], "v", "_c", {"med": MEDIAN, "q1": 0.25, "q3": 0.75}, split_above).collect()
    assert len(got) == 4
    for r in got:
        vals = np.array([v for k, v in rows if k == r.k])
        assert r.n_values == len(vals)
        assert r.med == pytest.approx(np.median(vals), abs=1e-9)
        assert r.q1 == pytest.approx(np.quantile(vals, 0.25), abs=1e-9)
        assert r.q3 == pytest.approx(np.quantile(vals, 0.75), abs=1e-9)


def test_a_large_key_is_ordered_in_ranges(spark):
    df = spark.range(20_000).select(F.lit("a").alias("k"), F.col("id").cast("double").alias("v"), F.lit(1).alias("_c"))
    edges = quantiles._range_edges(df, ["k"], "v", split_above=1000)
    wanted = (F.col("_start") <= 7000) & (F.col("_end") > 7000)
    rows = quantiles._positions_in_ranges(df, ["k"], "v", "_c", edges, wanted).collect()
    assert len(rows) < 200  # of 20,000: only the range around the wanted position
    assert [r.v for r in rows if r._start == 7000] == [7000.0]


def test_rows_of_small_groups_are_not_counted_again(spark, monkeypatch):
    df = spark.createDataFrame([("a", hours(i), "x", 0.0) for i in (3, 1, 2)] + [("a", None, "x", 0.0), ("b", None, "x", 0.0)], READINGS_DDL)
    monkeypatch.setattr(ordinal, "_sizes_of", None)
    found = with_ordinal(df, ["series_id"], "timestamp", [F.col("timestamp").asc_nulls_first()], "o").collect()
    assert {(r.series_id, r.timestamp, r.o) for r in found} == {("a", None, 0), *(("a", hours(i), i) for i in (1, 2, 3)), ("b", None, 0)}
