"""Isolation forest: the properties the detector promises."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from faultscope.operators.forest import average_path, grow_forest, isolation_forest, training_pool
from tests.conftest import readings_df

ONE_OUTLIER = [1.0, 2.0, 1.5, 2.5, 1.8, 100.0, 2.2, 1.9, 2.1, 2.3]


def test_average_path():
    assert average_path(1) == 0.0 and average_path(2) == 1.0
    assert abs(average_path(256) - 10.244770920116851) < 1e-9


def test_outlier_scores_highest_and_is_flagged(spark):
    out = isolation_forest(readings_df(spark, ONE_OUTLIER)).orderBy("timestamp_start").collect()
    scores = [r.score for r in out]
    assert scores[5] == 1.0 and out[5].is_anomaly
    assert min(scores) == 0.0 and all(0.0 <= s <= 1.0 for s in scores)
    assert sum(r.is_anomaly for r in out) == 1


def test_repeatable_small_and_missing(spark):
    df = readings_df(spark, ONE_OUTLIER + [None, float("nan")]).unionByName(readings_df(spark, [3.0], "single"))
    a = sorted(tuple(r) for r in isolation_forest(df).collect())
    b = sorted(tuple(r) for r in isolation_forest(df.repartition(5)).collect())
    assert a == b
    single = [r for r in a if r[1] == "single"]
    assert single[0][4] == 0.0 and not single[0][5]
    assert sum(1 for r in a if r[4] is None) == 2


def test_flags_about_a_tenth(spark, sf0001):
    r = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    out = isolation_forest(r)
    agg = out.agg(F.count_if("is_anomaly").alias("f"), F.count("score").alias("n"), F.min("score").alias("lo"), F.max("score").alias("hi")).first()
    assert 0.0 <= agg.lo and agg.hi <= 1.0
    assert agg.f <= 0.12 * agg.n


def test_a_large_key_is_sampled_over_all_its_values(spark):
    one_each = spark.range(50_000).select(F.col("id").cast("double").alias("_v"), F.lit(1).cast("long").alias("_c"))
    repeated = spark.range(1).select(F.lit(-1.0).alias("_v"), F.lit(50_000).cast("long").alias("_c"))
    counts = one_each.unionByName(repeated).select(F.lit("s").alias("series_id"), F.lit("x").alias("signal"), "_v", "_c")
    sizes = counts.groupBy("series_id", "signal").agg(F.sum("_c").alias("_m"))
    pool = training_pool(counts, sizes, n_estimators=10, seed=1).toPandas()
    assert abs(pool["_places"].sum() - 5120) < 300
    assert abs(pool.loc[pool["_v"] == -1.0, "_places"].sum() - 2560) <= 1  # half of all rows
    assert abs(pool.loc[pool["_v"] >= 0, "_v"].mean() - 25_000) < 1500

    steps = grow_forest(pool, n_estimators=10, seed=1)
    assert steps["lower_bound"].is_monotonic_increasing and len(steps) <= 10 * 255 + 1


def test_equal_values_score_equally_over_many_steps(spark):
    values = [float((i * 7919) % 1500) / 7 for i in range(3000)]
    rows = isolation_forest(readings_df(spark, values)).collect()
    by_value = {}
    for i, r in enumerate(sorted(rows, key=lambda r: r.timestamp_start)):
        by_value.setdefault(values[i], set()).add((r.score, r.is_anomaly))
    assert len(rows) == 3000 and all(len(found) == 1 for found in by_value.values())
    scores = [r.score for r in rows]
    assert min(scores) == 0.0 and max(scores) == 1.0
    assert 0 < sum(r.is_anomaly for r in rows) <= 300


def test_steps_that_hold_no_value_of_a_whole_key_are_left_out():
    values = [float(i % 40) for i in range(400)]
    pool = pd.DataFrame({"series_id": "s", "signal": "x", "_v": values, "_places": 1, "_m": len(values)})
    steps = grow_forest(pool, n_estimators=100, seed=1)
    assert len(steps) == 40 and steps["lower_bound"].is_monotonic_increasing
    assert steps["step"].tolist() == list(range(40))
