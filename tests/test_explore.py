"""Selections, thinning, joins, previews and registries on small tables with results worked out by hand.

Signal names that differ by case or a trailing space are different signals throughout.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from faultscope.operators import explore, registry, reports
from faultscope.sources import tables
from tests.conftest import SCORES_DDL, hours

LOG = "series_id string, timestamp timestamp_ntz, signal string, value double, label int, received_at timestamp_ntz"
NAN = float("nan")
PERIODS = "series_id string, signal string, algorithm string, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz, n_points long, mean_score double, max_score double"


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        ("s2", hours(0), "temp", 5.0, 0, hours(1)),
        ("s1", hours(0), "temp", NAN, None, hours(1)),
        ("s1", hours(0), "temp", None, 1, hours(1)),
        ("s1", hours(0), "temp", 7.0, 1, hours(2)),
        ("s1", hours(0), "temp", 7.0, None, hours(2)),
        ("s1", hours(1), "temp", 1.0, 0, hours(1)),
        ("s1", hours(1), "temp", 1.0, 0, hours(1)),
        ("s1", hours(0), "Temp", 100.0, 0, hours(1)),
        ("s1", hours(0), "temp ", 200.0, 0, hours(1)),
        ("s1", hours(0), "flow", math.inf, 0, hours(1)),
        ("s1", hours(2), "flow", 3.0, 0, hours(1)),
    ]
    return spark.createDataFrame(rows, LOG).repartition(3).cache()


def shown(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_select_signals(log):
    assert explore.select_signals(log, ["temp", "flow"]).count() == 9
    assert {r.value for r in explore.select_signals(log, ["temp "]).collect()} == {200.0}
    for nothing in ([], ["TEMP"]):
        with pytest.raises(ValueError):
            explore.select_signals(log, nothing)


@pytest.mark.parametrize("rows_per_bucket", [2, 1_000_000])
def test_downsampling_keeps_every_second_row(log, rows_per_bucket):
    one = explore.downsample_signal(log, "temp", 2.9, rows_per_bucket=rows_per_bucket).orderBy("ordinal").collect()
    # In order: NULL, 7 without a label, 7 with one, NaN, 5 of the second series, then 1 twice.
    assert [(r.ordinal, r.series_id, shown(r.value), r.label) for r in one] == [(0, "s1", None, 1), (2, "s1", 7.0, 1), (4, "s2", 5.0, 0), (6, "s1", 1.0, 0)]
    both = explore.downsample_table(log, ["temp", "flow"], 3, rows_per_bucket=rows_per_bucket).orderBy("ordinal").collect()
    assert [(r.ordinal, r.signal, shown(r.value)) for r in both] == [(0, "flow", math.inf), (3, "temp", 7.0), (6, "temp", 1.0)]
    assert explore.downsample_signal(log, "temp", 0.5).count() == 7


def test_preview(log):
    first = reports.readings_preview(log, 4)
    assert first.columns == ["position", "timestamp", "signal", "value", "label", "received_at"]
    assert [(r.position, r.signal, r.value) for r in first.orderBy("position").collect()] == [(1, "Temp", 100.0), (2, "flow", math.inf), (3, "temp", None), (4, "temp", 7.0)]


def test_anomalies_meet_all_readings_of_their_time(spark, log):
    found = spark.createDataFrame([("s1", "temp", hours(1), hours(1), 9.0, True, "z"), ("s2", "temp", hours(0), hours(0), 4.0, True, "z"), ("s2", "temp", hours(1), hours(1), 4.0, True, "z")], SCORES_DDL)
    got = sorted((r.series_id, r.score, r.value) for r in explore.anomalies_with_values(found, log).collect())
    assert got == [("s1", 9.0, 1.0), ("s1", 9.0, 1.0), ("s2", 4.0, 5.0)]


def test_filter_anomalies(spark):
    rows = [("s", signal, hours(i), hours(i), score, flag, algorithm) for i, (signal, score, flag, algorithm) in enumerate([
        ("a", 3.0, True, "x"), ("a", 3.0, True, "x"), ("a", 2.9, True, "x"), ("a", NAN, True, "x"), ("a", None, True, "x"),
        ("a", 9.0, False, "x"), ("a", 9.0, True, "y"), ("A", 9.0, True, "x"), ("a ", 9.0, True, "x"),
    ])]
    scores = spark.createDataFrame(rows, SCORES_DDL)
    assert sorted(r.timestamp_start for r in explore.filter_anomalies(scores, "a", 3.0, ["x"]).collect()) == [hours(0), hours(1)]
    assert explore.filter_anomalies(scores, "a", 3.0, []).count() == 3


@pytest.fixture(scope="module")
def found(spark):
    rows = [("s2", "temp", "x", 0, 3), ("s1", "temp", "x", 9, 5), ("s1", "temp", "x", 2, 4), ("s1", "Temp", "x", 20, 3), ("s1", "flow", "y", 1, 10)]
    return spark.createDataFrame([(s, g, a, hours(t), hours(t + 1), n, 2.5, 3.0) for s, g, a, t, n in rows], PERIODS)


def test_period_reports(found, log):
    assert {r.timestamp_start for r in explore.filter_periods(found, "temp", []).collect()} == {hours(0), hours(2), hours(9)}
    assert explore.filter_periods(found, "temp", ["y"]).isEmpty()
    summary = {r.algorithm: tuple(r)[1:] for r in reports.period_summary(found).collect()}
    assert summary == {"x": (4, 5, 3, 3.75), "y": (1, 10, 10, 10.0), None: (5, 10, 3, 5.0)}
    first = reports.first_periods(found, 2).collect()
    assert sorted((r.algorithm, r.signal, r.timestamp_start) for r in first) == [("x", "Temp", hours(20)), ("x", "temp", hours(2)), ("y", "flow", hours(1))]
    bands = {(r.signal, r.timestamp_start): (r.band_low, r.band_high) for r in reports.period_bands(found, log).collect()}
    assert len(bands) == 5
    # Values 1 to 7 over all series; a signal with one value gets a band of its own.
    assert bands["temp", hours(0)] == pytest.approx((0.7, 7.3))
    assert bands["Temp", hours(20)] == (99.0, 101.0) and bands["flow", hours(1)] == (2.0, 4.0)


def test_user_detector_gets_batches_with_statistics(spark, log):
    def far_from_median(batch, limit):
        distance = (batch["value"] - batch["med"]).abs()
        return batch[["series_id", "signal"]].assign(timestamp_start=batch["timestamp"], timestamp_end=batch["timestamp"], score=distance, is_anomaly=distance > limit)

    registry.register_detector("far_from_median", far_from_median, in_batches=True)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        scores = registry.run_detector("far_from_median", log.where("signal = 'temp' AND series_id = 's1'"), limit=2.5)
        # Of 7, 7, 1 and 1 the median is 4.
        assert sorted((r.timestamp_start, r.score) for r in scores.where("is_anomaly").collect()) == [(hours(0), 3.0)] * 2 + [(hours(1), 3.0)] * 2
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    with pytest.raises(ValueError):
        registry.register_detector("zscore", far_from_median)
    with pytest.raises(KeyError):
        registry.run_detector("unknown", log)


def test_detectors_are_stacked(log):
    rows = registry.multi_detector_scores(log, ["zscore", "iqr"], {"iqr": {"multiplier": 0.0}})
    assert {r.algorithm: r["count"] for r in rows.groupBy("algorithm").count().collect()} == {"zscore": 11, "iqr": 11}
    # Fences without a margin lie at the quartiles 1 and 7 of the first series' values.
    assert rows.where("algorithm = 'iqr' AND signal = 'temp' AND is_anomaly").isEmpty()


def test_user_layout_and_long_tables(spark, log):
    tables.register_layout("pairs", lambda df: df.select(F.lit("p").alias("series_id"), "timestamp", F.col("name").alias("signal"), "value"))
    raw = spark.createDataFrame([(hours(0), "a", 1.0)], "timestamp timestamp_ntz, name string, value double")
    assert [tuple(r) for r in tables.apply_layout("pairs", raw).collect()] == [("p", hours(0), "a", 1.0)]
    with pytest.raises(KeyError):
        tables.apply_layout("unknown", raw)
    kept = tables.normalize_long(log)
    assert kept.columns == log.columns and kept.exceptAll(log).isEmpty() and kept.count() == log.count()
    with pytest.raises(ValueError):
        tables.normalize_long(raw)
