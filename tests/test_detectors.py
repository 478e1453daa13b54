"""Closed-form detectors: exact scores on small hand-made readings."""

from __future__ import annotations

import pytest

from faultscope.operators import detectors
from tests.conftest import readings_df

ONE_OUTLIER = [1.0, 2.0, 1.5, 2.5, 1.8, 100.0, 2.2, 1.9, 2.1, 2.3]


def _scores(df):
    return [(r.score, r.is_anomaly) for r in df.orderBy("timestamp_start").collect()]


def test_modified_zscore_one_outlier(spark):
    s = _scores(detectors.zscore_modified(readings_df(spark, ONE_OUTLIER)))
    assert s[5][0] == pytest.approx(264.2691, abs=1e-4) and s[5][1]
    assert s[0][0] == pytest.approx(2.8329, abs=1e-4) and not s[0][1]
    assert sum(f for _, f in s) == 1


def test_standard_zscore_one_outlier(spark):
    s = _scores(detectors.zscore_standard(readings_df(spark, ONE_OUTLIER)))
    assert s[5][0] == pytest.approx(2.845781, abs=1e-6)
    assert s[0][0] == pytest.approx(0.345930, abs=1e-6)
    assert not any(f for _, f in s)


def test_iqr_one_outlier(spark):
    s = _scores(detectors.iqr_fences(readings_df(spark, ONE_OUTLIER)))
    assert s[5][0] == pytest.approx(215.666667, abs=1e-6)
    assert s[0][0] == pytest.approx(0.333333, abs=1e-6)
    assert [f for _, f in s].count(True) == 2


def test_flat_signals_zero_mad_branch(spark):
    a = readings_df(spark, [1.0] * 19 + [10.0], "sensor_A")
    b = readings_df(spark, [5.0] * 19 + [50.0], "sensor_B")
    df = a.unionByName(b)
    z = {(r.signal, r.timestamp_start.hour): r for r in detectors.zscore_modified(df).collect()}
    assert z[("sensor_A", 19)].score == pytest.approx(9.0) and z[("sensor_B", 19)].score == pytest.approx(9.0)
    assert sum(r.is_anomaly for r in z.values()) == 2
    i = {(r.signal, r.timestamp_start.hour): r for r in detectors.iqr_fences(df).collect()}
    assert i[("sensor_A", 19)].score == pytest.approx(9.0) and i[("sensor_B", 19)].score == pytest.approx(45.0)
    flat = detectors.zscore_flat_signal(df)
    assert flat.count() == 40


@pytest.mark.parametrize("fn", [detectors.zscore_modified, detectors.zscore_standard, detectors.iqr_fences])
def test_constant_single_and_empty(spark, fn):
    assert all(s == 0.0 and not f for s, f in _scores(fn(readings_df(spark, [5.0] * 5))))
    assert _scores(fn(readings_df(spark, [5.0]))) == [(0.0, False)]
    empty = fn(readings_df(spark, []))
    assert empty.count() == 0 and empty.columns == ["series_id", "signal", "timestamp_start", "timestamp_end", "score", "is_anomaly"]


@pytest.mark.parametrize("fn", [detectors.zscore_modified, detectors.zscore_standard, detectors.iqr_fences])
def test_missing_values_are_left_out(spark, fn):
    with_gaps = ONE_OUTLIER + [None, float("nan"), float("inf")]
    got = _scores(fn(readings_df(spark, with_gaps)))
    clean = _scores(fn(readings_df(spark, ONE_OUTLIER)))
    assert [s for s, _ in got[:10]] == pytest.approx([s for s, _ in clean])
    assert [f for _, f in got[:10]] == [f for _, f in clean]
    assert got[10:] == [(None, False)] * 3


def test_keys_do_not_affect_each_other(spark):
    a = readings_df(spark, ONE_OUTLIER, "sensor_A")
    b = readings_df(spark, [v * 7 + 3 for v in ONE_OUTLIER], "sensor_B", "other")
    both = {(r.signal, r.timestamp_start): r.score for r in detectors.zscore_modified(a.unionByName(b)).collect()}
    alone = {(r.signal, r.timestamp_start): r.score for r in detectors.zscore_modified(a).collect()}
    for k, v in alone.items():
        assert both[k] == pytest.approx(v)


def test_rescale_scores(spark):
    from tests.conftest import SCORES_DDL, scores_rows

    rows = scores_rows([0.5, 2.0, None, float("nan"), 3.5]) + scores_rows([2.0, 2.0], signal="flat")
    out = detectors.rescale_scores(spark.createDataFrame(rows, SCORES_DDL)).collect()
    scaled = sorted((r.signal, r.timestamp_start, r.scaled_score) for r in out)
    got = [s for sig, _, s in scaled if sig == "sensor_A"]
    assert got[0] == 0.0 and got[1] == pytest.approx(0.5) and got[2] is None and got[3] is None and got[4] == 1.0
    assert [s for sig, _, s in scaled if sig == "flat"] == [0.0, 0.0]
