"""K-of-N marking and period merging: fixtures, argument checks, and equality of the chunked
(split-group) evaluation with a plain per-group window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from faultscope.operators import periods
from tests.conftest import SCORES_DDL, T0, scores_rows


def _df(spark, rows):
    return spark.createDataFrame(rows, SCORES_DDL)


def _hour(t):
    return int((t - T0).total_seconds() // 3600)


def _periods(df):
    return sorted(
        (r.signal, r.algorithm, _hour(r.timestamp_start), _hour(r.timestamp_end), r.n_points, r.mean_score)
        for r in df.collect()
    )


CASES = [
    ("two bursts", [0.5] * 5 + [3.0] * 5 + [0.5] * 5 + [2.5] * 5, 3, 5, [(5, 9, 5, 3.0), (15, 19, 5, 2.5)]),
    ("all high", [3.0] * 10, 2, 3, [(0, 9, 10, 3.0)]),
    ("short gap", [0.5] * 2 + [3.0] * 3 + [0.5] * 2 + [3.0] * 3, 2, 3, [(2, 4, 3, 3.0), (7, 9, 3, 3.0)]),
    ("all low", [0.5] * 10, 3, 5, []),
    ("frame width", [3.0] + [0.5] * 3 + [3.0] + [0.5] * 3 + [3.0], 3, 5, [(4, 4, 1, 3.0)]),
    ("missing score", [3.0, 3.0, None, 3.0, 3.0], 3, 5, [(0, 4, 4, 3.0)]),
]


@pytest.mark.parametrize("name,scores,k,n,expected", CASES)
@pytest.mark.parametrize("chunk_rows", [1_000_000, 4])
def test_period_fixtures(spark, name, scores, k, n, expected, chunk_rows):
    got = periods.anomaly_periods(_df(spark, scores_rows(scores)), k, n, 2.0, chunk_rows=chunk_rows)
    assert [(a, b, c, d) for _, _, a, b, c, d in _periods(got)] == expected


def test_two_algorithms_and_signals_are_independent(spark):
    rows = scores_rows([0.5] * 3 + [3.0] * 4 + [0.5] * 3) + scores_rows([0.5] * 2 + [2.5] * 5 + [0.5] * 3, algorithm="iqr")
    got = _periods(periods.anomaly_periods(_df(spark, rows), 3, 5, 2.0))
    assert got == [("sensor_A", "iqr", 2, 6, 5, 2.5), ("sensor_A", "zscore", 3, 6, 4, 3.0)]
    rows = scores_rows([3.0] * 5 + [0.5] * 5, signal="A") + scores_rows([0.5] * 5 + [3.0] * 5, signal="B")
    got = _periods(periods.anomaly_periods(_df(spark, rows), 3, 5, 2.0))
    assert got == [("A", "zscore", 0, 4, 5, 3.0), ("B", "zscore", 5, 9, 5, 3.0)]


def test_prefilter_on_flag(spark):
    values = [3.0] + [0.5] * 9 + [3.0] + [0.5] * 9 + [3.0]
    df = _df(spark, scores_rows(values))
    assert periods.anomaly_periods(df, 3, 5, 2.0).count() == 0
    got = _periods(periods.periods_from_flagged(df, 3, 5, 2.0))
    assert [(a, b, c, d) for _, _, a, b, c, d in got] == [(0, 20, 3, 3.0)]


def test_empty_input_keeps_schema(spark):
    out = periods.anomaly_periods(_df(spark, []), 3, 5)
    assert out.count() == 0
    assert out.columns == ["series_id", "signal", "algorithm", "timestamp_start", "timestamp_end", "n_points", "mean_score", "max_score"]


@pytest.mark.parametrize("k,n", [(6, 5), (0, 5), (3, 0)])
def test_bad_arguments(spark, k, n):
    with pytest.raises(ValueError):
        periods.anomaly_periods(_df(spark, scores_rows([1.0])), k, n)


def test_missing_columns(spark):
    with pytest.raises(ValueError):
        periods.anomaly_periods(spark.createDataFrame([("s", "a")], "series_id string, signal string"), 2, 3)


def _brute_marks(df, k, n, threshold):
    w = Window.partitionBy("series_id", "signal", "algorithm").orderBy(F.col("timestamp_start"), F.col("score").asc_nulls_first())
    hit = F.coalesce((F.col("score") >= threshold) & ~F.isnan("score"), F.lit(False))
    cnt = F.sum(hit.cast("int")).over(w.rowsBetween(-(n - 1), n - 1))
    missing = F.col("score").isNull() | F.isnan("score")
    return df.select("series_id", "signal", "algorithm", "timestamp_start", "score", hit.alias("hit"), ((hit | missing) & (cnt >= k)).alias("marked"))


def test_chunked_marks_equal_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for sig in ["a", "b", "c"]:
        vals = [rng.choice([0.1, 0.5, 1.5, 2.5, 3.0, None, float("nan")]) for _ in range(300)]
        rows += scores_rows(vals, signal=sig)
    # Repeated timestamps with different scores (ties in time).
    rows += [(r[0], r[1], r[2], r[3], 2.0, True, r[6]) for r in rows[:40]]
    df = _df(spark, rows)
    def rows(d):
        return sorted(((r.signal, r.timestamp_start, str(r.score), r.hit, r.marked) for r in d.collect()), key=str)

    want = rows(_brute_marks(df, 3, 5, 1.0))
    for chunk in (4, 7, 50, 1_000_000):
        assert rows(periods.k_of_n_marks(df, 3, 5, 1.0, chunk_rows=chunk)) == want
    base = _periods(periods.anomaly_periods(df, 3, 5, 1.0))
    for chunk in (4, 9):
        assert _periods(periods.anomaly_periods(df, 3, 5, 1.0, chunk_rows=chunk)) == base


def test_parameter_grid_matches_single_runs(spark):
    rng = random.Random(3)
    rows = []
    for sig in ["a", "b"]:
        rows += scores_rows([rng.choice([0.5, 2.5, 3.0, None]) for _ in range(80)], signal=sig)
        rows += scores_rows([rng.choice([0.5, 2.5]) for _ in range(60)], signal=sig, algorithm="iqr")
    df = _df(spark, rows)
    grid = {(r.algorithm, r.k, r.n): (r.n_periods, r.n_points, r.n_keys) for r in periods.period_parameter_grid(df, chunk_rows=16).collect()}
    # k in 1..5, n in {3, 5, 7, 9}, k <= n: 3 + 5 + 5 + 5 pairs per algorithm.
    assert len(grid) == 2 * 18
    for (algo, k, n), got in grid.items():
        p = periods.anomaly_periods(df.where(F.col("algorithm") == algo), k, n, 2.0).collect()
        want = (len(p), sum(r.n_points for r in p), len({(r.series_id, r.signal) for r in p}))
        assert got == want


def test_periods_read_stored_runs_and_not_all_scores_again(spark, tmp_path):
    path = str(tmp_path / "scores")
    spark.createDataFrame(scores_rows([0.0, 5.0, 5.0, 5.0, 0.0]), SCORES_DDL).write.parquet(path)
    found = periods.anomaly_periods(spark.read.parquet(path), 3, 5, 1.0)
    assert [r.n_points for r in found.collect()] == [3]
    assert not [name for name in found.inputFiles() if path in name]
