"""Periods kept current batch by batch equal those of all rows at once, and late rows redo little."""

from __future__ import annotations

import datetime as dt
import os
import random

from faultscope.operators import detectors, periods
from faultscope.streaming import jobs as streams
from tests.conftest import READINGS_DDL, SCORES_DDL, canon

START = dt.datetime(2024, 1, 1)


def _score(signal, hours, value):
    at = None if hours is None else START + dt.timedelta(hours=hours)
    return ("s", signal, at, at, value, False, "zscore")


def _add(spark, rows, ddl, path):
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(path)


def test_random_batches_in_any_order_equal_one_batch(spark, tmp_path):
    draw = random.Random(1)
    # Sparse and dense stretches, so that a run may cover many blocks and a block may hold one row.
    rows = [
        _score(draw.choice(["a", "a", "A "]), draw.choice([None, *range(0, 700, 9), *range(900, 960)]), draw.choice([0.0, 2.0, 3.0, 5.0, None, float("nan")]))
        for _ in range(260)
    ]
    files, out = str(tmp_path / "files"), str(tmp_path / "out")
    for batch in (rows[:150], rows[150:154], rows[154:]):
        _add(spark, batch, SCORES_DDL, files)
        found = streams.stream_score_periods(spark, files, out, block_days=1)
    want = periods.anomaly_periods(spark.read.parquet(files), 3, 5, 1.0)
    assert not want.isEmpty()
    assert canon(found.collect()) == canon(want.collect())


def test_a_late_row_redoes_only_the_blocks_around_it(spark, tmp_path):
    files, out = str(tmp_path / "files"), str(tmp_path / "out")
    _add(spark, [_score("a", h, 2.0) for h in range(0, 24 * 40, 2)], SCORES_DDL, files)
    assert [r.n_points for r in streams.stream_score_periods(spark, files, out, block_days=1).collect()] == [480]
    _add(spark, [_score("a", 24 * 20 + 13, 0.0)], SCORES_DDL, files)
    halves = streams.stream_score_periods(spark, files, out, block_days=1).collect()
    assert sorted(r.n_points for r in halves) == [233, 247]
    # Its own day and, as a run may go on there, the days before and after.
    assert spark.read.parquet(os.path.join(out, "redone", "batch_id=1")).count() == 3


def test_medians_that_stay_spare_the_history(spark, tmp_path):
    files, out = str(tmp_path / "files"), str(tmp_path / "out")

    def reading(hours, value):
        return ("s", START + dt.timedelta(hours=hours), "a", value)

    usual = [reading(h, float(h % 3)) for h in range(24 * 30)]
    for batch in (usual, [reading(100.5 + i / 10, 50.0) for i in range(4)], [reading(24 * 40 + h, 7.0) for h in range(900)]):
        _add(spark, batch, READINGS_DDL, files)
        found = streams.stream_fault_periods(spark, files, out, block_days=1)
        scores = detectors.tag(detectors.zscore_modified(spark.read.parquet(files)), "zscore")
        assert canon(found.collect()) == canon(periods.anomaly_periods(scores, 3, 5, 2.0).collect())
    redone = [spark.read.parquet(os.path.join(out, "redone", f"batch_id={b}")).count() for b in range(3)]
    assert redone[0] == 30 and redone[1] == 3  # the median and deviation stay 1.0
    assert redone[2] == 30 + 38  # they move, so every reading is scored again
