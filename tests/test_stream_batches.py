"""Streams take many small files together, and several batches of a run give the result of one."""

from __future__ import annotations

import datetime as dt
import os
from functools import partial

import pytest

from faultscope.operators import detectors, periods, reports
from faultscope.streaming import jobs as streams
from tests.conftest import SCORES_DDL, canon, scores_rows

START = dt.datetime(2024, 1, 1)
LOG = "series_id string, timestamp timestamp_ntz, signal string, value double, label int, received_at timestamp_ntz"


def _batches(out: str) -> int:
    return len([name for name in os.listdir(os.path.join(out, "_checkpoint", "offsets")) if name.isdigit()])


@pytest.fixture(scope="module")
def log_files(spark, tmp_path_factory):
    """Six small files of one signal with a fault, late rows and repeated deliveries."""
    path = str(tmp_path_factory.mktemp("log") / "files")
    rows = []
    for i in range(240):
        at = START + dt.timedelta(hours=i)
        rows.append(("s", at, "a", 50.0 + i % 2 if 100 <= i < 110 else float(i % 5), 0, at + dt.timedelta(hours=30 if i % 50 == 7 else 1)))
    rows += [(s, t, g, v + 1, n, r + dt.timedelta(minutes=5)) for s, t, g, v, n, r in rows[::40]]
    spark.createDataFrame(rows, LOG).repartition(6, "timestamp").write.parquet(path)
    return path


@pytest.fixture
def score_files(spark, tmp_path):
    path = str(tmp_path / "scores")
    spark.createDataFrame(scores_rows([float(i % 3) for i in range(60)]), SCORES_DDL).repartition(4).write.parquet(path)
    return path


@pytest.fixture(params=["one batch", "a batch for each file"])
def expected_batches(request, spark, log_files, monkeypatch):
    files = len([name for name in os.listdir(log_files) if name.endswith(".parquet")])
    if request.param == "one batch":
        return 1
    monkeypatch.setattr(streams, "source_stream", partial(streams.source_stream, batch_bytes=1))
    return files


def test_fault_periods_are_updated_once_a_run(spark, log_files, expected_batches, tmp_path):
    out = str(tmp_path / "out")
    found = streams.stream_fault_periods(spark, log_files, out)
    scores = detectors.tag(detectors.zscore_modified(spark.read.parquet(log_files)), "zscore")
    want = canon(periods.anomaly_periods(scores, 3, 5, 2.0).collect())
    assert want and canon(found.collect()) == want
    assert _batches(out) == expected_batches
    assert len([name for name in os.listdir(os.path.join(out, "redone")) if name.startswith("batch_id=")]) == 1


def test_score_periods_are_updated_once_a_run(spark, log_files, expected_batches, tmp_path):
    files, out = str(tmp_path / "scores"), str(tmp_path / "out")
    scores = detectors.tag(detectors.zscore_modified(spark.read.parquet(log_files)), "zscore")
    scores.repartition(expected_batches, "timestamp_start").write.parquet(files)
    found = canon(streams.stream_score_periods(spark, files, out).collect())
    assert found and found == canon(periods.anomaly_periods(spark.read.parquet(files), 3, 5, 1.0).collect())
    assert _batches(out) == expected_batches
    assert len([name for name in os.listdir(os.path.join(out, "redone")) if name.startswith("batch_id=")]) == 1


def test_flags_of_many_files_are_counted_in_one_batch(spark, score_files, tmp_path):
    out = str(tmp_path / "out")
    found = streams.stream_detection_summary(spark, score_files, out)
    assert canon(found.collect()) == canon(reports.detection_summary(spark.read.parquet(score_files)).collect())
    assert _batches(out) == 1
