"""Idempotent merges and restartable streams, checked against the batch results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from faultscope.operators import detectors, periods
from faultscope.plans.storage import read_table
from faultscope.sources.csv_files import read_uploads
from faultscope.streaming import jobs as streams
from tests.conftest import SCORES_DDL


def _rows(df):
    rows = [tuple("nan" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def test_stream_periods_equal_batch_and_survive_restart(spark, sf0001, tmp_path):
    scores_path = os.path.join(sf0001, "tagged_scores.parquet")
    out = str(tmp_path / "stream")
    got = _rows(streams.stream_score_periods(spark, scores_path, out))
    again = _rows(streams.stream_score_periods(spark, scores_path, out))  # restart: nothing new
    want = _rows(periods.anomaly_periods(spark.read.parquet(scores_path), 3, 5, 1.0))
    assert got == want == again


def test_stream_detection_summary_equals_batch(spark, sf0001, tmp_path):
    from faultscope.operators import reports

    path = os.path.join(sf0001, "tagged_scores.parquet")
    got = _rows(streams.stream_detection_summary(spark, path, str(tmp_path / "s")))
    assert got == _rows(reports.detection_summary(spark.read.parquet(path)))


READING_LOG = "series_id string, timestamp timestamp_ntz, signal string, value double, label int, received_at timestamp_ntz"


def test_late_rows_remove_a_period_across_batches(spark, tmp_path):
    # Three high scores in a row make a period; low scores that arrive later break it up.
    files, out = str(tmp_path / "scores"), str(tmp_path / "stream")
    start = dt.datetime(2024, 1, 1)

    def add(rows):
        made = [("s", "a", start + dt.timedelta(minutes=m), start + dt.timedelta(minutes=m), v, v > 1, "z") for m, v in rows]
        spark.createDataFrame(made, SCORES_DDL).coalesce(1).write.mode("append").parquet(files)

    add([(0, 5.0), (60, 5.0), (120, 5.0)])
    assert streams.stream_score_periods(spark, files, out).count() == 1
    add([(m, 0.0) for m in range(10, 120, 10) if m != 60])
    assert streams.stream_score_periods(spark, files, out).isEmpty()
    assert periods.anomaly_periods(spark.read.parquet(files), 3, 5, 1.0).isEmpty()


def test_files_without_rows_do_not_stop_a_stream(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "sensor_readings")
    files, out = str(tmp_path / "files"), str(tmp_path / "out")
    log.limit(0).coalesce(1).write.parquet(files)
    assert streams.stream_fault_periods(spark, files, out).isEmpty()
    for part in (log.where("received_at < '2024-02-10'"), log.limit(0), log.where("received_at >= '2024-02-10'")):
        part.coalesce(1).write.mode("append").parquet(files)
        found = streams.stream_fault_periods(spark, files, out)
    scores = detectors.tag(detectors.zscore_modified(log), "zscore")
    want = periods.anomaly_periods(scores, 3, 5, 2.0)
    assert not want.isEmpty()
    assert [r[:6] for r in _rows(found)] == [r[:6] for r in _rows(want)]


def test_baseline_scores_never_depend_on_batches(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "sensor_readings").where("signal IN ('temp_inlet', 'door_open', 'vibration_rms')")
    since = "2024-03-01 00:00:00"
    old, new = log.where(F.col("received_at") < since), log.where(F.col("received_at") >= since)
    want = _rows(detectors.zscore_by(new, detectors.robust_stats(old)))
    one, split = str(tmp_path / "one"), str(tmp_path / "split")
    log.coalesce(1).write.parquet(one)
    assert _rows(streams.stream_baseline_scores(spark, one, str(tmp_path / "a"), since)) == want
    old.coalesce(1).write.parquet(split)
    assert streams.stream_baseline_scores(spark, split, str(tmp_path / "b"), since).isEmpty()
    for part in (new.where("value > 20"), new.limit(0), new.where("NOT coalesce(value > 20, false)")):
        part.coalesce(1).write.mode("append").parquet(split)
        got = streams.stream_baseline_scores(spark, split, str(tmp_path / "b"), since)  # a restart
    assert _rows(got) == want


def test_streamed_csv_files_give_the_readings_of_an_upload(spark, sf0001, tmp_path):
    path, columns = os.path.join(sf0001, "sensor_csv.parquet"), ["file_id", "series_id", "timestamp", "signal", "value", "label"]
    got = _rows(streams.csv_stream_ingest(spark, path, str(tmp_path / "csv")).select(*columns))
    assert got and got == _rows(read_uploads(spark.read.parquet(path))[0].select(*columns))
