"""Costly steps run once for all that need them, and in tasks of even size."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from faultscope.operators import detectors, intervals, keys, periods
from faultscope.operators.ordinal import with_ordinal
from faultscope.plans import jobs
from faultscope.sources import csv_files
from tests.conftest import canon, hours, readings_df


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_small_side_tables_are_not_measured_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(keys, "table_bytes", lambda df: 1 / 0)
    assert keys.small_table(spark.range(5)).count() == 5


def test_rows_are_numbered_without_their_keys(spark):
    found = with_ordinal(readings_df(spark, [1.0, 2.0]), ["series_id", "signal"], "timestamp", [F.col("timestamp").asc()])
    windows = [line for line in _plan(found).splitlines() if "row_number()" in line]
    assert windows and not any("series_id" in line for line in windows)
    assert [r.ordinal for r in found.orderBy("timestamp").collect()] == [0, 1]


def test_values_are_sorted_without_their_keys(spark, monkeypatch):
    by, quantiles = [], detectors.exact_quantiles
    monkeypatch.setattr(detectors, "exact_quantiles", lambda counts, keys, *a: by.append((keys, "signal" in counts.columns)) or quantiles(counts, keys, *a))
    log = readings_df(spark, [1.0, 2.0, 4.0]).unionByName(readings_df(spark, [7.0], signal=None))
    found = {r.signal: (r.series_id, r.n_values, r.med, r.mad) for r in detectors.robust_stats(log).collect()}
    assert found == {"sensor_A": ("series_1", 3, 2.0, 1.0), None: ("series_1", 1, 7.0, 0.0)}
    assert by == [(["_key"], False)] * 2


def test_times_find_a_lone_interval_without_a_search(spark, monkeypatch):
    tables, small = [], intervals.small_table
    monkeypatch.setattr(intervals, "small_table", lambda df: tables.append(small(df)) or tables[-1])
    spans = spark.createDataFrame([("s", hours(i), hours(i + 1)) for i in (0, 10, 20)], "series_id string, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz")
    points = spark.createDataFrame([("s", hours(i)) for i in range(-1, 23)], "series_id string, timestamp timestamp_ntz")
    inside = intervals.with_inside(points, spans, ["series_id"]).where("inside").orderBy("timestamp").collect()
    assert [r.timestamp for r in inside] == [hours(i) for i in (0, 1, 10, 11, 20, 21)]
    lists = tables[-1]
    assert "series_id" not in lists.columns
    assert lists.count() == lists.where("_starts IS NULL").count() == 3


def test_values_are_counted_once_for_both_detectors(spark, monkeypatch):
    values = [float(i % 5) for i in range(60)] + [90.0, None, 95.0, 91.0, float("nan"), 90.0] + [1.0] * 10
    log = readings_df(spark, values)
    log = log.unionByName(log.where("value > 90"))  # repeats
    want = [periods.anomaly_periods(detectors.tag(f(log), a), 3, 5, 2.0) for f, a in ((detectors.zscore_modified, "zscore"), (detectors.iqr_fences, "iqr"))]
    want = canon(want[0].unionByName(want[1]).collect())
    counted, count = [], detectors.present_value_counts
    monkeypatch.setattr(detectors, "present_value_counts", lambda *a, **b: counted.append(1) or count(*a, **b))
    assert canon(jobs._both_periods(log).collect()) == want and len(want) == 2
    assert len(counted) == 1


def test_times_of_an_export_are_parsed_once(spark, sf0001, monkeypatch):
    given = []
    monkeypatch.setattr(jobs, "_zscore_periods", lambda readings: given.append(readings) or readings)
    assert jobs.semi_long_zscore_periods(spark, sf0001).count() > 0
    assert "regexp" not in _plan(given[0])


def test_lines_of_large_files_can_be_read_by_several_tasks(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(200_000)), lambda i: F.sha2(i.cast("string"), 256)), "\n")
    lines = csv_files.uploaded_files(spark.range(1).select(F.col("id").alias("file_id"), text.alias("content"))).lines
    groups = [pq.ParquetFile(name.removeprefix("file:")).num_row_groups for name in map(os.path.normpath, lines.inputFiles())]
    assert max(groups) > 3
