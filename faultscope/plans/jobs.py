"""Batch jobs over a folder of tables (``<tables_dir>/<name>.parquet``).

Each job takes ``(spark, tables_dir)`` plus keyword parameters with the interface defaults,
reads the tables it needs and returns a DataFrame. Jobs that persist results (``*_run``,
``*_ingest``, ``*_end_to_end``) write Parquet tables into a fresh run folder under the
session's checkpoint directory and return the written table.

Tables used: ``sensor_readings`` (long delivery log), ``sensor_semi`` (semi-long export with
text times), ``sensor_wide`` (wide fault logger), ``sensor_csv`` (uploaded CSV files) and
``tagged_scores`` (point scores from detectors).
"""

from __future__ import annotations

import os
from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.functions.timeparse import naive_to_utc_instant, parse_iso_timestamp
from faultscope.operators import detectors, explore, findings, periods, quality, registry, reports
from faultscope.plans.storage import read_table, run_folder, stored, write_table
from faultscope.schemas import DEFAULT_SERIES_ID
from faultscope.sources import tables

READINGS = "sensor_readings"
SEMI = "sensor_semi"
WIDE = "sensor_wide"
CSV = "sensor_csv"
TAGGED = "tagged_scores"

# Interface defaults of the period rule applied after detection.
UI_K, UI_N, UI_THRESHOLD = 3, 5, 2.0
# Library defaults of the period rule.
LIB_K, LIB_N, LIB_THRESHOLD = 3, 5, 1.0


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS)


def _tagged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAGGED)


# ---------------------------------------------------------------------------- detectors


def zscore_modified(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of every reading against its key's whole history."""
    return detectors.zscore_modified(_readings(spark, tables_dir), threshold)


def zscore_modified_approx(spark: SparkSession, tables_dir: str, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Robust z-score with sketch medians, for keys too large for exact quantiles."""
    return detectors.zscore_modified(_readings(spark, tables_dir), threshold, approximate=True, accuracy=accuracy)


def zscore_flat_signal(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of the keys whose MAD is zero."""
    return detectors.zscore_flat_signal(_readings(spark, tables_dir), threshold)


def zscore_standard(spark: SparkSession, tables_dir: str, threshold: float = 3.5) -> DataFrame:
    """Classic z-score against mean and sample standard deviation."""
    return detectors.zscore_standard(_readings(spark, tables_dir), threshold)


def iqr_fences(spark: SparkSession, tables_dir: str, multiplier: float = 1.5) -> DataFrame:
    """Distance outside the interquartile fences."""
    return detectors.iqr_fences(_readings(spark, tables_dir), multiplier)


def iqr_fences_approx(spark: SparkSession, tables_dir: str, multiplier: float = 1.5, accuracy: int = 10000) -> DataFrame:
    """Interquartile fences from sketch quartiles."""
    return detectors.iqr_fences(_readings(spark, tables_dir), multiplier, approximate=True, accuracy=accuracy)


def isolation_forest(spark: SparkSession, tables_dir: str, n_estimators: int = 100, contamination: float = 0.1, seed: int = 42) -> DataFrame:
    """One-feature isolation forest per key, scores rescaled to [0, 1]."""
    from faultscope.operators.forest import isolation_forest as forest

    return forest(_readings(spark, tables_dir), n_estimators=n_estimators, contamination=contamination, seed=seed)


def rescale_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detector scores min-max scaled per series, signal and detector."""
    out = detectors.rescale_scores(_tagged(spark, tables_dir))
    return out.select("series_id", "signal", "algorithm", "timestamp_start", "score", "scaled_score")


def multi_detector_scores(spark: SparkSession, tables_dir: str, algorithms: Sequence[str] = ("zscore", "iqr")) -> DataFrame:
    """The chosen detectors' scores, tagged and stacked."""
    return registry.multi_detector_scores(_readings(spark, tables_dir), algorithms)


def _limit_rule(readings: DataFrame, lower_quantile_sd: float = 3.0) -> DataFrame:
    """A user-style detector: the classic z-score with a tighter threshold."""
    return detectors.zscore_standard(readings, threshold=lower_quantile_sd)


def custom_detector(spark: SparkSession, tables_dir: str, detector_id: str = "zscore_standard_3") -> DataFrame:
    """Register a user detector (classic z-score flagged above 3) and run it by id."""
    if detector_id not in registry.list_detectors():
        registry.register_detector(detector_id, _limit_rule, description="classic z-score, threshold 3")
    return registry.run_detector(detector_id, _readings(spark, tables_dir))


def detector_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: rows flagged by the robust z-score, the IQR fences, and both."""
    return reports.detector_agreement(_readings(spark, tables_dir))


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector and key: flags against fault labels (tp, fp, fn, tn)."""
    return reports.label_agreement(_readings(spark, tables_dir))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust z-score flag counts per key at thresholds 2.0, 2.5, ..., 6.0."""
    return reports.threshold_sweep(_readings(spark, tables_dir))


# ---------------------------------------------------------------------------- periods


def k_of_n_marks(spark: SparkSession, tables_dir: str, k: int = LIB_K, n: int = LIB_N, score_threshold: float = LIB_THRESHOLD) -> DataFrame:
    """Hit and marked flags of every scored point under the K-of-N rule."""
    return periods.k_of_n_marks(_tagged(spark, tables_dir), k, n, score_threshold)


def anomaly_periods(spark: SparkSession, tables_dir: str, k: int = LIB_K, n: int = LIB_N, score_threshold: float = LIB_THRESHOLD) -> DataFrame:
    """Periods of all scored points with the library defaults."""
    return periods.anomaly_periods(_tagged(spark, tables_dir), k, n, score_threshold)


def periods_from_flagged(spark: SparkSession, tables_dir: str, k: int = UI_K, n: int = UI_N, score_threshold: float = UI_THRESHOLD) -> DataFrame:
    """Periods among flagged points only, with the interface defaults."""
    return periods.periods_from_flagged(_tagged(spark, tables_dir), k, n, score_threshold)


def period_parameter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period and point counts per detector for k in 1..5 and n in {3, 5, 7, 9}."""
    return periods.period_parameter_grid(_tagged(spark, tables_dir), score_threshold=UI_THRESHOLD)


def _zscore_periods(readings: DataFrame) -> DataFrame:
    z = detectors.tag(detectors.zscore_modified(readings), "zscore")
    return periods.anomaly_periods(z, UI_K, UI_N, UI_THRESHOLD)


def _iqr_periods(readings: DataFrame) -> DataFrame:
    i = detectors.tag(detectors.iqr_fences(readings), "iqr")
    return periods.anomaly_periods(i, UI_K, UI_N, UI_THRESHOLD)


def fault_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings to robust z-score fault periods (k=3, n=5, threshold 2.0, no flag filter)."""
    return _zscore_periods(_readings(spark, tables_dir))


def fault_periods_end_to_end(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Raw readings to z-score fault periods, written as the periods table."""
    out = out_dir or run_folder(spark, "fault_periods")
    return write_table(fault_periods(spark, tables_dir), os.path.join(out, "periods"))


def iqr_fault_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings to IQR-fence fault periods."""
    return _iqr_periods(_readings(spark, tables_dir))


def all_detector_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Z-score and IQR detection, then periods among flagged points (interface flow)."""
    scores = registry.multi_detector_scores(_readings(spark, tables_dir), ["zscore", "iqr"])
    return periods.periods_from_flagged(scores, UI_K, UI_N, UI_THRESHOLD)


def _both_periods(readings: DataFrame) -> DataFrame:
    """Robust z-score and IQR-fence fault periods together."""
    scored = reports.closed_form_flags(readings)
    return periods.periods_of_detectors(scored, {"zscore": "z_score", "iqr": "iqr_score"}, UI_K, UI_N, UI_THRESHOLD)


def asset_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault periods of each series that overlap in time, joined into incidents."""
    return findings.asset_incidents(_both_periods(_readings(spark, tables_dir)))


def period_label_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detector and key: labelled readings inside and outside of its fault periods."""
    r = _readings(spark, tables_dir)
    return findings.period_label_overlap(r, stored(_both_periods(r), "fault_periods"))


def clean_readings(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """The latest delivery of each reading, without missing values and fault periods.

    Writes the clean readings, and those removed with the reason.
    """
    out = out_dir or run_folder(spark, "clean_readings")
    columns = ["series_id", "timestamp", "signal", "value", "label"]
    current = stored(quality.latest_deliveries(_readings(spark, tables_dir)).select(*columns), "current_readings")
    judged = findings.removal_reasons(current, stored(_zscore_periods(current), "fault_periods"))
    write_table(judged.where("reason IS NOT NULL"), os.path.join(out, "removed"))
    return write_table(judged.where("reason IS NULL").drop("reason"), os.path.join(out, "readings"))


def ranked_fault_periods(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The strongest z-score and IQR fault periods across all signals."""
    return reports.ranked_periods(_both_periods(_readings(spark, tables_dir)), limit)


def period_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each z-score fault period with its signal's value band."""
    r = _readings(spark, tables_dir)
    return reports.period_bands(_zscore_periods(r), r)


def semi_long_zscore_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Semi-long export to robust z-score fault periods per sensor id."""
    # Stored, as reading times from text costs more than all that follows.
    readings = stored(tables.normalize_semi_long(read_table(spark, tables_dir, SEMI)), "parsed_readings")
    return _zscore_periods(readings.where(F.col("timestamp").isNotNull()))


def wide_iqr_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IQR-fence scores of every channel of the wide fault logger."""
    return detectors.iqr_fences(tables.sensor_fault_layout(read_table(spark, tables_dir, WIDE)))


# ---------------------------------------------------------------------------- exploration


def select_signals(spark: SparkSession, tables_dir: str, signals: Sequence[str] = ("temp_inlet", "vibration_rms")) -> DataFrame:
    """Readings of the picked signals."""
    return explore.select_signals(_readings(spark, tables_dir), signals)


def filter_anomalies(
    spark: SparkSession,
    tables_dir: str,
    signal: str = "pressure_bar",
    min_score: float = 3.0,
    algorithms: Sequence[str] = ("spectral_residual", "rule_limits"),
) -> DataFrame:
    """Flagged points of one signal reaching a minimum score, for chosen detectors."""
    return explore.filter_anomalies(_tagged(spark, tables_dir), signal, min_score, algorithms)


def _flagged_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.periods_from_flagged(_tagged(spark, tables_dir), UI_K, UI_N, UI_THRESHOLD)


def filter_periods(spark: SparkSession, tables_dir: str, signal: str = "pressure_bar", algorithms: Sequence[str] = ()) -> DataFrame:
    """Periods of one signal for the chosen detectors."""
    return explore.filter_periods(_flagged_periods(spark, tables_dir), signal, algorithms)


def downsample_signal(spark: SparkSession, tables_dir: str, signal: str = "temp_inlet", sample_rate: float = 10) -> DataFrame:
    """Every k-th reading of one signal in time order."""
    return explore.downsample_signal(_readings(spark, tables_dir), signal, sample_rate)


def downsample_table(
    spark: SparkSession, tables_dir: str, signals: Sequence[str] = ("temp_inlet", "pressure_bar"), sample_rate: float = 10
) -> DataFrame:
    """Every k-th row of several signals' interleaved readings."""
    return explore.downsample_table(_readings(spark, tables_dir), signals, sample_rate)


def anomalies_with_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust z-score anomalies with their measured values."""
    r = _readings(spark, tables_dir)
    flagged = detectors.zscore_modified(r).where("is_anomaly")
    return explore.anomalies_with_values(flagged, r)


# ---------------------------------------------------------------------------- reports


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile of the readings."""
    return reports.dataset_profile(_readings(spark, tables_dir))


def dataset_profile_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row profile with HyperLogLog distinct counts."""
    return reports.dataset_profile(_readings(spark, tables_dir), approximate=True)


def signal_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct signal names."""
    return reports.signal_catalog(_readings(spark, tables_dir))


def signal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key statistics that the detectors fit."""
    return reports.signal_profile(_readings(spark, tables_dir))


def readings_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten readings in time order."""
    return reports.readings_preview(_readings(spark, tables_dir))


def detection_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag counts and shares per detector, with a total."""
    return reports.detection_summary(_tagged(spark, tables_dir))


def score_threshold_hint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested minimum score and slider bound from flagged scores."""
    return reports.score_threshold_hint(_tagged(spark, tables_dir))


def anomaly_filter_counts(spark: SparkSession, tables_dir: str, min_score: float = 3.0, algorithms: Sequence[str] = ()) -> DataFrame:
    """Per signal, flagged points passing the score and detector filter."""
    return reports.anomaly_filter_counts(_tagged(spark, tables_dir), min_score, algorithms)


def top_anomalies(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The highest-scoring flagged points of each detector."""
    return reports.top_anomalies(_tagged(spark, tables_dir), limit)


def period_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period counts and lengths per detector, with totals."""
    return reports.period_summary(_flagged_periods(spark, tables_dir))


def first_periods(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """The first periods of each detector in series, signal and start order."""
    return reports.first_periods(_flagged_periods(spark, tables_dir), limit)


def period_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Algorithms and signals having a period."""
    return reports.period_catalog(_flagged_periods(spark, tables_dir))


# ---------------------------------------------------------------------------- data quality


def reading_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements delivered with different values."""
    return quality.reading_corrections(_readings(spark, tables_dir))


def readings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct deliveries with their copy counts."""
    return quality.readings_dedup(_readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str, max_delay_hours: float = 24) -> DataFrame:
    """Deliveries arriving more than a day after measurement."""
    return quality.late_readings(_readings(spark, tables_dir), max_delay_hours)


def duplicate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files repeating an earlier upload's content."""
    return quality.duplicate_uploads(read_table(spark, tables_dir, CSV))


# ---------------------------------------------------------------------------- layouts


def normalize_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long delivery log accepted as readings after checks."""
    return tables.normalize_long(_readings(spark, tables_dir))


def normalize_semi_long(spark: SparkSession, tables_dir: str, series_id: str = DEFAULT_SERIES_ID) -> DataFrame:
    """The semi-long export as readings under one series id."""
    return tables.normalize_semi_long(read_table(spark, tables_dir, SEMI), series_id)


def wide_to_long(spark: SparkSession, tables_dir: str, series_id: str = DEFAULT_SERIES_ID) -> DataFrame:
    """The wide logger unpivoted into readings."""
    return tables.wide_to_long(read_table(spark, tables_dir, WIDE), "timestamp", "target", series_id)


def sensor_fault_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide logger under the fault preset's series id."""
    return tables.sensor_fault_layout(read_table(spark, tables_dir, WIDE))


def normalize_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three raw tables, each in its detected layout, as one readings table."""
    parts = []
    for name in (READINGS, SEMI, WIDE):
        r = tables.normalize_auto(read_table(spark, tables_dir, name))
        parts.append(r.select(F.lit(name).alias("source"), *r.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw table meets the readings schema, and the first reason if not."""
    names = [READINGS, WIDE, SEMI, CSV, TAGGED]
    return tables.validation_report({n: read_table(spark, tables_dir, n) for n in names})


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The semi-long export's time text parsed as ISO 8601 (NULL when invalid)."""
    semi = read_table(spark, tables_dir, SEMI)
    return semi.select(F.col("Timestamp").alias("text"), parse_iso_timestamp("Timestamp").alias("timestamp"))


def timestamps_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive measurement times as UTC instants."""
    r = _readings(spark, tables_dir)
    return r.select("series_id", "signal", "timestamp", naive_to_utc_instant("timestamp").alias("timestamp_utc"))


def _fault_logger_readings(df: DataFrame) -> DataFrame:
    """A user layout: the fault logger keeping only the sensor channels (not the row number)."""
    sensors = [c for c in df.columns if c.startswith("sensor_")]
    return tables.wide_to_long(df, "timestamp", "target", "fault_logger", signal_cols=sensors)


def custom_layout(spark: SparkSession, tables_dir: str, layout_id: str = "fault_logger_sensors") -> DataFrame:
    """Register a user layout for the wide logger and reshape it by id into validated readings."""
    if layout_id not in tables.list_layouts():
        tables.register_layout(layout_id, _fault_logger_readings)
    return tables.apply_layout(layout_id, read_table(spark, tables_dir, WIDE))


# ---------------------------------------------------------------------------- runs that write


def point_detection_run(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Score all readings with the three built-in detectors and write the tagged scores, the
    detection summary, the top anomalies and the threshold hint."""
    out = out_dir or run_folder(spark, "point_detection")
    scores = registry.multi_detector_scores(_readings(spark, tables_dir), ["zscore", "iqr", "isolation_forest"])
    written = write_table(scores, os.path.join(out, "tagged_scores"))
    write_table(reports.detection_summary(written), os.path.join(out, "detection_summary"))
    write_table(reports.top_anomalies(written), os.path.join(out, "top_anomalies"))
    write_table(reports.score_threshold_hint(written), os.path.join(out, "score_threshold_hint"))
    return written


def period_detection_run(
    spark: SparkSession,
    tables_dir: str,
    k: int = UI_K,
    n: int = UI_N,
    score_threshold: float = UI_THRESHOLD,
    out_dir: Optional[str] = None,
) -> DataFrame:
    """Periods among flagged scores, written with their summary and first periods."""
    out = out_dir or run_folder(spark, "period_detection")
    found = periods.periods_from_flagged(_tagged(spark, tables_dir), k, n, score_threshold)
    written = write_table(found, os.path.join(out, "periods"))
    write_table(reports.period_summary(written), os.path.join(out, "period_summary"))
    write_table(reports.first_periods(written), os.path.join(out, "first_periods"))
    return written


def sensor_fault_ingest(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """The wide fault logger as validated readings, written."""
    out = out_dir or run_folder(spark, "sensor_fault_ingest")
    readings = tables.validate_readings(tables.sensor_fault_layout(read_table(spark, tables_dir, WIDE)))
    return write_table(readings, os.path.join(out, "readings"))


def semi_long_ingest(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """The semi-long export as validated readings; unparsable times go to a quarantine table."""
    out = out_dir or run_folder(spark, "semi_long_ingest")
    semi = read_table(spark, tables_dir, SEMI)
    good, bad = tables.split_by_time_parse(semi, "Timestamp")
    write_table(bad, os.path.join(out, "quarantine"))
    readings = good.select(
        F.lit(DEFAULT_SERIES_ID).alias("series_id"),
        F.col("_ts").alias("timestamp"),
        F.col("SensorId").cast("string").alias("signal"),
        F.col("Value").cast("double").alias("value"),
        F.col("target").cast("int").alias("label"),
    )
    return write_table(tables.validate_readings(readings), os.path.join(out, "readings"))


# ---------------------------------------------------------------------------- uploaded CSV files


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Separator, header, data line count and readability of each uploaded file."""
    from faultscope.sources import csv_files

    return csv_files.csv_scan(read_table(spark, tables_dir, CSV))


def csv_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layout and column roles of each readable uploaded file."""
    from faultscope.sources import csv_files

    return csv_files.csv_layouts(read_table(spark, tables_dir, CSV))


def csv_long_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings of the uploaded files already in the long layout."""
    from faultscope.sources import csv_files

    return csv_files.csv_long_readings(read_table(spark, tables_dir, CSV))


def csv_upload_ingest(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Every uploaded file read by its layout: validated readings written, rejects written with
    their reason. Returns the written readings (with ``file_id``)."""
    from faultscope.sources import csv_files

    out = out_dir or run_folder(spark, "csv_upload_ingest")
    readings, rejected = csv_files.read_uploads(read_table(spark, tables_dir, CSV))
    write_table(rejected, os.path.join(out, "rejected"))
    return write_table(tables.validate_readings(readings), os.path.join(out, "readings"))


# ---------------------------------------------------------------------------- merges and streams


def _path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def readings_upsert(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Merge the delivery log into a current readings table (latest delivery wins)."""
    from faultscope.plans.merge import merge_deliveries

    out = out_dir or run_folder(spark, "readings_upsert")
    return merge_deliveries(spark, _readings(spark, tables_dir), out)


def stream_detection_summary(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Detection summary kept current by a restartable stream over the tagged scores."""
    from faultscope.streaming import jobs as streams

    return streams.stream_detection_summary(spark, _path(tables_dir, TAGGED), out_dir or run_folder(spark, "stream_detection_summary"))


def stream_score_periods(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Anomaly periods kept current by a restartable stream over the tagged scores."""
    from faultscope.streaming import jobs as streams

    return streams.stream_score_periods(spark, _path(tables_dir, TAGGED), out_dir or run_folder(spark, "stream_score_periods"))


def stream_fault_periods(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Z-score fault periods kept current by a restartable stream over the readings."""
    from faultscope.streaming import jobs as streams

    return streams.stream_fault_periods(spark, _path(tables_dir, READINGS), out_dir or run_folder(spark, "stream_fault_periods"))


def stream_baseline_scores(spark: SparkSession, tables_dir: str, since: str = "2024-03-01 00:00:00", out_dir: Optional[str] = None) -> DataFrame:
    """Readings that arrive from ``since`` on, scored by statistics of the earlier ones."""
    from faultscope.streaming import jobs as streams

    return streams.stream_baseline_scores(spark, _path(tables_dir, READINGS), out_dir or run_folder(spark, "stream_baseline_scores"), since)


def readings_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Delivery log as a stream: late rows quarantined, the rest merged into current readings."""
    from faultscope.streaming import jobs as streams

    return streams.readings_stream_ingest(spark, _path(tables_dir, READINGS), out_dir or run_folder(spark, "readings_stream_ingest"))


def csv_stream_ingest(spark: SparkSession, tables_dir: str, out_dir: Optional[str] = None) -> DataFrame:
    """Uploaded CSV files as a stream, ingested per micro-batch."""
    from faultscope.streaming import jobs as streams

    return streams.csv_stream_ingest(spark, _path(tables_dir, CSV), out_dir or run_folder(spark, "csv_stream_ingest"))
