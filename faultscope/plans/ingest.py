"""Loading files and exports into validated readings, and the fault report over a folder of files.

What can't be loaded is set aside in a table of its own, with the reason, and never stops the rest.
"""

from __future__ import annotations

import os
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultscope.operators import detectors, periods
from faultscope.plans.storage import read_written, write_table
from faultscope.schemas import DEFAULT_SERIES_ID, KEY, LABEL_ALIASES, SIGNAL_ALIASES, VALUE_ALIASES
from faultscope.sources import csv_files, tables

EXPORT_READINGS = "series_id string, timestamp timestamp_ntz, signal string, value double, label int, export string"


def ingest_folder(spark: SparkSession, folder: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(readings, outcomes)`` of all CSV files in ``folder``, whatever their layout.

    ``readings`` have the file's name as ``file_id``; ``outcomes`` say for each file which layout it has
    or why it was rejected. Both are written, and the rejected files with their reason besides.
    """
    readings, outcomes = csv_files.read_files(csv_files.folder_files(spark, folder))
    outcomes = write_table(outcomes, os.path.join(out_dir, "outcomes"))
    write_table(csv_files.rejected(outcomes), os.path.join(out_dir, "rejected"))
    return write_table(tables.validate_readings(readings, may_be_empty=True), os.path.join(out_dir, "readings")), outcomes


def folder_fault_report(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """From a folder of CSV files to one row per file: its outcome, readings, flags and fault periods.

    Every file is analysed alone: a key is a series and signal within its file. Readings, tagged
    scores and periods are written. Periods come from all scores of at least 2 (k = 3, n = 5).
    """
    keys = ["file_id", *KEY]
    readings, outcomes = ingest_folder(spark, folder, out_dir)
    parts = [
        detectors.zscore_modified(readings, keys=keys).withColumn("algorithm", F.lit("zscore")),
        detectors.iqr_fences(readings, keys=keys).withColumn("algorithm", F.lit("iqr")),
    ]
    scores = write_table(parts[0].unionByName(parts[1]), os.path.join(out_dir, "tagged_scores"))
    found = periods.anomaly_periods(scores, 3, 5, 2.0, group=[*keys, "algorithm"], nulls_last=True)
    found = write_table(found, os.path.join(out_dir, "periods"))

    def flagged(algorithm: str):
        return F.count_if(F.col("is_anomaly") & (F.col("algorithm") == algorithm))

    counts = [
        readings.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_readings")),
        scores.groupBy("file_id").agg(flagged("zscore").alias("n_zscore"), flagged("iqr").alias("n_iqr")),
        found.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_periods")),
    ]
    report = outcomes
    for count in counts:
        report = report.join(count, "file_id", "left")
    return report.na.fill(0, ["n_readings", "n_zscore", "n_iqr", "n_periods"])


def ingest_exports(spark: SparkSession, exports: Mapping[str, tuple[DataFrame, str]], out_dir: str) -> DataFrame:
    """Load semi-long exports with text times into one readings table with a column ``export``.

    ``exports`` maps a name to the table and the format of its times (see ``parse_time``), which is
    stated and never guessed. Rows whose time has another form go to the quarantine table.
    """
    for name, (export, time_format) in exports.items():
        time, signal, value, label = (tables.first_alias(export.columns, a) for a in (tables.TIME_ALIASES, SIGNAL_ALIASES, VALUE_ALIASES, LABEL_ALIASES))
        if not (time and signal and value):
            raise ValueError(f"export {name!r} lacks a time, signal or value column")
        parsed, unparsed = tables.split_by_time_parse(export, time, time_format)
        write_table(unparsed, os.path.join(out_dir, "quarantine", f"export={name}"))
        readings = parsed.select(
            F.lit(DEFAULT_SERIES_ID).alias("series_id"),
            F.col("_ts").alias("timestamp"),
            F.col(signal).cast("string").alias("signal"),
            F.col(value).cast("double").alias("value"),
            (F.col(label) if label else F.lit(None)).cast("int").alias("label"),
        )
        write_table(tables.validate_readings(readings, may_be_empty=True), os.path.join(out_dir, "readings", f"export={name}"))
    loaded = read_written(spark, os.path.join(out_dir, "readings"), EXPORT_READINGS)
    return loaded.select("export", *[c for c in loaded.columns if c != "export"])
