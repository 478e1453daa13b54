"""Loading folders of files and exports with stated time formats. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultscope.functions.timeparse import parse_time
from faultscope.plans.ingest import folder_fault_report, ingest_exports, ingest_folder
from faultscope.sources import csv_files

TIMES = [f"2024-01-{d:02d} 00:00:00" for d in range(1, 31)]
SPIKES = "time,sensor,reading\n" + "\n".join(f"{t},a,{900 + i if 10 <= i < 14 else i % 3}" for i, t in enumerate(TIMES))
FILES = {
    "long file.csv": "series_id,timestamp,signal,value,Label\r\ns1,2024-01-01 00:00:00,007,1.5,x\r\nNA,NA,a,NA,y",
    "spikes.csv": SPIKES,
    "again.csv": SPIKES,
    "wide.csv": "Horodatage;sensor_01;NA;fault\n2024-01-01 00:00:00;1.0;2;0\n\n2024-01-01 01:00:00;;3;1\n",
    "empty.csv": "",
    "blank.csv": " \n \n",
    "header.csv": "time,value\n",
    "quote.csv": 'time,value\n"2024-01-01 00:00:00,1\n',
    "notime.csv": "a,b\n1,2\n",
    "text.csv": "time,b\n2024-01-01 00:00:00,x\n",
    "badcell.csv": "time,sensor,reading\n2024-01-01 00:00:00,a,1\n2024-13-01 00:00:00,a,1\n",
}
OUTCOMES = {
    "long file.csv": "long", "spikes.csv": "semi_long", "again.csv": "semi_long", "wide.csv": "wide", "empty.csv": "empty", "blank.csv": "empty",
    "header.csv": "header_only", "quote.csv": "malformed", "notime.csv": "no_time", "text.csv": "no_numeric", "badcell.csv": "bad_cell",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    made = tmp_path_factory.mktemp("csv")
    for name, text in FILES.items():
        (made / name).write_bytes(text.encode())
    return str(made)


def test_folder(spark, folder, tmp_path):
    readings, outcomes = ingest_folder(spark, folder, str(tmp_path))
    assert {r.file_id: r.outcome for r in outcomes.collect()} == OUTCOMES
    got = {}
    for r in readings.collect():
        got.setdefault(r.file_id, set()).add((r.series_id, r.timestamp, r.signal, r.value, r.label))
    start, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 1)
    assert got["long file.csv"] == {("s1", start, "007", 1.5, None), (None, None, "a", None, None)}
    assert got["wide.csv"] == {("default_series", t, s, v, n) for t, n, row in ((start, 0, (1.0, 2.0)), (later, 1, (None, 3.0))) for s, v in zip(("sensor_01", "NA"), row)}
    assert set(got) == {name for name, outcome in OUTCOMES.items() if outcome in csv_files.READABLE_LAYOUTS}
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert {r.file_id: r.reason for r in rejected.collect()} == {n: o for n, o in OUTCOMES.items() if n not in got}


def test_fault_report(spark, folder, tmp_path):
    report = {r.file_id: tuple(r)[1:] for r in folder_fault_report(spark, folder, str(tmp_path)).collect()}
    assert {name: row[0] for name, row in report.items()} == OUTCOMES
    # Four spikes among values 0, 1 and 2: one period for each detector.
    assert report["spikes.csv"] == report["again.csv"] == ("semi_long", 30, 4, 4, 2)
    assert report["wide.csv"][1:] == (4, 0, 0, 0)
    assert report["empty.csv"][1:] == (0, 0, 0, 0)


def test_missing_lines_make_a_file_unreadable(spark):
    files = spark.createDataFrame([("a", 12), ("b", 12), ("c", 999)], "file_id string, size long")
    lines = [(f, i, text, len(text)) for f in "abc" for i, text in enumerate(["time,v", "1,2", ""][: 2 if f == "b" else 3])]
    csv = csv_files.CsvFiles(files, spark.createDataFrame(lines, "file_id string, line_no long, line string, size int"))
    assert {r.file_id: r.status for r in csv_files.scanned(csv).collect()} == {"a": "ok", "b": "unreadable", "c": "unreadable"}


CASES = [
    ("31/01/2024 10:00", "dd/MM/yyyy HH:mm", dt.datetime(2024, 1, 31, 10)),
    (" 01/02/2024 23:59\n", "dd/MM/yyyy HH:mm", dt.datetime(2024, 2, 1, 23, 59)),
    ("31/03/2024 02:30", "dd/MM/yyyy HH:mm", dt.datetime(2024, 3, 31, 2, 30)),
    ("30/02/2024 10:00", "dd/MM/yyyy HH:mm", None),
    ("1/2/2024 10:00", "dd/MM/yyyy HH:mm", None),
    ("31/01/2024 24:00", "dd/MM/yyyy HH:mm", None),
    ("2024-01-31 10:00:00", "dd/MM/yyyy HH:mm", None),
    ("20240131.5960250", "yyyyMMdd.mmssSSS", None),
    ("20240131.5958250", "yyyyMMdd.mmssSSS", dt.datetime(2024, 1, 31, 0, 59, 58, 250000)),
    ("2024x01", "yyyy.MM", None),
    ("1706695200123", "epoch_ms", dt.datetime(2024, 1, 31, 10, 0, 0, 123000)),
    ("-1", "epoch_ms", dt.datetime(1969, 12, 31, 23, 59, 59, 999000)),
    ("1706695200.5", "epoch_s", None),
    ("999999999999999999", "epoch_ms", None),
    ("31/01/2024 10:00", "epoch_ms", None),
    ("", "epoch_ms", None),
    (None, "epoch_ms", None),
    (None, "dd/MM/yyyy", None),
    ("2024-01-31T10:00:00+01:00", "iso", dt.datetime(2024, 1, 31, 9)),
]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_stated_time_formats(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        text = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, t string")
        for form in {f for _, f, _ in CASES}:
            got = {r.i: r.x for r in text.select("i", parse_time("t", form).alias("x")).collect()}
            assert {i: got[i] for i, c in enumerate(CASES) if c[1] == form} == {i: c[2] for i, c in enumerate(CASES) if c[1] == form}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    with pytest.raises(ValueError):
        parse_time("t", "dd/MM HH:mm")


def test_exports(spark, tmp_path):
    rows = spark.createDataFrame([("31/01/2024 10:00", "007", 1.0, 1), ("1706695200000", "007", None, None), ("n/a", "x", 1.0, 0)], "Timestamp string, SensorId string, Value double, target int")
    got = ingest_exports(spark, {"day_first": (rows, "dd/MM/yyyy HH:mm"), "epoch": (rows, "epoch_ms")}, str(tmp_path))
    at = dt.datetime(2024, 1, 31, 10)
    assert sorted(map(tuple, got.collect())) == [("day_first", "default_series", at, "007", 1.0, 1), ("epoch", "default_series", at, "007", None, None)]
    assert spark.read.parquet(str(tmp_path / "quarantine")).where(F.col("export") == "epoch").count() == 2
