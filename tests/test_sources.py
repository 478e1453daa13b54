"""Layouts, time parsing, validation and uploaded CSV files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from faultscope.functions.timeparse import naive_to_utc_instant, parse_iso_timestamp
from faultscope.sources import csv_files, tables


def test_parse_iso_timestamp(spark):
    cases = {
        "2024-01-01 10:00:00": dt.datetime(2024, 1, 1, 10),
        " 2024-01-01T10:00:00.5 ": dt.datetime(2024, 1, 1, 10, 0, 0, 500000),
        "2024-01-01 10:00:00Z": dt.datetime(2024, 1, 1, 10),
        "2024-01-01 10:00:00+01:00": dt.datetime(2024, 1, 1, 9),
        "2024-01-01 23:30:00-01:00": dt.datetime(2024, 1, 2, 0, 30),
        "2024-02-30 10:00:00": None,
        "2024-13-01 10:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00:60": None,
        "31/01/2024 10:00": None,
        "NaT": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ts for r in df.select("t", parse_iso_timestamp("t").alias("ts")).collect()}
    assert got == cases


def test_naive_to_utc_instant_any_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # 02:30 does not exist in Berlin that night (daylight-saving gap).
        naive = dt.datetime(2024, 3, 31, 2, 30, 0, 123456)
        df = spark.createDataFrame([(naive,)], "ts timestamp_ntz")
        got = df.select(F.unix_micros(naive_to_utc_instant("ts")).alias("u")).first().u
        want = int(naive.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000 + naive.microsecond
        assert got == want
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_wide_to_long_and_preset(spark):
    t = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame(
        [(t, 1.0, 2.0, 0, "x"), (t, None, float("nan"), 1, "y"), (t, 3.0, 4.0, 0, "z")],
        "timestamp timestamp_ntz, sensor_a double, sensor_b double, label int, note string",
    )
    long = tables.wide_to_long(df)
    assert long.count() == 6 and long.where("label = 1").count() == 2
    assert long.columns == ["series_id", "timestamp", "signal", "value", "label"]
    fault = tables.sensor_fault_layout(df)
    assert {r.series_id for r in fault.collect()} == {"sensor_fault_series"}
    with pytest.raises(ValueError):
        tables.wide_to_long(spark.createDataFrame([(t, "a")], "timestamp timestamp_ntz, text_col string"))
    with pytest.raises(ValueError):
        tables.sensor_fault_layout(spark.createDataFrame([(1.0, 2.0)], "sensor_00 double, sensor_01 double"))


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin", "America/New_York"])
def test_instants_become_utc_wall_times_in_every_layout(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # The second and third lie in an hour that Berlin repeats; the last is before 1970.
        times = ["2024-01-01T12:00:00Z", "2024-10-27T00:30:00Z", "2024-10-27T01:30:00.000001Z", "1969-12-31T23:59:59.5Z", None]
        rows = spark.createDataFrame([(t, "s", "a", 1.0) for t in times], "at string, series_id string, signal string, value double")
        rows = rows.withColumn("timestamp", rows["at"].cast("timestamp")).drop("at")
        expected = {"2024-01-01 12:00:00", "2024-10-27 00:30:00", "2024-10-27 01:30:00.000001", "1969-12-31 23:59:59.5", None}
        for table in (tables.normalize_long(rows), tables.normalize_semi_long(rows.drop("series_id")), tables.wide_to_long(rows.select("timestamp", "value"))):
            assert dict(table.dtypes)["timestamp"] == "timestamp_ntz"
            assert {r[0] for r in table.selectExpr("CAST(timestamp AS string)").collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_semi_long_and_auto(spark):
    df = spark.createDataFrame(
        [("2024-01-01 00:00:00", "S-1", 1.0, 0), ("2024-01-01 01:00:00+01:00", "007", None, 1), ("junk", "s-1 ", 2.0, None)],
        "timestamp string, SensorId string, Value double, target int",
    )
    out = tables.normalize_semi_long(df).orderBy("value").collect()
    assert len(out) == 3 and {r.series_id for r in out} == {"default_series"}
    assert {r.signal for r in out} == {"S-1", "007", "s-1 "}
    assert tables.detect_layout(df) == "semi_long"
    assert tables.normalize_auto(df).count() == 3


def test_validation(spark):
    good = spark.createDataFrame([("s", dt.datetime(2024, 1, 1), "a", 1.0)], "series_id string, timestamp timestamp_ntz, signal string, value double")
    assert tables.validate_readings(good) is good
    with pytest.raises(ValueError):
        tables.validate_readings(good.select("timestamp"))
    with pytest.raises(ValueError):
        tables.validate_readings(good.limit(0))
    with pytest.raises(TypeError):
        tables.validate_readings(good.withColumn("timestamp", F.lit("x")))
    report = {r.table_name: (r.status, r.missing) for r in tables.validation_report(
        {"good": good, "empty": good.limit(0), "bad": good.withColumn("timestamp", F.lit(1)), "cols": good.select("value")}
    ).collect()}
    assert report == {
        "good": ("ok", []),
        "empty": ("empty", []),
        "bad": ("bad_timestamp_type", []),
        "cols": ("missing_columns", ["series_id", "timestamp", "signal"]),
    }


# Made-up upload contents for the CSV tests.
FILES = [
    (1, "long.csv", "series_id,timestamp,signal,value,label\r\ns1,2024-01-01 00:00:00,007,1.5,0\r\ns1,2024-01-01T01:00:00,007,NA,1\r\n"),
    (2, "semi.csv", "timestamp;SensorId;Value;target\n2024-01-01 00:00:00;S-1;1,5;0\n"),
    (3, "wide.csv", "Horodatage,sensor_01,sensor_02,fault\n2024-01-01 00:00:00,1.0,x,0\n2024-01-01 01:00:00,,2,1\n"),
    (4, "empty.csv", "  \n"),
    (5, "header.csv", "time,value\n"),
    (6, "quote.csv", 'time,value\n"2024-01-01 00:00:00,1\n'),
    (7, "short.csv", "time,value\n2024-01-01 00:00:00\n"),
    (8, "twins.csv", "time,Time,value\n1,2,3\n"),
    (9, "notime.csv", "a,b\n1,2\n"),
    (10, "badcell.csv", "series_id,timestamp,signal,value\ns,2024-01-01 00:00:00,a,abc\n"),
]


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(
        [(i, n, dt.datetime(2024, 1, 1), c) for i, n, c in FILES], "file_id long, file_name string, uploaded_at timestamp, content string"
    )


def test_csv_scan(files):
    got = {r.file_id: (r.separator, r.status, r.n_data_lines) for r in csv_files.csv_scan(files).collect()}
    assert got[1] == (",", "ok", 2)
    assert got[2] == (";", "ok", 1)
    assert got[4] == (None, "empty", 0)
    assert got[5][1] == "header_only"
    assert got[6][1] == "malformed" and got[7][1] == "malformed" and got[8][1] == "malformed"
    assert got[9][1] == "ok"


def test_csv_layouts_and_readings(files):
    lay = {r.file_id: (r.layout, r.time_column, r.label_column, r.signals) for r in csv_files.csv_layouts(files).collect()}
    assert lay[1][0] == "long"
    assert lay[2] == ("semi_long", "timestamp", "target", [])
    assert lay[3] == ("wide", "Horodatage", "fault", ["sensor_01"])
    assert lay[9][0] == "no_time"
    long = csv_files.csv_long_readings(files).collect()
    assert sorted(((r.file_id, r.signal, r.value, r.label) for r in long), key=str) == [(1, "007", 1.5, 0), (1, "007", None, 1)]
    readings, rejected = csv_files.read_uploads(files)
    reasons = {r.file_id: r.reason for r in rejected.collect()}
    assert reasons[4] == "empty" and reasons[5] == "header_only" and reasons[9] == "no_time"
    assert reasons[10] == "bad_cell" and reasons[2] == "bad_cell"
    by_file = {}
    for r in readings.collect():
        by_file.setdefault(r.file_id, []).append(r)
    assert len(by_file[1]) == 2 and len(by_file[3]) == 2


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_csv_cells_do_not_depend_on_size_or_zone(spark, zone):
    # Made-up file: a ten-digit label, seven fraction digits and a time that Berlin's clocks skip.
    text = "series_id,timestamp,signal,value,label\ns,2024-03-31 02:30:00,a,1,1000000000\ns,2024-01-01 00:00:00.1234567,a,2,0\n"
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        files = spark.createDataFrame([(1, "f.csv", dt.datetime(2024, 1, 1), text)], "file_id long, file_name string, uploaded_at timestamp, content string")
        rows = sorted((r.timestamp, r.label) for r in csv_files.csv_long_readings(files).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows == [(dt.datetime(2024, 1, 1, 0, 0, 0, 123456), 0), (dt.datetime(2024, 3, 31, 2, 30), 1000000000)]
