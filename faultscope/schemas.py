"""Column names and schemas shared by every stage.

Readings:      series_id, timestamp, signal, value [, label]
Scores:        series_id, signal, timestamp_start, timestamp_end, score, is_anomaly
Tagged scores: Scores plus algorithm
Periods:       series_id, signal, algorithm, timestamp_start, timestamp_end,
               n_points, mean_score, max_score
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["series_id", "signal"]
GROUP = ["series_id", "signal", "algorithm"]

READING_COLUMNS = ["series_id", "timestamp", "signal", "value"]

READINGS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("signal", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
    ]
)

SCORES = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("timestamp_start", T.TimestampNTZType()),
        T.StructField("timestamp_end", T.TimestampNTZType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("is_anomaly", T.BooleanType(), nullable=False),
    ]
)
SCORE_COLUMNS = [f.name for f in SCORES.fields]

TAGGED_SCORES = T.StructType(SCORES.fields + [T.StructField("algorithm", T.StringType())])
TAGGED_COLUMNS = [f.name for f in TAGGED_SCORES.fields]

PERIODS = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("algorithm", T.StringType()),
        T.StructField("timestamp_start", T.TimestampNTZType()),
        T.StructField("timestamp_end", T.TimestampNTZType()),
        T.StructField("n_points", T.LongType()),
        T.StructField("mean_score", T.DoubleType()),
        T.StructField("max_score", T.DoubleType()),
    ]
)
PERIOD_COLUMNS = [f.name for f in PERIODS.fields]

# Column-role aliases, in priority order: the first alias present in a header wins.
# Matching is exact and case-sensitive.
TIME_ALIASES = [
    "timestamp", "Timestamp", "time", "Time", "datetime", "Datetime", "date", "Date",
    "Horodatage", "capture_date", "measurement_date",
]
LABEL_ALIASES = ["label", "Label", "target", "Target", "fault", "Fault", "anomaly", "Anomaly"]
SIGNAL_ALIASES = [
    "signal", "Signal", "sensor", "Sensor", "sensor_id", "SensorId", "SensorID",
    "sensor_name", "SensorName",
]
VALUE_ALIASES = ["value", "Value", "measurement", "Measurement", "reading", "Reading"]

DEFAULT_SERIES_ID = "default_series"
SENSOR_FAULT_SERIES_ID = "sensor_fault_series"
