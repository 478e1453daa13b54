"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir) -> str:
    # Small copy of the tables with NULLs, repeated rows and repeated keys.
    return os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    return s


READINGS_DDL = "series_id string, timestamp timestamp_ntz, signal string, value double"
SCORES_DDL = (
    "series_id string, signal string, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz, "
    "score double, is_anomaly boolean, algorithm string"
)


def hours(i: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=i)


def readings_df(spark, values, signal="sensor_A", series="series_1"):
    rows = [(series, hours(i), signal, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, READINGS_DDL)


def scores_rows(values, signal="sensor_A", algorithm="zscore", series="s1"):
    return [
        (series, signal, hours(i), hours(i), v, v is not None and not math.isnan(v) and v > 1, algorithm)
        for i, v in enumerate(values)
    ]


def canon(rows, digits: int = 6):
    """Order-insensitive comparable form: floats rounded, NaN and NULL made comparable."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = "nan" if math.isnan(v) else round(v, digits)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, str) else (False, "str", x) for x in t))


def duck_rows(tables_dir: str, sql: str, names):
    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, n + '.parquet')}')")
    return con.execute(sql).fetchall()
