"""Layouts of raw sensor tables and their normalisation into readings.

* **long**: ``series_id, timestamp, signal, value`` under exactly these names (plus extras);
* **semi-long**: time, signal and value columns found by alias, no series column;
* **wide**: one time column, maybe a label column, one numeric column per sensor.

Column roles are resolved by name from alias lists (first alias present wins, case-sensitive).
All reshaping is a projection or ``unpivot``: no shuffle, no row order imposed.
"""

from __future__ import annotations

from typing import Callable, Mapping, Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultscope.functions.timeparse import parse_iso_timestamp, parse_time, utc_wall_time
from faultscope.schemas import (
    DEFAULT_SERIES_ID,
    LABEL_ALIASES,
    READING_COLUMNS,
    SENSOR_FAULT_SERIES_ID,
    SIGNAL_ALIASES,
    TIME_ALIASES,
    VALUE_ALIASES,
)

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.BooleanType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType)


def first_alias(columns: Sequence[str], aliases: Sequence[str]) -> Optional[str]:
    """The first alias (in priority order) that names one of ``columns``."""
    present = set(columns)
    return next((a for a in aliases if a in present), None)


def time_column(df: DataFrame) -> Optional[str]:
    """The time role: an alias, else the first timestamp-typed column."""
    named = first_alias(df.columns, TIME_ALIASES)
    if named:
        return named
    return next((f.name for f in df.schema.fields if isinstance(f.dataType, TIME_TYPES)), None)


def is_long(df: DataFrame) -> bool:
    return all(c in df.columns for c in READING_COLUMNS)


def is_semi_long(df: DataFrame) -> bool:
    cols = df.columns
    return bool(time_column(df) and first_alias(cols, SIGNAL_ALIASES) and first_alias(cols, VALUE_ALIASES))


def detect_layout(df: DataFrame) -> str:
    """``long``, ``semi_long`` or ``wide``, tried in that order."""
    if is_long(df):
        return "long"
    if is_semi_long(df):
        return "semi_long"
    return "wide"


def _as_timestamp(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.TimestampType):
        return utc_wall_time(name)
    if isinstance(dtype, T.TimestampNTZType):
        return F.col(name)
    if isinstance(dtype, T.StringType):
        return parse_iso_timestamp(name)
    if isinstance(dtype, T.DateType):
        return F.col(name).cast("timestamp_ntz")
    raise TypeError(f"column {name!r} of type {dtype.simpleString()} is not a time")


# ---------------------------------------------------------------------------- validation

MISSING_COLUMNS = "missing_columns"
EMPTY = "empty"
BAD_TIMESTAMP_TYPE = "bad_timestamp_type"
OK = "ok"


def validate_readings(df: DataFrame, may_be_empty: bool = False) -> DataFrame:
    """Check the minimal readings schema and return ``df`` unchanged (for ``df.transform``).

    Raises ``ValueError`` for missing columns or no rows and ``TypeError`` for a time column
    that is not a timestamp, in that order. Values are not checked.
    """
    missing = [c for c in READING_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"readings lack columns {missing}")
    if not may_be_empty and df.isEmpty():
        raise ValueError("readings table has no rows")
    if not isinstance(df.schema["timestamp"].dataType, TIME_TYPES):
        raise TypeError("readings column 'timestamp' is not a timestamp")
    return df


def validation_status(name: str, df: DataFrame) -> DataFrame:
    """One row ``table_name, status, missing`` saying whether ``df`` meets the readings schema
    and, if not, the first reason. Only the emptiness check reads data (one row at most)."""
    spark = df.sparkSession
    missing = [c for c in READING_COLUMNS if c not in df.columns]
    missing_col = F.array(*[F.lit(c) for c in missing]).cast("array<string>")
    if missing:
        return spark.range(1).select(
            F.lit(name).alias("table_name"), F.lit(MISSING_COLUMNS).alias("status"), missing_col.alias("missing")
        )
    bad_type = not isinstance(df.schema["timestamp"].dataType, TIME_TYPES)
    n = df.limit(1).agg(F.count(F.lit(1)).alias("_n"))
    status = F.when(F.col("_n") == 0, F.lit(EMPTY)).otherwise(F.lit(BAD_TIMESTAMP_TYPE if bad_type else OK))
    return n.select(F.lit(name).alias("table_name"), status.alias("status"), missing_col.alias("missing"))


def validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`validation_status` for several named tables, one row each."""
    frames = [validation_status(name, df) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------------------- layouts


def normalize_long(df: DataFrame, validate: bool = True) -> DataFrame:
    """Accept a long table as delivered: every row and column kept; a text time is parsed, and an
    instant becomes its UTC wall time."""
    missing = [c for c in READING_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"long layout lacks columns {missing}")
    if isinstance(df.schema["timestamp"].dataType, (T.StringType, T.TimestampType)):
        df = df.withColumn("timestamp", _as_timestamp(df, "timestamp"))
    return validate_readings(df) if validate else df


def normalize_semi_long(
    df: DataFrame,
    series_id: str = DEFAULT_SERIES_ID,
    series_col: Optional[str] = None,
    timestamp_col: Optional[str] = None,
    label_col: Optional[str] = None,
) -> DataFrame:
    """Readings from a semi-long table: time, signal and value by alias (or explicitly), a
    constant series id (or ``series_col``), the label if a label column exists."""
    cols = df.columns
    t = timestamp_col or time_column(df)
    sig = first_alias(cols, SIGNAL_ALIASES)
    val = first_alias(cols, VALUE_ALIASES)
    if not (t and sig and val):
        raise ValueError("not a semi-long table: time, signal and value roles must resolve")
    lab = label_col or first_alias(cols, LABEL_ALIASES)
    series = F.col(series_col).cast("string") if series_col else F.lit(series_id)
    return df.select(
        series.alias("series_id"),
        _as_timestamp(df, t).cast("timestamp_ntz").alias("timestamp"),
        F.col(sig).cast("string").alias("signal"),
        F.col(val).cast("double").alias("value"),
        (F.col(lab).cast("int") if lab else F.lit(None).cast("int")).alias("label"),
    )


def wide_signal_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Numeric columns (booleans included) other than ``exclude``, in table order."""
    return [
        f.name for f in df.schema.fields if f.name not in set(exclude) and isinstance(f.dataType, NUMERIC)
    ]


def wide_to_long(
    df: DataFrame,
    timestamp_col: Optional[str] = None,
    label_col: Optional[str] = None,
    series_id: str = DEFAULT_SERIES_ID,
    signal_cols: Optional[Sequence[str]] = None,
    semi_long_handoff: bool = True,
) -> DataFrame:
    """Unpivot one column per sensor into readings: one row per input row and signal column.

    The label repeats for every signal; NULL and NaN cells are kept; text columns are
    dropped. A table whose roles resolve as semi-long is handed to
    :func:`normalize_semi_long` unless ``semi_long_handoff`` is false.
    """
    if semi_long_handoff and signal_cols is None and is_semi_long(df) and not is_long(df):
        return normalize_semi_long(df, series_id, timestamp_col=timestamp_col, label_col=label_col)
    t = timestamp_col or time_column(df)
    if not t:
        raise ValueError("no time column found")
    lab = label_col or first_alias(df.columns, LABEL_ALIASES)
    sensors = list(signal_cols) if signal_cols is not None else wide_signal_columns(df, [t] + ([lab] if lab else []))
    if not sensors:
        raise ValueError("no numeric sensor column to unpivot")
    base = df.select(
        _as_timestamp(df, t).cast("timestamp_ntz").alias("timestamp"),
        (F.col(lab).cast("int") if lab else F.lit(None).cast("int")).alias("label"),
        *[F.col(c).cast("double").alias(c) for c in sensors],
    )
    long = base.unpivot(["timestamp", "label"], sensors, "signal", "value")
    return long.select(
        F.lit(series_id).alias("series_id"), "timestamp", F.col("signal").cast("string").alias("signal"), "value", "label"
    )


def sensor_fault_layout(df: DataFrame) -> DataFrame:
    """The fault-logger preset: every numeric column but ``timestamp`` and ``target`` becomes a
    signal under the series id ``sensor_fault_series``; no semi-long detection."""
    t = "timestamp" if "timestamp" in df.columns else time_column(df)
    if not t:
        raise ValueError("the fault logger table has no time column")
    lab = "target" if "target" in df.columns else first_alias(df.columns, LABEL_ALIASES)
    return wide_to_long(df, t, lab, SENSOR_FAULT_SERIES_ID, semi_long_handoff=False)


def normalize_auto(df: DataFrame, series_id: str = DEFAULT_SERIES_ID) -> DataFrame:
    """Readings ``series_id, timestamp, signal, value, label`` from a table of any layout."""
    layout = detect_layout(df)
    if layout == "long":
        out = normalize_long(df, validate=False)
        lab = "label" if "label" in df.columns else None
        return out.select(
            F.col("series_id").cast("string").alias("series_id"),
            F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
            F.col("signal").cast("string").alias("signal"),
            F.col("value").cast("double").alias("value"),
            (F.col(lab).cast("int") if lab else F.lit(None).cast("int")).alias("label"),
        )
    if layout == "semi_long":
        return normalize_semi_long(df, series_id)
    return wide_to_long(df, series_id=series_id, semi_long_handoff=False)


def split_by_time_parse(df: DataFrame, text_col: str = "Timestamp", time_format: str = "iso"):
    """``(parsed, rejected)``: rows whose time text has the stated format, with ``_ts``, and the others."""
    parsed = df.withColumn("_ts", parse_time(text_col, time_format))
    return parsed.where(F.col("_ts").isNotNull()), parsed.where(F.col("_ts").isNull()).drop("_ts")


# ---------------------------------------------------------------------------- registry

LayoutFn = Callable[[DataFrame], DataFrame]
_BUILTIN_LAYOUTS: dict[str, LayoutFn] = {"sensor_fault": sensor_fault_layout}
_USER_LAYOUTS: dict[str, LayoutFn] = {}


def register_layout(layout_id: str, transformer: LayoutFn) -> None:
    """Register a function from a raw table to readings under ``layout_id``.

    Built-in ids cannot be replaced.
    """
    if layout_id in _BUILTIN_LAYOUTS:
        raise ValueError(f"{layout_id!r} is a built-in layout")
    _USER_LAYOUTS[layout_id] = transformer


def list_layouts() -> list[str]:
    return sorted(set(_BUILTIN_LAYOUTS) | set(_USER_LAYOUTS))


def get_layout(layout_id: str) -> LayoutFn:
    try:
        return {**_BUILTIN_LAYOUTS, **_USER_LAYOUTS}[layout_id]
    except KeyError:
        raise KeyError(f"unknown layout {layout_id!r}; known: {list_layouts()}") from None


def apply_layout(layout_id: str, df: DataFrame, validate: bool = True) -> DataFrame:
    """Reshape ``df`` with a registered layout, then check the readings schema."""
    out = df.transform(get_layout(layout_id))
    return validate_readings(out) if validate else out
