"""Selecting, filtering, thinning and joining readings and scores for drill-down views."""

from __future__ import annotations

from typing import Iterable, Optional, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.values import is_number
from faultscope.operators.ordinal import DEFAULT_ROWS_PER_BUCKET, with_ordinal


def select_signals(readings: DataFrame, signals: Sequence[str], check_nonempty: bool = True) -> DataFrame:
    """Rows whose ``signal`` equals one of ``signals`` exactly (case, spaces, Unicode form).

    An empty list raises ``ValueError``; so does a selection matching no row, unless
    ``check_nonempty`` is false (the check runs one short job).
    """
    signals = list(signals)
    if not signals:
        raise ValueError("no signal selected")
    out = readings.where(F.col("signal").isin(signals))
    if check_nonempty and out.isEmpty():
        raise ValueError(f"no reading has any of the signals {signals}")
    return out


def _algorithm_filter(algorithms: Optional[Iterable[str]]):
    algos = list(algorithms or [])
    return F.col("algorithm").isin(algos) if algos else F.lit(True)


def filter_anomalies(
    scores: DataFrame,
    signal: Optional[str] = None,
    min_score: Optional[float] = None,
    algorithms: Optional[Iterable[str]] = None,
) -> DataFrame:
    """Flagged rows, optionally of one signal, with a numeric ``score >= min_score`` and from
    the listed detectors (an empty list means all)."""
    cond = F.col("is_anomaly")
    if signal is not None:
        cond = cond & (F.col("signal") == F.lit(signal))
    if min_score is not None:
        cond = cond & is_number("score") & (F.col("score") >= F.lit(float(min_score)))
    return scores.where(cond & _algorithm_filter(algorithms))


def filter_periods(
    periods: DataFrame, signal: Optional[str] = None, algorithms: Optional[Iterable[str]] = None
) -> DataFrame:
    """Periods of one signal (across all series) from the listed detectors (empty: all)."""
    cond = _algorithm_filter(algorithms)
    if signal is not None:
        cond = cond & (F.col("signal") == F.lit(signal))
    return periods.where(cond)


def stride_of(sample_rate: float) -> int:
    """Keep every k-th row, ``k = max(1, integer part of sample_rate)``."""
    return max(1, int(sample_rate))


def _tie_breakers(df: DataFrame, used: Sequence[str]):
    """Ordering for the remaining reading columns: NULL first, NaN after numbers."""
    return [F.col(c).asc_nulls_first() for c in ("value", "received_at", "label") if c in df.columns and c not in used]


def _thin(df: DataFrame, order, stride: int, rows_per_bucket: int) -> DataFrame:
    numbered = with_ordinal(df, [], "timestamp", order, "ordinal", rows_per_bucket=rows_per_bucket)
    kept = numbered.where(F.col("ordinal") % F.lit(stride) == 0)
    return kept.select("ordinal", *[c for c in df.columns])


def downsample_signal(
    readings: DataFrame,
    signal: str,
    sample_rate: float = 1,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Every k-th reading of one signal across all series, ordered by time, series, value,
    delivery time and label; ``ordinal`` is the position from 0 in that order."""
    rows = readings.where(F.col("signal") == F.lit(signal))
    order = [F.col("timestamp").asc_nulls_first(), F.col("series_id").asc_nulls_first()]
    order += _tie_breakers(rows, ["timestamp", "series_id"])
    return _thin(rows, order, stride_of(sample_rate), rows_per_bucket)


def downsample_table(
    readings: DataFrame,
    signals: Sequence[str],
    sample_rate: float = 1,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Every k-th row of the interleaved readings of several signals, in one common order by
    time, signal, series, value, delivery time and label."""
    rows = readings.where(F.col("signal").isin(list(signals)))
    order = [
        F.col("timestamp").asc_nulls_first(),
        F.col("signal").asc_nulls_first(),
        F.col("series_id").asc_nulls_first(),
    ]
    order += _tie_breakers(rows, ["timestamp", "signal", "series_id"])
    return _thin(rows, order, stride_of(sample_rate), rows_per_bucket)


def anomalies_with_values(anomalies: DataFrame, readings: DataFrame) -> DataFrame:
    """Each anomaly paired with every reading of the same series, signal and time, giving its
    measured ``value``. The join key includes the time, so one large key is spread widely."""
    a = anomalies.select("series_id", "signal", "timestamp_start", "score")
    r = readings.select(
        F.col("series_id").alias("_rs"),
        F.col("signal").alias("_rg"),
        F.col("timestamp").alias("_rt"),
        "value",
    )
    cond = (
        a["series_id"].eqNullSafe(r["_rs"])
        & a["signal"].eqNullSafe(r["_rg"])
        & (a["timestamp_start"] == r["_rt"])
    )
    return a.join(r, cond, "inner").select("series_id", "signal", "timestamp_start", "score", "value")
