"""Closed-form point detectors.

Each detector fits per-key statistics on the key's whole history of present values, joins
them back to the readings and returns one Scores row per reading:
``series_id, signal, timestamp_start, timestamp_end, score, is_anomaly``.
Missing values (NULL, NaN, infinities) are left out of the fit, score NULL and are never
flagged, and a key without present values scores NULL throughout.

Fitting is eager, like an estimator's fit: the per-key statistics (one row per key) are
computed with distributed aggregates (exact quantiles via :mod:`faultscope.operators.quantiles`),
materialised once in the checkpoint folder and broadcast when their measured size allows.
Scoring is then a lazy scan-and-join that every later consumer can recompute cheaply.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.functions.values import is_present
from faultscope.operators.keys import join_on, small_table
from faultscope.operators.quantiles import (
    MEDIAN,
    approx_quantiles,
    exact_quantiles,
    value_counts,
)
from faultscope.plans.storage import stored
from faultscope.schemas import KEY, SCORE_COLUMNS

MODIFIED_Z_FACTOR = 0.6745  # the 0.75 quantile of the standard normal, as in Iglewicz-Hoaglin


def _present_values(readings: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    return readings.where(is_present(value)).select(*keys, F.col(value).alias("_v"))


def robust_stats(readings: DataFrame, keys: Sequence[str] = KEY, value: str = "value", counts: Optional[DataFrame] = None) -> DataFrame:
    """Per key: ``n_values``, ``med`` (median) and ``mad`` (median absolute deviation)."""
    return robust_stats_of_counts(counts or stored(present_value_counts(readings, keys, value), "value_counts"), keys)


def present_value_counts(readings: DataFrame, keys: Sequence[str] = KEY, value: str = "value") -> DataFrame:
    """``(keys, _v, _c)``: how many readings of each key have each present value."""
    return value_counts(_present_values(readings, keys, value), keys, "_v")


QUARTILES = {"q1": 0.25, "q3": 0.75}


def robust_stats_of_counts(counts: DataFrame, keys: Sequence[str] = KEY, quartiles: bool = False) -> DataFrame:
    """:func:`robust_stats` from stored value counts, without the readings; with ``quartiles``, also
    those of :func:`quartile_stats`, from the same ordering of values."""
    keys = list(keys)
    # A number stands for the keys while values are dealt out and sorted, which costs much less than texts.
    numbers = small_table(counts.select(*keys).distinct().withColumn("_key", F.monotonically_increasing_id()))
    numbered = join_on(counts, numbers, keys).select("_key", "_v", "_c")
    med = small_table(exact_quantiles(numbered, ["_key"], "_v", "_c", {"med": MEDIAN} | (QUARTILES if quartiles else {})))
    deviations = (
        numbered.join(med.select("_key", "med"), "_key")
        .select("_key", F.abs(F.col("_v") - F.col("med")).alias("_d"), "_c")
        .groupBy("_key", "_d")
        .agg(F.sum("_c").alias("_c"))
    )
    mad = exact_quantiles(deviations, ["_key"], "_d", "_c", {"mad": MEDIAN}).drop("n_values")
    found = med.join(mad, "_key").join(numbers, "_key")
    return small_table(found.select(*keys, *[c for c in med.columns if c != "_key"], "mad"))


def approx_robust_stats(
    readings: DataFrame, keys: Sequence[str] = KEY, value: str = "value", accuracy: int = 10000
) -> DataFrame:
    """Like :func:`robust_stats` with sketch-based medians: bounded memory for any key size."""
    keys = list(keys)
    present = _present_values(readings, keys, value)
    med = small_table(approx_quantiles(present, keys, "_v", {"med": 0.5}, accuracy))
    dev = join_on(present, med.select(*keys, "med"), keys).select(
        *keys, F.abs(F.col("_v") - F.col("med")).alias("_d")
    )
    mad = approx_quantiles(dev, keys, "_d", {"mad": 0.5}, accuracy).drop("n_values")
    return small_table(join_on(med, mad, keys))


def quartile_stats(readings: DataFrame, keys: Sequence[str] = KEY, value: str = "value", counts: Optional[DataFrame] = None) -> DataFrame:
    """Per key: ``n_values``, ``q1`` and ``q3`` (linearly interpolated quartiles)."""
    keys = list(keys)
    counts = counts or stored(present_value_counts(readings, keys, value), "value_counts")
    return small_table(exact_quantiles(counts, keys, "_v", "_c", QUARTILES))


def approx_quartile_stats(
    readings: DataFrame, keys: Sequence[str] = KEY, value: str = "value", accuracy: int = 10000
) -> DataFrame:
    keys = list(keys)
    present = _present_values(readings, keys, value)
    return small_table(approx_quantiles(present, keys, "_v", {"q1": 0.25, "q3": 0.75}, accuracy))


def moment_stats(readings: DataFrame, keys: Sequence[str] = KEY, value: str = "value") -> DataFrame:
    """Per key: count, mean, sample standard deviation, min and max of present values."""
    keys = list(keys)
    return small_table(
        _present_values(readings, keys, value)
        .groupBy(*keys)
        .agg(
            F.count("_v").alias("n_values"),
            F.avg("_v").alias("mean"),
            F.stddev_samp("_v").alias("sd"),
            F.min("_v").alias("vmin"),
            F.max("_v").alias("vmax"),
        )
    )


def modified_z(x: Column, med: Column, mad: Column) -> Column:
    """Robust z-score; with a zero MAD the relative deviation from the median (absolute if the
    median is 0), so a constant key scores 0."""
    dev = x - med
    return (
        F.when(mad > 0, F.abs(F.lit(MODIFIED_Z_FACTOR) * dev / mad))
        .when(med == 0, F.abs(dev))
        .otherwise(F.abs(dev) / F.abs(med))
    )


def fence_distance(x: Column, q1: Column, q3: Column, multiplier: float) -> Column:
    """Distance past the interquartile fences in units of the IQR (of 1 when the IQR is 0)."""
    iqr = q3 - q1
    lo = q1 - F.lit(multiplier) * iqr
    hi = q3 + F.lit(multiplier) * iqr
    d = F.when(iqr > 0, iqr).otherwise(F.lit(1.0))
    return F.when(x < lo, (lo - x) / d).when(x > hi, (x - hi) / d).otherwise(F.lit(0.0))


def _scores(scored: DataFrame, score: Column, flag: Column, value: str, time_col: str, keys: Sequence[str] = KEY) -> DataFrame:
    s = F.when(is_present(value), score)
    return scored.select(
        *keys,
        F.col(time_col).alias("timestamp_start"),
        F.col(time_col).alias("timestamp_end"),
        s.alias("score"),
        F.coalesce(flag, F.lit(False)).alias("is_anomaly"),
    )


def _check_readings(readings: DataFrame, value: str, time_col: str, keys: Sequence[str] = KEY) -> None:
    missing = [c for c in [*keys, time_col, value] if c not in readings.columns]
    if missing:
        raise ValueError(f"readings lack columns {missing}")


def zscore_modified(
    readings: DataFrame,
    threshold: float = 3.5,
    value: str = "value",
    time_col: str = "timestamp",
    approximate: bool = False,
    accuracy: int = 10000,
    keys: Sequence[str] = KEY,
    counts: Optional[DataFrame] = None,
) -> DataFrame:
    """Robust z-score per reading against its key's median and MAD; flag ``score > threshold``.

    ``approximate=True`` uses sketch medians (rank error about 1/accuracy) for keys too large
    for exact quantiles. ``keys`` name what has a history of its own.
    ``counts`` are stored :func:`present_value_counts` of the readings, if there are any yet.
    """
    _check_readings(readings, value, time_col, keys)
    stats = approx_robust_stats(readings, keys, value, accuracy) if approximate else robust_stats(readings, keys, value, counts)
    return zscore_by(readings, stats, threshold, value, time_col, keys)


def zscore_by(
    readings: DataFrame, stats: DataFrame, threshold: float = 3.5, value: str = "value", time_col: str = "timestamp", keys: Sequence[str] = KEY
) -> DataFrame:
    """Robust z-scores by given statistics (``keys, med, mad``), such as those of an earlier period.

    Each reading is scored on its own, so ``readings`` may be a stream. Keys without statistics score NULL.
    """
    scored = join_on(readings, stats, keys, "left")
    score = modified_z(F.col(value), F.col("med"), F.col("mad"))
    s = F.when(is_present(value), score)
    return _scores(scored, score, s > F.lit(threshold), value, time_col, keys)


def zscore_flat_signal(
    readings: DataFrame, threshold: float = 3.5, value: str = "value", time_col: str = "timestamp"
) -> DataFrame:
    """Robust z-scores of the keys whose MAD is zero (near-constant channels, single readings)."""
    _check_readings(readings, value, time_col)
    stats = robust_stats(readings, KEY, value).where(F.col("mad") == 0)
    scored = join_on(readings, stats, KEY, "inner")
    score = modified_z(F.col(value), F.col("med"), F.col("mad"))
    s = F.when(is_present(value), score)
    return _scores(scored, score, s > F.lit(threshold), value, time_col)


def zscore_standard(
    readings: DataFrame, threshold: float = 3.5, value: str = "value", time_col: str = "timestamp"
) -> DataFrame:
    """Classic z-score against the key's mean and sample standard deviation.

    A key with one present value, or with all present values equal, scores 0.
    """
    _check_readings(readings, value, time_col)
    stats = moment_stats(readings, KEY, value)
    scored = join_on(readings, stats, KEY, "left")
    flat = (F.col("n_values") <= 1) | (F.col("vmin") == F.col("vmax")) | F.col("sd").isNull() | (F.col("sd") == 0)
    score = F.when(flat, F.lit(0.0)).otherwise(F.abs(F.col(value) - F.col("mean")) / F.col("sd"))
    s = F.when(is_present(value), score)
    return _scores(scored, score, s > F.lit(threshold), value, time_col)


def iqr_fences(
    readings: DataFrame,
    multiplier: float = 1.5,
    value: str = "value",
    time_col: str = "timestamp",
    approximate: bool = False,
    accuracy: int = 10000,
    keys: Sequence[str] = KEY,
    counts: Optional[DataFrame] = None,
) -> DataFrame:
    """Distance outside the key's interquartile fences in IQR units; flag any reading outside."""
    _check_readings(readings, value, time_col, keys)
    stats = approx_quartile_stats(readings, keys, value, accuracy) if approximate else quartile_stats(readings, keys, value, counts)
    scored = join_on(readings, stats, keys, "left")
    score = fence_distance(F.col(value), F.col("q1"), F.col("q3"), multiplier)
    s = F.when(is_present(value), score)
    return _scores(scored, score, s > F.lit(0.0), value, time_col, keys)


def rescale_scores(
    scores: DataFrame, group: Sequence[str] = ("series_id", "signal", "algorithm"), score: str = "score"
) -> DataFrame:
    """Add ``scaled_score``: per-group min-max scaling of numeric scores to [0, 1].

    NULL and NaN scores give NULL; a group whose numeric scores are all equal scales to 0.
    """
    group = list(group)
    numeric = F.when(~F.isnan(score), F.col(score))
    bounds = small_table(scores.groupBy(*group).agg(F.min(numeric).alias("_lo"), F.max(numeric).alias("_hi")))
    joined = join_on(scores, bounds, group, "left")
    x = F.when(~F.isnan(score), F.col(score))
    span = F.col("_hi") - F.col("_lo")
    scaled = F.when(x.isNull(), F.lit(None)).when(span > 0, (x - F.col("_lo")) / span).otherwise(F.lit(0.0))
    return joined.withColumn("scaled_score", scaled.cast("double")).drop("_lo", "_hi")


def tag(scores: DataFrame, algorithm: str) -> DataFrame:
    """Scores tagged with the detector id that produced them."""
    return scores.select(*SCORE_COLUMNS, F.lit(algorithm).alias("algorithm"))


# ---------------------------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect) for the closed-form detectors over ``sensor_readings``;
# quantile_cont interpolates linearly at h = p (m - 1). Used by the tests.

ZSCORE_MODIFIED_SQL = """
WITH p AS (SELECT series_id, signal, value AS x FROM sensor_readings WHERE isfinite(value)),
m AS (SELECT series_id, signal, median(x) AS med FROM p GROUP BY series_id, signal),
d AS (SELECT p.series_id, p.signal, median(abs(x - med)) AS mad
      FROM p JOIN m ON p.series_id = m.series_id AND p.signal = m.signal GROUP BY p.series_id, p.signal),
s AS (
  SELECT r.series_id, r.signal, r.timestamp AS timestamp_start, r.timestamp AS timestamp_end,
         CASE WHEN r.value IS NULL OR NOT isfinite(r.value) THEN NULL
              WHEN d.mad > 0 THEN abs(0.6745 * (r.value - m.med) / d.mad)
              WHEN m.med = 0 THEN abs(r.value - m.med)
              ELSE abs(r.value - m.med) / abs(m.med) END AS score
  FROM sensor_readings r
  LEFT JOIN m ON r.series_id = m.series_id AND r.signal = m.signal
  LEFT JOIN d ON r.series_id = d.series_id AND r.signal = d.signal)
SELECT *, coalesce(score > 3.5, false) AS is_anomaly FROM s
"""

IQR_FENCES_SQL = """
WITH q AS (SELECT series_id, signal, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
           FROM sensor_readings WHERE isfinite(value) GROUP BY series_id, signal),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi,
             CASE WHEN q3 - q1 > 0 THEN q3 - q1 ELSE 1.0 END AS d FROM q),
s AS (
  SELECT r.series_id, r.signal, r.timestamp AS timestamp_start, r.timestamp AS timestamp_end,
         CASE WHEN r.value IS NULL OR NOT isfinite(r.value) THEN NULL
              WHEN r.value < f.lo THEN (f.lo - r.value) / f.d
              WHEN r.value > f.hi THEN (r.value - f.hi) / f.d
              ELSE 0.0 END AS score
  FROM sensor_readings r LEFT JOIN f ON r.series_id = f.series_id AND r.signal = f.signal)
SELECT *, coalesce(score > 0, false) AS is_anomaly FROM s
"""

ZSCORE_STANDARD_SQL = """
WITH st AS (SELECT series_id, signal, count(*) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
                   min(value) AS vmin, max(value) AS vmax
            FROM sensor_readings WHERE isfinite(value) GROUP BY series_id, signal),
s AS (
  SELECT r.series_id, r.signal, r.timestamp AS timestamp_start, r.timestamp AS timestamp_end,
         CASE WHEN r.value IS NULL OR NOT isfinite(r.value) THEN NULL
              WHEN st.n <= 1 OR st.vmin = st.vmax OR st.sd IS NULL OR st.sd = 0 THEN 0.0
              ELSE abs(r.value - st.mean) / st.sd END AS score
  FROM sensor_readings r LEFT JOIN st ON r.series_id = st.series_id AND r.signal = st.signal)
SELECT *, coalesce(score > 3.5, false) AS is_anomaly FROM s
"""
