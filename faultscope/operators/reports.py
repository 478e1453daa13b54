"""Profiles, summaries and ranked lists over readings, scores and periods."""

from __future__ import annotations

from typing import Iterable, Optional, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultscope.functions.values import desc_missing_last, is_number, is_present
from faultscope.operators import detectors
from faultscope.operators.keys import join_on, small_table
from faultscope.operators.quantiles import MEDIAN, exact_quantiles, value_counts
from faultscope.plans.storage import stored
from faultscope.schemas import KEY, PERIOD_COLUMNS


# ---------------------------------------------------------------------------- readings


def dataset_profile(readings: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: distinct series and signals, reading count, time range and time zone.

    ``approximate=True`` estimates the distinct counts with HyperLogLog++ (relative standard
    deviation ``rsd``), whose state is a few kilobytes however large the table is.
    """
    ts_type = readings.schema["timestamp"].dataType
    zone = "naive" if isinstance(ts_type, T.TimestampNTZType) else readings.sparkSession.conf.get(
        "spark.sql.session.timeZone"
    )
    if approximate:
        n_series = F.approx_count_distinct("series_id", rsd)
        n_signals = F.approx_count_distinct("signal", rsd)
    else:
        n_series = F.countDistinct("series_id")
        n_signals = F.countDistinct("signal")
    return readings.agg(
        n_series.cast("long").alias("n_series"),
        n_signals.cast("long").alias("n_signals"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).withColumn("time_zone", F.lit(zone))


def signal_catalog(df: DataFrame, column: str = "signal") -> DataFrame:
    """Sorted distinct values of ``column`` (exact text, code-point order)."""
    return df.select(column).distinct().orderBy(column)


def readings_preview(readings: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` readings in time order, numbered from 1, without ``series_id``."""
    order = [
        F.col("timestamp").asc_nulls_first(),
        F.col("signal").asc_nulls_first(),
        F.col("series_id").asc_nulls_first(),
    ] + [F.col(c).asc_nulls_first() for c in ("value", "received_at", "label") if c in readings.columns]
    top = readings.orderBy(*order).limit(limit)
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    rest = [c for c in ("timestamp", "signal", "value", "label", "received_at") if c in readings.columns]
    return numbered.select("position", *rest)


def signal_profile(readings: DataFrame) -> DataFrame:
    """Per key: row and missing counts, range, mean, median, MAD, quartiles and time range."""
    present = readings.where(is_present("value")).select(*KEY, F.col("value").alias("_v"))
    counts = value_counts(present, KEY, "_v")
    qs = small_table(exact_quantiles(counts, KEY, "_v", "_c", {"median_value": MEDIAN, "q1": 0.25, "q3": 0.75}))
    dev = (
        join_on(counts, qs.select(*KEY, "median_value"), KEY)
        .select(*KEY, F.abs(F.col("_v") - F.col("median_value")).alias("_d"), "_c")
        .groupBy(*KEY, "_d")
        .agg(F.sum("_c").alias("_c"))
    )
    mad = exact_quantiles(dev, KEY, "_d", "_c", {"mad": MEDIAN}).drop("n_values")
    base = readings.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~is_present("value")).alias("n_missing"),
        F.min(F.when(is_present("value"), F.col("value"))).alias("min_value"),
        F.max(F.when(is_present("value"), F.col("value"))).alias("max_value"),
        F.avg(F.when(is_present("value"), F.col("value"))).alias("mean_value"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    out = join_on(join_on(base, qs.drop("n_values"), KEY, "left"), mad, KEY, "left")
    return out.select(
        *KEY, "n_rows", "n_missing", "min_value", "max_value", "mean_value", "median_value", "mad",
        "q1", "q3", "first_time", "last_time",
    )


# ---------------------------------------------------------------------------- flags per row


def closed_form_flags(readings: DataFrame, threshold: float = 3.5, multiplier: float = 1.5) -> DataFrame:
    """Readings with ``z_score``, ``z_flag``, ``iqr_score`` and ``iqr_flag`` in one pass: the
    robust and quartile statistics come from one count of values and are joined once."""
    counts = stored(detectors.present_value_counts(readings), "value_counts")
    stats = detectors.robust_stats_of_counts(counts, quartiles=True).drop("n_values")
    r = join_on(readings, stats, KEY, "left")
    z = F.when(is_present("value"), detectors.modified_z(F.col("value"), F.col("med"), F.col("mad")))
    i = F.when(is_present("value"), detectors.fence_distance(F.col("value"), F.col("q1"), F.col("q3"), multiplier))
    return (
        r.withColumn("z_score", z)
        .withColumn("iqr_score", i)
        .withColumn("z_flag", F.coalesce(F.col("z_score") > F.lit(threshold), F.lit(False)))
        .withColumn("iqr_flag", F.coalesce(F.col("iqr_score") > F.lit(0.0), F.lit(False)))
        .drop("med", "mad", "q1", "q3")
    )


def detector_agreement(readings: DataFrame) -> DataFrame:
    """Per key: rows, rows flagged by the robust z-score, by the IQR fences, and by both."""
    f = closed_form_flags(readings)
    return f.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("z_flag").alias("n_zscore"),
        F.count_if("iqr_flag").alias("n_iqr"),
        F.count_if(F.col("z_flag") & F.col("iqr_flag")).alias("n_both"),
    )


def label_agreement(readings: DataFrame, label: str = "label") -> DataFrame:
    """Per detector and key: confusion counts of flags against labels (1 fault, else normal),
    over labelled rows only."""
    f = closed_form_flags(readings).where(F.col(label).isNotNull())
    pairs = F.explode(
        F.array(
            F.struct(F.lit("zscore").alias("algorithm"), F.col("z_flag").alias("flag")),
            F.struct(F.lit("iqr").alias("algorithm"), F.col("iqr_flag").alias("flag")),
        )
    )
    long = f.select(*KEY, (F.col(label) == 1).alias("_fault"), pairs.alias("_p"))
    fault, flag = F.col("_fault"), F.col("_p.flag")
    return long.groupBy(F.col("_p.algorithm").alias("algorithm"), *KEY).agg(
        F.count_if(fault & flag).alias("tp"),
        F.count_if(~fault & flag).alias("fp"),
        F.count_if(fault & ~flag).alias("fn"),
        F.count_if(~fault & ~flag).alias("tn"),
    )


def threshold_sweep(
    readings: DataFrame, thresholds: Sequence[float] = tuple(2.0 + 0.5 * i for i in range(9))
) -> DataFrame:
    """Per key and threshold: rows and robust z-score flags strictly above the threshold.

    One aggregate counts all thresholds at once; the per-threshold rows are then unfolded
    from that one row per key.
    """
    z = detectors.zscore_modified(readings)
    counts = [F.count_if(F.col("score") > F.lit(float(t))).alias(f"_n{i}") for i, t in enumerate(thresholds)]
    agg = z.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"), *counts)
    unfolded = F.explode(
        F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_n{i}").alias("n_flagged")) for i, t in enumerate(thresholds)])
    )
    return agg.select(*KEY, "n_rows", unfolded.alias("_t")).select(
        *KEY, F.col("_t.threshold").alias("threshold"), "n_rows", F.col("_t.n_flagged").alias("n_flagged")
    )


# ---------------------------------------------------------------------------- scores


def detection_summary(scores: DataFrame) -> DataFrame:
    """Per detector: rows, flagged rows and their percentage; plus a total row (algorithm NULL)."""
    agg = scores.rollup("algorithm").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_anomaly").alias("n_flagged"),
        F.grouping("algorithm").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(None).cast("string")).otherwise(F.col("algorithm")).alias("algorithm"),
        "n_rows",
        "n_flagged",
        (F.lit(100.0) * F.col("n_flagged") / F.col("n_rows")).alias("pct_flagged"),
    )


def score_threshold_hint(scores: DataFrame) -> DataFrame:
    """One row: ``suggested_min_score`` (median numeric score of flagged rows, uncapped) and
    ``slider_max`` = min(100, max(10, integer part of the max score + 1)); 0 and 10 without
    flagged numeric scores or when the maximum is 0."""
    flagged = scores.where(F.col("is_anomaly") & is_number("score")).select(
        F.lit(0).alias("_all"), F.col("score").alias("_v")
    )
    med = exact_quantiles(value_counts(flagged, ["_all"], "_v"), ["_all"], "_v", "_c", {"med": MEDIAN})
    mx = flagged.agg(F.max("_v").alias("_max")).withColumn("_all", F.lit(0))
    both = mx.join(F.broadcast(med), "_all", "left")
    top = F.col("_max")
    bound = F.when(top >= 100, F.lit(100.0)).otherwise(
        F.least(F.lit(100.0), F.greatest(F.lit(10.0), F.floor(top).cast("double") + F.lit(1.0)))
    )
    empty = top.isNull() | (top == 0)
    return both.select(
        F.when(empty, F.lit(0.0)).otherwise(F.col("med")).alias("suggested_min_score"),
        F.when(empty, F.lit(10.0)).otherwise(bound).alias("slider_max"),
    )


def anomaly_filter_counts(
    scores: DataFrame, min_score: float = 3.0, algorithms: Optional[Iterable[str]] = None
) -> DataFrame:
    """Per signal (across series): flagged rows, and those passing the score and detector
    filter."""
    algos = list(algorithms or [])
    listed = F.col("algorithm").isin(algos) if algos else F.lit(True)
    passing = F.col("is_anomaly") & is_number("score") & (F.col("score") >= F.lit(float(min_score))) & listed
    return scores.groupBy("signal").agg(
        F.count_if("is_anomaly").alias("n_flagged"), F.count_if(passing).alias("n_passing")
    )


def top_anomalies(scores: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` highest-scoring flagged rows per detector, ranked from 1.

    Spark plans the rank filter as a per-task group limit before the shuffle, so only
    ``limit`` rows per detector and task cross the network.
    """
    w = Window.partitionBy("algorithm").orderBy(
        desc_missing_last("score"), F.col("series_id").asc(), F.col("signal").asc(), F.col("timestamp_start").asc()
    )
    ranked = scores.where("is_anomaly").withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= limit).select(
        "algorithm", F.col("rank").cast("int").alias("rank"), "series_id", "signal", "timestamp_start", "score", "is_anomaly"
    )


# ---------------------------------------------------------------------------- periods


def period_summary(periods: DataFrame) -> DataFrame:
    """Per detector: number of periods and max, min and mean points; plus a total row."""
    agg = periods.rollup("algorithm").agg(
        F.count(F.lit(1)).alias("n_periods"),
        F.max("n_points").alias("max_points"),
        F.min("n_points").alias("min_points"),
        F.avg("n_points").alias("mean_points"),
        F.grouping("algorithm").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(None).cast("string")).otherwise(F.col("algorithm")).alias("algorithm"),
        "n_periods",
        F.col("max_points").cast("long").alias("max_points"),
        F.col("min_points").cast("long").alias("min_points"),
        "mean_points",
    )


def first_periods(periods: DataFrame, limit: int = 10) -> DataFrame:
    """The first ``limit`` periods of each detector in (series, signal, start, end) order."""
    w = Window.partitionBy("algorithm").orderBy("series_id", "signal", "timestamp_start", "timestamp_end")
    return periods.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= limit).select(*PERIOD_COLUMNS)


def period_catalog(periods: DataFrame) -> DataFrame:
    """Sorted algorithms and signals that have at least one period: ``kind, name``."""
    algos = periods.select(F.lit("algorithm").alias("kind"), F.col("algorithm").alias("name"))
    sigs = periods.select(F.lit("signal").alias("kind"), F.col("signal").alias("name"))
    return algos.unionByName(sigs).distinct().orderBy("kind", "name")


def period_bands(periods: DataFrame, readings: DataFrame) -> DataFrame:
    """Each period with its signal's value band: [min - margin, max + margin] over the signal's
    present values across all series, margin 5% of the range (1 for a zero range)."""
    rng = readings.where(is_present("value")).groupBy("signal").agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    span = F.col("_hi") - F.col("_lo")
    margin = F.when(span == 0, F.lit(1.0)).otherwise(F.lit(0.05) * span)
    joined = join_on(periods, rng, ["signal"], "left")
    return joined.select(
        "series_id", "signal", "algorithm", "timestamp_start", "timestamp_end",
        (F.col("_lo") - margin).alias("band_low"), (F.col("_hi") + margin).alias("band_high"),
    )


def ranked_periods(periods: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` strongest periods: by max score, then points (both descending), then
    series, signal, algorithm and start ascending; ``rank`` from 1."""
    order = [
        F.col("max_score").desc_nulls_last(),
        F.col("n_points").desc_nulls_last(),
        F.col("series_id").asc(),
        F.col("signal").asc(),
        F.col("algorithm").asc(),
        F.col("timestamp_start").asc(),
    ]
    top = periods.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select("rank", *PERIOD_COLUMNS)


# ---------------------------------------------------------------------------- reference SQL
# Reference SQL (DuckDB dialect, tables as views under their names) stating what some reports
# return; the test suite compares the Spark operators with them.

DATASET_PROFILE_SQL = """
SELECT count(DISTINCT series_id)::BIGINT AS n_series, count(DISTINCT signal)::BIGINT AS n_signals,
       count(*)::BIGINT AS n_readings, min(timestamp) AS first_time, max(timestamp) AS last_time,
       'naive' AS time_zone
FROM sensor_readings
"""

SIGNAL_CATALOG_SQL = "SELECT DISTINCT signal FROM sensor_readings ORDER BY signal"

DETECTION_SUMMARY_SQL = """
SELECT algorithm, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE is_anomaly)::BIGINT AS n_flagged,
       100.0 * count(*) FILTER (WHERE is_anomaly) / count(*) AS pct_flagged
FROM tagged_scores GROUP BY ROLLUP (algorithm)
"""

ANOMALY_FILTER_COUNTS_SQL = """
SELECT signal, count(*) FILTER (WHERE is_anomaly)::BIGINT AS n_flagged,
       count(*) FILTER (WHERE is_anomaly AND NOT isnan(score) AND score >= 3.0)::BIGINT AS n_passing
FROM tagged_scores GROUP BY signal
"""
