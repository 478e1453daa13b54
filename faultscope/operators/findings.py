"""What fault periods mean for the readings and the assets that they belong to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.functions.values import is_present
from faultscope.operators.intervals import merge_overlapping, with_inside
from faultscope.schemas import KEY

MISSING_VALUE, FAULT_PERIOD = "missing_value", "fault_period"


def asset_incidents(periods: DataFrame) -> DataFrame:
    """Join the periods of each ``series_id`` that overlap in time, whatever their signal and detector.

    Returns ``series_id, incident_start, incident_end, n_periods, signals, max_score``; incidents of one
    series never share an instant.
    """
    merged = merge_overlapping(periods, ["series_id"], name="incident")
    return (
        merged.groupBy("series_id", "incident")
        .agg(
            F.min("timestamp_start").alias("incident_start"),
            F.max("timestamp_end").alias("incident_end"),
            F.count(F.lit(1)).alias("n_periods"),
            F.array_sort(F.collect_set("signal")).alias("signals"),
            F.max("max_score").alias("max_score"),
        )
        .drop("incident")
    )


def removal_reasons(readings: DataFrame, periods: DataFrame) -> DataFrame:
    """``readings`` with the ``reason`` to leave one out: a missing value, or a time within a fault
    period of its own series and signal, whatever its own score. NULL for all others."""
    marked = with_inside(readings, periods, KEY, name="_inside")
    reason = F.when(~is_present("value"), F.lit(MISSING_VALUE)).when(F.col("_inside"), F.lit(FAULT_PERIOD))
    return marked.withColumn("reason", reason).drop("_inside")


def period_label_overlap(readings: DataFrame, periods: DataFrame, algorithms: tuple = ("zscore", "iqr"), label: str = "label") -> DataFrame:
    """Per detector and key: labelled readings (1 a fault, else normal), and how many lie in a period.

    Returns ``algorithm, series_id, signal, n_fault, n_fault_inside, n_normal, n_normal_inside`` for
    every key with a labelled reading, also without periods.
    """
    labelled = readings.where(F.col(label).isNotNull()).select(*KEY, "timestamp", (F.col(label) == 1).alias("_fault"))
    for algorithm in algorithms:
        labelled = with_inside(labelled, periods.where(F.col("algorithm") == algorithm), KEY, name=f"_in_{algorithm}")
    fault, normal = F.col("_fault"), ~F.col("_fault")
    inside = [f(F.col(f"_in_{a}")).alias(f"{n}_{a}") for a in algorithms for n, f in (("_fault", lambda i: F.count_if(fault & i)), ("_normal", lambda i: F.count_if(normal & i)))]
    counts = labelled.groupBy(*KEY).agg(F.count_if(fault).alias("n_fault"), F.count_if(normal).alias("n_normal"), *inside)
    rows = F.array(*[F.struct(F.lit(a).alias("algorithm"), F.col(f"_fault_{a}").alias("n_fault_inside"), F.col(f"_normal_{a}").alias("n_normal_inside")) for a in algorithms])
    return counts.withColumn("_a", F.explode(rows)).select("_a.algorithm", *KEY, "n_fault", "_a.n_fault_inside", "n_normal", "_a.n_normal_inside")
