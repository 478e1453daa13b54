"""Exact and approximate per-key quantiles.

Exact quantiles are computed from ``(key, value, count)`` rows, i.e. after collapsing repeated
values, which sensor data has plenty of: the collapse is a map-side combined aggregate that
spreads even one huge key over many tasks. A running sum of the counts in value order gives
every distinct value the range of sorted positions it occupies, and the values at the wanted
positions are picked with a filter and a tiny aggregate.

A key with very many distinct values is never ordered by one task: a quantile sketch cuts its
values into ranges, exact counts tell which ranges hold the wanted positions, and only those are
ordered, each on its own. The sketch decides how even the ranges are, not the result.

For a key with m values sorted v0..v(m-1), the p-quantile is taken at h = p (m - 1) with linear
interpolation, and the median of an even count is the mean of the two middle values.

The approximate variant uses Spark's mergeable quantile sketch, whose per-key state is bounded
by its accuracy parameter rather than the key's size.
"""

from __future__ import annotations

from typing import Mapping, Sequence, Union

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.operators.keys import join_on, small_table

MEDIAN = "median"
Target = Union[float, str]

# Keys with more distinct values than this are ordered in ranges.
SPLIT_ABOVE = 1_000_000
RANGES = 256


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``(keys, value, _c)``: how many rows of each key carry each distinct value."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))


def sorted_positions(counts: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Add ``_start``/``_end`` (the value's positions [start, end) in its key's sorted order)
    and ``_m`` (the key's total weight) to distinct ``(keys, value)`` rows."""
    keys = list(keys)
    ordered = Window.partitionBy(*keys).orderBy(value)
    return (
        counts.withColumn(
            "_end", F.sum(weight).over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        .withColumn("_m", F.sum(weight).over(Window.partitionBy(*keys)))
        .withColumn("_start", F.col("_end") - F.col(weight))
    )


def _range_edges(counts: DataFrame, keys: Sequence[str], value: str, split_above: int) -> DataFrame:
    """``(keys, _edges)`` for each key with more than ``split_above`` distinct values.

    The edges are stored, as a sketch that is made again may differ slightly.
    """
    large = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("_distinct")).where(F.col("_distinct") > split_above)
    edges = F.percentile_approx(value, [i / RANGES for i in range(1, RANGES)], 10_000)
    return small_table(join_on(counts, large, keys).groupBy(*keys).agg(edges.alias("_edges")))


def _positions_in_ranges(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str, edges: DataFrame, wanted: Column
) -> DataFrame:
    """Like :func:`sorted_positions`, only for the ranges of values that hold ``wanted`` positions."""
    below = F.size(F.filter("_edges", lambda edge: edge < F.col(value)))
    place = F.when(F.col("_edges").isNull(), F.lit(0)).otherwise(below)
    ranged = join_on(counts, edges, keys, "left").withColumn("_range", place).drop("_edges")
    totals = ranged.groupBy(*keys, "_range").agg(F.sum(weight).alias("_w"))
    held = sorted_positions(totals, keys, "_range", "_w").where(wanted)
    inside = join_on(ranged, held.select(*keys, "_range", "_m", F.col("_start").alias("_before")), [*keys, "_range"])
    ordered = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return inside.withColumn("_end", F.col("_before") + F.sum(weight).over(ordered)).withColumn(
        "_start", F.col("_end") - F.col(weight)
    )


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    targets: Mapping[str, Target],
    split_above: int = SPLIT_ABOVE,
) -> DataFrame:
    """One row per key with ``n_values`` (total weight) and one column per target.

    ``targets`` maps an output name to a probability in [0, 1] or to ``"median"``.
    ``counts`` must hold distinct ``(keys, value)`` rows with a positive ``weight`` and only
    finite values. Keys with more than ``split_above`` distinct values are ordered in ranges,
    which changes the plan and not the result.
    """
    keys = list(keys)
    m = F.col("_m")

    def rank_of(p: float):
        h = (m - F.lit(1)).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.least(lo + F.lit(1), m - F.lit(1))
        return h, lo, hi

    def holds(t):
        return (F.col("_start") <= t) & (t < F.col("_end"))

    picks = []
    wanted = F.lit(False)
    for name, target in targets.items():
        p = 0.5 if target == MEDIAN else float(target)
        _, lo, hi = rank_of(p)
        wanted = wanted | holds(lo) | holds(hi)
        picks.append(F.max(F.when(holds(lo), F.col(value))).alias(f"_{name}_lo"))
        picks.append(F.max(F.when(holds(hi), F.col(value))).alias(f"_{name}_hi"))

    edges = _range_edges(counts, keys, value, split_above)
    if edges.isEmpty():
        pos = sorted_positions(counts, keys, value, weight)
    else:
        pos = _positions_in_ranges(counts, keys, value, weight, edges, wanted)
    chosen = pos.where(wanted).groupBy(*keys).agg(F.max("_m").alias("n_values"), *picks)

    outs = []
    mm = F.col("n_values")
    for name, target in targets.items():
        a, b = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        if target == MEDIAN:
            q = F.when(mm % 2 == 1, a).otherwise((a + b) / F.lit(2.0))
        else:
            h = (mm - F.lit(1)).cast("double") * F.lit(float(target))
            frac = h - F.floor(h)
            q = F.when(frac == 0, a).otherwise(a + frac * (b - a))
        outs.append(q.alias(name))
    return chosen.select(*keys, "n_values", *outs)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: Mapping[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """One row per key with one approximate quantile column per target.

    Each result is an input value whose rank is within about ``m / accuracy`` of the exact
    rank; the per-key sketch has a bounded size, so huge keys merge cheaply.
    """
    names = list(targets)
    probs = [0.5 if targets[n] == MEDIAN else float(targets[n]) for n in names]
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("n_values")
    )
    return agg.select(*keys, "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
