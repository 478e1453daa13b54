"""Isolation forest per key on one feature (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

Work is split so that no step holds an unbounded group:

1. **Pool.** For a key with ``m`` present values and ``T`` trees, ``psi = min(256, m)``. A key
   of up to ``2 * 256 * T`` values is its own training pool. A larger one gives each value a
   share of that many places in proportion to its count, rounded by a seeded hash, so every
   value can be drawn and no task receives the whole key.
2. **Grow.** ``applyInPandas`` grows the trees of each key on its pool (bounded size). Each tree
   has ``psi`` values drawn without replacement; the trees of a sampled key share none of their
   draws. A node splits uniformly between its minimum and maximum, values below the split go
   left, growth stops at depth ``ceil(log2(psi))`` or when a node's values are all equal. A leaf
   of ``s`` training values at depth ``d`` has path length ``d + c(s)``.
3. **Flatten.** With one feature a forest is a step function of the value. It is emitted as
   ``(key, lower_bound, mean_path)`` rows, at most ``T * (psi - 1) + 1`` per key, in ranges of
   256 steps. Where the pool holds all values of a key, steps without any are left out.
4. **Score** the steps: ``s = 2^(-mean_path / c(psi))``, rescaled per key to [0, 1] by min and
   max over the steps that hold values, and flagged when above the key's 0.9 quantile of scores
   over its rows. A value takes the score of its step, the one whose lower bound is the largest
   not above it; values meet steps by ``(key, range)``, so a large key is spread over many
   tasks. Keys with fewer than two present values score 0, unflagged.

Random draws come from a generator seeded by ``seed`` and a stable digest of the key, so the
result does not depend on partitioning or on which task handles a key.
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultscope.functions.values import is_present
from faultscope.operators.detectors import present_value_counts
from faultscope.operators.keys import join_on, small_table
from faultscope.operators.quantiles import exact_quantiles
from faultscope.plans.storage import stored
from faultscope.schemas import KEY, SCORE_COLUMNS

from pyspark import cloudpickle

# The tree-growing functions run in Python workers; ship them by value so workers need not
# be able to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EULER_GAMMA = 0.5772156649
MAX_SAMPLE = 256
STEPS_PER_RANGE = 256

STEP_SCHEMA = T.StructType(
    [
        T.StructField("series_id", T.StringType()),
        T.StructField("signal", T.StringType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("mean_path", T.DoubleType()),
        T.StructField("norm", T.DoubleType()),
        T.StructField("step", T.IntegerType()),
    ]
)


def average_path(n: float) -> float:
    """Average path length of an unsuccessful search in a binary search tree of ``n`` nodes."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER_GAMMA) - 2.0 * (n - 1) / n


def _key_seed(seed: int, series_id, signal) -> int:
    import zlib

    text = f"{seed}\x1f{series_id}\x1f{signal}".encode("utf-8", "surrogatepass")
    return (zlib.crc32(text) << 16) ^ int(seed)


_PATHS = [average_path(n) for n in range(MAX_SAMPLE + 1)]


def _grow(values: list[float], draws: Iterator[float], max_depth: int):
    """Leaves of one tree as ascending ``(lower_bounds, path_lengths)``; the first bound is -inf.

    ``values`` are sorted, so a node is a range of them and a split is found by bisection.
    """
    leaves = []
    stack = [(0, len(values), 0, -math.inf)]
    while stack:
        start, end, depth, lo = stack.pop()
        vmin, vmax = values[start], values[end - 1]
        if depth >= max_depth or vmin == vmax:
            leaves.append((lo, depth + _PATHS[end - start]))
            continue
        split = vmin + next(draws) * (vmax - vmin)
        if split <= vmin:
            split = math.nextafter(vmin, math.inf)
        middle = bisect_left(values, split, start, end)
        stack.append((start, middle, depth + 1, lo))
        stack.append((middle, end, depth + 1, split))
    leaves.sort()
    return np.array([b for b, _ in leaves]), np.array([p for _, p in leaves])


def grow_forest(pool: pd.DataFrame, n_estimators: int, seed: int) -> pd.DataFrame:
    """The step function of one key's forest from its training pool (one key per call).

    ``pool`` holds values ``_v``, the places ``_places`` of each, and the key's size ``_m``.
    """
    values = np.sort(np.repeat(pool["_v"].to_numpy(dtype=float), pool["_places"].to_numpy(dtype=int)))
    sid, sig = pool["series_id"].iloc[0], pool["signal"].iloc[0]
    m = int(pool["_m"].iloc[0])
    psi = int(min(MAX_SAMPLE, m))
    rng = np.random.default_rng(_key_seed(seed, sid, sig))
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    if len(values) < m and len(values) >= n_estimators * psi:
        samples = rng.permutation(values)[: n_estimators * psi].reshape(n_estimators, psi)
    else:
        samples = [rng.choice(values, size=min(psi, len(values)), replace=False) for _ in range(n_estimators)]
    draws = iter(rng.random(n_estimators * psi).tolist())  # a tree has fewer splits than values
    trees = [_grow(np.sort(sample).tolist(), draws, max_depth) for sample in samples]
    bounds = np.unique(np.concatenate([b[1:] for b, _ in trees] + [np.array([], dtype=float)]))
    reps = np.concatenate([[-np.inf], bounds])
    total = np.zeros(len(reps))
    for b, p in trees:
        total += np.repeat(p, np.diff(np.searchsorted(reps, b), append=len(reps)))
    if len(values) == m:
        # All values are known, so steps between them are never looked up.
        held = np.unique(np.searchsorted(reps, values, side="right") - 1)
        reps, total = reps[held], total[held]
    return pd.DataFrame(
        {
            "series_id": sid,
            "signal": sig,
            "lower_bound": reps,
            "mean_path": total / n_estimators,
            "norm": average_path(psi),
            "step": np.arange(len(reps), dtype="int32"),
        }
    )


def training_pool(counts: DataFrame, sizes: DataFrame, n_estimators: int, seed: int) -> DataFrame:
    """``(key, _v, _places, _m)`` from distinct values with counts ``_c`` and key sizes ``_m``.

    Places add up to the key's size, or to about ``2 * 256 * n_estimators`` for a larger key.
    """
    rate = F.least(F.lit(1.0), F.lit(2.0 * MAX_SAMPLE * n_estimators) / F.col("_m"))
    chance = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in KEY], "_v"), F.lit(1 << 32)) / F.lit(float(1 << 32))
    places = F.when(rate >= 1.0, F.col("_c")).otherwise(F.floor(F.col("_c") * rate + chance)).cast("long")
    pooled = join_on(counts, sizes, KEY).where(F.col("_m") >= 2).withColumn("_places", places)
    return pooled.where(F.col("_places") > 0).select(*KEY, "_v", "_places", "_m")


def _with_step(counts: DataFrame, steps: DataFrame, payload: list[str]) -> DataFrame:
    """Distinct values ``(key, _v, _c)`` with the ``payload`` columns of the step that holds them."""
    first_of_range = (F.col("step") > 0) & (F.col("step") % STEPS_PER_RANGE == 0)
    edges = small_table(
        steps.groupBy(*KEY).agg(F.collect_list(F.when(first_of_range, F.col("lower_bound"))).alias("_edges"))
    )
    # A range starts at a step, so the step of a value always lies in the value's own range. A
    # step row sorts before a value equal to its bound.
    values = join_on(counts, edges, KEY).select(
        *KEY,
        F.size(F.filter("_edges", lambda edge: edge <= F.col("_v"))).alias("_range"),
        F.col("_v").alias("_x"),
        F.lit(1).alias("_kind"),
        "_c",
        F.lit(None).cast(steps.select(F.struct(*payload)).schema[0].dataType).alias("_step"),
    )
    bounds = steps.select(
        *KEY,
        F.floor(F.col("step") / STEPS_PER_RANGE).cast("int").alias("_range"),
        F.col("lower_bound").alias("_x"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("long").alias("_c"),
        F.struct(*payload).alias("_step"),
    )
    upto = Window.partitionBy(*KEY, "_range").orderBy("_x", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = values.unionByName(bounds).withColumn("_step", F.last("_step", ignorenulls=True).over(upto))
    return found.where(F.col("_kind") == 1).select(*KEY, F.col("_x").alias("_v"), "_c", "_step.*")


def isolation_forest(
    readings: DataFrame,
    contamination: float = 0.1,
    n_estimators: int = 100,
    seed: int = 42,
    random_state: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Scores in [0, 1] from a one-feature isolation forest per key; flags above the key's
    ``1 - contamination`` quantile of scores."""
    if random_state is not None:
        seed = random_state
    counts = counts or stored(present_value_counts(readings), "value_counts")
    sizes = small_table(counts.groupBy(*KEY).agg(F.sum("_c").alias("_m")))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        return grow_forest(pdf, n_estimators, seed)

    pool = training_pool(counts, sizes, n_estimators, seed)
    steps = stored(pool.groupBy(*KEY).applyInPandas(grow, STEP_SCHEMA), "forest_steps")
    path_score = F.pow(F.lit(2.0), -F.col("mean_path") / F.col("norm")).alias("_s")
    raw = steps.select(*KEY, "lower_bound", "step", path_score)

    stepped = stored(_with_step(counts, raw, ["step", "_s"]), "stepped_values")
    held = stored(stepped.groupBy(*KEY, "_s").agg(F.sum("_c").alias("_c")), "held_scores")
    span = small_table(held.groupBy(*KEY).agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi")))
    rescaled = F.when(F.col("_hi") > F.col("_lo"), (F.col("_s") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    score_of_step = F.coalesce(rescaled, F.lit(0.0)).alias("_score")
    held_scores = join_on(held, span, KEY).select(*KEY, score_of_step, "_c")
    cut = exact_quantiles(
        held_scores.groupBy(*KEY, "_score").agg(F.sum("_c").alias("_c")), KEY, "_score", "_c", {"_cut": 1.0 - contamination}
    )
    limits = small_table(join_on(span, cut.select(*KEY, "_cut"), KEY))
    per_value = join_on(stepped, limits, KEY).select(*KEY, "_v", score_of_step, "_cut")
    per_value = per_value.select(*KEY, "_v", "_score", (F.col("_score") > F.col("_cut")).alias("_flag"))
    r = readings.select(*KEY, "timestamp", "value")
    joined = r.join(
        per_value.withColumnRenamed("series_id", "_sid").withColumnRenamed("signal", "_sig"),
        (r["series_id"].eqNullSafe(F.col("_sid"))) & (r["signal"].eqNullSafe(F.col("_sig"))) & (r["value"] == F.col("_v")),
        "left",
    )
    joined = join_on(joined, sizes, KEY, "left")
    small_key = F.coalesce(F.col("_m"), F.lit(0)) < 2
    score = F.when(~is_present("value"), F.lit(None)).when(small_key, F.lit(0.0)).otherwise(F.col("_score"))
    flag = F.when(is_present("value") & ~small_key, F.coalesce(F.col("_flag"), F.lit(False))).otherwise(F.lit(False))
    return joined.select(
        "series_id",
        "signal",
        F.col("timestamp").alias("timestamp_start"),
        F.col("timestamp").alias("timestamp_end"),
        score.cast("double").alias("score"),
        flag.alias("is_anomaly"),
    ).select(*SCORE_COLUMNS)
