"""K-of-N marking and merging of high point scores into anomaly periods.

Within each group (by default ``series_id, signal, algorithm``) rows are ordered by time, then
score with NULL first and NaN last; frames count rows, not time. A row is a *hit* when its
score is a number >= the threshold, and *missing* when the score is NULL or NaN. A row is
*marked* when it is a hit or missing and at least ``k`` hits lie among rows ``i-(n-1)`` to
``i+(n-1)`` of its group, clipped at the ends. Each maximal run of consecutive marked rows
that contains a hit is one period: times of its first and last hit, hit count, mean and
maximum hit score. One low row ends a run; gaps in time do not.

Scale: a window over a whole group would place one huge key in one task. Rows are instead
numbered within their group (:func:`faultscope.operators.ordinal.with_ordinal`), cut into
chunks of ``chunk_rows`` consecutive rows, and each chunk also receives copies of the
``n - 1`` rows on either side of it, so the frames evaluated per chunk are exact. Frames are
ranges of row numbers, so low rows can be dropped as soon as rows are numbered. Run ids
are global: ``ordinal - (marked rows up to here)``, which is constant along a run, using
per-chunk marked counts as offsets. The final period aggregate is partial-aggregated per task.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.functions.values import is_number
from faultscope.operators.keys import join_on, small_table
from faultscope.operators.ordinal import with_ordinal, with_ordinals
from faultscope.plans.storage import stored
from faultscope.schemas import GROUP, KEY, PERIOD_COLUMNS

DEFAULT_CHUNK_ROWS = 1_000_000


def check_k_n(k: int, n: int) -> None:
    """Reject parameters outside ``1 <= k <= n``."""
    if not (isinstance(k, int) and isinstance(n, int)):
        raise ValueError("k and n must be integers")
    if k < 1 or n < 1 or k > n:
        raise ValueError(f"need 1 <= k <= n, got k={k}, n={n}")


def check_columns(scores: DataFrame, group: Sequence[str], time_col: str, score: str) -> None:
    missing = [c for c in list(group) + [time_col, score] if c not in scores.columns]
    if missing:
        raise ValueError(f"scores lack columns {missing}")


def _order(time_col: str, score: str, nulls_last: bool):
    time = F.col(time_col)
    return [time.asc_nulls_last() if nulls_last else time.asc_nulls_first(), F.col(score).asc_nulls_first()]


def _chunked(
    scores: DataFrame,
    halo: int,
    threshold: float,
    group: Sequence[str],
    time_col: str,
    score: str,
    chunk_rows: int,
    keep_low: bool = False,
    nulls_last: bool = False,
) -> DataFrame:
    """Rows with ``_o`` (ordinal in group), ``_hit`` and ``_missing``, once in their ``_chunk`` (``_own``)
    and once in each chunk that has them as a neighbour.

    Low rows only matter by the places they take, so they are dropped once rows are numbered,
    unless ``keep_low`` is set; frames over these rows must be ranges of ``_o``.
    """
    prepared = scores.withColumn("_hit", _is_hit(score, threshold)).withColumn("_missing", ~is_number(score))
    numbered = with_ordinal(prepared, group, time_col, _order(time_col, score, nulls_last), "_o", chunk_rows, nulls_last)
    if not keep_low:
        numbered = numbered.where(F.col("_hit") | F.col("_missing"))
    return _with_neighbours(numbered, halo, chunk_rows)


def _is_hit(score: str, threshold: float) -> Column:
    return is_number(score) & (F.col(score) >= F.lit(float(threshold)))


def _with_neighbours(numbered: DataFrame, halo: int, chunk_rows: int) -> DataFrame:
    """Numbered rows, once in their ``_chunk`` and once in each chunk that has them as a neighbour."""
    size = max(int(chunk_rows), halo, 1)
    numbered = numbered.withColumn("_chunk", F.floor(F.col("_o") / F.lit(size)).cast("long"))
    pos = F.col("_o") - F.col("_chunk") * F.lit(size)
    copies = F.array(
        F.struct(F.col("_chunk").alias("c"), F.lit(True).alias("own")),
        F.when(pos < F.lit(halo), F.struct((F.col("_chunk") - 1).alias("c"), F.lit(False).alias("own"))),
        F.when(pos >= F.lit(size - halo), F.struct((F.col("_chunk") + 1).alias("c"), F.lit(False).alias("own"))),
    )
    return (
        numbered.withColumn("_copy", F.explode(F.filter(copies, lambda s: s.isNotNull())))
        .withColumn("_chunk", F.col("_copy.c"))
        .withColumn("_own", F.col("_copy.own"))
        .drop("_copy")
    )


def _hits_near(group: Sequence[str], n: int):
    """Hits among the ``n - 1`` rows on either side of a row and the row itself."""
    frame = Window.partitionBy(*group, "_chunk").orderBy("_o").rangeBetween(-(n - 1), n - 1)
    return F.sum(F.col("_hit").cast("int")).over(frame)


def _marks(spread: DataFrame, k: int, n: int, group: Sequence[str]) -> DataFrame:
    """Rows with ``_o`` (ordinal in group), ``_chunk``, ``_hit``, ``_marked``; each input row at most once."""
    marked = (F.col("_hit") | F.col("_missing")) & (_hits_near(group, n) >= F.lit(k))
    return spread.withColumn("_marked", marked).where(F.col("_own")).drop("_own", "_missing")


def k_of_n_marks(
    scores: DataFrame,
    k: int = 3,
    n: int = 5,
    score_threshold: float = 1.0,
    group: Sequence[str] = GROUP,
    time_col: str = "timestamp_start",
    score: str = "score",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """One row per input row: ``group, time, score, hit, marked`` (``is_anomaly`` is ignored)."""
    check_k_n(k, n)
    check_columns(scores, group, time_col, score)
    m = _marks(_chunked(scores, n - 1, score_threshold, group, time_col, score, chunk_rows, keep_low=True), k, n, group)
    return m.select(*group, time_col, score, F.col("_hit").alias("hit"), F.col("_marked").alias("marked"))


def _marked_runs(marks: DataFrame, group: Sequence[str]) -> DataFrame:
    """The marked rows with ``_run``: equal for the rows of one run of consecutive marked rows in a group.

    They are stored, as numbering all rows costs most and its result is read several times.
    """
    group = list(group)
    marked = stored(marks.where("_marked").drop("_marked"), "marked_rows")
    upto = Window.partitionBy(*group, "_chunk").orderBy("_o").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = marked.withColumn("_mc", F.count(F.lit(1)).over(upto))
    totals = marked.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_mn"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = small_table(
        totals.select(*group, "_chunk", F.coalesce(F.sum("_mn").over(earlier), F.lit(0)).alias("_moff"))
    )
    joined = join_on(local, offsets, group + ["_chunk"])
    return joined.withColumn("_run", F.col("_o") - F.col("_moff") - F.col("_mc"))


def anomaly_periods(
    scores: DataFrame,
    k: int = 3,
    n: int = 5,
    score_threshold: float = 1.0,
    group: Sequence[str] = GROUP,
    time_col: str = "timestamp_start",
    score: str = "score",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    nulls_last: bool = False,
) -> DataFrame:
    """Merge runs of marked rows into Periods (no filter on ``is_anomaly``).

    Rows without a time come first in their group, or last with ``nulls_last``.
    """
    check_k_n(k, n)
    check_columns(scores, group, time_col, score)
    group = list(group)
    spread = _chunked(scores.select(*group, time_col, score), n - 1, score_threshold, group, time_col, score, chunk_rows, nulls_last=nulls_last)
    return _merged(_marks(spread, k, n, group), group, time_col, score)


def _merged(marks: DataFrame, group: Sequence[str], time_col: str, score: str) -> DataFrame:
    """The runs of marked rows as Periods."""
    periods = (
        _marked_runs(marks, group)
        .where("_hit")
        .groupBy(*group, "_run")
        .agg(
            F.min(time_col).alias("timestamp_start"),
            F.max(time_col).alias("timestamp_end"),
            F.count(F.lit(1)).alias("n_points"),
            F.avg(score).alias("mean_score"),
            F.max(score).alias("max_score"),
        )
    )
    out = periods.select(*group, "timestamp_start", "timestamp_end", "n_points", "mean_score", "max_score")
    if list(group) == ["series_id", "signal", "algorithm"]:
        return out.select(*PERIOD_COLUMNS)
    return out


def periods_of_detectors(
    scored: DataFrame,
    scores: Mapping[str, str],
    k: int = 3,
    n: int = 5,
    score_threshold: float = 1.0,
    time_col: str = "timestamp",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """:func:`anomaly_periods` of several detectors whose scores stand side by side in ``scored``.

    ``scores`` names the score column of each detector. Readings are put in order once for all of
    them; only hits and missing scores then get a row for each detector.
    """
    check_k_n(k, n)
    for column in scores.values():
        check_columns(scored, KEY, time_col, column)
    places = {f"_o_{column}": _order(time_col, column, False) for column in scores.values()}
    numbered = with_ordinals(scored.select(*KEY, time_col, *scores.values()), KEY, time_col, places, chunk_rows)
    counts = {a: ~is_number(column) | _is_hit(column, score_threshold) for a, column in scores.items()}
    rows = [
        F.when(counts[a], F.struct(F.lit(a).alias("algorithm"), F.col(column).alias("score"), F.col(f"_o_{column}").alias("_o")))
        for a, column in scores.items()
    ]
    stacked = numbered.where(reduce(lambda a, b: a | b, counts.values())).select(*KEY, time_col, F.explode(F.array(*rows)).alias("_row"))
    stacked = stacked.where("_row IS NOT NULL").select(*KEY, time_col, "_row.*")
    stacked = stacked.withColumn("_hit", _is_hit("score", score_threshold)).withColumn("_missing", ~is_number("score"))
    return _merged(_marks(_with_neighbours(stacked, n - 1, chunk_rows), k, n, GROUP), GROUP, time_col, "score")


def run_parts(
    scores: DataFrame,
    part: str,
    k: int = 3,
    n: int = 5,
    score_threshold: float = 1.0,
    group: Sequence[str] = GROUP,
    time_col: str = "timestamp_start",
    score: str = "score",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """The runs of marked rows, cut where ``part`` changes, a column that never falls as time goes on.

    ``joined`` and ``continued`` say whether a run goes on in an earlier or later part, ``place`` orders
    the runs of a part, and ``total`` is the sum of the hits' scores.
    """
    check_k_n(k, n)
    group = list(group)
    spread = _chunked(scores.select(*group, part, time_col, score), n - 1, score_threshold, group, time_col, score, chunk_rows)
    hit_time, hit_score = F.when(F.col("_hit"), F.col(time_col)), F.when(F.col("_hit"), F.col(score))
    cut = _marked_runs(_marks(spread, k, n, group), group).groupBy(*group, "_run", part).agg(
        F.min("_o").alias("place"),
        F.min(hit_time).alias("timestamp_start"),
        F.max(hit_time).alias("timestamp_end"),
        F.count_if("_hit").alias("n_points"),
        F.sum(hit_score).alias("total"),
        F.max(hit_score).alias("max_score"),
    )
    run = Window.partitionBy(*group, "_run")
    return cut.withColumn("joined", F.min(part).over(run) < F.col(part)).withColumn(
        "continued", F.max(part).over(run) > F.col(part)
    ).drop("_run")


def periods_from_flagged(
    scores: DataFrame,
    k: int = 3,
    n: int = 5,
    score_threshold: float = 2.0,
    flag: str = "is_anomaly",
    **kwargs,
) -> DataFrame:
    """Keep only flagged rows, then merge: adjacency counts among flagged rows only."""
    check_k_n(k, n)
    if flag not in scores.columns:
        raise ValueError(f"scores lack column {flag!r}")
    return anomaly_periods(scores.where(F.col(flag)), k, n, score_threshold, **kwargs)


def period_parameter_grid(
    scores: DataFrame,
    ks: Sequence[int] = (1, 2, 3, 4, 5),
    ns: Sequence[int] = (3, 5, 7, 9),
    score_threshold: float = 2.0,
    group: Sequence[str] = GROUP,
    time_col: str = "timestamp_start",
    score: str = "score",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Period counts for every ``(k, n)`` with ``k <= n``, per algorithm.

    All pairs share one ordering and one chunked layout: the hit counts for each ``n`` are
    window sums over the same sorted chunk, and run ids for each pair are prefix counts. Only
    marked hits (rare) are expanded per pair for the final count of distinct runs.
    Output: ``algorithm, k, n, n_periods, n_points, n_keys`` with zero rows included.
    """
    group = list(group)
    pairs = [(k, n) for n in ns for k in ks if k <= n]
    for k, n in pairs:
        check_k_n(k, n)
    check_columns(scores, group, time_col, score)
    spread = _chunked(
        scores.select(*group, time_col, score), max(ns) - 1, score_threshold, group, time_col, score, chunk_rows
    )
    for n in sorted(set(ns)):
        spread = spread.withColumn(f"_h{n}", _hits_near(group, n))
    ordered = Window.partitionBy(*group, "_chunk").orderBy("_o")
    own = spread.where(F.col("_own"))
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for k, n in pairs:
        mk = (F.col("_hit") | F.col("_missing")) & (F.col(f"_h{n}") >= F.lit(k))
        own = own.withColumn(f"_m_{k}_{n}", mk.cast("long"))
    for k, n in pairs:
        own = own.withColumn(f"_c_{k}_{n}", F.sum(f"_m_{k}_{n}").over(upto))
    totals = own.groupBy(*group, "_chunk").agg(*[F.sum(f"_m_{k}_{n}").alias(f"_t_{k}_{n}") for k, n in pairs])
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = small_table(
        totals.select(
            *group, "_chunk", *[F.coalesce(F.sum(f"_t_{k}_{n}").over(earlier), F.lit(0)).alias(f"_off_{k}_{n}") for k, n in pairs]
        )
    )
    joined = join_on(own, offsets, group + ["_chunk"])
    per_pair = F.array(
        *[
            F.when(
                F.col("_hit") & (F.col(f"_m_{k}_{n}") == 1),
                F.struct(
                    F.lit(k).alias("k"),
                    F.lit(n).alias("n"),
                    (F.col("_o") - F.col(f"_off_{k}_{n}") - F.col(f"_c_{k}_{n}")).alias("run"),
                ),
            )
            for k, n in pairs
        ]
    )
    runs = (
        joined.where(F.col("_hit"))
        .select(*group, F.explode(F.filter(per_pair, lambda s: s.isNotNull())).alias("_p"))
        .groupBy(*group, F.col("_p.k").alias("k"), F.col("_p.n").alias("n"), F.col("_p.run").alias("run"))
        .agg(F.count(F.lit(1)).alias("points"))
    )
    key_cols = [c for c in group if c != "algorithm"]
    per_key = runs.groupBy("algorithm", *key_cols, "k", "n").agg(
        F.count(F.lit(1)).alias("periods"), F.sum("points").alias("points")
    )
    found = per_key.groupBy("algorithm", "k", "n").agg(
        F.sum("periods").alias("n_periods"), F.sum("points").alias("n_points"), F.count(F.lit(1)).alias("n_keys")
    )
    grid = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(n).alias("n")) for k, n in pairs])
    full = scores.select("algorithm").distinct().select("algorithm", F.explode(grid).alias("_g")).select(
        "algorithm", "_g.k", "_g.n"
    )
    res = full.join(found, ["algorithm", "k", "n"], "left")
    return res.select(
        "algorithm",
        F.col("k").cast("int").alias("k"),
        F.col("n").cast("int").alias("n"),
        F.coalesce("n_periods", F.lit(0)).cast("long").alias("n_periods"),
        F.coalesce("n_points", F.lit(0)).cast("long").alias("n_points"),
        F.coalesce("n_keys", F.lit(0)).cast("long").alias("n_keys"),
    )
