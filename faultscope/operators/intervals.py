"""Operators on time intervals: which of them overlap, and which times lie inside one.

An interval has a start and an end and covers both and all time between. Neither operator compares all
pairs of a key, and neither puts a whole key into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.operators.keys import join_on, small_table
from faultscope.operators.ordinal import with_ordinal
from faultscope.plans.storage import stored

DEFAULT_CHUNK_ROWS = 1_000_000


def merge_overlapping(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str = "timestamp_start",
    end: str = "timestamp_end",
    name: str = "merged",
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Add ``name``: equal for intervals of one key that share an instant, directly or through others.

    In order of their start, an interval opens a new group if it starts after the latest end before it.
    Intervals are numbered and cut into chunks; the latest end and the number of groups are
    carried from chunk to chunk, so a key with very many intervals is spread over tasks.
    """
    keys = list(keys)
    numbered = with_ordinal(intervals, keys, start, [F.col(start), F.col(end)], "_o", rows_per_bucket=chunk_rows)
    # Stored, as rows that tie in the order may change places when they are numbered again.
    numbered = stored(numbered.withColumn("_chunk", F.floor(F.col("_o") / F.lit(chunk_rows))), "numbered_intervals")
    inside = Window.partitionBy(*keys, "_chunk").orderBy("_o")
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)

    ends = numbered.groupBy(*keys, "_chunk").agg(F.max(end).alias("_end"))
    ends = small_table(ends.select(*keys, "_chunk", F.max("_end").over(earlier).alias("_carried")))
    latest = F.greatest("_carried", F.max(end).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    opens = F.coalesce(F.col(start) > latest, F.lit(True)).cast("long")
    opened = stored(join_on(numbered, ends, [*keys, "_chunk"]).withColumn("_opens", opens).drop("_carried"), "opened_intervals")

    groups = opened.groupBy(*keys, "_chunk").agg(F.sum("_opens").alias("_n"))
    groups = small_table(groups.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    number = F.col("_before") + F.sum("_opens").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return join_on(opened, groups, [*keys, "_chunk"]).withColumn(name, number).drop("_o", "_chunk", "_opens", "_before")


def _last_at_or_before(sorted_values: Column, wanted: Column) -> Column:
    """How many of ``sorted_values`` are at most ``wanted``, by halving steps."""
    steps = F.sequence(F.ceil(F.log2(F.size(sorted_values) + 1)).cast("int"), F.lit(0))

    def jump(found: Column, step: Column) -> Column:
        further = found + F.call_function("shiftleft", F.lit(1), step)
        return F.when(F.get(sorted_values, further - 1) <= wanted, further).otherwise(found)

    return F.aggregate(steps, F.lit(0), jump)


def with_inside(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str = "timestamp",
    start: str = "timestamp_start",
    end: str = "timestamp_end",
    name: str = "inside",
) -> DataFrame:
    """Add ``name``: whether the ``time`` of a row lies in an interval of its own key, ends included.

    The time from a key's first interval to its last is cut into as many buckets as the key has
    intervals. A row meets the sorted intervals of its bucket only: one is compared directly, and
    among several the one that counts is found by halving. Rows without a time are not inside. An
    interval is listed in each bucket that it touches: merge intervals first if many long ones of a
    key overlap.
    """
    keys = list(keys)
    spans = intervals.select(*keys, F.col(start).cast("timestamp_ntz").alias("_s"), F.col(end).cast("timestamp_ntz").alias("_e"))
    grid = spans.groupBy(*keys).agg(F.min("_s").alias("_origin"), F.max("_e").alias("_last"), F.count(F.lit(1)).alias("_buckets"))
    # A number stands for the keys in the second join; stored, so it stays as it is.
    grid = small_table(grid.withColumn("_key", F.monotonically_increasing_id()))

    def bucket(t: Column) -> Column:
        beyond = F.col("_last") + F.expr("INTERVAL '0.000001' SECOND")
        return F.width_bucket(t - F.col("_origin"), F.expr("INTERVAL '0' SECOND"), beyond - F.col("_origin"), F.col("_buckets"))

    placed = join_on(spans, grid, keys).select("_key", F.explode(F.sequence(bucket(F.col("_s")), bucket(F.col("_e")))).alias("_bucket"), "_s", "_e")
    upto = Window.partitionBy("_key", "_bucket").orderBy("_s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of all intervals that have begun, the latest end decides.
    reaching = placed.withColumn("_e", F.max("_e").over(upto))
    lists = reaching.groupBy("_key", "_bucket").agg(
        F.min("_s").alias("_first"), F.max("_e").alias("_until"), F.array_sort(F.collect_list(F.struct("_s", "_e"))).alias("_spans")
    )
    several = F.size("_spans") > 1
    lists = small_table(
        lists.select("_key", "_bucket", "_first", "_until", F.when(several, F.col("_spans._s")).alias("_starts"), F.when(several, F.col("_spans._e")).alias("_ends"))
    )

    t = F.col(time).cast("timestamp_ntz")
    near = join_on(points, grid, keys, "left").withColumn("_bucket", F.when((t >= F.col("_origin")) & (t <= F.col("_last")), bucket(t)))
    found = near.join(lists, ["_key", "_bucket"], "left")
    between = F.coalesce((t >= F.col("_first")) & (t <= F.col("_until")), F.lit(False))
    reached = F.coalesce(F.get("_ends", _last_at_or_before(F.col("_starts"), t) - 1) >= t, F.lit(False))
    inside = F.when(~between, F.lit(False)).when(F.col("_starts").isNull(), F.lit(True)).otherwise(reached)
    return found.withColumn(name, inside).select(*[F.col(f"`{c}`") for c in points.columns if c != name], name)
