"""Positions of rows within time-ordered groups, computed without sending a group to one task.

``row_number()`` over a window puts every row of a group into one task, which fails for a key
holding a large share of the data, and for a global order it puts the whole table into one
task. Here each group's time range is cut into buckets sized from exact per-group statistics
(count, first and last time) so that a bucket holds about ``rows_per_bucket`` rows when
sampling is regular. A burst, or one stray time far from the others, crowds many rows into one
bucket; a quantile sketch of its times then cuts it into parts. Rows are numbered inside their
``(group, bucket, part)`` and exact counts give each part its offset.

Each group gets a number, which stands for its keys while rows are dealt out and sorted: comparing
numbers and moving them costs much less than texts.

Positions come from exact aggregates and a window with a total order, so recomputing any part
after a lost executor gives the same ones. The small side tables (time spans, part edges, part
sizes) are materialised once.
"""

from __future__ import annotations

from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultscope.operators.keys import join_on, small_table

GROUP_NUMBER = "_gid"
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Parts into which a bucket is cut when it holds over twice the rows planned for it.
PARTS = 256


def time_micros(c: str | Column) -> Column:
    """Microseconds of a naive timestamp since 1970-01-01 00:00:00, reading the wall clock as
    UTC: pure field arithmetic, so the session time zone and daylight saving never apply."""
    col = F.col(c) if isinstance(c, str) else c
    col = col.cast("timestamp_ntz")
    whole = (
        F.unix_date(F.to_date(col)).cast("long") * F.lit(86_400_000_000)
        + F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
    )
    seconds = F.extract(F.lit("SECOND"), col)  # decimal seconds with microseconds
    return whole + (seconds * F.lit(1_000_000)).cast("long")


def _sizes_of(parted: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parted.groupBy(*keys, "_bk", "_part").agg(F.count(F.lit(1)).alias("_n"))


def _bucket_sizes(bucketed: DataFrame, span: DataFrame, keys: Sequence[str], no_time: Column) -> DataFrame:
    """The row count of each bucket. For groups of one bucket ``span`` has it, so only the rows of others are counted."""
    known = F.array(
        F.struct(F.lit(0).cast("long").alias("_bk"), F.lit(0).alias("_part"), F.col("_timed").alias("_n")),
        F.struct(no_time.alias("_bk"), F.lit(0).alias("_part"), F.col("_untimed").alias("_n")),
    )
    sizes = span.where("_single").select(*keys, F.explode(known).alias("_size")).select(*keys, "_size.*").where("_n > 0")
    if not span.where("NOT _single").isEmpty():
        sizes = sizes.unionByName(_sizes_of(bucketed.where("NOT _single").withColumn("_part", F.lit(0)), keys))
    return small_table(sizes)


def _with_parts(bucketed: DataFrame, keys: Sequence[str], time: Column, rows_per_bucket: int, sizes: Optional[DataFrame] = None):
    """``(rows, sizes)``: the rows with ``_part``, and the row count ``_n`` of each
    ``(keys, _bk, _part)``. Only crowded buckets have more than part 0; rows of one time share a part.

    ``sizes`` are those of whole buckets, if known."""
    place = [*keys, "_bk"]
    whole = bucketed.withColumn("_part", F.lit(0))
    if sizes is None:
        sizes = small_table(_sizes_of(whole, keys))
    crowded = sizes.where(F.col("_n") > F.lit(2 * rows_per_bucket)).select(*place)
    if crowded.isEmpty():
        return whole, sizes
    cuts = F.percentile_approx(time, [i / PARTS for i in range(1, PARTS)], 10_000)
    edges = small_table(join_on(bucketed, crowded, place).groupBy(*place).agg(cuts.alias("_edges")))
    below = F.size(F.filter("_edges", lambda edge: edge < time))
    part = F.when(F.col("_edges").isNull(), F.lit(0)).otherwise(below)
    parted = join_on(bucketed, edges, place, "left").withColumn("_part", part).drop("_edges")
    return parted, small_table(_sizes_of(parted, keys))


def with_ordinal(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order: Sequence[Column],
    name: str = "ordinal",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    nulls_last: bool = False,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row within its ``keys`` group.

    ``order`` must start with ``time_col`` ascending; further expressions break ties and name no keys.
    ``keys`` may be empty for one global order. Rows without a time come first, or last with ``nulls_last``. Rows tied on every ordering expression receive
    consecutive positions in an unspecified order.
    """
    return with_ordinals(df, keys, time_col, {name: order}, rows_per_bucket, nulls_last)


def with_ordinals(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    orders: Mapping[str, Sequence[Column]],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    nulls_last: bool = False,
) -> DataFrame:
    """:func:`with_ordinal` for several orders, which differ in how they break ties: a column for each
    name in ``orders``. Rows are dealt out once for all of them."""
    keys = list(keys)
    t = time_micros(time_col)
    no_time = F.lit(1 << 62 if nulls_last else -1).cast("long")
    wall = F.col(time_col).cast("timestamp_ntz")
    span = df.groupBy(*keys).agg(
        F.min(wall).alias("_t0"), F.max(wall).alias("_t1"), F.count(wall).alias("_timed"), F.count(F.lit(1)).alias("_rows")
    ).withColumns({"_t0": time_micros("_t0"), "_t1": time_micros("_t1")})
    width = F.greatest(
        F.lit(1),
        F.ceil((F.col("_t1") - F.col("_t0") + F.lit(1)) * F.lit(float(rows_per_bucket)) / F.col("_rows")),
    ).cast("long")
    single = F.coalesce(width > F.col("_t1") - F.col("_t0"), F.lit(True))
    number = F.monotonically_increasing_id() if keys else F.lit(0).cast("long")
    # Stored, so the numbers of the groups stay as they are.
    span = small_table(
        span.select(*keys, number.alias(GROUP_NUMBER), "_t0", width.alias("_w"), single.alias("_single"), "_timed", (F.col("_rows") - F.col("_timed")).alias("_untimed"))
    )
    cuts = span.drop("_timed", "_untimed")
    if keys:
        bucketed = join_on(df, cuts, keys).drop(*keys)
    else:
        # One global group: ``span`` has exactly one row, attached by a broadcast equi-join.
        bucketed = df.withColumn(GROUP_NUMBER, F.lit(0).cast("long")).join(cuts, GROUP_NUMBER)
    number_only = [GROUP_NUMBER]
    bucket = F.when(wall.isNull(), no_time).when(F.col("_single"), F.lit(0)).otherwise(F.floor((t - F.col("_t0")) / F.col("_w")))
    bucketed = bucketed.withColumn("_bk", bucket.cast("long")).drop("_t0", "_w")
    parted, sizes = _with_parts(bucketed.drop("_single"), number_only, t, rows_per_bucket, _bucket_sizes(bucketed, span, number_only, no_time))
    before = Window.partitionBy(GROUP_NUMBER).orderBy("_bk", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    place = [GROUP_NUMBER, "_bk", "_part"]
    for name, order in orders.items():
        parted = parted.withColumn(name, F.row_number().over(Window.partitionBy(*place).orderBy(*order)))
    found = parted.join(offsets, place).withColumns({name: F.col("_off") + F.col(name) - F.lit(1) for name in orders})
    if keys:
        found = found.join(span.select(GROUP_NUMBER, *keys), GROUP_NUMBER)
    return found.select(*[F.col(f"`{c}`") for c in df.columns if c not in orders], *orders)
