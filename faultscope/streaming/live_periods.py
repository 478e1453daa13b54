"""Anomaly periods kept current while rows arrive, by reading only what lies near a change.

Batches first only store their rows; one update then covers all batches stored since the last one.
Whether a row is marked depends on the ``n - 1`` rows on either side of it, so a new row can only
change marks close by. Time is cut into blocks of whole days, and four tables are kept, each
written per batch or update, so that a repeated one replaces itself:

* ``rows``: the rows, in one folder per block;
* ``sizes``: how many rows each batch added to each block of each group;
* ``parts``: the runs of marked rows, cut at the borders of blocks;
* ``redone``: the blocks whose parts an update replaced, which may have left them none.

An update carries the number of the last batch that it covers.

The sizes tell which blocks hold rows near the new ones. Only these are read, and only their parts
are replaced. A run over several blocks is put together from its parts, of which each block has at
most two that reach a border; all other parts are periods already.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple, Optional

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultscope.operators.keys import join_on, small_table
from faultscope.operators.periods import run_parts
from faultscope.plans.merge import key_bucket
from faultscope.plans.storage import read_written
from faultscope.schemas import GROUP, KEY, PERIOD_COLUMNS, PERIODS

BLOCK = [*GROUP, "block"]
BLOCK_DDL = "series_id string, signal string, algorithm string, block int"
SIZES_DDL = f"{BLOCK_DDL}, bucket int, n_rows long, batch_id long"
REDONE_DDL = f"{BLOCK_DDL}, batch_id long"
PARTS_DDL = (
    f"{BLOCK_DDL}, place long, timestamp_start timestamp_ntz, timestamp_end timestamp_ntz, "
    "n_points long, total double, max_score double, joined boolean, continued boolean, batch_id long"
)
NO_TIME = -(1 << 31)


class Batches(NamedTuple):
    """The batches after ``done``, up to ``last``."""

    done: int
    last: int


def time_block(time_col: str, days: int) -> Column:
    """Number of the block of ``days`` days that a time lies in; rows without a time come first."""
    return F.coalesce(F.floor(F.unix_date(F.to_date(time_col)) / F.lit(days)).cast("int"), F.lit(NO_TIME))


def batch_folder(out_dir: str, table: str, batch_id: int) -> str:
    return os.path.join(out_dir, table, f"batch_id={batch_id}")


def store_rows(rows: DataFrame, out_dir: str, batch_id: int, time_col: str, days: int, buckets: int) -> None:
    """Store the rows of a batch and their number per block."""
    placed = rows.withColumn("block", time_block(time_col, days)).withColumn("bucket", key_bucket(buckets))
    # Sorted by bucket, a file can be read in part.
    path = batch_folder(out_dir, "rows", batch_id)
    placed.sortWithinPartitions("block", "bucket").write.mode("overwrite").partitionBy("block").parquet(path)
    written = read_written(rows.sparkSession, path, placed.schema)
    path = batch_folder(out_dir, "sizes", batch_id)
    written.groupBy(*BLOCK, "bucket").agg(F.count(F.lit(1)).alias("n_rows")).write.mode("overwrite").parquet(path)


def new_batches(spark: SparkSession, out_dir: str) -> Optional[Batches]:
    """The batches with rows that no update has covered yet, or None."""

    def latest(table: str, ddl: str) -> int:
        number = read_written(spark, os.path.join(out_dir, table), ddl).agg(F.max("batch_id")).first()[0]
        return -1 if number is None else number

    found = Batches(latest("redone", REDONE_DDL), latest("sizes", SIZES_DDL))
    return found if found.last > found.done else None


def _within(n: int, near: str) -> Column:
    """Whether a block, or one of the ``n`` rows on either side of it, belongs to a block where ``near`` holds."""
    upto = Window.partitionBy(*GROUP).orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onward = Window.partitionBy(*GROUP).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start, end = F.col("_end") - F.col("n_rows"), F.col("_end")
    gap_before = start - F.max(F.when(F.col(near), end)).over(upto)
    gap_after = F.min(F.when(F.col(near), start)).over(onward) - end
    return F.coalesce(gap_before < n, F.lit(False)) | F.coalesce(gap_after < n, F.lit(False))


def blocks_near_changes(sizes: DataFrame, done: int, n: int, rescored: Optional[DataFrame] = None) -> DataFrame:
    """The blocks to read for the batches after ``done``, with ``redo`` for those whose parts may change.

    All blocks of keys in ``rescored`` are done again. The row next to a block decides whether a run
    goes on there, so both steps look ``n`` rows far, one more than marks do.
    """
    blocks = sizes.groupBy(*BLOCK).agg(
        F.sum("n_rows").alias("n_rows"), F.bool_or(F.col("batch_id") > done).alias("changed")
    )
    if rescored is not None:
        known = join_on(blocks, rescored.select(*KEY, F.lit(True).alias("_all")), KEY, "left")
        blocks = known.withColumn("changed", F.col("changed") | F.coalesce("_all", F.lit(False))).drop("_all")
    ends = Window.partitionBy(*GROUP).orderBy("block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = blocks.withColumn("_end", F.sum("n_rows").over(ends)).withColumn("redo", _within(n, "changed"))
    return numbered.withColumn("_read", _within(n, "redo")).where("_read").select(*BLOCK, "redo")


def update_parts(
    spark: SparkSession,
    rows_ddl: str,
    scored: Callable[[DataFrame], DataFrame],
    out_dir: str,
    new: Batches,
    k: int,
    n: int,
    score_threshold: float,
    days: int,
    rescored: Optional[DataFrame] = None,
) -> None:
    """Replace the parts of runs that new batches may have changed; ``scored`` turns stored rows into scores."""
    sizes = read_written(spark, os.path.join(out_dir, "sizes"), SIZES_DDL)
    # At most as many small integers as there are buckets, and blocks of days in the history.
    buckets = [r.bucket for r in sizes.where(F.col("batch_id") > new.done).select("bucket").distinct().collect()]
    wanted = small_table(blocks_near_changes(sizes.where(F.col("bucket").isin(buckets)), new.done, n, rescored))
    blocks = [r.block for r in wanted.select("block").distinct().collect()]
    rows = read_written(spark, os.path.join(out_dir, "rows"), f"{rows_ddl}, bucket int, block int, batch_id long")
    near = join_on(rows.where(F.col("block").isin(blocks) & F.col("bucket").isin(buckets)), wanted.drop("redo"), BLOCK, "left_semi")
    scores = scored(near).withColumn("block", time_block("timestamp_start", days))
    redo = wanted.where("redo").drop("redo")
    parts = join_on(run_parts(scores, "block", k, n, score_threshold), redo, BLOCK, "left_semi")
    parts.write.mode("overwrite").parquet(batch_folder(out_dir, "parts", new.last))
    redo.write.mode("overwrite").parquet(batch_folder(out_dir, "redone", new.last))


def current_periods(spark: SparkSession, out_dir: str) -> DataFrame:
    """The periods of all rows stored so far."""
    redone = read_written(spark, os.path.join(out_dir, "redone"), REDONE_DDL)
    latest = redone.groupBy(*BLOCK).agg(F.max("batch_id").alias("batch_id"))
    parts = join_on(read_written(spark, os.path.join(out_dir, "parts"), PARTS_DDL), latest, [*BLOCK, "batch_id"], "left_semi")
    at_border = F.col("joined") | F.col("continued")
    upto = Window.partitionBy(*GROUP).orderBy("block", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = parts.where(at_border).withColumn("_run", F.sum((~F.col("joined")).cast("long")).over(upto)).groupBy(*GROUP, "_run").agg(
        F.min("timestamp_start").alias("timestamp_start"),
        F.max("timestamp_end").alias("timestamp_end"),
        F.sum("n_points").alias("n_points"),
        F.sum("total").alias("total"),
        F.max("max_score").alias("max_score"),
    )
    found = parts.where(~at_border).select(*runs.drop("_run").columns).unionByName(runs.drop("_run"))
    # Runs without a hit consist of missing scores.
    return found.where("n_points > 0").withColumn("mean_score", F.col("total") / F.col("n_points")).select(*PERIOD_COLUMNS)


def publish(spark: SparkSession, out_dir: str) -> DataFrame:
    """Write the current periods to the table ``periods`` and return it."""
    path = os.path.join(out_dir, "periods")
    current_periods(spark, out_dir).write.mode("overwrite").parquet(path)
    return read_written(spark, path, PERIODS)
