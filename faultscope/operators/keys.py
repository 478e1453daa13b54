"""Joining on key columns.

Keys are compared as exact values and a missing key forms its own group, so joins on keys use
null-safe equality. Per-key statistics tables have one row per key; Spark's adaptive execution
broadcasts them when their measured size is small and otherwise runs a sort-merge join whose
skewed partitions (one huge key) it splits.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultscope.plans.storage import folder_bytes, run_folder, write_table

# Side tables up to this size are sent to every task; larger ones are joined with a shuffle, where
# adaptive execution splits skewed partitions.
BROADCAST_BYTES = 64 << 20
# Rows with keys take less than so many times their stored size in memory.
MOST_COMPRESSED = 256


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``right`` onto ``left`` by null-safe equality on ``keys``; the keys appear once."""
    keys = list(keys)
    if not keys:
        raise ValueError("join_on needs at least one key column")
    renamed = right.select(
        *[F.col(k).alias(f"__rk_{k}") for k in keys],
        *[F.col(c) for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__rk_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__rk_{k}" for k in keys])


def table_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take."""
    sizes = [F.lit(16 + 8 * len(df.columns))]
    for field in df.schema.fields:
        kind = field.dataType.typeName()
        if kind == "string":
            sizes.append(F.coalesce(F.octet_length(field.name), F.lit(0)))
        elif kind == "array":
            sizes.append(F.coalesce(F.size(field.name), F.lit(0)) * 8)
    return df.agg(F.sum(reduce(lambda a, b: a + b, sizes))).first()[0] or 0


def small_table(df: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Store a derived side table (per-key statistics, per-block offsets) once.

    Every later consumer reads the same stored rows instead of running the plan that made them
    again, and a lost executor cannot change them. The table is marked for broadcast only if its
    measured size is at most ``limit`` bytes; tables with very small files are not measured row by row.
    """
    path = run_folder(df.sparkSession, "side_table")
    rows = write_table(df, path)
    small = folder_bytes(df.sparkSession, path) * MOST_COMPRESSED <= limit or table_bytes(rows) <= limit
    return F.broadcast(rows) if small else rows
