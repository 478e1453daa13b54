"""Small helpers of the text operators: stored intermediate tables, checked broadcasts, strata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultscope.plans.storage import run_folder, write_table

# Side tables up to this size are sent to every task; larger ones are joined with a shuffle.
BROADCAST_BYTES = 64 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it from there.

    This cuts lineage: later steps read the stored rows, also after an executor is lost.
    """
    return write_table(df, run_folder(df.sparkSession, name))


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored side table for broadcast if its counted rows fit into ``limit`` bytes."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df


def text_or_empty(name: str = "text") -> Column:
    """The text column with NULL as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def stratum(name: str = "source") -> Column:
    """A never-NULL join key for a nullable text column; NULL differs from every text."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(""))


def lower_ascii(c: Column) -> Column:
    """A-Z lower-cased, every other character unchanged."""
    return F.translate(c, UPPER, LOWER)


def unit_interval(hash_column: Column) -> Column:
    """A 64-bit hash as a double in [0, 1), in the order of ``ordered_hash``."""
    return ordered_hash(hash_column) / F.lit(float(1 << 63)) * F.lit(1 - 2**-52)


def ordered_hash(hash_column: Column) -> Column:
    """A 64-bit hash as a non-negative long."""
    return F.shiftrightunsigned(hash_column, 1)
