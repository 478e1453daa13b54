"""Expressions about measurement values.

A value is *present* when it is a finite number; NULL, NaN and the infinities are *missing*.
Missing values never enter statistics, score NULL and are never flagged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: str | Column) -> Column:
    """True for finite numbers; false (never NULL) for NULL, NaN and +/- infinity."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF)), F.lit(False))


def is_number(c: str | Column) -> Column:
    """True for any non-NULL, non-NaN double (infinities included); never NULL."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & ~F.isnan(x), F.lit(False))


def present_or_null(c: str | Column) -> Column:
    """The value when present, else NULL."""
    x = _col(c)
    return F.when(is_present(x), x)


def number_or_null(c: str | Column) -> Column:
    """The value unless it is NaN, which becomes NULL."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def asc_null_first_nan_last(c: str | Column) -> Column:
    """Ascending order with NULL before every number and NaN after every number.

    Spark already orders NaN above +infinity, so this is plain ascending with nulls first.
    """
    return _col(c).asc_nulls_first()


def desc_missing_last(c: str | Column) -> Column:
    """Descending order of numbers with NULL and NaN together after every number."""
    return number_or_null(c).desc_nulls_last()
