"""Parsing and converting measurement times without depending on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time accepted on input: date, space or T, time, optional 1-6 fraction digits,
# optional Z or +HH:MM / -HH:MM offset, with white space around it.
ISO_PATTERN = r"^\s*(\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(text: str | Column) -> Column:
    """TIMESTAMP_NTZ from ISO 8601 text, as UTC wall time; NULL when the text does not parse.

    Surrounding white space is ignored. Text with ``Z`` or an offset is converted to UTC
    (``10:00:00+01:00`` gives ``09:00:00``); text without one is taken as is. Dates and times
    that do not exist (month 13, 30 February, hour 24, second 60) give NULL.
    """
    # One match checks the form. All fields but the fraction then have fixed places from the start or the end.
    s = F.regexp_extract(_col(text), ISO_PATTERN, 1)

    def number(start: int) -> Column:
        return F.substring(s, start, 2).try_cast("int")

    sign = F.substring(s, -6, 1)
    has_offset = sign.isin("+", "-")
    after = F.when(has_offset, 6).when(F.endswith(s, F.lit("Z")), 1).otherwise(0)
    fraction = F.rpad(F.substring(s, F.lit(21), F.length(s) - 20 - after), 6, "0")
    seconds = F.concat(F.substring(s, 18, 2), F.lit("."), fraction).try_cast("decimal(8,6)")
    wall = F.try_make_timestamp_ntz(F.substring(s, 1, 4).try_cast("int"), number(6), number(9), number(12), number(15), seconds)
    off_h, off_m = (F.substring(s, i, 2).try_cast("int") for i in (-5, -2))
    direction = F.when(sign == "-", F.lit(-1)).otherwise(F.lit(1))
    shift = F.make_dt_interval(F.lit(0), off_h * direction, off_m * direction, F.lit(0))
    utc = F.when(has_offset, wall - shift).otherwise(wall)
    valid = (s != "") & (seconds < 60) & (~has_offset | ((off_h <= 23) & (off_m <= 59)))
    return F.when(valid, utc)


def naive_to_utc_instant(ts: str | Column) -> Column:
    """TIMESTAMP (an instant) whose UTC wall clock equals the naive ``ts``, in any session zone
    and across daylight-saving gaps. A zoned TIMESTAMP is already an instant and is returned."""
    c = _col(ts)
    seconds = F.extract(F.lit("SECOND"), c)
    read = F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC")
    )
    return F.when(F.typeof(c) == "timestamp", c.cast("timestamp")).otherwise(read)


# Units of epoch numbers, in microseconds.
EPOCH_UNITS = {"epoch_s": 1_000_000, "epoch_ms": 1_000, "epoch_us": 1}
_LAST_MICROS = 253_402_300_799_999_999  # 9999-12-31 23:59:59.999999
_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2, "SSS": 3, "SSSSSS": 6}


def _wall_time(micros: Column) -> Column:
    """TIMESTAMP_NTZ that lies so many microseconds after the start of 1970."""
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rest = (micros - days.cast("long") * F.lit(86_400_000_000)).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(days, F.lit(0), F.lit(0), rest.cast("decimal(18,6)"))


def utc_wall_time(instant: str | Column) -> Column:
    """The UTC wall clock (TIMESTAMP_NTZ) at an instant (TIMESTAMP), whatever the session time zone."""
    return _wall_time(F.unix_micros(_col(instant)))


def _parse_epoch(s: Column, unit_micros: int) -> Column:
    whole = F.when(s.rlike(r"^-?\d{1,18}$"), s.try_cast("long"))
    micros = F.when(F.abs(whole) <= _LAST_MICROS // unit_micros, whole * unit_micros)
    return _wall_time(micros)


def parse_time(text: str | Column, form: str = "iso") -> Column:
    """TIMESTAMP_NTZ from text of one stated form; NULL when the text has another form or names no real time.

    ``form`` is ``iso`` (:func:`parse_iso_timestamp`), a unit of whole epoch numbers (``epoch_s``,
    ``epoch_ms``, ``epoch_us``, up to year 9999), or a pattern of the fields ``yyyy MM dd HH mm ss SSS
    SSSSSS`` and any other characters, such as ``dd/MM/yyyy HH:mm``. Nothing is guessed: every field has
    all its digits, and those left out are the first of their kind. Surrounding white space is ignored,
    and so is the session time zone.
    """
    if form == "iso":
        return parse_iso_timestamp(text)
    s = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    if form in EPOCH_UNITS:
        return _parse_epoch(s, EPOCH_UNITS[form])
    pieces = re.split("(" + "|".join(sorted(_FIELDS, key=len, reverse=True)) + ")", form)
    names = pieces[1::2]
    if "yyyy" not in names or len(set(names)) < len(names):
        raise ValueError(f"{form!r} is no time format: it needs a year, and each field at most once")
    # Characters between the fields stand for themselves.
    pattern = "^" + "".join(rf"(\d{{{_FIELDS[p]}}})" if i % 2 else re.sub(r"([^\w\s])", r"\\\1", p) for i, p in enumerate(pieces)) + "$"

    def field(name: str, default: str) -> Column:
        return F.regexp_extract(s, pattern, names.index(name) + 1) if name in names else F.lit(default)

    fraction = field("SSSSSS", "") if "SSSSSS" in names else field("SSS", "")
    seconds = F.concat(field("ss", "00"), F.lit("."), F.rpad(fraction, 6, "0")).try_cast("decimal(8,6)")
    parts = [field(name, default).try_cast("int") for name, default in (("yyyy", ""), ("MM", "01"), ("dd", "01"), ("HH", "00"), ("mm", "00"))]
    return F.when(s.rlike(pattern) & (seconds < 60), F.try_make_timestamp_ntz(*parts, seconds))
