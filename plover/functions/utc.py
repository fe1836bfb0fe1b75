"""UTC dates, texts and instants that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("int"))


def utc_text(ts: Column, pattern: str) -> Column:
    """An instant written with ``pattern`` as UTC wall-clock time."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def utc_instant(text: str) -> Column:
    """A literal 'yyyy-MM-dd HH:mm:ss' read as a UTC instant."""
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")
