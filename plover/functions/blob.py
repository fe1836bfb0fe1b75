"""Binary values shown as hexadecimal and text, and converted back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_hex(b: Column) -> Column:
    """Lower-case hexadecimal, two digits per byte ('' for empty, null for null)."""
    return F.lower(F.hex(b))


def utf8_text(b: Column) -> Column:
    """The bytes as UTF-8 text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))


def from_hex(h: Column) -> Column:
    return F.unhex(h)


def from_text(t: Column) -> Column:
    return F.encode(t, "UTF-8")
