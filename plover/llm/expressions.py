"""Small helpers for Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once per row, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))
