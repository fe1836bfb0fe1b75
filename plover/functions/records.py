"""Typed views of tweet-file text fields: times, coordinates and defaults."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# tweet_created is month/day/two-digit year hour:minute, like 3/12/26 7:52.
CREATED_FORMAT = "M/d/yy H:m"
_CREATED_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{1,2}$"

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
COORD_PATTERN = rf"^\[ *({_NUMBER}) *, *({_NUMBER}) *\]$"

EPOCH = "1970-01-01 00:00:00"


def created_ts(text: Column) -> Column:
    """tweet_created as a UTC timestamp, null when it is not a real date and time."""
    t = F.trim(text)
    return F.when(t.rlike(_CREATED_TEXT), F.try_to_timestamp(F.concat(t, F.lit(" +0000")), F.lit(CREATED_FORMAT + " Z")))


def coord_parts(text: Column) -> tuple[Column, Column]:
    """(latitude, longitude) from '[a, b]', each null when the text is malformed."""
    ok = text.rlike(COORD_PATTERN)
    lat = F.when(ok, F.regexp_extract(text, COORD_PATTERN, 1).try_cast("double"))
    lon = F.when(ok, F.regexp_extract(text, COORD_PATTERN, 2).try_cast("double"))
    return lat, lon


def coord_array(text: Column) -> Column:
    """'[a, b]' as array<double>, null when malformed."""
    lat, lon = coord_parts(F.trim(text))
    return F.when(lat.isNotNull() & lon.isNotNull(), F.array(lat, lon))
