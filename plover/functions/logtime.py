"""Web-log times: dd/Mon/yyyy:HH:mm:ss +hhmm to a UTC instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, as web servers write them.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LOG_TIME_PATTERN = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-][0-9]{4})$"

def log_time(text: Column) -> Column:
    """The instant a log time denotes; null for impossible dates or unknown months."""
    numbers = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(f"{i + 1:02d}"))])
    month = F.try_element_at(numbers, F.regexp_extract(text, LOG_TIME_PATTERN, 2))
    iso = F.concat(
        F.regexp_extract(text, LOG_TIME_PATTERN, 3), F.lit("-"), month, F.lit("-"),
        F.regexp_extract(text, LOG_TIME_PATTERN, 1), F.lit(" "),
        F.regexp_extract(text, LOG_TIME_PATTERN, 4), F.lit(" "),
        F.regexp_extract(text, LOG_TIME_PATTERN, 5),
    )
    return F.when(text.rlike(LOG_TIME_PATTERN) & month.isNotNull(),
                  F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss Z")))
