"""Post-time parsing.

The service renders post times as ``Mon May 07 05:00:00 +0000 2018``. Spark
can format a weekday but not parse one, so the weekday is checked by a regular
expression and skipped by the parser; the offset is applied so every result is
a UTC instant. Any other form (ISO text, junk, empty, null) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday and month abbreviations, a day of one or two digits, a
# signed four-digit UTC offset.
SERVICE_TIME_PATTERN = (
    r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
)


def parse_service_time(c: Column) -> Column:
    """Parse a service post-time string into a UTC timestamp, or null."""
    parsed = F.try_to_timestamp(F.substring(c, 5, 64), F.lit("MMM d HH:mm:ss Z yyyy"))
    return F.when(c.rlike(SERVICE_TIME_PATTERN), parsed)


def format_service_time(c: Column) -> Column:
    """Render a timestamp the way the service does (UTC session zone)."""
    return F.date_format(c, "EEE MMM dd HH:mm:ss Z yyyy")
