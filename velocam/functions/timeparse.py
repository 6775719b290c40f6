"""Time parsing and arithmetic as native column expressions.

Inputs come from producers and hand-kept files, so parsing never throws: text
that is not an ISO-8601 local date-time gives null. Times carry no zone and are
read as UTC (the session zone).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time: seconds required, a fraction of up to six digits
# optional, no zone suffix.
ISO_LOCAL_DATETIME_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
ISO_DATE_RE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_FMT = "yyyy-MM-dd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_local_datetime(c) -> Column:
    """ISO local date-time text to TIMESTAMP (UTC); null when it does not parse.

    The pattern check keeps the accepted forms exact; the cast then rejects
    impossible values such as 2026-02-30T25:61:00, and is much faster than a
    formatter.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_LOCAL_DATETIME_RE), c.try_cast("timestamp"))


def parse_date_or_datetime(c) -> Column:
    """ISO date (read as midnight) or ISO local date-time to TIMESTAMP."""
    c = _col(c)
    return F.coalesce(
        parse_local_datetime(c),
        F.when(c.rlike(ISO_DATE_RE), F.try_to_timestamp(c, F.lit(ISO_DATE_FMT))),
    )


def elapsed_us(start, end) -> Column:
    """Signed difference end - start in whole microseconds."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def elapsed_seconds(start, end) -> Column:
    """Signed difference end - start in seconds, microsecond precision."""
    return elapsed_us(start, end) / F.lit(1_000_000.0)


def violation_date(ts) -> Column:
    """Calendar day (session zone, UTC) of a violation's start time."""
    return F.to_date(_col(ts))


def duration_seconds(text) -> Column:
    """A delay such as '5 seconds' or '11 minutes' as whole seconds."""
    return _delay_seconds(_col(text))


_UNIT_SECONDS = {
    "second": 1,
    "seconds": 1,
    "minute": 60,
    "minutes": 60,
    "hour": 3600,
    "hours": 3600,
    "day": 86400,
    "days": 86400,
}


def _delay_seconds(c: Column) -> Column:
    amount = F.regexp_extract(F.trim(c), r"^(\d+)\s+([A-Za-z]+)$", 1).try_cast("bigint")
    unit = F.lower(F.regexp_extract(F.trim(c), r"^(\d+)\s+([A-Za-z]+)$", 2))
    factor = F.lit(None).cast("bigint")
    for name, secs in _UNIT_SECONDS.items():
        factor = F.when(unit == name, F.lit(secs)).otherwise(factor)
    return amount * factor
