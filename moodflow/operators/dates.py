"""Reading the textual post time.

Exports write post times as ``Www Mmm dd HH:mm:ss PDT yyyy`` (English weekday
and month abbreviations; PDT is UTC-07:00). The parser checks the form with a
regex and builds an ISO-8601 string with an explicit offset, so the instant
does not depend on the session time zone. Impossible dates (Apr 31) fail the
cast and count as unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English abbreviations, in calendar order.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
          "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
SOURCE_OFFSET = "-07:00"

DATE_PATTERN = (
    rf"^({'|'.join(WEEKDAYS)}) ({'|'.join(MONTHS)}) ([0-9]{{2}}) "
    r"([0-9]{2}:[0-9]{2}:[0-9]{2}) PDT ([0-9]{4})\z"
)


def _month_number(abbrev: Column) -> Column:
    mapping = F.create_map(*[x for i, m in enumerate(MONTHS, 1)
                             for x in (F.lit(m), F.lit(f"{i:02d}"))])
    return mapping[abbrev]


def _parts(date: Column):
    ok = date.isNotNull() & date.rlike(DATE_PATTERN)
    month = _month_number(F.regexp_extract(date, DATE_PATTERN, 2))
    day = F.regexp_extract(date, DATE_PATTERN, 3)
    clock = F.regexp_extract(date, DATE_PATTERN, 4)
    year = F.regexp_extract(date, DATE_PATTERN, 5)
    return ok, year, month, day, clock


def post_timestamp(date: Column | str = "date") -> Column:
    """The instant written in ``date``, or null when it cannot be read."""
    d = F.col(date) if isinstance(date, str) else date
    ok, year, month, day, clock = _parts(d)
    iso = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit("T"), clock,
                   F.lit(SOURCE_OFFSET))
    return F.when(ok, iso.try_cast("timestamp"))


def post_local_date(date: Column | str = "date") -> Column:
    """Calendar date of the post in UTC-07:00 (null when the time cannot be read)."""
    d = F.col(date) if isinstance(date, str) else date
    ok, year, month, day, _ = _parts(d)
    valid = post_timestamp(d).isNotNull()
    return F.when(ok & valid, F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date"))


def local_hour(ts: Column | str = "ts") -> Column:
    """Start of the hour of an instant (hours are aligned in UTC and in UTC-07:00 alike)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(t)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
