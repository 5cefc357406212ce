"""Date and timestamp expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 10**6

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for invalid input."""
    return F.when(text.rlike(rf"^{_DATE}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with an explicit offset, returning null for any other input."""
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(
        text.rlike(rf"^{_DATE}T{_TIME}{_OFFSET}\z"), with_seconds.try_cast("timestamp")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp for 00:00 UTC on the date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * SECONDS_PER_DAY)


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def day_bitmask(date: Column | str) -> Column:
    """Return a bigint mask with only the day-of-month bit set. A null date sets bit 0."""
    day = F.coalesce(F.dayofmonth(date), F.lit(0))
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), day)


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date) * 12 + F.month(date)


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")
