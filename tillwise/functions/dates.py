"""Date and time expressions that are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    datediff,
    floor,
    format_string,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    year,
)

from tillwise.defaults import date_or_today

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def month_index(date_col: Column | str) -> Column:
    """Convert a date to a sequential month index, which is cheap to group by and subtract."""
    return year(date_col) * 12 + month(date_col) - 1


def format_month_index(index: Column) -> Column:
    """Format a :func:`month_index` value as ``yyyy-MM``."""
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def month_key(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def days_since(date_col: Column | str, as_of: date | None = None) -> Column:
    """Count days from ``date_col`` to ``as_of`` (default: today); negative for later dates."""
    return datediff(lit(date_or_today(as_of)), date_col)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, _SECONDS_PER_HOUR))


def month_ends(as_of: date, count: int) -> list[date]:
    """Return ``count`` reporting dates, oldest first: the preceding month ends, then ``as_of``."""
    dates = [as_of]
    while len(dates) < count:
        dates.append(dates[-1].replace(day=1) - timedelta(days=1))
    return dates[::-1]
