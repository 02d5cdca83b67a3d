"""Date expressions for tickets, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_extract,
    replace,
    trunc,
    unix_seconds,
)

# The tracker's timestamp suffix for the local time zone, and its display label in issue sheets.
LOCAL_UTC_OFFSET = ".000+0700"
LOCAL_UTC_OFFSET_LABEL = "GMT+7"

_LEADING_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SECONDS_PER_DAY = 86_400


def format_datetime(text: Column | str) -> Column:
    """Format a tracker timestamp for display without parsing it, as it may be free text."""
    spaced = replace(text, lit("T"), lit(" "))
    return replace(spaced, lit(LOCAL_UTC_OFFSET), lit(LOCAL_UTC_OFFSET_LABEL))


def found_day(text: Column | str) -> Column:
    """Parse the leading ``yyyy-mm-dd`` date, ignoring any UTC offset; null if absent or invalid."""
    return regexp_extract(text, _LEADING_DATE, 0).try_cast("date")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def utc_day(instant: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return trunc(utc_day(instant), "month")
