"""Wall-clock (``timestamp_ntz``) helpers. Every day has 24 hours in any session time zone.

``date_trunc``, ``to_timestamp`` and ``timestampdiff`` are avoided because they convert through the
session time zone, which shifts timestamps that fall in the daylight saving gap.
"""

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridetide.functions.columns import WHITESPACE

HOURS_PER_DAY = 24

_PADDING_PATTERN = f"[{WHITESPACE}]*+"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_TIME_PATTERN = rf"\A{_PADDING_PATTERN}{_YEAR_PATTERN}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?{_PADDING_PATTERN}\z"
_US_TIME_PATTERN = rf"\A{_PADDING_PATTERN}(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) (\d\d?:\d\d(?::\d\d)?){_PADDING_PATTERN}\z"


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm[:ss[.fraction]]`` (space or ``T``) or ``M/d/yyyy H:mm[:ss]``.

    Other formats and invalid dates or times return null. The regexes validate the format first,
    because the cast alone would also accept bare years, dates and zone offsets.
    """
    iso_text = F.when(text.rlike(_ISO_TIME_PATTERN), text).when(
        text.rlike(_US_TIME_PATTERN),
        F.regexp_replace(text, _US_TIME_PATTERN, "$3-$1-$2 $4"),
    )
    return iso_text.try_cast("timestamp_ntz")


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def add_hours(timestamp: Column, hours: Column) -> Column:
    """Add a whole number of hours to a wall-clock timestamp."""
    return F.timestamp_add("HOUR", hours, timestamp)


def floor_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour, e.g. 00:52 becomes 00:00."""
    return add_hours(timestamp.cast("date").cast("timestamp_ntz"), F.hour(timestamp))


def hour_of_year(timestamp: Column) -> Column:
    """Return the number of whole hours since the start of the year."""
    return (F.dayofyear(timestamp) - 1) * HOURS_PER_DAY + F.hour(timestamp)


def hour_of_year_to_timestamp(year: int | Column, hour_offset: Column) -> Column:
    """Convert an hour offset in ``year`` to a timestamp. Inverse of :func:`hour_of_year`."""
    year_start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    return add_hours(year_start.cast("timestamp_ntz"), hour_offset)


def hours_in_year(year: int) -> int:
    """Return the number of hours in ``year``: 8,760, or 8,784 in a leap year."""
    return (365 + calendar.isleap(year)) * HOURS_PER_DAY


def hours_in_year_col(year: Column) -> Column:
    """Compute :func:`hours_in_year` as a column expression."""
    return F.dayofyear(F.make_date(year, F.lit(12), F.lit(31))) * HOURS_PER_DAY
