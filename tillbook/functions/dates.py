"""Date and time expressions. Event times are timezone-naive; the session time zone is not used."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_strict_date(column: str) -> Column:
    """Parse `column` as a date in strict yyyy-MM-dd format, returning null if it is invalid.

    A plain cast would also accept padding, a year alone or trailing text.
    """
    is_well_formed = rf"CAST({column} AS string) RLIKE r'\A{DAY_PATTERN}\z'"
    return F.expr(f"CASE WHEN {is_well_formed} THEN try_cast({column} AS date) END")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.expr(f"trunc(CAST({column} AS date), 'month')")


def interval(duration: timedelta) -> Column:
    """Convert `duration` to an interval literal in whole seconds."""
    return F.expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to a later `end`, rounded down."""
    return (end - start).cast("long")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`."""
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.floor(seconds_between(origin, timestamp) / int(width.total_seconds()))


def is_in_dates(column: str, days: Collection[date]) -> Column:
    """Build the equivalent of `isin` for dates in a single JVM call."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(days))
    return F.expr(f"`{column}` IN ({date_literals})" if days else "false")
