"""Date ranges and date parsing for job runs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import DAY_PATTERN

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of calendar days."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"end day {self.end} precedes start day {self.start}")

    @classmethod
    def single(cls, day: date) -> DayRange:
        """Return a range containing only `day`."""
        return cls(day, day)

    def __str__(self) -> str:
        return f"{self.start}..{self.end}"

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return map(
            date.fromordinal, range(self.start.toordinal(), self.end.toordinal() + 1)
        )

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Build a date spine with one row per day in the range."""
        offsets = spark.range(len(self), numPartitions=1)
        return offsets.select(
            F.date_add(F.lit(self.start), F.col("id").cast("int")).alias(column)
        )

    def covers(self, column: str) -> Column:
        """Return a predicate testing whether the date or timestamp in `column` is in the range."""
        return F.expr(
            f"CAST({column} AS date) BETWEEN DATE '{self.start}' AND DATE '{self.end}'"
        )


def parse_day(text: str) -> date:
    """Parse a valid date in strict yyyy-MM-dd format, or raise ValueError."""
    error_message = f"{text!r} is not a day written as yyyy-MM-dd"
    if not re.fullmatch(DAY_PATTERN, text):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(text)
    except ValueError:
        raise ValueError(error_message) from None


def parse_range(text: str) -> DayRange:
    """Parse a date range in yyyy-MM-dd..yyyy-MM-dd format, or raise ValueError."""
    start, _, end = text.partition("..")
    return DayRange(parse_day(start), parse_day(end))


def replay_days(
    start: str | None = None, end: str | None = None, today: date | None = None
) -> DayRange:
    """Resolve a replay run's range: no bounds means yesterday, and one bound means that day."""
    bounds = [parse_day(text) for text in (start, end) if text] or [_yesterday(today)]
    return DayRange(bounds[0], bounds[-1])


def incremental_days(
    start: str | None = None, end: str | None = None, today: date | None = None
) -> DayRange:
    """Resolve an incremental range. Bounds default to yesterday, so `start` alone catches up."""
    return DayRange(
        *(parse_day(text) if text else _yesterday(today) for text in (start, end))
    )


def _yesterday(today: date | None) -> date:
    return (today or date.today()) - ONE_DAY
