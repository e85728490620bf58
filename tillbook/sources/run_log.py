"""Marker files that track started and completed job runs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from tillbook.days import DayRange
from tillbook.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One job execution. Rerunning the latest run's date range is a new attempt of that run."""

    number: int
    attempt: int
    days: DayRange

    @property
    def marker(self) -> str:
        """The base name of the run's marker files, which sorts in start order."""
        return f"{self.number:08d}_{self.attempt:04d}_{self.days.start}_{self.days.end}"


class RunLog:
    """The run history of one job. Downstream jobs can wait for a `<run>.complete` file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def latest(self) -> Run | None:
        """Return the most recently started run, or None if there are no runs."""
        start_markers = files.glob_paths(self.spark, self.folder, "*.started")
        if not start_markers:
            return None
        number, attempt, *bounds = start_markers[-1].removesuffix(".started").split("_")
        return Run(
            int(number), int(attempt), DayRange(*map(date.fromisoformat, bounds))
        )

    def is_complete(self, run: Run) -> bool:
        """Return whether `run` completed all of its writes."""
        return files.exists(self.spark, f"{self.folder}/{run.marker}.complete")

    @contextmanager
    def running(self, days: DayRange) -> Iterator[Run]:
        """Mark a run as started, and as complete only if the `with` block exits without error."""
        latest = self.latest()
        if latest is not None and latest.days == days:
            run = Run(latest.number, latest.attempt + 1, days)
        else:
            run = Run(latest.number + 1 if latest else 1, 1, days)
            if latest is not None and not self.is_complete(latest):
                log.warning("the run for %s was never completed", latest.days)
        files.touch(self.spark, f"{self.folder}/{run.marker}.started")
        yield run
        files.touch(self.spark, f"{self.folder}/{run.marker}.complete")
