"""Base class and output definitions shared by the replay and incremental jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.plans.history import HistoryTable
from tillbook.plans.layouts import CLOSING
from tillbook.session import run_concurrently
from tillbook.sources.erased import ErasedBuyers
from tillbook.sources.feeds import Events
from tillbook.sources.run_log import Run, RunLog
from tillbook.sources.schemas import Schema
from tillbook.sources.settings import Settings
from tillbook.sources.tables import Table, align_id_types
from tillbook.sources.workspace import ScratchDir

log = logging.getLogger(__name__)


class Output(Enum):
    """Output tables of a load job. The values are the table names exposed to SQL users."""

    HISTORY = "purchase_history"
    SNAPSHOTS = "purchase_snapshots"
    CLOSINGS = "gmv_closings"


class LoadJob(ABC):
    """Transforms events into daily snapshots, an SCD Type 2 history and monthly GMV closings.

    A run computes the state intervals (spans) of all purchases once for its whole date range and
    derives every table from them. Writes are idempotent, so an interrupted run can be retried
    with the same days. `outputs` restricts the job to a subset of its tables.
    """

    name: str
    snapshot_schema: Schema
    version_schema: Schema
    # A change in any of these attributes closes the current version.
    tracked: Sequence[str]
    # Write order. Tables in the same phase are written concurrently.
    phases: Sequence[Sequence[Output]]
    # Outputs whose writers count the spans before reading them.
    counted: frozenset[Output] = frozenset()

    def __init__(
        self, spark: SparkSession, root: str, outputs: Iterable[Output] = Output
    ) -> None:
        self.spark = spark
        self.root = root
        self.outputs = frozenset(outputs)
        self.settings = Settings(spark, root)
        if (owner := self.settings.get("job", self.name)) != self.name:
            raise ValueError(
                f"{root} holds the tables of the {owner} job, not the {self.name} job"
            )
        self.runs = RunLog(spark, f"{root}/runs")
        self.erased = ErasedBuyers(spark, f"{root}/erased_buyers")
        self.snapshots = Table(
            spark, f"{root}/snapshots", self.snapshot_schema, ["transaction_date"]
        )
        self.history = HistoryTable(
            spark, f"{root}/history", self.version_schema, self.tracked
        )
        self.closings = Table(
            spark,
            f"{root}/closings",
            {**CLOSING, "created_at": "timestamp"},
            ["as_of_date"],
        )

    def tables(self) -> dict[str, Table]:
        """Return the tables that the job writes, keyed by name."""
        tables = {
            Output.HISTORY: self.history,
            Output.SNAPSHOTS: self.snapshots,
            Output.CLOSINGS: self.closings,
        }
        return {
            output.value: table
            for output, table in tables.items()
            if output in self.outputs
        }

    def admit(self, events: Events) -> Events:
        """Prepare the tables for `events` and return the events with matching id types."""
        self.settings.update({"job": self.name})
        return align_id_types(events, self.tables().values())

    def run(self, events: Events, days: DayRange) -> None:
        """Load `days`, creating any missing tables."""
        for output in self.steps(events, days):
            log.info("wrote %s for %s", output.value, days)

    def steps(self, events: Events, days: DayRange) -> Iterator[Output]:
        """Load `days`, yielding each output once written. Exhaust the iterator to finish the run."""
        writers = {
            Output.HISTORY: self._write_history,
            Output.SNAPSHOTS: self._write_snapshots,
            Output.CLOSINGS: self._write_closings,
        }
        with self.runs.running(days) as run, ScratchDir(self.spark) as scratch:
            spans = self._spans(self.admit(events), days)
            self._prepare(run)
            if (
                len(self.outputs) > 1
                or self.outputs & self.counted
                or self.history.partitions()
            ):
                spans = scratch.keep(spans)
            for phase in self.phases:
                enabled = [output for output in phase if output in self.outputs]
                run_concurrently(
                    self.spark,
                    (partial(writers[output], spans, run) for output in enabled),
                )
                yield from enabled

    def store_closings(self, closings: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions in `closings`, one file each, and clear the rest of `days`."""
        num_partitions = self.spark.sparkContext.defaultParallelism
        output_df = closings.withColumn("created_at", F.current_timestamp())
        self.closings.replace(
            output_df.repartition(num_partitions, "as_of_date"),
            self.closings.partitions_for(days),
        )

    def _prepare(self, run: Run) -> None:
        """Hook for setup that must run while no table is being written."""

    @abstractmethod
    def _spans(self, events: Events, days: DayRange) -> DataFrame:
        """Compute the state intervals of the purchases over `days`."""

    @abstractmethod
    def _write_snapshots(self, spans: DataFrame, run: Run) -> None:
        """Overwrite the snapshots for the run's date range."""

    @abstractmethod
    def _write_history(self, spans: DataFrame, run: Run) -> None:
        """Update the history through the end of the run's date range."""

    @abstractmethod
    def _write_closings(self, spans: DataFrame, run: Run) -> None:
        """Overwrite the closings for the run's date range."""
