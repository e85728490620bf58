"""Operators on spans: rows valid over a half-open interval on a date or integer axis.

A purchase changes on only a few days but appears in every later snapshot. Storing it as spans
makes the cost of a date range scale with the number of changes rather than purchases times days.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.sizing import estimate_num_partitions


@dataclass(frozen=True)
class Axis:
    """Column names for a span's inclusive start and exclusive end (null if open-ended)."""

    step: str
    until: str

    def holds(self, step: Column) -> Column:
        """Return a predicate that is true when the span contains `step`."""
        return (F.col(self.step) <= step) & (
            F.isnull(self.until) | (F.col(self.until) > step)
        )


DAYS = Axis("day", "next_day")

# Number of steps per block when spans are split across tasks to be exploded and written.
BLOCK_STEPS = 7


def explode_spans(spans: DataFrame, axis: Axis, last_step: Column) -> DataFrame:
    """Explode each span into one row per step; open-ended spans run through `last_step`."""
    span_end = F.least(F.col(axis.until) - 1, last_step)
    # sequence() would count backwards if the end preceded the start.
    steps = F.when(F.col(axis.step) <= span_end, F.sequence(axis.step, span_end))
    return spans.withColumn(axis.step, F.explode(steps)).drop(axis.until)


def repartition_by_block(
    spans: DataFrame,
    axis: Axis,
    last_step: Column,
    num_steps: int,
    partition_cols: Sequence[str] = (),
    order: Sequence[str] = (),
    expansion_factor: float = 1,
) -> DataFrame:
    """Split purchase spans into short blocks along the axis and range-partition them by block.

    This prepares spans of up to `num_steps` steps for writing to a table partitioned by step.
    Exploding them directly would make each task sort hundreds of times its input and write a file
    to every partition. Exploding before a shuffle would send every output row over the network.

    The split spans are counted first and distributed evenly, regardless of length. Tasks are sized
    to sort in memory even if every span fills its block and each step produces `expansion_factor`
    rows. Sorting by `order` within a block clusters similar values, which improves compression.
    """
    if num_steps <= BLOCK_STEPS:
        return spans
    span_start = F.col(axis.step)
    span_end = F.least(F.col(axis.until) - 1, last_step)

    def block_index(step: Column) -> Column:
        return F.floor((last_step - step).cast("int") / BLOCK_STEPS).cast("int")

    blocks = F.when(
        span_start <= span_end,
        F.sequence(block_index(span_end), block_index(span_start)),
    )
    split_spans = spans.withColumn("block", F.explode(blocks))
    num_partitions = estimate_num_partitions(
        spans.sparkSession, split_spans.count() * BLOCK_STEPS * expansion_factor
    )
    sort_cols = [*partition_cols, "block", *order, "purchase_id"]
    block_end = last_step - F.col("block") * BLOCK_STEPS
    return (
        split_spans.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {
                axis.step: F.greatest(span_start, block_end - (BLOCK_STEPS - 1)),
                axis.until: F.least(axis.until, block_end + 1),
            }
        )
        .drop("block")
    )


def aggregate_active_spans(
    spans: DataFrame,
    axis: Axis,
    last_step: Column,
    group_cols: Sequence[str],
    sums: Mapping[str, Column],
    counters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the count (`members`) and `sums` of active spans per group and step.

    Input spans are never exploded. Each emits a delta at its start and the negated delta at its
    end, and only a group's net deltas are accumulated along the axis. `counters` are added but
    never subtracted. A span with a null start emits only its end delta. The result has a row for
    every step from a group's first delta through `last_step`, even when no spans are active.
    """
    sums = {"members": F.lit(1), **sums}
    start_deltas = {**sums, **(counters or {})}
    end_deltas = {
        name: -value if name in sums else F.lit(0)
        for name, value in start_deltas.items()
    }

    def build_delta(step_col: str, values: Mapping[str, Column]) -> Column:
        fields = (value.alias(name) for name, value in values.items())
        return F.struct(F.col(step_col).alias(axis.step), *fields)

    deltas = F.array(
        build_delta(axis.step, start_deltas), build_delta(axis.until, end_deltas)
    )
    net_deltas = (
        spans.select(*group_cols, F.inline(deltas))
        .filter(F.isnotnull(axis.step))
        .groupBy(*group_cols, axis.step)
        .agg(*(F.sum(name).alias(name) for name in start_deltas))
    )
    window = Window.partitionBy(*group_cols).orderBy(axis.step)
    running_sums = {name: F.sum(name).over(window) for name in start_deltas}
    totals = net_deltas.withColumns(
        {**running_sums, axis.until: F.lead(axis.step).over(window)}
    )
    return explode_spans(totals, axis, last_step)
