"""A skew-tolerant lag for keys that may have more events than one task can sort."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.dates import time_bucket


def with_previous(
    events: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value_col: str,
    changes_only: bool = False,
) -> DataFrame:
    """Add `previous_at` and `previous_value` from the key's preceding event, or null if none.

    `events` must have one row per key and timestamp. With `changes_only`, consecutive duplicate
    values are dropped first, so each row is paired with the previous change.

    To avoid sorting a whole key in one task, events are sorted within time buckets. Only boundary
    events, at most three per bucket, enter the key-wide window that computes the cross-bucket lag.
    """
    event = F.struct(
        F.col(timestamp_col).alias("previous_at"),
        F.col(value_col).alias("previous_value"),
    )
    bucket_window = Window.partitionBy(*keys, "slot").orderBy(timestamp_col)
    boundary_window = Window.partitionBy(*keys, "inner_slot").orderBy(timestamp_col)

    def drop_consecutive_duplicates(
        df: DataFrame, window: WindowSpec, condition: Column
    ) -> DataFrame:
        if not changes_only:
            return df
        is_duplicate = condition & F.struct(value_col).eqNullSafe(
            F.lag(F.struct(value_col)).over(window)
        )
        return df.withColumn("repeats", is_duplicate).filter("NOT repeats")

    bucketed = events.withColumn(
        "slot", time_bucket(F.col(timestamp_col), _slot_width(events))
    )
    ordered = drop_consecutive_duplicates(
        bucketed, bucket_window, F.lit(True)
    ).withColumns(
        {
            "place": F.row_number().over(bucket_window),
            "previous": F.lag(event).over(bucket_window),
            "ends_slot": F.lead(timestamp_col).over(bucket_window).isNull(),
        }
    )
    # The second event also needs the cross-bucket lag, in case the first is dropped as a duplicate.
    needs_boundary_lag = F.col("place") <= 2
    with_boundaries = ordered.withColumn(
        "inner_slot", F.when(~needs_boundary_lag & ~F.col("ends_slot"), F.col("slot"))
    )
    previous = F.when(needs_boundary_lag, F.lag(event).over(boundary_window)).otherwise(
        F.col("previous")
    )
    return (
        drop_consecutive_duplicates(
            with_boundaries, boundary_window, F.col("place") == 1
        )
        .withColumn("previous", previous)
        .select(*events.columns, "previous.*")
    )


def _slot_width(events: DataFrame) -> timedelta:
    """Size buckets (1 to 60 minutes) to spread a month of one key over all shuffle partitions."""
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(timedelta(days=30) / num_partitions, timedelta(minutes=1)),
        timedelta(hours=1),
    )
