"""Running totals, ranks and exact quantiles within groups that may not fit in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.sources.workspace import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total `<name>` and a group total `<name>_total` for each of `sums`.

    `order_by` must define a total order within each group, and the summed values must be non-null.
    Summing 1 gives row numbers. Rows are range-partitioned evenly, then each partition's running
    total is computed independently and offset by the group's sum over preceding partitions. The
    partitions are materialized because their bounds are sampled and would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    ).withColumn("piece", F.struct(*group_cols, "slice"))

    group_window = Window.partitionBy(*(f"piece.{name}" for name in group_cols))
    offsets = (
        partitioned.groupBy("piece")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "piece",
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
            *(
                (
                    F.sum(name).over(group_window.orderBy("piece.slice")) - F.col(name)
                ).alias(name)
                for name in sums
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy("piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.col(name) + F.sum(value).over(cumulative_window)
        for name, value in sums.items()
    }
    return (
        partitioned.join(offsets, "piece")
        .withColumns(running_sums)
        .drop("piece", "slice")
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's non-null count (`size`) and exact nearest-rank quantiles.

    Avoids Spark's built-in exact percentile, which holds a group's distinct values in one buffer.
    """
    histogram = (
        df.filter(F.isnotnull(value_col)).groupBy(*group_cols, value_col).count()
    )
    ranked = running_totals(
        histogram, group_cols, [F.col(value_col)], {"reached": F.col("count")}
    )

    def quantile(probability: Fraction) -> Column:
        reaches_rank = (
            F.col("reached") * probability.denominator
            >= F.col("reached_total") * probability.numerator
        )
        return F.min(F.when(reaches_rank, F.col(value_col)))

    return ranked.groupBy(*group_cols).agg(
        F.sum("count").alias("size"),
        *(quantile(q).alias(name) for name, q in probabilities.items()),
    )
