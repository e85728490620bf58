"""Partition sizing by row count, so that sorts stay in memory as the data grows.

Adaptive query execution sizes tasks by compressed shuffle bytes. It cannot predict how many rows
a task will produce, and never uses more tasks than there are shuffle partitions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_TASK_ROWS = 1_500_000
# Below this row count, a separate task is not worth the overhead, even if a core is idle.
MIN_ROWS_PER_TASK = 20_000
# A purchase with more rows than this would cause a straggler task.
HOT_KEY_ROW_THRESHOLD = 50_000
_SAMPLE_FRACTION = 0.01


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Return the number of partitions to use for an estimated row count."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / MIN_ROWS_PER_TASK)
    )
    return max(math.ceil(num_rows / MAX_TASK_ROWS), parallelism, 1)


def repartition_by_purchase(
    df: DataFrame,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    expansion_factor: int = 1,
) -> DataFrame:
    """Repartition by `purchase_id` so that downstream aggregations and windows share one shuffle.

    Hot keys first pass through `pre_aggregate`, which must reduce them to a few equivalent rows.
    Sampling is used to detect hot keys and size the partitions; it does not affect results.
    Partitions are sized to allow each row to expand into `expansion_factor` rows.
    """
    sample_counts = (
        df.select("purchase_id")
        .sample(_SAMPLE_FRACTION, 0)
        .groupBy("purchase_id")
        .count()
    )
    estimated_count = F.col("count") / _SAMPLE_FRACTION
    hot_key = F.when(estimated_count > HOT_KEY_ROW_THRESHOLD, F.col("purchase_id"))
    num_rows, hot_keys = sample_counts.agg(
        F.sum(estimated_count), F.collect_list(hot_key)
    ).first()
    if hot_keys:
        is_hot_key = F.col("purchase_id").isin(hot_keys)
        aggregated = pre_aggregate(df.filter(is_hot_key)).select(df.columns)
        df = df.filter(~is_hot_key | F.isnull("purchase_id")).unionByName(aggregated)
    return df.repartition(
        estimate_num_partitions(df.sparkSession, (num_rows or 0) * expansion_factor),
        "purchase_id",
    )
