"""Skew-tolerant stream deduplication with no limit on the time between duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires update mode.

    On a stream, `dropDuplicates` shuffles every duplicate to the task that holds its state, so a
    writer that resends one event in a loop would stall the job. Partial aggregation collapses the
    duplicates before the shuffle. The batch timestamp is stored in the checkpoint, so a replayed
    batch produces the same rows.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
