"""Reports over the stored history and closings of a load job."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.days import ONE_DAY, DayRange
from tillbook.functions.changes import ALL_ATTRIBUTES, build_comparison_struct
from tillbook.functions.money import total
from tillbook.plans.layouts import WIDE_PURCHASE
from tillbook.plans.load import LoadJob
from tillbook.sources.tables import Table

log = logging.getLogger(__name__)


def history_counts(history: Table) -> DataFrame:
    """Count current and closed versions."""
    return (
        _read_or_warn(history).groupBy("is_current").agg(F.count("*").alias("versions"))
    )


def gmv_by_subsidiary(closings: Table) -> DataFrame:
    """Sum GMV per subsidiary, both across all closings and for the latest closing only."""
    is_latest = F.col("as_of_date") == closings.last_filled_day()
    return (
        _read_or_warn(closings)
        .groupBy("subsidiary")
        .agg(
            F.sum("monthly_gmv").alias("all_closings_gmv"),
            F.sum(F.when(is_latest, F.col("monthly_gmv"))).alias("latest_closing_gmv"),
        )
    )


def restatements(closings: Table, latest_date: date) -> DataFrame:
    """Compare each month's GMV in its month-end closing with the closing on `latest_date`.

    Missing values default to 0. Only the partitions for these closings are read.
    """
    month_ends = [day for day in closings.days() if (day + ONE_DAY).day == 1]
    is_month_end = F.col("as_of_date") == F.last_day("reference_month")
    is_latest = F.col("as_of_date") == latest_date

    def sum_gmv_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("monthly_gmv")))

    return (
        closings.read_days([*month_ends, latest_date])
        .filter(is_month_end | is_latest)
        .groupBy("reference_month", "subsidiary")
        .agg(
            sum_gmv_if(is_month_end).alias("month_end_gmv"),
            sum_gmv_if(is_latest).alias("latest_gmv"),
        )
        .withColumn("restated_by", F.col("latest_gmv") - F.col("month_end_gmv"))
    )


def summarize_daily_loads(job: LoadJob, days: DayRange) -> DataFrame:
    """Return the new version count, snapshot row count and closing GMV stored for each day."""
    combined = days.calendar(job.spark, "processing_date")
    for table_df in (
        job.history.read().select("processing_date", "is_current"),
        job.snapshots.read().selectExpr(
            "transaction_date AS processing_date", "purchase_id"
        ),
        job.closings.read().selectExpr("as_of_date AS processing_date", "monthly_gmv"),
    ):
        combined = combined.unionByName(table_df, allowMissingColumns=True)
    return (
        combined.filter(days.covers("processing_date"))
        .groupBy("processing_date")
        .agg(
            F.count("is_current").alias("new_versions"),
            F.count("purchase_id").alias("snapshot_rows"),
            total("monthly_gmv").alias("closing_gmv"),
        )
    )


def _read_or_warn(table: Table) -> DataFrame:
    if not table.exists():
        log.warning("%s does not exist yet; run a load job first", table.path)
    return table.read()


def corrections(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the incremental history versions that a reload inserted, deleted or updated.

    Inserts and updates carry the new values; deletes carry the old values.
    """
    join_keys = ["purchase_id", "processing_date"]
    value_cols = [
        "transaction_date",
        *(name for name in WIDE_PURCHASE if name in ALL_ATTRIBUTES),
    ]

    def pack_values(versions: DataFrame, alias: str) -> DataFrame:
        comparison = build_comparison_struct(versions, value_cols).alias("compared")
        return versions.select(
            *join_keys, F.struct(comparison, *value_cols).alias(alias)
        )

    action = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        pack_values(before, "old")
        .join(pack_values(after, "new"), join_keys, "full")
        .filter("NOT old.compared <=> new.compared")
        .select(
            *join_keys,
            action.alias("action"),
            F.coalesce("new", "old").alias("version"),
        )
        .select(*join_keys, "action", *(f"version.{name}" for name in value_cols))
    )
