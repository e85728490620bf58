"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import month_start
from tillbook.operators.joins import join_aggregate
from tillbook.sources.feeds import is_approved
from tillbook.sources.tables import Table
from tillbook.sources.workspace import ScratchDir, materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%; low cardinalities are nearly exact.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
GMV_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Number of counters in the frequent-items sketch. Keeps the count error below 0.1% of all rows.
TRACKED_PRODUCERS = 4_096


class BuyerSketches(Table):
    """Table of mergeable HyperLogLog sketches of approved buyers, one per producer and month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = {
            "producer_id": "bigint",
            "reference_month": "date",
            "sketch": "binary",
        }
        super().__init__(spark, path, schema, ["reference_month"])

    def add(self, purchase_events: DataFrame) -> None:
        """Merge events into their monthly sketches. This operation is idempotent."""
        self.recover()
        sketches = (
            purchase_events.filter(is_approved())
            .dropna(subset=["producer_id", "buyer_id", "transaction_datetime"])
            .groupBy(
                "producer_id",
                month_start("transaction_datetime").alias("reference_month"),
            )
            .agg(F.hll_sketch_agg("buyer_id", HLL_LOG_REGISTERS).alias("sketch"))
        )
        if not self.exists():
            self.replace(self.gathered(sketches))
            return
        with ScratchDir(self.spark) as scratch:
            new_sketches = scratch.keep(sketches)
            affected_partitions = self.partitions_of(new_sketches)
            merged = (
                new_sketches.unionByName(self.read(affected_partitions))
                .groupBy("producer_id", "reference_month")
                .agg(F.hll_union_agg("sketch").alias("sketch"))
            )
            self.rewrite(merged, affected_partitions)

    def distinct_buyers(self) -> DataFrame:
        """Estimate distinct buyers per producer and month. A null month marks the all-time row."""
        return (
            self.read()
            .withColumn(
                "reference_month", F.explode(F.array("reference_month", F.lit(None)))
            )
            .groupBy("producer_id", "reference_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"))
        )


def estimate_gmv_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of GMV per order, by order month and subsidiary.

    The sketch uses floating point, so each estimate is mapped back to the exact amount of
    an order in its group.
    """
    group_keys = ["order_month", "subsidiary"]
    amounts = materialize(
        orders.filter("gmv IS NOT NULL").select(
            month_start("order_day").alias("order_month"),
            "subsidiary",
            "gmv",
            F.col("gmv").cast("double").alias("rounded"),
        )
    )
    estimates = F.percentile_approx(
        "rounded", list(GMV_QUANTILES.values()), QUANTILE_ACCURACY
    )
    group_quantiles = amounts.groupBy(*group_keys).agg(estimates.alias("estimates"))
    exact_amount_exprs = (
        F.min(
            F.when(F.col("rounded") == F.col("estimates")[index], F.col("gmv"))
        ).alias(name)
        for index, name in enumerate(GMV_QUANTILES)
    )
    return (
        join_aggregate(amounts, group_quantiles, group_keys)
        .groupBy(*group_keys)
        .agg(F.count("*").alias("purchases"), *exact_amount_exprs)
    )


def estimate_frequent_producers(
    purchase_events: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return producers estimated to account for at least `min_share` of a landing month's rows.

    With the default, every producer with at least 1% is reported and none with less than 0.5%,
    regardless of row order. Only one sketch per task and month is shuffled.
    """
    k = math.ceil(2 / min_share)
    top_k = F.expr(f"approx_top_k(producer_id, {k}, {max(k, TRACKED_PRODUCERS)})")
    return (
        purchase_events.filter("producer_id IS NOT NULL")
        .groupBy(month_start("landing_date").alias("landing_month"))
        .agg(top_k.alias("leaders"), F.count("*").alias("month_events"))
        .select(
            "landing_month",
            F.inline("leaders").alias("producer_id", "events"),
            "month_events",
        )
        .filter(F.col("events") >= F.col("month_events") * min_share)
    )
