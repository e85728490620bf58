"""Streaming aggregates over current purchase state, with retractions when a purchase changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.analytics.revenue import by_revenue
from tillbook.functions.money import AMOUNT_TYPE, gmv_or_zero
from tillbook.operators.state import StateView
from tillbook.sources.feeds import Events, is_approved
from tillbook.sources.schemas import Schema
from tillbook.sources.tables import Table
from tillbook.streaming.job import Batch, StreamJob
from tillbook.streaming.upserts import UpsertTable

_RANKING_SCHEMA = {
    "order_year": "int",
    "position": "int",
    "producer_id": "bigint",
    "purchases": "bigint",
    "revenue": AMOUNT_TYPE,
}


class IncrementalGmvAggregator:
    """Maintains purchase counts and GMV per group, tracking each purchase's contribution.

    When a purchase changes, its previous contribution is retracted, so the cost of a batch scales
    with the purchases it contains rather than with all purchases.
    """

    def __init__(self, spark: SparkSession, root: str, group: Schema) -> None:
        entry_schema = {"purchase_id": "bigint", **group, "gmv": AMOUNT_TYPE}
        self.entries = UpsertTable(spark, f"{root}/entries", entry_schema)
        totals_schema = {**group, "purchases": "bigint", "gmv": AMOUNT_TYPE}
        self.totals = UpsertTable(spark, f"{root}/totals", totals_schema, list(group))

    def post(self, batch: Batch, condition: Column) -> None:
        """Retract the old entries of the batch's purchases and add those matching `condition`."""
        entries = batch.rows.withColumn("gmv", gmv_or_zero())
        changes = self.entries.upsert(
            batch, entries, removed=~condition.eqNullSafe(True)
        )
        additions = (
            changes.filter("NOT removed")
            .drop("removed")
            .withColumn("purchases", F.lit(1))
        )
        retractions = self.entries.lookup(batch, changes).withColumns(
            {"purchases": F.lit(-1), "gmv": -F.col("gmv")}
        )
        deltas = additions.unionByName(retractions)
        self.totals.add(batch, deltas, removed=F.col("purchases") == 0)


class ApprovedDailyGmv(StreamJob):
    """Aggregates the GMV of approved purchases by subsidiary and latest purchase event date."""

    view = StateView(
        "purchase_status",
        "purchase_event_date",
        "subsidiary",
        "item_quantity",
        "unit_price",
    )
    feeds = view.feeds

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.ledger = IncrementalGmvAggregator(
            spark, root, {"transaction_date": "date", "subsidiary": "string"}
        )

    def prepare(self, streams: Events) -> DataFrame:
        states = self.view.latest(streams)
        return states.withColumnRenamed("purchase_event_date", "transaction_date")

    def apply(self, batch: Batch) -> None:
        self.ledger.post(batch, is_approved())

    def result(self) -> DataFrame:
        return self.ledger.totals.read().withColumnRenamed("gmv", "daily_gmv")


class TopProducers(StreamJob):
    """Ranks the top producers by released revenue for one order year, updated after each batch."""

    view = StateView(
        "producer_id", "release_date", "order_date", "item_quantity", "unit_price"
    )
    feeds = view.feeds

    def __init__(
        self, spark: SparkSession, root: str, year: int = 2023, limit: int = 50
    ) -> None:
        super().__init__(spark, root)
        self.year = year
        self.limit = limit
        self.ledger = IncrementalGmvAggregator(
            spark, root, {"order_year": "int", "producer_id": "bigint"}
        )
        self.ranking = Table(spark, f"{root}/ranking", _RANKING_SCHEMA, ["order_year"])

    def prepare(self, streams: Events) -> DataFrame:
        return self.view.latest(streams).withColumn("order_year", F.year("order_date"))

    def apply(self, batch: Batch) -> None:
        self.ledger.post(batch, F.isnotnull("release_date"))
        sort_order = by_revenue("producer_id")
        position = F.row_number().over(
            Window.partitionBy("order_year").orderBy(*sort_order)
        )
        top_n = (
            self.ledger.totals.read()
            .filter(F.col("order_year") == self.year)
            .withColumnRenamed("gmv", "revenue")
            .orderBy(*sort_order)
            .limit(self.limit)
        )
        self.ranking.replace(
            top_n.withColumn("position", position), [f"order_year={self.year}"]
        )

    def result(self) -> DataFrame:
        return (
            self.ranking.read()
            .filter(F.col("order_year") == self.year)
            .drop("order_year")
        )
