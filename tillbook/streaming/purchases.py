"""Streaming jobs that maintain the current state and history of each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.changes import BOOKING_ATTRIBUTES
from tillbook.functions.money import gmv
from tillbook.operators.spans import DAYS
from tillbook.operators.state import StateView
from tillbook.operators.timeline import timeline
from tillbook.operators.versions import build_contiguous_versions
from tillbook.plans.layouts import BOOKED_PURCHASE, VALIDITY
from tillbook.sources.feeds import Events
from tillbook.streaming.job import Batch, StreamJob
from tillbook.streaming.upserts import UpsertTable

_EVENT_TIME_COLUMNS = ("purchase_event_at", "item_event_at", "extra_event_at")


class CurrentState(StreamJob):
    """Maintains one row per purchase seen in any feed, using each feed's latest event.

    The state store holds the latest row image per feed, so out-of-order events cannot overwrite
    newer values.
    """

    view = StateView(
        "buyer_id",
        "producer_id",
        "purchase_status",
        "release_date",
        *BOOKING_ATTRIBUTES,
        *_EVENT_TIME_COLUMNS,
        any_feed=True,
    )
    feeds = view.feeds

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = {
            **BOOKED_PURCHASE,
            "purchase_status": "string",
            "release_date": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
        }
        self.purchases = UpsertTable(spark, f"{root}/purchases", schema)

    def prepare(self, streams: Events) -> DataFrame:
        derived_columns = {
            "item_gmv": gmv(),
            "updated_at": F.greatest(*_EVENT_TIME_COLUMNS),
        }
        return self.view.latest(streams).withColumns(derived_columns)

    def apply(self, batch: Batch) -> None:
        self.purchases.upsert(batch, batch.rows)

    def result(self) -> DataFrame:
        return self.purchases.read()


class LiveHistory(StreamJob):
    """Maintains a contiguous SCD Type 2 history in which late events correct past versions.

    The job stores each purchase's latest row images per business day. Each batch merges its events
    into the images of the affected purchases and replaces all of their versions at once.
    """

    view = StateView("buyer_id", "producer_id", "purchase_status", *BOOKING_ATTRIBUTES)
    feeds = view.feeds

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        key_schema = {"purchase_id": "bigint"}
        image_schema = {**key_schema, DAYS.step: "date", **self.view.images}
        self.images = UpsertTable(spark, f"{root}/daily_images", image_schema)
        history_schema = {**key_schema, **self.view.schema, **VALIDITY}
        self.history = UpsertTable(spark, f"{root}/history", history_schema)

    def prepare(self, streams: Events) -> DataFrame:
        events = self.view.stack(streams).withColumnRenamed(
            "transaction_date", DAYS.step
        )
        return events.select(*self.images.schema)

    def apply(self, batch: Batch) -> None:
        images = self.images.merge(
            batch, batch.rows, lambda df: self.view.fold(df, DAYS.step)
        )
        versions = build_contiguous_versions(
            timeline(images, self.view), self.view.attributes
        )
        self.history.upsert(batch, versions)

    def result(self) -> DataFrame:
        return self.history.read()
