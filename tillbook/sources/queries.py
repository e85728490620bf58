"""Landing and schema conformance queries for the feeds in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.sources.bronze import DayFolders
from tillbook.sources.exports import read_events, read_table
from tillbook.sources.feeds import ITEM, PURCHASE
from tillbook.sources.schemas import conform
from tillbook.sources.workspace import new_folder

READ_DAY = date(2023, 7, 15)


def bronze_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three feeds in daily partitions and return event statistics per feed and day."""
    bronze = DayFolders(spark, new_folder(spark, "bronze"))
    bronze.land(read_events(spark, data_dir))
    days = bronze.span()
    if days is None:
        return bronze.census(DayRange.single(READ_DAY)).filter(F.lit(False))
    return bronze.census(days)


def bronze_day_read(
    spark: SparkSession, data_dir: str, day: date = READ_DAY
) -> DataFrame:
    """Land the purchase feed and read one daily partition with the exchange schema."""
    bronze = DayFolders(spark, new_folder(spark, "bronze"))
    bronze.land(read_events(spark, data_dir, PURCHASE))
    return bronze.expose_day(PURCHASE, day)


def conform_drifted_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the schema-drifted item events to the exchange schema."""
    return conform(
        read_table(spark, data_dir, "drifted_item_events"), ITEM.exchange_schema
    )
