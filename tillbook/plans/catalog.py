"""Catalog registration of the output tables and an analysis view over the incremental history."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.plans.load import LoadJob, Output
from tillbook.sources import files
from tillbook.sources.feeds import is_approved
from tillbook.sources.schemas import ddl
from tillbook.sources.tables import Table

HISTORY_TABLE = Output.HISTORY.value
ANALYSIS_VIEW = f"{HISTORY_TABLE}_analysis"
_CATALOG_PARTITIONS = "spark.sql.hive.manageFilesourcePartitions"

# A run loads multiple days with the same created_at, so processing_date determines load order.
_ANALYSIS_QUERY = """
SELECT row_number() OVER (
           PARTITION BY purchase_id, transaction_date ORDER BY processing_date DESC
       ) AS line,
       trunc(transaction_date, 'month') AS reference_month,
       purchase_id, transaction_date, subsidiary, purchase_status, buyer_id,
       item_quantity, unit_price, item_gmv, valid_from, valid_to, is_current, created_at
FROM {table}
"""


def publish(job: LoadJob, database: str) -> None:
    """Register the job's tables as external tables in `database` and create the analysis view.

    Partitions are discovered from the filesystem rather than the catalog, so the tables reflect
    later loads and rollbacks. Other sessions that have already read a table need REFRESH TABLE.

    Publishing is idempotent and only needs repeating after numeric IDs are migrated to strings.
    Raises ValueError if a name is already used by a table at a different location.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(f"{database!r} is not a plain database name")
    spark = job.spark
    db_location = _quoted(f"{job.root}/{database}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {db_location}")
    for name, table in job.tables().items():
        _register_table(f"{database}.{name}", table)
    if _supports_analysis_view(job.tables()):
        query = _ANALYSIS_QUERY.format(table=f"{database}.{HISTORY_TABLE}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{ANALYSIS_VIEW} AS {query}")


def register_temp_views(job: LoadJob) -> None:
    """Expose the same tables and view as `publish` via temp views, without changing the catalog."""
    for name, table in job.tables().items():
        table.read().createOrReplaceTempView(name)
    if _supports_analysis_view(job.tables()):
        query = _ANALYSIS_QUERY.format(table=HISTORY_TABLE)
        job.spark.sql(query).createOrReplaceTempView(ANALYSIS_VIEW)


def analysis_view(spark: SparkSession, database: str) -> DataFrame:
    """Read the published view. `line` is 1 for the latest loaded version per purchase and day."""
    return spark.table(f"{database}.{ANALYSIS_VIEW}")


def approved_daily_gmv(versions: DataFrame) -> DataFrame:
    """Sum the GMV of current, approved versions by day and subsidiary, newest day first.

    `line` is unused, so on the analysis view Spark prunes the window and reads only current rows.
    """
    return (
        versions.filter(F.col("is_current") & is_approved())
        .groupBy("transaction_date", "subsidiary")
        .agg(total("item_gmv").alias("daily_gmv"))
        .orderBy(F.desc("transaction_date"))
    )


def monthly_versions(view: DataFrame) -> DataFrame:
    """Return total and current version counts per month, with the current approved GMV."""
    approved_gmv = F.when(F.col("is_current") & is_approved(), F.col("item_gmv"))
    return view.groupBy("reference_month").agg(
        F.count("*").alias("versions"),
        F.count_if("is_current").alias("current_versions"),
        total(approved_gmv).alias("approved_gmv"),
    )


def _register_table(name: str, table: Table) -> None:
    spark = table.spark
    if spark.catalog.tableExists(name):
        (description,) = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()
        table_type, location = map(json.loads(description).get, ("type", "location"))
        if table_type != "EXTERNAL" or not files.is_same_path(
            spark, location, table.path
        ):
            raise ValueError(
                f"{name} already exists and is not the table at {table.path}"
            )
        if dict(spark.table(name).dtypes) != table.schema:
            spark.sql(f"DROP TABLE {name}")
    published_names = {name, *table.settings.get("published_as", ())}
    table.settings.update({"published_as": sorted(published_names)})
    # Spark reads this setting when a table is created, and stores it with the table.
    previous_value = spark.conf.get(_CATALOG_PARTITIONS)
    spark.conf.set(_CATALOG_PARTITIONS, "false")
    try:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl(table.schema)}) USING parquet "
            f"PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION {_quoted(table.path)}"
        )
    finally:
        spark.conf.set(_CATALOG_PARTITIONS, previous_value)


def _supports_analysis_view(tables: Mapping[str, Table]) -> bool:
    """Check for a history with `purchase_status`, which the view needs but the replay job omits."""
    return HISTORY_TABLE in tables and "purchase_status" in tables[HISTORY_TABLE].schema


def _quoted(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
