"""Registry of jobs and queries that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import queries as analytics
from tillbook.models import queries as models
from tillbook.plans import queries as plans
from tillbook.plans.incremental import IncrementalJob
from tillbook.plans.load import LoadJob
from tillbook.plans.replay import ReplayJob
from tillbook.quality import queries as quality
from tillbook.sources import queries as sources
from tillbook.streaming import activity, ingest, monitors, purchases, totals
from tillbook.streaming import queries as streaming
from tillbook.streaming.job import StreamJob

LOAD_JOBS: dict[str, type[LoadJob]] = {
    "replay": ReplayJob,
    "incremental": IncrementalJob,
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "ingest": ingest.CleanIngest,
    "state": purchases.CurrentState,
    "history": purchases.LiveHistory,
    "daily-gmv": totals.ApprovedDailyGmv,
    "top-producers": totals.TopProducers,
    "item-match": monitors.ApprovalItemMatch,
    "missing-subsidiary": monitors.MissingSubsidiaryAlerts,
    "status-windows": activity.StatusWindows,
    "bursts": activity.ChangeBursts,
}

# All public functions in the `queries` modules. Each takes a session and a data directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sources, plans, quality, analytics, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query_options(name: str) -> dict[str, Any]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }
