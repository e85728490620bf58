"""Test repair and schema evolution of the gap-free SCD2 history."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import bag, list_data_files, day
from tillbook.functions.changes import BOOKING_ATTRIBUTES
from tillbook.plans.event_history import EventHistory
from tillbook.quality.audits import find_invalid_intervals
from tillbook.sources.feeds import filter_events

EXTENDED_ATTRIBUTES = (*BOOKING_ATTRIBUTES, "purchase_status")


def versions(history):
    return bag(history.table.read().drop("created_at", "period"))


def test_repair_matches_rebuild_and_is_idempotent(spark, messy_events, tmp_path):
    landing_cutoff = day("05-01")
    end_date = day("06-30")
    rebuilt = EventHistory(spark, str(tmp_path / "rebuilt"))
    rebuilt.rebuild(messy_events, end_date)
    repaired = EventHistory(spark, str(tmp_path / "repaired"))
    repaired.rebuild(
        filter_events(messy_events, F.col("landing_date") <= landing_cutoff), end_date
    )
    original_timestamps = bag(repaired.table.read(), "created_at")

    assert not repaired.repair(messy_events, landing_cutoff, end_date).isEmpty()
    assert versions(repaired) == versions(rebuilt)
    assert original_timestamps & bag(repaired.table.read(), "created_at")

    files_before = list_data_files(tmp_path)
    assert repaired.repair(messy_events, landing_cutoff, end_date).isEmpty()
    assert list_data_files(tmp_path) == files_before


def test_schema_evolution_does_not_rewrite_closed_versions(
    spark, messy_events, tmp_path
):
    EventHistory(spark, str(tmp_path)).rebuild(messy_events, day("04-30"))
    closed_files = list_data_files(tmp_path / "is_current=false")

    extended_history = EventHistory(spark, str(tmp_path), EXTENDED_ATTRIBUTES)
    extended_history.extend(messy_events, day("05-01"))

    assert closed_files and all(
        "purchase_status" not in pq.read_schema(path).names for path in closed_files
    )
    assert find_invalid_intervals(extended_history.table.read()).isEmpty()


def test_rebuild_replaces_history_only_on_success(spark, messy_events, tmp_path):
    history = EventHistory(spark, str(tmp_path))
    history.rebuild(messy_events, day("01-31"))
    january_versions = versions(history)

    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        failing_predicate = F.expr(
            "assert_true(purchase_id < 0, 'made-up failure') IS NULL"
        )
        history.rebuild(filter_events(messy_events, failing_predicate))
    assert versions(history) == january_versions

    history.rebuild(messy_events)
    assert versions(history) != january_versions
    history.rebuild(messy_events, day("01-31"))
    assert versions(history) == january_versions


def test_rollback_preserves_repairs_to_earlier_dates(spark, messy_events, tmp_path):
    history = EventHistory(spark, str(tmp_path))
    end_date = day("07-15")
    history.rebuild(
        filter_events(messy_events, F.col("landing_date") <= end_date), end_date
    )
    history.repair(messy_events, end_date, end_date)
    repaired_versions = versions(history)

    history.extend(messy_events, day("07-16"))
    history.table.roll_back(end_date)
    assert versions(history) == repaired_versions


@pytest.mark.parametrize(
    "tracked", [None, EXTENDED_ATTRIBUTES], ids=["as stored", "given again"]
)
def test_repair_after_schema_evolution_matches_migration_with_all_events(
    spark, messy_events, tmp_path, tracked
):
    def build_migrated_history(name, events):
        EventHistory(spark, str(tmp_path / name)).rebuild(events, day("04-30"))
        EventHistory(spark, str(tmp_path / name), EXTENDED_ATTRIBUTES).extend(
            events, day("05-01"), day("07-10")
        )
        return EventHistory(spark, str(tmp_path / name), tracked)

    landing_cutoff = day("06-28")
    repaired = build_migrated_history(
        "repaired", filter_events(messy_events, F.col("landing_date") <= landing_cutoff)
    )
    assert not repaired.repair(messy_events, landing_cutoff).isEmpty()
    assert versions(repaired) == versions(build_migrated_history("whole", messy_events))
    with_status_df = repaired.table.read().filter("purchase_status IS NOT NULL")
    assert with_status_df.agg(F.min("valid_from")).first()[0] >= day("05-01")


def test_rejects_arguments_incompatible_with_stored_history(
    spark, messy_events, tmp_path
):
    extended_history = EventHistory(spark, str(tmp_path), EXTENDED_ATTRIBUTES)
    extended_history.rebuild(messy_events, day("04-30"))
    base_history = EventHistory(spark, str(tmp_path), BOOKING_ATTRIBUTES)
    files_before = list_data_files(tmp_path)
    for operation, *args, expected_error in (
        (base_history.repair, day("04-01"), "cannot change"),
        (base_history.extend, day("05-01"), "track less"),
        (extended_history.repair, day("04-01"), day("03-31"), "ends on 2023-04-30"),
        (extended_history.extend, day("05-02"), "gap"),
    ):
        with pytest.raises(ValueError, match=expected_error):
            operation(messy_events, *args)
    assert list_data_files(tmp_path) == files_before
