"""Tests for raw feed validation and compaction."""

from __future__ import annotations

from tests.support import assert_same_rows, bag, days
from tillbook.plans.replay import daily_snapshots
from tillbook.quality.intake import Quarantine, compact_feeds, select_effective_events
from tillbook.sources.schemas import select_as


def test_every_row_is_accepted_or_quarantined(spark, messy_events, tmp_path):
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.screen(messy_events)
    for feed, df in messy_events.items():
        accepted_df = select_as(quarantine.accepted(feed).read(), feed.schema)
        quarantined_df = quarantine.set_aside(feed).read().drop("reason")
        assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
        assert_same_rows(accepted_df.union(quarantined_df), df)


def test_compaction_preserves_snapshots_and_is_idempotent(
    spark, messy_events, tmp_path
):
    compacted_feeds = compact_feeds(spark, messy_events, str(tmp_path))
    all_days = days("01-01", "08-05")
    assert_same_rows(
        daily_snapshots(compacted_feeds, all_days),
        daily_snapshots(messy_events, all_days),
    )
    for feed, df in compacted_feeds.items():
        assert df.count() < messy_events[feed].count()
        assert bag(select_as(select_effective_events(feed, df), feed.schema)) == bag(
            df, *feed.schema
        )
