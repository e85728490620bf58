"""Test parsing job arguments into date ranges."""

from __future__ import annotations

import pytest

from tests.support import day, days
from tillbook.days import incremental_days, replay_days

TODAY = day("03-01")


@pytest.mark.parametrize(
    ("rule", "start", "end", "expected"),
    [
        (replay_days, None, None, days("02-28")),
        (replay_days, "2023-01-20", "", days("01-20")),
        (replay_days, None, "2023-01-20", days("01-20")),
        (replay_days, "2023-01-20", "2023-02-02", days("01-20", "02-02")),
        (incremental_days, "", None, days("02-28")),
        (incremental_days, "2023-01-20", None, days("01-20", "02-28")),
    ],
)
def test_missing_bounds_use_job_defaults(rule, start, end, expected):
    assert rule(start, end, TODAY) == expected


@pytest.mark.parametrize(
    "text", ["2023-02-30", "20230120", "2023-1-5", " 2023-01-20", "0000-01-01"]
)
def test_rejects_malformed_dates(text):
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        replay_days(text)


def test_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="precedes"):
        incremental_days(None, "2023-01-20", TODAY)


def test_date_range_is_inclusive():
    assert list(days("02-27", "03-01")) == [day("02-27"), day("02-28"), day("03-01")]
