"""DuckDB SQL for the expected output of each streaming job after all events are processed."""

from tillbook.sources.sql_parts import (
    BOOKING,
    EVENT_DAYS,
    FINAL_SNAPSHOT,
    TIMED_PURCHASE_EVENTS,
    USABLE_EVENTS,
    differs_from_day_before,
    contiguous_history,
    snapshots_on,
)

STREAM_BRONZE_INGEST = f"""
WITH {USABLE_EVENTS}
SELECT DISTINCT * EXCLUDE (landing_date, recency) FROM p
"""

STREAM_PURCHASE_STATE = f"""
WITH {FINAL_SNAPSHOT}
SELECT purchase_id, buyer_id, producer_id, {", ".join(BOOKING)}, item_gmv, purchase_status,
       release_date, updated_at
FROM states
"""

_TRACKED = ("buyer_id", "producer_id", "purchase_status", *BOOKING)

STREAM_SCD2_HISTORY = f"""
WITH {snapshots_on(EVENT_DAYS)}, {contiguous_history(differs_from_day_before(_TRACKED))}
SELECT purchase_id, {", ".join(_TRACKED)}, valid_from, valid_to, is_current FROM history
"""

STREAM_DAILY_GMV = f"""
WITH {FINAL_SNAPSHOT}
SELECT purchase_event_date AS transaction_date, subsidiary, count(*) AS purchases,
       coalesce(sum(item_gmv), 0) AS daily_gmv
FROM snapshots WHERE purchase_status = 'APROVADA' GROUP BY ALL
"""

STREAM_TOP_PRODUCERS = f"""
WITH {FINAL_SNAPSHOT},
producers AS (
    SELECT producer_id, count(*) AS purchases, coalesce(sum(item_gmv), 0) AS revenue
    FROM snapshots WHERE release_date IS NOT NULL AND year(order_date) = 2023 GROUP BY producer_id)
SELECT row_number() OVER (ORDER BY revenue DESC, producer_id NULLS LAST)::INTEGER AS position, *
FROM producers ORDER BY 1 LIMIT 50
"""

STREAM_PURCHASE_ITEM_MATCH = f"""
WITH {TIMED_PURCHASE_EVENTS},
approvals AS (
    SELECT DISTINCT purchase_id, transaction_datetime AS approved_at
    FROM timed WHERE purchase_status = 'APROVADA'),
reports AS (
    SELECT DISTINCT purchase_id, transaction_datetime AS item_at, item_quantity,
           purchase_value AS unit_price
    FROM product_item_events)
SELECT a.purchase_id, approved_at, item_at, item_quantity, unit_price
FROM approvals a LEFT JOIN reports r ON r.purchase_id = a.purchase_id
    AND item_at BETWEEN approved_at - INTERVAL 24 HOURS AND approved_at + INTERVAL 24 HOURS
"""

STREAM_MISSING_SUBSIDIARY = f"""
WITH {TIMED_PURCHASE_EVENTS},
starts AS (SELECT purchase_id, min(transaction_datetime) AS started_at FROM timed GROUP BY 1),
bookings AS (
    SELECT purchase_id, min(transaction_datetime) AS resolved_at
    FROM extra_info_events WHERE subsidiary <> '' GROUP BY purchase_id)
SELECT purchase_id, started_at, started_at + INTERVAL 72 HOURS AS due_at, resolved_at
FROM starts LEFT JOIN bookings USING (purchase_id)
WHERE (resolved_at IS NULL OR resolved_at > due_at)
  AND due_at < (SELECT max(transaction_datetime) FROM timed)
"""

STREAM_STATUS_WINDOWS = f"""
WITH {TIMED_PURCHASE_EVENTS},
placed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, transaction_datetime)
        - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT DISTINCT purchase_id, transaction_datetime, purchase_status FROM timed))
SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, purchase_status,
       count(*) AS events, count(DISTINCT purchase_id) AS purchases
FROM placed GROUP BY window_start, purchase_status
"""

STREAM_CHANGE_BURSTS = f"""
WITH {TIMED_PURCHASE_EVENTS},
gaps AS (
    SELECT *, instant >= lag(instant) OVER (PARTITION BY purchase_id ORDER BY instant)
        + INTERVAL 30 MINUTES AS breaks
    FROM (SELECT DISTINCT purchase_id, transaction_datetime AS instant FROM timed)),
numbered AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY purchase_id ORDER BY instant) AS burst
    FROM gaps)
SELECT purchase_id, min(instant) AS first_event, max(instant) AS last_event, count(*) AS changes
FROM numbered GROUP BY purchase_id, burst HAVING changes >= 3
"""
