"""DuckDB reference queries that define the expected results of the data quality checks."""

from tillbook.plans.expected_sql import RUN_DATES, close_only_history
from tillbook.sources.expected_sql import CONVERTED_ITEMS
from tillbook.sources.sql_parts import (
    DAILY_INCREMENTAL_LOADS,
    FINAL_SNAPSHOT,
    FOREVER,
    RAW_EVENTS,
    USABLE_EVENTS,
    YEAR_TO_DATE,
    amount,
    listed_days,
    snapshots_on,
    valid_day,
)

EVENT_QUARANTINE = f"""
WITH {RAW_EVENTS}
SELECT feed, landing_date,
       CASE WHEN purchase_id IS NULL THEN 'no_purchase_id'
            WHEN transaction_datetime IS NULL THEN 'no_datetime'
            WHEN coalesce(transaction_date, '') = '' THEN 'no_date'
            WHEN {valid_day("transaction_date")} IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS outcome,
       count(*) AS events
FROM raw_events GROUP BY ALL
"""

FEED_COMPACTION = f"""
WITH {USABLE_EVENTS},
tagged AS (
    SELECT 'purchase' AS feed, * FROM p
    UNION ALL BY NAME SELECT 'product_item' AS feed, * FROM i
    UNION ALL BY NAME SELECT 'extra_info' AS feed, * FROM e)
SELECT feed, purchase_id, transaction_date, transaction_datetime, landing_date,
       count(*) OVER (PARTITION BY feed, purchase_id, transaction_date) AS day_events
FROM tagged
QUALIFY recency = max(recency) OVER (PARTITION BY feed, purchase_id ORDER BY transaction_date)
"""

FEED_DELIVERY_PROFILE = f"""
WITH {RAW_EVENTS},
deliveries AS (
    SELECT feed, landing_date, struct_pack(*COLUMNS(* EXCLUDE landing_date)) AS event
    FROM raw_events),
judged AS (
    SELECT feed, landing_date, count(*) AS copies,
           landing_date = min(landing_date) OVER (PARTITION BY event) AS is_first,
           landing_date - {valid_day("event.transaction_date")} AS lag_days
    FROM deliveries GROUP BY feed, landing_date, event)
SELECT feed, landing_date, sum(copies)::BIGINT AS delivered, sum(copies - 1)::BIGINT AS repeated,
       count(*) FILTER (NOT is_first) AS redelivered,
       count(*) FILTER (is_first AND lag_days > 0) AS late,
       count(*) FILTER (is_first AND lag_days < 0) AS early,
       count(*) FILTER (is_first AND lag_days IS NULL) AS undated,
       (max(lag_days) FILTER (is_first))::INTEGER AS max_lag_days
FROM judged GROUP BY feed, landing_date
"""

CONFLICTING_EVENTS = f"""
WITH {RAW_EVENTS},
contents AS (
    SELECT feed, purchase_id, transaction_datetime,
           struct_pack(*COLUMNS(* EXCLUDE (transaction_date, landing_date))) AS content
    FROM raw_events WHERE purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL)
SELECT feed, purchase_id, transaction_datetime, count(DISTINCT content) AS variants,
       count(*) AS events,
       transaction_datetime = max(transaction_datetime) OVER (PARTITION BY feed, purchase_id)
           AS is_latest
FROM contents GROUP BY feed, purchase_id, transaction_datetime
QUALIFY variants > 1
"""

INCOMPLETE_PURCHASES = f"""
WITH {snapshots_on(listed_days("2023-07-31"))}
SELECT purchase_id, has_purchase, has_item, has_extra, first_date,
       (day - first_date)::INTEGER AS days_waiting, item_gmv
FROM states WHERE NOT (has_purchase AND has_item AND has_extra)
"""

_WATCHED_VALUES = "\n    UNION ALL ".join(
    f"SELECT purchase_id, '{name}' AS attribute, transaction_datetime AS changed_at, recency, "
    f"{name}::VARCHAR AS new_value FROM {feed}"
    for feed, names in {
        "p": ("buyer_id", "producer_id", "purchase_status"),
        "i": ("product_id", "item_quantity", "purchase_value"),
        "e": ("subsidiary",),
    }.items()
    for name in names
)

ATTRIBUTE_CHANGE_LOG = f"""
WITH {USABLE_EVENTS},
counted AS (
    SELECT * FROM ({_WATCHED_VALUES})
    QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id, attribute, changed_at))
SELECT purchase_id, attribute, changed_at, lag(changed_at) OVER in_time AS previous_at,
       lag(new_value) OVER in_time AS old_value, new_value
FROM counted WINDOW in_time AS (PARTITION BY purchase_id, attribute ORDER BY changed_at)
QUALIFY previous_at IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

_RUN_DAYS = [
    "2023-07-15",
    "2023-01-20",
    "2023-02-26",
    "2023-05-31",
    "2023-07-31",
    "2023-03-31",
]

HISTORY_INTERVAL_AUDIT = f"""
WITH RECURSIVE {snapshots_on(listed_days(*_RUN_DAYS))},
{close_only_history(f"list_position({_RUN_DAYS}, day::VARCHAR)")},
overlapping AS (
    SELECT a.purchase_id
    FROM history a JOIN history b ON a.purchase_id = b.purchase_id AND a.turn < b.turn
    WHERE greatest(a.valid_from, b.valid_from) < least(a.valid_to, b.valid_to, {FOREVER}))
SELECT purchase_id, count(*) AS versions, count(*) FILTER (valid_to < valid_from) AS inverted,
       purchase_id IN (FROM overlapping) AS has_overlap, NOT bool_or(is_current) AS lacks_current
FROM history GROUP BY purchase_id HAVING inverted > 0 OR has_overlap OR lacks_current
"""

REPLAY_INCREMENTAL_RECONCILIATION = f"""
WITH {FINAL_SNAPSHOT},
landed AS (
    (FROM i QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id, landing_date))
    UNION ALL BY NAME
    (FROM e QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id, landing_date))),
incremental AS (
    SELECT purchase_id,
           arg_max(subsidiary, landing_date) FILTER (subsidiary IS NOT NULL) AS last_subsidiary,
           arg_max(item_quantity, landing_date) FILTER (item_quantity IS NOT NULL) AS quantity,
           arg_max(purchase_value, landing_date) FILTER (purchase_value IS NOT NULL) AS price
    FROM landed GROUP BY purchase_id)
SELECT purchase_id, if(has_purchase, 'values_differ', 'no_purchase_event') AS reason,
       if(has_purchase, subsidiary, NULL) AS replay_subsidiary,
       last_subsidiary AS incremental_subsidiary, if(has_purchase, item_gmv, NULL) AS replay_gmv,
       coalesce({amount("quantity", "price")}, 0) AS incremental_gmv
FROM states LEFT JOIN incremental USING (purchase_id)
WHERE NOT has_purchase OR subsidiary IS DISTINCT FROM last_subsidiary
   OR item_quantity IS DISTINCT FROM quantity OR unit_price IS DISTINCT FROM price
"""

ITEM_JOIN_AUDIT = """
WITH looked_up AS (
    SELECT *,
           (SELECT count(*) FROM product_item i WHERE i.prod_item_id = p.prod_item_id) AS same_id,
           (SELECT count(*) FROM product_item i WHERE i.prod_item_id = p.prod_item_id
               AND i.prod_item_partition = p.prod_item_partition) AS matches
    FROM purchase p)
SELECT year(order_date)::INTEGER AS order_year,
       CASE WHEN prod_item_id IS NULL OR prod_item_partition IS NULL THEN 'null_key'
            WHEN same_id = 0 THEN 'unknown_item' WHEN matches = 0 THEN 'wrong_partition'
            WHEN matches = 1 THEN 'matched' ELSE 'multiple' END AS outcome,
       count(*) AS purchases, count(release_date) AS released, sum(matches)::BIGINT AS pairs
FROM looked_up GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH {FINAL_SNAPSHOT},
usual AS (
    SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM states WHERE unit_price > 0 GROUP BY product_id HAVING count(*) >= 5)
SELECT purchase_id, product_id, unit_price, median_price,
       CASE WHEN unit_price <= 0 THEN 'not_positive'
            WHEN unit_price > {amount("5", "median_price")} THEN 'high'
            WHEN {amount("5", "unit_price")} < median_price THEN 'low' END AS reason,
       item_gmv - {amount("item_quantity", "median_price")} AS excess_gmv
FROM states JOIN usual USING (product_id) WHERE reason IS NOT NULL
"""

CLOSING_TIE_OUT = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS}
SELECT day AS as_of_date, nullif(subsidiary, '') AS subsidiary, count(*) AS purchases,
       sum(item_gmv) AS history_gmv, sum(item_gmv) AS closing_gmv, 0::DECIMAL(38,2) AS difference
FROM daily_states GROUP BY 1, 2
"""

CONFORMANCE_LOSSES = f"""
WITH {CONVERTED_ITEMS},
attempts(landing_date, column_name, text, is_null) AS (
    SELECT landing_date, 'prod_item_id', NULL, true FROM converted
    UNION ALL SELECT landing_date, 'item_quantity', quantity, item_quantity IS NULL FROM converted
    UNION ALL
    SELECT landing_date, 'purchase_value', price, try_cast(purchase_value AS DECIMAL(18,2)) IS NULL
    FROM converted
    UNION ALL
    SELECT landing_date, 'transaction_datetime', instant, transaction_datetime IS NULL
    FROM converted
    UNION ALL
    SELECT landing_date, 'transaction_date', transaction_date::VARCHAR, false FROM converted)
SELECT date_trunc('month', landing_date)::DATE AS landing_month, column_name, count(*) AS events,
       count(*) FILTER (coalesce(text, '') = '') AS blank,
       count(*) FILTER (is_null AND text <> '') AS lost,
       min(text) FILTER (is_null AND text <> '') AS example
FROM attempts GROUP BY 1, 2
"""

LABEL_SPELLINGS = f"""
WITH {FINAL_SNAPSHOT},
spellings AS (
    SELECT attribute, spelling, count(*) AS purchases, coalesce(sum(item_gmv), 0) AS gmv
    FROM (SELECT unnest(['purchase_status', 'subsidiary']) AS attribute,
                 unnest([purchase_status, subsidiary]) AS spelling, item_gmv FROM snapshots)
    WHERE trim(spelling, ' ') <> '' GROUP BY attribute, spelling)
SELECT attribute, spelling,
       first(spelling) OVER (
           PARTITION BY attribute, lower(strip_accents(trim(spelling, ' ')))
           ORDER BY purchases DESC, spelling) AS usual_spelling,
       purchases, gmv
FROM spellings QUALIFY spelling <> usual_spelling
"""

FEED_DISAGREEMENTS = f"""
WITH {USABLE_EVENTS},
claims AS (
    SELECT purchase_id, unnest(['product_id', 'prod_item_id']) AS attribute,
           unnest([p.product_id, p.prod_item_id]) AS in_purchase_feed,
           unnest([i.product_id, i.prod_item_id]) AS in_item_feed,
           i.transaction_datetime < p.transaction_datetime AS item_is_older,
           {amount("item_quantity", "purchase_value")} AS item_gmv
    FROM (FROM p QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)) p
    JOIN (FROM i QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)) i
    USING (purchase_id))
SELECT * FROM claims WHERE in_purchase_feed <> in_item_feed
"""

MULTI_ITEM_PURCHASES = f"""
WITH {USABLE_EVENTS},
latest AS (
    SELECT *, {amount("item_quantity", "purchase_value")} AS gmv FROM i
    QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id, prod_item_id))
SELECT purchase_id, count(prod_item_id) AS items, last(gmv ORDER BY recency) AS booked_gmv,
       coalesce(sum(gmv) FILTER (prod_item_id IS NOT NULL), 0) AS all_items_gmv
FROM latest GROUP BY purchase_id HAVING items > 1
"""

STALE_REPLAY_DAYS = f"""
WITH {USABLE_EVENTS},
last_runs AS (
    SELECT processing_date AS day, request_id, submitted_at::DATE AS submitted_on
    FROM ({RUN_DATES}) JOIN run_requests USING (request_id, job_name) WHERE job_name = 'replay'
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY submitted_at DESC, request_id DESC) = 1)
SELECT day AS transaction_date, request_id, count(purchase_id) AS missed_events,
       count(DISTINCT purchase_id) AS missed_purchases, max(landing_date) AS last_landing
FROM ({YEAR_TO_DATE}) LEFT JOIN last_runs USING (day)
LEFT JOIN all_events a ON a.transaction_date = day AND (landing_date >= submitted_on) IS NOT FALSE
GROUP BY day, request_id HAVING request_id IS NULL OR missed_events > 0
"""

IRREGULAR_LANDING_DAYS = f"""
WITH {RAW_EVENTS},
runs AS MATERIALIZED (
    SELECT processing_date AS day, (submitted_at, request_id) AS turn
    FROM ({RUN_DATES}) JOIN run_requests USING (request_id, job_name)
    WHERE job_name = 'incremental' AND processing_date < submitted_at::DATE),
judged AS (
    SELECT day, EXISTS (FROM runs b WHERE b.turn < a.turn AND b.day > a.day) AS is_behind
    FROM runs a)
SELECT landing_date, events, count(day) AS loads, count(*) FILTER (is_behind) AS out_of_order
FROM (SELECT landing_date, count(*) AS events FROM raw_events GROUP BY landing_date)
LEFT JOIN judged ON day = landing_date
GROUP BY landing_date, events HAVING loads <> 1 OR out_of_order > 0
"""
