"""DuckDB reference SQL for the expected results of the landing and schema conformance queries."""

from tillbook.sources.sql_parts import RAW_EVENTS, valid_day

BRONZE_DAY_FOLDERS = f"""
WITH {RAW_EVENTS},
folders AS (
    SELECT unnest(['purchase', 'product_item', 'extra_info']) AS feed, day AS landing_date
    FROM landing_days)
SELECT f.feed, f.landing_date, count(r.feed) AS events, count(DISTINCT purchase_id) AS purchases,
       min(transaction_datetime) AS first_event, max(transaction_datetime) AS last_event
FROM folders f LEFT JOIN raw_events r ON r.feed = f.feed AND r.landing_date = f.landing_date
GROUP BY f.feed, f.landing_date
"""

BRONZE_DAY_READ = """
SELECT purchase_id::VARCHAR AS purchase_id, buyer_id::VARCHAR AS buyer_id,
       producer_id::VARCHAR AS producer_id, product_id::VARCHAR AS product_id,
       prod_item_id::VARCHAR AS prod_item_id, release_date, order_date, transaction_datetime,
       purchase_status, transaction_date
FROM purchase_events WHERE landing_date = DATE '2023-07-15'
"""

_NUMBER = r"'[+-]?[0-9]+(\.[0-9]+)?'"
_TIME_OF_DAY = r"'([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?'"

# Schema-drifted item events, with each trimmed string column alongside its converted value.
CONVERTED_ITEMS = f"""
converted AS (
    SELECT *,
           CASE WHEN regexp_full_match(quantity, {_NUMBER})
                THEN try_cast(split_part(quantity, '.', 1) AS INTEGER) END AS item_quantity,
           CASE WHEN regexp_full_match(price, {_NUMBER})
                THEN try_cast(price AS DOUBLE) END AS purchase_value,
           CASE WHEN {valid_day("instant[:10]")} IS NOT NULL
                 AND regexp_full_match(instant[11:], {_TIME_OF_DAY})
                THEN try_cast(instant AS TIMESTAMP) END AS transaction_datetime
    FROM (
        SELECT purchase_id, product_id, transaction_date, landing_date,
               trim(item_quantity, ' ') AS quantity, trim(purchase_value, ' ') AS price,
               trim(transaction_datetime, ' ') AS instant
        FROM drifted_item_events))"""

CONFORM_DRIFTED_ITEMS = f"""
WITH {CONVERTED_ITEMS}
SELECT purchase_id::VARCHAR AS purchase_id, product_id::VARCHAR AS product_id,
       NULL::VARCHAR AS prod_item_id, item_quantity, purchase_value, transaction_datetime,
       transaction_date::VARCHAR AS transaction_date
FROM converted
"""
