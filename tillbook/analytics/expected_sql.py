"""DuckDB reference queries that define the expected results of the exact analyses."""

from tillbook.sources.sql_parts import (
    FINAL_SNAPSHOT,
    SALES_PAIRS,
    STATUS_INTERVALS,
    USABLE_EVENTS,
    YEAR_TO_DATE,
    amount,
    days_between,
    listed_days,
    snapshots_at,
    snapshots_on,
)

TOP_PRODUCERS = f"""
WITH {SALES_PAIRS}
SELECT producer_id, sum(amount) AS revenue
FROM pairs WHERE release_date IS NOT NULL AND year(order_date) = 2021
GROUP BY producer_id ORDER BY revenue DESC NULLS LAST, producer_id NULLS LAST LIMIT 50
"""

REVENUE_BY_PRODUCER_PRODUCT = f"""
WITH {SALES_PAIRS}
SELECT producer_id, product_id, count(*) AS pairs, sum(puritem_quantity)::BIGINT AS units,
       sum(amount) AS revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY producer_id), 0)::DOUBLE
           AS producer_share
FROM pairs WHERE release_date IS NOT NULL GROUP BY producer_id, product_id
"""

TOP_PRODUCTS_PER_PRODUCER = f"""
SELECT producer_id, product_id, revenue FROM ({REVENUE_BY_PRODUCER_PRODUCT})
QUALIFY row_number() OVER (
    PARTITION BY producer_id ORDER BY revenue DESC NULLS LAST, product_id NULLS LAST) <= 2
ORDER BY producer_id NULLS LAST, revenue DESC NULLS LAST, product_id NULLS LAST
"""

PRODUCER_MONTHLY_RANKING = f"""
WITH {SALES_PAIRS},
ranked AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, producer_id,
           coalesce(sum(amount), 0) AS revenue,
           row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, producer_id)::INTEGER
               AS place
    FROM pairs WHERE producer_id IS NOT NULL AND order_date IS NOT NULL AND release_date IS NOT NULL
    GROUP BY order_month, producer_id)
SELECT n.order_month, n.producer_id, n.place AS position, n.revenue,
       o.place AS previous_position, o.revenue AS previous_revenue
FROM ranked n LEFT JOIN ranked o
    ON o.producer_id = n.producer_id AND o.order_month + INTERVAL 1 MONTH = n.order_month
WHERE n.place <= 50
"""

PRODUCER_CONCENTRATION = f"""
WITH {SALES_PAIRS},
yearly AS (
    SELECT year(order_date)::INTEGER AS order_year, producer_id, sum(amount) AS revenue
    FROM pairs WHERE producer_id IS NOT NULL AND order_date IS NOT NULL AND release_date IS NOT NULL
    GROUP BY order_year, producer_id HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER by_revenue AS place, sum(revenue) OVER by_revenue AS held,
           sum(revenue) OVER (PARTITION BY order_year) AS whole
    FROM yearly WINDOW by_revenue AS (PARTITION BY order_year ORDER BY revenue DESC, producer_id))
SELECT order_year, producer_id, place AS position, revenue,
       held::DOUBLE / whole::DOUBLE AS cumulative_share,
       CASE WHEN (held - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (held - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS tier
FROM ranked
"""

UNRELEASED_REVENUE_AGING = f"""
WITH {SALES_PAIRS}
SELECT day AS as_of_date, producer_id, count(*) AS open_pairs,
       coalesce(sum(amount) FILTER (day - order_date <= 7), 0) AS amount_0_7,
       coalesce(sum(amount) FILTER (day - order_date BETWEEN 8 AND 30), 0) AS amount_8_30,
       coalesce(sum(amount) FILTER (day - order_date > 30), 0) AS amount_over_30,
       min(order_date) AS oldest_order
FROM ({listed_days("2020-12-31", "2021-12-31", "2022-12-31")})
JOIN pairs ON order_date <= day AND (release_date IS NULL OR release_date > day)
GROUP BY day, producer_id
"""

BUYER_COHORT_REVENUE = f"""
WITH {SALES_PAIRS},
kept AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY buyer_id))::DATE
        AS cohort_month
    FROM pairs WHERE buyer_id IS NOT NULL AND order_date IS NOT NULL AND release_date IS NOT NULL),
cohorts AS (SELECT cohort_month, count(DISTINCT buyer_id) AS cohort_buyers FROM kept GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       cohort_buyers, count(DISTINCT buyer_id) AS active_buyers,
       coalesce(sum(amount), 0) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM kept JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_buyers
"""

GMV_BRIDGE = f"""
WITH {snapshots_on(listed_days("2023-02-28", "2023-07-31"))},
valued AS (
    SELECT day, purchase_id, subsidiary, coalesce(item_quantity, 0)::BIGINT AS quantity,
           coalesce(unit_price, 0)::DECIMAL(20,2) AS price, coalesce(item_gmv, 0) AS gmv
    FROM snapshots),
o AS (FROM valued WHERE day = DATE '2023-02-28'),
n AS (FROM valued WHERE day = DATE '2023-07-31'),
parts AS (
    SELECT subsidiary, gmv AS opening_gmv FROM o
    UNION ALL BY NAME SELECT subsidiary, gmv AS new_gmv FROM n ANTI JOIN o USING (purchase_id)
    UNION ALL BY NAME SELECT n.subsidiary, o.gmv AS moved_in FROM o JOIN n USING (purchase_id)
        WHERE o.subsidiary IS DISTINCT FROM n.subsidiary
    UNION ALL BY NAME SELECT o.subsidiary, o.gmv AS moved_out FROM o JOIN n USING (purchase_id)
        WHERE o.subsidiary IS DISTINCT FROM n.subsidiary
    UNION ALL BY NAME
    SELECT n.subsidiary, {amount("n.quantity - o.quantity", "o.price")} AS quantity_effect,
           {amount("n.quantity", "n.price - o.price")} AS price_effect
    FROM o JOIN n USING (purchase_id)
    UNION ALL BY NAME SELECT subsidiary, gmv AS closing_gmv FROM n)
SELECT subsidiary, coalesce(sum(COLUMNS(* EXCLUDE subsidiary)), 0) FROM parts GROUP BY subsidiary
"""

_AS_OF_CUTOFFS = f"""
SELECT day, day + unnest([0, 1, 7, 30]) AS known_through
FROM ({YEAR_TO_DATE}) WHERE day = last_day(day) AND day <= DATE '2023-06-30'"""

GMV_AS_KNOWN = f"""
WITH {snapshots_at(_AS_OF_CUTOFFS)}
SELECT day AS snapshot_date, (known_through - day)::INTEGER AS wait_days, subsidiary,
       count(*) AS purchases, coalesce(sum(item_gmv), 0) AS gmv
FROM snapshots GROUP BY ALL
"""

GMV_AT_APPROVAL = f"""
WITH {USABLE_EVENTS},
approvals AS (
    SELECT purchase_id, min(transaction_datetime) AS approved_at
    FROM p WHERE purchase_status = 'APROVADA' GROUP BY purchase_id),
chosen AS (
    SELECT *,
           (SELECT max(recency) FROM i WHERE i.purchase_id = a.purchase_id
               AND transaction_datetime <= approved_at) AS item_then,
           (SELECT max(recency) FROM e WHERE e.purchase_id = a.purchase_id
               AND transaction_datetime <= approved_at) AS extra_then,
           (SELECT max(recency) FROM i WHERE i.purchase_id = a.purchase_id) AS item_now
    FROM approvals a)
SELECT c.purchase_id, approved_at, subsidiary, i.item_quantity, i.purchase_value AS unit_price,
       {amount("i.item_quantity", "i.purchase_value")} AS approval_gmv,
       {amount("n.item_quantity", "n.purchase_value")} AS current_gmv
FROM chosen c LEFT JOIN i ON i.recency = item_then LEFT JOIN e ON e.recency = extra_then
LEFT JOIN i n ON n.recency = item_now
"""

GMV_RUNNING_TOTALS = f"""
WITH {FINAL_SNAPSHOT},
kept AS (
    SELECT subsidiary, order_date::DATE AS ordered, sum(item_gmv) AS gmv FROM snapshots
    WHERE purchase_status = 'APROVADA' AND ordered BETWEEN DATE '2023-01-01' AND DATE '2023-07-31'
    GROUP BY subsidiary, ordered)
SELECT day AS order_day, subsidiary, coalesce(sum(gmv) FILTER (ordered = day), 0) AS daily_gmv,
       coalesce(sum(gmv) FILTER (ordered BETWEEN date_trunc('month', day) AND day), 0)
           AS month_to_date_gmv,
       coalesce(sum(gmv) FILTER (ordered BETWEEN day - 6 AND day), 0) AS trailing_7d_gmv
FROM ({YEAR_TO_DATE}, * FROM kept) GROUP BY day, subsidiary
"""

GMV_CUBE = f"""
WITH {FINAL_SNAPSHOT}
SELECT grouping(order_month, subsidiary, purchase_status)::INTEGER AS level,
       order_month, subsidiary, purchase_status, count(*) AS purchases,
       count(DISTINCT buyer_id) AS buyers, coalesce(sum(item_gmv), 0) AS gmv
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM snapshots)
GROUP BY CUBE (order_month, subsidiary, purchase_status) HAVING purchases > 0
"""

DAILY_STATUS_BALANCE = f"""
WITH {snapshots_on(days_between("DATE '2022-12-31'", "DATE '2023-07-31'"))},
compared AS (
    SELECT coalesce(n.day, o.day + 1) AS balance_date, n.item_gmv,
           coalesce(n.purchase_status, o.purchase_status) AS purchase_status,
           n.purchase_id IS NOT NULL AS is_in, o.purchase_id IS NOT NULL AS was_in
    FROM snapshots n FULL JOIN snapshots o ON o.purchase_id = n.purchase_id AND o.day + 1 = n.day
        AND o.purchase_status IS NOT DISTINCT FROM n.purchase_status)
SELECT balance_date, purchase_status, count(*) FILTER (is_in) AS purchases,
       coalesce(sum(item_gmv), 0) AS gmv, count(*) FILTER (NOT was_in) AS entered,
       count(*) FILTER (NOT is_in) AS exited
FROM compared WHERE balance_date BETWEEN DATE '2023-01-01' AND DATE '2023-07-31'
GROUP BY balance_date, purchase_status
"""

STATUS_TRANSITIONS = f"""
WITH {STATUS_INTERVALS},
steps AS (
    SELECT status AS from_status, next_status AS to_status, count(*) AS transitions,
           count(DISTINCT purchase_id) AS purchases,
           list_sort(list((epoch_us(next_instant) - epoch_us(instant)) // 1000000)) AS durations
    FROM stays WHERE next_status IS NOT NULL GROUP BY status, next_status)
SELECT * EXCLUDE durations, durations[(transitions + 1) // 2] AS median_seconds,
       durations[(transitions * 95 + 99) // 100] AS p95_seconds, durations[-1] AS max_seconds
FROM steps
"""

LINKED_BUYER_GROUPS = """
WITH RECURSIVE owned AS MATERIALIZED (
    SELECT DISTINCT purchase_id, buyer_id FROM purchase_events
    WHERE purchase_id IS NOT NULL AND buyer_id IS NOT NULL),
links AS MATERIALIZED (
    SELECT DISTINCT a.buyer_id AS one, b.buyer_id AS other
    FROM owned a JOIN owned b ON a.purchase_id = b.purchase_id AND a.buyer_id <> b.buyer_id),
reached AS (
    SELECT one AS origin, one AS buyer_id FROM links
    UNION
    SELECT origin, other FROM reached JOIN links ON one = buyer_id WHERE origin < other),
members AS (SELECT buyer_id, min(origin) AS group_id FROM reached GROUP BY buyer_id),
sizes AS (
    SELECT group_id, count(DISTINCT buyer_id) AS group_buyers,
           count(DISTINCT purchase_id) AS group_purchases
    FROM members JOIN owned USING (buyer_id) GROUP BY group_id)
SELECT buyer_id, group_id, group_buyers, group_purchases FROM members JOIN sizes USING (group_id)
"""

REFUND_VINTAGES = f"""
WITH {FINAL_SNAPSHOT},
firsts AS (
    SELECT purchase_id, min(transaction_datetime) FILTER (purchase_status = 'APROVADA') AS paid,
           min(transaction_datetime) FILTER (purchase_status IN ('REEMBOLSADA', 'CONTESTADA'))
               AS undone
    FROM p GROUP BY purchase_id HAVING paid IS NOT NULL),
approved AS (
    SELECT *, purchase_status IN ('REEMBOLSADA', 'CONTESTADA') AS lost
    FROM snapshots JOIN firsts USING (purchase_id))
SELECT date_trunc('month', paid)::DATE AS approval_month, subsidiary, count(*) AS approvals,
       count(*) FILTER (lost) AS reversals, coalesce(sum(item_gmv), 0) AS approved_gmv,
       coalesce(sum(item_gmv) FILTER (lost AND undone <= paid + INTERVAL 7 DAYS), 0)
           AS reversed_gmv_7d,
       coalesce(sum(item_gmv) FILTER (lost AND undone <= paid + INTERVAL 30 DAYS), 0)
           AS reversed_gmv_30d,
       coalesce(sum(item_gmv) FILTER (lost), 0) AS reversed_gmv,
       coalesce(sum(item_gmv) FILTER (lost IS NOT TRUE), 0) AS net_gmv
FROM approved GROUP BY 1, 2
"""

SUBSCRIPTION_RETENTION = """
WITH subscriptions AS (
    SELECT date_trunc('month', min(order_date))::DATE AS cohort_month,
           list(DISTINCT order_date ORDER BY order_date) AS days,
           list(order_date) FILTER (release_date IS NOT NULL) AS released_days,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_subscriptions
    FROM purchase
    WHERE prod_item_id IS NOT NULL AND prod_item_partition IS NOT NULL AND order_date IS NOT NULL
    GROUP BY prod_item_id, prod_item_partition HAVING count(DISTINCT order_date) >= 2)
SELECT cohort_month, payment_number::INTEGER AS payment_number, cohort_subscriptions,
       count(*) AS reached, count(*) FILTER (list_contains(released_days, day)) AS released,
       reached / cohort_subscriptions AS retention
FROM (SELECT *, unnest(days) AS day, generate_subscripts(days, 1) AS payment_number
      FROM subscriptions)
GROUP BY cohort_month, payment_number, cohort_subscriptions
"""
