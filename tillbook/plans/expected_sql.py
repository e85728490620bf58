"""DuckDB reference queries for the expected output of the load jobs."""

from tillbook.sources.sql_parts import (
    BOOKING,
    DAILY_INCREMENTAL_LOADS,
    EVENT_DAYS,
    DAILY_LOAD_SCHEDULE,
    ALL_ATTRIBUTE_COLUMNS,
    FINAL_SNAPSHOT,
    FOREVER,
    USABLE_EVENTS,
    YEAR_TO_DATE,
    amount,
    days_between,
    differs_from_day_before,
    contiguous_history,
    listed_days,
    sequential_loads_sql,
    sha256_of,
    snapshots_at,
    snapshots_on,
    texts,
    valid_day,
)

_ID_COLUMNS = "purchase_id, buyer_id, producer_id"
_BOOKED_COLUMNS = f"{_ID_COLUMNS}, product_id, subsidiary, item_quantity, unit_price"
_TEXT_KEY = "purchase_id::VARCHAR AS purchase_id"
_WIDE_VALUES = """buyer_id::VARCHAR AS buyer_id,
       producer_id::VARCHAR AS producer_id, prod_item_id::VARCHAR AS prod_item_id,
       product_id::VARCHAR AS product_id, subsidiary, purchase_status, release_date, order_date,
       item_quantity, unit_price"""
_WIDE_COLUMNS = f"{_TEXT_KEY}, {_WIDE_VALUES}"
_BACKFILL_DAYS = days_between("DATE '2023-01-20'", "DATE '2023-02-28'")


def close_only_history(run_order: str, runs_table: str = "snapshots") -> str:
    """Build the `history` CTEs: a run closes a changed version and the next inserts a new one."""
    return f"""
runs AS (
    SELECT *, row_number() OVER in_turn AS turn,
           {texts(BOOKING)} <> lag({texts(BOOKING)}) OVER in_turn AS changed
    FROM {runs_table} WINDOW in_turn AS (PARTITION BY purchase_id ORDER BY {run_order})),
candidates AS MATERIALIZED (
    SELECT *, min(if(changed, {{turn: turn, day: day}}, NULL)) OVER (
        PARTITION BY purchase_id ORDER BY turn DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closing
    FROM runs),
inserted AS (
    SELECT * FROM candidates WHERE turn = 1
    UNION ALL
    SELECT c.* FROM inserted v
    JOIN candidates c ON c.purchase_id = v.purchase_id AND c.turn = v.closing.turn + 1),
history AS (
    SELECT *, day AS valid_from, closing.day AS valid_to, closing IS NULL AS is_current
    FROM inserted)"""


REPLAY_DAILY_LOAD = f"""
WITH {snapshots_on(listed_days("2023-07-15"))}
SELECT day AS transaction_date, {_BOOKED_COLUMNS}, item_gmv, {sha256_of(BOOKING)} AS hash_diff,
       day AS valid_from, NULL::DATE AS valid_to, true AS is_current
FROM snapshots
"""

REPLAY_BACKFILL = f"""
WITH {snapshots_on(_BACKFILL_DAYS)}
SELECT day AS transaction_date, {_BOOKED_COLUMNS}, item_gmv FROM snapshots
"""

REPLAY_HISTORY_CLOSE_ONLY = f"""
WITH RECURSIVE {snapshots_on(YEAR_TO_DATE)}, {close_only_history("day")}
SELECT day AS transaction_date, {_BOOKED_COLUMNS}, item_gmv, valid_from, valid_to, is_current FROM history
"""

REPORT_HISTORY_COUNTS = f"""
SELECT is_current, count(*) AS versions FROM ({REPLAY_HISTORY_CLOSE_ONLY}) GROUP BY is_current
"""

REPLAY_MONTHLY_GMV = f"""
WITH {snapshots_on(YEAR_TO_DATE)},
daily AS (SELECT day, subsidiary, sum(item_gmv) AS gmv FROM snapshots GROUP BY day, subsidiary)
SELECT closing.day AS as_of_date, date_trunc('month', daily.day)::DATE AS reference_month,
       subsidiary, sum(gmv) AS monthly_gmv
FROM ({YEAR_TO_DATE}) closing JOIN daily ON daily.day <= closing.day
GROUP BY ALL
"""

REPORT_GMV_BY_SUBSIDIARY = f"""
SELECT subsidiary, sum(monthly_gmv) AS all_closings_gmv,
       sum(monthly_gmv) FILTER (as_of_date = DATE '2023-07-31') AS latest_closing_gmv
FROM ({REPLAY_MONTHLY_GMV}) GROUP BY subsidiary
"""

DAILY_GMV = f"""
WITH {snapshots_on(_BACKFILL_DAYS)}
SELECT day AS transaction_date, subsidiary, sum(try_cast(item_gmv AS DECIMAL(18,2))) AS daily_gmv
FROM snapshots GROUP BY day, subsidiary ORDER BY day, subsidiary
"""

RUN_DATES = f"""
WITH typed AS (
    SELECT request_id, job_name, nullif(start_date, '') AS given_start,
           nullif(end_date, '') AS given_end, (submitted_at::DATE - 1)::VARCHAR AS yesterday
    FROM run_requests),
completed AS (
    SELECT *,
           coalesce(given_start, if(job_name = 'replay', given_end, NULL), yesterday) AS first_text,
           coalesce(given_end, if(job_name = 'replay', given_start, NULL), yesterday) AS last_text
    FROM typed),
bounded AS (
    SELECT *, {valid_day("first_text")} AS first_day, {valid_day("last_text")} AS last_day
    FROM completed)
SELECT request_id, job_name,
       unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS processing_date,
       'ok' AS outcome
FROM bounded WHERE first_day <= last_day
UNION ALL
SELECT request_id, job_name, NULL, 'reversed' FROM bounded WHERE first_day > last_day
UNION ALL
SELECT request_id, job_name, NULL, 'malformed' FROM bounded
WHERE first_day IS NULL OR last_day IS NULL
"""


def _requested_loads(job_name: str) -> str:
    return f"""
    SELECT request_id, processing_date AS day, submitted_at::DATE - 1 AS known_through,
           row_number() OVER (ORDER BY submitted_at, request_id, processing_date) AS turn
    FROM ({RUN_DATES}) JOIN run_requests USING (request_id, job_name)
    WHERE job_name = '{job_name}' AND outcome = 'ok'"""


_REQUESTED_SNAPSHOTS = f"""writes AS MATERIALIZED ({_requested_loads("replay")}),
{snapshots_at("SELECT DISTINCT day, known_through FROM writes")}"""

REPLAY_REQUESTED_HISTORY = f"""
WITH RECURSIVE {_REQUESTED_SNAPSHOTS},
seen AS (SELECT * RENAME (turn AS nth) FROM snapshots JOIN writes USING (day, known_through)),
{close_only_history("nth", "seen")}
SELECT request_id, {_BOOKED_COLUMNS}, valid_from, valid_to, is_current FROM history
"""

REPLAY_REQUESTED_RUNS = f"""
WITH {_REQUESTED_SNAPSHOTS},
written AS MATERIALIZED (
    SELECT turn, day, request_id, count(purchase_id) AS purchases,
           coalesce(sum(item_gmv), 0) AS snapshot_gmv
    FROM writes LEFT JOIN snapshots USING (day, known_through) GROUP BY turn, day, request_id),
closings AS (
    SELECT turn, sum(gmv) AS closing_gmv
    FROM (SELECT w.turn, arg_max(s.snapshot_gmv, s.turn) AS gmv
          FROM written w JOIN written s ON s.turn <= w.turn GROUP BY w.turn, s.day)
    GROUP BY turn)
SELECT day AS transaction_date, request_id, purchases, snapshot_gmv, closing_gmv
FROM written JOIN closings USING (turn)
QUALIFY turn = max(turn) OVER (PARTITION BY day)
"""

_RERUN_CUTOFFS = f"""
SELECT day, if(day = DATE '2023-07-14', {FOREVER}, day) AS known_through
FROM ({listed_days("2023-07-13", "2023-07-14", "2023-07-15")})"""

SNAPSHOT_RERUN = f"""
WITH {snapshots_at(_RERUN_CUTOFFS)}
SELECT day AS transaction_date, {_BOOKED_COLUMNS}, item_gmv FROM snapshots
"""

INCREMENTAL_LOAD = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS}
SELECT processing_date, {_TEXT_KEY}, transaction_date, {_WIDE_VALUES}, item_gmv,
       transaction_date AS valid_from, next_date AS valid_to, is_current
FROM history
"""

INCREMENTAL_SNAPSHOTS = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS}
SELECT transaction_date, {_WIDE_COLUMNS}, item_gmv FROM daily_states WHERE transaction_date = day
"""

INCREMENTAL_MONTHLY_GMV = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS}
SELECT day AS as_of_date, date_trunc('month', transaction_date)::DATE AS reference_month,
       subsidiary, sum(item_gmv) AS monthly_gmv
FROM daily_states GROUP BY ALL
"""

INCREMENTAL_RESTART = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS}
SELECT day AS processing_date,
       (SELECT count(*) FROM history h WHERE h.processing_date = day) AS new_versions,
       count(*) FILTER (transaction_date = day) AS snapshot_rows,
       coalesce(sum(item_gmv), 0) AS closing_gmv
FROM landing_days LEFT JOIN daily_states USING (day) GROUP BY day
"""

INCREMENTAL_REQUESTED_RUNS = f"""
WITH RECURSIVE asked AS MATERIALIZED ({_requested_loads("incremental")}),
{sequential_loads_sql("SELECT day AS landing_date, turn FROM asked")}
SELECT request_id, processing_date, {_WIDE_COLUMNS}, transaction_date AS valid_from, next_date AS valid_to,
       is_current
FROM history JOIN asked USING (turn)
"""


def _versions_from(arrival_filter: str) -> str:
    return f"""WITH RECURSIVE {sequential_loads_sql(DAILY_LOAD_SCHEDULE, arrival_filter)}
    SELECT *, {texts((*ALL_ATTRIBUTE_COLUMNS, "transaction_date"))} AS compared FROM history"""


_ON_TIME = """landing_date <> DATE '2023-07-10'
    AND (landing_date <> DATE '2023-06-20' OR i_recency IS NULL)"""

INCREMENTAL_CATCH_UP = f"""
SELECT {_TEXT_KEY}, processing_date, if(count(*) OVER same = 2, 'update', alone) AS action,
       transaction_date, {_WIDE_VALUES}
FROM (SELECT *, 'delete' AS alone FROM ({_versions_from(_ON_TIME)})
      UNION ALL SELECT *, 'insert' FROM ({_versions_from("true")}))
WINDOW same AS (PARTITION BY purchase_id, processing_date)
QUALIFY alone = max(alone) OVER same
    AND count(*) OVER (PARTITION BY purchase_id, processing_date, compared) = 1
"""

BUYER_ERASURE = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS},
kept AS (
    SELECT 'history' AS stored_in, * FROM history
    UNION ALL BY NAME
    SELECT 'snapshot' AS stored_in, day AS processing_date, * FROM daily_states
    WHERE transaction_date = day)
SELECT stored_in, processing_date, {_TEXT_KEY}, transaction_date, {_WIDE_VALUES}
FROM (SELECT * REPLACE (
          if(buyer_id IN (SELECT buyer_id FROM erasure_requests), NULL, buyer_id) AS buyer_id)
      FROM kept)
"""

PUBLISHED_HISTORY_READS = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS}
SELECT stage, date_trunc('month', transaction_date)::DATE AS reference_month, count(*) AS versions,
       count(*) FILTER (stands) AS current_versions,
       coalesce(sum(item_gmv) FILTER (stands AND purchase_status = 'APROVADA'), 0) AS approved_gmv
FROM (
    SELECT *, is_current OR closed_on > through AS stands FROM history
    JOIN (VALUES ('published', DATE '2023-06-30'), ('loaded', {FOREVER}),
                 ('rolled_back', DATE '2023-07-15')) stages(stage, through)
    ON processing_date <= through)
GROUP BY ALL
"""

CONSOLIDATED_PURCHASES = f"""
WITH {FINAL_SNAPSHOT},
exported AS (
    SELECT DISTINCT ON (purchase_id) * FROM purchase WHERE purchase_id IS NOT NULL
    ORDER BY ALL DESC NULLS LAST),
items AS (
    SELECT DISTINCT ON (prod_item_id, prod_item_partition) * FROM product_item
    ORDER BY ALL DESC NULLS LAST)
SELECT 'feed' AS source, {_ID_COLUMNS}, product_id, subsidiary, order_date::DATE AS order_date,
       release_date::DATE AS release_date, item_quantity, unit_price, item_gmv
FROM snapshots
UNION ALL
SELECT 'export', {_ID_COLUMNS}, product_id, NULL, order_date, release_date, puritem_quantity,
       purchase_value, {amount("puritem_quantity", "purchase_value")}
FROM exported LEFT JOIN items USING (prod_item_id, prod_item_partition)
"""

HISTORY_ANALYSIS_VIEW = f"""
SELECT row_number() OVER (
           PARTITION BY purchase_id, transaction_date ORDER BY processing_date DESC
       )::INTEGER AS line,
       date_trunc('month', transaction_date)::DATE AS reference_month,
       purchase_id, transaction_date, subsidiary, purchase_status, buyer_id, item_quantity,
       unit_price, item_gmv, valid_from, valid_to, is_current
FROM ({INCREMENTAL_LOAD})
"""

DAILY_GMV_APPROVED = f"""
SELECT transaction_date, subsidiary, sum(item_gmv) AS daily_gmv
FROM ({INCREMENTAL_LOAD}) WHERE is_current AND purchase_status = 'APROVADA'
GROUP BY ALL ORDER BY transaction_date DESC
"""

GOLD_TIME_NAVIGATION = f"""
SELECT reference_month, subsidiary,
       coalesce(sum(monthly_gmv) FILTER (as_of_date = last_day(reference_month)), 0)
           AS month_end_gmv,
       coalesce(sum(monthly_gmv) FILTER (as_of_date = DATE '2023-07-31'), 0) AS latest_gmv,
       latest_gmv - month_end_gmv AS restated_by
FROM ({INCREMENTAL_MONTHLY_GMV})
WHERE as_of_date IN (last_day(reference_month), DATE '2023-07-31')
GROUP BY reference_month, subsidiary
"""

_LATEST = "QUALIFY recency = max(recency) OVER (PARTITION BY purchase_id)"

LATEST_FEED_STATES = f"""
WITH {USABLE_EVENTS}
SELECT purchase_id, buyer_id, producer_id, p.product_id AS checkout_product_id, p.prod_item_id,
       release_date, order_date, purchase_status, p.transaction_datetime AS purchase_event_at,
       p.transaction_date AS purchase_event_date, i.product_id,
       i.prod_item_id AS item_prod_item_id, item_quantity, purchase_value AS unit_price,
       i.transaction_datetime AS item_event_at, i.transaction_date AS item_event_date, subsidiary,
       e.transaction_datetime AS extra_event_at, e.transaction_date AS extra_event_date
FROM (FROM p WHERE transaction_date <= DATE '2023-07-15' {_LATEST}) p
FULL JOIN (FROM i WHERE transaction_date <= DATE '2023-07-15' {_LATEST}) i USING (purchase_id)
FULL JOIN (FROM e WHERE transaction_date <= DATE '2023-07-15' {_LATEST}) e USING (purchase_id)
"""

SNAPSHOT_FULL_HASHED = f"""
WITH {snapshots_on(listed_days("2023-07-15"))}
SELECT {_WIDE_COLUMNS}, coalesce(item_gmv, 0) AS item_gmv, {sha256_of(ALL_ATTRIBUTE_COLUMNS)} AS hash_diff FROM states
"""

CHANGED_PURCHASES = f"""
WITH {snapshots_on(listed_days("2023-07-14", "2023-07-15"))},
hashed AS (SELECT *, {sha256_of(BOOKING)} AS hash_diff FROM snapshots)
SELECT n.purchase_id, if(o.purchase_id IS NULL, 'new', 'changed') AS change_type,
       o.hash_diff AS old_hash, n.hash_diff AS new_hash,
       coalesce(n.item_gmv, 0) - coalesce(o.item_gmv, 0) AS gmv_change
FROM hashed n LEFT JOIN hashed o ON o.purchase_id = n.purchase_id AND o.day = n.day - 1
WHERE n.day = DATE '2023-07-15' AND o.hash_diff IS DISTINCT FROM n.hash_diff
"""

SCD2_HISTORY = f"""
WITH {snapshots_on(EVENT_DAYS)}, {contiguous_history(differs_from_day_before(BOOKING))}
SELECT {_BOOKED_COLUMNS}, item_gmv, {sha256_of(BOOKING)} AS hash_diff, valid_from, valid_to, is_current
FROM history
"""

HISTORY_AS_OF = f"""
SELECT * FROM ({SCD2_HISTORY}) WHERE valid_from <= DATE '2023-06-30'
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY purchase_id)
"""

SCD2_MERGE = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS}
SELECT {_WIDE_COLUMNS}, item_gmv, processing_date AS valid_from, closed_on AS valid_to, is_current
FROM history
"""

HISTORY_CHANGE_FEED = f"""
WITH versions AS MATERIALIZED ({SCD2_MERGE})
SELECT 'close' AS action, valid_to AS load_day, * FROM versions WHERE valid_to = DATE '2023-07-15'
UNION ALL
SELECT 'insert', valid_from, * REPLACE (NULL AS valid_to, true AS is_current)
FROM versions WHERE valid_from = DATE '2023-07-15'
"""

HISTORY_ROLLBACK = f"""
WITH RECURSIVE {DAILY_INCREMENTAL_LOADS}
SELECT {_WIDE_COLUMNS}, processing_date AS valid_from,
       lead(processing_date) OVER (PARTITION BY purchase_id ORDER BY processing_date) AS valid_to,
       valid_to IS NULL AS is_current
FROM history WHERE processing_date <= DATE '2023-07-15'
"""

_REPAIR_CUTOFFS = f"""
SELECT day, unnest([DATE '2023-06-30', {FOREVER}]) AS known_through
FROM ({EVENT_DAYS}) WHERE day <= DATE '2023-06-30'"""

LATE_EVENT_HISTORY_REPAIR = f"""
WITH {snapshots_at(_REPAIR_CUTOFFS)}, {contiguous_history(differs_from_day_before(BOOKING))},
sides AS (
    SELECT purchase_id, valid_from,
           any_value(content) FILTER (known_through < {FOREVER}) AS earlier,
           any_value(content) FILTER (known_through = {FOREVER}) AS later
    FROM (SELECT *, struct_pack(valid_to, {", ".join(BOOKING)}) AS content FROM history)
    GROUP BY purchase_id, valid_from)
SELECT purchase_id, valid_from,
       CASE WHEN earlier IS NULL THEN 'insert' WHEN later IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       unnest(coalesce(later, earlier))
FROM sides WHERE earlier IS DISTINCT FROM later
"""

_WIDENING_RULE = f"""{differs_from_day_before(BOOKING)} OR (day >= DATE '2023-05-01'
    AND {differs_from_day_before(("buyer_id", "producer_id", "purchase_status"))})"""

HISTORY_TRACKING_MIGRATION = f"""
WITH {snapshots_on(EVENT_DAYS)}, {contiguous_history(_WIDENING_RULE)}
SELECT {_BOOKED_COLUMNS}, if(day >= DATE '2023-05-01', purchase_status, NULL) AS purchase_status,
       valid_from, valid_to, is_current
FROM history
"""
