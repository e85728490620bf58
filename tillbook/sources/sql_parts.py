"""Common table expressions (CTEs) for the `expected_sql` modules.

Those modules define each query's expected result in DuckDB SQL, over views named after the tables.
They are deliberately naive, using date spines and recursion, so that the tests compare the Spark
jobs against a reference implementation that shares none of their optimizations.
"""

from __future__ import annotations

from collections.abc import Sequence

FOREVER = "DATE '9999-12-31'"
BOOKING = ("product_id", "subsidiary", "item_quantity", "unit_price")
ALL_ATTRIBUTE_COLUMNS = (
    "prod_item_id",
    "order_date",
    "release_date",
    "purchase_status",
    "buyer_id",
    "producer_id",
    *BOOKING,
)


def valid_day(expr: str) -> str:
    """Return SQL that parses `expr` as a date, yielding null unless it is exactly yyyy-MM-dd."""
    well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN {well_formed} AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"


def amount(quantity: str, price: str) -> str:
    """Return a SQL expression for the exact decimal product of `quantity` and `price`."""
    return f"(({quantity}) * ({price})::DECIMAL(28,2))::DECIMAL(38,2)"


def texts(columns: Sequence[str], prefix: str = "") -> str:
    """Return a SQL list of the columns cast to strings, with nulls as empty strings."""
    return (
        "["
        + ", ".join(f"coalesce({prefix}{name}::VARCHAR, '')" for name in columns)
        + "]"
    )


def sha256_of(columns: Sequence[str], prefix: str = "") -> str:
    """Return a SQL expression that hashes the columns for change detection."""
    return f"sha256(array_to_string({texts(columns, prefix)}, '||'))"


def days_between(start_date: str, end_date: str) -> str:
    """Return a query with one `day` row per date from `start_date` to `end_date`, inclusive."""
    return f"SELECT unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE AS day"


def listed_days(*days: str) -> str:
    """Return a query with one `day` row per given date."""
    return f"SELECT unnest({list(days)})::DATE AS day"


def _usable_events_sql(table: str, tiebreak_columns: str) -> str:
    tiebreak_order = ", ".join(
        f"{name} NULLS FIRST" for name in tiebreak_columns.split()
    )
    return f"""
    SELECT *, row_number() OVER (
        ORDER BY transaction_datetime, {tiebreak_order}, transaction_date, landing_date, purchase_id
    ) AS recency
    FROM (SELECT * REPLACE ({valid_day("transaction_date")} AS transaction_date) FROM {table})
    WHERE purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL
      AND transaction_date IS NOT NULL"""


_PURCHASE_COLUMNS = "buyer_id producer_id product_id prod_item_id release_date order_date purchase_status"

# The usable events of each feed, ranked so that the latest has the highest `recency`.
USABLE_EVENTS = f"""
p AS MATERIALIZED ({_usable_events_sql("purchase_events", _PURCHASE_COLUMNS)}),
i AS MATERIALIZED (
    {_usable_events_sql("product_item_events", "product_id prod_item_id item_quantity purchase_value")}),
e AS MATERIALIZED ({_usable_events_sql("extra_info_events", "subsidiary")}),
all_events AS (
    SELECT purchase_id, transaction_date, landing_date, recency AS p_recency FROM p
    UNION ALL BY NAME
    SELECT purchase_id, transaction_date, landing_date, recency AS i_recency FROM i
    UNION ALL BY NAME
    SELECT purchase_id, transaction_date, landing_date, recency AS e_recency FROM e)"""

_MAX_RECENCY = "max(p_recency) AS p_recency, max(i_recency) AS i_recency, max(e_recency) AS e_recency"
_JOIN_LATEST = """
    LEFT JOIN p ON p.recency = p_recency
    LEFT JOIN i ON i.recency = i_recency
    LEFT JOIN e ON e.recency = e_recency"""


def snapshots_at(cutoffs_sql: str) -> str:
    """Build `states` (any feed) and `snapshots` CTEs for each `day` and `known_through` cutoff."""
    return f"""{USABLE_EVENTS},
states AS (
    SELECT day, known_through, n.purchase_id, buyer_id, producer_id, release_date, order_date,
           purchase_status, coalesce(p.prod_item_id, i.prod_item_id) AS prod_item_id,
           i.product_id, item_quantity, purchase_value AS unit_price, subsidiary,
           {amount("item_quantity", "purchase_value")} AS item_gmv,
           p.transaction_date AS purchase_event_date, first_date,
           greatest(p.transaction_datetime, i.transaction_datetime, e.transaction_datetime)
               AS updated_at,
           p_recency IS NOT NULL AS has_purchase, i_recency IS NOT NULL AS has_item,
           e_recency IS NOT NULL AS has_extra
    FROM (
        SELECT day, known_through, purchase_id, min(transaction_date) AS first_date, {_MAX_RECENCY}
        FROM ({cutoffs_sql}) JOIN all_events ON transaction_date <= day AND landing_date <= known_through
        GROUP BY day, known_through, purchase_id) n {_JOIN_LATEST}),
snapshots AS (SELECT * FROM states WHERE has_purchase)"""


def snapshots_on(days_sql: str) -> str:
    """Build `states` and `snapshots` CTEs per `day` in `days_sql`, with no landing date cutoff."""
    return snapshots_at(f"SELECT day, {FOREVER} AS known_through FROM ({days_sql})")


FINAL_SNAPSHOT = snapshots_on(f"SELECT {FOREVER} AS day")
EVENT_DAYS = "SELECT DISTINCT transaction_date AS day FROM all_events"
YEAR_TO_DATE = days_between("DATE '2023-01-01'", "DATE '2023-07-31'")

RAW_EVENTS = """
raw_events AS (
    SELECT 'purchase' AS feed, * FROM purchase_events
    UNION ALL BY NAME SELECT 'product_item' AS feed, * FROM product_item_events
    UNION ALL BY NAME SELECT 'extra_info' AS feed, * FROM extra_info_events),
landing_days AS (
    SELECT unnest(generate_series(min(landing_date), max(landing_date), INTERVAL 1 DAY))::DATE
        AS day
    FROM raw_events)"""


def differs_from_day_before(columns: Sequence[str]) -> str:
    """Return a `contiguous_history` predicate that detects changes since the previous snapshot."""
    return f"{texts(columns)} IS DISTINCT FROM lag({texts(columns)}) OVER daily"


def contiguous_history(new_version_condition: str) -> str:
    """Build an SCD2 `history` CTE from the matching `snapshots` rows, each valid until the next."""
    return f"""
history AS (
    SELECT *, day AS valid_from, lead(day) OVER daily AS valid_to,
           lead(day) OVER daily IS NULL AS is_current
    FROM (
        SELECT * FROM snapshots
        WINDOW daily AS (PARTITION BY known_through, purchase_id ORDER BY day)
        QUALIFY {new_version_condition})
    WINDOW daily AS (PARTITION BY known_through, purchase_id ORDER BY day))"""


def _state_struct(expr_template: str) -> str:
    fields = (
        f"{name}: {expr_template.format(name)}"
        for name in (*ALL_ATTRIBUTE_COLUMNS, "transaction_date")
    )
    return "{" + ", ".join(fields) + "}"


def _with_fallbacks(state: str) -> str:
    return f"""struct_update({state},
        prod_item_id := coalesce(({state}).prod_item_id, spare_item),
        transaction_date := coalesce(({state}).transaction_date, spare_date))"""


def sequential_loads_sql(schedule_sql: str, arrival_filter: str = "true") -> str:
    """Build CTEs that simulate loading each `landing_date` of `schedule_sql` in `turn` order.

    Only events matching `arrival_filter` are loaded. Each recursive step applies one load per
    purchase. `loaded` holds that load's state and the latest version; `history` holds all versions.
    """
    return f"""{USABLE_EVENTS}, {RAW_EVENTS},
updates AS MATERIALIZED (
    SELECT n.purchase_id, n.landing_date, buyer_id, producer_id, p.prod_item_id, release_date,
           order_date, purchase_status, p.transaction_date, i.product_id, item_quantity,
           purchase_value AS unit_price, subsidiary, i.prod_item_id AS spare_item,
           coalesce(i.transaction_date, e.transaction_date) AS spare_date, turn,
           row_number() OVER (PARTITION BY n.purchase_id ORDER BY turn) AS step
    FROM (SELECT purchase_id, landing_date, turn, {_MAX_RECENCY}
          FROM all_events JOIN ({schedule_sql}) USING (landing_date) WHERE {arrival_filter} GROUP BY 1, 2, 3) n
    {_JOIN_LATEST}),
loaded AS (
    SELECT purchase_id, landing_date, turn, step, state, state AS last_version, true AS is_version
    FROM (SELECT *, {_with_fallbacks(_state_struct("{0}"))} AS state FROM updates WHERE step = 1)
    UNION ALL
    SELECT purchase_id, landing_date, turn, step, state, if(changed, state, last_version), changed
    FROM (
        SELECT u.purchase_id, u.landing_date, u.turn, u.step, last_version,
               {_with_fallbacks(_state_struct("coalesce(u.{0}, last_version.{0})"))} AS state,
               {texts(ALL_ATTRIBUTE_COLUMNS, "(state).")} <> {texts(ALL_ATTRIBUTE_COLUMNS, "last_version.")} AS changed
        FROM (SELECT purchase_id, step, last_version FROM loaded) l
        JOIN updates u ON u.purchase_id = l.purchase_id AND u.step = l.step + 1)),
history AS (
    SELECT *, coalesce({amount("item_quantity", "unit_price")}, 0) AS item_gmv,
           lead(processing_date) OVER loads AS closed_on,
           lead(transaction_date) OVER loads AS next_date,
           lead(processing_date) OVER loads IS NULL AS is_current
    FROM (SELECT purchase_id, turn, landing_date AS processing_date, unnest(state)
          FROM loaded WHERE is_version)
    WINDOW loads AS (PARTITION BY purchase_id ORDER BY turn))"""


DAILY_LOAD_SCHEDULE = "SELECT day AS landing_date, day AS turn FROM landing_days"

# One load per day, in date order. `daily_states` holds each purchase's state for every day.
DAILY_INCREMENTAL_LOADS = f"""{sequential_loads_sql(DAILY_LOAD_SCHEDULE)},
daily_states AS (
    SELECT *, coalesce({amount("item_quantity", "unit_price")}, 0) AS item_gmv
    FROM (
        SELECT day, purchase_id, unnest(if(day = landing_date, state, last_version))
        FROM (SELECT day, purchase_id, max(step) AS step
              FROM landing_days JOIN updates ON landing_date <= day GROUP BY day, purchase_id)
        JOIN loaded USING (purchase_id, step)))"""

# Each purchase row joined to every item row with the same join key.
SALES_PAIRS = f"""
pairs AS (
    SELECT *, {amount("puritem_quantity", "purchase_value")} AS amount
    FROM purchase JOIN product_item USING (prod_item_id, prod_item_partition))"""

TIMED_PURCHASE_EVENTS = """
timed AS (
    SELECT * FROM purchase_events
    WHERE purchase_id IS NOT NULL AND transaction_datetime IS NOT NULL)"""

# One row per interval of unchanged purchase status, with the next interval's status and start.
STATUS_INTERVALS = f"""{TIMED_PURCHASE_EVENTS},
stays AS (
    SELECT *, lead(status) OVER in_time AS next_status, lead(instant) OVER in_time AS next_instant
    FROM (
        SELECT purchase_id, transaction_datetime AS instant, max(purchase_status) AS status
        FROM timed WHERE purchase_status <> '' GROUP BY purchase_id, instant
        QUALIFY status IS DISTINCT FROM
            lag(status) OVER (PARTITION BY purchase_id ORDER BY instant))
    WINDOW in_time AS (PARTITION BY purchase_id ORDER BY instant))"""
