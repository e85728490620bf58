"""Schemas of the tables written by the load jobs."""

from __future__ import annotations

from tillbook.functions.money import AMOUNT_TYPE, PRICE_TYPE

# Purchase schema for the replay job.
BOOKED_PURCHASE = {
    "purchase_id": "bigint",
    "buyer_id": "bigint",
    "producer_id": "bigint",
    "product_id": "bigint",
    "subsidiary": "string",
    "item_quantity": "int",
    "unit_price": PRICE_TYPE,
    "item_gmv": AMOUNT_TYPE,
}

# Purchase schema for the incremental job: all attributes, with ids as strings.
WIDE_PURCHASE = {
    "purchase_id": "string",
    "buyer_id": "string",
    "producer_id": "string",
    "prod_item_id": "string",
    "product_id": "string",
    "subsidiary": "string",
    "purchase_status": "string",
    "release_date": "timestamp_ntz",
    "order_date": "timestamp_ntz",
    "item_quantity": "int",
    "unit_price": PRICE_TYPE,
    "item_gmv": AMOUNT_TYPE,
}

VALIDITY = {"valid_from": "date", "valid_to": "date", "is_current": "boolean"}

# Monthly GMV per subsidiary as of a closing date.
CLOSING = {
    "as_of_date": "date",
    "reference_month": "date",
    "subsidiary": "string",
    "monthly_gmv": AMOUNT_TYPE,
}

FACT_PURCHASE = {
    "transaction_date": "date",
    "purchase_id": "bigint",
    "subsidiary": "string",
    "item_quantity": "int",
    "unit_price": PRICE_TYPE,
    "item_gmv": PRICE_TYPE,
}

# Purchase schema consolidated across all years. Ids are unique only within a source.
CONSOLIDATED_PURCHASE = {
    "source": "string",
    "purchase_id": "bigint",
    "buyer_id": "bigint",
    "producer_id": "bigint",
    "product_id": "bigint",
    "subsidiary": "string",
    "order_date": "date",
    "release_date": "date",
    "item_quantity": "int",
    "unit_price": PRICE_TYPE,
    "item_gmv": AMOUNT_TYPE,
}
