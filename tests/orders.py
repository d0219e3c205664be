"""Test data factories for order documents and items."""

import json

from tests.support import at, make_df

RAW_SCHEMA = "raw_id bigint, store_id bigint, loaded_at timestamp_ntz, src string"
ITEM_SCHEMA = (
    "id string, ts_received timestamp_ntz, store_id bigint, order_number string, order_date date, "
    "status string, customer_ref string, parent_id string, sku string, quantity bigint, "
    "price double, load_no int"
)


def make_order_document(order_id, received_at, *skus, **overrides):
    """Return the JSON for one order version, with one unit of each SKU."""
    products = [{"sku": sku, "quantity": 1, "price": 10.5} for sku in skus]
    ts_received = at(received_at)
    fields = {
        "id": order_id,
        "ts_received": str(ts_received),
        "date": str(ts_received.date()),
        "status": "paid",
    }
    return json.dumps({**fields, "products": products, **overrides})


def make_raw_df(spark, *documents, loaded="07-10 12:00", first_id=1):
    """Create a DataFrame of raw rows that share a load timestamp."""
    rows = [(first_id + n, 1, at(loaded), src) for n, src in enumerate(documents)]
    return make_df(spark, rows, RAW_SCHEMA).coalesce(1)


def make_item_row(
    order_id, received_at, sku="a", quantity=1, status="paid", day="06-01", load_no=1
):
    """Create a typed order item row with a price of 10."""
    ts_received = received_at and at(received_at)
    order_date = day and at(day).date()
    return (
        order_id,
        ts_received,
        1,
        None,
        order_date,
        status,
        None,
        None,
        sku,
        quantity,
        10.0,
        load_no,
    )
