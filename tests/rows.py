"""Factories for valid test rows with overridable fields. All names and addresses are fictional."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from tillwork.shop import LISTING_SCHEMA

START_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)


def make_listing(listing_id, **values):
    return dict.fromkeys(LISTING_SCHEMA.names) | {"listing_id": listing_id} | values


def make_customer(customer_id, **values):
    return {
        "customer_id": customer_id,
        "first_name": "Mira",
        "last_name": "Tovan",
        "email": f"c{customer_id}@mail.example",
        "city": "Pune",
        "state": "Maharashtra",
        "join_date": date(2024, 1, 1),
        "is_premium": False,
    } | values


def product(product_id, **values):
    return {
        "product_id": product_id,
        "product_name": f"Lamp {product_id}",
        "category": "Electronics",
        "brand": "Brightly",
        "unit_price": Decimal("10.00"),
        "stock_qty": 10,
    } | values


def order(order_id, **values):
    return {
        "order_id": order_id,
        "customer_id": 1,
        "order_date": date(2024, 8, 15),
        "status": "Delivered",
        "total_amount": Decimal("10.00"),
    } | values


def item(item_id, **values):
    return {
        "item_id": item_id,
        "order_id": 1,
        "product_id": 1,
        "quantity": 1,
        "unit_price": Decimal("10.00"),
        "discount_pct": Decimal("0.00"),
    } | values


def message(row_id, batch_id, row, *, omitted=(), seconds=0):
    """Wrap a row in a feed message envelope, converting its dates to ISO strings."""
    payload = {
        name: value.isoformat() if isinstance(value, date) else value
        for name, value in row.items()
    }
    envelope = {
        "row_id": row_id,
        "batch_id": batch_id,
        "sent_at": START_TIME + timedelta(seconds=seconds),
    }
    return envelope | payload | {"omitted": list(omitted)}


def feed(*batches):
    """Build feed messages from batches of rows, assigning batch and row IDs starting at 1."""
    rows = [
        (batch_id, row) for batch_id, batch in enumerate(batches, 1) for row in batch
    ]
    return [
        message(row_id, batch_id, row) for row_id, (batch_id, row) in enumerate(rows, 1)
    ]


def make_stock_change(row_id, product_id, qty_change, seconds=0):
    sent_at = START_TIME + timedelta(seconds=seconds)
    return {
        "row_id": row_id,
        "sent_at": sent_at,
        "product_id": product_id,
        "qty_change": qty_change,
    }
