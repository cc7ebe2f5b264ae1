"""Minimal in-memory reference implementation of inserts and transactions, applying batches sequentially."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from tests.support import load_rows
from tillwork.shop import DEFAULT_RUN_DATE


def _is_date(text):
    try:
        return re.fullmatch(r"\d{4}-\d\d-\d\d", text) and date.fromisoformat(text)
    except ValueError:
        return False


PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}
PARENT_TABLES = {"orders": ["customers"], "order_items": ["orders", "products"]}
DEFAULTS = {
    "is_premium": False,
    "stock_qty": 0,
    "status": "Pending",
    "discount_pct": Decimal("0.00"),
}
NULLABLE_COLUMNS = ("is_premium", "discount_pct")
TYPE_CHECKS = {
    **dict.fromkeys(
        ("first_name", "last_name", "city", "state", "category", "brand"),
        lambda text: len(text) <= 50,
    ),
    **dict.fromkeys(("email", "product_name"), lambda text: len(text) <= 100),
    **dict.fromkeys(("join_date", "order_date"), _is_date),
    **dict.fromkeys(("stock_qty", "quantity"), lambda units: -(2**31) <= units < 2**31),
    "status": lambda text: len(text) <= 20,
    "unit_price": lambda price: abs(price) < 10**8,
    "total_amount": lambda amount: abs(amount) < 10**10,
    "discount_pct": lambda percent: abs(percent) < 1000,
}
CHECK_CONSTRAINTS = {
    **dict.fromkeys(("unit_price", "quantity"), lambda number: number > 0),
    **dict.fromkeys(("total_amount", "stock_qty"), lambda number: number >= 0),
    "status": lambda text: text in ("Pending", "Shipped", "Delivered", "Cancelled"),
    "discount_pct": lambda percent: 0 <= percent <= 100,
}


class Run(NamedTuple):
    """Final tables, batch outcomes and constraint violations from a reference run.

    ``violations_if_first`` holds the violations each batch would have against the initial state.
    """

    tables: dict
    outcomes: list
    violations: list
    violations_if_first: list


def _get_unique_keys(table, row):
    """Yield ``(key, constraint type, column)`` for each non-null primary or unique key in a row."""
    if row[PRIMARY_KEYS[table]] is not None:
        yield (table, row[PRIMARY_KEYS[table]]), "primary_key", PRIMARY_KEYS[table]
    if table == "customers" and row["email"] is not None:
        decomposed_email = unicodedata.normalize("NFD", row["email"].lower())
        yield "".join(
            char for char in decomposed_email if not unicodedata.combining(char)
        ), "unique", "email"


def _apply_defaults(message):
    row = {
        name: value
        for name, value in message.items()
        if name not in ("sent_at", "omitted")
    }
    row |= {
        name: DEFAULTS.get(name) for name in message["omitted"] if row[name] is None
    }
    return (
        row | {"order_date": DEFAULT_RUN_DATE.isoformat()}
        if row.get("order_date") == "TODAY"
        else row
    )


def _find_violations(rows, existing_keys, stock):
    """Yield a batch's constraint violations, given the existing keys and, if tracked, the remaining stock."""
    batch_key_counts = Counter(
        value for table, row in rows for value, *_ in _get_unique_keys(table, row)
    )
    requested_qty = Counter()
    for _, row in rows:
        requested_qty[row.get("product_id")] += row.get("quantity") or 0
    for table, row in rows:
        failed_rules = [
            rule
            for value, *rule in _get_unique_keys(table, row)
            if value in existing_keys or batch_key_counts[value] > 1
        ]
        for name, value in row.items():
            if value is None:
                failed_rules += [
                    ("primary_key" if name == PRIMARY_KEYS[table] else "not_null", name)
                ] * (name not in NULLABLE_COLUMNS)
            else:
                checks = {
                    "type": TYPE_CHECKS.get(name),
                    "check": CHECK_CONSTRAINTS.get(name),
                }
                failed_rules += [
                    (kind, name)
                    for kind, check in checks.items()
                    if check and not check(value)
                ]
        for parent in PARENT_TABLES.get(table, []):
            key = parent, row[PRIMARY_KEYS[parent]]
            failed_rules += [("foreign_key", PRIMARY_KEYS[parent])] * (
                None not in key
                and key not in existing_keys
                and key not in batch_key_counts
            )
        violations = [
            (f"shop_{table}", kind, name, row[name]) for kind, name in failed_rules
        ]
        product_id = row.get("product_id")
        if (
            row.get("quantity") is not None
            and product_id in stock
            and stock[product_id] < requested_qty[product_id]
        ):
            violations.append(("shop_products", "check", "stock_qty", product_id))
        for *rule, value in violations:
            values = (
                row["row_id"],
                row["batch_id"],
                *rule,
                None if value is None else str(value),
            )
            yield dict(
                zip(
                    (
                        "row_id",
                        "batch_id",
                        "table_name",
                        "kind",
                        "column_name",
                        "value",
                    ),
                    values,
                )
            )


def run_batches(source, feed_tables, *, lower_stock=False, stored=None):
    """Apply the feeds for ``feed_tables`` in batch order, starting from ``stored`` or the source's base tables."""
    stored = stored or {
        table: load_rows(source, f"shop_{table}") for table in PRIMARY_KEYS
    }
    tables = {
        table: [row | {"batch_id": None} for row in rows]
        for table, rows in stored.items()
    }
    existing_keys = {
        value
        for table, rows in tables.items()
        for row in rows
        for value, *_ in _get_unique_keys(table, row)
    }
    stock = {
        row["product_id"]: row["stock_qty"] for row in tables["products"] if lower_stock
    }
    initial_state = set(existing_keys), dict(stock)
    batches = defaultdict(dict)
    for table in feed_tables:
        for message in load_rows(source, f"new_{table}"):
            batches[message["batch_id"]][table, message["row_id"]] = _apply_defaults(
                message
            )

    run = Run(tables, [], [], [])
    for batch_id, batch in sorted(batches.items()):
        rows = [(table, row) for (table, _), row in batch.items()]
        violations = list(_find_violations(rows, existing_keys, stock))
        row_counts = Counter(table for table, _ in rows)
        batch_stats = {
            "order_rows": row_counts["orders"],
            "item_rows": row_counts["order_items"],
        }
        run.outcomes.append(
            {"batch_id": batch_id, "committed": not violations, **batch_stats}
        )
        run.violations.extend(violations)
        run.violations_if_first.extend(_find_violations(rows, *initial_state))
        for table, row in [] if violations else rows:
            existing_keys.update(value for value, *_ in _get_unique_keys(table, row))
            if lower_stock and table == "order_items":
                stock[row["product_id"]] -= row["quantity"]
            del row["row_id"]
            tables[table].append(
                row
                | {
                    name: date.fromisoformat(row[name])
                    for name in row
                    if name.endswith("_date")
                }
            )
    if lower_stock:
        tables["products"] = [
            row | {"stock_qty": stock[row["product_id"]]} for row in stored["products"]
        ]
    return run


def post_transactions(source, stored=None):
    return run_batches(
        source, ["orders", "order_items"], lower_stock=True, stored=stored
    )
