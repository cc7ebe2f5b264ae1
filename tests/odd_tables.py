"""Generate small synthetic tables with boundary values, constraint violations, duplicates and skewed keys."""

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.rows import (
    make_customer,
    item,
    make_listing,
    message,
    order,
    product,
    make_stock_change,
)
from tillwork.shop import LISTING_SCHEMA, MAX_STOCK, STATUSES

NAN = float("nan")

TEXTS = (
    *(
        None,
        "",
        " ",
        "plain",
        "Plain",
        "plain ",
        "NA",
        "Not Available",
        "#1",
        "é",
        "👍",
        "～",
    ),
    *(
        '"',
        'say "hi"',
        "a,b",
        "back\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
        "gap\n\nhere",
        "ends\r",
        "ends\n",
    ),
)
NUMERIC_STRINGS = (
    "",
    "7",
    "-3",
    "+12",
    "007",
    "2.5",
    ".5",
    "5.",
    "1e2",
    "nan",
    "NULL",
    "₹5",
    "1,000",
    "1d",
    "9" * 20,
)
FORMATTED_PRICES = ("₹1,23,45,678.90", "450", " $ 0.5 ", "₹", "12 off", "-3")
LOCATIONS = (
    "Maharashtra",
    "Maharashtra",
    "maharashtra",
    "Maharashtra ",
    "Goa",
    "",
    "a/b=c",
)
CATEGORIES = ("Electronics", "Electronics", "electronics", "Home", "Home ", "")
PRICES = tuple(
    map(
        Decimal,
        (
            "0.01",
            "999.99",
            "1000.00",
            "2000.00",
            "2000.01",
            "3000.00",
            "3000.01",
            "99999999.99",
        ),
    )
)
DATES = (
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 3, 31),
)
DATES += tuple(date(2024, 8, day) for day in (9, 10, 16, 17, 25, 26))

INVALID_DATES = (
    "2025-02-29",
    "2025-4-1",
    " 2025-04-01",
    "2025-04-01\n",
    "2025-04-01T00",
    "",
    "today",
    "0000-01-01",
)
NAMES = (None, "", "👍" * 50, "x" * 51, "x" * 50 + " ")

# Values at and beyond the constraint boundaries of each feed column.
BOUNDARY_VALUES = {
    **dict.fromkeys(
        ("first_name", "last_name", "city", "state", "category", "brand"), NAMES
    ),
    **dict.fromkeys(
        ("customer_id", "product_id", "order_id", "item_id"), (None, 1, -5, 2**63 - 1)
    ),
    **dict.fromkeys(
        ("join_date", "order_date"), (None, "TODAY", "2024-02-29", *INVALID_DATES)
    ),
    **dict.fromkeys(
        ("stock_qty", "quantity"),
        (None, 0, -1, MAX_STOCK, MAX_STOCK + 1, 2**63 - 1, -(2**63)),
    ),
    "email": (
        None,
        "C1@MAIL.example",
        "c2@máil.example",
        "c3@mail.example ",
        "x" * 100,
        "x" * 101,
    ),
    "product_name": (None, "x" * 100, "x" * 101),
    "is_premium": (None,),
    "status": (None, "pending", "Shipped ", "", "x" * 21),
    "unit_price": (
        None,
        *map(Decimal, ("0.00", "-50.00", "99999999.99", "100000000.00")),
    ),
    "total_amount": (
        None,
        *map(Decimal, ("0.00", "-0.01", "9999999999.99", "10000000000.00")),
    ),
    "discount_pct": (
        None,
        *map(Decimal, ("100.00", "100.01", "-0.01", "999.99", "1000.00")),
    ),
}
COLUMNS_WITH_DEFAULTS = ("is_premium", "stock_qty", "status", "discount_pct")


def generate_edge_case_tables(seed):
    """Return all eleven tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    return _generate_listings(rng) | _generate_base_tables(rng) | _generate_feeds(rng)


def _random_skewed_id(rng, max_id):
    """Return a random ID up to ``max_id``, sending a third of the draws to the hot key 1."""
    return 1 if rng.random() < 1 / 3 else rng.randint(1, max_id)


def _generate_listings(rng):
    string_columns = [
        field.name
        for field in LISTING_SCHEMA
        if field.dataType.simpleString() == "string"
    ]
    rows = [
        make_listing(
            rng.choice((None, *range(-3, 90))),
            initial_price=rng.choice(
                (None, NAN, 0.0, 1e-7, 12345678.9, rng.random() * 900)
            ),
            discount=rng.choice((None, NAN, rng.randint(0, 100), rng.randint(0, 100))),
            rating=rng.choice((None, NAN, 0.0, 3.9, 4.0, 5.0)),
            ratings_count=rng.choice((None, 0, 3, 10**12)),
            **{
                name: rng.choice(TEXTS + FORMATTED_PRICES * 4 * (name == "final_price"))
                for name in string_columns
            },
        )
        for _ in range(120)
    ]
    rows += (
        [rows[0]] * 60
        + [make_listing(None)] * 2
        + [make_listing(None, discount=NAN, videos="Not Available")]
    )

    def to_csv(records):
        lines = []
        for fields in [LISTING_SCHEMA.names, *records]:
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=rng.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
            ).writerow(fields)
            lines.append(
                buffer.getvalue()[:-2] + rng.choice(("\n", "\r\n", "\n\n", "\r\n\r\n"))
            )
        return "".join(lines).rstrip("\r\n") + rng.choice(("", "\n", "\r\n"))

    def generate_record():
        columns = [*LISTING_SCHEMA.names, "title", "title"][
            : rng.choice((13, 13, 13, 13, 2, 7, 12, 14, 15))
        ]
        return [
            rng.choice(
                ("", "None", *TEXTS) if name in string_columns else NUMERIC_STRINGS
            )
            for name in columns
        ]

    contents = [
        to_csv(generate_record() for _ in range(size)) for size in (0, 1, 40, 150)
    ]
    files = [
        {"file_id": file_id, "file_name": "../same name.csv", "content": content}
        for file_id, content in enumerate([*contents, contents[2]], -1)
    ]
    return {"listings": rows, "listing_files": files}


def _generate_base_tables(rng):
    """Generate base tables that satisfy primary key and NOT NULL constraints but may violate others."""

    def random_date():
        return rng.choice(
            (rng.choice(DATES), date(2024, 1, 1) + timedelta(rng.randint(0, 450)))
        )

    customers = [
        make_customer(
            key,
            city=rng.choice((*LOCATIONS, "y" * 60)),
            state=rng.choice(LOCATIONS),
            join_date=random_date(),
            is_premium=rng.choice((True, False, None)),
        )
        for key in range(1, 41)
    ]
    products = [
        product(
            key,
            category=rng.choice(CATEGORIES),
            unit_price=rng.choice(PRICES),
            stock_qty=rng.choice((0, 3, 12, 30, MAX_STOCK - 5, -2)) if key > 1 else 40,
        )
        for key in range(1, 26)
    ]
    orders = [
        order(
            key,
            customer_id=rng.choice((_random_skewed_id(rng, 30),) * 9 + (77,)),
            order_date=random_date(),
            status=rng.choice((*STATUSES, "Delivered", "Delivered", "delivered")),
            total_amount=Decimal(
                rng.choice(("0.00", "10.00", "2000.00", "9999999999.99", "-4.00"))
            ),
        )
        for key in range(1, 121)
    ]
    items = [
        item(
            key,
            order_id=rng.choice((_random_skewed_id(rng, 100),) * 19 + (777,)),
            product_id=rng.choice(
                (_random_skewed_id(rng, 4), _random_skewed_id(rng, 20)) * 9 + (77,)
            ),
            quantity=rng.choice((1, 1, 2, 7, MAX_STOCK)),
            unit_price=rng.choice(PRICES),
            discount_pct=rng.choice(
                (None, *map(Decimal, ("0.00", "12.50", "33.33", "50.00", "100.00")))
            ),
        )
        for key in range(1, 601)
    ]
    customers.append(make_customer(41, email="C40@mail.example"))
    return {
        "shop_customers": customers,
        "shop_products": products,
        "shop_orders": orders,
        "shop_order_items": items,
    }


def _generate_feeds(rng):
    def build_feed(rows):
        messages = []
        for row_id, (batch_id, row) in enumerate(rows, 1):
            omitted = [
                name
                for name in row
                if rng.random() < (0.3 if name in COLUMNS_WITH_DEFAULTS else 0.01)
            ]
            row |= {name: None for name in omitted if rng.random() < 0.8}
            if rng.random() < 0.2:
                name = rng.choice(list(row))
                row[name] = rng.choice(BOUNDARY_VALUES[name])
            seconds = batch_id * 1800 + rng.choice((0, 0, 600, 601, -600))
            messages.append(
                message(row_id, batch_id, row, omitted=omitted, seconds=seconds)
            )
        return simulate_redelivery(messages)

    def simulate_redelivery(messages):
        deliveries = (
            messages + rng.choices(messages, k=10) + messages[:1] * (len(messages) // 2)
        )
        return rng.sample(deliveries, len(deliveries))

    def random_batch_ids(max_rows):
        return [
            batch_id
            for batch_id in range(1, 121)
            for _ in range(rng.randint(0, max_rows))
        ]

    def random_email():
        return rng.choice(("n{}@mail.example", "N{}@mail.éxample")).format(
            rng.randint(1, 300)
        )

    def random_order_id(batch_id):
        return rng.choice(
            (1000 + batch_id,) * 6 + (997 + batch_id, 1002 + batch_id, batch_id)
        )

    def random_item(batch_id):
        order_id = rng.choice((random_order_id(batch_id), rng.randint(1, 120)))
        return item(
            rng.randint(1000, 1600),
            order_id=order_id,
            product_id=_random_skewed_id(rng, 12),
            quantity=rng.randint(1, 9),
        )

    quantities = (None, 0, MAX_STOCK, -MAX_STOCK - 1, *range(-14, 11))
    changes = [
        make_stock_change(
            row_id,
            rng.choice((_random_skewed_id(rng, 27),) * 9 + (None,)),
            rng.choice(quantities),
            rng.randint(0, 99),
        )
        for row_id in range(400)
    ]
    return {
        "new_customers": build_feed(
            (batch, make_customer(rng.randint(100, 400), email=random_email()))
            for batch in random_batch_ids(3)
        ),
        "new_products": build_feed(
            (batch, product(rng.randint(10, 200), stock_qty=batch))
            for batch in random_batch_ids(3)
        ),
        "new_orders": build_feed(
            (
                batch,
                order(random_order_id(batch), customer_id=_random_skewed_id(rng, 42)),
            )
            for batch in random_batch_ids(2)
        ),
        "new_order_items": build_feed(
            (batch, random_item(batch)) for batch in random_batch_ids(3)
        ),
        "stock_changes": simulate_redelivery(changes),
    }
