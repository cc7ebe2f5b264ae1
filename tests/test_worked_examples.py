"""Check jobs against hand-computed results on a small synthetic dataset that covers each job's boundary cases."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.rows import (
    make_customer,
    item,
    make_listing,
    message,
    order,
    product,
    make_stock_change,
)
from tests.support import write_source
from tillwork.registry import all_jobs
from tillwork.shop import LISTING_SCHEMA, MAX_STOCK

NAN = float("nan")
HEADER = ",".join(LISTING_SCHEMA.names)

SHOP_TABLES = {
    "shop_customers": [
        make_customer(
            1, city="Ash", state="North", join_date=date(2024, 1, 31), is_premium=True
        ),
        make_customer(
            2, city="Ash", state="South", join_date=date(2024, 2, 1), is_premium=None
        ),
        make_customer(3, city="Elm", state="North", join_date=date(2024, 1, 1)),
    ],
    "shop_products": [
        product(1, category="Home", unit_price=Decimal(1000), stock_qty=6),
        product(2, category="Home", unit_price=Decimal(1000), stock_qty=0),
        product(3, category="home ", unit_price=Decimal("3000.01"), stock_qty=2),
        product(4, category="Home", unit_price=Decimal(5), stock_qty=MAX_STOCK),
    ],
    "shop_orders": [
        order(
            1, customer_id=1, order_date=date(2024, 2, 1), total_amount=Decimal("0.10")
        ),
        order(
            2, customer_id=2, order_date=date(2024, 1, 26), total_amount=Decimal(2000)
        ),
        order(3, customer_id=1, order_date=date(2024, 2, 2), total_amount=Decimal(7)),
        order(
            4,
            customer_id=1,
            order_date=date(2024, 5, 1),
            total_amount=Decimal(0),
            status="Cancelled",
        ),
        order(
            5,
            customer_id=9,
            order_date=date(2024, 2, 2),
            total_amount=Decimal(1),
            status="delivered",
        ),
    ],
    "shop_order_items": [
        item(
            1,
            order_id=1,
            product_id=1,
            unit_price=Decimal("0.05"),
            discount_pct=Decimal(50),
        ),
        item(
            2,
            order_id=1,
            product_id=2,
            unit_price=Decimal("0.05"),
            discount_pct=Decimal(50),
        ),
        item(
            3,
            order_id=2,
            product_id=3,
            quantity=2,
            unit_price=Decimal(4000),
            discount_pct=Decimal(75),
        ),
        item(
            4,
            order_id=3,
            product_id=3,
            unit_price=Decimal("3000.01"),
            discount_pct=None,
        ),
        item(
            5,
            order_id=4,
            product_id=4,
            unit_price=Decimal(5),
            discount_pct=Decimal(100),
        ),
    ],
    "new_customers": [
        message(
            1,
            1,
            make_customer(
                1, email="Ç2@mail.example", city="", state=None, is_premium=None
            ),
            omitted=["state"],
        ),
        message(
            2,
            1,
            make_customer(7, email="x@mail.example", city="é" * 50, is_premium=None),
            omitted=["is_premium"],
        ),
        message(
            3,
            2,
            make_customer(
                None, email="X@mail.example", city="e" * 50 + " ", join_date="TODAY"
            ),
        ),
    ],
    "new_products": [
        message(
            1,
            1,
            product(8, unit_price=Decimal(0), stock_qty=None),
            omitted=["stock_qty"],
        ),
        message(2, 2, product(8, unit_price=Decimal(10**8), stock_qty=-(2**31) - 1)),
    ],
    "new_orders": [
        *[
            message(
                1,
                1,
                order(6, customer_id=1, order_date="TODAY", status=None),
                omitted=["status"],
            )
        ]
        * 2,
        message(
            2,
            2,
            order(
                7,
                customer_id=7,
                order_date="2025-02-29",
                status="Shipped ",
                total_amount=Decimal(0),
            ),
        ),
        message(
            3, 3, order(8, customer_id=None, status=None, total_amount=Decimal("-0.01"))
        ),
    ],
    "new_order_items": [
        *[
            message(
                1,
                1,
                item(
                    6, order_id=7, product_id=1, quantity=6, discount_pct=Decimal(100)
                ),
            )
        ]
        * 2,
        message(
            2,
            1,
            item(
                7, order_id=99, product_id=3, quantity=2, discount_pct=Decimal("100.01")
            ),
        ),
        message(3, 2, item(8, order_id=1, product_id=3, quantity=1, discount_pct=None)),
        message(
            4,
            3,
            item(9, order_id=1, product_id=1, quantity=2**31, discount_pct=None),
            omitted=["discount_pct"],
        ),
    ],
    "stock_changes": [
        *[make_stock_change(1, 1, -9)] * 2,
        make_stock_change(2, 1, 3),
        make_stock_change(3, 2, -1),
        make_stock_change(4, 4, 1),
        make_stock_change(5, 3, None),
        make_stock_change(6, None, 5),
    ],
    "listings": [
        make_listing(
            1,
            rating=4.0,
            initial_price=200.0,
            ratings_count=2,
            final_price="₹150.00",
            discount=26.0,
        ),
        make_listing(
            2,
            rating=0.0,
            seller_name="Not Available",
            initial_price=200.0,
            final_price="150",
            discount=26.5,
        ),
        make_listing(
            3,
            rating=NAN,
            seller_name="Loom",
            initial_price=2000.0,
            final_price="₹1,000",
            discount=NAN,
        ),
        make_listing(4, rating=3.0, seller_name="Loom", category="Hats"),
    ],
    "listing_files": [
        {
            "file_id": 5,
            "file_name": "again.csv",
            "content": f"{HEADER}\n1,,,,,,3,,,Loom\n2,,,,,,5,,,loom",
        },
        {
            "file_id": 4,
            "file_name": "first.csv",
            "content": f"{HEADER}\n1,,,,,,3,,,Loom\n2,,,,,,5,,,loom",
        },
        {"file_id": 6, "file_name": "first.csv", "content": HEADER},
    ],
}

# Expected rows per job, pipe-delimited, with "-" for null.
EXPECTED = {
    "check_required_values": [
        "new_customers|1|state",
        "new_orders|3|customer_id",
        "new_orders|3|status",
    ],
    "check_value_rules": [
        "new_products|1|unit_price",
        "new_products|2|stock_qty",
        "new_orders|2|status",
        "new_orders|3|total_amount",
        "new_order_items|2|discount_pct",
    ],
    "check_type_bounds": [
        "new_customers|3|city|too_long",
        "new_customers|3|join_date|not_a_date",
        "new_products|2|unit_price|out_of_range",
        "new_products|2|stock_qty|out_of_range",
        "new_orders|2|order_date|not_a_date",
        "new_order_items|4|quantity|out_of_range",
    ],
    "check_primary_keys": [
        "shop_customers|1|1|1",
        "shop_customers|-|0|1",
        "shop_products|8|0|2",
    ],
    "check_unique_emails": [
        "1|1|Ç2@mail.example|1|1",
        "2|7|x@mail.example|0|2",
        "3|-|X@mail.example|0|2",
    ],
    "check_foreign_keys": ["new_order_items|2|order_id|99"],
    "apply_defaults": [
        "new_customers|1|is_premium|-|False",
        "new_customers|2|is_premium|false|True",
        "new_customers|3|is_premium|false|False",
        "new_products|1|stock_qty|0|True",
        "new_products|2|stock_qty|-2147483649|False",
        "new_orders|1|status|Pending|True",
        "new_orders|2|status|Shipped |False",
        "new_orders|3|status|-|False",
        "new_order_items|1|discount_pct|100.00|False",
        "new_order_items|2|discount_pct|100.01|False",
        "new_order_items|3|discount_pct|-|False",
        "new_order_items|4|discount_pct|0.00|True",
    ],
    "incoming_orders_with_customers": [
        "1|6|1|Mira|Tovan|10.00",
        "2|7|7|-|-|0.00",
        "3|8|-|-|-|-0.01",
    ],
    "match_customers_and_incoming_orders": [
        "1|1|Mira|Tovan|6|10.00|both",
        "2|-|Mira|Tovan|-|-|customer_only",
        "3|-|Mira|Tovan|-|-|customer_only",
        "7|2|-|-|7|0.00|order_only",
        "-|3|-|-|8|-0.01|order_only",
    ],
    "city_status_combinations": ["Ash|-", "Elm|-", "-|Shipped ", "-|-"],
    "order_total_mismatches": [
        "3|7.00|1|3000.01|3000.01|-2993.01",
        "5|1.00|0|0.00|0.00|1.00",
    ],
    "customer_order_summary": [
        "1|3|2|1|7.10|2024-02-01|2024-05-01",
        "2|1|1|0|2000.00|2024-01-26|2024-01-26",
        "3|0|0|0|0.00|-|-",
    ],
    "revenue_by_place": [
        "city|North|Ash|1|2|7.10",
        "city|South|Ash|1|1|2000.00",
        "state|North|-|1|2|7.10",
        "state|South|-|1|1|2000.00",
        "all|-|-|2|3|2007.10",
    ],
    "daily_revenue_trend": [
        "2024-01-26|1|2000.00|2000.00|2000.00",
        "2024-02-01|1|0.10|2000.10|2000.10",
        "2024-02-02|1|7.00|7.10|2007.10",
    ],
    "category_monthly_sales": [
        "Home|2024-02-01|1|2|0.05",
        "home |2024-01-01|1|2|2000.00",
        "home |2024-02-01|1|1|3000.01",
    ],
    "top_products_per_category": [
        "Home|1|1|Lamp 1|1|0.03",
        "Home|2|2|Lamp 2|1|0.03",
        "home |1|3|Lamp 3|3|5000.01",
    ],
    "price_tier_sales_by_membership": [
        "Mid-Range|premium|1|2|0.05",
        "Premium|unknown|1|2|2000.00",
        "Premium|premium|1|1|3000.01",
    ],
    "selling_price_deviations": [
        "1|1000.00|1|1|0|0.05|999.95",
        "2|1000.00|1|1|0|0.05|999.95",
        "3|3000.01|2|0|1|3000.01|-1999.98",
    ],
    "idle_stock": ["1|Home|6|6000.00|2024-02-01", "4|Home|2147483647|10737418235.00|-"],
    "stock_cover": ["3|2|1|180.0"],
    "join_cohort_activity": ["2024-01-01|1|2|1|0.5"],
    "category_extreme_products": [
        "1|Home|Lamp 1|1000.00|True|False",
        "2|Home|Lamp 2|1000.00|True|False",
        "3|home |Lamp 3|3000.01|True|True",
        "4|Home|Lamp 4|5.00|False|True",
    ],
    "merge_stock_changes": [
        "1|6|-6|0|False",
        "2|0|-1|0|True",
        "3|2|0|2|False",
        "4|2147483647|1|2147483647|True",
    ],
    "stock_shortfall": ["3|2|3|1|2"],
    "seller_scorecard": ["Not Available|2|1|2.0|400.0", "Loom|2|0|3.0|-"],
    "spelling_variants": ["shop_products|category|home |Home|1"],
    "listing_discount_conflicts": ["2|200.0|150|26.5|25.0", "3|2000.0|₹1,000|-|50.0"],
    "redelivered_files": ["5|again.csv|4"],
    "listing_delivery_drift": [
        "listing_id|0.0|0.0|-",
        "rating|0.25|0.0|0.5",
        "seller_name|0.25|0.0|0.5",
        "category|0.75|1.0|-",
        "initial_price|0.25|1.0|-",
        "final_price|0.25|1.0|-",
        "discount|0.5|1.0|-",
        "ratings_count|0.75|1.0|-",
        *(
            f"{name}|1.0|1.0|-"
            for name in "title what_customers_said videos seller_information variations".split()
        ),
    ],
}
OPTIONS = {"stock_cover": {"days": 90}}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("worked"), SHOP_TABLES)


def count_formatted_rows(df):
    return Counter(
        "|".join("-" if value is None else str(value) for value in row)
        for row in df.collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, source, name):
    assert count_formatted_rows(
        all_jobs()[name](spark, source, **OPTIONS.get(name, {}))
    ) == Counter(EXPECTED[name])


def test_constraint_report_counts_existing_and_incoming_violations(spark, source):
    report_df = all_jobs()["constraint_report"](spark, source)
    expected_kind_counts = {
        "primary_key": 4,
        "unique": 1,
        "not_null": 19,
        "check": 7,
        "foreign_key": 3,
        "type": 17,
    }
    assert Counter(row.kind for row in report_df.collect()) == expected_kind_counts
    assert not any("/new_" in file for file in report_df.inputFiles())
    assert set(count_formatted_rows(report_df.filter("violations > 0"))) == {
        "shop_customers|primary_key|customer_id|-|3",
        "shop_customers|unique|email|-|4",
        "shop_customers|not_null|state|-|1",
        "shop_customers|type|city|-|1",
        "shop_customers|type|join_date|-|1",
        "shop_products|primary_key|product_id|-|2",
        "shop_products|check|unit_price|-|1",
        "shop_products|type|unit_price|-|1",
        "shop_products|check|stock_qty|-|1",
        "shop_products|type|stock_qty|-|1",
        "shop_orders|foreign_key|customer_id|shop_customers|1",
        "shop_orders|not_null|customer_id|-|1",
        "shop_orders|type|order_date|-|1",
        "shop_orders|not_null|status|-|1",
        "shop_orders|check|status|-|2",
        "shop_orders|check|total_amount|-|1",
        "shop_order_items|foreign_key|order_id|shop_orders|1",
        "shop_order_items|type|quantity|-|1",
        "shop_order_items|check|discount_pct|-|1",
    }
