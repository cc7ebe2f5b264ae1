"""Report tests beyond row comparisons: sort order, query plans, saved outputs and the CLI."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.rows import make_customer, item, order, product
from tests.support import load_rows, get_physical_plan, distinct_values
from tillwork import cli
from tillwork.plans import listing_reports, sales, shop_reports
from tillwork.registry import all_jobs

REPORT_MODULES = tuple(
    f"tillwork.plans.{name}"
    for name in ("shop_reports", "sales", "feed_checks", "feed_matching")
)


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (shop_reports.revenue_by_status, "total_revenue", True),
        (shop_reports.customers_with_orders, "customer_id", False),
        (shop_reports.order_lines, "order_id", False),
    ],
)
def test_reports_have_expected_sort_order(
    spark, odd_source, as_if_large, report, column, descending
):
    values = [row[column] for row in report(spark, odd_source).collect()]
    assert values == sorted(values, reverse=descending)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (
            shop_reports.customers_joined_in_year,
            "GreaterThanOrEqual(join_date,2024-01-01)",
        ),
        (
            shop_reports.customers_joined_in_year,
            "LessThanOrEqual(join_date,2024-12-31)",
        ),
        (shop_reports.costly_electronics, "GreaterThan(unit_price,2000.00)"),
        (shop_reports.uncancelled_orders_in_range, "Not(EqualTo(status,Cancelled))"),
        (
            shop_reports.delivered_revenue,
            "ReadSchema: struct<status:string,total_amount:decimal(12,2)>",
        ),
        (listing_reports.top_rated_listings, "GreaterThanOrEqual(rating,4.0)"),
        (listing_reports.preview_listings, "TakeOrderedAndProject"),
        (sales.category_monthly_sales, "EqualTo(status,Delivered)"),
        (sales.idle_stock, "ReadSchema: struct<order_id:bigint,product_id:bigint>"),
        (sales.top_products_per_category, "row_number(), 5, Partial"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, sample_source, as_if_large, report, expected
):
    assert expected in get_physical_plan(report(spark, sample_source))


@pytest.mark.parametrize(
    "report", [job for job in all_jobs().values() if job.__module__ in REPORT_MODULES]
)
def test_reports_avoid_python_udfs_cartesian_joins_and_forced_broadcasts(
    spark, odd_source, as_if_large, report
):
    plan = get_physical_plan(report(spark, odd_source))
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Cartesian", "Broadcast")
    )


def test_average_price_rounds_half_up_and_threshold_is_exclusive(spark, make_source):
    rounding_tie = [
        product(key, category="Pins", unit_price=Decimal("0.02" if key else "0.03"))
        for key in range(32)
    ]
    at_threshold = [
        product(40 + key, unit_price=Decimal(price))
        for key, price in enumerate((1000, 3000))
    ]
    source = make_source(shop_products=rounding_tie + at_threshold)
    average_prices = dict(shop_reports.category_average_price(spark, source).collect())
    assert average_prices == {"Pins": Decimal("0.020313"), "Electronics": 2000}
    assert shop_reports.costly_categories(spark, source).isEmpty()


def test_collation_ignores_case_and_accents_in_grouping_and_filters(spark, make_source):
    prices = {"Electronics": 1000, "électronics": 5000, "Electronics ": 9000}
    products = [
        product(price, category=name, unit_price=Decimal(price))
        for name, price in prices.items()
    ]
    source = make_source(
        shop_products=products, shop_customers=[make_customer(1, state="MAHARASHTRA")]
    )

    def run_collated(report):
        return report(spark, source, collation="UNICODE_CI_AI").collect()

    assert sorted(
        row.average_unit_price for row in run_collated(shop_reports.costly_categories)
    ) == [3000, 9000]
    assert [
        row.unit_price for row in run_collated(shop_reports.costly_electronics)
    ] == [5000]
    assert len(run_collated(shop_reports.state_customers_joined_in_year)) == 1


def test_collated_reports_are_case_and_accent_insensitive(
    spark, make_source, as_if_large
):
    def run_reports(state, categories, statuses):
        products = [
            product(i, category=name, unit_price=Decimal(i * 999))
            for i, name in enumerate(categories, 1)
        ]
        orders = [order(i, status=status) for i, status in enumerate(statuses)]
        source = make_source(
            shop_customers=[make_customer(1, state=state)],
            shop_products=products,
            shop_orders=orders,
        )
        return {
            row.report: row[1:]
            for row in shop_reports.collated_shop_reports(spark, source).collect()
        }

    statuses = ["DELIVERED", "cancelléd", "Delivered", "Cancelled"]
    baseline = run_reports(
        "Maharashtra",
        ["Glass", "Glass", "Electronics", "Glass", "Glass "],
        statuses[2:] * 2,
    )
    assert (
        run_reports(
            "MAHĀRASHTRA", ["Glaß", "GLASS", "électronics", "Glass", "glass "], statuses
        )
        == baseline
    )
    assert len(baseline) == 21
    assert (baseline["product_categories"], baseline["delivery_counts"]) == (
        (3, 0),
        (1, 4),
    )
    assert baseline["category_extreme_products"] == (4, (1 + 3 + 4 + 5) * 1000)


def test_saved_reports_overwrite_previous_output_even_when_empty(
    spark, odd_source, empty_source, output
):
    shop_reports.run_shop_reports(spark, odd_source, output=output)
    counts = dict(
        shop_reports.run_shop_reports(spark, empty_source, output=output).collect()
    )
    names = [report.__name__ for report in shop_reports.STANDARD_REPORTS]
    assert counts == {name: len(load_rows(output, name)) for name in names}
    assert counts["order_lines"] == 0


def test_cli_passes_options_and_saves_result(spark, make_source, output, capsys):
    source = make_source(
        shop_orders=[order(41, order_date=date(2020, 5, 5)), order(42)]
    )
    date_args = ["--first-day", "2020-01-01", "--last-day", "2020-12-31"]
    cli.main(
        [
            "orders_in_date_range",
            source,
            *date_args,
            "--save",
            f"{output}/found.parquet",
        ]
    )
    assert distinct_values(load_rows(output, "found"), "order_id") == {(41,)}
    assert "2020-05-05" in capsys.readouterr().out


def test_cli_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_join_and_aggregation_parallelism_scales_with_order_lines(
    spark, make_source, as_if_large, monkeypatch
):
    monkeypatch.setattr(sales, "ITEM_BYTES_PER_TASK", 4096, raising=False)
    for num_lines in (5_000, 20_000):
        source = make_source(
            shop_products=[product(i) for i in range(1000)],
            shop_orders=[order(i) for i in range(num_lines // 2)],
            shop_order_items=[
                item(i, order_id=i // 2, product_id=i % 1000) for i in range(num_lines)
            ],
        )
        sold_items_df = sales.read_sold_items(
            spark, source, sales.is_delivered(), of_product=["category"]
        )
        partition_sizes = (
            sold_items_df.selectExpr("spark_partition_id() task")
            .groupBy("task")
            .count()
            .collect()
        )
        assert max(row["count"] for row in partition_sizes) <= 1000
        report_df = sales.category_monthly_sales(spark, source)
        assert report_df.collect() == [
            ("Electronics", date(2024, 8, 1), num_lines // 2, num_lines, 10 * num_lines)
        ]
        assert not re.search(
            r"hashpartitioning\(category.*order_id", get_physical_plan(report_df)
        )
