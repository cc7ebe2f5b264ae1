"""Check that approximate results stay within their error bounds of the exact results."""

import math
from collections import Counter

from tests.support import load_rows, collect_rows, run_sql
from tillwork.operators.sketches import heavy_hitters
from tillwork.plans import estimates
from tillwork.plans.sales_sql import SOLD_ITEMS
from tillwork.shop import LISTING_MEASURES, TABLES


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact) and (
        exact > 0 or estimate == 0
    )


def test_approx_quantiles_are_within_rank_error(spark, any_source):
    listings = load_rows(any_source, "listings")
    rows = collect_rows(estimates.approx_listing_quantiles(spark, any_source))
    assert len(rows) == len(LISTING_MEASURES) * len(estimates.PERCENTILES)
    for row in rows:
        raw_values = (listing[row["column_name"]] for listing in listings)
        values = [
            value for value in raw_values if value is not None and not math.isnan(value)
        ]
        estimate, quantile = row["estimate"], row["percent"] / 100
        assert row["known_count"] == len(values)
        assert estimate in (values or [None])
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.001) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.001) * len(values) - 1
        )


def test_approx_cardinalities_are_within_tolerance(spark, any_source):
    tables = {table.name: load_rows(any_source, table.name) for table in TABLES}
    rows = collect_rows(estimates.approx_shop_cardinalities(spark, any_source))
    assert len(rows) == 25
    for row in rows:
        values = [
            value
            for record in tables[row["table_name"]]
            if (value := record[row["column_name"]]) is not None
        ]
        assert row["non_null_count"] == len(values)
        assert is_close(row["approx_distinct"], len(set(values)))


def test_approx_buyers_are_within_tolerance_and_deduplicated_across_years(
    spark, any_source
):
    expected_rows = run_sql(
        any_source,
        f"""
        SELECT category, coalesce(year(order_date)::TEXT, 'all') period, count(*) items,
               count(DISTINCT customer_id) buyers
        FROM {SOLD_ITEMS} WHERE status <> 'Cancelled' GROUP BY category, ROLLUP (year(order_date))
        """,
    ).to_pylist()
    rows = {
        (row.category, row.period): row
        for row in estimates.approx_category_buyers(spark, any_source).collect()
    }
    assert len(rows) == len(expected_rows)
    for expected in expected_rows:
        row = rows[expected["category"], expected["period"]]
        assert row["item_rows"] == expected["items"]
        assert is_close(row["approx_buyers"], expected["buyers"])


def test_approx_bestsellers_have_no_false_negatives_and_bounded_error(
    spark, any_source
):
    line_counts = Counter(
        row["product_id"] for row in load_rows(any_source, "shop_order_items")
    )
    total = line_counts.total()
    rows = collect_rows(estimates.approx_bestsellers(spark, any_source))
    assert {row["product_id"] for row in rows} >= {
        product for product, count in line_counts.items() if count >= total / 200
    }
    for row in rows:
        assert row["total_lines"] == total
        assert (
            line_counts[row["product_id"]]
            >= total / 400
            >= abs(row["approx_lines"] - line_counts[row["product_id"]])
        )


def test_heavy_hitters_finds_value_at_exact_threshold_among_many_rare_values(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id % 200 = 0, -1, if(id % 500 = 1, -2, id)) product"
    )
    assert [row.value for row in heavy_hitters(df, df.product, 0.005).collect()] == [-1]
