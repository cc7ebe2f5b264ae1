"""DuckDB SQL equivalents of the shop reports."""

ALL_CUSTOMERS = "FROM shop_customers"

CUSTOMER_DIRECTORY = "SELECT first_name, last_name, city FROM shop_customers"

CUSTOMERS_JOINED_IN_YEAR = "FROM shop_customers WHERE year(join_date) = 2024"

STATE_CUSTOMERS_JOINED_IN_YEAR = f"{CUSTOMERS_JOINED_IN_YEAR} AND state = 'Maharashtra'"

PRODUCT_CATEGORIES = "SELECT DISTINCT category FROM shop_products"

COSTLY_ELECTRONICS = (
    "FROM shop_products WHERE category = 'Electronics' AND unit_price > 2000"
)

PRICE_TIERS = """
SELECT product_name, unit_price,
       CASE WHEN unit_price < 1000 THEN 'Budget' WHEN unit_price <= 3000 THEN 'Mid-Range' ELSE 'Premium' END price_tier
FROM shop_products
"""

# DuckDB divides decimals as doubles, so round the average using integer arithmetic in millionths.
CATEGORY_AVERAGE_PRICE = """
SELECT category,
       (((sum(unit_price) * 2000000)::HUGEINT + count(*)) // (2 * count(*)) * 0.000001)::DECIMAL(14, 6)
           AS average_unit_price
FROM shop_products GROUP BY ALL
"""

COSTLY_CATEGORIES = f"FROM ({CATEGORY_AVERAGE_PRICE}) WHERE average_unit_price > 2000"

CATEGORY_PRICE_RANGE = """
SELECT category, max(unit_price) highest_price, min(unit_price) lowest_price FROM shop_products GROUP BY ALL
"""

CATEGORY_EXTREME_PRODUCTS = """
SELECT product_id, category, product_name, unit_price,
       unit_price = max(unit_price) OVER (PARTITION BY category) is_dearest,
       unit_price = min(unit_price) OVER (PARTITION BY category) is_cheapest
FROM shop_products QUALIFY is_dearest OR is_cheapest
"""

DELIVERED_ORDERS = "FROM shop_orders WHERE status = 'Delivered'"

ORDERS_IN_DATE_RANGE = (
    "FROM shop_orders WHERE order_date BETWEEN DATE '2024-08-10' AND DATE '2024-08-25'"
)

UNCANCELLED_ORDERS_IN_RANGE = f"{ORDERS_IN_DATE_RANGE} AND status <> 'Cancelled'"

ORDER_COUNT = "SELECT count(*) total_orders FROM shop_orders"

DELIVERED_REVENUE = f"SELECT sum(total_amount) total_revenue {DELIVERED_ORDERS}"

DELIVERY_COUNTS = """
SELECT sum((status = 'Delivered')::INT)::BIGINT delivered_orders,
       sum((status <> 'Delivered')::INT)::BIGINT not_delivered_orders
FROM shop_orders
"""

REVENUE_BY_STATUS = """
SELECT status, count(*) total_orders, sum(total_amount) total_revenue FROM shop_orders GROUP BY ALL ORDER BY 3 DESC
"""

ORDERS_WITH_CUSTOMERS = """
SELECT order_id, order_date, first_name, last_name, total_amount
FROM shop_orders JOIN shop_customers USING (customer_id)
"""

CUSTOMERS_WITH_ORDERS = """
SELECT customer_id, first_name, last_name, order_id, order_date, status, total_amount
FROM shop_customers LEFT JOIN shop_orders USING (customer_id) ORDER BY customer_id
"""

ORDER_LINES = """
SELECT order_id, product_name, quantity, item.unit_price, discount_pct
FROM shop_order_items item JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id) ORDER BY order_id
"""

_STANDARD_REPORTS = {
    "all_customers": ALL_CUSTOMERS,
    "customer_directory": CUSTOMER_DIRECTORY,
    "customers_joined_in_year": CUSTOMERS_JOINED_IN_YEAR,
    "state_customers_joined_in_year": STATE_CUSTOMERS_JOINED_IN_YEAR,
    "product_categories": PRODUCT_CATEGORIES,
    "costly_electronics": COSTLY_ELECTRONICS,
    "price_tiers": PRICE_TIERS,
    "category_average_price": CATEGORY_AVERAGE_PRICE,
    "costly_categories": COSTLY_CATEGORIES,
    "category_price_range": CATEGORY_PRICE_RANGE,
    "delivered_orders": DELIVERED_ORDERS,
    "orders_in_date_range": ORDERS_IN_DATE_RANGE,
    "uncancelled_orders_in_range": UNCANCELLED_ORDERS_IN_RANGE,
    "order_count": ORDER_COUNT,
    "delivered_revenue": DELIVERED_REVENUE,
    "delivery_counts": DELIVERY_COUNTS,
    "revenue_by_status": REVENUE_BY_STATUS,
    "orders_with_customers": ORDERS_WITH_CUSTOMERS,
    "customers_with_orders": CUSTOMERS_WITH_ORDERS,
    "order_lines": ORDER_LINES,
}

RUN_SHOP_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' report, count(*) row_count FROM ({query})"
    for name, query in _STANDARD_REPORTS.items()
)


def _normalize_spelling_sql(table: str, column: str, *canonical_values: str) -> str:
    """Build a CTE that normalizes a column's case and accents, mapping matches to the reports' canonical values."""
    normalized = f"strip_accents(lower({column}))"
    cases = " ".join(
        f"WHEN '{value.lower()}' THEN '{value}'" for value in canonical_values
    )
    return f"{table} AS (SELECT * REPLACE (CASE {normalized} {cases} ELSE {normalized} END AS {column}) FROM main.{table})"


_REPORT_METRICS = " UNION ALL ".join(
    f"""
SELECT '{name}' report, (SELECT count(*) FROM ({query})) row_count, coalesce(sum(number), 0) control_total
FROM (
    UNPIVOT (SELECT COLUMNS('_(id|price|qty|amount|orders|revenue|pct)$|quantity')::DECIMAL(38, 6)
             FROM (SELECT *, 0 no_id FROM ({query})))
    ON COLUMNS(*) INTO NAME column_name VALUE number
)"""
    for name, query in (
        _STANDARD_REPORTS | {"category_extreme_products": CATEGORY_EXTREME_PRODUCTS}
    ).items()
)

COLLATED_SHOP_REPORTS = f"""
WITH {_normalize_spelling_sql("shop_customers", "state", "Maharashtra")},
     {_normalize_spelling_sql("shop_products", "category", "Electronics")},
     {_normalize_spelling_sql("shop_orders", "status", "Delivered", "Cancelled")}
{_REPORT_METRICS}
"""
