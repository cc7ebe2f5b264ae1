"""DuckDB reference queries for market basket analysis."""

_ENTRIES_CTE = "entries AS MATERIALIZED (SELECT DISTINCT order_id, product_id FROM shop_order_items)"
_BASKET_COUNT = "(SELECT count(DISTINCT order_id) FROM entries)"

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_ENTRIES_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) baskets FROM entries)
SELECT a.product_id product_a, b.product_id product_b, count(*) shared_orders,
       count(*) * {_BASKET_COUNT} / a.baskets / b.baskets lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 3
"""

_MIN_BASKETS = f"greatest(10, ({_BASKET_COUNT} + 999) // 1000)"

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_ENTRIES_CTE}, frequent(products, orders) AS (
    SELECT [product_id], list(order_id) FROM entries GROUP BY product_id HAVING count(*) >= {_MIN_BASKETS}
    UNION ALL
    SELECT list_append(products, product_id), list(order_id)
    FROM (SELECT products, unnest(orders) order_id FROM frequent) JOIN entries USING (order_id)
    WHERE product_id > products[-1] GROUP BY products, product_id HAVING count(*) >= {_MIN_BASKETS}
)
SELECT array_to_string(products, ',') product_ids, len(products)::INT set_size, len(orders) order_count FROM frequent
"""
