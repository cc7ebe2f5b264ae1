"""DuckDB SQL equivalent of posting the order feeds as a single transaction."""

from tillwork.plans.feed_checks_sql import PRIMARY_KEYS, is_invalid, messages


def _row_counts_sql(table: str, is_orphan: str) -> str:
    key = PRIMARY_KEYS[table]
    return f"""
SELECT 'shop_{table}' table_name, (SELECT count(*) FROM shop_{table}) rows_before,
       count(*) FILTER (is_bad) bad_rows, count(*) new_rows
FROM (SELECT {is_invalid(table)} OR {is_orphan} OR {key} IN (SELECT {key} FROM shop_{table})
             OR count(*) OVER (PARTITION BY {key}) > 1 AS is_bad
      FROM {messages(table)})"""


_ITEM_IS_ORPHAN = """
product_id NOT IN (SELECT product_id FROM shop_products)
OR order_id NOT IN (SELECT order_id FROM shop_orders UNION SELECT order_id FROM new_orders WHERE order_id IS NOT NULL)
"""

POST_ORDERS_ALL_OR_NOTHING = f"""
WITH counts AS (
    {_row_counts_sql("orders", "customer_id NOT IN (SELECT customer_id FROM shop_customers)")}
    UNION ALL {_row_counts_sql("order_items", _ITEM_IS_ORPHAN)}
    UNION ALL
    SELECT 'shop_products', count(*), count(*) FILTER (stock_qty < units), 0
    FROM shop_products
    LEFT JOIN (SELECT product_id, sum(quantity) units FROM {messages("order_items")} GROUP BY ALL) USING (product_id)
)
SELECT table_name, rows_before, bad_rows, rows_before + if(max(bad_rows) OVER () = 0, new_rows, 0) rows_after,
       max(bad_rows) OVER () = 0 AS committed
FROM counts
"""
