"""DuckDB SQL for the final results of the order streaming jobs."""

from tillwork.plans.feed_checks_sql import is_invalid, messages

STREAM_VALIDATE_ORDERS = f"""
SELECT row_id, order_id,
       CASE WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL
                 OR total_amount IS NULL THEN 'missing_value'
            WHEN {is_invalid("orders")} THEN 'bad_value'
            WHEN order_id IN (SELECT order_id FROM shop_orders) THEN 'stored_key'
            WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'unknown_customer'
            ELSE 'accepted' END verdict
FROM {messages("orders")}
"""

STREAM_REVENUE_BY_STATUS = f"""
SELECT status, count(*) total_orders, sum(total_amount) total_revenue
FROM (
    SELECT status, total_amount FROM shop_orders
    UNION ALL
    SELECT status, total_amount FROM {messages("orders")}
    WHERE status IN ('Pending', 'Shipped', 'Delivered', 'Cancelled') AND total_amount BETWEEN 0 AND 9999999999.99
)
GROUP BY status
"""

STREAM_HOURLY_ORDER_INTAKE = """
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) hour_start, count(*) order_rows, sum(total_amount) total_amount
FROM (SELECT DISTINCT * FROM new_orders) GROUP BY 1
"""

STREAM_MATCH_ORDER_ITEMS = """
SELECT DISTINCT new_orders.row_id order_row_id, item.row_id item_row_id, order_id, customer_id, product_id, quantity
FROM new_orders JOIN new_order_items item USING (batch_id, order_id)
WHERE abs(epoch_us(new_orders.sent_at) - epoch_us(item.sent_at)) <= 600000000
"""
