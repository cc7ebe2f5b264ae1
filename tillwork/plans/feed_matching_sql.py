"""DuckDB reference queries for the joins between customers and incoming orders."""

INCOMING_ORDERS_WITH_CUSTOMERS = """
SELECT row_id, order_id, customer_id, first_name, last_name, total_amount
FROM shop_customers RIGHT JOIN (SELECT DISTINCT * FROM new_orders) USING (customer_id)
"""

MATCH_CUSTOMERS_AND_INCOMING_ORDERS = """
SELECT customer_id, row_id, first_name, last_name, order_id, total_amount,
       CASE WHEN row_id IS NULL THEN 'customer_only' WHEN shop_customers.customer_id IS NULL THEN 'order_only'
            ELSE 'both' END side
FROM shop_customers FULL JOIN (SELECT DISTINCT * FROM new_orders) USING (customer_id)
"""

CITY_STATUS_COMBINATIONS = """
SELECT city, status FROM shop_customers LEFT JOIN new_orders USING (customer_id)
UNION
SELECT city, status FROM shop_customers RIGHT JOIN new_orders USING (customer_id)
"""
