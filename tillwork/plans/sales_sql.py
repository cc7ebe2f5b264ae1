"""DuckDB SQL equivalents of the sales analytics jobs."""

_ITEM_VALUE = "round(sum(quantity::DECIMAL(20, 0) * item.unit_price * (100 - coalesce(discount_pct, 0)) * 0.01), 2)"

SOLD_ITEMS = "shop_order_items item JOIN shop_orders USING (order_id) JOIN shop_products product USING (product_id)"

ORDER_TOTAL_MISMATCHES = f"""
SELECT order_id, total_amount, count(item_id) item_count,
       coalesce(sum(quantity::DECIMAL(20, 0) * unit_price), 0) gross_amount, coalesce({_ITEM_VALUE}, 0) net_amount,
       total_amount - net_amount difference
FROM shop_orders LEFT JOIN shop_order_items item USING (order_id)
GROUP BY order_id, total_amount HAVING total_amount NOT IN (gross_amount, net_amount)
"""

CUSTOMER_ORDER_SUMMARY = """
SELECT customer_id, count(order_id) total_orders, count(*) FILTER (status = 'Delivered') delivered_orders,
       count(*) FILTER (status = 'Cancelled') cancelled_orders,
       coalesce(sum(total_amount) FILTER (status = 'Delivered'), 0) delivered_revenue,
       min(order_date) first_order_date, max(order_date) last_order_date
FROM shop_customers LEFT JOIN shop_orders USING (customer_id) GROUP BY customer_id
"""

REVENUE_BY_PLACE = """
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END area_level, state, city,
       count(DISTINCT customer_id) buyers, count(*) total_orders, sum(total_amount) total_revenue
FROM shop_orders JOIN shop_customers USING (customer_id) WHERE status = 'Delivered'
GROUP BY ROLLUP (state, city) HAVING count(*) > 0
"""

DAILY_REVENUE_TREND = """
SELECT *, sum(total_revenue) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING) revenue_7_days,
       sum(total_revenue) OVER (ORDER BY order_date) revenue_to_date
FROM (SELECT order_date, count(*) total_orders, sum(total_amount) total_revenue
      FROM shop_orders WHERE status = 'Delivered' GROUP BY ALL)
"""

CATEGORY_MONTHLY_SALES = f"""
SELECT category, date_trunc('month', order_date)::DATE month_start, count(DISTINCT order_id) total_orders,
       sum(quantity)::BIGINT units, {_ITEM_VALUE} item_value
FROM {SOLD_ITEMS} WHERE status = 'Delivered' GROUP BY ALL
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category, (row_number() OVER (PARTITION BY category ORDER BY item_value DESC, product_id))::INT sales_rank,
       product_id, product_name, units, item_value
FROM (SELECT category, product_id, product_name, sum(quantity)::BIGINT units, {_ITEM_VALUE} item_value
      FROM {SOLD_ITEMS} WHERE status = 'Delivered' GROUP BY ALL)
QUALIFY sales_rank <= 5
"""

PRICE_TIER_SALES_BY_MEMBERSHIP = f"""
SELECT CASE WHEN product.unit_price < 1000 THEN 'Budget' WHEN product.unit_price <= 3000 THEN 'Mid-Range'
            ELSE 'Premium' END price_tier,
       CASE is_premium WHEN true THEN 'premium' WHEN false THEN 'regular' ELSE 'unknown' END membership,
       count(DISTINCT customer_id) buyers, sum(quantity)::BIGINT units, {_ITEM_VALUE} item_value
FROM {SOLD_ITEMS} JOIN shop_customers USING (customer_id) WHERE status = 'Delivered' GROUP BY ALL
"""

SELLING_PRICE_DEVIATIONS = """
SELECT product_id, product.unit_price list_price, count(*) total_lines,
       count(*) FILTER (item.unit_price < product.unit_price) lines_below,
       count(*) FILTER (item.unit_price > product.unit_price) lines_above, min(item.unit_price) lowest_price,
       sum(quantity::DECIMAL(20, 0) * (product.unit_price - item.unit_price)) amount_forgone
FROM shop_order_items item JOIN shop_products product USING (product_id)
GROUP BY ALL HAVING lines_below + lines_above > 0
"""

IDLE_STOCK = f"""
SELECT product_id, category, stock_qty, stock_qty::DECIMAL(20, 0) * unit_price stock_value, last_sale_date
FROM shop_products LEFT JOIN (
    SELECT product_id, max(order_date) last_sale_date FROM {SOLD_ITEMS} WHERE status <> 'Cancelled' GROUP BY ALL
) USING (product_id)
WHERE stock_qty > 0 AND (last_sale_date IS NULL OR last_sale_date + 90 <= (SELECT max(order_date) FROM shop_orders))
"""

STOCK_COVER = f"""
SELECT product_id, stock_qty, sum(quantity)::BIGINT recent_units, stock_qty / (recent_units / 28) days_left
FROM {SOLD_ITEMS} WHERE status <> 'Cancelled' AND order_date + 28 > (SELECT max(order_date) FROM shop_orders)
GROUP BY product_id, stock_qty HAVING recent_units > 0
"""

JOIN_COHORT_ACTIVITY = """
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT months_since, cohort_size,
       count(DISTINCT customer_id) active_customers, count(DISTINCT customer_id) / cohort_size active_share
FROM (SELECT customer_id, date_trunc('month', join_date)::DATE cohort_month,
             count(*) OVER (PARTITION BY cohort_month) cohort_size FROM shop_customers)
JOIN shop_orders USING (customer_id)
WHERE status <> 'Cancelled' AND order_date >= cohort_month GROUP BY 1, 2, 3
"""
