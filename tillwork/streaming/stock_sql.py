"""DuckDB reference query for the final result of the stock levels stream."""

STREAM_STOCK_LEVELS = """
SELECT product_id, count(*) change_count, max(sent_at) last_change_at,
       (stock_qty + sum(qty_change))::BIGINT stock_level, stock_level < 0 is_short
FROM (SELECT DISTINCT * FROM stock_changes) JOIN shop_products USING (product_id)
WHERE qty_change IS NOT NULL GROUP BY product_id, stock_qty
"""
