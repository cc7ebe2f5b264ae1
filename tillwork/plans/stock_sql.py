"""DuckDB SQL equivalents of the stock jobs."""

UPDATE_STOCK = """
WITH RECURSIVE updates AS MATERIALIZED (
    SELECT product_id, qty_change, row_number() OVER (PARTITION BY product_id ORDER BY sent_at, row_id) turn
    FROM (SELECT DISTINCT * FROM stock_changes)
), states(product_id, stock_before, done, stock, applied) AS (
    SELECT product_id, stock_qty, 0::BIGINT, stock_qty::BIGINT, 0::BIGINT FROM shop_products
    UNION ALL
    SELECT product_id, stock_before, turn, if(fits, stock + qty_change, stock), applied + fits::INT
    FROM (SELECT states.*, turn, qty_change, (stock + qty_change BETWEEN 0 AND 2147483647) IS TRUE AS fits
          FROM states JOIN updates ON updates.product_id = states.product_id AND turn = done + 1)
)
SELECT product_id, stock_before, stock::INT stock_after, applied, done - applied refused
FROM states QUALIFY done = max(done) OVER (PARTITION BY product_id)
"""

MERGE_STOCK_CHANGES = """
SELECT product_id, stock_before, net_change, if(refused, stock_before, stock_before + net_change)::INT stock_after,
       refused
FROM (
    SELECT product_id, stock_qty stock_before, coalesce(sum(qty_change), 0)::BIGINT net_change,
           stock_qty + net_change NOT BETWEEN 0 AND 2147483647 AS refused
    FROM shop_products LEFT JOIN (SELECT DISTINCT * FROM stock_changes) USING (product_id)
    GROUP BY product_id, stock_qty
)
"""

STOCK_SHORTFALL = """
SELECT product_id, stock_qty, sum(quantity)::BIGINT units_wanted, units_wanted - stock_qty shortfall,
       count(DISTINCT batch_id) batches
FROM shop_products JOIN (SELECT DISTINCT * FROM new_order_items) USING (product_id)
WHERE quantity BETWEEN 1 AND 2147483647
GROUP BY product_id, stock_qty HAVING shortfall > 0
"""
