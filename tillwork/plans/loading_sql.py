"""DuckDB SQL equivalents of the loading jobs, except the batch inserts, where each batch depends on earlier ones."""

from tillwork.plans.feed_checks_sql import (
    NORMALIZED_EMAIL,
    PRIMARY_KEYS,
    FOREIGN_KEYS,
    is_invalid,
    messages,
)

UPSERT_PRODUCTS = f"""
WITH latest AS (
    FROM {messages("products")} WHERE NOT {is_invalid("products")}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sent_at DESC, row_id DESC) = 1
)
SELECT product_id, latest.product_name, latest.category, latest.brand, latest.unit_price::DECIMAL(10, 2) unit_price,
       if(defaulted, coalesce(shop_products.stock_qty, 0), latest.stock_qty)::INT stock_qty,
       if(shop_products.product_id IS NULL, 'inserted', 'updated') AS action
FROM latest LEFT JOIN shop_products USING (product_id)
UNION ALL
SELECT *, 'kept' FROM shop_products ANTI JOIN latest USING (product_id)
"""

REPRICE_CATEGORY = f"""
WITH repriced AS (
    SELECT * REPLACE (if(category = 'Electronics', round(unit_price * 0.9, 2), unit_price)::DECIMAL(10, 2)
                      AS unit_price)
    FROM shop_products
), faults AS (FROM repriced WHERE category = 'Electronics' AND {is_invalid("products")})
FROM repriced WHERE NOT EXISTS (FROM faults) UNION ALL FROM shop_products WHERE EXISTS (FROM faults)
"""


def _outcomes(table: str) -> str:
    key = PRIMARY_KEYS[table]
    is_orphan = " OR ".join(
        f"{PRIMARY_KEYS[parent]} NOT IN (FROM {parent}_keys)"
        for child, parent in FOREIGN_KEYS
        if child == table
    )
    is_duplicate = " OR ".join(
        f"{unique_key} IN (SELECT {unique_key} FROM shop_{table}) "
        f"OR row_id > min(row_id) FILTER (fault IS NULL) OVER (PARTITION BY {unique_key})"
        for unique_key in ([key, NORMALIZED_EMAIL] if table == "customers" else [key])
    )
    return f"""
{table}_outcomes AS (
    SELECT 'new_{table}' feed, row_id, {key}, coalesce(fault, if({is_duplicate}, 'duplicate', 'loaded')) outcome
    FROM (SELECT *, CASE WHEN {is_invalid(table)} THEN 'invalid' WHEN {is_orphan or "false"} THEN 'orphan' END fault
          FROM {messages(table)})
), {table}_keys AS (SELECT {key} FROM shop_{table} UNION SELECT {key} FROM {table}_outcomes WHERE outcome = 'loaded')"""


LOAD_FEEDS_WITH_QUARANTINE = f"""
WITH {", ".join(map(_outcomes, PRIMARY_KEYS))}
{" UNION ALL ".join(f"SELECT feed, row_id, outcome FROM {table}_outcomes" for table in PRIMARY_KEYS)}
"""
