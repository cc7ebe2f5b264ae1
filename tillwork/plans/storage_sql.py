"""DuckDB SQL equivalents of the storage jobs' summaries, computed from the input tables."""

from tillwork.shop import TABLES

_DEFAULTS = {
    "is_premium": "'false'",
    "stock_qty": "'0'",
    "status": "'Pending'",
    "discount_pct": "'0'",
}

CREATE_SHOP_DATABASE = " UNION ALL ".join(
    f"""
SELECT '{table.name}' table_name, '{field.name}' column_name, {position} AS position,
       '{field.type.simpleString()}' data_type, {_DEFAULTS.get(field.name, "NULL::TEXT")} default_value,
       count(*) row_count, count(*) - count({field.name}) null_count
FROM {table.name}"""
    for table in TABLES
    for position, field in enumerate(table.fields, 1)
)

_LOOKUP_COLUMNS = (
    ("shop_customers", "city"),
    ("shop_customers", "state"),
    ("shop_products", "category"),
    ("shop_orders", "order_date"),
    ("shop_orders", "status"),
)

CLUSTERED_WRITE = " UNION ALL ".join(
    f"SELECT '{table}' table_name, '{column}' column_name, {column}::TEXT lookup_value, count(*) row_count "
    f"FROM {table} GROUP BY {column}"
    for table, column in _LOOKUP_COLUMNS
)
