"""DuckDB reference queries for the feed checks. Constraints are redefined here so tests catch incorrect declarations."""

# Primary keys, required columns, CHECK constraints and type bounds, by unprefixed table name.
PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "item_id",
}

_REQUIRED_COLUMNS = {
    "customers": ("first_name", "last_name", "email", "city", "state", "join_date"),
    "products": ("product_name", "category", "brand", "unit_price", "stock_qty"),
    "orders": ("customer_id", "order_date", "status", "total_amount"),
    "order_items": ("order_id", "product_id", "quantity", "unit_price"),
}

_CHECKS = (
    ("products", "unit_price", "> 0"),
    ("products", "stock_qty", ">= 0"),
    ("orders", "status", "IN ('Pending', 'Shipped', 'Delivered', 'Cancelled')"),
    ("orders", "total_amount", ">= 0"),
    ("order_items", "quantity", "> 0"),
    ("order_items", "unit_price", "> 0"),
    ("order_items", "discount_pct", "BETWEEN 0 AND 100"),
)

_INT_OUT_OF_RANGE = "{0} NOT BETWEEN -2147483648 AND 2147483647"
_INVALID_DATE = "({0}::TEXT <> coalesce(TRY_CAST({0} AS DATE)::TEXT, '?') OR length({0}::TEXT) <> 10)"

_TYPE_BOUND_RULES = (
    ("customers", "first_name", "too_long", "length({0}) > 50"),
    ("customers", "last_name", "too_long", "length({0}) > 50"),
    ("customers", "email", "too_long", "length({0}) > 100"),
    ("customers", "city", "too_long", "length({0}) > 50"),
    ("customers", "state", "too_long", "length({0}) > 50"),
    ("customers", "join_date", "not_a_date", _INVALID_DATE),
    ("products", "product_name", "too_long", "length({0}) > 100"),
    ("products", "category", "too_long", "length({0}) > 50"),
    ("products", "brand", "too_long", "length({0}) > 50"),
    ("products", "unit_price", "out_of_range", "abs({0}) >= 100000000"),
    ("products", "stock_qty", "out_of_range", _INT_OUT_OF_RANGE),
    ("orders", "order_date", "not_a_date", _INVALID_DATE + " AND {0}::TEXT <> 'TODAY'"),
    ("orders", "status", "too_long", "length({0}) > 20"),
    ("orders", "total_amount", "out_of_range", "abs({0}) >= 10000000000"),
    ("order_items", "quantity", "out_of_range", _INT_OUT_OF_RANGE),
    ("order_items", "unit_price", "out_of_range", "abs({0}) >= 100000000"),
    ("order_items", "discount_pct", "out_of_range", "abs({0}) >= 1000"),
)

_DEFAULTS = {
    "customers": ("is_premium", "false"),
    "products": ("stock_qty", "0"),
    "orders": ("status", "'Pending'"),
    "order_items": ("discount_pct", "0"),
}

FOREIGN_KEYS = (
    ("orders", "customers"),
    ("order_items", "orders"),
    ("order_items", "products"),
)

NORMALIZED_EMAIL = "strip_accents(lower(email))"

_ROW_RULES = (
    *(
        (table, "not_null", column, f"{column} IS NULL")
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns
    ),
    *(
        (table, "check", column, f"NOT ({column} {condition})")
        for table, column, condition in _CHECKS
    ),
    *(
        (table, "type", column, template.format(column))
        for table, column, _, template in _TYPE_BOUND_RULES
    ),
)


def messages(table: str) -> str:
    """Build a subquery for a table's deduplicated feed, with its default applied and a ``defaulted`` flag."""
    column, default = _DEFAULTS[table]
    is_omitted = f"({column} IS NULL AND list_contains(omitted, '{column}'))"
    final_value = f"if({is_omitted}, {default}, {column})"
    return f"(SELECT DISTINCT * REPLACE ({final_value} AS {column}), {is_omitted} defaulted FROM new_{table})"


def is_invalid(table: str) -> str:
    """Build a predicate that is true when a row violates any of the table's row-level constraints."""
    any_violation = " OR ".join(
        f"({predicate})"
        for rule_table, _, _, predicate in _ROW_RULES
        if rule_table == table
    )
    return f"(({PRIMARY_KEYS[table]} IS NULL OR {any_violation}) IS TRUE)"


def _violations_sql(kind: str) -> str:
    return " UNION ALL ".join(
        f"SELECT 'new_{table}' feed, row_id, '{column}' column_name FROM {messages(table)} WHERE {predicate}"
        for table, rule_kind, column, predicate in _ROW_RULES
        if rule_kind == kind
    )


def _parent_is_missing(parent: str) -> str:
    key = PRIMARY_KEYS[parent]
    parent_keys = f"SELECT {key} FROM shop_{parent} UNION SELECT {key} FROM new_{parent} WHERE {key} IS NOT NULL"
    return f"{key} IS NOT NULL AND {key} NOT IN ({parent_keys})"


CHECK_REQUIRED_VALUES = _violations_sql("not_null")

CHECK_VALUE_RULES = _violations_sql("check")

CHECK_TYPE_BOUNDS = " UNION ".join(
    f"SELECT 'new_{table}' feed, row_id, '{column}' column_name, '{problem}' problem "
    f"FROM new_{table} WHERE {template.format(column)}"
    for table, column, problem, template in _TYPE_BOUND_RULES
)

CHECK_PRIMARY_KEYS = " UNION ALL ".join(
    f"""
SELECT 'shop_{table}' table_name, {key} key_value, count(*) - count(row_id) stored_rows, count(row_id) new_rows
FROM (SELECT {key}, NULL row_id FROM shop_{table} UNION ALL SELECT DISTINCT {key}, row_id FROM new_{table})
GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for table, key in PRIMARY_KEYS.items()
)

CHECK_UNIQUE_EMAILS = f"""
SELECT row_id, customer_id, email, coalesce(holders, 0) stored_holders, count(*) OVER (PARTITION BY folded) new_holders
FROM (SELECT DISTINCT *, {NORMALIZED_EMAIL} folded FROM new_customers WHERE email IS NOT NULL)
LEFT JOIN (SELECT {NORMALIZED_EMAIL} folded, count(*) holders FROM shop_customers GROUP BY ALL) USING (folded)
QUALIFY stored_holders + new_holders > 1
"""

CHECK_FOREIGN_KEYS = " UNION ".join(
    f"SELECT 'new_{table}' feed, row_id, '{PRIMARY_KEYS[parent]}' column_name, {PRIMARY_KEYS[parent]} missing_id "
    f"FROM new_{table} WHERE {_parent_is_missing(parent)}"
    for table, parent in FOREIGN_KEYS
)

APPLY_DEFAULTS = " UNION ALL ".join(
    f"SELECT 'new_{table}' feed, row_id, '{column}' column_name, {column}::TEXT final_value, defaulted "
    f"FROM {messages(table)}"
    for table, (column, _) in _DEFAULTS.items()
)


def _violation_count_sql(
    table: str, kind: str, column: str, predicate: str, parent: str = "NULL"
) -> str:
    all_rows = f"SELECT {column} FROM shop_{table} UNION ALL SELECT {column} FROM {messages(table)}"
    return f"""
SELECT 'shop_{table}' table_name, '{kind}' kind, '{column}' column_name, {parent}::TEXT parent_table, count(*) violations
FROM (SELECT {predicate} AS broken FROM ({all_rows})) WHERE broken"""


CONSTRAINT_REPORT = " UNION ALL ".join(
    _violation_count_sql(*rule)
    for rule in (
        *_ROW_RULES,
        *(
            (
                table,
                "primary_key",
                key,
                f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1",
            )
            for table, key in PRIMARY_KEYS.items()
        ),
        (
            "customers",
            "unique",
            "email",
            f"count(email) OVER (PARTITION BY {NORMALIZED_EMAIL}) > 1",
        ),
        *(
            (
                table,
                "foreign_key",
                PRIMARY_KEYS[parent],
                _parent_is_missing(parent),
                f"'shop_{parent}'",
            )
            for table, parent in FOREIGN_KEYS
        ),
    )
)
