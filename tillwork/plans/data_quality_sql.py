"""DuckDB reference queries for the data quality reports."""

from tillwork.plans.data_quality import LABEL_COLUMNS
from tillwork.plans.listing_cleaning_sql import NORMALIZED_LISTINGS

SPELLING_VARIANTS = " UNION ALL ".join(
    f"""
SELECT '{table}' table_name, '{column}' column_name, spelling,
       first(spelling) OVER (PARTITION BY strip_accents(lower(trim(spelling, ' '))) ORDER BY row_count DESC, spelling)
           AS usual_spelling,
       row_count
FROM (SELECT {column} spelling, count(*) row_count FROM {table} GROUP BY ALL) QUALIFY spelling <> usual_spelling"""
    for table, columns in LABEL_COLUMNS.items()
    for column in columns
)

_DISPLAYED_PRICE = (
    r"regexp_extract(final_price, '^ *\p{Sc}? *(\d[\d,]*(\.\d+)?) *$', 1)"
)

LISTING_DISCOUNT_CONFLICTS = f"""
SELECT listing_id, initial_price, final_price, discount,
       100 * (1 - TRY_CAST(replace({_DISPLAYED_PRICE}, ',', '') AS DOUBLE) / nullif(initial_price, 0)) implied_discount
FROM {NORMALIZED_LISTINGS}
WHERE implied_discount IS NOT NULL AND (discount IS NULL OR abs(discount - implied_discount) > 1)
"""

REDELIVERED_FILES = """
SELECT file_id, file_name, min(file_id) OVER (PARTITION BY content) original_file_id
FROM listing_files QUALIFY file_id > original_file_id
"""
