"""DuckDB SQL equivalents of the listing cleaning jobs."""

from tillwork.plans.listing_files_sql import CSV_SCAN, RECORDS_BY_NAME
from tillwork.shop import LISTING_SCHEMA

NORMALIZED_LISTINGS = """(
SELECT * REPLACE (nullif(initial_price, 'NaN'::DOUBLE) AS initial_price,
                  nullif(discount, 'NaN'::DOUBLE) AS discount,
                  nullif(rating, 'NaN'::DOUBLE) AS rating)
FROM listings
)"""

DELIVERED_LISTINGS = f"(SELECT * EXCLUDE (file_id) FROM ({CSV_SCAN}))"


def filled(relation: str, median_of: str) -> str:
    """Build a subquery that fills missing values in ``relation``, using the median discount from ``median_of``."""
    return f"""(
SELECT * REPLACE (coalesce(discount, (SELECT median(discount) FROM {median_of})) AS discount,
                  coalesce(what_customers_said, 'Not Available') AS what_customers_said,
                  coalesce(seller_name, 'Not Available') AS seller_name,
                  coalesce(videos, 'Not Available') AS videos,
                  coalesce(seller_information, 'Not Available') AS seller_information,
                  coalesce(variations, 'Not Available') AS variations)
FROM {relation}
)"""


def with_total_amount(relation: str) -> str:
    """Build a query that adds ``total_amount`` to ``relation``."""
    return f"SELECT *, initial_price * ratings_count total_amount FROM {relation}"


FILLED_LISTINGS = filled(NORMALIZED_LISTINGS, NORMALIZED_LISTINGS)

CLEAN_LISTINGS = with_total_amount(filled(DELIVERED_LISTINGS, DELIVERED_LISTINGS))

CLEAN_CSV_BY_HEADER = f"""
WITH kept AS (
    FROM ({RECORDS_BY_NAME})
    WHERE list_has_all(names, ['initial_price', 'discount', 'ratings_count', 'what_customers_said', 'seller_name',
                               'videos', 'seller_information', 'variations'])
)
SELECT * EXCLUDE (names, fields), list_aggregate(list_sort([
    names[i] || '=' || fields[i] FOR i IN generate_series(1, len(names))
    IF names[i] <> 'total_amount' AND (names[i] NOT IN {tuple(LISTING_SCHEMA.names)} OR names[i] IN names[:i - 1])
]), 'string_agg', ';') further_values
FROM ({with_total_amount(filled("kept", "kept"))})
"""

CLEAN_LISTINGS_DEDUPLICATED = with_total_amount(
    f"(SELECT DISTINCT * FROM {FILLED_LISTINGS})"
)

_STAGES = (
    ("loaded", NORMALIZED_LISTINGS, LISTING_SCHEMA.names),
    ("filled", FILLED_LISTINGS, LISTING_SCHEMA.names),
    (
        "final",
        f"({with_total_amount(FILLED_LISTINGS)})",
        [*LISTING_SCHEMA.names, "total_amount"],
    ),
)

LISTING_CLEANING_REPORT = " UNION ALL ".join(f"""
SELECT '{stage}' stage, count(*) row_count, {len(columns)} column_count,
       {" + ".join(f"count(*) - count({name})" for name in columns)} missing_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {relation})) duplicate_rows
FROM {relation}""" for stage, relation, columns in _STAGES)

NULL_COUNTS = " UNION ALL ".join(
    f"""
SELECT {position} AS position, '{name}' column_name,
       (SELECT count(*) FROM {NORMALIZED_LISTINGS} WHERE {name} IS NULL) missing_before,
       (SELECT count(*) FROM {FILLED_LISTINGS} WHERE {name} IS NULL) missing_after"""
    for position, name in enumerate(LISTING_SCHEMA.names, 1)
)

DISCOUNT_MEDIAN = f"""
SELECT median(discount) median_discount, count(discount) known_count, count(*) - count(discount) missing_count
FROM {NORMALIZED_LISTINGS}
"""

FILL_NUMERIC_MEDIANS = f"""
SELECT listing_id,
       coalesce(initial_price, median(initial_price) OVER ()) initial_price,
       coalesce(discount, median(discount) OVER ()) discount,
       coalesce(rating, median(rating) OVER ()) rating,
       coalesce(ratings_count, median(ratings_count::DOUBLE) OVER ()) ratings_count
FROM {NORMALIZED_LISTINGS}
"""

FILL_DISCOUNT_BY_CATEGORY = f"""
SELECT listing_id, category, coalesce(given, of_category, overall) discount,
       CASE WHEN given IS NOT NULL THEN 'given' WHEN of_category IS NOT NULL THEN 'category'
            WHEN overall IS NOT NULL THEN 'overall' ELSE 'none' END filled_from
FROM (
    SELECT listing_id, category, discount given, median(discount) OVER () overall,
           if(category IS NULL, NULL, median(discount) OVER (PARTITION BY category)) of_category
    FROM {NORMALIZED_LISTINGS}
)
"""
