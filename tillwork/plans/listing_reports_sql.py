"""DuckDB SQL equivalents of the listing reports."""

from tillwork.plans.listing_cleaning_sql import (
    FILLED_LISTINGS,
    NORMALIZED_LISTINGS,
    LISTING_CLEANING_REPORT,
)
from tillwork.shop import LISTING_SCHEMA

PROFILE_LISTINGS = " UNION ALL ".join(f"""
SELECT {position} AS position, '{field.name}' column_name, '{field.dataType.simpleString()}' data_type,
       count({field.name}) present_count, count(*) - count({field.name}) missing_count, count(*) row_count
FROM {NORMALIZED_LISTINGS}""" for position, field in enumerate(LISTING_SCHEMA, 1))

PROFILE_SHAPE = f"SELECT row_count, column_count, missing_cells FROM ({LISTING_CLEANING_REPORT}) WHERE stage = 'loaded'"

PREVIEW_LISTINGS = f"FROM {NORMALIZED_LISTINGS} ORDER BY ALL NULLS LAST LIMIT 5"

DUPLICATE_LISTINGS = f"SELECT *, count(*) - 1 extra_copies FROM {NORMALIZED_LISTINGS} GROUP BY ALL HAVING count(*) > 1"

LISTING_PRICE_VIEW = (
    f"SELECT title, category, initial_price, final_price FROM {NORMALIZED_LISTINGS}"
)

TOP_RATED_LISTINGS = (
    f"SELECT title, rating FROM {NORMALIZED_LISTINGS} WHERE rating >= 4"
)

SELLER_SCORECARD = f"""
SELECT seller_name, count(*) listing_count, count(*) FILTER (rating >= 4) top_rated_count,
       avg(rating) mean_rating, sum(initial_price * ratings_count) total_amount
FROM {FILLED_LISTINGS} GROUP BY ALL
"""

LISTING_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT one.listing_id a, other.listing_id b
    FROM listings one JOIN listings other USING (title, seller_name) WHERE one.listing_id <> other.listing_id
), reached(listing_id, member) AS (
    SELECT listing_id, listing_id FROM listings WHERE listing_id IS NOT NULL
    UNION
    SELECT listing_id, b FROM reached JOIN links ON a = member
)
SELECT listing_id, min(member) group_id, count(*) group_size FROM reached GROUP BY ALL
"""
