"""DuckDB SQL for the final result of the streaming job that cleans listing files."""

from tillwork.plans.listing_cleaning_sql import (
    DELIVERED_LISTINGS,
    NORMALIZED_LISTINGS,
    filled,
    with_total_amount,
)

STREAM_CLEAN_LISTINGS = with_total_amount(
    filled(DELIVERED_LISTINGS, median_of=NORMALIZED_LISTINGS)
)
