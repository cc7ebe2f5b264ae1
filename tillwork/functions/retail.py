"""Monetary and date expressions. Amounts use decimal types throughout, so sums are exact at any size."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwork.shop import CANCELLED, DELIVERED

# Inclusive list price bounds of the mid-range tier.
MID_RANGE_FROM, MID_RANGE_TO = 1000, 3000


def is_delivered() -> Column:
    """Return a predicate matching delivered orders."""
    return F.col("status") == DELIVERED


def is_not_cancelled() -> Column:
    """Return a predicate matching orders that are not cancelled."""
    return F.col("status") != CANCELLED


def price_tier(
    price: Column, low: int = MID_RANGE_FROM, high: int = MID_RANGE_TO
) -> Column:
    """Classify a price as Budget below ``low``, Mid-Range up to and including ``high``, or Premium otherwise."""
    return (
        F.when(price < low, "Budget")
        .when(price <= high, "Mid-Range")
        .otherwise("Premium")
    )


def is_in_year(date_col: Column, year: int) -> Column:
    """Match dates in ``year``. Unlike ``year(date_col) = ...``, a range allows predicate pushdown and data skipping."""
    return date_col.between(date(year, 1, 1), date(year, 12, 31))


def net_line_value() -> Column:
    """Compute an order line's exact value after discount, treating a null discount as 0."""
    discount_multiplier = F.expr("(100 - coalesce(discount_pct, 0.00)) * 0.01")
    return F.col("quantity") * F.col("unit_price") * discount_multiplier


def round_to_cents(amount: Column) -> Column:
    """Round half up to cents."""
    return amount.cast("decimal(30,2)")


def cast_to_revenue_type(amount: Column) -> Column:
    """Cast an amount to the type of a sum of order totals, since Spark widens the precision with each further sum."""
    return amount.cast("decimal(22,2)")


def exact_mean(amount: Column) -> Column:
    """Compute the mean, rounded half up to six places. Spark's ``avg`` converts low-precision decimals to double."""
    return F.try_divide(F.sum(amount), F.count(amount)).cast("decimal(14,6)")
