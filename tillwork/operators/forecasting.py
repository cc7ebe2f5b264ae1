"""Daily forecasting by least squares, with a linear trend and a separate level for each weekday.

Every series covers the same contiguous date range, so the design matrix depends only on the calendar. Fitting then
takes two sums per series and weekday, and days without rows do not need to be zero-filled.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero

_DAYS_PER_WEEK = 7

# The slope is estimated within weekdays, so each weekday must occur at least twice.
MIN_HISTORY_DAYS = 2 * _DAYS_PER_WEEK


def forecast_daily(
    df: DataFrame, series_col: str, start_date: date, history_days: int, horizon: int
) -> DataFrame:
    """Forecast ``amount`` per series and ``day`` for ``horizon`` days, fitted on ``history_days`` from ``start_date``."""
    weekday_offsets = [
        range(weekday, history_days, _DAYS_PER_WEEK)
        for weekday in range(_DAYS_PER_WEEK)
    ]
    mean_offsets = [(offsets[0] + offsets[-1]) / 2 for offsets in weekday_offsets]
    sum_of_squares = sum(
        (offset - mean) ** 2
        for offsets, mean in zip(weekday_offsets, mean_offsets)
        for offset in offsets
    )

    weekday = F.col("offset") % _DAYS_PER_WEEK
    centered_offset = F.col("offset") - F.get(F.lit(mean_offsets), weekday)
    amount = F.col("amount")
    levels = (
        null_to_zero(F.sum(F.when(weekday == day, amount))) / len(weekday_offsets[day])
        for day in range(_DAYS_PER_WEEK)
    )
    return (
        df.groupBy(series_col, F.datediff("day", F.lit(start_date)).alias("offset"))
        .agg(F.sum(amount).alias("amount"))
        .groupBy(series_col)
        .agg(
            (F.sum(centered_offset * amount) / sum_of_squares).alias("slope"),
            F.array(*levels).alias("levels"),
        )
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(history_days), F.lit(history_days + horizon - 1))
            ),
        )
        .select(
            series_col,
            F.date_add(F.lit(start_date), "offset").alias("day"),
            (F.get("levels", weekday) + F.col("slope") * centered_offset).alias(
                "amount"
            ),
        )
    )
