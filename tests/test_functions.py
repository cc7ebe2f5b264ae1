"""Tests for column expressions on individual input values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType

from tillwork.functions.missing import finite
from tillwork.functions.parsing import try_parse, shown_price
from tillwork.functions.retail import is_in_year, price_tier
from tillwork.functions.text import fold


@pytest.fixture
def assert_maps(spark):
    def check(column_fn, expected):
        df = spark.createDataFrame([(value,) for value in expected], ["value"])
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return check


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            LongType(),
            {"+007": 7, str(-(2**63)): -(2**63)},
            ("", " 1", "1\n", "1.0", "1e3", str(2**63), "१२"),
        ),
        (
            DoubleType(),
            {"5.": 5.0, "-.5E-1": -0.05},
            (".", "1d", "0x10", "NaN", "Infinity", "1,000", "1e"),
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29)},
            ("2025-02-29", "2024-2-9", "0000-01-01", "2024-02-29 "),
        ),
    ],
)
def test_parsing_is_strict(assert_maps, data_type, accepted, refused):
    assert_maps(
        lambda col: try_parse(col, data_type), accepted | dict.fromkeys(refused)
    )


def test_price_parsing_accepts_currency_symbols_and_separators(assert_maps):
    assert_maps(
        shown_price,
        {
            "₹1,25,000.50": 125000.5,
            " $ 7 ": 7.0,
            "311": 311.0,
            "2 for 50": None,
            "₹": None,
        },
    )


def test_fold_normalizes_only_case_and_accents(assert_maps):
    expected = {
        "ZOË": "zoe",
        "zoe\N{COMBINING DIAERESIS}": "zoe",
        "Việt": "viet",
        "İL": "il",
        "ΟΔΌΣ": "οδοσ",
    }
    assert_maps(
        fold, expected | {text: text for text in (" zoe ", "z.o-e", "straße", "बहुत")}
    )


def test_mid_range_tier_bounds_are_inclusive(assert_maps):
    tiers = {
        "999.99": "Budget",
        "1000.00": "Mid-Range",
        "3000.00": "Mid-Range",
        "3000.01": "Premium",
    }
    assert_maps(price_tier, {Decimal(price): tier for price, tier in tiers.items()})


def test_is_in_year_handles_year_boundaries(assert_maps):
    days = (date(2023, 12, 31), date(2024, 1, 1), date(2024, 12, 31), date(2025, 1, 1))
    assert_maps(
        lambda col: is_in_year(col, 2024), {day: day.year == 2024 for day in days}
    )


def test_finite_maps_infinities_to_null(assert_maps):
    assert_maps(finite, {-1.5: -1.5, float("inf"): None, float("-inf"): None})
