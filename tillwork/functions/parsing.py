"""Strict string parsing. Spark's built-in casts also accept ' 12 ', '1d', 'Infinity' and '2024-1-5'."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
)

# Accepted formats for each type family. Year 0000 is rejected because the calendar has no year 0.
TYPE_PATTERNS = {
    IntegralType: r"\A[+-]?[0-9]+\z",
    FractionalType: r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}

PRICE_PATTERN = r"\A *\p{Sc}? *([0-9][0-9,]*(?:\.[0-9]+)?) *\z"


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``, returning null for malformed or out-of-range values."""
    if isinstance(data_type, StringType):
        return text
    for type_class, pattern in TYPE_PATTERNS.items():
        if isinstance(data_type, type_class):
            # Digits, signs and the decimal point sort before ":", so most free text skips the regex.
            return F.when((text < ":") & text.rlike(pattern), text.try_cast(data_type))
    return text.try_cast(data_type)


def shown_price(text: Column) -> Column:
    """Parse the amount from a display price with an optional currency symbol and thousands separators."""
    amount = F.regexp_extract(text, PRICE_PATTERN, 1)
    return try_parse(F.replace(amount, F.lit(",")), DoubleType())
