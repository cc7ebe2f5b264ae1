"""Missing-value helpers. Spark orders NaN above all other numbers; this module treats it as missing, like null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that CSV headers can contain."""
    return F.expr("`" + name.replace("`", "``") + "`")


def is_floating_point(field: StructField) -> bool:
    """Return whether the field has a floating-point type."""
    return isinstance(field.dataType, (FloatType, DoubleType))


def nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    return (
        F.nanvl(named(field.name), F.lit(None))
        if is_floating_point(field)
        else named(field.name)
    )


def finite(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column.cast("double")) < float("inf"), column)


def null_to_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))
