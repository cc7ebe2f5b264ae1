"""Table schema and constraint definitions.

Parquet does not enforce key, check or foreign key constraints, so they are declared here and validated by Spark jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``check`` is a predicate on the value; as in SQL, a row passes unless it evaluates to false. ``unique`` is case- and
    accent-insensitive for strings. A date field with ``accepts_today`` accepts ``TODAY``, resolved to the run date.
    """

    name: str
    type: DataType
    required: bool = True
    default: bool | int | str | None = None
    check: Callable[[Column], Column] | None = None
    unique: bool = False
    references: Table | None = None
    accepts_today: bool = False

    @property
    def stored_type(self) -> DataType:
        """The DataFrame column type, with VARCHAR mapped to an unbounded string."""
        return StringType() if isinstance(self.type, VarcharType) else self.type

    @property
    def feed_type(self) -> DataType:
        """The widened type used in the feed, which can hold values that do not fit the declared type."""
        if isinstance(self.type, (VarcharType, DateType)):
            return StringType()
        if isinstance(self.type, DecimalType):
            return DecimalType(18, self.type.scale)
        return LongType() if isinstance(self.type, IntegerType) else self.type


@dataclass(frozen=True)
class Table:
    """A table definition and the name of its input feed. The first field is the primary key."""

    name: str
    feed: str
    fields: tuple[Field, ...]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unique_fields(self) -> list[Field]:
        """The primary key, followed by all other fields with a unique constraint."""
        return [
            field for field in self.fields if field.unique or field.name == self.key
        ]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.references]

    @property
    def defaulted_fields(self) -> list[Field]:
        return [field for field in self.fields if field.default is not None]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.stored_type) for field in self.fields]
        )

    @property
    def feed_schema(self) -> StructType:
        """The feed message schema: row ID, batch ID, timestamp, data columns, and the columns the sender omitted."""
        return StructType(
            [
                StructField("row_id", LongType()),
                StructField("batch_id", LongType()),
                StructField("sent_at", TimestampType()),
                *(StructField(field.name, field.feed_type) for field in self.fields),
                StructField("omitted", ArrayType(StringType())),
            ]
        )
