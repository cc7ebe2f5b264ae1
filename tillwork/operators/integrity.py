"""Bulk validation of incoming rows against a table's declared constraints.

Incoming rows have a ``row_id`` and a ``batch_id``. A *violation* identifies a row along with the ``table_name``, rule
``kind``, ``column_name`` and invalid ``value`` as a string. Nulls violate only the rules that require a value.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, VarcharType

from tillwork.functions.missing import null_to_zero
from tillwork.functions.parsing import try_parse
from tillwork.functions.text import fold
from tillwork.operators.frames import (
    aggregate_to_rows,
    inline_rows,
    count_by,
    union_all,
)
from tillwork.operators.joins import find_existing_rows, lookup, materialize_for_join
from tillwork.schema import Field, Table

PRIMARY_KEY = "primary_key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign_key"
NOT_NULL = "not_null"
CHECK = "check"
TYPE = "type"

RULE_COLUMNS = ("table_name", "kind", "column_name")

TODAY = "TODAY"


class RowRule(NamedTuple):
    """A row-level validation rule. ``broken`` is true for rows that violate it, and is never null."""

    kind: str
    column: str
    broken: Column


def is_omitted(field: Field) -> Column:
    """Return whether the field was omitted from the message, as opposed to explicitly set to null."""
    return F.col(field.name).isNull() & F.array_contains(
        "omitted", field.name
    ).eqNullSafe(True)


def with_default_values(df: DataFrame, table: Table) -> DataFrame:
    """Fill omitted values with their column defaults."""

    def value_or_default(field: Field) -> Column:
        default = F.lit(field.default).cast(df.schema[field.name].dataType)
        return F.when(is_omitted(field), default).otherwise(F.col(field.name))

    return df.withColumns(
        {field.name: value_or_default(field) for field in table.defaulted_fields}
    )


def _try_cast_field(field: Field, source_type: DataType, run_date: date) -> Column:
    """Cast the field to its declared type, returning null if the cast fails."""
    value = F.col(field.name)
    if not isinstance(source_type, StringType):
        return value.try_cast(field.stored_type)
    parsed = try_parse(value, field.stored_type)
    return (
        F.when(value == TODAY, run_date).otherwise(parsed)
        if field.accepts_today
        else parsed
    )


def cast_to_table_schema(df: DataFrame, table: Table, run_date: date) -> DataFrame:
    """Cast validated rows to the table's declared types, leaving other columns unchanged."""
    source_types = {field: df.schema[field.name].dataType for field in table.fields}
    return df.withColumns(
        {
            field.name: _try_cast_field(field, source_type, run_date)
            for field, source_type in source_types.items()
            if source_type != field.stored_type
        }
    )


def row_rules(table: Table, source_schema: StructType) -> Iterator[RowRule]:
    """Yield the table's required-value, check and type rules for rows with ``source_schema``."""
    for field in table.fields:
        name = field.name
        source_type = source_schema[field.name].dataType
        value = F.col(name)
        converted = (
            value
            if source_type == field.stored_type
            else _try_cast_field(field, source_type, date.max)
        )
        if field.required:
            yield RowRule(
                PRIMARY_KEY if name == table.key else NOT_NULL, name, F.isnull(value)
            )
        if field.check:
            # Check feed-typed values as is, even if they overflow the stored type. Check other values after casting.
            value_to_check = value if source_type == field.feed_type else converted
            yield RowRule(CHECK, name, field.check(value_to_check).eqNullSafe(False))
        if isinstance(field.type, VarcharType):
            yield RowRule(
                TYPE,
                name,
                F.isnotnull(value) & (F.char_length(converted) > field.type.length),
            )
        elif converted is not value:
            yield RowRule(TYPE, name, F.isnotnull(value) & F.isnull(converted))


def violates_any(rules: Iterable[RowRule]) -> Column:
    """Return whether a row violates at least one of the rules."""
    return reduce(or_, (rule.broken for rule in rules))


def comparison_key(field: Field) -> Column:
    """Normalize a key or unique column for comparison."""
    value = F.col(field.name)
    return fold(value) if isinstance(field.stored_type, StringType) else value


def uniqueness_kind(table: Table, field: Field) -> str:
    """Return the kind of uniqueness constraint on the field: primary key or unique."""
    return PRIMARY_KEY if field.name == table.key else UNIQUE


def declared_rules(table: Table) -> list[tuple[str, str, str]]:
    """List every rule that the table's feed messages must satisfy, as ``RULE_COLUMNS`` tuples."""
    rules = [(rule.kind, rule.column) for rule in row_rules(table, table.feed_schema)]
    rules += [(UNIQUE, field.name) for field in table.unique_fields[1:]]
    rules += [(FOREIGN_KEY, field.name) for field in table.foreign_keys]
    return [(table.name, *rule) for rule in rules]


def as_violations(
    invalid_df: DataFrame, table: Table, kind: str | Column, column: str | Column
) -> DataFrame:
    """Format rows with a ``value`` column as violations of one rule. ``row_id`` and ``batch_id`` are null if absent."""
    null_ids = {
        name: F.lit(None).cast("long")
        for name in ("row_id", "batch_id")
        if name not in invalid_df.columns
    }
    rule = {
        "table_name": F.lit(table.name),
        "kind": F.lit(kind),
        "column_name": F.lit(column),
    }
    return invalid_df.withColumns(null_ids | rule).selectExpr(
        "row_id", "batch_id", *rule, "string(value) AS value"
    )


def row_violations(
    df: DataFrame, table: Table, kinds: Collection[str] | None = None
) -> DataFrame:
    """Find row-level violations, optionally limited to the given ``kinds``, in one pass without a shuffle."""
    rules = [
        rule
        for rule in row_rules(table, df.schema)
        if kinds is None or rule.kind in kinds
    ]
    results = inline_rows(
        [(*rule, F.expr(f"string({rule.column})")) for rule in rules],
        (*RowRule._fields, "value"),
    )
    invalid_df = (
        df.filter(violates_any(rules))
        .select("row_id", "batch_id", results)
        .filter("broken")
    )
    return as_violations(invalid_df, table, F.col("kind"), F.col("column"))


def _select_join_keys(df: DataFrame, field: Field) -> DataFrame:
    """Select the columns needed to join on this field, dropping null keys, which never match and can cause skew."""
    non_null_df = df.filter(F.isnotnull(field.name))
    return non_null_df.select(
        "row_id",
        "batch_id",
        F.col(field.name).alias("value"),
        comparison_key(field).alias("key"),
    )


def foreign_key_violations(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> list[DataFrame]:
    """Find references to missing parent rows, for each foreign key to a table in ``parents``."""

    def check_field(field: Field) -> DataFrame:
        parent = field.references
        parent_keys = parents[parent].select(
            comparison_key(parent.field(parent.key)).alias("key")
        )
        return as_violations(
            lookup(_select_join_keys(df, field), parent_keys, "key", "anti"),
            table,
            FOREIGN_KEY,
            field.name,
        )

    return [
        check_field(field)
        for field in table.foreign_keys
        if field.references in parents
    ]


def existing_key_violations(
    df: DataFrame, table: Table, stored_df: DataFrame
) -> list[DataFrame]:
    """Find incoming values that already exist in the stored table, for the primary key and each unique column."""

    def check_field(field: Field) -> DataFrame:
        new_keys = _select_join_keys(df, field)
        stored_keys = stored_df.select(comparison_key(field).alias("key"))
        conflicts = (
            find_existing_rows(new_keys, stored_keys, "key")
            if field.name == table.key
            else lookup(new_keys, stored_keys, "key", "semi")
        )
        return as_violations(
            conflicts, table, uniqueness_kind(table, field), field.name
        )

    return [check_field(field) for field in table.unique_fields]


def duplicate_key_violations(
    df: DataFrame, table: Table, *, spare_first: bool = False
) -> list[DataFrame]:
    """Find incoming duplicates per key or unique column. ``spare_first`` excludes each value's lowest ``row_id``."""

    def check_field(field: Field) -> DataFrame:
        new_keys = _select_join_keys(df, field)
        key_counts = new_keys.groupBy("key").agg(
            F.min("row_id").alias("first_row"), F.count("*").alias("holders")
        )
        duplicates = lookup(
            new_keys,
            materialize_for_join(key_counts.filter(F.col("holders") > 1)),
            "key",
        )
        invalid_df = (
            duplicates.filter(F.col("row_id") > F.col("first_row"))
            if spare_first
            else duplicates
        )
        return as_violations(
            invalid_df, table, uniqueness_kind(table, field), field.name
        )

    return [check_field(field) for field in table.unique_fields]


def find_violations(
    df: DataFrame, table: Table, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Validate each row independently against the row-level rules and the existing keys and parents in ``stored``."""
    return union_all(
        [
            row_violations(df, table),
            *existing_key_violations(df, table, stored[table]),
            *foreign_key_violations(df, table, stored),
        ]
    )


def summarize_row_checks(df: DataFrame, table: Table, *extra_columns: str) -> DataFrame:
    """Select what ``violation_counts`` needs: each row's keys and a ``broken`` bitmask of violated row-level rules."""
    rules = declared_rules(table)
    bits = (
        F.when(is_violated, 1 << rules.index((table.name, kind, column))).otherwise(0)
        for kind, column, is_violated in row_rules(table, df.schema)
    )
    keys = (field.name for field in (*table.unique_fields, *table.foreign_keys))
    return df.select(
        *extra_columns, *keys, sum(bits, F.lit(0).cast("long")).alias("broken")
    )


def violation_counts(summaries: Mapping[Table, Sequence[DataFrame]]) -> DataFrame:
    """Count the rows that violate each declared rule, given each table's ``summarize_row_checks`` outputs.

    Rules are evaluated independently: every row with a duplicate key counts, and even an invalid row can be a parent.
    """
    no_parent = F.lit(None).cast("string")

    def select_non_null(table: Table, name: str) -> DataFrame:
        return union_all(summary.select(name) for summary in summaries[table]).dropna()

    def build_row(
        table: Table,
        kind: str,
        column: str,
        count: Column,
        parent: Column | str = no_parent,
    ) -> dict:
        return {
            "table_name": table.name,
            "kind": kind,
            "column_name": column,
            "parent_table": parent,
            "n": count,
        }

    def count_row_violations(table: Table) -> DataFrame:
        result_rows = (
            build_row(table, kind, column, F.expr(f"sum(getbit(broken, {bit}))"))
            for bit, (_, kind, column) in enumerate(declared_rules(table))
            if kind not in (UNIQUE, FOREIGN_KEY)
        )
        return aggregate_to_rows(
            select_non_null(table, "broken").filter("broken != 0"), result_rows
        )

    def count_key_violations(table: Table, field: Field) -> DataFrame:
        """Count a key's duplicates and orphaned references with a single shuffle of its values."""
        foreign_keys = [
            (child, fk.name)
            for child in summaries
            for fk in child.foreign_keys
            if fk.references == table
        ]
        fks_by_alias = {
            f"link_{index}": fk
            for index, fk in enumerate(foreign_keys)
            if field.name == table.key
        }
        references = {
            alias: select_non_null(*fk).toDF(field.name)
            for alias, fk in fks_by_alias.items()
        }
        key_counts = count_by(
            comparison_key(field), own=select_non_null(table, field.name), **references
        )
        result_rows = [
            build_row(
                table,
                uniqueness_kind(table, field),
                field.name,
                F.expr("sum(own) FILTER (WHERE own > 1)"),
            )
        ]
        result_rows += [
            build_row(
                child,
                FOREIGN_KEY,
                column,
                F.expr(f"sum({alias}) FILTER (WHERE own = 0)"),
                table.name,
            )
            for alias, (child, column) in fks_by_alias.items()
        ]
        return aggregate_to_rows(key_counts, result_rows)

    counts = [count_row_violations(table) for table in summaries]
    counts += [
        count_key_violations(table, field)
        for table in summaries
        for field in table.unique_fields
    ]
    return (
        union_all(counts)
        .groupBy("table_name", "kind", "column_name", "parent_table")
        .agg(null_to_zero(F.sum("n")).alias("violations"))
    )
