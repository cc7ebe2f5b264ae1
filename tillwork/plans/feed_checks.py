"""Dry-run validation that reports feed violations for each constraint before anything is loaded.

Redelivered messages are counted once, and batch boundaries are ignored.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, VarcharType

from tillwork.operators import integrity
from tillwork.operators.frames import count_by, union_all
from tillwork.operators.joins import find_existing_rows, lookup, materialize_for_join
from tillwork.registry import job
from tillwork.schema import Field, Table
from tillwork.session import run_concurrently
from tillwork.shop import CUSTOMERS, ITEMS, ORDERS, PRODUCTS, TABLES
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import read_messages, read_table


def _select_feed_violations(
    violations: DataFrame, table: Table, *extra_columns: Column
) -> DataFrame:
    return violations.select(
        F.lit(table.feed).alias("feed"), "row_id", "column_name", *extra_columns
    )


def _find_row_violations(
    spark: SparkSession, source: str, kind: str, tables: Iterable[Table] = TABLES
) -> DataFrame:
    """Find violations of one kind of row-level constraint. Deduplication runs last, so only violations are shuffled."""

    def find_violations(table: Table) -> DataFrame:
        df = integrity.with_default_values(read_table(spark, source, table.feed), table)
        return _select_feed_violations(
            integrity.row_violations(df, table, [kind]), table
        )

    return union_all(map(find_violations, tables)).distinct()


@job
def check_required_values(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming NOT NULL violations in non-key columns after defaults are applied."""
    return _find_row_violations(spark, source, integrity.NOT_NULL)


@job
def check_value_rules(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming prices, quantities, stock, totals, discounts and statuses that violate a CHECK constraint."""
    return _find_row_violations(
        spark, source, integrity.CHECK, (PRODUCTS, ORDERS, ITEMS)
    )


@job
def check_type_bounds(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming values that do not fit their column's declared type: too long, out of range or an invalid date."""

    def has_type(data_type: type) -> Column:
        columns = [
            field.name
            for table in TABLES
            for field in table.fields
            if isinstance(field.type, data_type)
        ]
        return F.col("column_name").isin(columns)

    problem = (
        F.when(has_type(VarcharType), "too_long")
        .when(has_type(DateType), "not_a_date")
        .otherwise("out_of_range")
    )
    return _find_row_violations(spark, source, integrity.TYPE).withColumn(
        "problem", problem
    )


@job
def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find primary keys that would be null or duplicated if each feed were appended to its table.

    Stored keys are assumed to be unique; ``constraint_report`` checks those too.
    """

    def find_key_violations(table: Table) -> DataFrame:
        incoming_keys = read_table(spark, source, table.feed).select(table.key)
        stored = find_existing_rows(
            incoming_keys, read_table(spark, source, table.name), table.key
        ).distinct()
        messages = read_messages(spark, source, table.feed, table.key)
        key_counts = count_by(F.col(table.key), stored_rows=stored, new_rows=messages)
        return key_counts.filter(
            F.isnull("key") | (F.col("stored_rows") + F.col("new_rows") > 1)
        ).select(
            F.lit(table.name).alias("table_name"),
            F.col("key").alias("key_value"),
            "stored_rows",
            "new_rows",
        )

    return union_all(map(find_key_violations, TABLES))


@job
def check_unique_emails(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming customers whose email is already stored or duplicated in the feed, ignoring case and accents."""
    email_key = integrity.comparison_key(CUSTOMERS.field("email"))
    messages = read_messages(
        spark, source, CUSTOMERS.feed, "customer_id", "email"
    ).dropna(subset="email")
    incoming, stored = (
        df.select(email_key.alias("key"))
        for df in (messages, read_table(spark, source, CUSTOMERS.name))
    )
    key_counts = count_by(
        F.col("key"),
        stored_rows=stored.join(incoming.distinct(), "key", "semi"),
        new_rows=incoming,
    )
    duplicates = key_counts.filter(
        (F.col("new_rows") > 0) & (F.col("stored_rows") + F.col("new_rows") > 1)
    )
    return lookup(
        messages.withColumn("key", email_key), materialize_for_join(duplicates), "key"
    ).select(
        *messages.columns,
        F.col("stored_rows").alias("stored_holders"),
        F.col("new_rows").alias("new_holders")
    )


@job
def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find incoming orders and items referencing a customer, order or product that is neither stored nor in a feed."""

    def read_parent_keys(table: Table) -> DataFrame:
        incoming_keys = (
            read_table(spark, source, table.feed).select(table.key).distinct()
        )
        return (
            read_table(spark, source, table.name)
            .select(table.key)
            .unionByName(incoming_keys)
        )

    parent_keys = {
        table: read_parent_keys(table) for table in (CUSTOMERS, PRODUCTS, ORDERS)
    }
    return union_all(
        _select_feed_violations(
            violations, table, F.col("value").cast("long").alias("missing_id")
        )
        for table in (ORDERS, ITEMS)
        for violations in integrity.foreign_key_violations(
            read_table(spark, source, table.feed), table, parent_keys
        )
    ).distinct()


@job
def apply_defaults(spark: SparkSession, source: str) -> DataFrame:
    """Return each message's final value for columns with a default: the default if omitted, otherwise the sent value."""

    def resolve_field(table: Table, field: Field) -> DataFrame:
        df = read_table(spark, source, table.feed).withColumn(
            "defaulted", integrity.is_omitted(field)
        )
        return integrity.with_default_values(df, table).select(
            F.lit(table.feed).alias("feed"),
            "row_id",
            F.lit(field.name).alias("column_name"),
            F.col(field.name).cast("string").alias("final_value"),
            "defaulted",
        )

    return union_all(
        resolve_field(table, field)
        for table in TABLES
        for field in table.defaulted_fields
    ).distinct()


@job
def constraint_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the stored and incoming rows that would violate each declared constraint if the feeds were appended."""

    def summarize_table(table: Table) -> list[DataFrame]:
        """Summarize stored and incoming rows, deduplicating the feed once after reducing it to keys and violations."""
        incoming = integrity.with_default_values(
            read_table(spark, source, table.feed), table
        )
        incoming_summary = materialize(
            integrity.summarize_row_checks(incoming, table, "row_id")
            .distinct()
            .drop("row_id")
        )
        return [
            integrity.summarize_row_checks(
                read_table(spark, source, table.name), table
            ),
            incoming_summary,
        ]

    summaries = run_concurrently(
        spark, (partial(summarize_table, table) for table in TABLES)
    )
    return integrity.violation_counts(dict(zip(TABLES, summaries)))
