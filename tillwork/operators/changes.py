"""Validated inserts, updates and upserts on one table. Each returns the new table state without modifying its input.

``snapshots`` maps the target table, and the tables it references, to their current rows. ``messages`` are deduplicated
rows from the table's feed.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators import integrity
from tillwork.operators.admission import (
    build_claims,
    contested_claims,
    find_rejected_claims,
)
from tillwork.operators.frames import union_all
from tillwork.operators.joins import lookup
from tillwork.schema import Table
from tillwork.session import run_concurrently
from tillwork.sources.scratch import materialize


class ChangeResult(NamedTuple):
    """The resulting table, the rejected rows, and their constraint violations."""

    table: DataFrame
    rejected: DataFrame
    violations: DataFrame


def filter_batches(df: DataFrame, violations: DataFrame, *, faulty: bool) -> DataFrame:
    """Return the rows of batches with violations if ``faulty`` is true, otherwise the rows of batches with none."""
    return lookup(
        df,
        violations.select("batch_id").distinct(),
        "batch_id",
        "semi" if faulty else "anti",
    )


def build_key_claims(df: DataFrame, table: Table) -> list[DataFrame]:
    """Build each row's uniqueness claims for the primary key and every unique column."""
    fields = table.unique_fields
    common_type = fields[0].stored_type if len(fields) == 1 else "string"
    return [
        build_claims(
            df,
            field.name,
            field.name,
            integrity.comparison_key(field).cast(common_type),
        )
        for field in fields
    ]


def validate_batches(
    static_violations: DataFrame, claims: DataFrame, table_name: Column, kind: Column
) -> DataFrame:
    """Return all violations, evaluating batches in order. A batch succeeds if and only if it has none.

    ``static_violations`` are those that do not depend on other batches. A rejected claim violates the constraint given
    by ``table_name`` and ``kind``, on the column named by its ``resource``. ``lost_to_earlier`` flags the violations
    caused solely by earlier batches succeeding.
    """
    steps = [partial(materialize, static_violations), partial(contested_claims, claims)]
    static_violations, contested = run_concurrently(
        static_violations.sparkSession, steps
    )
    rule_cols = {
        "table_name": table_name,
        "kind": kind,
        "column_name": F.col("resource"),
    }
    conflicts = (
        find_rejected_claims(contested, static_violations)
        .withColumns(rule_cols)
        .select(*static_violations.columns, "lost_to_earlier")
    )
    # Deduplicate: a key that already exists and also repeats within its batch appears on both sides of the union.
    return materialize(
        static_violations.withColumn("lost_to_earlier", F.lit(False))
        .union(conflicts)
        .distinct()
    )


def accepted_rows(
    df: DataFrame, table: Table, violations: DataFrame, run_date: date
) -> DataFrame:
    """Return the rows of batches without violations, cast to the table schema, with their ``batch_id``."""
    accepted = integrity.cast_to_table_schema(
        filter_batches(df, violations, faulty=False), table, run_date
    )
    return accepted.select(*table.columns, "batch_id")


def insert_batches(
    messages: DataFrame,
    table: Table,
    snapshots: Mapping[Table, DataFrame],
    run_date: date,
) -> ChangeResult:
    """Insert each batch atomically, as if applied serially in ``batch_id`` order.

    A rejected batch has no effect, so its keys remain available to later batches. Its violations cover every constraint
    it breaks against the existing rows, earlier accepted batches and its own rows. In the resulting table,
    ``batch_id`` is null for pre-existing rows.
    """
    staged = materialize(integrity.with_default_values(messages, table))
    static_violations = integrity.find_violations(staged, table, snapshots)
    claims = union_all(build_key_claims(staged, table))
    kind = F.when(F.col("resource") == table.key, integrity.PRIMARY_KEY).otherwise(
        integrity.UNIQUE
    )
    violations = validate_batches(
        static_violations, claims, F.lit(table.name), kind
    ).drop("lost_to_earlier")
    result = snapshots[table].unionByName(
        accepted_rows(staged, table, violations, run_date), allowMissingColumns=True
    )
    return ChangeResult(
        result, filter_batches(staged, violations, faulty=True), violations
    )


def insert_named(
    df: DataFrame, table: Table, snapshots: Mapping[Table, DataFrame], run_date: date
) -> ChangeResult:
    """Insert a DataFrame atomically, matching columns by name. Missing columns take their default values."""
    if unknown_cols := set(df.columns) - set(table.columns):
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_cols))}."
        )
    source_types = dict(df.dtypes)
    null_cols = {
        field.name: F.lit(None).cast(field.feed_type)
        for field in table.fields
        if source_types.get(field.name, "void") == "void"
    }
    metadata_cols = {
        "row_id": F.monotonically_increasing_id(),
        "batch_id": F.lit(0).cast("long"),
        "omitted": F.lit([name for name in null_cols if name not in source_types]).cast(
            "array<string>"
        ),
    }
    result = insert_batches(
        df.withColumns(null_cols | metadata_cols), table, snapshots, run_date
    )
    return result._replace(table=result.table.select(table.columns))


def insert_positional(
    df: DataFrame, table: Table, snapshots: Mapping[Table, DataFrame], run_date: date
) -> ChangeResult:
    """Insert a DataFrame atomically, matching its columns to the table's by position."""
    return insert_named(df.toDF(*table.columns), table, snapshots, run_date)


def update_where(
    target: DataFrame,
    table: Table,
    condition: Column,
    assignments: Mapping[str, Column],
) -> ChangeResult:
    """Update the rows matching ``condition``, or change nothing if any updated row would violate a constraint."""
    _require_updatable_columns(table, assignments)
    id_cols = {"row_id": F.col(table.key), "batch_id": F.lit(0).cast("long")}
    staged = target.filter(condition).withColumns({**assignments, **id_cols})
    violations = materialize(integrity.row_violations(staged, table))
    if not violations.isEmpty():
        return ChangeResult(target, staged, violations)
    updates = {
        name: F.when(condition, value.cast(target.schema[name].dataType)).otherwise(
            F.col(name)
        )
        for name, value in assignments.items()
    }
    return ChangeResult(target.withColumns(updates), staged.limit(0), violations)


def upsert(
    messages: DataFrame, table: Table, target: DataFrame, run_date: date
) -> ChangeResult:
    """Upsert the latest valid message for each key. Omitted columns keep their existing values.

    The resulting table's ``action`` is ``updated``, ``inserted`` or ``kept``.
    """
    _require_updatable_columns(table, table.columns[1:])
    staged = materialize(
        integrity.with_default_values(
            messages.withColumn("_left_out", _left_out(table)), table
        )
    )
    is_invalid = integrity.violates_any(integrity.row_rules(table, staged.schema))
    # Spark applies the window group limit within each task before the shuffle, so hot keys do not cause skew.
    newest_first = Window.partitionBy(table.key).orderBy(
        F.desc("sent_at"), F.desc("row_id")
    )
    latest = (
        staged.filter(~is_invalid)
        .withColumn("_age", F.row_number().over(newest_first))
        .filter(F.col("_age") == 1)
    )
    merged = target.alias("old").join(
        integrity.cast_to_table_schema(latest, table, run_date).alias("new"),
        F.col(f"old.{table.key}") == F.col(f"new.{table.key}"),
        "full",
    )
    is_unchanged = F.isnull(f"new.{table.key}")
    is_inserted = F.isnull(f"old.{table.key}")

    def merge_column(name: str) -> Column:
        keep_existing = is_unchanged | (
            ~is_inserted & F.array_contains("_left_out", name)
        )
        return (
            F.when(keep_existing, F.col(f"old.{name}"))
            .otherwise(F.col(f"new.{name}"))
            .alias(name)
        )

    action = (
        F.when(is_unchanged, "kept").when(is_inserted, "inserted").otherwise("updated")
    )
    return ChangeResult(
        merged.select(*map(merge_column, table.columns), action.alias("action")),
        staged.filter(is_invalid).drop("_left_out"),
        integrity.row_violations(staged, table),
    )


def _left_out(table: Table) -> Column:
    """Return an array of the names of omitted columns that will take their default values."""
    omitted_names = (
        F.when(integrity.is_omitted(field), field.name)
        for field in table.defaulted_fields
    )
    return F.array_compact(F.array(*omitted_names).cast("array<string>"))


def _require_updatable_columns(table: Table, columns: Collection[str]) -> None:
    """Reject in-place updates to unique or foreign key columns, which row-level validation cannot check."""
    constrained_cols = [
        field.name
        for field in (*table.unique_fields, *table.foreign_keys)
        if field.name in columns
    ]
    if constrained_cols:
        raise ValueError(
            f"{', '.join(constrained_cols)} of {table.name} cannot be changed in place."
        )
