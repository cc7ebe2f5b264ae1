"""Row-level loading: valid rows are loaded regardless of their batch, and the rest are quarantined with a reason."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators import integrity
from tillwork.operators.frames import union_all
from tillwork.schema import Table
from tillwork.sources.scratch import materialize

INVALID = "invalid"
ORPHAN = "orphan"
DUPLICATE = "duplicate"
LOADED = "loaded"


def with_outcomes(
    messages: DataFrame, table: Table, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Apply defaults and tag each message with the first matching ``outcome``.

    A message is invalid if it violates a row-level rule, and an orphan if its parent is missing. It is a duplicate if
    its key or a unique value is already stored, or appears in an earlier message that is neither invalid nor an
    orphan. All other messages are loaded.
    """

    def tag_outcome(outcome: str, *dfs: DataFrame) -> list[DataFrame]:
        return [df.select("row_id", F.lit(outcome).alias("outcome")) for df in dfs]

    filled_df = materialize(integrity.with_default_values(messages, table))
    is_invalid = integrity.violates_any(integrity.row_rules(table, filled_df.schema))
    orphans = integrity.foreign_key_violations(
        filled_df.filter(~is_invalid), table, stored
    )
    rejected_df = materialize(
        union_all(
            tag_outcome(INVALID, filled_df.filter(is_invalid))
            + tag_outcome(ORPHAN, *orphans)
        )
    )

    valid_df = filled_df.join(rejected_df, "row_id", "anti")
    duplicates = integrity.existing_key_violations(
        valid_df, table, stored[table]
    ) + integrity.duplicate_key_violations(valid_df, table, spare_first=True)
    quarantined_df = materialize(
        union_all([rejected_df, *tag_outcome(DUPLICATE, *duplicates)]).distinct()
    )
    return filled_df.join(quarantined_df, "row_id", "left").fillna({"outcome": LOADED})
