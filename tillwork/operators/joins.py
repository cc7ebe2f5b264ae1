"""Many-to-one joins that handle skewed join keys.

Adaptive query execution splits skewed partitions only in some plans: not when the other side comes directly from an
aggregation, not on the nullable side of an outer join, and never in a full join. These joins cover all three cases.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.sources.scratch import materialize

# Target sample size and minimum sampling fraction for hot key detection.
_SAMPLE_BYTES = 4 * 2**20
_MIN_SAMPLE_FRACTION = 0.01

# Keys with fewer occurrences in the sample may be sampling noise.
_MIN_SAMPLE_OCCURRENCES = 8
# Hot keys are salted so that each salt bucket fills at most this fraction of a partition.
_SALT_PARTITION_FRACTION = 1 / 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    tasks: int | None = None,
    always_salted: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key. ``how`` is inner, left, semi or anti.

    If Spark can broadcast one side, the other is not shuffled. Otherwise hot keys are salted and their ``table`` rows
    are replicated for each salt. Hot keys are detected by sampling ``rows``, or ``keys_like``, a DataFrame with a
    similar key distribution that is cheaper to read. Detection affects only performance, never the result.
    A shuffle join uses at least ``tasks`` tasks if given, or else the session's number of shuffle partitions.
    ``always_salted`` adds the salt to the join keys even if no key is hot, so metrics are comparable across runs.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if _can_broadcast(table):
        return rows.join(table, keys, how)
    if _can_broadcast(rows):
        matched_df = (
            table if how == "inner" else table.join(rows.select(*keys), keys, "semi")
        )
        return rows.join(matched_df, keys, how)

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *join_keys)
            right = right.repartition(tasks, *join_keys)
        return left.join(right, join_keys, how)

    num_partitions = tasks or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_hashes = _hot_key_hashes(
        rows if keys_like is None else keys_like, keys, num_partitions
    )
    if not hot_hashes and not always_salted:
        return shuffle_join(rows, table, keys)
    key_hash = _key_hash(rows, keys)
    num_salts = F.coalesce(
        *(F.when(key_hash.isin(hashes), count) for count, hashes in hot_hashes.items()),
        F.lit(1),
    )
    # Salt by input partition ID because, unlike a random salt, it is stable across task retries.
    salted_df = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return shuffle_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` unless already broadcastable, so joins are planned on actual size, not an overestimate."""
    return rows if _can_broadcast(rows) else materialize(rows)


def find_existing_rows(rows: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Return the incoming rows whose ID already exists in the table.

    IDs mostly increase over time, so few incoming IDs are at or below the table's maximum. As long as those rows can
    be broadcast, the table is only scanned, never shuffled.
    """
    ids = table.select(on)
    if not _can_broadcast(ids):
        rows = materialize_for_join(
            rows.filter(F.col(on) <= F.lit(ids.agg(F.max(on)).first()[0]))
        )
    return lookup(rows, ids, on, "semi")


def drop_orphans(rows: DataFrame, parents: DataFrame, on: str) -> DataFrame:
    """Drop rows with no matching parent. The join key must be non-null. If orphans are rare, only keys are shuffled."""
    parent_keys = parents.select(on)
    if _can_broadcast(parent_keys):
        return rows.join(parent_keys, on, "semi")
    return lookup(
        rows,
        materialize(rows.select(on).distinct().join(parent_keys, on, "anti")),
        on,
        "anti",
    )


def outer_join(
    parents: DataFrame, children: DataFrame, on: str, *, keep_orphans: bool = False
) -> DataFrame:
    """Left join parents to their children, or full outer join them if ``keep_orphans`` is set."""
    if _can_broadcast(children):
        return parents.join(children, on, "full" if keep_orphans else "left")
    matched_df = lookup(children, parents, on, "left" if keep_orphans else "inner")
    unmatched_parents = parents.join(children.select(on).distinct(), on, "anti")
    return unmatched_parents.unionByName(matched_df, allowMissingColumns=True)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans but can be far too high for other plans."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting to their types in ``rows``, so equal int and bigint values hash the same."""
    return F.xxhash64(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> dict[int, list[int]]:
    """Return the hashes of keys that would fill at least half a partition, grouped by number of salt buckets.

    There can be at most ``2 * num_partitions`` such keys.
    """
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SAMPLE_BYTES / max(1, estimated_bytes(rows)))
    )
    sample = rows.select(_key_hash(rows, keys).alias("hash")).sample(
        fraction=fraction, seed=0
    )
    counts = (
        sample.rollup("hash").count().filter(F.col("count") >= _MIN_SAMPLE_OCCURRENCES)
    )
    counts = dict(counts.orderBy(F.desc("count")).take(2 * num_partitions + 1))
    partition_size = counts.pop(None, 0) / num_partitions
    hot_hashes = defaultdict(list)
    for key_hash, count in counts.items():
        if count >= partition_size / 2:
            hot_hashes[
                min(
                    num_partitions,
                    4
                    ** math.ceil(
                        math.log(count / partition_size / _SALT_PARTITION_FRACTION, 4)
                    ),
                )
            ].append(key_hash)
    return hot_hashes
