"""Key index for repeated micro-batch lookups against a large static table."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.sources.scratch import new_scratch_path

KEYS_PER_FOLDER = 2**22
# Limits the number of partition IDs that each micro-batch collects to the driver.
_MOST_FOLDERS = 2**14


class PartitionedKeyIndex:
    """Index of a table's bigint keys that lets each micro-batch read only the key ranges containing its IDs.

    Pruning requires a sorted, range-partitioned copy of the keys. The copy is built on the second lookup, since a full
    scan is cheaper for a single lookup.
    """

    def __init__(self, table: DataFrame, key: str):
        self._keys, self._key = table.select(key), key
        self._path = new_scratch_path(table.sparkSession, "keys")
        self._uses = 0
        self._ranges: tuple[int, int, int] | None = None

    def near(self, *ids: DataFrame) -> DataFrame:
        """Return candidate keys: a superset of the stored keys that appear in the given DataFrames' key column."""
        self._uses += 1
        if self._uses == 2:
            self._copy_if_large()
        if not self._ranges:
            return self._keys
        partition_ids = {
            row[0]
            for df in ids
            for row in df.select(self._folder()).distinct().collect()
        } - {None}
        return self._keys.filter(F.col("folder").isin(partition_ids)).drop("folder")

    def _copy_if_large(self) -> None:
        key_count, min_key, max_key = self._keys.agg(
            F.count(self._key), F.min(self._key), F.max(self._key)
        ).first()
        if key_count <= KEYS_PER_FOLDER:
            return
        self._ranges = (
            min_key,
            max_key,
            min(_MOST_FOLDERS, math.ceil(key_count / KEYS_PER_FOLDER)),
        )
        partitioned_df = self._keys.repartitionByRange(self._key).withColumn(
            "folder", self._folder()
        )
        partitioned_df.sortWithinPartitions("folder", self._key).write.partitionBy(
            "folder"
        ).parquet(self._path)
        self._keys = partitioned_df.sparkSession.read.schema(
            partitioned_df.schema
        ).parquet(self._path)

    def _folder(self) -> Column:
        """Return the key's partition ID, or null if the key is outside the stored range, as most new keys are."""
        min_key, max_key, num_partitions = self._ranges
        key = F.col(self._key)
        return F.when(
            key.between(min_key, max_key),
            F.floor(
                (key.cast("double") - min_key)
                / float(max_key - min_key + 1)
                * num_partitions
            ),
        )
