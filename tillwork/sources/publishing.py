"""Publish multiple tables atomically.

Each publication is a versioned subdirectory that becomes visible once its marker file exists. The marker is written
last, so a failed run leaves nothing visible and the next run overwrites the same version. Only one job at a time may
publish to a directory.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillwork.sources.files import create_marker, exists
from tillwork.sources.tables import save_all

MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class PublishedSnapshot:
    """A point-in-time view of a directory's committed publications, giving consistent reads across tables."""

    spark: SparkSession
    folder: str
    numbers: range

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> PublishedSnapshot:
        """Load the current snapshot. Versions are contiguous, so a binary search avoids listing the directory."""
        empty_snapshot = cls(spark, folder, range(0))
        upper_bound = 0
        while empty_snapshot._is_complete(upper_bound):
            upper_bound = 2 * upper_bound + 1
        num_versions = bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not empty_snapshot._is_complete(version),
        )
        return replace(empty_snapshot, numbers=range(num_versions))

    def read(self, table_name: str, numbers: Sequence[int] | None = None) -> DataFrame:
        """Read a table from the given versions, or from all versions by default."""
        numbers = self.numbers if numbers is None else numbers
        if not numbers:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}.")
        return self.spark.read.parquet(
            *(f"{self._subfolder(version)}/{table_name}.parquet" for version in numbers)
        )

    def latest(self, table_name: str) -> DataFrame:
        """Read the latest version of a table that is written in full with each publication."""
        return self.read(table_name, self.numbers[-1:])

    def publish(self, tables: Mapping[str, DataFrame]) -> PublishedSnapshot:
        """Commit the tables as the next version and return the updated snapshot."""
        version = len(self.numbers)
        if self._is_complete(version):
            raise FileExistsError(
                f"Another job has published in {self.folder} since this one read it."
            )
        save_all(self.spark, self._subfolder(version), tables)
        create_marker(self.spark, f"{self._subfolder(version)}/{MARKER}")
        return replace(self, numbers=range(version + 1))

    def _is_complete(self, version: int) -> bool:
        return exists(self.spark, f"{self._subfolder(version)}/{MARKER}")

    def _subfolder(self, version: int) -> str:
        return f"{self.folder}/{version:06d}"
