"""DataFrame transformation helpers shared by several operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.missing import is_floating_point, nan_to_null

_ROWS_PER_BATCH = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def count_by(key: Column, **dfs: DataFrame) -> DataFrame:
    """Count each named DataFrame's rows per ``key``, including null, using one aggregation instead of outer joins."""
    tagged_df = union_all(
        df.select(key, F.lit(index)).toDF("key", "side")
        for index, df in enumerate(dfs.values())
    )
    return tagged_df.groupBy("key").agg(
        *(
            F.expr(f"count_if(side = {index}) `{name}`")
            for index, name in enumerate(dfs)
        )
    )


def without_nan(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return rows.withColumns(
        {
            field.name: nan_to_null(field)
            for field in rows.schema
            if is_floating_point(field)
        }
    )


def inline_rows(
    rows: Sequence[Sequence[object]], column_names: Iterable[str]
) -> Column:
    """Build a ``stack`` expression that generates the given rows of columns and literals."""
    return F.stack(
        F.lit(len(rows)), *(F.lit(value) for row in rows for value in row)
    ).alias(*column_names)


def aggregate_to_rows(
    rows: DataFrame, results: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Compute multiple aggregates in one pass and return one row per mapping, even for an empty input."""
    results = list(results)
    return rows.agg(
        inline_rows([list(result.values()) for result in results], results[0])
    )


def map_partitions_in_order(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, in order, through a stateful generator.

    Rows are sent to Python in Arrow batches, so a partition is never loaded in full. Columns must not contain nulls.
    """

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        results = func(
            row
            for batch in batches
            for row in zip(*(batch[name].tolist() for name in batch))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pd.DataFrame(chunk)

    return rows.mapInPandas(process_partition, schema)
