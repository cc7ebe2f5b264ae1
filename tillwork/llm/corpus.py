"""Corpus table reading and conventions shared by all operators.

A *document* is a row with an integer ``doc_id`` and a ``text``. Operators select the columns they need or nest the
row in a struct, so extra input columns never collide with their intermediate column names.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup
from tillwork.sources.scratch import materialize, drop_materialized
from tillwork.sources.tables import CATALOG_PREFIX

# Bloom filter size: bits per ID, capped at 16 MB in total.
_BLOOM_BITS_PER_ID = 16
_MAX_BLOOM_BITS = 2**27


def read_corpus(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a corpus table from the catalog or Parquet without enforcing a schema."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table_name}")
    return spark.read.parquet(f"{source}/{table_name}.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so the text can always be decoded."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def select_texts(documents_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the text cleaned by ``sanitize_text``, and any extra columns."""
    return documents_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text"), *extra_cols
    )


def nest_rows(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Select the keys and nest each full row in a ``row`` struct. Use ``select("row.*")`` to unnest it."""
    return df.select(*keys, F.struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame, key: str, *content_cols: str) -> DataFrame:
    """Keep one row per value of ``key``, plus all rows with a null key.

    Among duplicates, the row with the lowest hash of ``content_cols`` is kept, so the choice is deterministic. Only the
    keys are shuffled unless there are duplicates.
    """
    counts_df = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    duplicate_keys_df = materialize(counts_df.filter("count > 1").select(key))
    if duplicate_keys_df.isEmpty():
        drop_materialized(duplicate_keys_df)
        return df
    keyed_df = nest_rows(df, key, F.xxhash64(*content_cols).alias("content"))
    deduplicated_df = (
        lookup(keyed_df, duplicate_keys_df, key, "semi")
        .groupBy(key)
        .agg(F.min_by("row", "content").alias("row"))
    )
    return (
        lookup(keyed_df, duplicate_keys_df, key, "anti")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def bloom_filter_condition(ids_df: DataFrame, key: str = "doc_id") -> Column:
    """Build a Bloom filter predicate that matches every ``key`` in ``ids_df``, with few false positives. It is never null.

    Use it before a join to drop texts that cannot match. The filter size is capped, so beyond tens of millions of IDs
    the false positive rate rises, which affects performance but not correctness.
    """
    bitmap = np.zeros(
        min(_MAX_BLOOM_BITS, _BLOOM_BITS_PER_ID * ids_df.count()) // 64 + 1, np.int64
    )
    bit_index = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(64 * len(bitmap)))
    grouped_by_word = ids_df.select(bit_index.alias("slot")).groupBy(
        F.expr("slot div 64")
    )
    word_indices, bitmasks = (
        grouped_by_word.agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))"))
        .toArrow()
        .columns
    )
    bitmap[word_indices.to_numpy()] = bitmasks.to_numpy()
    # Test membership in the JVM so tasks do not need a second Python worker alongside the one processing the texts.
    bitmap_col = ids_df.sparkSession.createDataFrame(
        pa.table({"bitmap": [bitmap]})
    ).scalar()
    return F.getbit(
        F.get(bitmap_col, F.shiftright(bit_index, 6).cast("int")),
        (bit_index % 64).cast("int"),
    ).eqNullSafe(1)
