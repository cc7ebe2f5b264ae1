"""Shared streaming utilities: reading feeds, deduplicating redelivered messages, and writing results exactly once.

No job sets a watermark, because each message must be counted once no matter how late it or its duplicates arrive. The
deduplication state therefore grows with the feed, so it is stored on disk in RocksDB.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwork.session import is_local
from tillwork.shop import SCHEMAS
from tillwork.sources.files import exists
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.sources.scratch import materialize, new_scratch_path, scratch_step
from tillwork.sources.tables import CATALOG_PREFIX

# Maps a micro-batch and the current published snapshot to the tables to publish for that batch.
BatchTransform = Callable[[DataFrame, PublishedSnapshot], Mapping[str, DataFrame]]

# State store defaults. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Approximate micro-batch input size per core. Limits the work lost to a failure while processing a backlog.
BYTES_PER_CORE = 2**27

# By default Spark ignores files more than a week older than the newest one, which could skip restored files.
ANY_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession, source: str, name: str, *, in_portions: bool = True
) -> DataFrame:
    """Read a source table as a stream of its existing and newly added files.

    If ``in_portions`` is false, micro-batch size is not limited and each batch reads all available files.
    """
    reader = spark.readStream.option("maxFileAge", ANY_FILE_AGE)
    if in_portions:
        reader = reader.option(
            "maxBytesPerTrigger", BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
    if source.startswith(CATALOG_PREFIX):
        return reader.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    if not exists(spark, f"{source}/{name}.parquet"):
        raise FileNotFoundError(f"There is no table {name} in {source}.")
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.schema(SCHEMAS[name]).parquet(f"{source}/{{{name}.parquet}}")


def stream_messages(
    spark: SparkSession,
    source: str,
    feed: str,
    *columns: str,
    where: Column | str = "true",
    in_portions: bool = True,
) -> DataFrame:
    """Stream a feed deduplicated by ``row_id``. If ``columns`` are given, select only those and ``row_id``.

    Unlike a downstream filter, ``where`` is pushed down to the scan and keeps unwanted messages out of the state store.
    """
    raw_df = stream_table(spark, source, feed, in_portions=in_portions).filter(where)
    if columns:
        raw_df = raw_df.select("row_id", *columns)
    return raw_df.mapInArrow(_deduplicate_before_shuffle, raw_df.schema).dropDuplicates(
        ["row_id"]
    )


def stream_feeds(
    spark: SparkSession, source: str, columns: Mapping[str, Sequence[str]], **options
) -> DataFrame:
    """Union the ``stream_messages`` output of several feeds, adding a ``feed`` column with each row's feed name."""
    streams = (
        stream_messages(spark, source, feed, *feed_columns, **options).withColumn(
            "feed", F.lit(feed)
        )
        for feed, feed_columns in columns.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )


def select_feed(messages: DataFrame, feed: str, *columns: str) -> DataFrame:
    """Filter the output of ``stream_feeds`` to one feed and select the given columns."""
    return messages.filter(F.col("feed") == feed).select(*columns)


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``row_id``.

    Streaming deduplication has no map-side step, so a heavily duplicated message would otherwise overload one task.
    """
    for batch in batches:
        yield batch.take(np.unique(batch["row_id"].to_numpy(), return_index=True)[1])


@contextmanager
def _state_store_conf(spark: SparkSession) -> Iterator[None]:
    defaults = dict(STATE_SETTINGS)
    if is_local(spark):
        # Streaming shuffle partitions are never coalesced, and each of the default 200 would open its own state stores.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: float | None = None,
) -> None:
    """Process all available data and return, or run until stopped with a trigger interval of ``every`` seconds."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every} seconds"}
    )
    with _state_store_conf(spark):
        query = (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_stream(
    stream: DataFrame,
    folder: str,
    results: BatchTransform,
    *,
    mode: str = "append",
    every: float | None = None,
    then: Callable[[PublishedSnapshot], None] | None = None,
) -> PublishedSnapshot:
    """Run a stream, publish each micro-batch's results exactly once, and return a snapshot of all publications.

    Publishing is idempotent: a micro-batch replayed after a failure adds nothing if it was already published. The
    ``then`` callback runs after every micro-batch, including replays.
    """
    spark = stream.sparkSession
    snapshot = PublishedSnapshot.at(spark, folder)

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        with scratch_step(spark):
            # Materialize replayed batches too, so that Spark rebuilds its state.
            materialized_df = materialize(batch_df, spark)
            if batch_id not in snapshot.numbers:
                snapshot = snapshot.publish(results(materialized_df, snapshot))
        if then:
            then(snapshot)

    run(
        spark,
        stream.writeStream.outputMode(mode).foreachBatch(publish_batch),
        f"{folder}/checkpoint",
        every,
    )
    if snapshot.numbers:
        return snapshot
    empty_snapshot = PublishedSnapshot.at(spark, new_scratch_path(spark, "output"))
    return empty_snapshot.publish(
        results(spark.createDataFrame([], stream.schema), empty_snapshot)
    )
