"""Streaming jobs for the order feeds. Results are unaffected by late or out-of-order messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.retail import cast_to_revenue_type
from tillwork.operators import integrity
from tillwork.operators.joins import lookup
from tillwork.plans.shop_reports import status_totals
from tillwork.registry import job
from tillwork.shop import ITEMS, ORDERS
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import (
    resolve_output_dir,
    read_tables_with_dependencies,
    read_table,
)
from tillwork.sources.upserts import read_upserted_table, prepare_upsert
from tillwork.streaming.running import (
    select_feed,
    publish_stream,
    stream_feeds,
    stream_messages,
)
from tillwork.streaming.stored_keys import PartitionedKeyIndex

# Time bucket width as a multiple of the join window, chosen so that most orders overlap only one bucket.
_JOIN_WINDOWS_PER_BUCKET = 12

_MATCH_COLUMNS_BY_FEED = {
    ORDERS.feed: ("batch_id", "order_id", "sent_at", "customer_id"),
    ITEMS.feed: ("batch_id", "order_id", "sent_at", "product_id", "quantity"),
}


def _resolve_order_verdicts(violations: DataFrame) -> DataFrame:
    """Return the highest-priority verdict for each order with violations."""
    kind = F.col("kind")
    verdict = (
        F.when(F.some(F.isnull("value")), "missing_value")
        .when(F.some(kind.isin(integrity.CHECK, integrity.TYPE)), "bad_value")
        .when(F.some(kind == integrity.PRIMARY_KEY), "stored_key")
        .otherwise("unknown_customer")
    )
    return violations.groupBy("row_id").agg(verdict.alias("verdict"))


@job
def stream_validate_orders(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Validate each order independently against the stored tables and append it to ``accepted`` or ``rejected``."""
    key_indexes = {
        table: PartitionedKeyIndex(df, table.key)
        for table, df in read_tables_with_dependencies(spark, source, ORDERS).items()
    }

    def validate_batch(orders: DataFrame, _: PublishedSnapshot) -> dict[str, DataFrame]:
        pruned_keys = {
            table: key_index.near(orders) for table, key_index in key_indexes.items()
        }
        verdicts = materialize(
            _resolve_order_verdicts(
                integrity.find_violations(orders, ORDERS, pruned_keys)
            )
        )
        return {
            "accepted": orders.join(verdicts, "row_id", "anti").withColumn(
                "verdict", F.lit("accepted")
            ),
            "rejected": orders.join(verdicts, "row_id"),
        }

    orders = integrity.with_default_values(
        stream_messages(spark, source, ORDERS.feed), ORDERS
    )
    snapshot = publish_stream(
        orders, resolve_output_dir(spark, source, output), validate_batch, every=every
    )
    return (
        snapshot.read("accepted")
        .unionByName(snapshot.read("rejected"))
        .select("row_id", "order_id", "verdict")
    )


@job
def stream_revenue_by_status(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Maintain a ``summary`` of order counts and revenue by status.

    Includes stored orders, plus incoming orders whose status and amount are both valid.
    """
    columns = ("status", "total_amount")
    stored_totals = materialize(status_totals(read_table(spark, source, ORDERS.name)))
    orders = integrity.with_default_values(
        stream_messages(spark, source, ORDERS.feed, *columns, "omitted"), ORDERS
    )
    rules = [
        rule
        for rule in integrity.row_rules(ORDERS, ORDERS.feed_schema)
        if rule.column in columns
    ]

    def merge_totals(
        stream_totals: DataFrame, _: PublishedSnapshot
    ) -> dict[str, DataFrame]:
        aggregations = F.sum("total_orders").alias(
            "total_orders"
        ), cast_to_revenue_type(F.sum("total_revenue")).alias("total_revenue")
        return {
            "summary": stored_totals.unionByName(stream_totals)
            .groupBy("status")
            .agg(*aggregations)
        }

    stream_totals = status_totals(orders.filter(~integrity.violates_any(rules)))
    output_dir = resolve_output_dir(spark, source, output)
    return publish_stream(
        stream_totals, output_dir, merge_totals, mode="complete", every=every
    ).latest("summary")


@job
def stream_hourly_order_intake(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Maintain the count and total amount of orders per UTC hour of ``sent_at``. Late orders update their window."""
    hourly_totals = (
        stream_messages(spark, source, ORDERS.feed, "sent_at", "total_amount")
        .groupBy(F.window("sent_at", "1 hour"))
        .agg(
            F.count("*").alias("order_rows"),
            F.sum("total_amount").alias("total_amount"),
        )
        .select(F.col("window.start").alias("hour_start"), "order_rows", "total_amount")
    )

    def upsert_batch(
        updates_df: DataFrame, snapshot: PublishedSnapshot
    ) -> dict[str, DataFrame]:
        return prepare_upsert(updates_df, snapshot, "hours", "hour_start")

    snapshot = publish_stream(
        hourly_totals,
        resolve_output_dir(spark, source, output),
        upsert_batch,
        mode="update",
        every=every,
    )
    return read_upserted_table(snapshot, "hours", "hour_start")


def _join_orders_to_items(
    orders: DataFrame, items: DataFrame, window_micros: int
) -> DataFrame:
    """Join orders from the first input to items from the second within the time window. Skewed keys are salted."""
    sent_micros = F.unix_micros("sent_at")

    def to_time_bucket(epoch_micros: Column) -> Column:
        return F.floor(
            epoch_micros / (_JOIN_WINDOWS_PER_BUCKET * max(window_micros, 1))
        )

    orders = (
        select_feed(orders, ORDERS.feed, "row_id", *_MATCH_COLUMNS_BY_FEED[ORDERS.feed])
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    to_time_bucket(sent_micros - window_micros),
                    to_time_bucket(sent_micros + window_micros),
                )
            ),
        )
        .withColumnsRenamed({"row_id": "order_row_id", "sent_at": "order_sent_at"})
    )
    items = (
        select_feed(items, ITEMS.feed, "row_id", *_MATCH_COLUMNS_BY_FEED[ITEMS.feed])
        .withColumn("slot", to_time_bucket(sent_micros))
        .withColumnsRenamed({"row_id": "item_row_id", "sent_at": "item_sent_at"})
    )
    return (
        lookup(items, orders, ["batch_id", "order_id", "slot"])
        .filter(
            F.abs(F.unix_micros("item_sent_at") - F.unix_micros("order_sent_at"))
            <= window_micros
        )
        .select(
            "order_row_id",
            "item_row_id",
            "order_id",
            "customer_id",
            "product_id",
            "quantity",
        )
    )


@job
def stream_match_order_items(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: float | None = None,
    within_seconds: int = 600,
) -> DataFrame:
    """Join items to their orders with the same ``batch_id`` sent within ``within_seconds``, appending to ``pairs``.

    Each micro-batch is saved to ``messages`` and its event-time range to ``periods``. It is joined with itself and
    with earlier micro-batches whose ranges come within the join window. An item is compared only with orders whose
    window overlaps its time bucket.
    """
    window_micros = within_seconds * 1_000_000

    def match_batch(
        batch_df: DataFrame, snapshot: PublishedSnapshot
    ) -> dict[str, DataFrame]:
        sent_micros = F.unix_micros("sent_at")
        version = F.lit(len(snapshot.numbers)).alias("publication")
        periods = batch_df.agg(
            version,
            F.min(sent_micros).alias("earliest"),
            F.max(sent_micros).alias("latest"),
        )
        pairs = _join_orders_to_items(batch_df, batch_df, window_micros)
        if snapshot.numbers:
            _, earliest, latest = periods.first()
            start = F.lit(earliest).cast("long") - window_micros
            end = F.lit(latest).cast("long") + window_micros
            previous_periods = snapshot.latest("periods")
            if overlapping_periods := previous_periods.filter(
                (F.col("latest") >= start) & (F.col("earliest") <= end)
            ).collect():
                history_df = snapshot.read(
                    "messages", [period.publication for period in overlapping_periods]
                )
                history_df = history_df.filter(
                    F.col("sent_at").between(
                        F.timestamp_micros(start), F.timestamp_micros(end)
                    )
                )
                pairs = pairs.union(
                    _join_orders_to_items(history_df, batch_df, window_micros)
                ).union(_join_orders_to_items(batch_df, history_df, window_micros))
            periods = previous_periods.union(periods).coalesce(1)
        return {"pairs": pairs, "messages": batch_df, "periods": periods}

    messages = stream_feeds(
        spark, source, _MATCH_COLUMNS_BY_FEED, where="order_id IS NOT NULL"
    )
    return publish_stream(
        messages, resolve_output_dir(spark, source, output), match_batch, every=every
    ).read("pairs")
