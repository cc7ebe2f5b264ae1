"""Post order transactions incrementally as their orders and items arrive.

A transaction has no end marker, so it is considered *closed* once the watermark (the slower feed's latest event time
minus ``wait_hours``) passes its last message. Only closed transactions are published, strictly in ``batch_id`` order,
so an open transaction blocks later ones. All available input is ingested before posting, so file order does not matter.
As long as no message is delayed by more than ``wait_hours``, the results match those of a single batch run.

Each posting carries forward pending messages, per-feed event times and posted keys, so history is never reread.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero
from tillwork.operators.frames import union_all
from tillwork.operators.posting import Posting, post_in_turn
from tillwork.plans.posting import OUTCOME_COLUMNS, publication
from tillwork.registry import job
from tillwork.shop import CUSTOMERS, DEFAULT_RUN_DATE, ITEMS, ORDERS, PRODUCTS
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.sources.scratch import materialize_with_cleanup, scratch_step
from tillwork.sources.tables import resolve_output_dir, read_table
from tillwork.sources.upserts import read_upserted_table, prepare_upsert
from tillwork.streaming.running import select_feed, publish_stream, stream_feeds
from tillwork.streaming.stored_keys import PartitionedKeyIndex

# Allowed lateness: messages arrive up to three days late, and a transaction's messages are sent within a few hours.
WAIT_HOURS = 78

_FEEDS = dict.fromkeys((ORDERS.feed, ITEMS.feed), ())
# Number of inbox versions consumed, last posted ``batch_id``, and each feed's latest event time in microseconds.
_PROGRESS = ("taken_in", "last_batch", *_FEEDS)


@job
def stream_post_orders(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: float | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    wait_hours: float = WAIT_HOURS,
    close_feeds: bool = False,
) -> DataFrame:
    """Commit or roll back each order transaction once it is closed, and account for every message received.

    Returns the columns of ``post_orders`` plus each transaction's ``state``. A ``final`` transaction is published to
    ``shop`` in the same form as by ``post_orders``. A ``provisional`` one is still open: its outcome assumes no more
    messages arrive, and a later run with the same output finalizes it. ``close_feeds`` signals the end of input.

    A message that arrives once posting has reached its ``batch_id`` is saved to ``late`` and counted in ``late_rows``.
    A transaction with only late messages is marked ``set_aside``.
    """
    output_dir = resolve_output_dir(spark, source, output)
    publisher = _MessagePublisher(
        PublishedSnapshot.at(spark, f"{output_dir}/shop"), source, run_date, wait_hours
    )
    ingest = partial(
        publish_stream,
        folder=f"{output_dir}/inbox",
        results=lambda messages, _: {"messages": messages},
    )
    ingest(stream_feeds(spark, source, _FEEDS))
    if every is not None:
        publisher.post(PublishedSnapshot.at(spark, f"{output_dir}/inbox"))
        ingest(
            stream_feeds(spark, source, _FEEDS, in_portions=False),
            every=every,
            then=publisher.post,
        )
    inbox = PublishedSnapshot.at(spark, f"{output_dir}/inbox")
    publisher.post(inbox, everything=close_feeds)
    return publisher.report(inbox)


class _MessagePublisher:
    """Posts inbox messages and publishes the results to the shop tables."""

    def __init__(
        self, shop: PublishedSnapshot, source: str, run_date: date, wait_hours: float
    ):
        self._spark = shop.spark
        self._shop = shop
        self._source = source
        self._run_date = run_date
        self._wait = round(wait_hours * 3600 * 1_000_000)
        self._progress = (
            shop.latest("progress").first().asDict()
            if shop.numbers
            else dict.fromkeys(_PROGRESS)
        )
        self._no_messages = shop.spark.createDataFrame(
            [], stream_feeds(shop.spark, source, _FEEDS).schema
        ).limit(0)
        self._stored_keys = {
            table: PartitionedKeyIndex(
                read_table(shop.spark, source, table.name), table.key
            )
            for table in (CUSTOMERS, ORDERS, ITEMS)
        }

    def post(self, inbox: PublishedSnapshot, everything: bool = False) -> None:
        """Publish closed transactions (or all, if ``everything`` is set) along with the messages still pending."""
        messages = self._unposted(inbox)
        is_on_time = self._is_in_time()
        max_event_times = self._clocks(messages)
        is_closed = (
            F.lit(True)
            if everything
            else self._is_closed(messages.filter(is_on_time), max_event_times)
        )
        is_ready = is_on_time & is_closed
        last_batch_id = F.greatest(
            F.max(F.when(is_ready, F.col("batch_id"))),
            F.lit(self._progress["last_batch"]),
        )
        num_ready_or_late, last_batch_id = messages.agg(
            F.count_if(is_ready | ~is_on_time), last_batch_id
        ).first()
        if self._shop.numbers and not num_ready_or_late:
            return
        progress = {
            "taken_in": len(inbox.numbers),
            "last_batch": last_batch_id,
            **max_event_times,
        }
        with scratch_step(self._spark):
            posting = self._posting(messages.filter(is_ready))
            tables = publication(posting, self._shop, self._source) | {
                "waiting": messages.filter(is_on_time & ~is_closed).hint("rebalance"),
                "late": messages.filter(~is_on_time),
                "progress": self._spark.range(0, 1, 1, 1).select(
                    *(
                        F.lit(value).cast("long").alias(name)
                        for name, value in progress.items()
                    )
                ),
            }
            for table, inserted_df in (
                (ORDERS, posting.added_orders),
                (ITEMS, posting.added_items),
            ):
                tables |= prepare_upsert(
                    inserted_df.select(table.key),
                    self._shop,
                    f"posted_{table.key}s",
                    table.key,
                )
            self._shop, self._progress = self._shop.publish(tables), progress

    def report(self, inbox: PublishedSnapshot) -> DataFrame:
        """Return every transaction with its state. Open transactions are evaluated in a dry run and not published."""
        outcomes = [
            self._shop.read("transactions")
            .drop("publication")
            .withColumn("state", F.lit("final"))
        ]
        waiting = self._unposted(inbox)
        if not waiting.isEmpty():
            provisional_df = materialize_with_cleanup(
                self._spark, lambda: self._posting(waiting).transactions
            )
            outcomes.append(provisional_df.withColumn("state", F.lit("provisional")))
        late_counts = self._shop.read("late").groupBy("batch_id").count()
        return (
            union_all(outcomes)
            .join(late_counts, "batch_id", "full")
            .fillna(
                {
                    "committed": False,
                    "order_rows": 0,
                    "item_rows": 0,
                    "state": "set_aside",
                }
            )
            .select(*OUTCOME_COLUMNS, "state", null_to_zero("count").alias("late_rows"))
        )

    def _unposted(self, inbox: PublishedSnapshot) -> DataFrame:
        """Return the messages left pending by the last posting, plus any received since."""
        waiting = (
            self._shop.latest("waiting") if self._shop.numbers else self._no_messages
        )
        unread_versions = inbox.numbers[self._progress["taken_in"] :]
        return (
            waiting.unionByName(inbox.read("messages", unread_versions))
            if unread_versions
            else waiting
        )

    def _is_in_time(self) -> Column:
        last_batch_id = self._progress["last_batch"]
        return (
            F.lit(True) if last_batch_id is None else F.col("batch_id") > last_batch_id
        )

    def _clocks(self, messages: DataFrame) -> dict[str, int | None]:
        """Return the latest event time seen so far on each feed, in microseconds."""
        latest_by_feed = dict(
            messages.groupBy("feed").agg(F.max(F.unix_micros("sent_at"))).collect()
        )
        return {
            feed: max(
                {latest_by_feed.get(feed), self._progress[feed]} - {None}, default=None
            )
            for feed in _FEEDS
        }

    def _is_closed(
        self, waiting: DataFrame, max_event_times: dict[str, int | None]
    ) -> Column:
        """Return a predicate for whether the watermark has passed a message's transaction and all earlier ones."""
        if None in max_event_times.values():
            return F.lit(False)
        recent_messages = waiting.filter(
            F.unix_micros("sent_at") >= min(max_event_times.values()) - self._wait
        )
        first_open_batch_id = recent_messages.agg(F.min("batch_id")).first()[0]
        return (
            F.lit(True)
            if first_open_batch_id is None
            else F.col("batch_id") < first_open_batch_id
        )

    def _posting(self, messages: DataFrame) -> Posting:
        orders, items = (
            select_feed(messages, table.feed, *table.feed_schema.names)
            for table in (ORDERS, ITEMS)
        )
        referencing_dfs = {CUSTOMERS: [orders], ORDERS: [orders, items], ITEMS: [items]}
        stored_tables = {
            table: key_index.near(*referencing_dfs[table])
            for table, key_index in self._stored_keys.items()
        }
        stored_tables[PRODUCTS] = read_table(self._spark, self._source, PRODUCTS.name)
        if self._shop.numbers:
            stored_tables[PRODUCTS] = read_upserted_table(
                self._shop, PRODUCTS.name, PRODUCTS.key
            )
            for table in (ORDERS, ITEMS):
                stored_tables[table] = stored_tables[table].union(
                    read_upserted_table(self._shop, f"posted_{table.key}s", table.key)
                )
        return post_in_turn(orders, items, stored_tables, self._run_date)
