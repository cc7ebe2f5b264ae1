"""Jobs that post the order feeds to the shop tables.

The output directory holds publications (see ``sources.publishing``); ``posted_tables`` reads the three tables from it.
The first publication is a full snapshot that includes the source rows; later ones hold only inserts and updates.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero
from tillwork.operators import integrity
from tillwork.operators.frames import aggregate_to_rows, union_all
from tillwork.operators.posting import (
    Posting,
    post_single_transaction,
    post_in_turn,
    summarize_transactions,
    find_transaction_violations,
)
from tillwork.registry import job
from tillwork.schema import Table
from tillwork.shop import DEFAULT_RUN_DATE, ITEMS, ORDERS, PRODUCTS, TABLES
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.sources.scratch import leaves_only_result, scratch_step
from tillwork.sources.tables import (
    resolve_output_dir,
    read_messages,
    read_tables_with_dependencies,
    read_table,
    save,
)
from tillwork.sources.upserts import read_upserted_table, prepare_upsert

OUTCOME_COLUMNS = ("batch_id", "committed", "order_rows", "item_rows")


def posted_tables(snapshot: PublishedSnapshot) -> dict[Table, DataFrame]:
    """Read the orders, items and products with all published postings applied. Posted rows have a ``batch_id``."""
    return {
        ORDERS: snapshot.read(ORDERS.name),
        ITEMS: snapshot.read(ITEMS.name),
        PRODUCTS: read_upserted_table(snapshot, PRODUCTS.name, PRODUCTS.key),
    }


def current_tables(snapshot: PublishedSnapshot, source: str) -> dict[Table, DataFrame]:
    """Return the current state of the four shop tables, including any published postings."""
    source_tables = read_tables_with_dependencies(snapshot.spark, source, *TABLES)
    return (
        source_tables | posted_tables(snapshot) if snapshot.numbers else source_tables
    )


def publication(
    posting: Posting, snapshot: PublishedSnapshot, source: str
) -> dict[str, DataFrame]:
    """Build the tables to publish for a posting. The ``transactions`` table also serves as the checkpoint."""
    if snapshot.numbers:
        updates = {
            ORDERS: posting.added_orders,
            ITEMS: posting.added_items,
            PRODUCTS: posting.sold_products,
        }
    else:
        updates = posting.applied_to(
            read_tables_with_dependencies(snapshot.spark, source, *TABLES)
        )
    return {
        ORDERS.name: updates[ORDERS],
        ITEMS.name: updates[ITEMS],
        **prepare_upsert(updates[PRODUCTS], snapshot, PRODUCTS.name, PRODUCTS.key),
        "transactions": posting.transactions.withColumn(
            "publication", F.lit(len(snapshot.numbers))
        ),
        "rolled_back_orders": posting.rolled_back_orders,
        "rolled_back_items": posting.rolled_back_items,
        "violations": posting.violations,
    }


def _read_feeds(
    spark: SparkSession, source: str, condition: Column | str = "true"
) -> list[DataFrame]:
    return [
        read_messages(spark, source, table.feed).filter(condition)
        for table in (ORDERS, ITEMS)
    ]


def _verify_posted_transactions(
    snapshot: PublishedSnapshot, source: str, is_pending: Column
) -> None:
    """Raise if the feeds contain new or changed transactions at or before the last published one."""
    received = summarize_transactions(*_read_feeds(snapshot.spark, source, ~is_pending))
    unmatched = received.join(snapshot.read("transactions"), received.columns, "anti")
    count, first_batch_id = unmatched.agg(F.count("*"), F.min("batch_id")).first()
    if count:
        raise ValueError(
            f"{count} transactions, from batch {first_batch_id} on, are new or have changed since their turn passed in "
            f"{snapshot.folder}. Post the feeds into a new output, or send those rows again under a new batch_id."
        )


def _is_pending(snapshot: PublishedSnapshot) -> Column:
    """Return a filter for rows whose transaction comes after the last published one."""
    for version in reversed(snapshot.numbers):
        last_batch_id = (
            snapshot.read("transactions", [version]).agg(F.max("batch_id")).first()[0]
        )
        if last_batch_id is not None:
            return F.col("batch_id") > last_batch_id
    return F.lit(True)


def _pending_range_filters(
    snapshot: PublishedSnapshot, source: str, steps: int
) -> list[Column]:
    """Return filters that split the pending transactions into consecutive ranges with similar row counts."""
    if steps < 1:
        raise ValueError(f"Posting needs at least one step, not {steps}.")
    batch_id = F.col("batch_id")
    if not snapshot.numbers and steps == 1:
        return [F.lit(True)]
    is_pending = _is_pending(snapshot)
    if snapshot.numbers:
        _verify_posted_transactions(snapshot, source, is_pending)
    batches = union_all(
        read_table(snapshot.spark, source, table.feed).select(batch_id)
        for table in (ORDERS, ITEMS)
    )
    quantiles = [step / steps for step in range(1, steps + 1)]
    upper_bounds = (
        batches.filter(is_pending)
        .agg(F.percentile_approx(batch_id, quantiles))
        .first()[0]
    )
    if upper_bounds is None:
        return [] if snapshot.numbers else [is_pending]
    splits = sorted(set(upper_bounds[:-1]))
    lower_filters = [is_pending, *(is_pending & (batch_id > split) for split in splits)]
    return [
        lower & (batch_id <= split) for lower, split in zip(lower_filters, splits)
    ] + lower_filters[-1:]


@job
def post_orders(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    steps: int = 1,
    stop_after: int | None = None,
) -> DataFrame:
    """Post each batch of the order feeds as a transaction and return the commit status of each.

    Each of the ``steps`` atomically publishes orders, items, stock and a checkpoint, plus the rolled-back rows and
    their violations. ``stop_after`` ends the run after that many steps. A rerun with the same output resumes after the
    last published transaction and is a no-op if none is pending. It raises if the feeds have since gained an earlier
    transaction, or late rows for one that was already posted.
    """
    snapshot = PublishedSnapshot.at(spark, resolve_output_dir(spark, source, output))
    for step_filter in _pending_range_filters(snapshot, source, steps)[:stop_after]:
        with scratch_step(spark):
            orders, items = _read_feeds(spark, source, step_filter)
            posting = post_in_turn(
                orders, items, current_tables(snapshot, source), run_date
            )
            snapshot = snapshot.publish(publication(posting, snapshot, source))
    return snapshot.read("transactions").select(*OUTCOME_COLUMNS)


@job
@leaves_only_result
def rollback_reasons(spark: SparkSession, source: str) -> DataFrame:
    """Count, for each integrity rule, the transactions rolled back by ``post_orders`` that violate it.

    ``sole_reason`` counts the transactions that violate no other rule, and ``lost_to_earlier`` those that violate this
    one only because an earlier transaction used their keys or stock. Nothing is posted.
    """
    rules = [*integrity.declared_rules(ORDERS), *integrity.declared_rules(ITEMS)]
    rules.append((PRODUCTS.name, integrity.CHECK, "stock_qty"))
    violations = find_transaction_violations(
        *_read_feeds(spark, source),
        read_tables_with_dependencies(spark, source, *TABLES),
    )
    rule_index = (
        F.array_position(
            F.lit(list(map(" ".join, rules))), F.concat_ws(" ", *integrity.RULE_COLUMNS)
        )
        - 1
    )
    # Build two bitmasks per transaction: all violated rules, and those violated regardless of earlier transactions.
    transactions = (
        violations.withColumn(
            "bit",
            F.call_function("shiftleft", F.lit(1).cast("long"), rule_index.cast("int")),
        )
        .groupBy("batch_id")
        .agg(
            F.bit_or("bit").alias("broken"),
            F.expr("bit_or(if(lost_to_earlier, 0, bit)) AS anyway"),
        )
    )

    def summarize_rule(index: int, rule: tuple[str, str, str]) -> dict:
        violates, violates_independently = (
            F.getbit(name, F.lit(index)) == 1 for name in ("broken", "anyway")
        )
        return dict(zip(integrity.RULE_COLUMNS, rule)) | {
            "rolled_back": F.count_if(violates),
            "sole_reason": F.count_if(F.col("broken") == 1 << index),
            "lost_to_earlier": F.count_if(violates & ~violates_independently),
        }

    return aggregate_to_rows(
        transactions, (summarize_rule(index, rule) for index, rule in enumerate(rules))
    )


@job
def post_orders_resume(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Post in two runs, stopping halfway and resuming from the checkpoint, then reconcile the stock.

    Returns each product's stock before and after, and the units posted, which must account for the difference.
    """
    output_dir = resolve_output_dir(spark, source, output)
    post_orders(
        spark, source, output=output_dir, run_date=run_date, steps=2, stop_after=1
    )
    post_orders(spark, source, output=output_dir, run_date=run_date)

    posted = posted_tables(PublishedSnapshot.at(spark, output_dir))
    units_sold = (
        posted[ITEMS]
        .dropna(subset="batch_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    before = read_table(spark, source, PRODUCTS.name).select(
        "product_id", F.col("stock_qty").alias("stock_before")
    )
    after = posted[PRODUCTS].select(
        "product_id", F.col("stock_qty").alias("stock_after")
    )
    return (
        before.join(after, "product_id")
        .join(units_sold, "product_id", "left")
        .select(
            "product_id",
            "stock_before",
            null_to_zero("units").alias("units_posted"),
            "stock_after",
        )
    )


def _find_existing_commit(
    snapshot: PublishedSnapshot, received: DataFrame
) -> int | None:
    """Return the number of the publication that committed exactly these transactions, or None."""
    if not snapshot.numbers:
        return None
    checksum = [F.count("*").alias("transactions"), F.bit_xor("digest").alias("digest")]
    versions = (
        snapshot.read("transactions")
        .groupBy("publication")
        .agg(*checksum, F.every("committed").alias("all"))
    )
    matches = versions.filter("all").join(
        received.agg(*checksum), ["transactions", "digest"]
    )
    return matches.agg(F.min("publication")).first()[0]


@job
def post_orders_all_or_nothing(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Post the order feeds as one atomic transaction, so any violation leaves all three tables unchanged.

    The tables are published only on commit; the ``violations`` are saved either way. Returns each table's row count
    before and after, and its number of bad rows: new rows that violate a rule, or products that would be oversold.
    Reruns are idempotent: feeds already committed to this output are skipped and the original result is returned.
    """
    snapshot = PublishedSnapshot.at(spark, resolve_output_dir(spark, source, output))
    orders, items = _read_feeds(spark, source)
    version = _find_existing_commit(snapshot, summarize_transactions(orders, items))
    if version is None:
        version = len(snapshot.numbers)
        with scratch_step(spark):
            posting = post_single_transaction(
                orders, items, current_tables(snapshot, source), run_date
            )
            violations = save(posting.violations, snapshot.folder, "violations")
            if violations.isEmpty():
                snapshot = snapshot.publish(publication(posting, snapshot, source))
    else:
        violations = snapshot.read("violations", [version])
    committed = version in snapshot.numbers
    states = (
        replace(snapshot, numbers=snapshot.numbers[:end])
        for end in (version, version + 1)
    )
    before, after = (current_tables(state, source) for state in states)

    def summarize_table(table: Table) -> DataFrame:
        bad_rows = F.count_distinct("value" if table is PRODUCTS else "row_id").alias(
            "bad_rows"
        )
        counts = violations.filter(F.col("table_name") == table.name).agg(bad_rows)
        return counts.select(
            F.lit(table.name).alias("table_name"),
            before[table].agg(F.count("*")).scalar().alias("rows_before"),
            "bad_rows",
            after[table].agg(F.count("*")).scalar().alias("rows_after"),
            F.lit(committed).alias("committed"),
        )

    return union_all(map(summarize_table, (ORDERS, ITEMS, PRODUCTS)))
