"""Apply stock updates in order, rejecting any that would take the stock out of the allowed range.

Products that stay in range regardless of update order need only an aggregation. For the rest, a running sum finds the
first rejection. Each rejection affects later updates, so from that point the updates are split into slices and replayed
in parallel. When a product spans slices, each slice starts from an estimated opening stock and reports the range of
openings that give the same accept/reject decisions. The slices are then chained, and those whose actual opening falls
outside that range are replayed. Each iteration resolves at least one more slice per product, and the process usually
converges in a few iterations.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero
from tillwork.operators.frames import map_partitions_in_order
from tillwork.operators.joins import lookup
from tillwork.operators.slices import assign_slices, with_sliced_prefix_sum
from tillwork.shop import MAX_STOCK
from tillwork.sources.scratch import materialize, drop_materialized

_PART = ["product_id", "slice"]
_TURN = ["sent_at", "row_id"]
_UNLIMITED = 2**62


class _SliceSummary(NamedTuple):
    """Result of replaying one product's updates within one slice.

    ``opening`` can decrease by ``room_down`` or increase by ``room_up`` without changing any accept/reject decision.
    ``total``, ``trough`` and ``peak`` are the final, minimum and maximum running sum of all changes, including rejected
    ones. ``settled`` means that ``closing`` is exact for this ``opening``.
    """

    product_id: int
    slice: int
    opening: int
    closing: int
    room_down: int
    room_up: int
    total: int
    trough: int
    peak: int
    settled: bool

    def nearest_safe(self, opening: int) -> int:
        """Clamp ``opening`` to the range in which no update is rejected."""
        return min(max(opening, -self.trough), MAX_STOCK - self.peak)


_SUMMARY = ", ".join(
    f"{name} {'boolean' if name == 'settled' else 'long'}"
    for name in _SliceSummary._fields
)


class StockUpdateResult(NamedTuple):
    """The products with their ``stock_after`` and ``applied`` and ``refused`` counts, plus the rejected updates."""

    products: DataFrame
    refused: DataFrame


def apply_stock_updates(products: DataFrame, updates: DataFrame) -> StockUpdateResult:
    """Add each update's ``qty_change`` to its product's stock, in order of ``sent_at`` and ``row_id``.

    Updates with a null quantity are rejected. Updates for unknown products are ignored.
    """
    change = F.col("qty_change")
    stock = F.col("stock_qty")
    updates = materialize(updates.dropna(subset="product_id"))
    totals = updates.groupBy("product_id").agg(
        F.count("*").alias("updates"),
        null_to_zero(F.sum(F.when(change < 0, change))).alias("outflow"),
        null_to_zero(F.sum(F.when(change > 0, change))).alias("inflow"),
    )
    stock_flows = materialize(
        products.select("product_id", "stock_qty").join(totals, "product_id")
    )
    at_risk_products = stock_flows.filter(
        (stock + F.col("outflow") < 0) | (stock + F.col("inflow") > MAX_STOCK)
    )
    at_risk_updates = lookup(
        updates.filter(change.isNotNull()),
        at_risk_products.select("product_id", "stock_qty"),
        "product_id",
    )
    null_qty_updates = lookup(
        updates.filter(change.isNull()),
        stock_flows.select("product_id"),
        "product_id",
        "semi",
    )
    rejected = materialize(
        updates.join(
            _find_out_of_range_updates(at_risk_updates), "row_id", "semi"
        ).unionByName(null_qty_updates)
    )

    rejected_totals = rejected.groupBy("product_id").agg(
        F.count("*").alias("refused"), F.sum(change).alias("undone")
    )
    net_change = (
        null_to_zero("inflow") + null_to_zero("outflow") - null_to_zero("undone")
    )
    updated = products.join(
        stock_flows.drop("stock_qty").join(rejected_totals, "product_id", "left"),
        "product_id",
        "left",
    ).select(
        *products.columns,
        (stock + net_change).cast("int").alias("stock_after"),
        (null_to_zero("updates") - null_to_zero("refused")).alias("applied"),
        null_to_zero("refused").alias("refused"),
    )
    return StockUpdateResult(updated, rejected)


def _find_out_of_range_updates(updates: DataFrame) -> DataFrame:
    """Return the ``row_id`` of each update that would take the stock out of range."""
    sliced = materialize(
        _updates_from_first_rejection(assign_slices(updates, ["product_id"], _TURN))
    )
    with_opening = sliced.join(
        F.broadcast(_resolve_opening_stock(sliced)), _PART, "left"
    )
    return _play(
        with_opening.withColumn("opening", F.coalesce("opening", "stock_qty")),
        _iter_rejected_updates,
        "row_id long",
    )


def _updates_from_first_rejection(sliced: DataFrame) -> DataFrame:
    """Return each product's updates starting at its first rejection, with the stock at that point as ``stock_qty``."""
    sort_key = F.struct(*_TURN)
    stock = F.col("stock_qty") + F.col("total_before")
    first_rejections = (
        with_sliced_prefix_sum(sliced, ["product_id"], _TURN, "qty_change")
        .filter(~(stock + F.col("qty_change")).between(0, MAX_STOCK))
        .groupBy("product_id")
        .agg(
            F.min(sort_key).alias("first_turn"),
            F.min_by(stock, sort_key).alias("stock_qty"),
        )
    )
    joined = lookup(
        sliced.drop("stock_qty"), materialize(first_rejections), "product_id"
    )
    return joined.filter(sort_key >= F.col("first_turn")).drop("first_turn")


def _resolve_opening_stock(sliced: DataFrame) -> DataFrame:
    """Compute the opening stock per slice for products that span slices, returning at most two rows per slice."""
    spans = sliced.groupBy("product_id", "stock_qty").agg(
        F.min("slice").alias("first"), F.max("slice").alias("last")
    )
    state = materialize(
        spans.filter(F.col("first") < F.col("last")).select(
            "product_id",
            F.explode(F.sequence("first", "last")).alias("slice"),
            F.col("stock_qty").alias("opening"),
            F.lit(False).alias("settled"),
        )
    )
    while pending_slices := [
        row.slice for row in state.filter("NOT settled").select("slice").collect()
    ]:
        # Filter on a literal list so the scan can skip the files of resolved slices.
        pending_updates = sliced.filter(F.col("slice").isin(pending_slices)).join(
            F.broadcast(state.filter("NOT settled")), _PART
        )
        summaries = _play(pending_updates, _summarize_slices, _SUMMARY).unionByName(
            state.filter("settled"), allowMissingColumns=True
        )
        sorted_summaries = summaries.repartition("product_id").sortWithinPartitions(
            _PART
        )
        previous_state, state = state, materialize(
            map_partitions_in_order(sorted_summaries, _chain_summaries, _SUMMARY)
        )
        drop_materialized(previous_state)
    return state.select(*_PART, "opening")


def _play(updates: DataFrame, walk: Callable, schema: str) -> DataFrame:
    sorted_updates = updates.repartition(*_PART).sortWithinPartitions(*_PART, *_TURN)
    return map_partitions_in_order(
        sorted_updates.select(*_PART, "opening", "row_id", "qty_change"), walk, schema
    )


def _iter_rejected_updates(rows: Iterator[tuple]) -> Iterator[tuple]:
    for (_, _, stock), updates in groupby(rows, key=itemgetter(0, 1, 2)):
        for _, _, _, row_id, change in updates:
            if 0 <= stock + change <= MAX_STOCK:
                stock += change
            else:
                yield (row_id,)


def _summarize_slices(rows: Iterator[tuple]) -> Iterator[_SliceSummary]:
    for (product_id, slice_id, opening), updates in groupby(
        rows, key=itemgetter(0, 1, 2)
    ):
        stock = opening
        room_down = _UNLIMITED
        room_up = _UNLIMITED
        total = trough = peak = 0
        for *_, change in updates:
            total += change
            trough = min(trough, total)
            peak = max(peak, total)
            new_stock = stock + change
            if new_stock < 0:
                room_up = min(room_up, -new_stock - 1)
            elif new_stock > MAX_STOCK:
                room_down = min(room_down, new_stock - MAX_STOCK - 1)
            else:
                stock = new_stock
                room_down = min(room_down, new_stock)
                room_up = min(room_up, MAX_STOCK - new_stock)
        yield _SliceSummary(
            product_id,
            slice_id,
            opening,
            stock,
            room_down,
            room_up,
            total,
            trough,
            peak,
            settled=True,
        )


def _chain_summaries(summaries: Iterator[tuple]) -> Iterator[_SliceSummary]:
    """Propagate each slice's closing stock to the opening stock of the product's next slice."""
    for _, product_summaries in groupby(
        map(_SliceSummary._make, summaries), key=itemgetter(0)
    ):
        yield from accumulate(
            product_summaries,
            lambda previous, current: _rebase_summary(current, previous.closing),
        )


def _rebase_summary(summary: _SliceSummary, opening: int) -> _SliceSummary:
    """Adjust a summary to a new opening stock, estimating the closing stock if an accept/reject decision changes."""
    shift = opening - summary.opening
    if -summary.room_down <= shift <= summary.room_up:
        margins = {
            "room_down": summary.room_down + shift,
            "room_up": summary.room_up - shift,
        }
        return summary._replace(
            opening=opening, closing=summary.closing + shift, **margins
        )
    # Once the stock hits a bound, the closing stock tends to be independent of the opening stock.
    both_have_rejections = all(
        summary.nearest_safe(stock) != stock for stock in (opening, summary.opening)
    )
    estimated_closing = (
        summary.closing
        if both_have_rejections
        else summary.nearest_safe(opening) + summary.total
    )
    return summary._replace(opening=opening, closing=estimated_closing, settled=False)
