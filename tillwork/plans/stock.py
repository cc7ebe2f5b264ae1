"""Jobs that apply warehouse stock changes and compare stock levels with incoming demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero
from tillwork.operators.stock import apply_stock_updates
from tillwork.registry import job
from tillwork.shop import MAX_STOCK, PRODUCTS
from tillwork.sources.scratch import materialize, scratch_step
from tillwork.sources.tables import (
    resolve_output_dir,
    read_messages,
    read_table,
    save,
    save_all,
)


def _with_updated_stock(products: DataFrame) -> DataFrame:
    """Set ``stock_qty`` to ``stock_after`` and select the products table's columns."""
    return products.withColumn("stock_qty", F.col("stock_after")).select(
        PRODUCTS.columns
    )


@job
def update_stock(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Apply stock changes in the order they were sent, rejecting any that would cause negative stock or overflow.

    Writes the updated products and the rejected changes (``refused``). Returns each product's stock before and after.
    """
    output_dir = resolve_output_dir(spark, source, output)
    with scratch_step(spark):
        result = apply_stock_updates(
            read_table(spark, source, PRODUCTS.name),
            read_messages(spark, source, "stock_changes"),
        )
        summary = result.products.select(
            "product_id",
            F.col("stock_qty").alias("stock_before"),
            "stock_after",
            "applied",
            "refused",
        )
        outputs = {
            PRODUCTS.name: _with_updated_stock(result.products),
            "refused": result.refused,
            "summary": summary,
        }
        return save_all(spark, output_dir, outputs)["summary"]


@job
def merge_stock_changes(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Apply each product's net stock change in a single update, unless it would cause negative stock or overflow."""
    messages = read_messages(spark, source, "stock_changes", "product_id", "qty_change")
    net_changes = messages.groupBy("product_id").agg(
        F.sum("qty_change").alias("net_change")
    )
    stock = F.col("stock_qty")
    new_stock = stock + null_to_zero("net_change")
    in_range = new_stock.between(0, MAX_STOCK)
    merged_df = materialize(
        read_table(spark, source, PRODUCTS.name)
        .join(net_changes, "product_id", "left")
        .withColumns(
            {
                "stock_after": F.when(in_range, new_stock).otherwise(stock).cast("int"),
                "refused": ~in_range,
            }
        )
    )
    save(
        _with_updated_stock(merged_df),
        resolve_output_dir(spark, source, output),
        PRODUCTS.name,
    )
    return merged_df.select(
        "product_id",
        stock.alias("stock_before"),
        null_to_zero("net_change").alias("net_change"),
        "stock_after",
        "refused",
    )


@job
def stock_shortfall(spark: SparkSession, source: str) -> DataFrame:
    """Return products whose incoming order demand exceeds stock, with the number of batches requesting each."""
    items = read_messages(
        spark, source, "new_order_items", "batch_id", "product_id", "quantity"
    )
    demand = (
        items.filter(F.col("quantity").between(1, MAX_STOCK))
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units_wanted"),
            F.count_distinct("batch_id").alias("batches"),
        )
    )
    shortfall = F.col("units_wanted") - F.col("stock_qty")
    return (
        read_table(spark, source, PRODUCTS.name)
        .join(demand, "product_id")
        .filter(shortfall > 0)
        .select(
            "product_id",
            "stock_qty",
            "units_wanted",
            shortfall.alias("shortfall"),
            "batches",
        )
    )
