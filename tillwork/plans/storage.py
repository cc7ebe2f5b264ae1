"""Storage setup jobs: create the shop's catalog database and write clustered table copies for fast lookups."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators import integrity
from tillwork.operators.frames import union_all
from tillwork.registry import job
from tillwork.schema import Table
from tillwork.session import run_concurrently
from tillwork.shop import CUSTOMERS, LOAD_ORDER, ORDERS, PRODUCTS
from tillwork.sources import catalog
from tillwork.sources.clustering import Layout, read_clustered, write_clustered
from tillwork.sources.tables import resolve_output_dir, read_table, save

LAYOUTS = {
    CUSTOMERS: Layout(CUSTOMERS, folders_by="state", sorted_by=("state", "city")),
    PRODUCTS: Layout(PRODUCTS, folders_by="category", sorted_by=("category",)),
    ORDERS: Layout(ORDERS, folders_by="order_date", sorted_by=("status", "order_date")),
}


@job
def create_shop_database(
    spark: SparkSession,
    source: str,
    *,
    database: str | None = None,
    location: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Create the shop database, set it as current, load its four tables, and return a per-column summary.

    All rows are loaded, even those that violate a constraint; violation counts are written to ``rule_breaches`` in the
    database directory. Rerunning the job overwrites the data. If ``database`` is omitted, a uniquely named database is
    created, in scratch space by default. If ``buckets`` is set, orders and items are bucketed by ``order_id`` so that
    jobs reading the database can join them without a shuffle.
    """
    if database is None:
        database, location = f"shop_{uuid4().hex}", resolve_output_dir(
            spark, source, location
        )
    location = resolve_output_dir(
        spark, source, catalog.use_database(spark, database, location)
    )

    def load_table(table: Table) -> DataFrame:
        bucket_spec = (
            catalog.BucketSpec(ORDERS.key, buckets)
            if buckets and ORDERS.key in table.columns
            else None
        )
        return catalog.load_table(
            read_table(spark, source, table.name),
            table,
            database,
            location,
            bucket_spec,
        )

    loaded_tables = {}
    for stage in LOAD_ORDER:
        loaded_tables.update(
            zip(
                stage,
                run_concurrently(
                    spark, (partial(load_table, table) for table in stage)
                ),
            )
        )
    check_summaries = {
        table: [integrity.summarize_row_checks(df, table)]
        for table, df in loaded_tables.items()
    }
    violations = integrity.violation_counts(check_summaries)
    save(violations.filter(F.col("violations") > 0), location, "rule_breaches")
    return union_all(
        catalog.describe_table(df, table.name) for table, df in loaded_tables.items()
    )


@job
def clustered_write(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write clustered table copies for fast lookups by city, state, category, order date and status.

    Returns the row count for each value of those columns, computed from the written copies. Query a copy with
    ``read_clustered`` and the table's entry in ``LAYOUTS``.
    """
    output_dir = resolve_output_dir(spark, source, output)

    def write_and_count(layout: Layout) -> DataFrame:
        write_clustered(
            read_table(spark, source, layout.table.name), layout, output_dir
        )
        counts_df = (
            read_clustered(spark, layout, output_dir).groupBy(*layout.sorted_by).count()
        )
        stringified_df = counts_df.withColumns(
            {name: F.col(name).cast("string") for name in layout.sorted_by}
        )
        unpivoted_df = stringified_df.unpivot(
            "count", layout.sorted_by, "column_name", "lookup_value"
        )
        return unpivoted_df.withColumn("table_name", F.lit(layout.table.name))

    return (
        union_all(
            run_concurrently(
                spark, (partial(write_and_count, layout) for layout in LAYOUTS.values())
            )
        )
        .groupBy("table_name", "column_name", "lookup_value")
        .agg(F.sum("count").alias("row_count"))
    )
