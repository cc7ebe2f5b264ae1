"""Retail data model: four related shop tables, their feeds, and the standalone fashion listings dataset."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
    VarcharType,
)

from tillwork.schema import Field, Table

STATUSES = PENDING, SHIPPED, DELIVERED, CANCELLED = (
    "Pending",
    "Shipped",
    "Delivered",
    "Cancelled",
)

MAX_STOCK = 2**31 - 1

# The value of TODAY when a job has no run date. Fixed rather than read from the clock, so reruns are deterministic.
DEFAULT_RUN_DATE = date(2025, 4, 15)

CUSTOMERS = Table(
    "shop_customers",
    feed="new_customers",
    fields=(
        Field("customer_id", LongType()),
        Field("first_name", VarcharType(50)),
        Field("last_name", VarcharType(50)),
        Field("email", VarcharType(100), unique=True),
        Field("city", VarcharType(50)),
        Field("state", VarcharType(50)),
        Field("join_date", DateType()),
        Field("is_premium", BooleanType(), required=False, default=False),
    ),
)

PRODUCTS = Table(
    "shop_products",
    feed="new_products",
    fields=(
        Field("product_id", LongType()),
        Field("product_name", VarcharType(100)),
        Field("category", VarcharType(50)),
        Field("brand", VarcharType(50)),
        Field("unit_price", DecimalType(10, 2), check=lambda price: price > 0),
        Field("stock_qty", IntegerType(), default=0, check=lambda qty: qty >= 0),
    ),
)

ORDERS = Table(
    "shop_orders",
    feed="new_orders",
    fields=(
        Field("order_id", LongType()),
        Field("customer_id", LongType(), references=CUSTOMERS),
        Field("order_date", DateType(), accepts_today=True),
        Field(
            "status",
            VarcharType(20),
            default=PENDING,
            check=lambda status: status.isin(*STATUSES),
        ),
        Field("total_amount", DecimalType(12, 2), check=lambda amount: amount >= 0),
    ),
)

ITEMS = Table(
    "shop_order_items",
    feed="new_order_items",
    fields=(
        Field("item_id", LongType()),
        Field("order_id", LongType(), references=ORDERS),
        Field("product_id", LongType(), references=PRODUCTS),
        Field("quantity", IntegerType(), check=lambda qty: qty > 0),
        Field("unit_price", DecimalType(10, 2), check=lambda price: price > 0),
        Field(
            "discount_pct",
            DecimalType(5, 2),
            required=False,
            default=0,
            check=lambda pct: pct.between(0, 100),
        ),
    ),
)

TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ITEMS)

# Parent tables load before child tables; tables in the same stage are independent of each other.
LOAD_ORDER = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ITEMS,))

LISTING_SCHEMA = (
    StructType()
    .add("listing_id", LongType())
    .add("title", StringType())
    .add("category", StringType())
    .add("initial_price", DoubleType())
    .add("final_price", StringType())
    .add("discount", DoubleType())
    .add("rating", DoubleType())
    .add("ratings_count", LongType())
    .add("what_customers_said", StringType())
    .add("seller_name", StringType())
    .add("videos", StringType())
    .add("seller_information", StringType())
    .add("variations", StringType())
)

LISTING_MEASURES = ("initial_price", "discount", "rating", "ratings_count")

SCHEMAS = {
    "listings": LISTING_SCHEMA,
    "listing_files": (
        StructType()
        .add("file_id", LongType())
        .add("file_name", StringType())
        .add("content", StringType())
    ),
    "stock_changes": (
        StructType()
        .add("row_id", LongType())
        .add("sent_at", TimestampType())
        .add("product_id", LongType())
        .add("qty_change", IntegerType())
    ),
    **{table.name: table.schema for table in TABLES},
    **{table.feed: table.feed_schema for table in TABLES},
}
