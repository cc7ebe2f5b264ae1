"""Machine learning jobs trained on the listings and the order history."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.missing import finite
from tillwork.functions.retail import is_not_cancelled
from tillwork.operators import learning
from tillwork.operators.forecasting import MIN_HISTORY_DAYS, forecast_daily
from tillwork.operators.joins import lookup
from tillwork.operators.recommending import recommend
from tillwork.plans.listing_cleaning import median_discount
from tillwork.plans.listing_reports import read_listings
from tillwork.plans.sales import latest_order_date, read_sold_items
from tillwork.registry import job
from tillwork.shop import LISTING_MEASURES
from tillwork.sources.scratch import leaves_only_result, materialize
from tillwork.sources.tables import resolve_output_dir, read_table, save

# Listings whose id is divisible by this value form the holdout set for evaluating the discount model.
HOLDOUT_MODULUS = 5

# Bucket boundaries for the cancellation model's tenure feature, in days from join date to order date.
TENURE_BANDS = (7, 30, 90, 365)


def _normalize_text(col_name: str) -> Column:
    """Lowercase and trim text so that variants map to the same feature value. Nulls become empty strings."""
    return F.coalesce(F.lower(F.trim(col_name)), F.lit(""))


def _log_scale(col_name: str) -> Column:
    """Return ln(1 + x), clipping negative x to 0. Missing values stay missing."""
    value = finite(F.col(col_name))
    return F.log1p(F.when(value < 0, 0).otherwise(value))


@job
def predict_discounts(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Predict every listing's discount from its category, seller, list price and ratings.

    ``quality`` compares the mean absolute error on the holdout set against a baseline that imputes the training median.
    """
    output_dir = resolve_output_dir(spark, source, output)
    output_cols = ("listing_id", "category", "initial_price", "discount")
    numeric_features = {
        "log_price": _log_scale("initial_price"),
        "stars": F.when(F.col("rating").between(0, 5), F.col("rating")),
        "log_ratings": _log_scale("ratings_count"),
    }
    listings = read_listings(
        spark, source, "listing_id", "category", "seller_name", *LISTING_MEASURES
    ).select(
        *output_cols,
        _normalize_text("category").alias("kind"),
        _normalize_text("seller_name").alias("seller"),
        *(feature.alias(name) for name, feature in numeric_features.items()),
    )
    discount = F.col("discount")
    has_label = finite(discount).isNotNull()
    is_holdout = (F.col("listing_id") % HOLDOUT_MODULUS).eqNullSafe(0)
    training = listings.filter(has_label & ~is_holdout)
    model = learning.fit_additive(
        training, "discount", list(numeric_features), coarse="kind", fine="seller"
    )

    clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(100.0))
    predictions = save(
        model(listings).select(*output_cols, clipped.alias("predicted_discount")),
        output_dir,
        "predictions",
    )
    metrics = predictions.filter(has_label & is_holdout).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(discount - F.col("predicted_discount"))).alias("model_error"),
        F.avg(F.abs(discount - F.lit(median_discount(training)))).alias("median_error"),
    )
    save(metrics, output_dir, "quality")
    return predictions


@job
def predict_cancellations(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Train on orders before ``cutoff`` and predict the cancellation probability of those on or after it.

    The features are the order amount and the customer's state, membership and tenure. ``quality`` holds the area
    under the ROC curve, the mean predicted probability and the actual cancellation rate.
    """
    output_dir = resolve_output_dir(spark, source, output)
    customers = read_table(spark, source, "shop_customers").select(
        "customer_id", "join_date", "state", "is_premium"
    )
    tenure = F.datediff("order_date", "join_date")
    categorical_features = {
        "tenure_band": sum((tenure >= days).cast("int") for days in TENURE_BANDS),
        "region": _normalize_text("state"),
        "membership": F.col("is_premium"),
    }

    def build_dataset(period: Column) -> DataFrame:
        return lookup(
            read_table(spark, source, "shop_orders").filter(period),
            customers,
            "customer_id",
            "left",
        ).select(
            "order_id",
            (~is_not_cancelled()).alias("cancelled"),
            (F.rint(_log_scale("total_amount") * 10) / 10).alias("log_amount"),
            *(
                feature.cast("string").alias(name)
                for name, feature in categorical_features.items()
            ),
        )

    is_holdout = F.col("order_date") >= cutoff
    model = learning.fit_logistic(
        build_dataset(~is_holdout),
        "cancelled",
        ["log_amount"],
        list(categorical_features),
    )
    scored = model(build_dataset(is_holdout)).select(
        "order_id", "cancelled", F.col("prediction").alias("cancel_probability")
    )
    predictions = save(scored, output_dir, "predictions")

    labelled = predictions.withColumn("label", F.col("cancelled").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability").evaluate(
        labelled
    )
    metrics = labelled.agg(
        F.count("*").alias("orders"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg("cancel_probability").alias("mean_probability"),
        F.avg("label").alias("cancelled_share"),
    )
    save(metrics, output_dir, "quality")
    return predictions


@job
def customer_segments(
    spark: SparkSession, source: str, *, segments: int = 5
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM). Segment 0 has the lowest spend."""
    rfm_cols = ("recency_days", "order_count", "spend")
    buyers = materialize(
        read_table(spark, source, "shop_orders")
        .filter(is_not_cancelled())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last"),
            F.count("*").alias("order_count"),
            F.sum("total_amount").alias("spend"),
        )
        .withColumn(
            "recency_days", F.datediff(latest_order_date(spark, source), "last")
        )
    )
    log_features = {f"log_{name}": _log_scale(name) for name in rfm_cols}
    clustered = learning.cluster(
        buyers.withColumns(log_features), list(log_features), segments
    )
    return clustered.select("customer_id", *rfm_cols, F.col("cluster").alias("segment"))


@job
def forecast_category_demand(
    spark: SparkSession, source: str, *, horizon: int = 28
) -> DataFrame:
    """Forecast daily units per category from trend and weekly seasonality. Empty if history is under two weeks."""
    start, end = (
        read_table(spark, source, "shop_orders")
        .agg(F.min("order_date"), F.max("order_date"))
        .first()
    )
    days = (end - start).days + 1 if start else 0
    if days < MIN_HISTORY_DAYS:
        return spark.createDataFrame(
            [], "category string, forecast_date date, forecast_units double"
        )
    sales = read_sold_items(
        spark,
        source,
        is_not_cancelled(),
        of_item=[F.col("quantity").alias("amount")],
        of_order=[F.col("order_date").alias("day")],
        of_product=["category"],
    )
    return forecast_daily(sales, "category", start, days, horizon).toDF(
        "category", "forecast_date", "forecast_units"
    )


@job
@leaves_only_result
def recommend_products(
    spark: SparkSession, source: str, *, count: int = 10, before: date | None = None
) -> DataFrame:
    """For each customer with orders, recommend the top in-stock products that they have never ordered.

    Preferences are learned from uncancelled orders. ``before`` limits the history, holding out later orders for testing.
    """
    period = F.lit(True) if before is None else F.col("order_date") < before
    order_cols = ["customer_id", is_not_cancelled().alias("stands")]
    history = (
        read_sold_items(
            spark, source, period, of_order=order_cols, of_product=["category"]
        )
        .groupBy("customer_id", "product_id", "category")
        .agg(F.some("stands").alias("bought"))
    )
    in_stock = (F.col("stock_qty") > 0).alias("available")
    return recommend(
        history,
        read_table(spark, source, "shop_products").select("product_id", in_stock),
        count,
    )
