"""Product recommendations based on each customer's category affinity.

A product's purchase probability is the customer's share of purchases in its category, smoothed towards the global
share, times the product's share of that category's buyers. Within a category this ranks products by popularity, so a
customer's top ``n`` new products are among the first ``n + k``, where ``k`` is the number they have already ordered.
The same holds for the overall ranking and the categories they never ordered from. Scanning each ranking to that depth
gives exactly the same result as scoring every customer-product pair, at a cost proportional to the number of purchases.

The last product scanned in any one category sets a score threshold (``bar``) that at least ``n`` new products meet.
Candidates below it are pruned as they are generated, so little more than the final result is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup
from tillwork.operators.slices import with_prefix_sum
from tillwork.sources.scratch import materialize

# Smoothing strength: the global prior has the weight of this many of the customer's own purchases.
PRIOR_PURCHASES = 10

_RANKING_PAGE_SIZE = 16
_OVERALL_RANKING = ""


def recommend(history: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's ``top_n`` available products bought by others, as ``rank``, ``product_id`` and ``score``.

    ``history`` has one row per ``customer_id`` and ordered ``product_id``, with its ``category`` and a ``bought`` flag
    marking actual purchases. ``products`` has ``product_id`` and ``available``.
    """
    history = materialize(
        history.withColumn("ranking", F.concat(F.lit("in "), "category")).drop(
            "category"
        )
    )
    affinities = materialize(
        history.groupBy("customer_id", "ranking").agg(
            F.count("*").alias("ordered"), F.count_if("bought").alias("own")
        )
    )
    rankings = _rank_products(history, products, _ranking_depths(affinities, top_n))
    cutoff_positions = affinities.withColumn("place", F.col("ordered") + top_n - 1)
    cutoff_products = lookup(cutoff_positions, rankings, ["ranking", "place"], "left")
    totals = [F.sum("ordered").alias("ordered"), F.sum("own").alias("all_own")]
    customers = materialize(
        cutoff_products.groupBy("customer_id").agg(
            *totals, F.max(_raw_score()).alias("bar")
        )
    )

    category_queries = affinities.join(
        customers.select("customer_id", "bar"), "customer_id"
    )
    category_candidates = _generate_candidates(
        category_queries, rankings, top_n, affinities
    ).join(history, ["customer_id", "product_id"], "anti")
    overall_queries = customers.select(
        "customer_id",
        F.lit(_OVERALL_RANKING).alias("ranking"),
        "ordered",
        F.lit(0).alias("own"),
        "bar",
    )
    seen_categories = affinities.select("customer_id", F.col("ranking").alias("home"))
    overall_candidates = _generate_candidates(
        overall_queries, rankings, top_n, overall_queries
    ).join(seen_categories, ["customer_id", "home"], "anti")

    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("weight"), "product_id"
    )
    return (
        category_candidates.unionByName(overall_candidates)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .join(customers, "customer_id")
        .withColumn("score", F.col("weight") / (F.col("all_own") + PRIOR_PURCHASES))
        .select("customer_id", "rank", "product_id", "score")
    )


def _ranking_depths(affinities: DataFrame, top_n: int) -> DataFrame:
    """Return the maximum depth that any customer needs from each ranking."""
    customer_totals = affinities.groupBy("customer_id").agg(
        F.sum("ordered").alias("ordered")
    )
    queries = affinities.select("ranking", "ordered").union(
        customer_totals.select(F.lit(_OVERALL_RANKING), "ordered")
    )
    return materialize(
        queries.groupBy("ranking").agg((F.max("ordered") + top_n).alias("depth"))
    )


def _rank_products(
    history: DataFrame, products: DataFrame, depths: DataFrame
) -> DataFrame:
    """Assign each available product a zero-based rank (``place``), both within its category (``home``) and overall.

    Each ranking is truncated to its required depth, which usually makes the result small enough to broadcast.
    """
    buyer_counts = materialize(
        history.filter("bought")
        .groupBy("product_id", "ranking")
        .agg(F.count("*").alias("buyers"))
    )
    category_totals = buyer_counts.groupBy("ranking").agg(
        F.sum("buyers").alias("category_buyers")
    )
    available = buyer_counts.join(products.filter("available"), "product_id", "semi")
    entries = lookup(
        available, category_totals, "ranking", keys_like=buyer_counts
    ).select(
        "product_id",
        F.col("ranking").alias("home"),
        (F.col("buyers") / F.col("category_buyers")).alias("category_share"),
        (F.col("buyers") / buyer_counts.agg(F.sum("buyers")).scalar()).alias(
            "overall_share"
        ),
        F.struct((-F.col("buyers")).alias("fewer_buyers"), "product_id").alias(
            "standing"
        ),
        F.lit(1).alias("one"),
    )
    exploded = entries.withColumn(
        "ranking", F.explode(F.array("home", F.lit(_OVERALL_RANKING)))
    )
    ranked = with_prefix_sum(
        exploded, ["ranking"], "standing", "one"
    ).withColumnRenamed("total_before", "place")
    truncated = lookup(ranked, depths, "ranking", keys_like=exploded).filter(
        "place < depth"
    )
    return materialize(
        truncated.withColumn("page", F.floor(F.col("place") / _RANKING_PAGE_SIZE)).drop(
            "standing", "one", "depth"
        )
    )


def _raw_score() -> Column:
    """Return the unnormalized score of a customer-product pair."""
    return F.col("own") * F.col("category_share") + PRIOR_PURCHASES * F.col(
        "overall_share"
    )


def _generate_candidates(
    queries: DataFrame, rankings: DataFrame, top_n: int, queries_like: DataFrame
) -> DataFrame:
    """Return the first ``top_n + ordered`` products per query, dropping those whose ``weight`` is below ``bar``.

    ``queries`` has one row per customer and ranking. ``queries_like`` has the same rankings and depths, and is
    cheaper to sample.
    """
    depth = F.col("ordered") + top_n
    page = F.explode(F.sequence(F.lit(0), F.floor((depth - 1) / _RANKING_PAGE_SIZE)))
    pages, pages_like = (df.withColumn("page", page) for df in (queries, queries_like))
    candidates = lookup(
        pages, rankings, ["ranking", "page"], keys_like=pages_like
    ).filter(F.col("place") < depth)
    eligible = candidates.filter(F.col("bar").isNull() | (_raw_score() >= F.col("bar")))
    return eligible.select(
        "customer_id", "product_id", "home", _raw_score().alias("weight")
    )
