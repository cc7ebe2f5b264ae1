"""Tests for the prediction jobs: holdout accuracy, parity with brute-force references, and edge-case or empty input."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.rows import item, order, product
from tests.support import (
    assert_same_rows,
    load_rows,
    collect_rows,
    track_shuffled_rows,
    run_sql,
)
from tillwork.operators.recommending import PRIOR_PURCHASES
from tillwork.plans import predictions
from tillwork.plans.sales_sql import SOLD_ITEMS

NEW_YEAR = date(2025, 1, 1)


def load_sales(source):
    return run_sql(
        source, f"SELECT *, status <> 'Cancelled' stands FROM {SOLD_ITEMS}"
    ).to_pylist()


def test_every_listing_gets_a_discount_in_valid_range(spark, any_source):
    rows = collect_rows(predictions.predict_discounts(spark, any_source))
    assert len(rows) == len(load_rows(any_source, "listings"))
    assert all(0 <= row["predicted_discount"] <= 100 for row in rows)


def test_discount_model_beats_median_baseline_without_holdout_leakage(
    spark, sample_source, make_source, output
):
    pdf = predictions.predict_discounts(spark, sample_source, output=output).toPandas()
    labeled = pdf.dropna(subset="discount")
    held_out = labeled[labeled.listing_id % 5 == 0]
    training = labeled[labeled.listing_id % 5 != 0]
    model_mae = (held_out.discount - held_out.predicted_discount).abs().mean()
    baseline_mae = (held_out.discount - training.discount.median()).abs().mean()
    assert model_mae <= 0.65 * baseline_mae
    expected_metrics = {
        "held_out_rows": len(held_out),
        "model_error": model_mae,
        "median_error": baseline_mae,
    }
    assert_same_rows(load_rows(output, "quality"), [expected_metrics])

    listings = load_rows(sample_source, "listings")
    relabeled = [
        row | {"discount": 1.0} if (row["listing_id"] or 1) % 5 == 0 else row
        for row in listings
    ]
    rerun_pdf = predictions.predict_discounts(
        spark, make_source(listings=relabeled)
    ).toPandas()
    assert sorted(rerun_pdf.predicted_discount) == pytest.approx(
        sorted(pdf.predicted_discount)
    )


def test_every_recent_order_gets_a_probability(spark, any_source):
    rows = collect_rows(predictions.predict_cancellations(spark, any_source))
    recent_orders = [
        row
        for row in load_rows(any_source, "shop_orders")
        if row["order_date"] >= NEW_YEAR
    ]
    labels = [(row["order_id"], row["status"] == "Cancelled") for row in recent_orders]
    assert sorted((row["order_id"], row["cancelled"]) for row in rows) == sorted(labels)
    assert all(0 <= row["cancel_probability"] <= 1 for row in rows)


def test_cancellation_model_meets_auc_threshold_and_is_calibrated(
    spark, sample_source, output
):
    pdf = predictions.predict_cancellations(
        spark, sample_source, output=output
    ).toPandas()
    positives = pdf.cancelled.sum()
    auc = (
        pdf.cancel_probability.rank()[pdf.cancelled].mean() - (positives + 1) / 2
    ) / (len(pdf) - positives)
    assert auc >= 0.65
    assert pdf.cancel_probability.mean() == pytest.approx(
        pdf.cancelled.mean(), abs=0.03
    )
    assert load_rows(output, "quality")[0]["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_statuses_after_cutoff_do_not_leak_into_training(spark, make_source):
    orders = [order(key) for key in range(20)] + [
        order(99, order_date=NEW_YEAR, status="Cancelled")
    ]
    assert (
        predictions.predict_cancellations(spark, make_source(shop_orders=orders))
        .first()
        .cancel_probability
        < 0.05
    )


def test_segments_have_low_within_cluster_variance_and_exact_rfm_metrics(
    spark, any_source
):
    segments_df = predictions.customer_segments(spark, any_source)
    rfm_sql = """
        SELECT customer_id, (SELECT max(order_date) FROM shop_orders) - max(order_date) recency_days,
               count(*) order_count, sum(total_amount) spend
        FROM shop_orders WHERE status <> 'Cancelled' GROUP BY customer_id
    """
    assert_same_rows(
        collect_rows(segments_df.drop("segment")),
        run_sql(any_source, rfm_sql).to_pylist(),
    )
    pdf = segments_df.toPandas()
    assert set(pdf.segment) <= set(range(5))
    if len(pdf) >= 100:
        log_features = np.log1p(
            pdf[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
        )
        scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
        assert pdf.segment.nunique() == 5
        assert (
            (scaled - scaled.groupby(pdf.segment).transform("mean")) ** 2
        ).to_numpy().mean() <= 0.35
        assert scaled.spend.groupby(pdf.segment).mean().is_monotonic_increasing


def test_identical_customers_share_a_segment(spark, make_source):
    source = make_source(shop_orders=[order(key, customer_id=key) for key in range(7)])
    assert {
        row.segment for row in predictions.customer_segments(spark, source).collect()
    } == {0}


def test_forecasts_match_direct_least_squares_fit(spark, any_source):
    dates = [row["order_date"] for row in load_rows(any_source, "shop_orders")] or [
        NEW_YEAR
    ]
    start_date = min(dates)
    days = (max(dates) - min(dates)).days + 1
    daily_units = defaultdict(lambda: np.zeros(days))
    for sale in load_sales(any_source):
        if sale["stands"]:
            daily_units[sale["category"]][
                (sale["order_date"] - start_date).days
            ] += sale["quantity"]
    offsets = np.arange(days + 28)
    design = np.column_stack([offsets, pd.get_dummies(offsets % 7)]).astype(float)
    expected = {
        (category, start_date + timedelta(days + step)): value
        for category, series in daily_units.items()
        for step, value in enumerate(
            design[days:] @ np.linalg.lstsq(design[:days], series, rcond=None)[0]
        )
    }
    rows = predictions.forecast_category_demand(spark, any_source).collect()
    forecasts = {(row.category, row.forecast_date): row.forecast_units for row in rows}
    assert forecasts == pytest.approx(expected, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize(("days", "forecasts"), [(13, 0), (14, 28)])
def test_forecast_requires_two_weeks_of_history(spark, make_source, days, forecasts):
    orders = [
        order(1, order_date=NEW_YEAR),
        order(2, order_date=NEW_YEAR + timedelta(days - 1), status="Cancelled"),
    ]
    source = make_source(
        shop_orders=orders, shop_products=[product(1)], shop_order_items=[item(1)]
    )
    assert predictions.forecast_category_demand(spark, source).count() == forecasts


def test_recommendations_match_brute_force_scoring(spark, any_source):
    sales = load_sales(any_source)
    ordered_pairs = {(sale["customer_id"], sale["product_id"]) for sale in sales}
    purchases = {
        (sale["customer_id"], sale["product_id"], sale["category"])
        for sale in sales
        if sale["stands"]
    }
    in_stock = {
        row["product_id"]
        for row in load_rows(any_source, "shop_products")
        if row["stock_qty"] > 0
    }
    product_counts = Counter(row[1:] for row in purchases)
    category_counts = Counter(row[2] for row in purchases)
    affinity = Counter(row[::2] for row in purchases)
    customer_counts = Counter(row[0] for row in purchases)

    expected = []
    for cid in {cid for cid, _ in ordered_pairs}:
        weights = {
            pid: affinity[cid, category] * (n / category_counts[category])
            + PRIOR_PURCHASES * (n / len(purchases))
            for (pid, category), n in product_counts.items()
            if pid in in_stock and (cid, pid) not in ordered_pairs
        }
        for rank, pid in enumerate(
            sorted(weights, key=lambda pid: (-weights[pid], pid))[:4], 1
        ):
            score = weights[pid] / (customer_counts[cid] + PRIOR_PURCHASES)
            expected.append(
                {"customer_id": cid, "rank": rank, "product_id": pid, "score": score}
            )
    assert_same_rows(
        collect_rows(predictions.recommend_products(spark, any_source, count=4)),
        expected,
    )


def test_recommendation_candidates_are_pruned_before_shuffle(
    spark, make_source, as_if_large, monkeypatch
):
    # Each customer buys one product in each of eight categories, plus three more in the first category.
    baskets = [
        [*range(cid, 160, 20), *((cid + offset) % 20 for offset in (1, 2, 3))]
        for cid in range(20)
    ]
    purchases = [(cid, pid) for cid, basket in enumerate(baskets) for pid in basket]
    source = make_source(
        shop_products=[
            product(pid, category=f"Kind {pid // 20}") for pid in range(160)
        ],
        shop_orders=[order(cid, customer_id=cid) for cid in range(20)],
        shop_order_items=[
            item(i, order_id=cid, product_id=pid)
            for i, (cid, pid) in enumerate(purchases)
        ],
    )
    shuffled_row_counts = track_shuffled_rows(monkeypatch)
    recommendations = predictions.recommend_products(spark, source).collect()
    top_products = [
        [pid for pid in range(20) if pid not in basket][:10] for basket in baskets
    ]
    expected = [
        (cid, rank, pid)
        for cid in range(20)
        for rank, pid in enumerate(top_products[cid], 1)
    ]
    assert sorted(row[:3] for row in recommendations) == expected
    assert 0 < max(shuffled_row_counts) <= 4 * len(recommendations)


def test_recommendations_beat_bestseller_baseline(spark, sample_source):
    train, test = set(), set()
    for sale in load_sales(sample_source):
        (train if sale["order_date"] < NEW_YEAR else test).add(
            (sale["customer_id"], sale["product_id"])
        )
    bestsellers = [
        pid for pid, _ in Counter(pid for _, pid in sorted(train)).most_common()
    ]
    baseline = {
        (cid, pid)
        for cid in {cid for cid, _ in train}
        for pid in [pid for pid in bestsellers if (cid, pid) not in train][:10]
    }
    recommendations = predictions.recommend_products(
        spark, sample_source, before=NEW_YEAR
    ).collect()
    assert len(
        {(row.customer_id, row.product_id) for row in recommendations} & test
    ) > 1.15 * len(baseline & test)
